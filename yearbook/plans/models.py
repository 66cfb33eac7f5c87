"""Peer search, clustering, classification and regression models trained on non-null cells."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.statistics import clip, intercept, slope
from yearbook.operators.neighbours import nearest_neighbours
from yearbook.operators.regression import fit_least_squares
from yearbook.operators.rows import filter_not_null
from yearbook.plans.health import indicator_panel
from yearbook.schemas import (
    CHILD_MORTALITY,
    HEALTH_SPENDING,
    LAST_YEAR,
    OUTPUT_PER_CAPITA,
    POPULATION,
)
from yearbook.session import run_concurrently
from yearbook.sources.scratch import checkpoint, collect_bounded

PROFILE = {
    "log_output": OUTPUT_PER_CAPITA,
    "log_spending": HEALTH_SPENDING,
    "log_mortality": CHILD_MORTALITY,
}
PROFILE_YEARS = 10
MAX_LABELS = 1_000

# k-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
_CLUSTER_SEEDS = (1, 2, 3)

# Clipping in log space keeps even an extreme forecast positive and finite.
_MAX_LOG = 700.0


def build_country_profiles(cells: DataFrame) -> DataFrame:
    """Compute each country's mean log output, health spending and child mortality over the last decade.

    Non-positive values are ignored, and countries missing any of the three features are dropped.
    """
    code = F.col("indicator_code")
    recent = cells.filter(
        code.isin(*PROFILE.values()) & (F.col("year") > LAST_YEAR - PROFILE_YEARS)
    )
    means = (
        F.avg(F.when(code == indicator, F.ln("value"))).alias(name)
        for name, indicator in PROFILE.items()
    )
    return filter_not_null(recent.groupBy("country_code").agg(*means), *PROFILE)


def nearest_peers(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Return each country's ``k`` nearest neighbours by profile, nearest first and excluding itself."""
    peers = nearest_neighbours(profiles, "country_code", list(PROFILE), k)
    return peers.withColumnRenamed("neighbour", "peer_code")


def assign_peer_clusters(profiles: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add a k-means ``cluster`` column, numbered from 1 in ascending order of centroid output."""
    points = checkpoint(profiles).withColumn(
        "features", array_to_vector(F.array(*PROFILE))
    )
    if points.isEmpty():
        return profiles.withColumn("cluster", F.lit(1))
    # The block solver fails when there are fewer distinct points than clusters.
    estimators = (
        KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-6, solver="row")
        for seed in _CLUSTER_SEEDS
    )
    models = run_concurrently(
        profiles.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    model = min(models, key=lambda fitted: fitted.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    return model.transform(points).select(
        *profiles.columns, F.lit(cluster_ids)[F.col("prediction")].alias("cluster")
    )


def classify_income(profiles: DataFrame, lookup: DataFrame) -> DataFrame:
    """Predict each country's income group with a nearest-centroid classifier.

    A labelled country is excluded from its own group's centroid (leave-one-out), so its label does
    not leak into its prediction and inflate the measured accuracy.
    """
    countries = checkpoint(
        profiles.join(
            lookup.select("country_code", "income_group"), "country_code", "left"
        )
    )
    group_sums = (
        filter_not_null(countries, "income_group")
        .groupBy("income_group")
        .agg(
            F.count("*").alias("members"),
            *(F.sum(name).alias(name) for name in PROFILE),
        )
    )

    def distance_to_centroid(group: dict) -> Column:
        is_member = F.col("income_group").eqNullSafe(group["income_group"]).cast("int")
        diffs = (
            F.col(name)
            - F.try_divide(
                group[name] - is_member * F.col(name), group["members"] - is_member
            )
            for name in PROFILE
        )
        distance = sum(diff * diff for diff in diffs)
        label = F.lit(group["income_group"])
        return F.when(
            distance.isNotNull(),
            F.struct(distance.alias("distance"), label.alias("label")),
        )

    groups = [
        row.asDict() for row in collect_bounded(group_sums, MAX_LABELS, "income groups")
    ]
    nearest = (
        F.array_min(F.array(*map(distance_to_centroid, groups)))["label"]
        if groups
        else F.lit(None).cast("string")
    )
    return countries.select(
        "country_code", "income_group", nearest.alias("predicted_group")
    )


def predict_life_expectancy(
    cells: DataFrame, last_training_year: int = 2017
) -> DataFrame:
    """Regress life expectancy on spending and output, and predict the years after ``last_training_year``.

    Life expectancies outside 15 to 100 years are treated as data errors and dropped.
    """
    examples = indicator_panel(
        cells, ["life_expectancy", "health_spending", "output_per_head"]
    ).select(
        "country_code",
        "year",
        F.col("life_expectancy").alias("actual"),
        F.ln("health_spending").alias("log_spending"),
        F.ln("output_per_head").alias("log_output"),
    )
    features = ["log_spending", "log_output"]
    valid_df = filter_not_null(examples, *features).filter(
        F.col("actual").between(15, 100)
    )
    predictions = _fit_and_predict(
        valid_df, features, F.col("year") <= last_training_year, (15.0, 100.0)
    )
    return predictions.withColumnRenamed("estimate", "predicted")


def impute_poverty(cells: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Estimate the poverty rate from output for years whose measurement is missing or held out.

    Every ``hold_out_every``-th year is held out from training. Its measurements are returned as
    ``actual`` alongside the estimate, for evaluation.
    """
    share = F.col("poverty_share")
    log_output = F.ln("output_per_head")
    examples = indicator_panel(cells, ["poverty_share", "output_per_head"]).select(
        "country_code",
        "year",
        F.when(share.between(0, 100), share).alias("actual"),
        log_output.alias("log_output"),
        (log_output * log_output).alias("log_output_squared"),
    )
    features = ["log_output", "log_output_squared"]
    is_training = F.col("year") % hold_out_every != 0
    return _fit_and_predict(
        filter_not_null(examples, *features), features, is_training, (0.0, 100.0)
    )


def forecast_population(
    cells: DataFrame, last_known_year: int = 2019, years: int = 5, min_history: int = 8
) -> DataFrame:
    """Extrapolate each country's log-linear population trend, and return forecasts alongside actuals."""
    year = F.col("year")
    is_training = year <= last_known_year
    x = F.when(is_training, year - last_known_year)
    y = F.when(is_training, F.ln("value"))
    horizon = range(1, years + 1)
    trends = (
        cells.filter((F.col("indicator_code") == POPULATION) & (F.col("value") > 0))
        .groupBy("country_code")
        .agg(
            F.count(x).alias("history"),
            intercept(x, y).alias("level"),
            slope(x, y).alias("growth"),
            F.array(
                *(
                    F.max(F.when(year == last_known_year + step, F.col("value")))
                    for step in horizon
                )
            ).alias("later"),
        )
        .filter(F.col("history") >= min_history)
    )
    step = F.col("index") + 1
    forecast = F.exp(clip(F.col("level") + F.col("growth") * step, -_MAX_LOG, _MAX_LOG))
    return trends.select("*", F.posexplode("later").alias("index", "actual")).select(
        "country_code",
        (step + last_known_year).alias("year"),
        "actual",
        forecast.alias("forecast"),
    )


def _fit_and_predict(
    examples: DataFrame,
    features: Sequence[str],
    is_training: Column,
    bounds: tuple[float, float],
) -> DataFrame:
    """Predict ``actual`` for rows that are outside the training set or have no label.

    A pooled regression over all countries gives a baseline. Countries stay above or below it for
    decades, so a second regression learns how much of a country's mean residual to add. On training
    rows that mean is computed leave-one-out, so the fitted weight generalises to unseen rows.
    """
    df = checkpoint(examples.withColumn("label", F.when(is_training, F.col("actual"))))
    baseline = clip(
        fit_least_squares(filter_not_null(df, "label"), features, "label"), *bounds
    )
    country_window = Window.partitionBy("country_code")
    residual = F.col("label") - F.col("typical")
    offset = F.try_divide(
        F.sum(residual).over(country_window) - F.coalesce(residual, F.lit(0.0)),
        F.count(residual).over(country_window) - residual.isNotNull().cast("int"),
    )
    df = df.withColumn("typical", baseline).withColumn(
        "offset", F.coalesce(offset, F.lit(0.0))
    )
    estimate = fit_least_squares(
        filter_not_null(df, "label"), ["typical", "offset"], "label"
    )
    return df.filter(F.col("label").isNull()).select(
        "country_code", "year", "actual", clip(estimate, *bounds).alias("estimate")
    )
