"""Tests for models and approximate queries: holdout accuracy, error bounds and target leakage."""

import bisect

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted_rows
from tests.compare import assert_same_rows, fetch_sql_rows
from yearbook.plans import models
from yearbook.queries import health, history, sql, trends
from yearbook.queries import models as queries
from yearbook.queries.tables import Tables
from yearbook.schemas import LIFE_EXPECTANCY, POPULATION, POVERTY_SHARE
from yearbook.sources.scratch import checkpoint

PROFILE_FEATURES = list(models.PROFILE)
PROFILE_SCHEMA = (
    "country_code string, log_output double, log_spending double, log_mortality double"
)
LOOKUP_SCHEMA = "country_code string, income_group string"


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.01") if request.param == "sample" else awkward_dir


@pytest.fixture(scope="module")
def profiles(data_dir):
    statement = f"WITH {queries.PROFILES} FROM profiles LEFT JOIN country_lookup USING (country_code)"
    return (
        pd.DataFrame(fetch_sql_rows(statement, data_dir))
        .set_index("country_code")
        .sort_index()
    )


@pytest.fixture(scope="module")
def panel(data_dir):
    rows = fetch_sql_rows(f"WITH {health.PANEL} FROM panel", data_dir)
    return pd.DataFrame(rows).set_index(["country_code", "year"]).sort_index()


def predict_least_squares(train, test, features, label):
    design_matrices = [
        np.column_stack([np.ones(len(split)), np.log(split[features])])
        for split in (train, test)
    ]
    return (
        design_matrices[1]
        @ np.linalg.lstsq(design_matrices[0], train[label], rcond=None)[0]
    )


def to_pandas_by_country_year(df):
    return df.toPandas().set_index(["country_code", "year"]).sort_index()


def test_nearest_peers_match_brute_force_search(spark, data_dir, profiles):
    expected = []
    for code, point in profiles[PROFILE_FEATURES].iterrows():
        distances = np.sqrt(
            ((profiles[PROFILE_FEATURES].drop(code) - point) ** 2).sum(axis=1)
        ).sort_values(kind="stable")
        expected += [
            (code, rank, *peer)
            for rank, peer in enumerate(distances.head(5).items(), 1)
        ]
    assert_same_rows(queries.nearest_peers(spark, data_dir).collect(), expected)


def test_clusters_converge_and_are_no_worse_than_output_quintiles(
    spark, data_dir, profiles
):
    clustered = (
        queries.peer_clusters(spark, data_dir)
        .toPandas()
        .set_index("country_code")
        .sort_index()
    )
    pd.testing.assert_frame_equal(
        clustered[PROFILE_FEATURES], profiles[PROFILE_FEATURES]
    )
    centroids = clustered.groupby("cluster")[PROFILE_FEATURES].mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.log_output.is_monotonic_increasing
    )
    squared_distances = (
        (clustered[PROFILE_FEATURES].to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(squared_distances.argmin(axis=1) + 1) == list(clustered.cluster)
    quintiles = profiles[PROFILE_FEATURES].groupby(
        pd.qcut(profiles.log_output.rank(method="first"), 5, labels=False)
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= ((profiles[PROFILE_FEATURES] - quintiles.transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


def test_clustering_handles_few_or_identical_countries(spark):
    identical_rows = [(f"alike{i}", 1.0, 1.0, 1.0) for i in range(200)]
    distinct_rows = [(f"apart{i}", 2.0 + i, 0.0, 0.0) for i in range(4)]
    for rows, num_clusters in (
        (identical_rows + distinct_rows, 5),
        (identical_rows, 1),
        (distinct_rows[:2], 2),
    ):
        clustered = models.assign_peer_clusters(
            make_df(spark, PROFILE_SCHEMA, rows)
        ).collect()
        assert len(clustered) == len(rows)
        assert {row.cluster for row in clustered} == set(range(1, num_clusters + 1))


def test_income_classifier_matches_leave_one_out_nearest_centroid(
    spark, data_dir, profiles
):
    expected = []
    for code, country in profiles.iterrows():
        centroids = profiles.drop(code).groupby("income_group")[PROFILE_FEATURES].mean()
        nearest_group = (
            ((centroids - country[PROFILE_FEATURES].astype(float)) ** 2)
            .sum(axis=1)
            .idxmin()
        )
        expected.append((code, country.income_group, nearest_group))
    assert_same_rows(
        queries.income_group_classifier(spark, data_dir).collect(), expected
    )


def test_income_classifier_excludes_own_label(spark):
    countries_df = make_df(
        spark, PROFILE_SCHEMA, [("a", 1.0, 1.0, 1.0), ("b", 9.0, 9.0, 9.0)]
    )
    classified_df = models.classify_income(
        countries_df, make_df(spark, LOOKUP_SCHEMA, [("a", "low")])
    )
    assert collect_sorted_rows(classified_df) == [
        ("a", "low", None),
        ("b", None, "low"),
    ]
    unlabelled_df = models.classify_income(
        countries_df, make_df(spark, LOOKUP_SCHEMA, [("a", None)])
    )
    assert collect_sorted_rows(unlabelled_df) == [("a", None, None), ("b", None, None)]


def test_life_expectancy_rmse_is_within_tolerance_of_linear_baseline(
    spark, data_dir, panel
):
    examples = panel[
        panel.life_expectancy.between(15, 100)
        & (panel.health_spending > 0)
        & (panel.output_per_head > 0)
    ]
    train = examples.query("year <= 2017")
    test = examples.query("year > 2017")
    predictions = to_pandas_by_country_year(
        queries.life_expectancy_model(spark, data_dir)
    )
    assert list(predictions.actual.items()) == list(test.life_expectancy.items())
    baseline = predict_least_squares(
        train, test, ["health_spending", "output_per_head"], "life_expectancy"
    )
    actual = test.life_expectancy.to_numpy()
    rmses = [
        np.sqrt(np.mean((predicted - actual) ** 2))
        for predicted in (predictions.predicted.to_numpy(), baseline)
    ]
    assert rmses[0] <= 1.05 * rmses[1]


def test_poverty_imputation_mae_is_within_tolerance_of_linear_baseline(
    spark, data_dir, panel
):
    eligible = panel[panel.output_per_head > 0].copy()
    eligible["label"] = eligible.poverty_share.where(
        eligible.poverty_share.between(0, 100)
    )
    train_mask = eligible.label.notna() & (
        eligible.index.get_level_values("year") % 5 != 0
    )
    imputed = to_pandas_by_country_year(queries.impute_poverty(spark, data_dir))
    assert list(imputed.actual.fillna(-1).items()) == list(
        eligible.label[~train_mask].fillna(-1).items()
    )
    assert imputed.estimate.between(0, 100).all()
    held_out = eligible[~train_mask].dropna(subset="label")
    baseline = predict_least_squares(
        eligible[train_mask], held_out, ["output_per_head"], "label"
    ).clip(0, 100)
    assert (imputed.estimate - imputed.actual).abs().mean() <= 1.05 * np.abs(
        baseline - held_out.label
    ).mean()


@pytest.mark.parametrize(
    ("model", "indicator", "held_out"),
    [
        (
            models.predict_life_expectancy,
            LIFE_EXPECTANCY,
            "year >= 2018 AND value BETWEEN 15 AND 100",
        ),
        (models.impute_poverty, POVERTY_SHARE, "year % 5 = 0"),
        (models.forecast_population, POPULATION, "year >= 2020"),
    ],
)
def test_held_out_values_do_not_influence_estimates(
    spark, awkward_dir, model, indicator, held_out
):
    values_df = checkpoint(Tables(spark, awkward_dir).values())
    is_held_out = (F.col("indicator_code") == indicator) & F.expr(held_out)
    perturbed_df = values_df.withColumn(
        "value", F.when(is_held_out, 42.0).otherwise(F.col("value"))
    )
    before, after = (
        model(df).drop("actual").collect() for df in (values_df, perturbed_df)
    )
    assert before
    assert_same_rows(after, before)


def test_predictions_are_null_without_training_data(spark, awkward_dir):
    holdout_df = Tables(spark, awkward_dir).values().where("year = 2020")
    for model in (models.predict_life_expectancy, models.impute_poverty):
        assert {row[-1] for row in model(holdout_df).collect()} == {None}


def test_approx_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    statement = f"""
        WITH {sql.CELLS}
        SELECT indicator_code, year // 10 * 10, list(value ORDER BY value) FROM reported GROUP BY ALL"""
    groups = {
        (code, decade): values
        for code, decade, values in map(
            dict.values, fetch_sql_rows(statement, data_dir)
        )
    }
    estimates = trends.approx_value_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in estimates:
        values, tolerance = groups[row[:2]], 0.01 * row.cell_count + 1
        assert list(row[3:]) == sorted(row[3:])
        for name, quantile in trends.QUANTILES.items():
            min_rank = bisect.bisect_left(values, row[name]) + 1
            max_rank = bisect.bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_approx_running_distinct_counts_are_within_tolerance(spark, data_dir):
    statement = """
        SELECT folder_code, days.run_date, count(*), count(DISTINCT country.id),
               count(DISTINCT (country.id, date)) FILTER (country.id IS NOT NULL AND date IS NOT NULL)
        FROM (SELECT DISTINCT folder_code, run_date FROM bronze_records) days
        JOIN bronze_records records USING (folder_code) WHERE records.run_date <= days.run_date GROUP BY ALL"""
    exact = sorted(tuple(row.values()) for row in fetch_sql_rows(statement, data_dir))
    estimated = collect_sorted_rows(history.approx_distinct_coverage(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.04)
