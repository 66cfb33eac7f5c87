"""Linear regression from distributed aggregates. Only aggregates and coefficients are collected from Spark."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from yearbook.functions.statistics import intercept, slope
from yearbook.sources.scratch import checkpoint, collect_bounded, create_local_df

MAX_GROUPS = 100_000
MAX_ITERATIONS = 500

# Weight given to points beyond the Huber threshold in the Hessian of a candidate step. 0 gives the
# Newton step, which is exact once the set of outliers stops changing; 1 gives the iteratively
# reweighted least squares (IRLS) step, which always decreases the loss.
_DAMPING_FACTORS = (0.0, 1e-6, 1e-4, 1e-2, 0.1, 1.0)


def fit_least_squares(df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a least-squares regression of ``label`` on ``features`` in one pass and return the prediction column.

    Constant and collinear features are supported. The prediction is null if ``df`` is empty.
    """
    columns = [*features, label]
    means, covariances = df.agg(
        F.array(*(F.avg(column) for column in columns)),
        F.array(
            *(
                F.array(*(F.covar_pop(feature, column) for column in columns))
                for feature in features
            )
        ),
    ).first()
    if means[-1] is None:
        return F.lit(None).cast("double")
    cov_matrix = np.array(covariances)
    has_variance = np.diag(cov_matrix) > (1e-12 * np.array(means[:-1])) ** 2
    normal_matrix = cov_matrix[:, :-1] * np.outer(has_variance, has_variance)
    weights = np.linalg.lstsq(normal_matrix, cov_matrix[:, -1], rcond=1e-12)[0]
    terms = (
        float(weight) * (F.col(name) - mean)
        for weight, name, mean in zip(weights, features, means)
    )
    return sum(terms, F.lit(means[-1]))


def fit_huber_regression(
    df: DataFrame, by: str, x: str, y: str, threshold: float, min_pairs: int
) -> DataFrame:
    """Fit a line per group by minimising the Huber loss: quadratic up to ``threshold``, linear beyond.

    Returns ``pairs``, ``intercept``, ``slope`` and ``mean_loss`` for each group with at least
    ``min_pairs`` rows and two distinct ``x`` values. Starting from the least-squares fit, each pass
    over the data evaluates a few candidate fits for every unconverged group and keeps the best.
    """
    spark = df.sparkSession
    points = checkpoint(df.select(by, F.col(x).alias("x"), F.col(y).alias("y")))
    ols_df = points.groupBy(by).agg(
        F.count("*").alias("pairs"),
        F.avg("x").alias("centre"),
        F.avg("y").alias("level"),
        slope("x", "y").alias("slope"),
    )
    eligible_df = ols_df.where(
        (F.col("pairs") >= min_pairs) & F.col("slope").isNotNull()
    )
    initial_fits = {
        row[by]: row
        for row in collect_bounded(eligible_df, MAX_GROUPS, f"values of {by}")
    }
    candidate_fields = {
        by: dict(points.dtypes)[by],
        "centre": "double",
        "level": "double",
        "slope": "double",
    }

    best_fits: dict[object, Row] = {}
    candidates = {
        (group, row.centre, row.level, row.slope) for group, row in initial_fits.items()
    }
    for _ in range(MAX_ITERATIONS):
        if not candidates:
            break
        # Safe to broadcast: at most MAX_GROUPS * len(_DAMPING_FACTORS) narrow rows.
        candidates_df = F.broadcast(
            create_local_df(spark, candidates, candidate_fields)
        )
        improved_fits = {}
        for row in _evaluate_candidate_fits(
            points.join(candidates_df, by), list(candidate_fields), threshold
        ).collect():
            if row[by] not in best_fits or row.loss < best_fits[row[by]].loss:
                best_fits[row[by]] = improved_fits[row[by]] = row
        candidates = {
            (group, *params)
            for group, row in improved_fits.items()
            for params in _propose_candidate_fits(row, threshold)
        }
    if candidates:
        raise RuntimeError(
            f"the robust fit has not converged after {MAX_ITERATIONS} passes"
        )

    fits = [
        (
            group,
            initial_fits[group].pairs,
            row.level - row.slope * row.centre,
            row.slope,
            row.loss,
        )
        for group, row in best_fits.items()
    ]
    fit_fields = {
        "pairs": "bigint",
        "intercept": "double",
        "slope": "double",
        "mean_loss": "double",
    }
    return create_local_df(spark, fits, {by: candidate_fields[by], **fit_fields})


def fit_two_way_fixed_effects(
    df: DataFrame, by: str, entity: str, periods: range, x: str, y: str
) -> DataFrame:
    """Estimate the slope of ``y`` on ``x`` per group, with entity and ``year`` fixed effects.

    ``df`` has one row per entity and year, and the panel may be unbalanced. Returns ``observations``,
    ``entities`` and ``slope``, which is null if ``x`` is collinear with the fixed effects.

    Demeaning within each entity removes the entity effects. This leaves a linear system with one
    equation per year, which Spark aggregates and one small task per group solves exactly.
    """
    entity_window = Window.partitionBy(by, entity)
    demeaned_df = df.select(
        by,
        "year",
        (F.col(x) - F.avg(x).over(entity_window)).alias("x"),
        (F.col(y) - F.avg(y).over(entity_window)).alias("y"),
        F.collect_list("year").over(entity_window).alias("years"),
    )
    year_weight = 1 / F.array_size("years")
    overlaps = (
        F.sum(F.when(F.array_contains("years", year), year_weight).otherwise(0.0))
        for year in periods
    )
    equations = demeaned_df.groupBy(by, "year").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("year") == F.array_min("years")).alias("entities"),
        F.sum("x").alias("x"),
        F.sum("y").alias("y"),
        F.sum(F.col("x") * F.col("x")).alias("xx"),
        F.sum(F.col("x") * F.col("y")).alias("xy"),
        F.array(*overlaps).alias("overlap"),
    )

    def solve_group(key: tuple, year_stats: pd.DataFrame) -> pd.DataFrame:
        overlap = np.stack(year_stats["overlap"])[:, year_stats["year"] - periods.start]
        year_effects = (
            np.linalg.pinv(
                np.diag(year_stats["n"]) - overlap, rcond=1e-12, hermitian=True
            )
            @ year_stats["x"]
        )
        residual_xx = year_stats["xx"].sum() - year_effects @ year_stats["x"]
        residual_xy = year_stats["xy"].sum() - year_effects @ year_stats["y"]
        num_observations = year_stats["n"].sum()
        fitted_slope = (
            residual_xy / residual_xx
            if residual_xx / num_observations >= 1e-12
            else None
        )
        return pd.DataFrame(
            [(*key, num_observations, year_stats["entities"].sum(), fitted_slope)]
        )

    output_schema = f"`{by}` {dict(df.dtypes)[by]}, observations bigint, entities bigint, slope double"
    return equations.groupBy(by).applyInPandas(solve_group, output_schema)


def add_yearly_residuals(df: DataFrame, x: str, y: str) -> DataFrame:
    """Add ``expected`` and ``residual`` from a least-squares regression of ``y`` on ``x`` per ``year``."""
    checkpointed_df = checkpoint(df)
    yearly_fits = checkpointed_df.groupBy("year").agg(
        intercept(x, y).alias("_intercept"), slope(x, y).alias("_slope")
    )
    expected = F.col("_intercept") + F.col("_slope") * F.col(x)
    # Broadcast the fits (one row per calendar year). A window would move a whole year into one partition.
    return checkpointed_df.join(F.broadcast(yearly_fits), "year").select(
        *df.columns, expected.alias("expected"), (F.col(y) - expected).alias("residual")
    )


def _evaluate_candidate_fits(
    df: DataFrame, candidate_cols: Sequence[str], threshold: float
) -> DataFrame:
    """Compute each candidate fit's mean Huber loss, negative gradient (``pull``) and Hessian terms."""
    x = F.col("x") - F.col("centre")
    residual = F.col("y") - F.col("level") - F.col("slope") * x
    abs_residual = F.abs(residual)
    is_inlier = abs_residual <= threshold
    clipped_residual = F.when(is_inlier, residual).otherwise(
        F.signum(residual) * threshold
    )

    def hessian_terms(weight: Column) -> Column:
        return F.array(F.avg(weight), F.avg(weight * x), F.avg(weight * x * x))

    return df.groupBy(*candidate_cols).agg(
        F.avg(clipped_residual * (residual - clipped_residual / 2)).alias("loss"),
        F.array(F.avg(clipped_residual), F.avg(clipped_residual * x)).alias("pull"),
        hessian_terms(is_inlier.cast("double")).alias("inside"),
        hessian_terms(F.when(is_inlier, 0.0).otherwise(threshold / abs_residual)).alias(
            "outside"
        ),
    )


def _propose_candidate_fits(
    fit: Row, threshold: float
) -> list[tuple[float, float, float]]:
    """Return one candidate fit per damping factor, or an empty list if the gradient is effectively zero."""
    if np.abs(fit.pull).max() <= 1e-12 * threshold:
        return []
    candidates = []
    for damping in _DAMPING_FACTORS:
        h00, h01, h11 = np.array(fit.inside) + damping * np.array(fit.outside)
        step = np.linalg.lstsq([[h00, h01], [h01, h11]], fit.pull, rcond=1e-14)[0]
        candidates.append(
            (fit.centre, fit.level + float(step[0]), fit.slope + float(step[1]))
        )
    return candidates
