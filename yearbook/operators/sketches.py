"""Approximate statistics based on mergeable sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearbook.operators.rows import all_of

# 2**14 registers take at most 8 kB and give a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def build_distinct_sketches(
    df: DataFrame, by: Sequence[str], column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the ``row_count`` and a HyperLogLog sketch of each named column set, per group.

    Combinations containing a null are excluded. Values are hashed first, because the sketch would
    otherwise ignore empty strings.
    """
    sketches = (
        F.hll_sketch_agg(
            F.when(
                all_of(F.col(column).isNotNull() for column in columns),
                F.xxhash64(*columns),
            ),
            _SKETCH_BITS,
        ).alias(name)
        for name, columns in column_sets.items()
    )
    return df.groupBy(*by).agg(F.count("*").alias("row_count"), *sketches)


def estimate_cumulative_distinct(
    sketches: DataFrame, by: str, date_col: str, sketch_cols: Sequence[str]
) -> DataFrame:
    """Return cumulative row counts and estimated distinct counts per date, using only the daily sketches."""
    window = (
        Window.partitionBy(by)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sketches.select(
        by,
        date_col,
        F.sum("row_count").over(window).alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(window)).alias(name)
            for name in sketch_cols
        ),
    )


def approximate_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the non-null ``count`` and the named approximate quantiles per group, without interpolation."""
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    summary = df.groupBy(*by).agg(
        F.count(value_col).alias("count"), estimates.alias("_estimates")
    )
    quantile_columns = (
        F.col("_estimates")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return summary.select(*by, "count", *quantile_columns)
