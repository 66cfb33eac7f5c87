"""Projections, filters, unions and counts."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.scalars import as_column, format_utc_timestamp
from yearbook.schemas import INGESTED_AT_COL

_REPEAT_CHUNK_SIZE = 1 << 16


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def add_ingest_timestamp(df: DataFrame, started_at: Column | str) -> DataFrame:
    """Add the run's start time as the ingestion timestamp. It is passed in so that reruns are reproducible."""
    return df.withColumn(INGESTED_AT_COL, format_utc_timestamp(started_at))


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``mapping``, in order, and rename them to the mapped names."""
    return df.select(*mapping).toDF(*mapping.values())


def flatten_struct(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Flatten structs into the listed ``parent.child`` fields. A null struct yields null fields."""
    parents = {path.split(".")[0] for path in paths}
    return project_rename(
        df, {**paths, **{name: name for name in df.columns if name not in parents}}
    )


def drop_all_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows that are null in all of the columns. Unlike ``dropna``, NaN counts as a value."""
    return df.filter(any_of(F.col(name).isNotNull() for name in columns))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all of the given columns are non-null."""
    return df.filter(all_of(F.col(name).isNotNull() for name in columns))


def filter_equals(df: DataFrame, **values: object) -> DataFrame:
    """Keep rows where each named column equals the given value."""
    return df.filter(all_of(F.col(name) == value for name, value in values.items()))


def in_series_range(
    code_col: Column | str,
    year_col: Column | str,
    codes: Sequence[str],
    start_year: int | None,
    end_year: int | None,
) -> Column:
    """Build a predicate matching ``codes`` within an inclusive year range. A null bound matches nothing."""
    return as_column(code_col).isin(list(codes)) & as_column(year_col).between(
        F.lit(start_year), F.lit(end_year)
    )


def order_series(df: DataFrame, by: str = "year") -> DataFrame:
    """Sort by period in ascending order, nulls first."""
    return df.orderBy(F.col(by).asc_nulls_first())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Repeat each row ``times`` times (must be positive), exploding in two steps to limit array size."""
    chunks = df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), times, F.lit(_REPEAT_CHUNK_SIZE)))
    )
    chunk_end = F.least(times, F.col("_copy") + _REPEAT_CHUNK_SIZE - 1)
    return chunks.withColumn("_copy", F.explode(F.sequence("_copy", chunk_end))).drop(
        "_copy"
    )


def distinct_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of the columns, treating nulls as equal."""
    return df.select(*columns).distinct()


def deduplicate_before_aggregate(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``distinct_combinations`` ahead of a string ``max`` or ``min``, for which Spark sorts all input rows.

    The optimizer removes a plain ``distinct`` there as redundant. Filtering on a count prevents that.
    """
    return (
        df.groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .filter(F.col("_copies") > 0)
        .drop("_copies")
    )


def distinct_keys(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return distinct_combinations(filter_not_null(df, column), [column])


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
