"""Operators for versioned records: deduplication, SCD Type 2 history, as-of snapshots and change detection.

Each operator aggregates its input first, so duplicates are combined map-side and no single task
receives all rows of a hot key. At most one row per key and run remains.

With few duplicates, that aggregation makes a task hold every row it reads. Pass a ``group`` of key
columns to bound the number of rows per task instead; see ``reduce_by_group``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.operators.rows import all_of, repeat_rows
from yearbook.operators.skew import reduce_by_group
from yearbook.schemas import INGESTED_AT_COL
from yearbook.sources.scratch import staged


def greatest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key by ``order_by``, ranking null lowest and NaN highest."""
    greatest = df.groupBy(*key).agg(F.max(F.struct(*order_by)).alias("_greatest"))
    return greatest.select(*key, "_greatest.*")


def latest_observation(
    df: DataFrame, grain: Sequence[str], order_by: Sequence[str] = (INGESTED_AT_COL,)
) -> DataFrame:
    """Deduplicate on ``grain``, keeping the greatest row by ``order_by`` and breaking ties on the other columns.

    Rows with a null in the grain cannot be identified as duplicates and are all kept. So that ``df`` is scanned
    once, they share the aggregation, which counts identical rows per partition, and are expanded afterwards.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*grain, *order_by)),
    ]
    has_full_key = all_of(F.col(name).isNotNull() for name in grain)
    aggregated = (
        df.withColumn(
            "_apart",
            F.when(~has_full_key, F.struct(*sort_cols, F.spark_partition_id())),
        )
        .groupBy(*grain, "_apart")
        .agg(
            F.max(F.struct(*sort_cols)).alias("_greatest"),
            F.count_if(~has_full_key).alias("_copies"),
        )
    )
    expanded = repeat_rows(aggregated, F.greatest("_copies", F.lit(1)))
    return expanded.select(*grain, "_greatest.*").select(df.columns)


def build_scd2_history(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    timestamp_col: str = INGESTED_AT_COL,
    group: Sequence[str] = (),
) -> DataFrame:
    """Build an SCD Type 2 history with one row per continuous period in which a key had the same value.

    Adds ``version`` (starting at 1), ``valid_from``, ``valid_to`` (null while current) and ``times_seen``.
    If a key has several values at one timestamp, the greatest is used. A run that omits a key changes nothing.
    """
    key_window = Window.partitionBy(*key).orderBy(timestamp_col)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    observations = _max_value_per_key(
        df, [*key, timestamp_col], value_col, group
    ).withColumns(
        {
            "_seen": F.row_number().over(key_window),
            "_total": F.count("*").over(full_window),
            "_before": F.lag(value_col).over(key_window),
        }
    )
    version_starts = observations.filter(
        (F.col("_seen") == 1) | ~F.col(value_col).eqNullSafe(F.col("_before"))
    )
    next_start = F.coalesce(F.lead("_seen").over(key_window), F.col("_total") + 1)
    return version_starts.select(
        *key,
        F.row_number().over(key_window).alias("version"),
        value_col,
        F.col(timestamp_col).alias("valid_from"),
        F.lead(timestamp_col).over(key_window).alias("valid_to"),
        (next_start - F.col("_seen")).cast("int").alias("times_seen"),
    )


def snapshot_as_of(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    date_col: str,
    as_of_dates: Sequence[date],
    group: Sequence[str] = (),
) -> DataFrame:
    """For each of ``as_of_dates``, return the greatest row per key with ``date_col`` on or before that date.

    Each key's running maximum is computed once and exploded over the dates on which it is valid, which
    avoids joining every row to every later date. Adds the date as ``as_of``.
    """
    date_array = F.lit(sorted(as_of_dates)).cast("array<date>")
    start_index = (
        F.array_size(F.filter(date_array, lambda day: day < F.col(date_col))) + 1
    )
    records = df.select(*key, date_col, *order_by)
    daily_max = _apply_reducer(
        records, group, lambda rows: greatest_per_key(rows, [*key, date_col], order_by)
    )
    key_window = Window.partitionBy(*key).orderBy(date_col)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals = daily_max.withColumn("_from", start_index).select(
        *key,
        "_from",
        F.lead("_from", 1, len(as_of_dates) + 1).over(key_window).alias("_until"),
        F.max(F.struct(*order_by)).over(running_window).alias("_winner"),
    )
    valid_dates = F.slice(date_array, F.col("_from"), F.col("_until") - F.col("_from"))
    return intervals.select(F.explode(valid_dates).alias("as_of"), *key, "_winner.*")


def snapshot_changes(
    df: DataFrame,
    snapshots: DataFrame,
    source_col: str,
    key: Sequence[str],
    value_col: str,
    timestamp_col: str = INGESTED_AT_COL,
    group: Sequence[str] = (),
) -> DataFrame:
    """Diff each snapshot of a source against the previous one.

    ``snapshots`` lists every ``source_col`` and ``timestamp_col`` pair, including those with no rows in ``df``.
    Returns ``previous_stamp``, ``old_value``, ``new_value`` and a ``change`` of 'added', 'removed',
    'filled', 'withdrawn' or 'revised'.
    """
    source_window = Window.partitionBy(source_col).orderBy(timestamp_col)
    adjacent_snapshots = staged(
        snapshots.select(source_col, timestamp_col)
        .distinct()
        .withColumns(
            {
                "_previous": F.lag(timestamp_col).over(source_window),
                "_next": F.lead(timestamp_col).over(source_window),
            }
        )
    )
    # Emit each row twice: as the new side of its own snapshot's diff and as the old side of the next one's.
    diff_sides = F.array(
        _comparison_struct(F.col(timestamp_col), F.col("_previous"), is_new=True),
        _comparison_struct(F.col("_next"), F.col(timestamp_col), is_new=False),
    )
    is_new = F.col("is_new")
    compared = (
        _max_value_per_key(df, [source_col, timestamp_col, *key], value_col, group)
        .join(adjacent_snapshots, [source_col, timestamp_col])
        .select(source_col, *key, value_col, F.inline(diff_sides))
        .filter(F.col("later").isNotNull() & F.col("earlier").isNotNull())
        .groupBy(source_col, "later", *key, "earlier")
        .agg(
            F.bool_or(~is_new).alias("in_old"),
            F.bool_or(is_new).alias("in_new"),
            F.max(F.when(~is_new, F.col(value_col))).alias("old_value"),
            F.max(F.when(is_new, F.col(value_col))).alias("new_value"),
        )
    )
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    change_type = (
        F.when(~F.col("in_old"), "added")
        .when(~F.col("in_new"), "removed")
        .when(old_value.isNull() & new_value.isNotNull(), "filled")
        .when(old_value.isNotNull() & new_value.isNull(), "withdrawn")
        .when(old_value != new_value, "revised")
    )
    return compared.select(
        source_col,
        F.col("later").alias(timestamp_col),
        *key,
        F.col("earlier").alias("previous_stamp"),
        change_type.alias("change"),
        old_value,
        new_value,
    ).filter(F.col("change").isNotNull())


def _max_value_per_key(
    df: DataFrame, key: Sequence[str], value_col: str, group: Sequence[str]
) -> DataFrame:
    return _apply_reducer(
        df.select(*key, value_col),
        group,
        lambda rows: rows.groupBy(*key).agg(F.max(value_col).alias(value_col)),
    )


def _apply_reducer(
    df: DataFrame, group: Sequence[str], reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return reduce_by_group(df, group, reducer) if group else reducer(df)


def _comparison_struct(later: Column, earlier: Column, is_new: bool) -> Column:
    return F.struct(
        later.alias("later"), earlier.alias("earlier"), F.lit(is_new).alias("is_new")
    )
