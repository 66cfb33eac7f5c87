"""Mitigate data skew caused by hot keys and heavily duplicated rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.session import get_shuffle_partitions

# Approximate duplicate count at which a row is a heavy hitter, and the fraction of rows sampled for the sketch.
HOT_COPIES, _SKETCHED_SHARE = 2000, 0.01
# At most this many distinct rows can each account for 0.1% of a table.
_MOST_HOT_ROWS = 1000
# The sketch can overcount by 0.1% of the table, so the hot group threshold is twice that.
_HOT_GROUP_SHARE = 2 / _MOST_HOT_ROWS

# Number of rows a task can sort without spilling.
TASK_ROWS = 750_000


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate grouped by the join key, allowing Spark to split skewed partitions.

    Adaptive query execution only splits a skewed join if both sides come directly from a shuffle.
    An aggregate is already partitioned by the key, so Spark would skip its shuffle and send all
    rows of a hot key to one task. Rebalancing the summary, which is the smaller side, prevents
    that. It is still broadcast if it is small enough.
    """
    return df.join(summary.hint("rebalance"), on, how)


def row_fingerprint(df: DataFrame) -> Column:
    """Hash all columns of a row. Null flags are included because Spark's hash functions skip nulls."""
    return F.xxhash64(*df.columns, *(F.isnull(name) for name in df.columns))


def find_heavy_hitters(df: DataFrame) -> list[int]:
    """Return the ``row_fingerprint`` of heavily duplicated rows, using a fixed-size frequent-items sketch.

    No sort is needed, and each task emits only its sketch. The result is approximate, so it may guide
    partitioning but must never affect a job's output.
    """
    return [
        fingerprint
        for fingerprint, count in _estimate_row_frequencies(df)[1].items()
        if count >= HOT_COPIES
    ]


def reduce_by_group(
    df: DataFrame,
    group: Sequence[str],
    reduce: Callable[[DataFrame], DataFrame],
    unless_small: bool = False,
) -> DataFrame:
    """Compute ``reduce(df)`` after repartitioning by ``group``.

    ``reduce`` must be an aggregation whose keys include ``group`` and that can be reapplied to its own output.
    Spark would shuffle by all keys, which scatters related rows. Partitioning by ``group`` colocates them, so
    they compress better. Hot groups are pre-aggregated so that no task receives one in full, and the partition
    count scales with the row count. Estimating both takes an extra scan of the ``group`` columns.
    With ``unless_small``, input small enough for one task to sort is aggregated without repartitioning.
    """
    group_keys = df.select(*group)
    row_count, group_sizes = _estimate_row_frequencies(group_keys)
    if unless_small and row_count <= TASK_ROWS:
        return reduce(df)
    if hot_keys := [
        fingerprint
        for fingerprint, size in group_sizes.items()
        if size >= max(HOT_COPIES, row_count * _HOT_GROUP_SHARE)
    ]:
        is_hot = row_fingerprint(group_keys).isin(hot_keys)
        df = df.filter(~is_hot).unionByName(reduce(df.filter(is_hot)))
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, int(row_count // TASK_ROWS) + 1
    )
    return reduce(df.repartition(num_partitions, *group))


def repartition_for_sort(df: DataFrame, key: Sequence[str], rows: int) -> DataFrame:
    """Repartition by ``key`` if the session has too few shuffle partitions to sort ``rows`` rows without spilling."""
    num_partitions = rows // TASK_ROWS + 1
    return (
        df.repartition(num_partitions, *key)
        if num_partitions > get_shuffle_partitions(df.sparkSession)
        else df
    )


def _estimate_row_frequencies(df: DataFrame) -> tuple[float, dict[int, float]]:
    """Estimate the total row count and the counts of the most frequent rows, keyed by ``row_fingerprint``."""
    top_k = F.call_function(
        "approx_top_k",
        row_fingerprint(df),
        F.lit(_MOST_HOT_ROWS),
        F.lit(2 * _MOST_HOT_ROWS),
    )
    sample_size, top_counts = (
        df.sample(_SKETCHED_SHARE, seed=0).agg(F.count("*"), top_k).first()
    )
    return sample_size / _SKETCHED_SHARE, {
        fingerprint: count / _SKETCHED_SHARE for fingerprint, count in top_counts
    }
