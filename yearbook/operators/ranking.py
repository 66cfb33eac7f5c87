"""Row numbering and ranking that avoid moving a whole table or a large group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.operators.skew import join_summary
from yearbook.session import run_concurrently, get_shuffle_partitions
from yearbook.sources.scratch import checkpoint, staged

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROW_BITS = 33

# Each magnitude band spans this many powers of two, so a group has at most 263 bands.
_BAND_BITS = 8

# Target rows per range bucket. A group is capped at about two buckets per shuffle partition.
SLICE_ROWS = 2048
_SAMPLES_PER_SLICE = 16

_ALL = Window.unboundedPreceding, Window.unboundedFollowing
_KEY_LIMITS = {"int": 2**31, "bigint": 2**63 - 1}


def add_surrogate_key(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    start: int = 1,
    data_type: str = "int",
) -> DataFrame:
    """Add a consecutive surrogate key, ascending by ``order_by`` with nulls first.

    Rows are range-partitioned, numbered within each partition and offset by the sizes of the
    preceding partitions. Range boundaries are sampled, so the partitions are checkpointed before
    they are counted. Only the partition sizes are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered_df = checkpoint(
        sorted_df.withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    partition_sizes = dict(numbered_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0) + 1)
            ),
            initial=start,
        )
    )
    if offsets[-1] > _KEY_LIMITS[data_type]:
        raise OverflowError(
            f"{name} would run up to {offsets[-1] - 1}, which is too large for {data_type}"
        )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    surrogate_key = partition_offset + F.col(name).bitwiseAND((1 << _ROW_BITS) - 1)
    return numbered_df.select(surrogate_key.cast(data_type).alias(name), *df.columns)


def rank_in_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    *,
    row_key: Sequence[str] = (),
    summed: str | None = None,
) -> DataFrame:
    """Add each row's ``rank`` within its group, the ``group_size`` and, if ``summed`` is set, ``others_sum``.

    Ranks start at 1 and ascend by ``order_by``. If ties are possible, pass the columns that distinguish
    tied rows as ``row_key``; tied rows share the lowest rank. None of these columns may be null.
    See ``add_leave_one_out_sum`` for ``others_sum``.

    Each group is split into range buckets at its own quantiles. A row's rank is its rank within the bucket plus
    the row count of earlier buckets, so a group of any size is spread across tasks and rows are sorted once. Rows
    equal to a boundary form their own bucket, which needs no ordering and is salted. Bucket counts are computed
    only for groups that have boundaries. ``df`` is read several times, so stage it if it is expensive to compute.
    """
    spark = df.sparkSession
    max_splitters = 2 * get_shuffle_partitions(spark)
    keyed_df = df.withColumns(
        {"_place": F.struct(*order_by), "_lot": F.xxhash64(*by, *order_by, *row_key)}
    )
    splitters, rows = run_concurrently(
        spark,
        lambda: staged(_splitters(keyed_df, by, max_splitters)),
        lambda: add_leave_one_out_sum(keyed_df, by, summed) if summed else keyed_df,
    )
    bucketed_df, rows = (
        _assign_range_buckets(input_df.join(splitters, list(by), "left"), max_splitters)
        for input_df in (keyed_df, rows)
    )
    group_window = Window.partitionBy(*by).orderBy("_slice")
    count = F.col("_count")
    bucket_counts = (
        bucketed_df.filter(F.isnotnull("_splitters"))
        .groupBy(*by, "_slice")
        .agg(F.count("*").alias("_count"))
    )
    totals = {
        "_before": F.sum(count).over(group_window) - count,
        "_total": F.sum(count).over(group_window.rowsBetween(*_ALL)),
    }
    bucket_keys = [*by, "_slice", "_salt"]
    # Leading with a hash lets the sort distinguish buckets by a single number instead of comparing all their keys.
    bucket_window = Window.partitionBy("_hash", *bucket_keys).orderBy(*order_by)
    rows = rows.withColumn("_hash", F.xxhash64(*bucket_keys))
    rows = rows.withColumns(
        {
            "_rank": F.rank().over(bucket_window),
            "_rows": F.count("*").over(bucket_window.rowsBetween(*_ALL)),
        }
    )
    return join_summary(
        rows, bucket_counts.withColumns(totals), [*by, "_slice"], "left"
    ).select(
        *df.columns,
        (F.zeroifnull("_before") + F.col("_rank")).alias("rank"),
        F.coalesce("_total", "_rows").alias("group_size"),
        *(["others_sum"] if summed else []),
    )


def add_leave_one_out_sum(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Add ``others_sum``, the sum of ``value`` over the other rows of the group. Group keys must not be null.

    Subtracting a dominant value from its group total would cause catastrophic cancellation, so values
    are summed in bands of similar magnitude and each value is subtracted only from its own band.
    Band sums are aggregated map-side and staged, so groups can be any size and input rows need no sort.
    """
    row_value, band_sum = F.col(value), F.col("_like")
    banded_df = df.withColumn(
        "_band", F.zeroifnull(F.floor(F.log2(F.abs(row_value)) / _BAND_BITS))
    )
    band_window = Window.partitionBy(*by).orderBy("_band")
    lower_sum, higher_sum = (
        F.sum(band_sum).over(band_window.rowsBetween(*frame))
        for frame in ((_ALL[0], -1), (1, _ALL[1]))
    )
    band_totals = banded_df.groupBy(*by, "_band").agg(F.sum(row_value).alias("_like"))
    band_totals = staged(
        band_totals.withColumn(
            "_unlike", F.zeroifnull(lower_sum) + F.zeroifnull(higher_sum)
        )
    )
    others_sum = band_sum - row_value + F.col("_unlike")
    return banded_df.join(band_totals, [*by, "_band"], "left").select(
        *df.columns, others_sum.alias("others_sum")
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based ``position``.

    Spark limits each group to ``count`` rows before the shuffle, so skewed groups add no extra cost.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= count)


def median_from_ranks(value: str) -> Column:
    """Return an aggregate expression for the exact median of rows ranked by ``rank_in_group`` without ties."""
    offset_from_middle = 2 * F.col("rank") - F.col("group_size") - 1
    return F.avg(F.when(F.abs(offset_from_middle) <= 1, F.col(value)))


def _assign_range_buckets(rows: DataFrame, max_splitters: int) -> DataFrame:
    """Add the range bucket (``_slice``) of each sort key (``_place``), and a ``_salt`` if it equals a splitter."""
    # The binary search is unrolled so that it stays in whole-stage codegen and does not copy the array.
    lower_bound, search_exprs = "0", []
    for stride in (1 << bit for bit in reversed(range(max_splitters.bit_length()))):
        search_exprs.append(
            f"{lower_bound} + if(get(_splitters, {lower_bound} + {stride - 1}) < _place, {stride}, 0) _below{stride}"
        )
        lower_bound = f"_below{stride}"
    is_equal = f"get(_splitters, {lower_bound}) <=> _place"
    return rows.selectExpr(
        "*",
        *search_exprs,
        f"2 * {lower_bound} + int({is_equal}) _slice",
        f"if({is_equal}, _lot, null) _salt",
    )


def _splitters(rows: DataFrame, by: Sequence[str], max_splitters: int) -> DataFrame:
    """Return up to ``max_splitters`` ascending quantiles of ``_place`` for each group large enough to split.

    Quantiles are estimated from a sample selected by the row hash ``_lot``. The sample size is capped per group.
    """
    sampled_df = rows.filter(
        F.pmod("_lot", SLICE_ROWS // _SAMPLES_PER_SLICE) == 0
    ).select(*by, "_place", "_lot")
    capped_df = top_n_per_group(
        sampled_df, by, ["_lot", "_place"], max_splitters * _SAMPLES_PER_SLICE
    )
    quantiles = F.filter(
        F.sort_array(F.collect_list("_place")),
        lambda _, i: (i + 1) % _SAMPLES_PER_SLICE == 0,
    )
    return (
        capped_df.groupBy(*by)
        .agg(quantiles.alias("_splitters"))
        .filter(F.size("_splitters") > 0)
    )
