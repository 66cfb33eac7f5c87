"""Correlations between all variables of a long-format table, using pairwise-complete observations."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.statistics import clip
from yearbook.operators.ranking import add_surrogate_key
from yearbook.operators.skew import repartition_for_sort, join_summary
from yearbook.schemas import to_ddl
from yearbook.sources.scratch import checkpoint, staged

# Together these limit the size of the matrix that each task holds in memory.
BLOCK_VARIABLES = 256
SHARD_VALUES = 100_000

_MOMENTS = {"a": "int", "b": "int", "n": "bigint"} | dict.fromkeys(
    ("mean_a", "mean_b", "ss_a", "ss_b", "ss_ab", "min_a", "max_a", "min_b", "max_b"),
    "double",
)


def pairwise_correlations(
    df: DataFrame, unit: Sequence[str], variable: str, value: str, min_pairs: int
) -> DataFrame:
    """Compute the Pearson correlation for each pair of variables with at least ``min_pairs`` units in common.

    ``df`` must have one non-null value per unit and variable. Returns ``variable_a`` < ``variable_b``,
    ``pairs`` and ``correlation``, which is null if either variable is constant over the common units.

    To avoid a self-join, units are hashed into shards and variables are split into blocks. Each task
    pivots one shard of a block pair into a matrix and returns its centred moments, which Spark then
    merges. The partition count for both intermediate sorts scales with the number of values.
    """
    values_df = checkpoint(df.select(*unit, variable, F.col(value).alias("value")))
    frequent_variables = (
        values_df.groupBy(variable).count().where(F.col("count") >= min_pairs)
    )
    variables = staged(
        add_surrogate_key(frequent_variables, [variable], "index", start=0)
    )
    block = F.floor(F.col("index") / BLOCK_VARIABLES)
    block_sizes = variables.groupBy(block).agg(F.sum("count").alias("size"))
    num_blocks, max_block_size, num_values = block_sizes.agg(
        F.count("*"), F.max("size"), F.zeroifnull(F.sum("size"))
    ).first()
    shards_for_memory = (max_block_size or 0) * min(num_blocks, 2) / SHARD_VALUES
    shards_for_parallelism = (
        2 * df.sparkSession.sparkContext.defaultParallelism / max(num_blocks, 1) ** 2
    )
    num_shards = math.ceil(max(shards_for_memory, shards_for_parallelism))
    # Replicate each value only to the blocks in which its unit has values.
    unit_blocks = F.collect_set(block).over(Window.partitionBy(*unit))
    sharded_df = (
        repartition_for_sort(
            values_df.join(variables.select(variable, "index"), variable),
            unit,
            num_values,
        )
        .withColumn("partners", unit_blocks)
        .withColumn("partner", F.explode("partners"))
        .select(
            F.least(block, "partner").alias("block_a"),
            F.greatest(block, "partner").alias("block_b"),
            F.pmod(F.xxhash64(*unit), F.lit(num_shards)).alias("shard"),
            *(
                F.col(name).alias(f"unit_{position}")
                for position, name in enumerate(unit)
            ),
            "index",
            "value",
        )
    )
    tile_keys = ["block_a", "block_b", "shard"]
    tiles = repartition_for_sort(
        sharded_df, tile_keys, num_values * min(num_blocks, 2)
    ).groupBy(*tile_keys)
    moments = tiles.applyInPandas(_compute_shard_moments, to_ddl(_MOMENTS))
    correlations = _merge_moments(staged(moments)).where(F.col("pairs") >= min_pairs)
    for side in "ab":
        variable_names = variables.select(
            F.col("index").alias(side), F.col(variable).alias(f"variable_{side}")
        )
        correlations = correlations.join(variable_names, side)
    return correlations.select("variable_a", "variable_b", "pairs", "correlation")


def _compute_shard_moments(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    block_a, block_b, _ = key
    unit_ids = rows.groupby(
        [name for name in rows if name.startswith("unit_")], sort=False
    ).ngroup()
    variable_ids, col_indices = np.unique(rows["index"], return_inverse=True)
    matrix = np.full((unit_ids.max() + 1, len(variable_ids)), np.nan)
    matrix[unit_ids, col_indices] = rows["value"]
    is_present = ~np.isnan(matrix)
    block_ids = variable_ids // BLOCK_VARIABLES

    moments = [np.empty((0, len(_MOMENTS)))]
    for a in np.flatnonzero(block_ids == block_a):
        rows_with_a = np.flatnonzero(is_present[:, a])
        is_candidate = (block_ids == block_b) & (variable_ids > variable_ids[a])
        b, common_rows = np.nonzero((is_present[rows_with_a] & is_candidate).T)
        if len(b):
            paired_cols, offsets, n = np.unique(
                b, return_index=True, return_counts=True
            )
            stats = _compute_segment_moments(
                matrix[rows_with_a[common_rows], a],
                matrix[rows_with_a[common_rows], b],
                offsets,
                n,
            )
            moments.append(
                np.column_stack(
                    [
                        np.full(len(n), variable_ids[a]),
                        variable_ids[paired_cols],
                        n,
                        *stats,
                    ]
                )
            )
    moments_pdf = pd.DataFrame(np.concatenate(moments), columns=list(_MOMENTS))
    return moments_pdf.astype({"a": "int32", "b": "int32", "n": "int64"})


def _compute_segment_moments(
    x: np.ndarray, y: np.ndarray, offsets: np.ndarray, n: np.ndarray
) -> list[np.ndarray]:
    """Return the means, centred sums of products, minima and maxima of the segments starting at ``offsets``."""
    mean_x, mean_y = (np.add.reduceat(values, offsets) / n for values in (x, y))
    dx = x - np.repeat(mean_x, n)
    dy = y - np.repeat(mean_y, n)
    product_sums = [
        np.add.reduceat(product, offsets) for product in (dx * dx, dy * dy, dx * dy)
    ]
    extrema = [
        ufunc.reduceat(values, offsets)
        for values in (x, y)
        for ufunc in (np.minimum, np.maximum)
    ]
    return [mean_x, mean_y, *product_sums, *extrema]


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Merge per-shard moments around each pair's overall means. Both aggregations combine map-side."""
    n = F.col("n")
    overall_means = (
        (F.sum(n * F.col(f"mean_{side}")) / F.sum(n)).alias(f"centre_{side}")
        for side in "ab"
    )
    joined_df = join_summary(
        moments, moments.groupBy("a", "b").agg(*overall_means), ["a", "b"]
    )
    delta_a, delta_b = (
        F.col(f"mean_{side}") - F.col(f"centre_{side}") for side in "ab"
    )
    norm_a = F.sqrt(F.sum(F.col("ss_a") + n * delta_a * delta_a))
    norm_b = F.sqrt(F.sum(F.col("ss_b") + n * delta_b * delta_b))
    coefficient = F.try_divide(
        F.sum(F.col("ss_ab") + n * delta_a * delta_b), norm_a * norm_b
    )
    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    return joined_df.groupBy("a", "b").agg(
        F.sum(n).alias("pairs"),
        F.when(both_vary, clip(coefficient, -1.0, 1.0)).alias("correlation"),
    )
