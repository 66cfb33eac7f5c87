"""Exact k-nearest-neighbour search for low-dimensional data, without a cross join."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.operators.ranking import add_surrogate_key, top_n_per_group
from yearbook.operators.skew import join_summary
from yearbook.sources.scratch import checkpoint

_BLOCK_ROWS = 4096
# Per-axis resolution of the Z-order curve and the grids, close to the full precision of a double.
_BITS = 48


def nearest_neighbours(
    df: DataFrame, key: str, coordinates: Sequence[str], count: int
) -> DataFrame:
    """Find each point's ``count`` nearest other points by Euclidean distance, breaking ties by key.

    Returns ``key``, a 1-based ``position``, ``neighbour`` and ``distance``. Keys must be unique and
    coordinates finite. The search runs once per distinct location, in two steps:

    1. Use adjacent points on a Z-order curve to compute, for each location, a search radius that is
       guaranteed to contain enough neighbours.
    2. Join each location to the few grid cells its radius overlaps, with a cell width close to the
       radius. Dense areas use fine grids and outliers use coarse ones. The join key includes the
       Z-order block, so a cell containing an entire dense cluster is still split across tasks.
    """
    num_candidates = count + 1
    points = checkpoint(
        df.select(F.col(key).alias("id"), F.array(*coordinates).alias("at"))
    )
    # Among points at the same location, only the first count + 1 by key can be selected as neighbours.
    candidates = top_n_per_group(points, ["at"], ["id"], num_candidates)
    axes = range(len(coordinates))
    total, min_coords, max_coords = candidates.agg(
        F.count("*"),
        F.array(*(F.min(F.col("at")[axis]) for axis in axes)),
        F.array(*(F.max(F.col("at")[axis]) for axis in axes)),
    ).first()
    if total == 0:
        min_coords = max_coords = [0.0 for _ in axes]
    with_radius_df = checkpoint(
        _with_search_radius(candidates, num_candidates, total, min_coords, max_coords)
    )
    max_abs_coord = max(1.0, *map(abs, min_coords), *map(abs, max_coords))
    nearest_df = top_n_per_group(
        _find_within_radius(with_radius_df, axes, max_abs_coord),
        ["at"],
        ["distance", "neighbour"],
        num_candidates,
    )
    neighbours_df = join_summary(points, nearest_df.drop("position"), "at").filter(
        F.col("id") != F.col("neighbour")
    )
    return top_n_per_group(
        neighbours_df, ["id"], ["distance", "neighbour"], count
    ).select(F.col("id").alias(key), "position", "neighbour", "distance")


def _with_search_radius(
    candidates: DataFrame,
    num_candidates: int,
    total: int,
    min_coords: Sequence[float],
    max_coords: Sequence[float],
) -> DataFrame:
    """Add a ``radius`` to each location's first point, covering ``num_candidates`` points (or all, if fewer)."""
    z_indexed_df = candidates.withColumn("z", _z_order(min_coords, max_coords))
    ordered_df = add_surrogate_key(
        z_indexed_df, ["z", "at", "id"], "row", start=0, data_type="bigint"
    )
    # Merge the remainder into the last block so that every block has enough rows to compute a radius.
    block_rows = max(_BLOCK_ROWS, num_candidates)
    block = F.least(
        F.floor(F.col("row") / block_rows), F.lit(max(total // block_rows - 1, 0))
    )
    window = (
        Window.partitionBy(block)
        .orderBy("row")
        .rowsBetween(-2 * num_candidates, 2 * num_candidates)
    )
    distances = F.transform(
        "nearby",
        lambda other: _euclidean_distance(F.col("at"), other, range(len(min_coords))),
    )
    radius = F.array_max(F.slice(F.array_sort(distances), 1, num_candidates))
    return ordered_df.withColumn("nearby", F.collect_list("at").over(window)).select(
        "id",
        "at",
        block.alias("stretch"),
        F.when(F.col("position") == 1, radius).alias("radius"),
    )


def _find_within_radius(
    points: DataFrame, axes: range, max_abs_coord: float
) -> DataFrame:
    """For each location with a radius, return every ``neighbour`` within it and its ``distance``."""
    # Cell widths are powers of two, with a lower bound that keeps cell indices from overflowing.
    min_width = 2.0 ** (math.ceil(math.log2(max_abs_coord)) - _BITS)
    width = F.pow(2.0, F.ceil(F.log2(F.greatest("radius", F.lit(min_width)))))
    queries = points.filter(F.col("radius").isNotNull()).select(
        "at", "radius", width.alias("width")
    )
    widths = [row.width for row in queries.select("width").distinct().collect()]

    def to_cell_index(value: Column) -> Column:
        return F.floor(value / F.col("width"))

    padded_radius = F.col("radius") + F.col("width") / 64
    for axis in axes:
        centre = F.col("at")[axis]
        queries = queries.withColumn(
            f"cell_{axis}",
            F.explode(
                F.sequence(
                    to_cell_index(centre - padded_radius),
                    to_cell_index(centre + padded_radius),
                )
            ),
        )
    grid_points = points.select(
        F.col("id").alias("neighbour"),
        F.col("at").alias("other"),
        "stretch",
        F.explode(F.lit(widths).cast("array<double>")).alias("width"),
    ).withColumns(
        {f"cell_{axis}": to_cell_index(F.col("other")[axis]) for axis in axes}
    )
    cell_keys = ["width", *(f"cell_{axis}" for axis in axes)]
    return (
        join_summary(
            queries, grid_points.select(*cell_keys, "stretch").distinct(), cell_keys
        )
        .join(grid_points, [*cell_keys, "stretch"])
        .withColumn("distance", _euclidean_distance(F.col("at"), F.col("other"), axes))
        .filter(F.col("distance") <= F.col("radius"))
        .select("at", "neighbour", "distance")
    )


def _z_order(min_coords: Sequence[float], max_coords: Sequence[float]) -> Column:
    """Build a string sort key for the Z-order curve, with one character per bit position of the coordinates."""
    extent = max(high - low for low, high in zip(min_coords, max_coords)) or 1.0
    quantized_coords = [
        F.floor((F.col("at")[axis] - low) / extent * (2**_BITS - 1))
        for axis, low in enumerate(min_coords)
    ]

    def interleave_bits(bit: Column) -> Column:
        return F.char(
            sum(
                (
                    F.bit_get(coord, bit) * 2**axis
                    for axis, coord in enumerate(quantized_coords)
                ),
                F.lit(ord("0")),
            )
        )

    return F.array_join(
        F.transform(F.sequence(F.lit(_BITS - 1), F.lit(0)), interleave_bits), ""
    )


def _euclidean_distance(left: Column, right: Column, axes: range) -> Column:
    diffs = [left[axis] - right[axis] for axis in axes]
    return F.sqrt(
        reduce(lambda total, diff: total + diff * diff, diffs[1:], diffs[0] * diffs[0])
    )
