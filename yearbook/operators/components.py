"""Connected components for grouping records that are linked directly or transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.operators.rows import distinct_combinations, filter_not_null
from yearbook.operators.skew import join_summary
from yearbook.sources.scratch import checkpoint


def connected_components(df: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Group nodes that share a non-null ``link_col`` value, directly or transitively.

    Returns each distinct non-null node with its ``group`` (the component's minimum node) and
    ``group_size``. Nodes that share a link get an edge to their minimum node rather than pairwise edges.
    """
    node_links = checkpoint(
        distinct_combinations(filter_not_null(df, node_col), [node_col, link_col])
    )
    shared_links = (
        node_links.groupBy(link_col)
        .agg(F.min(node_col).alias("low"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = join_summary(node_links, shared_links, link_col).select(
        F.col(node_col).alias("high"), "low"
    )
    star_edges = contract_edges(edges)
    component_sizes = star_edges.groupBy(F.col("low").alias("group")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    components = (
        distinct_combinations(node_links, [node_col])
        .join(star_edges, F.col(node_col) == F.col("high"), "left")
        .select(node_col, F.coalesce("low", node_col).alias("group"))
    )
    return (
        join_summary(components, component_sizes, "group", "left")
        .select(node_col, "group", "group_size")
        .fillna(1, ["group_size"])
    )


def contract_edges(edges: DataFrame) -> DataFrame:
    """Contract ``high`` to ``low`` edges until each one points to its component's minimum node.

    Every other node then appears as ``high`` in exactly one row. Self-loops and duplicate edges are ignored.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which shorten paths geometrically and never increase the edge count.
    """
    edges = checkpoint(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return join_summary(edges, min_neighbours, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_summary(edges, min_neighbours, "high")
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with a single outgoing edge or a root with only incoming edges."""
    endpoints = edges.select(
        F.posexplode(F.array("high", "low")).alias("is_low", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.min("is_low").alias("only_low")
    )
    return degrees.filter((F.col("only_low") == 0) & (F.col("edges") > 1)).isEmpty()
