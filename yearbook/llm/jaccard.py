"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Compute shingle document frequencies over the corpus (``shingles``). Documents with too many unique
   shingles cannot link to anything and are pruned; the rest are assigned a prefix level (``prefixes``).
2. Collapse documents that differ only in their unique shingles, such as copies or pages generated from
   one template, into a single representative set.
3. Linked sets share a prefix shingle. Each such shingle picks one set containing it as its anchor, and a set
   is assigned to the group of each anchor in its prefix: a few groups per set, versus hundreds of shingles.
4. Split groups into blocks. Within each block, match prefixes and verify candidates, then contract the resulting
   spanning trees into connected components. A few sets are replicated to a second block to connect the blocks
   of a large near-duplicate cluster, so the work up to this point is proportional to the number of sets.
5. In multi-block groups, join the sets outside the largest component with all other sets, in bounded
   tiles of two blocks. Sets already known to be connected are never compared.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.llm import prefixes
from yearbook.llm.batches import sanitize_text
from yearbook.llm.columns import unpack_row, pack_row
from yearbook.llm.shingles import map_with_document_frequencies
from yearbook.operators.components import contract_edges
from yearbook.operators.skew import join_summary
from yearbook.session import setting
from yearbook.sources.scratch import staged, workspace

BLOCK_SHINGLES = 1 << 18
# Minimum weight of a set, in shingles, so that the number of sets per block is also bounded.
_LEAST_WEIGHT = 512
# One in this many sets is replicated to a second block, and each block receives replicas from this many blocks.
_SETS_PER_VISITOR, _VISITING_BLOCKS = 32, 8
# Makes Spark delete a step's shuffle files as soon as its result is materialized.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    *,
    count_links: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and, with ``count_links``, ``n_links``.

    Two documents are linked if their ``width``-word shingle sets have a Jaccard similarity of at least
    ``percent`` percent. The component id is the lowest id in the connected component. No link is missed,
    barring a 64-bit hash collision within a pair. Finding components needs only spanning links, whereas counting
    all links among n distinct sets takes O(n^2) steps, distributed over tiles of ``block_shingles`` squared.

    Null, empty and blank texts have no shingles and no links. Long texts are never truncated. Rows with the
    same id and text are deduplicated; an id with several texts gets one row per text. A row with a null id
    has no links and a null component. Empty input returns no rows. Other columns are ignored.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("the width must be positive, and the percentage from 1 to 100")
    spark = docs.sparkSession
    texts = docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), sanitize_text(text).alias("text")
    )
    with workspace(spark) as stage, setting(spark, _FREE_SHUFFLES, "true"):
        profiles = stage(
            map_with_document_frequencies(
                texts,
                width,
                partial(prefixes.profiles, percent=percent),
                prefixes.PROFILE_SCHEMA,
            )
        )
        candidates = profiles.filter(F.isnotnull("likeness"))
        sets = stage(_select_representatives(candidates))
        members = stage(_explode_prefix_anchors(sets, percent))
        if count_links:
            tiles = _build_pairwise_tiles(
                members.withColumn("settled", F.lit(False)), block_shingles
            )
            links = stage(_links(sets, tiles, percent, counting=True))
            roots = contract_edges(_links_to_edges(links))
        else:
            links, roots = _build_spanning_links(
                sets, members, percent, block_shingles, stage
            )

        n_shared = F.col("n_shared")
        copies_are_linked = 100 * n_shared >= percent * (2 * F.col("size") - n_shared)
        n_links = F.coalesce("links", F.lit(0)) + F.when(
            copies_are_linked, F.col("copies") - 1
        ).otherwise(0)
        set_results = (
            sets.join(
                links.groupBy("number").agg(F.sum("links").alias("links")),
                "number",
                "left",
            )
            .join(roots, F.col("doc_id") == F.col("high"), "left")
            .select(
                "likeness",
                F.coalesce("low", "doc_id").alias("root"),
                n_links.alias("n_links"),
            )
        )
        component_id = F.when(F.col("n_links") > 0, F.col("root")).otherwise(
            F.col("doc_id")
        )
        candidate_results = join_summary(candidates, set_results, "likeness").select(
            "doc_id", "size", component_id, "n_links"
        )
        singletons = profiles.filter(F.isnull("likeness")).select(
            "doc_id", "size", "doc_id", F.lit(0)
        )
        result = candidate_results.union(singletons).toDF(
            "doc_id", "n_shingles", "component_id", "n_links"
        )
        return staged(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the lowest id in each ``jaccard_join`` component, with all input columns.

    Ids are treated as unique keys: among rows that share an id, only the one whose text sorts last is kept, even
    if the texts are unrelated. All rows with a null id are kept. Empty input returns no rows.
    """
    components = jaccard_join(docs, width, percent, doc_id=doc_id, text=text)
    duplicate_ids = staged(
        components.filter(F.col("doc_id") != F.col("component_id")).select(
            F.col("doc_id").alias("id")
        )
    )
    packed_rows = docs.select(pack_row(), F.col(doc_id).cast("bigint").alias("id"))
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(F.col("row")[text].desc())
    )
    first_per_id = (
        packed_rows.filter(F.isnotnull("id"))
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    deduplicated = first_per_id.join(duplicate_ids, "id", "left_anti")
    return unpack_row(
        deduplicated.select("row").union(
            packed_rows.filter(F.isnull("id")).select("row")
        )
    )


def _select_representatives(candidates: DataFrame) -> DataFrame:
    """Return one numbered set per ``likeness`` key, with its lowest id and ``copies`` count, as a singleton component."""
    sets = candidates.groupBy("likeness").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        *(
            F.first(name, ignorenulls=True).alias(name)
            for name in ("size", "level", "shared")
        ),
    )
    derived_cols = {
        "n_shared": F.size("shared"),
        "number": F.monotonically_increasing_id(),
        "component": F.col("doc_id"),
    }
    return sets.withColumns(derived_cols)


def _build_spanning_links(
    sets: DataFrame,
    members: DataFrame,
    percent: int,
    block_shingles: int,
    stage: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return links that span every component, with at least one per linked set, and their contraction to roots."""
    block_counts = members.groupBy("anchor").agg(
        F.ceil(F.sum("weight") / block_shingles).alias("blocks")
    )
    members = stage(join_summary(members, block_counts, "anchor"))
    links = stage(_links(sets, _build_spanning_tiles(members), percent))
    roots = contract_edges(_links_to_edges(links))

    sets = sets.join(roots, F.col("doc_id") == F.col("high"), "left")
    sets = sets.withColumn("component", F.coalesce("low", "doc_id")).drop("high", "low")
    multi_block_members = stage(
        members.filter("blocks > 1")
        .drop("blocks")
        .join(sets.select("number", "component"), "number")
    )
    if multi_block_members.isEmpty():
        return links, roots
    component_weights = multi_block_members.groupBy("anchor", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest_components = component_weights.groupBy("anchor").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest")
    )
    multi_block_members = join_summary(
        multi_block_members, largest_components, "anchor"
    ).withColumn("settled", F.col("component") == F.col("largest"))
    additional_links = stage(
        _links(
            sets,
            _build_pairwise_tiles(stage(multi_block_members), block_shingles),
            percent,
        )
    )
    return links.union(additional_links), contract_edges(
        roots.unionByName(_links_to_edges(additional_links))
    )


def _build_spanning_tiles(members: DataFrame) -> DataFrame:
    """Build one self-join tile per block. Replicated sets connect the blocks in a shallow tree rooted at block 0."""
    primary_block = F.pmod(F.xxhash64("number", "anchor"), F.col("blocks"))
    is_replicated = (
        F.pmod(F.xxhash64("anchor", "number"), F.lit(_SETS_PER_VISITOR)) == 0
    ) & (primary_block > 0)
    target_blocks = F.when(
        is_replicated, F.array(primary_block, F.floor(primary_block / _VISITING_BLOCKS))
    ).otherwise(F.array(primary_block))
    assignments = members.select(
        "number",
        "anchor",
        F.explode(target_blocks).alias("block"),
        (F.col("blocks") == 1).alias("whole"),
    )
    return assignments.withColumns(
        {"first_partner": F.col("block"), "last_partner": F.col("block")}
    )


def _build_pairwise_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles covering every pair in a group, unless both members are ``settled``. Unsettled blocks come first."""

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / block_shingles
        )

    is_settled = F.col("settled")
    member_hash = F.xxhash64("number", "anchor")
    block_counts = members.groupBy("anchor").agg(
        count_blocks(~is_settled).alias("open"),
        count_blocks(is_settled).alias("closed"),
    )
    return join_summary(members, block_counts.filter("open > 0"), "anchor").select(
        "number",
        "anchor",
        F.when(is_settled, F.col("open") + F.pmod(member_hash, "closed"))
        .otherwise(F.pmod(member_hash, "open"))
        .alias("block"),
        F.lit(True).alias("whole"),
        F.lit(0).alias("first_partner"),
        (F.col("open") + F.when(is_settled, 0).otherwise(F.col("closed")) - 1).alias(
            "last_partner"
        ),
    )


def _links(
    sets: DataFrame, tiles: DataFrame, percent: int, counting: bool = False
) -> DataFrame:
    """Find links by running ``prefixes.link_tile`` on each set's ``block`` paired with each of its partner blocks.

    An anchor is ``whole`` if these tiles fully resolve its group, so that other anchors can rely on its results.
    """
    tiles_by_set = tiles.groupBy("number").agg(
        F.collect_list(
            F.struct("anchor", "block", "first_partner", "last_partner")
        ).alias("places"),
        F.collect_set(F.when(F.col("whole"), F.col("anchor"))).alias("anchors"),
    )
    passthrough_cols = [
        "number",
        "doc_id",
        "component",
        "size",
        "copies",
        "level",
        "shared",
        "anchors",
    ]
    tile_rows = (
        sets.join(tiles_by_set, "number")
        .select(*passthrough_cols, F.inline("places"))
        .select(
            *passthrough_cols,
            "anchor",
            "block",
            F.explode(F.sequence("first_partner", "last_partner")).alias("partner"),
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )

    def find_tile_links(key: tuple, tile: pa.Table) -> pa.Table:
        return prefixes.link_tile(
            *(part.as_py() for part in key), tile, percent, counting
        )

    return tile_rows.groupBy("anchor", "low", "high").applyInArrow(
        find_tile_links, prefixes.LINKS_SCHEMA
    )


def _links_to_edges(links: DataFrame) -> DataFrame:
    return links.select(F.col("doc_id").alias("high"), F.col("root").alias("low"))


def _explode_prefix_anchors(sets: DataFrame, percent: int) -> DataFrame:
    """Return a (``number``, ``weight``, ``anchor``) row for each set and each anchor in its shortest prefix.

    The first shingle shared by two linked sets is in that prefix of both, and also in the smaller set's even
    shorter indexing prefix, which assumes partners of at least its own size. Only those shingles get an anchor:
    of the sets containing the shingle, the one with the fewest unique shingles, as the likeliest group centre.
    """

    def prefix_length(numerator: int, denominator: int) -> Column:
        return F.col("n_shared") + 1 - F.ceil(F.col("size") * numerator / denominator)

    n_unique = F.least(F.col("size") - F.col("n_shared"), F.lit(127))
    postings = sets.select(
        "number",
        F.greatest("n_shared", F.lit(_LEAST_WEIGHT)).alias("weight"),
        (
            F.shiftleft(n_unique, 56) + F.shiftrightunsigned(F.xxhash64("likeness"), 8)
        ).alias("name"),
        prefix_length(2 * percent, 100 + percent).alias("inner"),
        F.posexplode(
            F.slice("shared", 1, prefix_length(percent, 100).cast("int"))
        ).alias("position", "shingle"),
    )
    anchor = F.min(F.when(F.col("position") < F.col("inner"), F.col("name")))
    anchors = postings.groupBy("shingle").agg(
        anchor.alias("anchor"), F.count("*").alias("holders")
    )
    anchored_postings = join_summary(
        postings, anchors.filter("holders > 1 AND anchor IS NOT NULL"), "shingle"
    )
    return anchored_postings.select("number", "weight", "anchor").distinct()
