"""Approximate maximum inner product search using shifted space-filling curves.

Corpus rows and queries are sorted together along several Hilbert curves using Spark's range partitioning. Each
query is scored against the rows within a window around its position on every curve, and the top candidates
from all windows are merged and ranked. The window radius is calibrated from the data: exact neighbours are
computed by brute force for a sample of queries, and the radius is set to reach the target recall on them.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearbook.llm.batches import concat_ranges, find_run_starts
from yearbook.llm.hilbert import HilbertCurves
from yearbook.operators.ranking import top_n_per_group
from yearbook.operators.skew import join_summary
from yearbook.sources.scratch import create_local_df, staged, workspace

log = logging.getLogger(__name__)

_SCORES = "query_id bigint, vec_id bigint, score double"
# Per-task memory limits: vector components in a block's rows or queries, and scores held at once.
_BLOCK_VALUES, _SCORE_VALUES = 1 << 19, 1 << 21
_LEAST_BLOCK = 256
_CELL = ["curve", "block"]


def find_nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    curves: int = 8,
    recall: float = 0.96,
    sample_rows: int = 256,
    seed: int = 0,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k``, excluding its own id: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the inner product of the original vectors in double precision, and ties go to the
    smaller id. ``sample_rows`` caps both the rows used to fit the curves and the queries used to calibrate
    the window for ``recall``. Vectors without structure need windows that cover much of the corpus.

    Rows and queries are excluded if the id is null, or if the vector is null, zero or contains a null or
    non-finite component. Short vectors are zero-padded. Duplicate ids are resolved by keeping the greatest
    vector. A query matches all rows if there are fewer than ``k``. Other columns are ignored.
    Empty input returns no rows.
    """
    spark = corpus.sparkSession
    with workspace(spark) as stage:
        # Among identical vectors, only the k + 1 smallest ids can appear in any top k, so pruning the rest is lossless.
        rows = stage(
            top_n_per_group(
                _clean_vectors(corpus, vec_id, vector), ["vector"], ["id"], k + 1
            ).drop("position")
        )
        queries_df = stage(_clean_vectors(queries, vec_id, vector))
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        count, width, max_norm = rows.agg(
            F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(squared_norm))
        ).first()
        sample_queries = _sample_vectors(queries_df, sample_rows)
        if not count or not len(sample_queries):
            return create_local_df(
                spark,
                [],
                {
                    "query_id": "bigint",
                    "rank": "int",
                    "vec_id": "bigint",
                    "score": "double",
                },
            )

        width = max(width, queries_df.agg(F.max(F.size("vector"))).first()[0])
        hilbert_curves = HilbertCurves.fit(
            _to_matrix(_sample_vectors(rows, sample_rows)["vector"], width),
            max_norm,
            curves,
            seed,
        )
        positions_df = stage(
            _compute_curve_positions(
                stage(_compute_bucketed_keys(rows, queries_df, hilbert_curves, width)),
                count,
            )
        )
        radius = max(
            k + 1,
            _calibrate_window_radius(
                positions_df, _brute_force_top_k(rows, sample_queries, k, width), recall
            ),
        )
        log.info(
            "windows of %d of %d rows to each side hold %.0f%% of the sampled answers",
            radius,
            count,
            100 * recall,
        )
        return staged(
            _rank_top_k(
                _scan_windows(
                    rows, queries_df, positions_df, radius, k, width
                ).distinct(),
                k,
            )
        )


def _clean_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    renamed_df = df.select(
        F.col(vec_id).cast("bigint").alias("id"), F.col(vector).alias("vector")
    )
    all_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_df = renamed_df.filter(
        F.isnotnull("id") & all_finite & F.exists("vector", lambda value: value != 0)
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _sample_vectors(vectors: DataFrame, rows: int) -> pa.Table:
    return vectors.orderBy(F.xxhash64("id"), "id").limit(rows).toArrow()


def _compute_bucketed_keys(
    rows: DataFrame, queries_df: DataFrame, hilbert_curves: HilbertCurves, width: int
) -> DataFrame:
    """Compute each row's and query's Hilbert ``key`` on every ``curve``, with its partition id in ``range``."""

    def explode_keys(vectors: DataFrame, is_row: int) -> DataFrame:
        @F.arrow_udf("array<bigint>")
        def compute_keys(batch: pa.Array) -> pa.Array:
            keys = hilbert_curves.keys(_to_matrix(batch, width), as_query=not is_row)
            return pa.ListArray.from_arrays(
                np.arange(0, keys.size + 1, keys.shape[1], np.int32), keys.ravel()
            )

        return vectors.select(
            "id",
            F.lit(is_row).alias("is_row"),
            F.posexplode(compute_keys("vector")).alias("curve", "key"),
        )

    keys_df = explode_keys(rows, 1).union(explode_keys(queries_df, 0))
    return keys_df.repartitionByRange("curve", "key", "is_row", "id").withColumn(
        "range", F.spark_partition_id()
    )


def _compute_curve_positions(keys_df: DataFrame, count: int) -> DataFrame:
    """Count the corpus rows preceding each row and query on each curve. Collects one count per partition."""
    partition_sizes = sorted(keys_df.groupBy("range").agg(F.sum("is_row")).collect())
    offsets = zip(
        (index for index, _ in partition_sizes),
        accumulate((size for _, size in partition_sizes), initial=0),
    )
    offsets_df = create_local_df(
        keys_df.sparkSession, offsets, {"range": "int", "first": "bigint"}
    )
    window = Window.partitionBy("range").orderBy("curve", "key", "is_row", "id")
    running_count = F.sum("is_row").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    position = (
        F.col("first")
        + running_count
        - F.col("is_row")
        - F.col("curve").cast("bigint") * count
    )
    return keys_df.join(F.broadcast(offsets_df), "range").select(
        "id", "is_row", "curve", position.alias("place")
    )


def _brute_force_top_k(
    rows: DataFrame, sample_queries: pa.Table, k: int, width: int
) -> DataFrame:
    """Return the exact top ``k`` rows for each query in a bounded sample."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _local_top_k(batch, sample_queries, k, width).to_batches()

    return _rank_top_k(rows.mapInArrow(score_batches, _SCORES), k)


def _calibrate_window_radius(
    positions_df: DataFrame, ground_truth_df: DataFrame, recall: float
) -> int:
    """Return the window radius needed to reach ``recall`` on ``ground_truth_df``, which must be small enough to broadcast."""

    def select_positions(is_row: int, id_col: str, position_col: str) -> DataFrame:
        return (
            positions_df.filter(F.col("is_row") == is_row)
            .select("id", "curve", "place")
            .toDF(id_col, "curve", position_col)
        )

    query_positions_df = select_positions(0, "query_id", "origin").join(
        F.broadcast(ground_truth_df), "query_id"
    )
    pairs_df = select_positions(1, "vec_id", "target").join(
        F.broadcast(query_positions_df), ["vec_id", "curve"]
    )
    gaps_df = pairs_df.groupBy("query_id", "vec_id").agg(
        F.min(F.abs(F.col("target") - F.col("origin"))).alias("gap")
    )
    return math.ceil(gaps_df.agg(F.percentile("gap", recall)).first()[0] or 0)


def _scan_windows(
    rows: DataFrame,
    queries_df: DataFrame,
    positions_df: DataFrame,
    radius: int,
    k: int,
    width: int,
) -> DataFrame:
    """Return each query's top ``k`` rows from every block that its windows overlap.

    Hot blocks are salted to limit skew: their rows are replicated per ``lane`` and their queries hashed across lanes.
    """
    capacity = max(_BLOCK_VALUES // width, 1)
    block_size = min(max(radius // 2, _LEAST_BLOCK), capacity)
    first_block, last_block = (
        F.floor(F.greatest(F.col("place") + offset, F.lit(0)) / block_size)
        for offset in (-radius, radius)
    )
    row_blocks_df = positions_df.filter("is_row = 1").select(
        "id", "curve", F.floor(F.col("place") / block_size).alias("block")
    )
    query_blocks_df = positions_df.filter("is_row = 0").select(
        "id", "curve", F.explode(F.sequence(first_block, last_block)).alias("block")
    )
    salt_counts_df = query_blocks_df.groupBy(*_CELL).agg(
        F.ceil(F.count("*") / capacity).alias("lanes")
    )
    row_blocks_df = join_summary(row_blocks_df, salt_counts_df, _CELL).withColumn(
        "lane", F.explode(F.sequence(F.lit(1), "lanes"))
    )
    query_blocks_df = join_summary(query_blocks_df, salt_counts_df, _CELL).withColumn(
        "lane", F.pmod(F.xxhash64("id"), F.col("lanes")) + 1
    )

    def group_by_salted_block(vectors: DataFrame, blocks_df: DataFrame):
        blocks_by_id_df = blocks_df.groupBy("id").agg(
            F.collect_list(F.struct(*_CELL, "lane")).alias("cells")
        )
        return (
            vectors.join(blocks_by_id_df, "id")
            .select("id", "vector", F.inline("cells"))
            .groupBy(*_CELL, "lane")
        )

    def score_block(block_rows: pa.Table, block_queries: pa.Table) -> pa.Table:
        return _local_top_k(block_rows, block_queries, k, width)

    return (
        group_by_salted_block(rows, row_blocks_df)
        .cogroup(group_by_salted_block(queries_df, query_blocks_df))
        .applyInArrow(score_block, _SCORES)
    )


def _local_top_k(
    rows: pa.Table | pa.RecordBatch, queries: pa.Table, k: int, width: int
) -> pa.Table:
    """Return the top ``k`` of ``rows`` for each of ``queries``, computed in memory.

    A matrix product selects the candidates. Its rounding error depends on a vector's position in the matrix, so
    candidates are rescored one dimension at a time, which gives a pair the same score in every block.
    """
    row_ids = np.asarray(rows["id"])
    query_ids = np.asarray(queries["id"])
    row_matrix_t = _to_matrix(rows["vector"], width).T.copy()
    query_matrix = _to_matrix(queries["vector"], width)
    results = [(query_ids[:0], row_ids[:0], np.empty(0))]
    batch_size = _SCORE_VALUES // max(len(row_ids), 1) + 1
    effective_k = min(k, len(row_ids))
    for start in range(0, len(query_ids) if effective_k else 0, batch_size):
        batch_ids = query_ids[start : start + batch_size]
        batch_vectors = query_matrix[start : start + batch_size]
        approx_scores = batch_vectors @ row_matrix_t
        approx_scores[batch_ids[:, None] == row_ids] = -np.inf
        tolerance = (
            1e-12 * np.abs(batch_vectors).sum(axis=1) * np.abs(row_matrix_t).max()
        )
        threshold = (
            np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k]
            - tolerance
        )
        query_indices, row_indices = np.nonzero(
            (approx_scores >= threshold[:, None]) & (approx_scores > -np.inf)
        )
        exact_scores = np.zeros(len(query_indices))
        for query_components, row_components in zip(batch_vectors.T, row_matrix_t):
            exact_scores += (
                query_components[query_indices] * row_components[row_indices]
            )
        group_starts = find_run_starts(query_indices)
        top_k_positions = concat_ranges(
            group_starts,
            np.minimum(np.diff(group_starts, append=len(query_indices)), k),
        )
        top_k = np.lexsort((row_ids[row_indices], -exact_scores, query_indices))[
            top_k_positions
        ]
        results.append(
            (
                batch_ids[query_indices[top_k]],
                row_ids[row_indices[top_k]],
                exact_scores[top_k],
            )
        )
    return pa.table(
        [np.concatenate(chunks) for chunks in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _rank_top_k(scores_df: DataFrame, k: int) -> DataFrame:
    top_k_df = top_n_per_group(scores_df, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k_df.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = np.asarray(pc.list_flatten(vectors))
    return matrix
