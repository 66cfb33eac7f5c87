"""Tests for Hilbert-curve approximate nearest neighbour search against brute force."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import read_input_rows, with_conflicting_columns
from yearbook.llm import queries, vector_search
from yearbook.llm.hilbert import hilbert_index
from yearbook.llm.vector_search import find_nearest_neighbours


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")


def validate_and_compute_recall(
    neighbours, ids: np.ndarray, vectors: np.ndarray, k: int
) -> float:
    """Validate every score and the rank order, then return the mean recall@k."""
    vectors = vectors.astype(np.float32).astype(np.float64)
    recalls = []
    for query_id, rows in itertools.groupby(
        sorted(neighbours), lambda row: row.query_id
    ):
        rows, dot_products = (
            list(rows),
            np.cumsum(vectors * vectors[ids == query_id], axis=1)[:, -1],
        )
        scores = {
            vec_id: score
            for vec_id, score in zip(ids.tolist(), dot_products)
            if vec_id != query_id
        }
        assert [(row.rank, row.score) for row in rows] == [
            (i + 1, scores[row.vec_id]) for i, row in enumerate(rows)
        ]
        assert len(rows) == k and rows == sorted(
            rows, key=lambda row: (-row.score, row.vec_id)
        )
        exact_top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        recalls.append(len({row.vec_id for row in rows}.intersection(exact_top_k)) / k)
    assert len(recalls) == np.count_nonzero(ids % 20 == 0)
    return np.mean(recalls)


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_clustered_vectors_need_only_small_search_windows(spark, many_tasks, caplog):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(150, 24))[
        rng.integers(150, size=6000)
    ] + 0.2 * rng.normal(size=(6000, 24))
    corpus_df = table(spark, list(enumerate(vectors.tolist())))
    with caplog.at_level("INFO", vector_search.log.name):
        neighbours = find_nearest_neighbours(
            corpus_df, corpus_df.filter("vec_id % 20 = 0"), 10
        ).collect()
    assert validate_and_compute_recall(neighbours, np.arange(6000), vectors, 10) >= 0.9
    assert (
        next(
            record.args[0]
            for record in caplog.records
            if record.name == vector_search.log.name
        )
        < 600
    )


def test_recall_holds_for_queries_outside_calibration_sample(spark):
    vectors = (
        np.random.default_rng(2)
        .normal(size=(3000, 12))
        .astype(np.float32)
        .astype(np.float64)
    )
    corpus_df = table(spark, list(enumerate(vectors.tolist())))
    calibration_ids = set(
        vector_search._sample_vectors(corpus_df.toDF("id", "vector"), 256)[
            "id"
        ].to_pylist()
    )
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    exact_top_k = np.argsort(-dot_products, axis=1)[:, :10]
    holdout_rows = [
        row
        for row in find_nearest_neighbours(corpus_df, corpus_df, 10).collect()
        if row.query_id not in calibration_ids
    ]
    assert (
        len(holdout_rows) == 10 * (3000 - 256)
        and np.mean([row.vec_id in exact_top_k[row.query_id] for row in holdout_rows])
        >= 0.9
    )


def test_handles_duplicate_vectors_and_varying_norms(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 8)) * rng.lognormal(size=(1500, 1))
    vectors[::3] = 20 * vectors[0]
    monkeypatch.setattr(vector_search, "_BLOCK_VALUES", 8 * 32)
    corpus_df = table(spark, list(enumerate(vectors.tolist())))
    neighbours = find_nearest_neighbours(
        corpus_df, corpus_df.filter("vec_id % 20 = 0"), 5
    ).collect()
    assert validate_and_compute_recall(neighbours, np.arange(1500), vectors, 5) >= 0.9
    assert [row.vec_id for row in sorted(neighbours) if row.query_id == 60] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 2.0]),
        (3, [2.0]),
        (2, [0.0, 1.0]),
        (2, [0.0, 1.0]),
        (1, [-1.0, 0.0, 9.0]),
    ]
    corpus_df = with_conflicting_columns(
        table(spark, [*valid_rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)])
    )
    neighbours_df = find_nearest_neighbours(
        corpus_df, corpus_df.filter((F.col("vec_id") == 0) | (F.col("vec_id") >= 10))
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]
    single_row_df = table(spark, valid_rows[:1])
    for candidates_df, queries_df in (
        (corpus_df.limit(0), corpus_df),
        (corpus_df, corpus_df.limit(0)),
        (single_row_df, single_row_df),
    ):
        result_df = find_nearest_neighbours(candidates_df, queries_df)
        assert result_df.collect() == [] and result_df.dtypes == neighbours_df.dtypes


def test_similar_vectors_query_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    ids, vectors = zip(
        *(
            (row["vec_id"], row["embedding"])
            for row in read_input_rows(data_dir, "embeddings")
        )
    )
    assert (
        validate_and_compute_recall(
            queries.similar_vectors(spark, data_dir).collect(),
            np.array(ids),
            np.array(vectors),
            20,
        )
        >= 0.9
    )
