"""Tests for product quantization against a pure-Python integer k-means reference."""

import hashlib
import math
import random
from collections import Counter

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    read_input_rows,
    with_conflicting_columns,
)
from yearbook.llm import queries, vector_codes
from yearbook.llm.vector_codes import fit_codebooks, load_codebooks, save_codebooks


def brute_force_quantize(
    vectors: list[list[float]],
    num_subspaces: int,
    num_centroids: int,
    num_iterations: int,
    scale: int = 256,
):
    """Return the codebooks and each vector's code and squared error. ``vectors`` must be sorted by ID."""
    subspace_dim = len(vectors[0]) // num_subspaces
    codebooks, codes, errors = [], [b""] * len(vectors), [0] * len(vectors)
    for start in range(0, num_subspaces * subspace_dim, subspace_dim):
        subvectors = [
            [math.floor(scale * x) for x in vector[start : start + subspace_dim]]
            for vector in vectors
        ]
        codebook = subvectors[:num_centroids]
        for remaining in range(num_iterations, -1, -1):
            nearest = [
                min(
                    (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), index)
                    for index, centroid in enumerate(codebook)
                )
                for subvector in subvectors
            ]
            for index in {index for _, index in nearest} if remaining else ():
                members = [
                    subvector
                    for subvector, (_, assigned_index) in zip(subvectors, nearest)
                    if assigned_index == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        codebooks.append(codebook)
        codes = [code + bytes([index]) for code, (_, index) in zip(codes, nearest)]
        errors = [error + distance for error, (distance, _) in zip(errors, nearest)]
    return codebooks, codes, errors


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


@pytest.mark.parametrize(
    ("parts", "entries", "rounds", "scale"),
    [(4, 8, 3, 256), (2, 200, 1, 3), (8, 5, 0, 16)],
)
def test_codes_and_codebooks_match_brute_force(
    spark, monkeypatch, parts, entries, rounds, scale
):
    monkeypatch.setattr(vector_codes, "SLICE_NUMBERS", 300)
    rng = random.Random(parts)
    # A third of the vectors are identical, which produces duplicate centroids and empty clusters.
    vectors = [
        [-0.3] * 8 if i % 3 == 0 else [rng.gauss(0, 0.4) for _ in range(8)]
        for i in range(300)
    ]
    df = table(spark, rng.sample(list(enumerate(vectors, -5)), 300)).coalesce(3)
    codebooks, codes, errors = brute_force_quantize(
        vectors, parts, entries, rounds, scale
    )
    fitted = fit_codebooks(df, parts, entries, rounds, scale)
    assert fitted.entries.tolist() == codebooks
    decoded_rows = fitted.decode(fitted.encode(df)).collect()
    assert_same_rows(
        [(row.vec_id, row.code, row.error) for row in decoded_rows],
        zip(range(-5, 295), codes, errors),
    )
    for row in decoded_rows:
        residuals = (
            math.floor(scale * original) - round(scale * decoded)
            for original, decoded in zip(row.embedding, row.decoded)
        )
        assert sum(residual * residual for residual in residuals) == row.error


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [-math.inf, *[0.0] * 9]),
    ]
    valid_rows = [
        (None, [2.0, 2.0, 2.0]),
        (7, [1.0]),
        (7, [-0.5, 0.5, 3.0]),
        (7, [1.0]),
        (9, []),
    ]
    df = with_conflicting_columns(table(spark, invalid_rows + valid_rows))
    fitted = fit_codebooks(df, parts=2, scale=1)
    assert fitted.entries.tolist() == [
        [[-1, 0], [1, 0], [1, 0], [0, 0], [2, 2]],
        [[3, 0], [0, 0], [0, 0], [0, 0], [2, 0]],
    ]
    result_df = fitted.decode(fitted.encode(df.withColumn("error", df["row"])))
    codes = [b"\4\4", b"\1\1", b"\0\0", b"\1\1", b"\3\1"]
    assert [(row.code, row.error) for row in result_df.collect()] == [
        (None, None)
    ] * 4 + [(code, 0) for code in codes]
    assert [row.decoded for row in result_df.collect()][3:6] == [
        None,
        [2, 2, 2, 0],
        [1, 0, 0, 0],
    ]
    assert_conflicting_columns_preserved(result_df)
    assert fitted.encode(table(spark, [(1, [0.0] * 5)])).first().code is None


@pytest.mark.parametrize("rows", [[], [(1, [0.5, -1.0]), (2, [0.25, 3.0]), (3, None)]])
def test_saved_codebooks_decode_saved_codes(spark, tmp_path, rows):
    fitted = fit_codebooks(table(spark, rows), parts=2, rounds=0, scale=4)
    path = f"{tmp_path}/codebooks.json"
    fitted.encode(table(spark, rows)).select("vec_id", "code").write.parquet(
        f"{tmp_path}/codes"
    )
    save_codebooks(spark, fitted, path)
    loaded = load_codebooks(spark, path)
    assert (
        sorted(
            map(
                tuple,
                loaded.decode(spark.read.parquet(f"{tmp_path}/codes"))
                .drop("code")
                .collect(),
            )
        )
        == rows
    )
    assert loaded.sha256() == fitted.sha256()
    with pytest.raises(FileExistsError):
        save_codebooks(spark, loaded, path)


def test_filtering_result_does_not_reevaluate_encode_udf(spark, capsys):
    df = table(spark, [(1, [1.0, 1.0]), (2, [1.0, 2.0]), (3, None)])
    lossy_df = (
        fit_codebooks(df, parts=2, entries=1, rounds=0, scale=1)
        .encode(df)
        .filter("error > 0")
    )
    lossy_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert lossy_df.select("vec_id", "error").collect() == [(2, 1)]


def test_huge_components_do_not_overflow(spark):
    df = table(spark, [(1, [1e300] * 4), (2, [-1e308] * 4)])
    errors = [
        row.error
        for row in fit_codebooks(df, parts=2, entries=1, rounds=0).encode(df).collect()
    ]
    assert errors[0] == 0 and errors[1] > 0.99 * 2**63


def test_handles_empty_tables_and_empty_vectors(spark):
    empty_codebooks = fit_codebooks(table(spark, []))
    empty_vector_df = table(spark, [(1, [])])
    assert empty_codebooks.sha256() == hashlib.sha256().hexdigest()
    assert (
        empty_codebooks.encode(table(spark, [])).collect() == []
        and empty_codebooks.encode(empty_vector_df).first().code is None
    )
    assert fit_codebooks(empty_vector_df, parts=2).encode(empty_vector_df).first()[
        2:
    ] == (b"\0\0", 0)
    with pytest.raises(ValueError):
        fit_codebooks(empty_vector_df, entries=257)


def test_compressed_vectors_query_matches_brute_force(spark, sample_dir, tmp_path):
    rows = sorted(
        read_input_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    for row in rows[::7]:
        row["label"] = None
    invalid_row = {"vec_id": -1, "embedding": [math.nan] * 64, "label": 1}
    embeddings_df = spark.createDataFrame(
        [invalid_row, *rows], queries.TABLE_SCHEMAS["embeddings"]
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    codebooks, codes, errors = brute_force_quantize(
        [row["embedding"] for row in rows], 16, 64, 2
    )
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    expected = [
        (row["vec_id"], code.hex(), error, error_by_label[row["label"]], digest)
        for row, code, error in zip(rows, codes, errors)
    ]
    assert_same_rows(
        queries.compressed_vectors(spark, str(tmp_path)).collect(), expected
    )
