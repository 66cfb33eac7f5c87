"""Test each stage of the corpus pipeline on a synthetic corpus with known toxic and duplicate documents."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_toxic_text,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from yearbook.llm.queries import read_table
from yearbook.sources.scratch import staged

CLEAN_DOCS = {doc_id: prose(doc_id) for doc_id in range(240)}
TOXIC_DOCS = {doc_id: make_toxic_text(doc_id) for doc_id in range(300, 380)}
EXACT_DUPLICATE_DOCS = {
    400: CLEAN_DOCS[1].replace(" ", "", 3),
    401: CLEAN_DOCS[2],
    402: None,
    403: "",
}
NEAR_DUPLICATE_DOCS = {
    500: replace_random_words(CLEAN_DOCS[3], 1, 1),
    501: replace_random_words(CLEAN_DOCS[3], 1, 2),
}
ODD = {600: " ", 601: prose(601, 100_000)}


def write_tables(data_dir, rows: list[tuple]) -> str:
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    nulls = pa.nulls(len(rows), pa.string())
    columns = {
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": nulls,
        "n_chars": ids,
    }
    sources = pa.array(
        [None if i % 5 == 0 else f"s{i % 2}" for i in range(len(rows))], pa.string()
    )
    pq.write_table(
        pa.table({"doc_id": ids, "source": sources, **columns}),
        data_dir / "documents.parquet",
    )
    toxic = pa.array([doc_id in TOXIC_DOCS for doc_id, _ in rows], pa.bool_()).cast(
        pa.int32()
    )
    pq.write_table(
        pa.table({"doc_id": ids, "quality": toxic, "toxic": toxic}),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    rows = [
        *(
            CLEAN_DOCS | TOXIC_DOCS | EXACT_DUPLICATE_DOCS | NEAR_DUPLICATE_DOCS | ODD
        ).items(),
        (4, CLEAN_DOCS[4]),
        (None, prose(700)),
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("corpus"), rows)
    docs = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = staged(stage(spark, docs, data_dir))
    return results


@pytest.mark.parametrize(
    ("stage", "kept", "repeats"),
    [
        ("toxicity", CLEAN_DOCS | EXACT_DUPLICATE_DOCS | NEAR_DUPLICATE_DOCS | ODD, 1),
        ("exact_dedup", CLEAN_DOCS | NEAR_DUPLICATE_DOCS | ODD, 0),
        ("jaccard_join", CLEAN_DOCS | ODD, 0),
    ],
)
def test_each_filter_drops_only_expected_documents(outputs, stage, kept, repeats):
    ids = [row.doc_id for row in outputs[stage].select("doc_id").collect()]
    assert set(ids) == {*kept, None} and len(ids) == len(set(ids)) + repeats


def test_intermediate_stages_preserve_input_columns(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[name].columns == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            *CONFLICTING_COLUMNS,
        ]


def test_bpe_stage_encodes_source_mix_output(outputs, library_encode):
    expected = [
        (row.doc_id or -1, library_encode(row.text))
        for row in outputs["source_mix"].collect()
    ]
    rows = outputs["bpe_encoding"].collect()
    actual = [
        (row.doc_id or -1, np.frombuffer(row.token_ids, "<u4").tolist()) for row in rows
    ]
    assert sorted(actual) == sorted(expected)
    assert len(expected) > len({doc_id for doc_id, _ in expected}) > 100


def test_sorting_by_position_restores_mix_order(spark, outputs):
    mixed_df = corpus_pipeline.mix(spark, outputs["jaccard_join"].repartition(3), "")
    expected_order = [row.doc_id for row in mixed_df.collect()]
    for encoded_df in (
        outputs["bpe_encoding"],
        corpus_pipeline.encode(spark, mixed_df, ""),
    ):
        assert [
            doc_id
            for _, doc_id in sorted(encoded_df.select("position", "doc_id").collect())
        ] == expected_order


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(tmp_path, []))
    assert (
        result.columns == ["doc_id", "source", "n_tokens", "token_ids", "position"]
        and result.collect() == []
    )
