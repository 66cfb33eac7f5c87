"""Tests for BPE encoding, decoding and token counting against the reference tokenizer libraries."""

import hashlib
import os
import random
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    read_input_rows,
    edge_case_texts,
    with_conflicting_columns,
)
from yearbook.llm import bpe, queries
from yearbook.llm.token_counts import count_tokens, count_tokens_batch
from yearbook.llm.vocabulary import Vocabulary

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's 'll\n\n  x ",
    "a<|endoftext|>b <|endoftext|>",
    "same",
    "same",
    prose(1, 400_000),
]


@pytest.fixture(scope="module")
def described() -> Vocabulary:
    return Vocabulary.load(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@settings(deadline=None, max_examples=150)
@given(
    texts=st.lists(edge_case_texts, max_size=6),
    leaf_bytes=st.sampled_from([1, 2, 5, 512]),
)
def test_encoding_matches_reference_and_round_trips_for_any_leaf_size(
    vocabulary, library_encode, texts, leaf_bytes
):
    encoded = bpe.encode_batch(pa.array(texts, pa.string()), vocabulary, leaf_bytes)
    assert list(map(ids_of, encoded.to_pylist())) == list(map(library_encode, texts))
    assert bpe.decode_batch(encoded, vocabulary).to_pylist() == [
        text.encode() for text in texts
    ]


@pytest.mark.parametrize(
    "text", ["b" + "a" * 9001, "ab" * 3001, "=" * 7777, " " * 5000 + "x", "中文" * 2000]
)
def test_merges_across_chunk_boundaries_match_reference(
    vocabulary, described, library_encode, library_count, text
):
    assert ids_of(
        bpe.encode_batch(pa.array([text]), vocabulary)[0].as_py()
    ) == library_encode(text)
    assert count_tokens_batch(pa.array([text]), described).tolist() == [
        library_count(text)
    ]


def test_encodes_runs_too_long_for_backtracking_regex(vocabulary):
    texts = pa.array([" " * 1_500_000 + "x", "a" * 1_000_001])
    assert bpe.decode_batch(
        bpe.encode_batch(texts, vocabulary), vocabulary
    ) == texts.cast(pa.binary())


def test_counts_tokens_in_megabyte_long_word(described, library_count):
    texts = [
        "short",
        f"it's {''.join(random.Random(0).choices(string.ascii_letters, k=1 << 20))}, long{' ' * 900}x",
    ]
    assert count_tokens_batch(pa.array(texts), described).tolist() == list(
        map(library_count, texts)
    )


def test_unicode_pretokenization_matches_reference(
    vocabulary, described, library_encode, library_count
):
    text = "".join(
        f"a{chr(code_point)}1"
        for code_point in range(0, 0x32400, 7)
        if not 0xD800 <= code_point < 0xE000
    )
    assert ids_of(
        bpe.encode_batch(pa.array([text]), vocabulary)[0].as_py()
    ) == library_encode(text)
    assert count_tokens_batch(pa.array([text]), described).tolist() == [
        library_count(text)
    ]


@settings(deadline=None, max_examples=150)
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=6))
def test_token_counts_match_reference(described, library_count, texts):
    assert count_tokens_batch(pa.array(texts, pa.string()), described).tolist() == list(
        map(library_count, texts)
    )


def test_encodes_and_decodes_edge_case_rows(spark, vocabulary, library_encode):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                (None if i == 3 else i // 2, text)
                for i, text in enumerate(EDGE_CASE_TEXTS)
            ],
        )
    )
    for result_df in (
        bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary),
        bpe.round_trip(docs_df, vocabulary),
    ):
        rows = result_df.collect()
        assert len(rows) == len(EDGE_CASE_TEXTS)
        for row in rows:
            assert ids_of(row.token_ids) == library_encode(row.text or "")
            assert (row.n_tokens, row.decoded) == (
                len(row.token_ids) // 4,
                (row.text or "").encode(),
            )
        assert_conflicting_columns_preserved(result_df, "n_tokens")
    assert bpe.round_trip(docs_df.limit(0), vocabulary).collect() == []


def test_counts_tokens_in_edge_case_rows(spark, described, library_count):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS])
    )
    result_df = count_tokens(docs_df, described, limit=1)
    expected = [
        (len(text.encode()), library_count(text), library_count(text) > 1)
        for text in ["", *EDGE_CASE_TEXTS[1:]]
    ]
    assert (
        list(
            map(tuple, result_df.select("n_bytes", "n_tokens", "over_limit").collect())
        )
        == expected
    )
    assert_conflicting_columns_preserved(result_df, "n_tokens")
    assert count_tokens(docs_df.limit(0), described).collect() == []


def test_malformed_utf8_is_read_as_replacement_character(spark, vocabulary):
    # The bytes are deliberately invalid UTF-8.
    docs_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert (
        bpe.round_trip(docs_df, vocabulary).select("decoded").first().decoded
        == "a�b".encode()
    )


def test_rejects_unknown_token_ids_and_unsupported_tokenizers(vocabulary):
    with pytest.raises(IndexError):
        bpe.decode_batch(pa.array([np.array([60_000], "<u4").tobytes()]), vocabulary)
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")


def test_queries_match_reference_tokenizers(
    spark, sample_dir, library_encode, library_count
):
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(sample_dir, "documents")
    }
    expected = {}
    for doc_id, text in texts.items():
        ids = np.array(library_encode(text), "<u4")
        expected[doc_id] = (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
    assert {
        row[0]: row[1:] for row in queries.bpe_round_trip(spark, sample_dir).collect()
    } == expected
    actual_counts = {
        row.doc_id: (row.n_tokens, row.over_limit)
        for row in queries.token_counts(spark, sample_dir).collect()
    }
    assert actual_counts == {
        doc_id: (n := library_count(text), n > 1024) for doc_id, text in texts.items()
    }
