"""Test periodic run detection against a brute-force search over all periods and positions, on synthetic text."""

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    read_input_rows,
    with_conflicting_columns,
)
from yearbook.llm import periodic_runs, queries
from yearbook.llm.periodic_runs import find_runs, runs_of_texts
from yearbook.llm.squares import SquareDetector

# Sequences of nested repeats, with a vocabulary small enough that runs also overlap.
repetitive_sequences = st.recursive(
    st.lists(st.integers(0, 2), max_size=4),
    lambda inner: st.lists(st.tuples(inner, st.integers(1, 5)), max_size=3).map(
        lambda parts: [word for words, repeats in parts for word in words * repeats][
            :300
        ]
    ),
    max_leaves=8,
)


def brute_force_runs(
    words, min_repeats: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    vocab = {}
    word_ids = np.array([vocab.setdefault(word, len(vocab)) for word in words])
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        ).tolist()
        for start, stop in zip(boundaries[::2], boundaries[1::2]):
            if stop - start + period >= max(min_words, min_repeats * period):
                min_periods.setdefault((start, stop - start + period), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words: list[bytes], runs: list[tuple]) -> bytes:
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return b" ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def expected_digests(words: list[bytes]) -> tuple:
    runs = brute_force_runs(words)
    top_run = min(
        runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None
    )
    texts = "".join("%d,%d,%d\n" % run for run in runs).encode(), collapsed(words, runs)
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        len(runs),
        *top_run_fields,
        *(hashlib.sha256(text).hexdigest() for text in texts),
    )


def found(texts: list[str], min_repeats: int = 4, min_words: int = 6) -> list[tuple]:
    results = runs_of_texts(pa.array(texts), min_repeats, min_words).to_pylist()
    return [
        ([tuple(run.values()) for run in result["runs"]], result["collapsed"])
        for result in results
    ]


@settings(deadline=None, max_examples=60)
@given(repetitive_sequences.map(lambda words: words[:70]))
def test_square_is_reported_when_its_last_word_is_appended(words):
    detector = SquareDetector(len(words), len(words) // 2)
    closed_runs = []
    for n_words, word in enumerate(words, 1):
        closed_runs += detector.append(np.array([word])).tolist()
        runs = sorted(map(list, brute_force_runs(words[:n_words], 2, 2)))
        assert detector.squares().tolist() == [
            run for run in runs if run[0] + run[1] == n_words
        ]
        assert sorted(closed_runs) == [run for run in runs if run[0] + run[1] < n_words]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(repetitive_sequences, min_size=1, max_size=4),
    st.integers(2, 4),
    st.integers(0, 7),
    st.sampled_from([13, 1 << 15]),
)
def test_runs_match_brute_force_regardless_of_chunk_size(
    sequences, min_repeats, min_words, chunk_size
):
    texts = [" ".join(map(str, words)) for words in sequences * 2]
    expected = [
        (words, brute_force_runs(words, min_repeats, min_words))
        for words in (t.encode().split() for t in texts)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(periodic_runs, "APPEND_WORDS", chunk_size)
        results = found(texts, min_repeats, min_words)
    assert results == [
        (runs, collapsed(words, runs).decode()) for words, runs in expected
    ]


def test_worst_case_sequences_for_square_count_and_hash_collisions():
    thue_morse = [str(i.bit_count() % 2) for i in range(1 << 13)]
    fibonacci = ["a"]
    previous = ["b"]
    while len(fibonacci) < 4000:
        fibonacci, previous = fibonacci + previous, fibonacci
    for words in (thue_morse[:4200], fibonacci):
        assert found([" ".join(words)], 2, 2)[0][0] == brute_force_runs(words, 2, 2)
    assert found([" ".join(thue_morse)], 3, 3)[0][0] == []


def test_detects_long_nested_runs():
    (runs, text), outer_period = found([("a " * 100_000 + "b ") * 4])[0], 100_001
    assert runs == sorted(
        [
            (0, 4 * outer_period, outer_period),
            *((i * outer_period, 100_000, 1) for i in range(4)),
        ]
    )
    assert text == "a b"


def test_unterminated_run_keeps_single_open_match():
    detector = SquareDetector(60_000, 30_000)
    for _ in range(20):
        assert (
            detector.append(np.arange(3000) % 3).size == 0
            and detector._open.shape[1] == 1
        )
    assert detector.squares().tolist() == [[0, 60_000, 3]]


def test_edge_case_rows(spark):
    long_text = prose(1, 60_000)
    rows = [
        (None, None),
        (1, ""),
        (2, " \n"),
        *[(3, "é\té\né\vé\fé\ré É")] * 2,
        (4, "a\xa0a " * 5),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (5, f"{long_text} " * 4)])
    ).withColumnRenamed("home", "runs")
    result = find_runs(docs).withColumn("home", docs["row"])
    assert [
        (list(map(tuple, row.runs)), row.collapsed) for row in result.collect()
    ] == [
        *[([], "")] * 3,
        *[([(0, 6, 1)], "é É")] * 2,
        ([], ("a\xa0a " * 5).strip()),
        ([(0, 240_000, 60_000)], long_text),
    ]
    assert_conflicting_columns_preserved(result)
    assert find_runs(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        find_runs(docs, min_repeats=1)


def test_top_run_is_ranked_by_exact_exponent_then_earliest_start(spark):
    def make_run(prefix: str, period: int, length: int) -> str:
        return " ".join(f"{prefix}{i % period}" for i in range(length))

    # Both exponents in the first text are 4.000 when truncated to three decimal places.
    texts = [
        f"{make_run('a', 1002, 4009)} {make_run('b', 1001, 4005)}",
        f"{make_run('a', 3, 12)} {make_run('b', 2, 8)}",
        "none",
    ]
    result = queries.run_digests(documents(spark, list(enumerate(texts)))).collect()
    assert [row[1:6] for row in result] == [
        (2, 4009, 4005, 1001, 4000),
        (2, 0, 12, 3, 4000),
        (0, *[None] * 4),
    ]


def test_sample_documents_match_brute_force(spark, sample_dir):
    docs = read_input_rows(sample_dir, "documents")
    expected = [
        (doc["doc_id"], *expected_digests(doc["text"].encode().split())) for doc in docs
    ]
    assert_same_rows(
        queries.run_digests(
            queries.read_table(spark, sample_dir, "documents")
        ).collect(),
        expected,
    )


def test_downstream_filter_does_not_reevaluate_udf(spark, capsys):
    repetitive_df = find_runs(
        documents(spark, [(1, "so " * 9), (2, "so it goes")])
    ).filter("size(runs) > 0")
    repetitive_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert repetitive_df.select("doc_id", "collapsed").collect() == [(1, "so")]
