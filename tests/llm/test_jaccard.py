"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from yearbook.llm import jaccard, prefixes, queries
from yearbook.llm.jaccard import drop_near_duplicates, jaccard_join
from yearbook.llm.shingles import build_shingle_sets


def brute_force_jaccard_join(
    texts: dict[int, str | None], width: int = 5, percent: int = 75
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    neighbors = {
        left_id: [
            right_id
            for right_id, b in shingle_sets.items()
            if right_id != left_id and a and 100 * len(a & b) >= percent * len(a | b)
        ]
        for left_id, a in shingle_sets.items()
    }
    components = {}
    for root_id in sorted(shingle_sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root_id
                stack += neighbors[doc_id]
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id], len(neighbors[doc_id]))
        for doc_id in shingle_sets
    ]


def make_skewed_corpus() -> dict[int, str]:
    """Build a corpus with a large near-duplicate cluster, exact duplicates, a chain, templated pages and a shared passage."""
    popular = prose(1, 150)
    passage = prose(2, 60)
    chain = prose(3, 400).split()
    texts = [
        replace_random_words(popular, seed % 7, seed % 50) + f" {seed % 4}"
        for seed in range(120)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [f"{passage} {prose(100 + seed, seed)}" for seed in range(40)]
    texts += [
        f"{prose(4, 30)} own{seed} {prose(5, seed % 2 * 30)}" for seed in range(12)
    ]
    texts += [prose(200 + seed // 2, 1 + seed // 2) for seed in range(20)]
    return dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"),
    [(5, 75, 8000), (2, 40, 1 << 18), (5, 100, 1 << 18)],
)
def test_link_counts_match_brute_force(
    spark, many_tasks, width, percent, block_shingles
):
    texts = make_skewed_corpus()
    docs = documents(spark, list(texts.items()))
    result = jaccard_join(
        docs, width, percent, count_links=True, block_shingles=block_shingles
    )
    assert_same_rows(result.collect(), brute_force_jaccard_join(texts, width, percent))


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"), [(5, 75, 1000), (3, 88, 8000)]
)
def test_components_match_brute_force_across_blocks(
    spark, many_tasks, width, percent, block_shingles
):
    texts = make_skewed_corpus()
    result = jaccard_join(
        documents(spark, list(texts.items())),
        width,
        percent,
        block_shingles=block_shingles,
    )
    assert_same_rows(
        result.collect(),
        [row[:3] for row in brute_force_jaccard_join(texts, width, percent)],
    )


def test_sets_sent_to_tiles_scale_linearly_with_near_duplicates(spark, monkeypatch):
    def make_near_duplicate(seed: int) -> str:
        words = prose(1, 200).split()
        rng = random.Random(seed)
        for position in rng.sample(range(200), 2):
            words[position] = rng.choice(["x", "y"])
        return " ".join(words)

    def links_spy(sets, tiles, percent):
        sets_sent[-1] += (
            tiles.selectExpr("sum(last_partner - first_partner + 1)").first()[0] or 0
        )
        return original_links(sets, tiles, percent)

    sets_sent, original_links = [], jaccard._links
    monkeypatch.setattr(jaccard, "_links", links_spy)
    for n_docs in (4000, 8000):
        sets_sent.append(0)
        result = jaccard_join(
            documents(spark, [(i, make_near_duplicate(i)) for i in range(n_docs)])
        )
        assert result.groupBy("component_id").count().collect() == [(0, n_docs)]
    assert sets_sent[1] < 2.3 * sets_sent[0] < 2.3 * 12 * 4000


def test_edge_case_rows(spark):
    long_text = prose(9, 300_000)
    texts = {
        1: None,
        2: "",
        3: " \n",
        4: " \n",
        5: "Two Words",
        6: "two\twords ",
        7: "TWO WÖRDS",
        8: "two wörds",
        # A Jaccard similarity of 3/4 meets the threshold exactly; 5/7 falls below it.
        10: "a b c d e f g",
        11: "a b c d e f g h",
        12: "j k l m n o p q r s",
        13: "j k l m n o p q r t",
        20: long_text,
        21: replace_random_words(long_text, 3000, 1),
        22: long_text[: len(long_text) // 2],
    }
    rows = [*texts.items(), (5, "Two Words"), (None, "two words"), (None, "nameless")]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = brute_force_jaccard_join(texts)
    assert {row[0]: row[2] for row in expected if row[0] != row[2]} == {
        6: 5,
        11: 10,
        21: 20,
    }
    assert_same_rows(
        jaccard_join(docs, count_links=True).collect(),
        [*expected, *[(None, 1, None, 0)] * 2],
    )
    deduped_df = drop_near_duplicates(
        docs.union(
            with_conflicting_columns(
                documents(spark, [(12, "unrelated, under a taken id")])
            )
        )
    )
    assert deduped_df.filter("doc_id = 12").first().text.startswith("unrelated")
    assert_same_rows(
        deduped_df.select("doc_id").collect(),
        [(doc_id,) for doc_id in [*texts.keys() - {6, 11, 21}, None, None]],
    )
    assert_conflicting_columns_preserved(deduped_df)


def test_empty_input_has_no_components(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_prefix_level_increases_while_shingles_are_rare():
    rare = np.full(26, 3)
    frequent = np.full(74, 100_000)
    assert prefixes.choose_prefix_level(np.append(rare, frequent), 100, 75) == 1
    assert (
        prefixes.choose_prefix_level(np.append(np.full(28, 3), frequent[2:]), 100, 75)
        == 3
    )
    assert (
        prefixes.choose_prefix_level(np.full(100, 3), 100, 75)
        == prefixes.MAX_PREFIX_LEVEL
    )
    assert prefixes.choose_prefix_level(np.full(2, 3), 2, 75) <= 2


def test_shingles_are_order_sensitive_and_do_not_span_documents():
    shingles, offsets = build_shingle_sets(
        pa.array(["a b", "b a", "a b a b a b a b", "", "a", "b"]), 3
    )
    assert np.diff(offsets).tolist() == [1, 1, 2, 0, 1, 1] and len(set(shingles)) == 6


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_dir),
        queries.NEAR_DUPLICATES_SQL,
        sample_dir,
    )
