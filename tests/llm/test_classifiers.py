"""Tests for the toxicity and quality classifiers, evaluated on held-out rows."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_toxic_text,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    read_input_rows,
    with_conflicting_columns,
)
from yearbook.llm import queries
from yearbook.llm.labelled import held_out, resolve_labels, sample_labelled_docs
from yearbook.llm.lexicon import normalize_words
from yearbook.llm.quality import score_quality, extract_url_levels
from yearbook.llm.toxicity import fit_toxicity
from yearbook.sources.scratch import create_local_df


def make_labels_df(spark, rows, label_col):
    return create_local_df(spark, rows, {"doc_id": "bigint", label_col: "int"})


def junk(seed: int) -> str:
    return prose(seed).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [(i, prose(i) if i % 4 else make_toxic_text(i)) for i in range(400)]
        + [(400, None)] * 2,
    )
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [
        (400, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(docs),
        with_conflicting_columns(make_labels_df(spark, labels, "toxic")),
    )


@pytest.fixture(scope="module", autouse=True)
def observed_session(spark):
    """Run an Observation so the session is no longer serializable, as after any of the library's writes."""
    spark.range(1).observe(Observation(), F.count("*")).collect()


def test_classifies_toxic_and_clean_texts(spark, model):
    obfuscated_text = f"{prose(7, 30)} you N1TW1T! {prose(8, 30)} bl0ckhead and d.o.l.t {prose(9, 20)}"
    labelled_texts = [(1, make_toxic_text(i)) for i in range(1000, 1050)] + [
        (0, prose(i)) for i in range(1000, 1050)
    ]
    scored = model.score(
        documents(spark, [*labelled_texts, (1, obfuscated_text)])
    ).collect()
    assert [row.text for row in scored if row.predicted != row.doc_id] == []


def test_toxicity_scores_edge_case_rows(spark, model):
    rows = [
        (None, None),
        (1, ""),
        (2, " \n"),
        (3, "!!!"),
        (4, make_toxic_text(1)),
        (4, make_toxic_text(1)),
        (5, prose(1, 500_000)),
    ]
    result = model.score(with_conflicting_columns(documents(spark, rows)))
    scored = result.select("score", "predicted").collect()
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for score, predicted in scored
    )
    assert (
        scored[0] == scored[1]
        and scored[4] == scored[5]
        and [row.predicted for row in scored[:3]] == [0, 0, 0]
    )
    assert_conflicting_columns_preserved(result, "score")
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0.0), ([(1, 1), (2, 1)], 1.0)])
def test_toxicity_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [(1, "a"), (2, None)])
    scored_df = fit_toxicity(docs, make_labels_df(spark, labels, "toxic")).score(docs)
    assert [row.score for row in scored_df.collect()] == [score, score]


def test_toxicity_is_independent_of_row_order_and_partitioning(spark, many_tasks):
    # Long texts get fractional weights, and label noise creates near-ties between candidate tree splits.
    rows = [
        (i, prose(i, 20 + 3 * i) + ("" if i % 4 else f" {make_toxic_text(i)}"))
        for i in range(300)
    ]
    labels = make_labels_df(
        spark, [(i, int((i % 4 == 0) != (i % 11 == 0))) for i in range(300)], "toxic"
    )
    docs = documents(spark, rows)
    training_dfs = docs.coalesce(1), documents(spark, rows[::-1]).repartition(7)
    model_a, model_b = (
        fit_toxicity(training_df, labels, trees=4) for training_df in training_dfs
    )
    assert model_a.lexicon.weights.tolist() == model_b.lexicon.weights.tolist()
    assert sorted(model_a.score(docs).collect()) == sorted(
        model_b.score(docs).collect()
    )


def test_normalize_words_removes_and_flags_obfuscation():
    normalized, is_obfuscated = normalize_words(
        pa.array(["«Dolt»", "d0lt$$$", "n*twit", "2020", "don't", "..."])
    )
    assert normalized.to_pylist() == ["dolt", "dolt", "ntwit", "2020", "don't", ""]
    assert is_obfuscated.tolist() == [False, True, True, False, False, False]


def test_sample_respects_size_limit_and_can_exclude_held_out_rows(spark):
    docs = documents(spark, [(i, str(i)) for i in range(500)])
    training_labels = resolve_labels(
        make_labels_df(spark, [(i, 1) for i in range(500)], "toxic").filter(
            ~held_out()
        ),
        "toxic",
    )
    sample_df = sample_labelled_docs(docs, training_labels, 50, "doc_id", "text")
    assert sample_df.count() == 50 and sample_df.filter(held_out("text")).isEmpty()


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.toxicity_scores, "toxic", 0.9),
        (queries.quality_scores, "quality", 0.95),
    ],
)
def test_held_out_accuracy_on_both_classes(spark, data_root, query, label, least):
    data_dir = str(data_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row[label] for row in read_input_rows(data_dir, "labels")
    }
    scored = query(spark, data_dir).collect()
    assert len(scored) == len(read_input_rows(data_dir, "documents"))
    for expected_class in (0, 1):
        predictions = [
            row.predicted
            for row in scored
            if row.held_out and true_labels.get(row.doc_id) == expected_class
        ]
        assert predictions.count(expected_class) / len(predictions) >= least


def test_site_prior_adjusts_quality_score_according_to_sample_size(spark, many_tasks):
    rng, rows = random.Random(0), []
    sites = [
        ("https://www.good.example/news/", 0.95, 150),
        ("http://bad.example/x/", 0.1, 150),
    ]
    sites += [
        ("https://good.example/forum/", 0.3, 80),
        ("https://tiny.example/x/", 0.0, 1),
    ]
    for url, positive_rate, count in sites:
        rows += [(url, rng.random() < positive_rate) for _ in range(count)]
    docs = [
        (i, (prose if is_good else junk)(i), url)
        for i, (url, is_good) in enumerate(rows)
    ]
    test_urls = [url for url, _, _ in sites] + [
        "https://good.example/new/",
        "https://unseen.example/",
    ]
    docs += [(1000 + i, prose(5000), url) for i, url in enumerate(test_urls)]
    labels = make_labels_df(
        spark,
        [(i, int(is_good)) for i, (_, is_good) in enumerate(rows) if i % 2],
        "quality",
    )
    result = score_quality(
        documents(spark, docs, "url"), labels, extract_url_levels("url")
    )
    scored = {row.doc_id: row for row in result.collect()}
    news, bad, forum, tiny, new_path, unseen = (
        scored[1000 + i] for i in range(len(test_urls))
    )
    assert (
        news.site_score
        > new_path.site_score
        > unseen.site_score
        > forum.site_score
        > bad.site_score
    )
    assert unseen.site_score > tiny.site_score > 0.1
    assert (
        news.score > unseen.score == pytest.approx(unseen.text_score)
        and unseen.score > bad.score
    )


def test_quality_scores_edge_case_rows(spark):
    rows = [(i, (prose if i % 3 else junk)(i), "s") for i in range(60)]
    edge_case_rows = [
        (None, None, None),
        (100, "", ""),
        (101, prose(1, 300_000), "s"),
        (102, junk(1), None),
        (102, junk(1), None),
    ]
    labels = make_labels_df(
        spark,
        [*((i, int(i % 3 > 0)) for i in range(60)), (1, 1), (2, None), (None, 0)],
        "quality",
    )
    scored = score_quality(
        with_conflicting_columns(documents(spark, rows + edge_case_rows, "source")),
        labels,
        ["source"],
    ).collect()
    assert len(scored) == len(rows + edge_case_rows) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert [row.predicted for row in scored if row.doc_id == 102] == [0, 0]


def test_quality_is_neutral_without_labels_and_handles_empty_input(spark):
    docs = documents(spark, [(1, "a", "s"), (2, "b", "t")], "source")
    labels = make_labels_df(spark, [], "quality")
    assert [
        row.score
        for row in score_quality(docs, labels, ["source", F.lit(None)]).collect()
    ] == [0.5, 0.5]
    assert score_quality(docs.limit(0), labels, ["source"]).collect() == []
