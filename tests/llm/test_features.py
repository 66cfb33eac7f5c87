"""Test classifier features, the lexicon and the site posterior against reference implementations, on synthetic text."""

import itertools
import math
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import make_toxic_text, documents, prose
from yearbook.llm import quality
from yearbook.llm.lexicon import Lexicon, learn_lexicons
from yearbook.llm.toxicity import fit_toxicity, extract_toxicity_features
from yearbook.sources.scratch import create_local_df

# Maps each word to (normalized form, whether it was obfuscated).
NORMALIZED_FORMS = {
    "d0lt": ("dolt", True),
    "b.l.u.e": ("blue", True),
    "OAF!": ("oaf", False),
    "You,": ("you", False),
}
NORMALIZED_FORMS |= {
    word: (word, False)
    for word in ("dolt", "dolts", "oaf", "oafish", "nitwit", "du", "sky", "été", "42")
}
NORMALIZED_FORMS |= {"?!": ("", False), "#a_": ("a", False)}
TERM_WEIGHTS = {"dol": 1.5, "dolts ": 2.5, "oaf ": 3.5, "nitwit": 2.0}

spellings = st.tuples(
    st.sampled_from([*NORMALIZED_FORMS, "sky " * 49]),
    st.sampled_from([" ", " ", "\n", "\t "]),
).map("".join)
batches = st.lists(
    st.lists(spellings, max_size=25).map("".join), min_size=1, max_size=4
)


def reference_toxicity_features(text: str) -> list[float]:
    words = text.split()
    n_words = max(len(words), 1)
    forms = [NORMALIZED_FORMS[word][0] for word in words]
    weights = [
        max(
            [
                0.0,
                *(
                    TERM_WEIGHTS[term]
                    for term in TERM_WEIGHTS
                    if f"{form} ".startswith(term)
                ),
            ]
        )
        for form in forms
    ]
    features = [sum(weights) / n_words]
    for tier in (1, 2, 3):
        hits = [i for i, weight in enumerate(weights) if weight >= tier]
        max_window_hits = max(
            (sum(start <= i < start + 100 for i in hits) for start in hits), default=0
        )
        features += [
            len(hits) / n_words,
            len({words[i] for i in hits}),
            max_window_hits,
        ]
    hits = [i for i, weight in enumerate(weights) if weight >= 1]
    pronoun_positions = [i for i, form in enumerate(forms) if form in ("you", "du")]
    counts = [
        len(pronoun_positions),
        sum(
            any(abs(i - position) <= 5 for position in pronoun_positions) for i in hits
        ),
        sum(word.isupper() for word in words),
        sum(NORMALIZED_FORMS[word][1] for word in words),
        sum(NORMALIZED_FORMS[words[i]][1] for i in hits),
        *(sum(map(text.count, chars)) for chars in ("!?", string.punctuation)),
    ]
    return [*features, *(count / n_words for count in counts), n_words]


def reference_quality_features(text: str) -> list[float]:
    words = text.split()
    n_bytes = max(len(text.encode()), 1)
    n_words = max(len(words), 1)
    bigrams = list(itertools.pairwise(words))
    ratios = [
        *(
            sum(map(predicate, words)) / n_words
            for predicate in (lambda word: len(word) <= 3, str.isupper, str.isalpha)
        ),
        *(
            sum(map(text.count, chars)) / n_bytes
            for chars in ("#_", string.digits, "!?", ".,", "\n")
        ),
        *((len(items) - len(set(items))) / n_words for items in (words, bigrams)),
        sum(
            len(line.encode()) * (count - 1)
            for line, count in Counter(text.split("\n")).items()
        )
        / n_bytes,
    ]
    length_features = [
        math.log1p(sum(map(len, words)) / n_words),
        math.log(n_words),
        math.log(n_words) ** 2,
    ]
    return [*ratios, *map(math.sqrt, ratios), *length_features]


@settings(deadline=None, max_examples=200)
@given(batches)
def test_features_match_reference_implementation(texts):
    lexicon = Lexicon(
        pa.array(list(TERM_WEIGHTS)), np.array(list(TERM_WEIGHTS.values()))
    )
    actual = np.column_stack(
        [
            *extract_toxicity_features(pa.array(texts), lexicon),
            *quality.extract_quality_features(pa.array(texts)),
        ]
    )
    for row, text in zip(actual.tolist(), texts):
        assert row == pytest.approx(
            reference_toxicity_features(text) + reference_quality_features(text)
        )


def test_large_lexicon_keeps_all_significant_terms(spark):
    toxic_words = [
        "".join(letters) for letters in itertools.product("abcdefghijklmnopq", repeat=3)
    ]
    rows = [(" ".join(toxic_words[i % 20 :: 20]), 1) for i in range(400)] + [
        (make_toxic_text(i), 1) for i in range(60)
    ]
    rows += [(prose(i, 250), 0) for i in range(500)]
    rows_with_fold = [(*row, i % 2) for i, row in enumerate(rows)]
    lexicon = learn_lexicons(
        create_local_df(
            spark, rows_with_fold, {"text": "string", "label": "int", "fold": "int"}
        ),
        2,
    )[-1]

    def extract_terms(word: str) -> set[str]:
        return {"", f"{word} ", *(f"{word} "[:length] for length in range(3, 9))}

    def term_weight(term: str) -> float:
        return math.log(
            (term_counts[term, 1] / toxic_ratio + 10)
            / (term_counts[term, 0] / (1 - toxic_ratio) + 10)
        )

    term_counts = Counter(
        (term, label)
        for text, label in rows
        for word in set(text.split())
        for term in extract_terms(word)
    )
    toxic_ratio = (term_counts["", 1] + 1) / (
        term_counts["", 0] + term_counts["", 1] + 2
    )
    words = sorted({word for text, _ in rows for word in text.split()})
    expected = [
        max(
            (weight for weight in map(term_weight, extract_terms(word)) if weight >= 1),
            default=0,
        )
        for word in words
    ]
    assert lexicon.weigh(pa.array(words)).tolist() == pytest.approx(expected)
    assert 4096 < len(lexicon.terms) <= np.count_nonzero(expected) * 1.1


def test_site_scores_match_hierarchical_model_conditional_means(spark):
    rng = random.Random(2)
    n_hosts = 6
    paths_per_host = 3
    docs_per_path = 4
    n_docs = n_hosts * paths_per_host * docs_per_path
    host = np.arange(n_docs) // (paths_per_host * docs_per_path)
    path = np.arange(n_docs) // docs_per_path
    effects = [
        np.array([rng.gauss(0, stddev) for _ in range(n_docs)])
        for stddev in (0.15, 0.1, 0.05)
    ]
    evidence = 0.5 + effects[0][host] + effects[1][path] + effects[2]
    rows = zip(range(n_docs), host.tolist(), path.tolist(), evidence.tolist())
    rows = create_local_df(
        spark, rows, {"at": "int", "host": "int", "path": "int", "evidence": "double"}
    )
    scored_df, prior = quality._with_site_score(
        rows, quality._aggregate_by_site(rows, ["host", "path"]), ["host", "path"]
    )

    by_host = evidence.reshape(n_hosts, -1)
    by_path = evidence.reshape(n_hosts, paths_per_host, docs_per_path)
    noise_var = by_path.var(axis=2, ddof=1).mean()
    between_path_var = (
        by_path.mean(axis=2).var(axis=1, ddof=1).mean() - noise_var / docs_per_path
    )
    within_host_var = by_host.var(axis=1, ddof=1).mean()
    between_host_var = by_host.mean(axis=1).var(ddof=1) - within_host_var / (
        paths_per_host * docs_per_path
    )
    assert (
        prior == pytest.approx(evidence.mean())
        and min(between_host_var, between_path_var) > 0
    )
    for row in scored_df.collect():
        others = np.flatnonzero((host == row.host) & (np.arange(n_docs) != row.at))
        same_path = path[others] == row.path
        covariance = (
            between_host_var
            + between_path_var * np.outer(same_path, same_path)
            + np.diag(np.where(same_path, noise_var, within_host_var))
        )
        adjustment = (
            between_host_var + between_path_var * same_path
        ) @ np.linalg.solve(covariance, evidence[others] - prior)
        assert row.site_score == pytest.approx(prior + adjustment)


def test_toxicity_model_fit_on_empty_corpus_scores_zero(spark):
    model = fit_toxicity(
        documents(spark, []),
        create_local_df(spark, [(1, 1)], {"doc_id": "bigint", "toxic": "int"}),
    )
    assert model.score(documents(spark, [(1, make_toxic_text(1))])).first().score == 0
