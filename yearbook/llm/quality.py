"""Document quality scoring that combines a text classifier with a hierarchical empirical Bayes site prior.

A classifier assigns each document a probability. The mean probability per host is shrunk towards the
global mean, the mean per path towards its host's, and so on for any hierarchy. The shrinkage at each
level is estimated from the variance between its sites. A document's site posterior then replaces the
global prior in the classifier's odds.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.scalars import as_column
from yearbook.llm.batches import (
    count_bytes,
    stack_features,
    flat,
    lengths_to_offsets,
    sliced_udf,
    split_words,
    segment_sums,
    sanitize_text,
)
from yearbook.llm.labelled import SAMPLE_ROWS, resolve_labels, sample_labelled_docs
from yearbook.operators.skew import join_summary
from yearbook.sources.scratch import staged, workspace

_SYMBOLS = "#$%&*+<=>@[\\]^_`{|}~"
_SHORT_WORD_LENGTH = 3
# Keeps the log-odds finite for probabilities of 0 and 1.
_PROBABILITY_EPSILON = 1e-6
_TRAINING_PARTITIONS = 2


def extract_url_levels(url: Column | str) -> list[Column]:
    """Return a URL's host without ``www.`` and its first path directory. Both are null for a malformed URL."""
    host = F.regexp_replace(
        F.lower(F.try_parse_url(as_column(url), F.lit("HOST"))), r"^www\.", ""
    )
    return [
        host,
        F.regexp_extract(
            F.try_parse_url(as_column(url), F.lit("PATH")), r"^/([^/]*)/", 1
        ),
    ]


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[Column | str],
    *,
    sample_rows: int = SAMPLE_ROWS,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text_score``, ``site_score``, the combined ``score`` and ``predicted`` for each row.

    ``levels`` defines the site hierarchy, broadest first; see ``extract_url_levels``. The classifier is
    trained on at most ``sample_rows`` labelled documents. Site statistics cover all documents, using the
    label where available and the classifier's score otherwise. Each row is excluded from its own site
    score (leave-one-out).

    Null and empty level values form a separate site, and null labels are ignored. If the labels have a single
    class, every text scores as that class; with no labels, every text scores 0.5. Null and empty texts are
    treated as having no words, and long texts are not truncated. Duplicate rows each get a result. Other
    columns are ignored. Empty input returns no rows.
    """
    keys = [f"level_{depth}" for depth in range(len(levels))]
    level_cols = [
        F.coalesce(as_column(level).cast("string"), F.lit("")).alias(key)
        for level, key in zip(levels, keys)
    ]
    features_df = docs.select(
        F.col(doc_id).alias("doc_id"),
        *level_cols,
        _build_features_column(text).alias("features"),
    )
    with workspace(docs.sparkSession) as stage:
        labels_df = stage(resolve_labels(labels, label, doc_id))
        sample_df = sample_labelled_docs(docs, labels_df, sample_rows, doc_id, text)
        text_scores_df = _with_text_score(
            features_df,
            stage(
                sample_df.select(
                    "label", _build_features_column("text").alias("features")
                )
            ),
        )
        evidence = F.coalesce("label", "text_score").alias("evidence")
        evidence_df = stage(
            text_scores_df.join(labels_df, "doc_id", "left").select(
                "doc_id", *keys, "text_score", evidence
            )
        )

        site_scores_df, prior = _with_site_score(
            evidence_df, stage(_aggregate_by_site(evidence_df, keys)), keys
        )
        log_odds = (
            _log_odds(F.col("text_score"))
            + _log_odds(F.col("site_score"))
            - _log_odds(F.lit(prior))
        )
        scored_df = site_scores_df.select(
            "doc_id",
            "text_score",
            "site_score",
            (1 / (1 + F.exp(-log_odds))).alias("score"),
        )
        return staged(
            scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
        )


def extract_quality_features(texts: pa.Array) -> list[np.ndarray]:
    """Compute length, word and character composition, and repetition features for each text."""
    words, offsets = split_words(texts)
    codes = words.indices.to_numpy().astype(np.int64)
    n_words = np.maximum(np.diff(offsets), 1)
    lengths = pc.utf8_length(words.dictionary).to_numpy()[codes]
    vocab_flags = (
        pc.utf8_is_upper(words.dictionary),
        pc.utf8_is_alpha(words.dictionary),
    )
    word_flags = [
        lengths <= _SHORT_WORD_LENGTH,
        *(np.asarray(flags)[codes] for flags in vocab_flags),
    ]
    data, byte_offsets = flat(texts)
    n_bytes = np.maximum(np.diff(byte_offsets), 1)
    byte_counts = (
        count_bytes(data, byte_offsets, chars)
        for chars in (_SYMBOLS, string.digits, "!?", ".,", "\n")
    )

    lines = pc.split_pattern(texts, "\n")
    line_codes = lines.flatten().dictionary_encode().indices.to_numpy()
    line_offsets = lengths_to_offsets(pc.list_value_length(lines).to_numpy())
    line_bytes = pc.binary_length(lines.flatten()).to_numpy()
    last_word_indices = offsets[1:][np.diff(offsets) > 0] - 1
    next_codes = np.roll(codes, -1)
    next_codes[last_word_indices] = len(codes)
    bigram_codes = np.unique(
        codes * (len(codes) + 1) + next_codes, return_inverse=True
    )[1]
    ratios = [
        *(segment_sums(flags, offsets) / n_words for flags in word_flags),
        *(counts / n_bytes for counts in byte_counts),
        segment_sums(_is_repeat(codes, offsets), offsets) / n_words,
        segment_sums(_is_repeat(bigram_codes, offsets), offsets) / n_words,
        segment_sums(_is_repeat(line_codes, line_offsets) * line_bytes, line_offsets)
        / n_bytes,
    ]
    # Square roots let a linear model distinguish small ratios from both zero and large ones.
    log_n_words = np.log(n_words)
    return [
        *ratios,
        *np.sqrt(ratios),
        np.log1p(segment_sums(lengths, offsets) / n_words),
        log_n_words,
        log_n_words**2,
    ]


def _is_repeat(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the codes that already occurred earlier in the same text."""
    text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return pd.Index(text_indices << 32 | codes).duplicated()


def _build_features_column(text: str) -> Column:
    return sliced_udf(
        lambda texts: stack_features(extract_quality_features(texts)), "array<double>"
    )(sanitize_text(text))


def _with_text_score(features_df: DataFrame, train_df: DataFrame) -> DataFrame:
    positive_rate = train_df.agg(F.avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        return features_df.withColumn(
            "text_score", F.lit(0.5 if positive_rate is None else positive_rate)
        )
    vectors_df = train_df.withColumn("features", array_to_vector(F.col("features")))
    model = LogisticRegression(regParam=1e-3, maxIter=40).fit(
        vectors_df.coalesce(_TRAINING_PARTITIONS)
    )
    # The model references its session, which is not always serializable, so send only its weights to the executors.
    weights = F.lit(model.coefficients.toArray().tolist())
    terms = F.zip_with("features", weights, lambda value, weight: value * weight)
    margin = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    return features_df.withColumn("text_score", 1 / (1 + F.exp(-margin)))


def _aggregate_by_site(evidence_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per leaf site, with the evidence count ``n_<depth>`` and ``sum_<depth>`` at each depth from 1."""
    evidence = F.col("evidence")
    leaf_stats_df = evidence_df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.sum(evidence).alias("sum"),
        F.sum(evidence * evidence).alias("squares"),
    )
    site_stats_df = leaf_stats_df
    for depth in range(1, len(keys) + 1):
        totals = F.sum("n").alias(f"n_{depth}"), F.sum("sum").alias(f"sum_{depth}")
        site_stats_df = join_summary(
            site_stats_df,
            leaf_stats_df.groupBy(*keys[:depth]).agg(*totals),
            keys[:depth],
        )
    return site_stats_df


def _with_site_score(
    evidence_df: DataFrame, site_stats_df: DataFrame, keys: list[str]
) -> tuple[DataFrame, float]:
    """Return the rows with ``site_score`` added, and the global mean.

    At each depth, a one-way ANOVA nested in the parent sites splits the variance of the evidence into
    within-site and between-site components. The between-site variance is added to the parent's
    posterior variance, which the site's own rows then reduce. Each row is counted once, at the deepest
    level it shares with the row being scored.
    """
    count, total, sum_squares = site_stats_df.agg(
        F.sum("n"), F.sum("sum"), F.sum("squares")
    ).first()
    if not count:
        return evidence_df.withColumn("site_score", F.lit(0.5)), 0.5
    posterior = F.lit(total / count)
    posterior_var = F.lit(0.0)
    n_parents = 1
    parent_ss = total * total / count
    parent_size = F.lit(count)
    for depth in range(1, len(keys) + 1):
        size = F.col(f"n_{depth}")
        evidence_sum = F.col(f"sum_{depth}")
        leaf_weight = F.col("n") / F.col(f"n_{depth}")
        moments = (
            F.round(F.sum(leaf_weight)),
            F.sum(leaf_weight * evidence_sum * evidence_sum / size),
            F.sum(F.col("n") * size / parent_size),
        )
        n_groups, group_ss, size_correction = site_stats_df.agg(*moments).first()
        within_var = max(
            (sum_squares - group_ss) / max(count - n_groups, 1), _PROBABILITY_EPSILON
        )
        between_var = 0.0
        if count > n_groups > n_parents:
            between_var = max(
                (group_ss - parent_ss - (n_groups - n_parents) * within_var)
                / (count - size_correction),
                0.0,
            )
        is_leaf = depth == len(keys)
        n_others = size - (1 if is_leaf else F.col(f"n_{depth + 1}"))
        others_sum = evidence_sum - F.col("evidence" if is_leaf else f"sum_{depth + 1}")
        gain = (posterior_var + between_var) / (
            (posterior_var + between_var) * n_others + within_var
        )
        posterior = posterior + gain * (others_sum - n_others * posterior)
        posterior_var = gain * within_var
        n_parents = n_groups
        parent_ss = group_ss
        parent_size = size
    return (
        evidence_df.join(site_stats_df, keys).withColumn("site_score", posterior),
        total / count,
    )


def _log_odds(probability: Column) -> Column:
    clipped = F.least(
        F.greatest(probability, F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )
    return F.log(clipped / (1 - clipped))
