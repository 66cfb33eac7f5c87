"""Learns the words and word prefixes that are indicative of a text class, independent of language."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.llm.batches import sliced_udf, split_words
from yearbook.sources.scratch import workspace

MIN_TERM_WEIGHT = 1.0
_STEM_LENGTHS = range(3, 9)
# Smoothing pseudo-count for each term, split between the classes in the proportions of the whole sample.
_PRIOR_COUNT = 10
# Documents with more distinct words than this are down-weighted to contribute the same total as one with this many.
_FULL_WEIGHT_THRESHOLD = 300
# Document weights are rounded up to a multiple of this power of two, so their sums are exact in any order.
_DOC_WEIGHT_STEP = 2.0**-20

_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"
# Digits and symbols commonly substituted for letters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}


@dataclass(frozen=True)
class Lexicon:
    """Terms and their weights: the log ratio of a term's frequency in the class to its frequency in other texts.

    A term that ends in a space matches a whole word; any other term matches a prefix.
    """

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, forms: pa.Array) -> np.ndarray:
        """Return the maximum weight of the terms matching each word from ``normalize_words``, or 0 if none match."""
        words = pc.binary_join_element_wise(
            forms, pa.scalar("", forms.type), pa.scalar(" ", forms.type)
        )
        weights = np.append(self.weights, 0.0)
        known_terms = self.terms.cast(forms.type)
        candidates = [
            words,
            *(pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS),
        ]
        return np.max(
            [
                weights[pc.index_in(terms, known_terms).fill_null(-1).to_numpy()]
                for terms in candidates
            ],
            axis=0,
        )


def normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase words, trim punctuation and decode leetspeak. Also return a mask of the obfuscated words."""
    forms = pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION))
    is_non_alpha = pc.invert(pc.utf8_is_alpha(forms))
    non_alpha_forms = forms.filter(is_non_alpha)
    is_obfuscated = pc.match_substring_regex(non_alpha_forms, r"\pL[0-9@$!*#_.]+\pL")
    decoded = non_alpha_forms
    for symbol, letter in _LEETSPEAK_MAP.items():
        decoded = pc.replace_substring(decoded, symbol, letter)
    decoded = pc.replace_substring_regex(decoded, r"\PL", "")
    obfuscated_mask = pc.replace_with_mask(
        is_non_alpha, is_non_alpha, is_obfuscated
    ).to_numpy(zero_copy_only=False)
    return (
        pc.replace_with_mask(
            forms, is_non_alpha, pc.if_else(is_obfuscated, decoded, non_alpha_forms)
        ),
        obfuscated_mask,
    )


def learn_lexicons(sample: DataFrame, folds: int) -> list[Lexicon]:
    """Train one lexicon per held-out fold, then one on all folds, from rows of (text, label, fold).

    Counting takes two aggregations. Terms weighing at least ``MIN_TERM_WEIGHT`` are collected to the driver, except
    those made redundant by a next shorter stem of at least equal weight. The sample's vocabulary bounds their number.
    """
    label_folds = [(label, fold) for label in (0, 1) for fold in range(folds)]
    count_cols = [f"seen_{label}_{fold}" for label, fold in label_folds]
    tokenized = sample.select(
        "label",
        "fold",
        sliced_udf(_distinct_normalized_words, "array<string>")(F.col("text")).alias(
            "forms"
        ),
    )
    doc_weight = F.least(
        F.lit(1.0), _FULL_WEIGHT_THRESHOLD / F.greatest(F.size("forms"), F.lit(1))
    )
    doc_weight = F.ceil(doc_weight / _DOC_WEIGHT_STEP) * _DOC_WEIGHT_STEP
    # With a plain explode, Spark evaluates the UDF twice: first to filter out empty arrays, in a second Python worker.
    occurrences = tokenized.select(
        "label",
        "fold",
        doc_weight.alias("voice"),
        F.explode_outer("forms").alias("form"),
    )
    occurrences = occurrences.filter(F.isnotnull("form"))
    conditions = [
        (F.col("label") == label) & (F.col("fold") == fold)
        for label, fold in label_folds
    ]
    word_counts = occurrences.groupBy("form").agg(
        *(
            F.sum(F.when(condition, F.col("voice")).otherwise(0)).alias(name)
            for condition, name in zip(conditions, count_cols)
        )
    )
    # The empty stem is a prefix of every word, so its row holds the totals.
    word = F.concat("form", F.lit(" "))
    stems = F.array_distinct(
        F.array(word, *(F.substring(word, 1, length) for length in (0, *_STEM_LENGTHS)))
    )
    totals = (F.sum(name).alias(name) for name in count_cols)
    term_counts = (
        word_counts.select(F.explode(stems).alias("term"), *count_cols)
        .groupBy("term")
        .agg(*totals)
    )

    def train_count(label: int, held_out_fold: int) -> Column:
        return sum(
            F.col(f"seen_{label}_{fold}")
            for fold in range(folds)
            if fold != held_out_fold
        )

    splits = range(folds + 1)
    with workspace(sample.sparkSession) as stage:
        term_counts = stage(term_counts.filter(train_count(1, folds) > 1))
        priors = term_counts.filter("term = ''").select(
            *(
                (train_count(1, s) + 1) / (train_count(0, s) + train_count(1, s) + 2)
                for s in splits
            )
        )
        weights = [
            F.log(
                (train_count(1, split) / prior + _PRIOR_COUNT)
                / (train_count(0, split) / (1 - prior) + _PRIOR_COUNT)
            )
            for split, prior in zip(splits, priors.first() or [0.5] * len(splits))
        ]
        weighted_terms = term_counts.select(
            "term", F.array(*weights).alias("weights")
        ).withColumn("best", F.array_max("weights"))
        rows = sorted(
            _drop_redundant_terms(
                weighted_terms.filter(F.col("best") >= MIN_TERM_WEIGHT).drop("best")
            ).collect()
        )
    terms = pa.array([row.term for row in rows], pa.string())
    weight_matrix = np.array([row.weights for row in rows]).reshape(
        len(rows), len(splits)
    )
    return [
        Lexicon(terms, np.where(column >= MIN_TERM_WEIGHT, column, 0.0))
        for column in weight_matrix.T
    ]


def _drop_redundant_terms(terms: DataFrame) -> DataFrame:
    """Keep the (term, weights) rows whose weight exceeds that of their next shorter stem in at least one lexicon."""
    stem = F.substring(
        "term", 1, F.least(F.length("term") - 1, F.lit(max(_STEM_LENGTHS)))
    )
    is_redundant = (
        F.array_max(
            F.zip_with(
                "weights",
                "stem_weights",
                lambda weight, stem_weight: weight - stem_weight,
            )
        )
        <= 0
    )
    return terms.join(
        terms.toDF("stem", "stem_weights"),
        (stem == F.col("stem")) & is_redundant,
        "left_anti",
    )


def _distinct_normalized_words(texts: pa.Array) -> pa.Array:
    words, offsets = split_words(texts)
    forms = normalize_words(words.dictionary)[0].dictionary_encode()
    vocab_size = max(len(forms.dictionary), 1)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    pair_keys = np.unique(
        text_indices * vocab_size + forms.indices.to_numpy()[words.indices.to_numpy()]
    )
    list_offsets = np.searchsorted(pair_keys // vocab_size, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        pa.array(list_offsets, pa.int32()),
        forms.dictionary.take(pair_keys % vocab_size),
    )
