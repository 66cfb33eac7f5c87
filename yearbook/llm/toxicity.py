"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.llm.batches import (
    count_bytes,
    stack_features,
    flat,
    sliced_udf,
    split_words,
    segment_sums,
    sanitize_text,
)
from yearbook.llm.columns import unpack_row, pack_row
from yearbook.llm.labelled import SAMPLE_ROWS, resolve_labels, sample_labelled_docs
from yearbook.llm.lexicon import (
    MIN_TERM_WEIGHT,
    Lexicon,
    learn_lexicons,
    normalize_words,
)
from yearbook.operators.rows import union_by_name
from yearbook.sources.scratch import create_local_df, workspace

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """you your yours yourself you're u ur du dich dir dein deine euch tu toi te ton ta tes vous votre
tú ti tus usted ustedes vosotros""".split()

_NUM_FOLDS = 5
# Minimum lexicon weights for a word to count as mild, medium and strong evidence of toxicity.
_WEIGHT_THRESHOLDS = (MIN_TERM_WEIGHT, 2.0, 3.0)
_NEARBY_WORDS, _PASSAGE_WORDS = 5, 100


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If ``trees`` is None (e.g. single-class training data), every text scores ``base_rate``."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5). Requires no shuffle.

        The score depends only on the full text, so duplicate rows get the same score. Null and empty texts
        are scored as having no words. Other columns pass through; existing columns with an output column's
        name are overwritten. Empty input returns no rows.
        """
        if self.trees is None:
            scored_df = docs.select(pack_row(), F.lit(self.base_rate).alias("score"))
        else:
            features_df = docs.select(
                pack_row(),
                array_to_vector(_build_features_column(text, self.lexicon)).alias(
                    "features"
                ),
            )
            scored_df = self.calibration.transform(
                _with_tree_probability(self.trees, features_df)
            )
        return unpack_row(
            scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int")),
            "score",
            "predicted",
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = SAMPLE_ROWS,
    trees: int = 12,
    label: str = "toxic",
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on at most ``sample_rows`` labelled documents. Null labels and ids are ignored.

    The lexicon is learned from the same sample. Training features use out-of-fold lexicons, so the trees
    see out-of-vocabulary words just as they will at inference time. The trees are trained on four of the
    five folds and calibrated on the held-out fold. Duplicate texts share a fold. The model is deterministic
    regardless of row order or partitioning. Empty input yields a model that scores every text 0.
    """
    spark = docs.sparkSession
    sample_df = sample_labelled_docs(
        docs, resolve_labels(labels, label, doc_id), sample_rows, doc_id, text
    )
    with workspace(spark) as stage:
        sample_df = stage(
            sample_df.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)))
        )
        *out_of_fold_lexicons, lexicon = learn_lexicons(sample_df, _NUM_FOLDS)
        fold_dfs = (
            sample_df.filter(F.col("fold") == fold).select(
                "label",
                "fold",
                _build_features_column("text", fold_lexicon).alias("features"),
            )
            for fold, fold_lexicon in enumerate(out_of_fold_lexicons)
        )
        # Floating-point rounding breaks ties between splits, so sort the bounded sample in one partition for determinism.
        examples_df = (
            stage(union_by_name(fold_dfs))
            .coalesce(1)
            .sortWithinPartitions("features", "label")
        )
        examples_df = examples_df.withColumn("features", array_to_vector("features"))
        train_df = examples_df.filter("fold > 0")
        calibration_df = examples_df.filter("fold = 0")
        if train_df.agg(F.count_distinct("label")).first()[0] < 2:
            return ToxicityModel(
                lexicon, None, None, examples_df.agg(F.avg("label")).first()[0] or 0.0
            )

        classifier = GBTClassifier(
            maxIter=trees,
            maxDepth=3,
            maxBins=128,
            stepSize=0.3,
            minInstancesPerNode=3,
            seed=0,
        )
        gbt_model = classifier.fit(train_df)
        # Anchor points at (0, 0) and (1, 1) keep the curve increasing if the calibration fold is missing a class.
        anchors_df = create_local_df(
            spark, [(0.0, 0.0), (1.0, 1.0)], {"vote": "double", "label": "double"}
        )
        probabilities_df = (
            _with_tree_probability(gbt_model, calibration_df)
            .select("vote", "label")
            .union(anchors_df)
            .coalesce(1)
        )
        calibration = IsotonicRegression(featuresCol="vote", predictionCol="score").fit(
            probabilities_df
        )
        return ToxicityModel(lexicon, gbt_model, calibration, 0.0)


def extract_toxicity_features(texts: pa.Array, lexicon: Lexicon) -> list[np.ndarray]:
    """Compute per-text features: lexicon density, second-person proximity, uppercase, punctuation and obfuscation."""
    words, offsets = split_words(texts)
    word_ids = words.indices.to_numpy()
    n_words = np.maximum(np.diff(offsets), 1)
    normalized_words, is_obfuscated = normalize_words(words.dictionary)
    weights = lexicon.weigh(normalized_words)

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, offsets))

    def find_positions(dictionary_mask: pa.Array) -> np.ndarray:
        return np.flatnonzero(np.asarray(dictionary_mask)[word_ids])

    features = [segment_sums(weights[word_ids], offsets) / n_words]
    for threshold in _WEIGHT_THRESHOLDS:
        hits = find_positions(weights >= threshold)
        text_indices = np.searchsorted(offsets, hits, "right") - 1
        distinct_hits = np.bincount(
            np.unique(text_indices << 32 | word_ids[hits]) >> 32, minlength=len(texts)
        )
        passage_ends = np.minimum(hits + _PASSAGE_WORDS, offsets[text_indices + 1])
        passage_hits = np.searchsorted(hits, passage_ends) - np.arange(len(hits))
        max_passage_hits = np.zeros(len(texts), np.int64)
        np.maximum.at(max_passage_hits, text_indices, passage_hits)
        features += [count_per_text(hits) / n_words, distinct_hits, max_passage_hits]

    hits = find_positions(weights >= MIN_TERM_WEIGHT)
    text_indices = np.searchsorted(offsets, hits, "right") - 1
    pronoun_positions = find_positions(
        pc.is_in(
            normalized_words, pa.array(SECOND_PERSON_PRONOUNS, normalized_words.type)
        )
    )
    window_starts = np.maximum(hits - _NEARBY_WORDS, offsets[text_indices])
    window_ends = np.minimum(hits + _NEARBY_WORDS + 1, offsets[text_indices + 1])
    hits_near_pronoun = hits[
        np.searchsorted(pronoun_positions, window_ends)
        > np.searchsorted(pronoun_positions, window_starts)
    ]
    uppercase_positions = find_positions(pc.utf8_is_upper(words.dictionary))
    signal_positions = (
        pronoun_positions,
        hits_near_pronoun,
        uppercase_positions,
        find_positions(is_obfuscated),
        hits[is_obfuscated[word_ids[hits]]],
    )
    data, byte_offsets = flat(texts)
    punctuation_counts = (
        count_bytes(data, byte_offsets, chars) for chars in ("!?", string.punctuation)
    )
    return [
        *features,
        *(
            counts / n_words
            for counts in (*map(count_per_text, signal_positions), *punctuation_counts)
        ),
        n_words,
    ]


def _build_features_column(text: str, lexicon: Lexicon) -> Column:
    return sliced_udf(
        lambda texts: stack_features(extract_toxicity_features(texts, lexicon)),
        "array<double>",
    )(sanitize_text(text))


def _with_tree_probability(
    trees: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "vote", vector_to_array(F.col("probability"))[1]
    )
