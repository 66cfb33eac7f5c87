"""Selection of labelled training data for text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.llm.batches import sanitize_text

SAMPLE_ROWS = 20_000


def held_out(doc_id: str = "doc_id") -> Column:
    """Return true for the 20% of ids in the holdout set used to evaluate a classifier, and false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def resolve_labels(labels: DataFrame, label: str, doc_id: str = "doc_id") -> DataFrame:
    """Return one ``label`` of 0.0 or 1.0 per ``doc_id`` with a valid label. Conflicting labels resolve to 1.0."""
    labels_df = labels.select(
        F.col(doc_id).alias("doc_id"), F.col(label).cast("double").alias("label")
    )
    valid_df = labels_df.filter(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_labelled_docs(
    docs: DataFrame, resolved_labels: DataFrame, max_rows: int, doc_id: str, text: str
) -> DataFrame:
    """Return distinct (``text``, ``label``) pairs for up to ``max_rows`` ids from ``resolve_labels``, sampled by id hash.

    The sampled labels are bounded by ``max_rows``, so they are broadcast to avoid shuffling the corpus.
    """
    sampled_labels_df = resolved_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts_df = docs.select(
        F.col(doc_id).alias("doc_id"), sanitize_text(text).alias("text")
    )
    return (
        texts_df.join(F.broadcast(sampled_labels_df), "doc_id")
        .select("text", "label")
        .distinct()
    )
