"""Exact deduplication of texts, ignoring ASCII whitespace.

Counting quotient filters identify fingerprints that occur more than once. Only those candidate texts
are grouped by their bytes, so a fingerprint collision costs time but never changes the result.
Groups are reduced with aggregates, so map-side partial aggregation shrinks hot keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.llm.batches import sanitize_text
from yearbook.llm.columns import unpack_row, pack_row
from yearbook.llm.quotient_filter import find_duplicate_fingerprints
from yearbook.operators.skew import join_summary
from yearbook.sources.scratch import staged, workspace


def exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    fingerprint_bits: int = 64,
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (whitespace removed).

    Each duplicate group keeps the text with the most code points, with ties broken by lowest id, nulls last.
    Null, empty and blank texts are considered equal, and texts are compared in full. Repeated rows each get
    a result, and exactly one row per group is ``kept``. Empty input returns no rows. Other columns are ignored.
    """
    sanitized_df = docs.select(
        F.col(doc_id).alias("doc_id"), sanitize_text(text).alias("text")
    )
    normalized_df = sanitized_df.select(
        "doc_id",
        _dedup_sort_key("doc_id", "text").alias("precedence"),
        _remove_whitespace("text").alias("bare"),
    )
    keyed_df = normalized_df.withColumn(
        "fingerprint", _fingerprint(F.col("bare"), fingerprint_bits)
    )
    digest = F.sha2("bare", 256).alias("text_sha256")

    fingerprints_df = staged(keyed_df.select("doc_id", "fingerprint", digest))
    duplicate_keys_df = staged(
        find_duplicate_fingerprints(fingerprints_df, fingerprint_bits)
    )
    unique_df = fingerprints_df.join(
        duplicate_keys_df, "fingerprint", "left_anti"
    ).select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("bigint"),
        F.lit(True),
        "text_sha256",
    )
    with workspace(docs.sparkSession) as stage:
        candidates_df = stage(
            keyed_df.join(duplicate_keys_df, "fingerprint").withColumn(
                "number", F.monotonically_increasing_id()
            )
        )
        canonical_row = F.min(F.struct("precedence", "number")).alias("first")
        groups_df = candidates_df.groupBy("fingerprint", "bare").agg(
            canonical_row, F.count("*").alias("group_size")
        )
        keep_id = F.col("first.precedence.doc_id")
        is_kept = F.col("number") == F.col("first.number")
        joined_df = join_summary(candidates_df, groups_df, ["fingerprint", "bare"])
        verified_df = staged(
            joined_df.select(
                "doc_id",
                keep_id.alias("keep_id"),
                "group_size",
                is_kept.alias("kept"),
                digest,
            )
        )
    return verified_df.union(unique_df)


def drop_exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    fingerprint_bits: int = 64,
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, with all input columns. Texts are shuffled at most once."""
    keyed_df = docs.select(
        pack_row(),
        _fingerprint(_remove_whitespace(text), fingerprint_bits).alias("fingerprint"),
    )
    with workspace(docs.sparkSession) as stage:
        duplicate_keys_df = staged(
            find_duplicate_fingerprints(
                stage(keyed_df.select("fingerprint")), fingerprint_bits
            )
        )
    flagged_df = keyed_df.join(
        duplicate_keys_df.withColumn("suspect", F.lit(True)), "fingerprint", "left"
    )
    row = F.col("row")
    canonical_row = F.min_by(row, _dedup_sort_key(row[doc_id], row[text])).alias("row")
    deduplicated_df = (
        flagged_df.filter("suspect")
        .groupBy("fingerprint", _remove_whitespace(row[text]))
        .agg(canonical_row)
    )
    return unpack_row(
        flagged_df.filter(F.isnull("suspect"))
        .select("row")
        .union(deduplicated_df.select("row"))
    )


def _remove_whitespace(text: Column | str) -> Column:
    return F.regexp_replace(sanitize_text(text), r"[\x20\x09-\x0D]+", "")


def _fingerprint(normalized_text: Column, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(normalized_text), 64 - bits)


def _dedup_sort_key(doc_id: Column | str, text: Column | str) -> Column:
    """Build a key that sorts the row to keep first: longest text, then lowest id with nulls last."""
    negated_length = -F.length(sanitize_text(text))
    is_null_id = F.isnull(doc_id)
    return F.named_struct(
        F.lit("brevity"),
        negated_length,
        F.lit("nameless"),
        is_null_id,
        F.lit("doc_id"),
        doc_id,
    )
