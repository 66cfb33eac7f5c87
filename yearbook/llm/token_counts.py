"""Exact token counts, for budgeting a corpus without storing its token ids."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.llm.batches import (
    flat,
    lengths_to_offsets,
    pack_binary,
    sliced_udf,
    segment_sums,
    sanitize_text,
)
from yearbook.llm.bpe import LEAF_BYTES, encode_batch
from yearbook.llm.merging import count_merged_tokens
from yearbook.llm.vocabulary import Vocabulary


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 1024, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more tokens than ``limit``) to every row.

    Each batch is pre-tokenized into one ragged array of pieces, and BPE merges are vectorized over it; see
    ``yearbook.llm.merging``. A special token that appears in a text counts as one token, and no special
    tokens are added. Requires no shuffle.

    Null and empty texts have zero bytes and zero tokens, and long texts are never truncated.
    Duplicate rows are preserved, and empty input returns no rows. Other columns pass through; existing
    columns with an output column's name are overwritten.
    """
    clean_text = sanitize_text(text)
    n_tokens = sliced_udf(
        lambda texts: pa.array(count_tokens_batch(texts, vocabulary)), "bigint"
    )(clean_text)
    counts_df = docs.withColumns(
        {"n_bytes": F.octet_length(clean_text).cast("bigint"), "n_tokens": n_tokens}
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def count_tokens_batch(texts: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Return the token count of each text in a batch of non-null texts."""
    segments_per_text = np.ones(len(texts), np.int64)
    if vocabulary.special:
        special_tokens = sorted(vocabulary.special, key=len, reverse=True)
        segments = pc.split_pattern_regex(
            texts, "|".join(map(re.escape, special_tokens))
        )
        texts = segments.flatten()
        segments_per_text = pc.list_value_length(segments).to_numpy()
    data, offsets = flat(texts)
    piece_offsets = vocabulary.piece_starts(data, offsets)
    first_piece_indices = np.searchsorted(
        piece_offsets, offsets[lengths_to_offsets(segments_per_text)]
    )
    return (
        segment_sums(
            _count_piece_tokens(data, piece_offsets, vocabulary), first_piece_indices
        )
        + segments_per_text
        - 1
    )


def _count_piece_tokens(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the token count of each pre-tokenized piece.

    A piece needs one iteration per distinct merge, which can mean thousands for a very long piece.
    Long pieces are therefore encoded in short chunks and fixed up at the boundaries, with the same result.
    """
    is_long = np.diff(offsets) > LEAF_BYTES
    pieces = pack_binary(data, offsets)
    counts = np.empty(len(is_long), np.int64)
    counts[~is_long] = count_merged_tokens(*flat(pieces.filter(~is_long)), vocabulary)
    counts[is_long] = (
        pc.binary_length(encode_batch(pieces.filter(is_long), vocabulary)).to_numpy()
        // 4
    )
    return counts
