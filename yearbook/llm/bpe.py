"""Byte-level BPE encoding and decoding, implemented as binary tree reductions.

Encoded segments of a text form a monoid: the empty segment is the identity, and two adjacent segments
are combined by re-encoding a window around their boundary. This relies on one invariant: a token
sequence is the encoding of its bytes if and only if every adjacent token pair is the encoding of its
own bytes, since the first merge to cross a boundary would also cross it for that pair in isolation. So
if a re-encoded window keeps its first and last tokens, every adjacent pair inside, outside and across
the window edges is a valid encoding, and no other token can change.

Token ids are packed as little-endian unsigned 32-bit integers, matching the training shard layout.
Read them with ``numpy.frombuffer(token_ids, "<u4")``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.llm.batches import (
    flat,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    sliced_udf,
    sanitize_text,
)
from yearbook.llm.merging import CONTINUATION, encode_by_byte_offset
from yearbook.llm.vocabulary import Vocabulary

LEAF_BYTES = 512
LEAF_TOKENS = 256


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns. Special token strings are encoded as ordinary text.

    Null and empty texts produce no tokens, and long texts are never truncated. Duplicate rows are each
    encoded. Other columns pass through unless an output column of the same name replaces them. No shuffle
    is required. Empty input returns no rows.
    """
    encode_udf = sliced_udf(lambda texts: encode_batch(texts, vocabulary), "binary")
    return _with_token_count(
        docs.withColumn("token_ids", encode_udf(sanitize_text(text)))
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a binary ``decoded`` column.

    Null ids decode to empty bytes, and an out-of-vocabulary id raises an error. Otherwise behaves like ``encode``.
    """
    decode_udf = sliced_udf(lambda ids: decode_batch(ids, vocabulary), "binary")
    return encoded_df.withColumn(
        "decoded", decode_udf(F.coalesce(token_ids, F.lit(b"")))
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single UDF, so ids are transferred between Python and the JVM only once."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode_batch(texts, vocabulary)
        return pa.StructArray.from_arrays(
            [ids, decode_batch(ids, vocabulary)], ["token_ids", "decoded"]
        )

    result = sliced_udf(
        encode_and_decode, "struct<token_ids: binary, decoded: binary>"
    )(sanitize_text(text))
    return _with_token_count(
        docs.withColumns({"token_ids": result.token_ids, "decoded": result.decoded})
    )


def encode_batch(
    texts: pa.Array, vocabulary: Vocabulary, leaf_bytes: int = LEAF_BYTES
) -> pa.Array:
    """Encode non-null texts as packed token ids. The trees of all texts are reduced together, level by level."""
    data, offsets = flat(texts)
    piece_starts = vocabulary.piece_starts(data, offsets)
    levels = _build_tree_levels(offsets[:-1], offsets[1:], leaf_bytes)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[piece_starts] = True
    for _, split_points, _ in levels:
        is_split[split_points] = True
    tokens = encode_by_byte_offset(data, np.flatnonzero(is_split), vocabulary)
    for lows, split_points, highs in reversed(levels):
        # Tokens never cross pre-tokenizer piece boundaries, so a merge stays within the piece containing its split point.
        lower_bounds = np.maximum(
            lows, piece_starts[np.searchsorted(piece_starts, split_points, "right") - 1]
        )
        upper_bounds = np.minimum(
            highs, piece_starts[np.searchsorted(piece_starts, split_points)]
        )
        needs_merge = lower_bounds < split_points
        _merge_at_boundaries(
            tokens,
            data,
            lower_bounds[needs_merge],
            split_points[needs_merge],
            upper_bounds[needs_merge],
            vocabulary,
        )
    token_starts = np.flatnonzero(tokens != CONTINUATION)
    return pack_binary(
        tokens[token_starts].astype("<u4"), np.searchsorted(token_starts, offsets)
    )


def decode_batch(token_ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode non-null packed token ids to bytes by looking up the leaves and recursively concatenating halves."""
    ids, offsets = flat(token_ids)
    token_bytes = pc.take(vocabulary.token_bytes, ids.view("<u4"))
    if token_bytes.null_count:
        raise ValueError("a token id is not in the vocabulary")
    data, byte_offsets = flat(token_bytes)

    def decode_range(low: int, high: int) -> bytes:
        if high - low <= LEAF_TOKENS:
            return data[byte_offsets[low] : byte_offsets[high]].tobytes()
        return decode_range(low, (low + high) // 2) + decode_range(
            (low + high) // 2, high
        )

    token_offsets = (offsets // 4).tolist()
    return pa.array(
        [
            decode_range(low, high)
            for low, high in zip(token_offsets, token_offsets[1:])
        ],
        pa.binary(),
    )


def _build_tree_levels(
    lows: np.ndarray, highs: np.ndarray, leaf_bytes: int
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bisect segments recursively and return the internal nodes as (low, split point, high) per level, root first."""
    needs_split = highs - lows > leaf_bytes
    if not needs_split.any():
        return []
    lows = lows[needs_split]
    highs = highs[needs_split]
    split_points = (lows + highs) // 2
    return [
        (lows, split_points, highs),
        *_build_tree_levels(
            np.append(lows, split_points), np.append(split_points, highs), leaf_bytes
        ),
    ]


def _merge_at_boundaries(
    tokens: np.ndarray,
    data: np.ndarray,
    lower_bounds: np.ndarray,
    split_points: np.ndarray,
    upper_bounds: np.ndarray,
    vocabulary: Vocabulary,
) -> None:
    """Re-encode ``tokens`` in place around each split point, doubling the window until both ends are stable."""
    positions = concat_ranges(lower_bounds, upper_bounds - lower_bounds)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions[tokens[positions] != CONTINUATION]] = is_boundary[
        upper_bounds
    ] = True
    token_bounds = np.flatnonzero(is_boundary)
    lower_bounds, split_points, upper_bounds = (
        np.searchsorted(token_bounds, byte_offsets)
        for byte_offsets in (lower_bounds, split_points, upper_bounds)
    )
    radius = 2
    while len(split_points):
        start = np.maximum(split_points - radius, lower_bounds)
        stop = np.minimum(split_points + radius, upper_bounds)
        first_offset = token_bounds[start]
        last_offset = token_bounds[stop - 1]
        lengths = token_bounds[stop] - token_bounds[start]
        window = concat_ranges(first_offset, lengths)
        offsets = lengths_to_offsets(lengths)
        reencoded = encode_by_byte_offset(data[window], offsets, vocabulary)
        left_stable = (start == lower_bounds) | (
            reencoded[offsets[:-1]] == tokens[first_offset]
        )
        right_stable = (stop == upper_bounds) | (
            reencoded[offsets[:-1] + last_offset - first_offset] == tokens[last_offset]
        )
        stable = left_stable & right_stable
        update_mask = np.repeat(stable, lengths)
        tokens[window[update_mask]] = reencoded[update_mask]
        lower_bounds, split_points, upper_bounds, radius = (
            lower_bounds[~stable],
            split_points[~stable],
            upper_bounds[~stable],
            2 * radius,
        )


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn(
        "n_tokens", F.shiftright(F.octet_length("token_ids").cast("bigint"), 2)
    )
