"""Rank-synchronous BPE: applies merges to many byte sequences at once, stored as one ragged array."""

from __future__ import annotations

import numpy as np

from yearbook.llm.batches import (
    flat,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    find_run_starts,
    segment_sums,
)
from yearbook.llm.vocabulary import NO_MERGE, Vocabulary

# Sentinel for a byte that continues the preceding token.
CONTINUATION = -1


def encode_by_byte_offset(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the id of the token starting at each byte, or ``CONTINUATION``. Sequences must be non-empty."""
    tokens, distinct_offsets, inverse_indices = _merge_distinct(
        data, offsets, vocabulary
    )
    return tokens[concat_ranges(distinct_offsets[inverse_indices], np.diff(offsets))]


def count_merged_tokens(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the token count of each sequence after merging. Sequences must be non-empty."""
    tokens, distinct_offsets, inverse_indices = _merge_distinct(
        data, offsets, vocabulary
    )
    return segment_sums(tokens != CONTINUATION, distinct_offsets)[inverse_indices]


def _merge_distinct(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary):
    """Encode each distinct sequence once. Return their tokens, their offsets and each input's index among them."""
    sequences = pack_binary(data, offsets).dictionary_encode()
    distinct_data, distinct_offsets = flat(sequences.dictionary)
    return (
        _apply_merges(distinct_data, distinct_offsets, vocabulary),
        distinct_offsets,
        sequences.indices.to_numpy(),
    )


def _apply_merges(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Apply BPE in rounds, each merging all occurrences of every sequence's lowest-ranked pair.

    This is equivalent to merging one pair at a time, because a merge only creates pairs of a higher rank.
    Finished sequences are dropped from the arrays, and only pairs adjacent to a merge are looked up again.
    """
    tokens = np.full(len(data), CONTINUATION, np.int32)
    symbols = vocabulary.byte_ids[data]
    positions = np.arange(len(data), dtype=np.int32)
    is_last = np.zeros(len(data), bool)
    is_last[offsets[1:] - 1] = True
    ranks = np.full(len(data), NO_MERGE, np.int32)
    stale_idx = np.flatnonzero(~is_last)
    while len(symbols):
        ranks[stale_idx] = vocabulary.pair_ranks(
            symbols[stale_idx], symbols[stale_idx + 1]
        )
        lengths = np.diff(np.flatnonzero(is_last), prepend=-1)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, lengths_to_offsets(lengths)[:-1]), lengths
        )
        is_active = min_ranks != NO_MERGE
        finished_idx = np.flatnonzero(~is_active)
        tokens[positions[finished_idx]] = symbols[finished_idx]

        merge_idx = _drop_overlapping_pairs(
            np.flatnonzero((ranks == min_ranks) & is_active)
        )
        symbols[merge_idx] = vocabulary.merged_ids[ranks[merge_idx]]
        is_last[merge_idx], ranks[merge_idx] = is_last[merge_idx + 1], NO_MERGE
        is_active[merge_idx + 1] = False
        changed = np.zeros(len(symbols), bool)
        changed[merge_idx] = True
        keep_idx = np.flatnonzero(is_active)
        symbols = symbols[keep_idx]
        positions = positions[keep_idx]
        is_last = is_last[keep_idx]
        ranks = ranks[keep_idx]
        changed = changed[keep_idx]
        stale_idx = np.flatnonzero((changed[:-1] | changed[1:]) & ~is_last[:-1])
    return tokens


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, as in ``aaaa``, starting with the leftmost."""
    indices = np.arange(len(pair_starts))
    run_starts = find_run_starts(pair_starts - indices)
    return pair_starts[
        (indices - np.repeat(run_starts, np.diff(run_starts, append=len(pair_starts))))
        & 1
        == 0
    ]
