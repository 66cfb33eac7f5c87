"""The adaptive prefix filter of Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012).

With shingles globally ordered by ascending frequency, two sets with a required overlap of ``o`` share
at least ``l`` of their first ``size - o + l`` shingles. A higher level ``l`` means a longer prefix to
compare but fewer candidates to verify, so each set uses the level with the lowest estimated cost.

Shingles unique to one document sort first and can never match, so a set is stored as its size plus
its remaining ``shared`` shingles. Similarities are integer percentages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from yearbook.llm.batches import lengths_to_offsets, concat_ranges, segment_sums

PROFILE_SCHEMA = (
    "doc_id bigint, size bigint, likeness binary, level int, shared array<bigint>"
)
LINKS_SCHEMA = "number bigint, doc_id bigint, links bigint, root bigint"

# Longer prefixes filter no better in practice. The level never affects the result.
MAX_PREFIX_LEVEL = 8


def min_required_overlap(size, percent: int):
    """Return the minimum overlap a set of this size needs to reach the similarity threshold."""
    return (size * percent + 99) // 100


def choose_prefix_level(frequencies: np.ndarray, size: int, percent: int) -> int:
    """Return the lowest-cost prefix level, given the ascending frequencies of a set's shared shingles.

    Each prefix shingle costs one step per other document containing it, and verifying a candidate costs
    ``size`` steps. A candidate at level l accounts for l prefix steps, which bounds the candidate count.
    """
    base_length = len(frequencies) - min_required_overlap(size, percent)
    filter_costs = np.cumsum(frequencies[: base_length + MAX_PREFIX_LEVEL] - 1.0)[
        base_length:
    ]
    max_candidates = np.minimum.accumulate(
        filter_costs / np.arange(1, len(filter_costs) + 1)
    )
    return int(np.argmin(filter_costs + size * max_candidates)) + 1


def profiles(
    ids: pa.ChunkedArray,
    shingles: np.ndarray,
    frequencies: np.ndarray,
    offsets: np.ndarray,
    percent: int,
) -> pa.Table:
    """Return each document's ``size`` and, if it shares enough shingles to match, its ``likeness`` signature.

    Documents with the same signature have the same size and shared shingles, and therefore the same links.
    Only the first of them in this batch carries the ``level`` and the ``shared`` shingles in prefix order.
    """
    sizes = np.diff(offsets)
    is_shared = frequencies > 1
    can_match = (
        (sizes > 0)
        & (segment_sums(is_shared, offsets) >= min_required_overlap(sizes, percent))
        & ids.is_valid().to_numpy()
    )
    signatures = [None] * len(sizes)
    levels = [None] * len(sizes)
    shared = [None] * len(sizes)
    seen = set()
    for row in np.flatnonzero(can_match):
        indices = offsets[row] + np.flatnonzero(
            is_shared[offsets[row] : offsets[row + 1]]
        )
        signatures[row] = xxhash.xxh3_128_digest(
            shingles[indices].tobytes() + sizes[row].tobytes()
        )
        if signatures[row] not in seen:
            seen.add(signatures[row])
            indices = indices[np.argsort(frequencies[indices], kind="stable")]
            levels[row], shared[row] = choose_prefix_level(
                frequencies[indices], sizes[row], percent
            ), shingles[indices].view(np.int64)
    columns = [
        pa.array(signatures, pa.binary()),
        pa.array(levels, pa.int32()),
        pa.array(shared, pa.list_(pa.int64())),
    ]
    return pa.table(
        [ids, sizes, *columns], ["doc_id", "size", "likeness", "level", "shared"]
    )


def link_tile(
    anchor: int,
    left_block: int,
    right_block: int,
    tile: pa.Table,
    percent: int,
    count_links: bool,
) -> pa.Table:
    """Link similar sets between two blocks of an anchor's group, without materialising the pairs.

    Returns each linked set's number of ``links`` to documents and its ``root``, the smallest id it is
    connected to in this tile. A pair that also shares a smaller anchor is handled under that anchor.
    Unless ``count_links`` is set, sets in the same ``component`` or already connected here are skipped.
    """
    tile = tile.sort_by("doc_id")
    ids, sizes, copies, levels, blocks = (
        tile[name].to_numpy() for name in ("doc_id", "size", "copies", "level", "block")
    )
    shingles, shingle_rows, lengths = _flatten_list_column(tile["shared"])
    anchors, anchor_rows, _ = _flatten_list_column(tile["anchors"])
    prefix_indices = concat_ranges(
        lengths_to_offsets(lengths)[:-1],
        lengths - min_required_overlap(sizes, percent) + levels,
    )
    shingle_bitsets = _build_bitsets(shingles, shingle_rows, len(ids))
    prefix_bitsets = _build_bitsets(
        shingles[prefix_indices], shingle_rows[prefix_indices], len(ids)
    )
    smaller_anchor_bitsets = _build_bitsets(
        anchors[anchors < anchor], anchor_rows[anchors < anchor], len(ids)
    )

    _, first_rows, components = np.unique(
        tile["component"].to_numpy(), return_index=True, return_inverse=True
    )
    links = np.zeros(len(ids), np.int64)
    roots = first_rows[components]
    right_rows = np.flatnonzero(blocks == right_block)
    for row in np.flatnonzero(blocks == left_block):

        def meets_threshold(overlap: np.ndarray, candidates: np.ndarray) -> np.ndarray:
            return 100 * overlap >= percent * (sizes[row] + sizes[candidates] - overlap)

        candidates = (
            right_rows[right_rows > row] if left_block == right_block else right_rows
        )
        candidates = (
            candidates if count_links else candidates[roots[candidates] != roots[row]]
        )
        if not len(candidates):
            continue
        candidates = candidates[
            meets_threshold(np.minimum(lengths[row], lengths[candidates]), candidates)
        ]
        candidates = candidates[
            _count_overlaps(smaller_anchor_bitsets, row, candidates) == 0
        ]
        candidates = candidates[
            _count_overlaps(prefix_bitsets, row, candidates)
            >= np.minimum(levels[row], levels[candidates])
        ]
        candidates = candidates[
            meets_threshold(
                _count_overlaps(shingle_bitsets, row, candidates), candidates
            )
        ]
        if len(candidates):
            links[row] += copies[candidates].sum()
            links[candidates] += copies[row]
            is_merged = np.zeros(len(ids), bool)
            is_merged[roots[candidates]] = is_merged[roots[row]] = True
            roots[is_merged[roots]] = np.argmax(is_merged)
    result = pa.table(
        [tile["number"], ids, links, ids[roots]], ["number", "doc_id", "links", "root"]
    )
    return result.filter(pa.array(links > 0))


def _flatten_list_column(
    column: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a list column's flattened values, the row index of each value, and the length of each row."""
    lengths = pc.list_value_length(column).to_numpy()
    return (
        pc.list_flatten(column).to_numpy(),
        np.repeat(np.arange(len(lengths)), lengths),
        lengths,
    )


def _build_bitsets(values: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Build one bitset per row over the values that occur in more than one row."""
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts[codes] > 1
    bit_indices = (np.cumsum(counts > 1) - 1)[codes[is_shared]]
    n_words = np.count_nonzero(counts > 1) // 64 + 1
    matrix = np.zeros(n_rows * n_words, np.uint64)
    np.bitwise_or.at(
        matrix,
        rows[is_shared] * n_words + (bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63).astype(np.uint64),
    )
    return matrix.reshape(n_rows, n_words)


def _count_overlaps(
    bitsets: np.ndarray, row: int, candidates: np.ndarray
) -> np.ndarray:
    return np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
        axis=1, dtype=np.int64
    )
