"""Online repetition detection using catchers, based on Kosolobov, "Online Square Detection" (2014).

A square is a substring immediately followed by a copy of itself. If its period is between 2b and 4b - 1,
with b a power of two, its first half contains a full block of b words ending at a multiple of b. Each such
block gets a catcher once it is complete. While the block is within that distance, the catcher compares it
with the last b words after every new word, so two catchers of each size are active at a time. A match is
extended to the left, then to the right as words are appended, until a mismatch. Once it spans two periods,
each new word completes another square, and together these squares form a run.

Substrings are compared by 64-bit fingerprints. There is no lookahead, so appending words one at a time or
in batches gives the same result.
"""

from __future__ import annotations

import numpy as np

# The multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


class SquareDetector:
    """Detects runs with periods up to ``max_period`` in a stream of at most ``capacity`` non-negative word ids.

    Runs are rows of (start, length, period), where start is a zero-based word index and the period is minimal.
    """

    def __init__(self, capacity: int, max_period: int) -> None:
        self._longest_period = max_period
        # Row k holds the fingerprint of the 2 ** k words ending at each position. Position 0 precedes the first word.
        self._suffixes = np.zeros(
            (max(max_period.bit_length() - 1, 1), capacity + 1), np.uint64
        )
        self._length = 0
        # Matches that extend to the last word. The rows are period, start (exclusive) and end (inclusive).
        self._open = np.empty((3, 0), np.int64)

    def append(self, words: np.ndarray) -> np.ndarray:
        """Append words and return the runs that they terminate."""
        positions = np.arange(self._length + 1, self._length + 1 + len(words))
        self._extend_suffixes(words, positions)
        new_matches = (
            self._catch(1 << power, positions)
            for power in range(self._longest_period.bit_length())
        )
        matches = np.concatenate([self._open, *new_matches], axis=1)
        self._follow(matches)
        is_open = matches[2] == self._length
        self._open = _drop_period_multiples(matches[:, is_open])
        return _matches_to_runs(matches[:, ~is_open])

    def squares(self) -> np.ndarray:
        """Return the runs that are still open, one for each square ending at the last word."""
        return _matches_to_runs(self._open)

    def _extend_suffixes(self, words: np.ndarray, positions: np.ndarray) -> None:
        new_slice = slice(self._length + 1, self._length + 1 + len(words))
        self._length += len(words)
        self._suffixes[0, new_slice] = _hash_values(
            (words.astype(np.uint64) + np.uint64(1)) * _GOLDEN
        )
        for level, (half_hashes, full_hashes) in enumerate(
            zip(self._suffixes, self._suffixes[1:])
        ):
            full_hashes[new_slice] = _hash_values(
                half_hashes.take(positions - (1 << level), mode="clip") * _GOLDEN
                + half_hashes[new_slice]
            )

    def _catch(self, min_period: int, positions: np.ndarray) -> np.ndarray:
        """Return matches first detected at ``positions``, for periods from ``min_period`` up to the next power of two."""
        block_size = max(min_period // 2, 1)
        level = block_size.bit_length() - 1
        suffixes = self._suffixes[level]
        new_hashes = suffixes[self._length + 1 - len(positions) : self._length + 1]
        block_ends = ((positions - min_period) & -block_size) - np.arange(
            0, min_period, block_size
        )[:, None]
        hits = np.flatnonzero(suffixes.take(block_ends, mode="clip") == new_hashes)
        ends = positions.take(hits, mode="wrap")
        starts = block_ends.ravel()[hits] - block_size
        periods = ends - starts - block_size
        # A match that also covers the previous block was already detected by that block's catcher.
        is_new = suffixes.take(starts, mode="clip") != suffixes.take(
            starts + periods, mode="clip"
        )
        matches = np.stack([periods, starts, ends])[
            :, is_new & (periods <= self._longest_period)
        ]
        periods, starts, _ = matches
        for lower_level in reversed(range(level)):
            starts -= (
                self._suffixes[lower_level, starts]
                == self._suffixes[lower_level, starts + periods]
            ) << lower_level
        return matches

    def _follow(self, matches: np.ndarray) -> None:
        """Extend each match to the right, in place, while its period holds, halving the stride at each level."""
        periods, _, ends = matches
        for level in reversed(range(len(self._suffixes))):
            suffixes = self._suffixes[level]
            stride = 1 << level
            active = np.arange(len(ends))
            while len(active := active[ends[active] + stride <= self._length]):
                next_ends = ends[active] + stride
                active = active[
                    suffixes[next_ends] == suffixes[next_ends - periods[active]]
                ]
                ends[active] += stride


def _drop_period_multiples(matches: np.ndarray) -> np.ndarray:
    """Drop open matches whose period is a proper multiple of the smallest period with the same start.

    Both matches end at the same word. Without this, a repetition of n words would leave about n matches
    to extend on every append.
    """
    matches = matches[:, np.lexsort(matches[:2])]
    periods, starts, _ = matches
    min_periods = periods[np.searchsorted(starts, starts)]
    return matches[:, (periods == min_periods) | (periods % min_periods != 0)]


def _matches_to_runs(matches: np.ndarray) -> np.ndarray:
    """Convert matches that contain a square to runs, dropping multiples of a run's period, which match the same span."""
    periods, starts, ends = matches
    runs = np.column_stack([starts, ends - starts, periods])[
        ends - starts >= 2 * periods
    ]
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]


def _hash_values(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(30)
    values *= _SCRAMBLE
    values ^= values >> np.uint64(27)
    return values
