"""Hilbert curve indexing of randomly projected and shifted vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DIMENSIONS, BITS = 12, 5
# Maximum shift of a curve's grid along each axis, as a fraction of the data range.
_SHIFT = 0.5


@dataclass(frozen=True)
class HilbertCurves:
    """A set of vector orderings that place a query near the rows with which it has a large inner product.

    Rows are augmented with one coordinate so that they all have the maximum norm, ``longest``, and queries
    are rescaled to that norm. This reduces maximum inner product search to nearest neighbour search.
    """

    longest: float
    directions: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_norm: float, n_curves: int, seed: int
    ) -> HilbertCurves:
        """Fit ``n_curves`` random curves, each centred and scaled using a sample of the rows."""
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((sample.shape[1] + 1, n_curves * DIMENSIONS))
        projected = _augment_vectors(sample, max_norm, as_query=False) @ directions
        scale = np.maximum(projected.std(axis=0), 1e-9)
        return cls(
            max_norm,
            directions,
            projected.mean(axis=0),
            scale,
            rng.uniform(0, _SHIFT, len(scale)),
        )

    def keys(self, vectors: np.ndarray, as_query: bool) -> np.ndarray:
        """Return each vector's Hilbert index on each curve. Vectors must be non-zero."""
        standardized = (
            _augment_vectors(vectors, self.longest, as_query) @ self.directions
            - self.centre
        ) / self.scale
        # Approximate the normal CDF so that vectors are spread about evenly across grid cells.
        uniform = (1 + np.tanh(0.85 * standardized)) / 2
        cells = np.minimum(
            (uniform + self.shifts) / (1 + _SHIFT) * (1 << BITS), (1 << BITS) - 1
        ).astype(np.int64)
        return hilbert_index(cells.reshape(-1, DIMENSIONS), BITS).reshape(
            len(vectors), -1
        )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates, which must be less than ``2 ** bits``.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo each level's reflections and
    axis swaps, interleave the bits, and decode the result as a Gray code.
    """
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = axis >> level & 1 == 1
            swap_bits = np.where(is_reflected, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_reflected, low_bits_mask, swap_bits)
            axis ^= swap_bits
    index, parity = np.zeros(len(cells), np.int64), 0
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity = parity ^ axis >> level & 1
            index = index << 1 | parity
    return index


def _augment_vectors(
    vectors: np.ndarray, max_norm: float, as_query: bool
) -> np.ndarray:
    scaled = vectors / (
        np.linalg.norm(vectors, axis=1, keepdims=True) if as_query else max_norm
    )
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
    )
