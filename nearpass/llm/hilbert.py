"""Shifted Hilbert curves over random projections of vectors.

See Liao, Lopez and Leutenegger, "High Dimensional Similarity Search with Space Filling Curves", 2001, and
Skilling, "Programming the Hilbert Curve", 2004.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_AXES, _BITS = 12, 5
_MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each cell in a grid of side ``2 ** bits``. Axis 0 holds the coordinates."""
    axes = cells.astype(np.int16)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask
    gray = np.zeros(axes.shape[1:], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            gray = (gray << 1) | ((axis >> bit) & 1)
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray


@dataclass(frozen=True)
class HilbertCurves:
    """Vector orderings that place a query near the points that have a large inner product with it.

    Points are divided by ``max_norm`` and lifted onto the unit sphere with an extra coordinate, and queries are
    normalized to unit length. The nearest point then has the maximum inner product (Neyshabur and Srebro, 2015).
    """

    max_norm: float
    projections: np.ndarray
    centres: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_norm: float, n_curves: int, seed: int
    ) -> HilbertCurves:
        """Generate random projections and shifts, scaling each projection to unit variance on ``sample``."""
        rng = np.random.default_rng(seed)
        lifted = _lift_to_unit_sphere(sample, np.zeros(len(sample), bool), max_norm)
        n_dims = lifted.shape[1]
        bases = [
            np.linalg.qr(rng.normal(size=(n_dims, n_dims)))[0]
            for _ in range(0, _AXES * n_curves, n_dims)
        ]
        directions = np.hstack(bases)[:, : _AXES * n_curves]
        projections = directions / np.maximum((lifted @ directions).std(axis=0), 1e-9)
        shifts = rng.uniform(0, _MAX_SHIFT, _AXES * n_curves)
        return cls(max_norm, projections, (lifted @ projections).mean(axis=0), shifts)

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys, with one row per vector and one column per curve."""
        z_scores = (
            _lift_to_unit_sphere(vectors, is_query, self.max_norm) @ self.projections
            - self.centres
        )
        # Approximate the normal CDF so that points are evenly distributed across cells.
        quantiles = 0.5 + 0.5 * np.tanh(0.85 * z_scores)
        cells = (quantiles + self.shifts) / (1 + _MAX_SHIFT) * (1 << _BITS)
        return hilbert_keys(
            cells.reshape(len(vectors), _AXES, -1).swapaxes(0, 1), _BITS
        )


def _lift_to_unit_sphere(
    vectors: np.ndarray, is_query: np.ndarray, max_norm: float
) -> np.ndarray:
    scaled = (
        vectors / np.where(is_query, np.linalg.norm(vectors, axis=1), max_norm)[:, None]
    )
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
