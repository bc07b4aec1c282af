"""Randomly rotated and shifted Hilbert curves over projected vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Standard deviations that the grid covers on each side of the centre, before shifting.
_SPREAD = 3.0


@dataclass(frozen=True)
class HilbertCurves:
    """Locality-preserving orderings of a space. Nearby vectors get nearby keys on some curves."""

    centre: np.ndarray
    axes: (
        np.ndarray
    )  # Per-curve projection matrix from the input space to the unit cube
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, count: int, dimensions: int, seed: int
    ) -> HilbertCurves:
        """Draw random axes for each curve, biased towards the sample's high-variance directions."""
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        dimensions = min(dimensions, sample.shape[1])
        centred = sample - centre
        axes = []
        for _ in range(count):
            basis = np.linalg.qr(
                centred.T @ rng.normal(size=(len(sample), dimensions))
            ).Q
            axes.append(
                basis / (4 * _SPREAD * ((centred @ basis).std(axis=0).max() or 1.0))
            )
        return cls(centre, np.stack(axes), rng.uniform(0.25, 0.75, (count, dimensions)))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert index on each curve."""
        n_curves, dimensions = self.shifts.shape
        bits = min(63 // dimensions, 31)
        points = (
            np.einsum("vd,cdk->kvc", vectors - self.centre, self.axes)
            + self.shifts.T[:, None]
        )
        cells = np.clip(np.nan_to_num(points) * 2**bits, 0, 2**bits - 1).astype(
            np.int64
        )
        return hilbert_index(cells.reshape(dimensions, -1), bits).reshape(-1, n_curves)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell, given one row of integer coordinates per axis.

    Uses the transposition method of Skilling (2004).
    """
    cells = cells.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in cells:
            is_reflected = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_reflected, 0, (cells[0] ^ axis) & low_mask)
            cells[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask
    gray_code = np.zeros(cells.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in cells:
            gray_code = gray_code << 1 | axis >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray_code ^= gray_code >> shift
    return gray_code
