"""Hilbert curve sort keys for vectors, with a separate random projection and shifted grid per curve.

Two nearby points can be far apart on a curve if a coarse cell boundary separates them. Shifting
the grid moves the boundaries. See Liao, Lopez and Leutenegger, "High dimensional similarity search
with space filling curves" (2001).
"""

from dataclasses import dataclass

import numpy as np

NUM_AXES = 12
BITS_PER_AXIS = 10


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert curves. ``axes`` has ``NUM_AXES`` projection columns per curve, scaled for unit variance."""

    centre: np.ndarray
    axes: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> "Curves":
        """Create ``num_curves`` random curves, centred and scaled to fit the rows of ``sample``."""
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        dim = max(len(centre), NUM_AXES)
        axes = np.hstack(
            [
                np.linalg.qr(rng.normal(size=(dim, NUM_AXES))).Q[: len(centre)]
                for _ in range(num_curves)
            ]
        )
        std = np.maximum(((sample - centre) @ axes).std(axis=0), 1e-12)
        return cls(centre, axes / std, rng.random(num_curves * NUM_AXES))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return a byte key for each vector and curve that sorts in curve order."""
        # Approximate the normal CDF so that cells fill evenly and outliers are not clipped.
        quantiles = 0.5 + 0.5 * np.tanh(
            0.85 * np.nan_to_num((vectors - self.centre) @ self.axes)
        )
        cells = np.minimum(
            (quantiles + self.shifts) * 2 ** (BITS_PER_AXIS - 1), 2**BITS_PER_AXIS - 1
        ).astype(np.uint16)
        return hilbert_keys(cells.reshape(-1, NUM_AXES), BITS_PER_AXIS).reshape(
            len(vectors), len(self.shifts) // NUM_AXES, -1
        )


def hilbert_keys(cells: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates as left-aligned big-endian bytes.

    Starting at the coarsest level, the lower bits are reflected or swapped to match the curve's
    orientation in their cell. Interleaving the bits by level then gives the Gray code of the index.
    See Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = np.array(cells.T, np.uint16, order="C")
    for level in range(num_bits - 1, 0, -1):
        low_bits_mask = np.uint16(2**level - 1)
        for axis in axes:
            reflect_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ reflect_mask)
            axis ^= swap_mask
            axes[0] ^= reflect_mask | swap_mask
    gray = np.concatenate(
        [(axes >> level & 1).astype(np.uint8) for level in range(num_bits - 1, -1, -1)]
    )
    for prev_bit, bit in zip(gray, gray[1:], strict=False):
        bit ^= prev_bit
    return np.ascontiguousarray(np.packbits(gray, axis=0).T)
