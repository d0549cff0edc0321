"""Map vectors to positions along multiple randomly rotated and shifted Hilbert curves."""

from dataclasses import dataclass

import numpy as np

from playledger.llm.shingles import mix64

# Number of grid axes and bits per axis for each curve. The remaining bits of the 64-bit key hold a
# hash of the vector id, which acts as a salt to spread out vectors in dense grid cells.
AXES, BITS = 12, 4


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each cell. The first dimension of ``cells`` indexes the axes.

    See Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = np.array(cells, np.uint8, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    # The bits, interleaved level by level, now form the Gray code of the index.
    index = np.zeros(axes.shape[1:], np.uint64)
    parity = np.zeros(axes.shape[1:], np.uint8)
    for level in reversed(range(bits)):
        for axis in axes:
            parity ^= axis >> level & 1
            index = index << 1 | parity
    return index


@dataclass(frozen=True)
class Curves:
    """Projections, shifts and sorted sample keys for a set of Hilbert curves.

    A vector's *position* on a curve is the number of sample keys below its own key, so equal-width
    position ranges hold roughly equal numbers of vectors. Vectors are normalized, so magnitude is
    ignored.
    """

    projections: np.ndarray
    centres: np.ndarray
    shifts: np.ndarray
    milestones: np.ndarray

    @classmethod
    def fit(
        cls, ids: np.ndarray, vectors: np.ndarray, num_curves: int, seed: int = 0
    ) -> "Curves":
        """Fit ``num_curves`` curves, centring and scaling their grids on a sample of vectors."""
        rng = np.random.default_rng(seed)
        dim = vectors.shape[1]
        rotations = np.linalg.qr(rng.normal(size=(num_curves, max(dim, AXES), AXES))).Q[
            :, :dim
        ]
        projections = rotations.transpose(2, 0, 1)
        projected = projections @ _normalize_vectors(vectors).T
        stddevs = np.maximum(projected.std(axis=2, keepdims=True), 1e-9)
        centres = projected.mean(axis=2, keepdims=True) / stddevs
        grid_params = projections / stddevs, centres, rng.random((AXES, num_curves, 1))
        return cls(*grid_params, np.sort(_hilbert_keys(*grid_params, ids, vectors)))

    @property
    def length(self) -> int:
        """The number of positions on a curve."""
        return self.milestones.shape[1] + 1

    def positions(self, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's position on each curve, with shape (num_vectors, num_curves)."""
        keys = _hilbert_keys(self.projections, self.centres, self.shifts, ids, vectors)
        return np.column_stack([*map(np.searchsorted, self.milestones, keys)]).astype(
            np.int32
        )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _hilbert_keys(
    projections: np.ndarray,
    centres: np.ndarray,
    shifts: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
) -> np.ndarray:
    """Compute each vector's sort key on each curve, with shape (num_curves, num_vectors)."""
    squashed = np.tanh(projections @ _normalize_vectors(vectors).T - centres)
    cells = np.minimum((squashed + 1 + shifts) / 3 * 2**BITS, 2**BITS - 1)
    return hilbert_index(cells, BITS) << (64 - AXES * BITS) | mix64(ids) >> (
        AXES * BITS
    )
