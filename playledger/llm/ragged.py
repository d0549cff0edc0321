"""Ragged arrays: variable-length lists stored in one flat array, used to process text in tasks."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of identical rows, followed by the final end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def iter_runs(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, end)`` of each run of rows that are equal in all columns."""
    return pairwise(run_bounds(*columns).tolist())


@dataclass(frozen=True)
class Ragged:
    """List ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets span 0 to ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: list[list[int]], dtype: str) -> "Ragged":
        values = np.fromiter(chain.from_iterable(lists), dtype)
        return cls(values, lengths_to_offsets(np.fromiter(map(len, lists), np.int64)))

    @classmethod
    def from_bytes(cls, column: pa.Array, dtype: np.dtype | str = "u1") -> "Ragged":
        """View a non-null string or binary column as lists of packed numbers."""
        column = column.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset :][
            : len(column) + 1
        ]
        packed = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(
            packed.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the lists at ``indices``, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return Ragged(self.values[spans(starts, lengths)], lengths_to_offsets(lengths))

    def head(self, count: int) -> "Ragged":
        """Return the first ``count`` lists."""
        return Ragged(self.values[: self.offsets[count]], self.offsets[: count + 1])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values within each list by a boolean mask."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate lists ``group_offsets[i]:group_offsets[i + 1]`` into one, for each ``i``."""
        return Ragged(self.values, self.offsets[group_offsets])

    def followed_by(self, other: "Ragged") -> "Ragged":
        """Return this array's lists followed by those of ``other``."""
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def prepend(self, value: int) -> "Ragged":
        """Prepend a value to every list."""
        return self._insert(self.offsets[:-1], value)

    def append(self, value: int) -> "Ragged":
        """Append a value to every list."""
        return self._insert(self.offsets[1:], value)

    def sums(self) -> np.ndarray:
        """Return the sum of each list, preserving the dtype."""
        prefix_sums = np.zeros(len(self.values) + 1, self.values.dtype)
        np.cumsum(self.values, out=prefix_sums[1:])
        return np.diff(prefix_sums[self.offsets])

    def to_binary(self) -> pa.Array:
        """Pack the lists into an Arrow binary column."""
        content = np.ascontiguousarray(self.values).view(np.uint8)
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(content),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def _insert(self, positions: np.ndarray, value: int) -> "Ragged":
        values = np.insert(self.values, positions, value)
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))
