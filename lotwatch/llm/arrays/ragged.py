"""Ragged arrays: variable-length rows stored in one flat array for vectorized NumPy operations."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values in ``keys``."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices covering all rows. Each has a total size of at most ``max_size`` or is a single row."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``. The rows cover all values."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, strings: pa.Array) -> "Ragged":
        """Convert Arrow strings to rows of bytes. Nulls become empty rows."""
        binary = strings.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = binary.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def from_bytes(cls, rows: Sequence[bytes], dtype: type = np.uint8) -> "Ragged":
        """Deserialize rows from raw bytes. Inverse of ``to_bytes``."""
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        return cls(
            np.frombuffer(b"".join(rows), dtype),
            lengths_to_offsets(sizes // np.dtype(dtype).itemsize),
        )

    def to_arrow(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array without copying."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_bytes(self) -> list[bytes]:
        """Serialize each row to raw bytes."""
        data = self.values.tobytes()
        return [
            data[start:stop]
            for start, stop in pairwise((self.bounds * self.values.itemsize).tolist())
        ]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def part(self, row_slice: slice) -> "Ragged":
        """Return a contiguous slice of rows without copying their values."""
        offsets = self.bounds[row_slice.start : row_slice.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at ``indices``, in the given order."""
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.bounds[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def joined(self, row_offsets: np.ndarray) -> "Ragged":
        """Concatenate each group of rows delimited by ``row_offsets`` into a single row."""
        return Ragged(self.values, self.bounds[row_offsets])

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Empty rows sum to zero."""
        totals = np.zeros(len(self), np.result_type(self.values, np.int64))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals
