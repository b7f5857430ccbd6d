"""Ragged arrays backed by flat NumPy arrays, for vectorized batch processing."""

import ctypes
import platform
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_arrow(cls, lists: pa.ListArray | pa.ChunkedArray) -> Self:
        """Build from an Arrow list array. Null lists become empty rows."""
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.combine_chunks()
        values = lists.flatten().to_numpy(zero_copy_only=False)
        return cls.from_lengths(values, lists.value_lengths().fill_null(0).to_numpy())

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray | slice) -> Self:
        """Select rows by index array, Boolean mask or slice."""
        starts = self.offsets[:-1][rows]
        lengths = self.offsets[1:][rows] - starts
        return self.from_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by a Boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, ufunc: np.ufunc, fill_value: float = 0) -> np.ndarray:
        """Reduce each row with ``ufunc``, using ``fill_value`` for empty rows."""
        result = np.full(len(self), fill_value, self.values.dtype)
        non_empty = self.lengths > 0
        result[non_empty] = ufunc.reduceat(self.values, self.offsets[:-1][non_empty])
        return result

    def digests(self) -> pa.Array:
        """Return a 128-bit hash of each row, or null for empty rows."""
        hashes = [xxhash.xxh3_128_digest(row) if len(row) else None for row in self]
        return pa.array(hashes, pa.binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices of total size at most ``max_size``. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables, flushing once the buffer reaches ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
    release_memory()


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS.

    Workers are reused across tasks, and each allocator would otherwise retain its peak allocation.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def splitmix64_mix(keys: np.ndarray) -> np.ndarray:
    """Distribute unsigned 64-bit keys uniformly with the bijective SplitMix64 finalizer."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def extend_hashes(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Extend each 64-bit polynomial hash by one symbol."""
    return hashes * np.uint64(0x9E3779B97F4A7C15) + symbols
