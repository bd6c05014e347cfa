"""NumPy and Arrow array helpers used inside Spark tasks."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def salts(count: int, seed: int) -> np.ndarray:
    """Generate ``count`` pseudorandom 64-bit salts that are deterministic across machines."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) + (seed << 32))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + count)`` given by ``starts`` and ``counts``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of consecutive runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the ascending array ``sorted_values``, or -1 if not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = sorted_values.searchsorted(targets)
    return np.where(sorted_values.take(indices, mode="clip") == targets, indices, -1)


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``hashes`` in ascending order and each input hash's index into that array.

    Sorting is much faster than argsort, so each hash's low bits are replaced with its index and the packed values
    are sorted. A second pass corrects the few hashes that this leaves out of order.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[sorted_hashes.argsort(kind="stable")]
        sorted_hashes = hashes.take(order)
    offsets = run_offsets(sorted_hashes)
    inverse_indices = np.empty_like(order)
    inverse_indices[order] = Ragged(sorted_hashes, offsets).owners()
    return sorted_hashes[offsets[:-1]], inverse_indices


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose ``sizes`` sum to less than ``limit``, excluding each slice's last item."""
    for start, end in pairwise(
        run_offsets(counts_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows, where row ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> "Ragged":
        list_array = (
            list_array.combine_chunks()
            if isinstance(list_array, pa.ChunkedArray)
            else list_array
        )
        return cls(
            list_array.flatten().to_numpy(),
            counts_to_offsets(list_array.value_lengths().fill_null(0).to_numpy()),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. Spark has no unsigned types, so uint64 hashes are reinterpreted as int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)

    def unsigned(self) -> "Ragged":
        return Ragged(self.values.view(np.uint64), self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row_index: int) -> np.ndarray:
        return self.values[self.offsets[row_index] : self.offsets[row_index + 1]]

    def counts(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.counts())

    def cut(self, starts: np.ndarray, counts: np.ndarray) -> "Ragged":
        """Build a ragged array whose row ``i`` holds ``counts[i]`` values starting at flat index ``starts[i]``."""
        return Ragged(
            self.values[concat_ranges(starts, counts)], counts_to_offsets(counts)
        )

    def take(self, row_indices: np.ndarray) -> "Ragged":
        return self.cut(
            self.offsets[row_indices],
            self.offsets[row_indices + 1] - self.offsets[row_indices],
        )

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter values by ``mask``, preserving the number of rows."""
        selected_indices = np.flatnonzero(mask)
        return Ragged(
            self.values[selected_indices], selected_indices.searchsorted(self.offsets)
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` (one entry per value) by row. Each row's total is independent of the other rows."""
        totals = np.zeros(
            (len(self), *weights.shape[1:]),
            np.int64 if weights.dtype == bool else weights.dtype,
        )
        nonempty_rows = np.flatnonzero(self.counts())
        totals[nonempty_rows] = np.add.reduceat(
            weights, self.offsets[nonempty_rows], dtype=totals.dtype
        )
        return totals

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, along with their counts in that row."""
        values = self.values.copy()
        is_boundary = np.ones(len(self.values) + 1, bool)
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_boundary[1:-1] = values[1:] != values[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Ragged(
            values[boundaries[:-1]], boundaries.searchsorted(self.offsets)
        ), np.diff(boundaries)

    def distinct(self) -> "Ragged":
        return self.tally()[0]
