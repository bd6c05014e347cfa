"""SimHash of sliding windows (Charikar 2002) and exact search by Hamming distance (Norouzi, Punjani and Fleet 2012)."""

from collections.abc import Collection, Iterator
from itertools import combinations

import numpy as np

from tillhouse.llm.arrays import Ragged, counts_to_offsets, chunk_slices, concat_ranges
from tillhouse.llm.words import normalise_text, split_words

# Window sizes in words. Longer passages are matched using windows of the largest size.
WINDOW_SIZES = (1, 2, 4, 8, 16, 32, 64, 128)

_BLOCKS = 3
_BLOCK_BITS = 21
_SHORT_WORD_BYTES = 3


def weighted_terms(texts: list[bytes]) -> Ragged:
    """Hash the words of each text, ignoring case and punctuation, and flag long words by setting the top bit."""
    words = split_words([normalise_text(text) for text in texts])
    is_long = np.uint64(words.ends - words.starts > _SHORT_WORD_BYTES)
    return Ragged(words.hashes.values >> 1 | is_long << 63, words.hashes.offsets)


def stride(size: int) -> int:
    """Return the stride between consecutive windows of ``size`` words in a document."""
    return max(size // 4, 1)


def window_size(word_counts: np.ndarray) -> np.ndarray:
    """Return the largest size for which a passage of each length contains a full window, regardless of its offset."""
    min_lengths = [size + stride(size) - 1 for size in WINDOW_SIZES]
    return np.array(WINDOW_SIZES)[
        np.searchsorted(min_lengths, word_counts, "right") - 1
    ]


def fingerprints(
    words: Ragged, sizes: Collection[int], strided: bool
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each size in ``sizes`` with the row index, word offset and SimHash fingerprint of each of its windows.

    Each fingerprint bit is a weighted majority vote over the window's :func:`weighted_terms`, with ties broken by
    the first word. Long words have weight 3 and short words weight 1, so that windows dominated by stop words don't
    all look alike. Votes for each size are computed by summing two windows of the previous size.
    """
    # Pad rows to a multiple of the stride so that a text's windows don't depend on the preceding texts.
    max_stride = stride(max(sizes))
    padded = np.insert(
        words.values, np.repeat(words.offsets[1:], -words.counts() % max_stride), 0
    )
    row_starts = counts_to_offsets(words.counts() + -words.counts() % max_stride)[:-1]
    bits = np.unpackbits(padded.view(np.uint8)).view(np.int8).reshape(-1, 64)
    votes, step = bits * 2 - 1, 1
    votes *= (padded >> 63).astype(np.int8)[:, None] * 2 + 1
    for size in WINDOW_SIZES[: WINDOW_SIZES.index(max(sizes)) + 1]:
        if size > 1:
            half_window = size // 2 // step
            stride_ratio = stride(size) // step if strided else 1
            votes = np.add(
                votes[:-half_window:stride_ratio],
                votes[half_window::stride_ratio],
                dtype=np.min_scalar_type(-3 * size - 2),
            )
            step *= stride_ratio
        if size in sizes:
            packed = np.packbits(votes + bits[::step][: len(votes)] > 0).view(np.uint64)
            counts = np.maximum((words.counts() - size) // step + 1, 0)
            window_idx = concat_ranges(row_starts // step, counts)
            row_idx = np.repeat(np.arange(len(words)), counts)
            yield size, row_idx, window_idx * step - row_starts[row_idx], packed[
                window_idx
            ]


def bit_flip_masks(radius: int) -> np.ndarray:
    """Return all XOR masks by which the closest block of two fingerprints within ``radius`` can differ."""
    bit_combinations = (
        bits
        for count in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int32
    )


class HammingIndex:
    """Multi-index hash tables for finding all stored fingerprints within Hamming distance ``radius`` of a query.

    Fingerprints are split into three blocks. If two differ in at most ``radius`` bits, at least one block differs in
    at most a third as many. Each block's table indexes a fingerprint under every key within that distance.
    """

    def __init__(self, stored: np.ndarray, radius: int):
        self.stored = stored
        self.radius = radius
        self.tables = []
        masks = bit_flip_masks(radius)
        for block in range(_BLOCKS):
            keys = (
                _extract_block(stored, block).astype(np.int32)[:, None] ^ masks
            ).ravel()
            counts = np.bincount(keys, minlength=1 << _BLOCK_BITS)
            buckets = Ragged(
                (keys.argsort() // len(masks)).astype(np.int32),
                counts_to_offsets(counts).astype(np.int32),
            )
            self.tables.append((counts > 0, buckets))

    def neighbours(self, probes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching indices into ``probes`` and ``stored`` in bounded chunks. A pair may appear up to 3 times."""
        for block, (occupied, buckets) in enumerate(self.tables):
            keys = _extract_block(probes, block)
            hits = np.flatnonzero(occupied[keys])
            starts = buckets.offsets[keys[hits]]
            counts = buckets.offsets[keys[hits] + 1] - starts
            for chunk in chunk_slices(counts, 1 << 20):
                probe_idx = np.repeat(hits[chunk], counts[chunk])
                stored_idx = buckets.cut(starts[chunk], counts[chunk]).values
                matches = np.flatnonzero(
                    np.bitwise_count(probes[probe_idx] ^ self.stored[stored_idx])
                    <= self.radius
                )
                if len(matches):
                    yield probe_idx[matches], stored_idx[matches]


def _extract_block(values: np.ndarray, block: int) -> np.ndarray:
    return (values >> block * _BLOCK_BITS & (1 << _BLOCK_BITS) - 1).view(np.int64)
