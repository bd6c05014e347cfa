"""Vectorised tokenisation and shingling of UTF-8 texts into 64-bit hashes."""

import hashlib
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import Ragged, mix64, counts_to_offsets

_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_ASCII_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Punctuation and spaces in the Latin-1, General Punctuation and CJK Unicode blocks.
_OTHER_PUNCTUATION = re.compile(r"[\x80-\xbf\u2000-\u206f\u3000-\u303f]")


@dataclass(frozen=True)
class TokenisedTexts:
    """Word ``hashes``, one row per text. ``starts`` and ``ends`` are each word's byte offsets in ``data.values``.

    ``data`` also has one row per text: a newline followed by the text's bytes, with ASCII letters lowercased.
    """

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray
    data: Ragged

    def locate(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word span's text index and its start and end byte offsets within that text."""
        text_indices = self.hashes.offsets.searchsorted(first_words, "right") - 1
        text_starts = self.data.offsets[text_indices] + 1
        return (
            text_indices,
            self.starts[first_words] - text_starts,
            self.ends[last_words] - text_starts,
        )


def text_bytes(texts: list[bytes]) -> Ragged:
    """Return one row of bytes per text, prefixed with a newline to separate it from the previous text."""
    return Ragged(
        np.frombuffer(b"\n".join([b"", *texts]), np.uint8),
        counts_to_offsets([len(text) + 1 for text in texts]),
    )


def split_words(texts: list[bytes]) -> TokenisedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    buffer = b"\n".join([b"", *texts, b" " * 8]).lower()
    data = np.frombuffer(buffer, np.uint8)
    offsets = counts_to_offsets([len(text) + 1 for text in texts])
    is_whitespace = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    hashes = Ragged(
        _hash_words(buffer, starts, ends - starts), starts.searchsorted(offsets)
    )
    return TokenisedTexts(hashes, starts, ends, Ragged(data[: offsets[-1]], offsets))


def _hash_words(buffer: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTES.take(lengths, mode="clip"))
        + lengths.view(np.uint64) * _MULTIPLIER
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTES.take(remaining, mode="clip")
            )
        )
        pending = pending[remaining > 8]
    long_words = (
        buffer[start : start + length]
        for start, length in zip(starts[pending], lengths[pending])
    )
    digests = b"".join(
        hashlib.blake2b(word, digest_size=8).digest() for word in long_words
    )
    hashes[pending] = np.frombuffer(digests, "<u8")
    return hashes


def normalise_text(text: bytes) -> bytes:
    """Lowercase ``text``, including non-ASCII letters, and replace punctuation with spaces."""
    if not text.isascii():
        text = _OTHER_PUNCTUATION.sub(
            " ", text.decode(errors="replace").lower()
        ).encode()
    return text.translate(_ASCII_PUNCTUATION).lower()


def terms(texts: list[bytes]) -> Ragged:
    """Return the word hashes of each text, ignoring case and punctuation."""
    return split_words([normalise_text(text) for text in texts]).hashes


def terms_and_stems(texts: list[bytes], stem_bytes: Sequence[int]) -> Ragged:
    """Return each text's :func:`terms`, each followed by its proper prefixes of the lengths in ``stem_bytes``.

    A prefix has the same hash as the identical whole word, so "fools" also matches "fool".
    """
    words = split_words([normalise_text(text) for text in texts])
    prefix_sizes = np.array([0, *stem_bytes])
    lengths = words.ends - words.starts
    word_idx, prefix_idx = np.nonzero(lengths[:, None] > prefix_sizes)
    buffer = words.data.values.tobytes() + b" " * 8
    hashes = _hash_words(
        buffer,
        words.starts[word_idx],
        np.where(prefix_idx > 0, prefix_sizes[prefix_idx], lengths[word_idx]),
    )
    return Ragged(hashes, word_idx.searchsorted(words.hashes.offsets))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash over every ``width`` consecutive ``hashes`` in O(log width) passes."""
    rolling_hashes, window_size = hashes, 1
    for bit in f"{width:b}"[1:]:
        rolling_hashes = (
            rolling_hashes[:-window_size] * pow(_MULTIPLIER, window_size, 2**64)
            + rolling_hashes[window_size:]
        )
        window_size *= 2
        if bit == "1":
            rolling_hashes = rolling_hashes[:-1] * _MULTIPLIER + hashes[window_size:]
            window_size += 1
    return mix64(rolling_hashes)


def shingles(words: Ragged, width: int) -> Ragged:
    """Return each row's shingles of ``width`` words, in order. Rows with fewer words have no shingles."""
    windows = Ragged(window_hashes(words.values, width), words.offsets)
    return windows.cut(words.offsets[:-1], np.maximum(words.counts() - width + 1, 0))


def shingle_sets(words: Ragged, width: int) -> Ragged:
    """Return each row's sorted distinct shingles. Rows shorter than ``width`` give one; empty rows give none."""
    counts = words.counts()
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
    return shingles(
        Ragged(padded, counts_to_offsets(counts + padding)), width
    ).distinct()
