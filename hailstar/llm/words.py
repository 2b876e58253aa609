"""Vectorized tokenization of text batches that avoids allocating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACE = ord(" ")
_WHITE_SPACE_TO_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")

# Fibonacci hashing constant: the odd integer nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> 32)


class TokenizedBatch:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch.

    ``data`` holds each word followed by one space. ``starts`` holds each word's byte offset, and
    ``firsts`` the index of each text's first word; both have an extra entry that marks the end.
    """

    def __init__(self, texts: pa.BinaryArray):
        docs = texts.to_pylist()
        chars = np.frombuffer(
            b" ".join([*docs, b""]).translate(_WHITE_SPACE_TO_SPACE), np.uint8
        )
        is_word_char = chars != _SPACE
        is_word_end = np.roll(is_word_char, 1) & ~is_word_char
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in docs)])
        self.firsts = np.flatnonzero(is_word_end).searchsorted(text_offsets)
        compacted = chars[is_word_char | is_word_end]
        self.data = compacted.tobytes()
        self.starts = np.append(0, np.flatnonzero(compacted == _SPACE) + 1)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def joined(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the space-joined words of each range. Ranges must be non-empty."""
        bounds = zip(self.starts[starts].tolist(), self.starts[stops].tolist())
        return [self.data[start : stop - 1] for start, stop in bounds]

    def phrase_hashes(self, length: int) -> np.ndarray:
        """Hash each n-gram of ``length`` words from their sizes and first and last eight bytes."""
        uint64_view = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        sizes = np.diff(self.starts)
        unused_bits = (8 * np.maximum(8 - sizes, 0)).astype(np.uint64)
        prefixes = uint64_view[self.starts[:-1]] << unused_bits
        suffixes = (
            uint64_view[self.starts[:-1] + np.maximum(sizes - 8, 0)] << unused_bits
        )
        word_hashes = _mix_bits(
            _mix_bits(prefixes + sizes.astype(np.uint64)) + suffixes
        )
        ngram_hashes = np.zeros(max(len(word_hashes) - length + 1, 0), np.uint64)
        for offset in range(length):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        return ngram_hashes
