"""Tokenizer loading and bulk text encoding."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

TOKEN_ID = np.dtype("<u4")

_MEMORY_BYTES, _WORDS_AT_ONCE = 48 << 20, 512
_LETTER = 1
_ASCII_NON_LETTER = 2
_SPACE = 4
_NEVER_SPACE = 8


def _byte_classes(byte: bytes) -> int:
    # In UTF-8, every non-ASCII whitespace character starts with one of these four bytes.
    space_flag = (
        _SPACE if byte.isspace() else 0 if byte in b"\xc2\xe1\xe2\xe3" else _NEVER_SPACE
    )
    return space_flag | (
        _LETTER if byte.isalpha() else _ASCII_NON_LETTER if byte.isascii() else 0
    )


_BYTE_CLASS_TABLE = bytes(_byte_classes(bytes([value])) for value in range(256))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return os.path.join(directory, name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` file for broadcast to executors, disabling truncation and padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether this is a plain byte-level tokenizer, as required by ``_word_starts``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _word_starts(
    data: bytes, text_starts: np.ndarray, protected_spans: list[tuple[int, int]]
) -> np.ndarray:
    """Return byte offsets where ``data`` can be split without changing its tokenization.

    Splits occur between an ASCII letter and an ASCII non-letter, before the last character in a run
    of whitespace, and around ``protected_spans``, which must stay intact.
    """
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    current_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (current_class & _LETTER > 0) & (
        next_class & _ASCII_NON_LETTER > 0
    )
    is_boundary[:-2] |= (current_class & _SPACE > 0) & (next_class & _NEVER_SPACE > 0)
    for start, stop in protected_spans:
        is_boundary[start:stop] = False
    forced_boundaries = np.append(text_starts, np.array(protected_spans, int))
    # Bytes after a forced boundary must not affect how the preceding byte is split.
    is_boundary[forced_boundaries - 1] = False
    is_boundary[forced_boundaries] = True
    return np.flatnonzero(is_boundary)


def _slice_buffer(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class CachingEncoder:
    """Encoder that caches token ids per word, giving the tokenizer's exact ids much faster.

    Special token strings are treated as ordinary text unless ``special_tokens`` is set. The cache
    is bounded: no words are added once it is full, by which point it holds the frequent ones.
    """

    def __init__(self, tokenizer: Tokenizer, special_tokens: bool = False):
        tokenizer.encode_special_tokens = not special_tokens
        self.tokenizer = tokenizer
        self._by_word = _is_plain_byte_level(tokenizer)
        self._known_words = self._known_ids = pa.array([], pa.binary())
        added_tokens = tokenizer.get_added_tokens_decoder()
        added_by_id = {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        longest_first = (
            sorted(added_by_id.values(), key=len, reverse=True)
            if special_tokens
            else []
        )
        self._special = b"|".join(map(re.escape, longest_first))
        vocab_ids = range(tokenizer.get_vocab_size())
        vocab_tokens = (
            added_by_id.get(i) or tokenizer.id_to_token(i) or "" for i in vocab_ids
        )
        self._token_bytes = np.array([len(vocab_token) for vocab_token in vocab_tokens])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Return each text's token ids, packed as ``TOKEN_ID``."""
        if not self._by_word:
            return [self._ids([text]).tobytes() for text in texts]
        utf8_texts = [text.encode() for text in texts]
        data = b"".join(utf8_texts)
        text_starts = np.cumsum([0, *map(len, utf8_texts)])
        special_spans = [
            match.span()
            for span in (pairwise(text_starts) if self._special else ())
            for match in re.compile(self._special).finditer(data, *span)
        ]
        word_starts = _word_starts(data, text_starts, special_spans)
        _, offsets, ids = self._look_up(_slice_buffer(data, word_starts)).buffers()
        bounds = np.frombuffer(offsets, np.int32)[word_starts.searchsorted(text_starts)]
        return _slice_buffer(ids, bounds).to_pylist()

    def encode_with_offsets(self, texts: list[str]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each text's token ids with their start and stop character offsets."""
        if not self._by_word:
            for text in texts:
                encoding = self.tokenizer.encode(text, add_special_tokens=False)
                yield np.array(encoding.ids, TOKEN_ID), *np.reshape(
                    encoding.offsets, (-1, 2)
                ).T
            return
        for text, packed_ids in zip(texts, self.encode(texts)):
            ids = np.frombuffer(packed_ids, TOKEN_ID)
            # Every byte except a UTF-8 continuation byte (10xxxxxx) starts a character.
            char_counts = np.cumsum(np.frombuffer(text.encode(), np.uint8) >> 6 != 0b10)
            byte_lengths = self._token_bytes[ids]
            byte_ends = np.cumsum(byte_lengths)
            yield ids, char_counts[byte_ends - byte_lengths] - 1, char_counts[
                byte_ends - 1
            ]

    def _ids(self, segments: Sequence[str]) -> np.ndarray:
        [encoding] = self.tokenizer.encode_batch_fast(
            [list(segments)], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's packed token ids, encoding any cache misses.

        Cached words are dictionary-encoded first, so new words come last in the dictionary.
        """
        cached_words = self._known_words
        ids = self._known_ids
        dict_array = pa.concat_arrays([cached_words, words]).dictionary_encode()
        misses = dict_array.dictionary[len(cached_words) :]
        batches = (
            misses[i : i + _WORDS_AT_ONCE]
            for i in range(0, len(misses), _WORDS_AT_ONCE)
        )
        ids = pa.concat_arrays([ids, *map(self._encode_each, batches)])
        if dict_array.dictionary.nbytes + ids.nbytes <= _MEMORY_BYTES:
            self._known_words, self._known_ids = dict_array.dictionary, ids
        return ids.take(dict_array.indices[len(cached_words) :])

    def _encode_each(self, words: pa.Array) -> pa.Array:
        """Encode words in one call, then split the ids by word using token byte lengths."""
        ids = self._ids(words.view(pa.string()).to_numpy(False))
        word_ends = np.cumsum(np.append(0, pc.binary_length(words)))
        bounds = np.cumsum(self._token_bytes[ids]).searchsorted(word_ends, "right")
        return _slice_buffer(ids, bounds * TOKEN_ID.itemsize)


def broadcast_encoder(
    spark: SparkSession, tokenizer: Tokenizer, special_tokens: bool = False
) -> Callable[[], CachingEncoder]:
    """Broadcast the tokenizer and return a function that gets the current worker's encoder.

    A worker deserializes a broadcast once, so its tasks share one tokenizer and word cache.
    """
    broadcast = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def get_worker_encoder() -> CachingEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(
                broadcast.value["tokenizer"], special_tokens
            )
        return broadcast.value["encoder"]

    return get_worker_encoder
