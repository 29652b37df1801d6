"""Tokenization with a word-level cache, so that a task encodes each distinct word only once.

A word here is a span of text whose tokens do not depend on the surrounding context.
"""

import os
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from feedmetrics.llm.arrays import bytes_to_string_array, lengths_to_offsets, text_bytes

BYTE_BPE_FILE = "byte_bpe_50k.json"

# Bytes of text to encode per chunk. Each chunk costs one pass over the cached words.
CHUNK_BYTES = 6 * 2**20

ID_LIST_TYPE = pa.list_(pa.int32())

_PUNCTUATION = ".,;:!?"
_WHITE_SPACE = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read a tokenizer file, by default from `TOKENIZER_DIR`, as bytes to send to tasks."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()


class Words(NamedTuple):
    """The flattened words of a batch of texts, with each text's start offset and a final end."""

    words: pa.Array
    text_offsets: np.ndarray

    def per_text(self, token_ids: pa.ListArray) -> pa.ListArray:
        """Concatenate per-word token ids into one list per text."""
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(self.text_offsets), token_ids.values
        )


def split_words(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> Words:
    """Split texts into words at the byte offsets returned by `find_boundaries`."""
    data, offsets = text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[find_boundaries(data)] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words(
        bytes_to_string_array(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def find_split_positions(data: np.ndarray, split_table: np.ndarray) -> np.ndarray:
    """Return the offsets where the 256 x 256 table is true at [previous byte, next byte]."""
    byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    return np.flatnonzero(split_table.ravel()[byte_pairs]) + 1


class WordCache:
    """Token id cache for up to `capacity` words. On overflow, keeps the older (common) half."""

    def __init__(
        self, encode: Callable[[list[str]], pa.Array], capacity: int = 500_000
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode(dict_encoded.dictionary[num_cached:].to_pylist())]
        )
        num_retained = len(ids) if len(ids) <= self._capacity else self._capacity // 2
        self._words, self._ids = (
            dict_encoded.dictionary[:num_retained],
            ids[:num_retained],
        )
        # Otherwise Arrow retains the hash table's memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return ids.take(dict_encoded.indices[num_cached:])


class ByteBpe:
    """A byte-level BPE tokenizer that produces the same ids as `tokenizers` on the full text.

    Pre-tokens never extend from a non-whitespace character into a following space or line feed, or
    from a letter or digit into punctuation, so those positions are safe word boundaries.
    """

    WORD_BOUNDARY = re.compile(
        rf"(?<=\S)(?=[ \n])|(?<=[A-Za-z0-9])(?=[{_PUNCTUATION}])"
    )

    _WORDS_PER_CALL = 256

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if not self._respects_word_boundaries():
            raise ValueError(
                "expected a byte-level BPE tokenizer with the usual split pattern"
            )
        self.cache = WordCache(self._encode_words)

        self._may_cut = np.zeros((256, 256), bool)
        self._may_cut[:, list(b" \n")] = True
        alphanumerics = (ascii_letters + digits).encode()
        punctuation = _PUNCTUATION.encode()
        self._may_cut[np.ix_(list(alphanumerics), list(punctuation))] = True
        self._ends_wide_space = np.zeros((256, 256), bool)
        for space in _WHITE_SPACE:
            if len(space) == 1:
                self._may_cut[space[0]] = False
            else:
                self._ends_wide_space[space[-2], space[-1]] = True

    def split(self, texts: pa.Array) -> Words:
        return split_words(texts, self._find_cuts)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        split_texts = self.split(texts)
        return split_texts.per_text(self.cache.ids_of(split_texts.words))

    def count(self, text: str) -> int:
        """Count the tokens in a single short text."""
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def _respects_word_boundaries(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.rstrip or self.WORD_BOUNDARY.search(token.content)
                for token in added_tokens
            )
        )

    def _find_cuts(self, data: np.ndarray) -> np.ndarray:
        positions = find_split_positions(data, self._may_cut)
        return positions[
            ~self._ends_wide_space[data[positions - 2], data[positions - 1]]
        ]

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids = [np.empty(0, np.int32)]
        lengths = [np.empty(0, np.int64)]
        for start in range(0, len(words), self._WORDS_PER_CALL):
            batch = words[start : start + self._WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
            lengths.append(np.bincount(encoded.word_ids, minlength=len(batch)))
        offsets = lengths_to_offsets(np.concatenate(lengths)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))


@lru_cache(maxsize=1)
def byte_bpe(definition: bytes) -> ByteBpe:
    """Return this Python worker's tokenizer, whose cache stays warm across tasks."""
    return ByteBpe(definition)
