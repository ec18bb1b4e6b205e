"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import string
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from airside.llm.texts import WordBatch, flatten_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 690_000
WORDS_PER_BATCH = 256
# Uncached words are tokenized in batches, delimited by this rare token.
SEPARATOR = "^"

_SPACE = ord(" ")
_CASE_BIT = 0x20


class TextEncoder:
    """A tokenizer that adds no special tokens. Its definition is read on the driver and shipped to the executors."""

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, without truncation."""
        return [self._ids(text.as_py()) for text in texts]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)


class WordEncoder(TextEncoder):
    """Produces the same ids as ``TextEncoder`` several times faster by tokenizing each distinct word only once.

    Requires an uncased word tokenizer: one that lowercases, drops whitespace, and splits words at punctuation.
    """

    def __init__(self, path: str | Path):
        super().__init__(path)
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        words = WordBatch(self._with_plain_words(texts))
        vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        data, offsets = flatten_bytes(self._spell(vocabulary).take(words.codes))
        return np.split(
            data.view(TOKEN_ID_DTYPE),
            offsets[words.bounds[1:-1]] // TOKEN_ID_DTYPE.itemsize,
        )

    @cached_property
    def _is_mark(self) -> np.ndarray:
        """Lookup table, indexed by byte value, that flags punctuation not used in any special token."""
        reserved = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return np.isin(
            np.arange(256),
            [ord(char) for char in string.punctuation if char not in reserved],
        )

    def _with_plain_words(self, texts: pa.Array) -> pa.Array:
        """Lowercase initial letters and split off trailing punctuation, so ``Word,`` becomes ``word`` and ``,``."""
        data, offsets = flatten_bytes(texts)
        is_letter = (data | _CASE_BIT) - np.uint8(ord("a")) < 26
        lowercased = data.copy()
        lowercased[1:-1] |= (
            (data[:-2] <= _SPACE) & is_letter[1:-1] & is_letter[2:]
        ) * np.uint8(_CASE_BIT)
        word_ends = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & (data[1:] > _SPACE)) + 1
        )
        punct_indices = word_ends[self._is_mark[data[word_ends]]]
        buffers = [
            offsets + np.searchsorted(punct_indices, offsets),
            np.insert(lowercased, punct_indices, _SPACE),
        ]
        return pa.Array.from_buffers(
            pa.large_string(), len(texts), [None, *map(pa.py_buffer, buffers)]
        )

    def _spell(self, vocabulary: np.ndarray) -> pa.Array:
        """Return each word's token ids as bytes. Caches the first words seen, which include the frequent ones."""
        encoded = np.fromiter(
            map(self._remembered.get, vocabulary), object, len(vocabulary)
        )
        for miss_indices in map(
            list,
            batched(np.flatnonzero(np.equal(encoded, None)).tolist(), WORDS_PER_BATCH),
        ):
            encoded[miss_indices] = self._spell_new(vocabulary[miss_indices])
            if len(self._remembered) < WORD_CACHE_SIZE:
                self._remembered.update(
                    zip(vocabulary[miss_indices], encoded[miss_indices])
                )
        return pa.array(encoded, pa.large_binary())

    def _spell_new(self, words: np.ndarray) -> list[bytes]:
        ids = self._ids(f" {SEPARATOR} ".encode().join([*words, b""]).decode())
        ends = (np.flatnonzero(ids == ids[-1]) * TOKEN_ID_DTYPE.itemsize).tolist()
        if len(ends) != len(words):
            return [self._ids(word.decode()).tobytes() for word in words]
        id_bytes = ids.tobytes()
        starts = [0, *(end + TOKEN_ID_DTYPE.itemsize for end in ends)]
        return [id_bytes[start:end] for start, end in zip(starts, ends)]
