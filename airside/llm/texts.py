"""Task-level helpers for processing null-free Arrow string arrays as bytes or words."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 * 2**20


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``CHUNK_BYTES`` to bound the size of derived arrays. Texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    for start, end in pairwise([*run_starts(chunk_ids).tolist(), len(texts)]):
        yield slice(start, end)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(is_run_start(values))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its offsets, from 0 to the total length."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, encoded), np.uint64, len(strings))


class WordBatch:
    """The words of a batch of texts, flattened and dictionary-encoded.

    ``codes`` holds each word's index in ``vocabulary`` and ``owners`` the index of its source text. The words of
    text ``i`` run from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array):
        split_texts = pc.ascii_split_whitespace(texts)
        flattened = split_texts.flatten()
        is_word = pc.binary_length(flattened).to_numpy() > 0
        encoded = flattened.dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes = encoded.indices.to_numpy()[is_word]
        self.owners = pc.list_parent_indices(split_texts).to_numpy()[is_word]
        self.bounds = np.searchsorted(self.owners, np.arange(len(texts) + 1))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]
