"""Random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000) and document-level pooling.

Each word has a sparse random *index vector* derived from its hash. Its *context vector* is the sum of the index
vectors of its neighbours across the corpus. Words are hashed into ``NUM_HASH_BUCKETS`` context vectors, so the table
has a fixed size and no word is out of vocabulary. Each word vector also has a *shape* part, the sum of the index
vectors of its character classes, which carries signal even for unseen words.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from airside.llm.documents import limit_arrow_batch_size, sanitize_text
from airside.llm.texts import WordBatch, iter_chunks, flatten_bytes, hash_strings

NUM_HASH_BUCKETS = 2**16
DIMENSIONS = 32
CONTEXT_WINDOW = 2
TABLE_BLOCKS = 256
TASKS_PER_PARTIAL_SUM = 1024
STRETCH_WORDS = 4096

# One class per punctuation mark, plus uppercase, lowercase and digits. All other characters share one extra class.
CHARACTER_CLASSES = [
    *string.punctuation,
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
]
NUM_PARTS = 3
NUM_FEATURES = NUM_PARTS * (DIMENSIONS + 3) + 2


@dataclass(frozen=True)
class WordVectors:
    """L2-normalized context vectors for a corpus, one per hash bucket."""

    contexts: np.ndarray

    def of(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the concatenated context, index and shape vectors for each word."""
        hashes = hash_strings(vocabulary)
        index_vectors = np.zeros((len(vocabulary), DIMENSIONS), np.float32)
        for positions, sign in zip(_index_positions(hashes), (1, -1)):
            index_vectors[np.arange(len(hashes)), positions] = sign * 0.5**0.5
        return np.hstack(
            [
                self.contexts[_hash_buckets(hashes)],
                index_vectors,
                _embed_word_shapes(vocabulary),
            ]
        )

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Compute ``NUM_FEATURES`` features over each full text. Texts without words get all zeros.

        The features are the mean word vector; for each part, the mean's squared norm, the total variance and the mean
        dot product of adjacent words; and ``log1p`` of the word count and of the bytes per word.
        """
        pooled = np.zeros((len(texts), NUM_FEATURES))
        for chunk in iter_chunks(texts):
            words = WordBatch(texts[chunk])
            byte_lengths = np.diff(flatten_bytes(texts[chunk])[1])
            vectors = self.of(words.vocabulary)
            for features, byte_length, (start, end) in zip(
                pooled[chunk], byte_lengths, pairwise(words.bounds)
            ):
                if end > start:
                    features[:-2] = _pool_vectors(vectors, words.codes[start:end])
                    features[-2:] = np.log1p([end - start, byte_length / (end - start)])
        return pooled


def learn_word_vectors(docs: DataFrame) -> WordVectors:
    """Learn context vectors from the full corpus, summing the per-task tables by block in a two-stage aggregation."""
    limit_arrow_batch_size(docs.sparkSession)
    task_sums = docs.select(sanitize_text().alias("text")).mapInArrow(
        _sum_contexts, "block int, sums binary"
    )
    salted_sums = task_sums.withColumn(
        "team", floor(spark_partition_id() / TASKS_PER_PARTIAL_SUM)
    )
    partial_sums = salted_sums.groupBy("block", "team").applyInArrow(
        _sum_blocks, task_sums.schema
    )
    blocks = (
        partial_sums.groupBy("block")
        .applyInArrow(_sum_blocks, task_sums.schema)
        .collect()
    )
    sums = np.zeros(
        (TABLE_BLOCKS, NUM_HASH_BUCKETS * DIMENSIONS // TABLE_BLOCKS), np.float32
    )
    for block, values in blocks:
        sums[block] = np.frombuffer(values, np.int64)
    return WordVectors(_l2_normalize(sums.reshape(NUM_HASH_BUCKETS, DIMENSIONS)))


def _pool_vectors(vectors: np.ndarray, codes: np.ndarray) -> np.ndarray:
    sums, squares, products = np.zeros((3, NUM_PARTS * DIMENSIONS))
    for start in range(0, len(codes), STRETCH_WORDS):
        chunk_with_overlap = vectors[codes[start : start + STRETCH_WORDS + 1]]
        chunk = chunk_with_overlap[:STRETCH_WORDS]
        sums += chunk.sum(axis=0)
        squares += np.einsum("ij,ij->j", chunk, chunk)
        products += np.einsum(
            "ij,ij->j", chunk_with_overlap[1:], chunk_with_overlap[:-1]
        )
    mean = sums / len(codes)
    moments = [
        mean**2,
        squares / len(codes) - mean**2,
        products / max(len(codes) - 1, 1),
    ]
    return np.append(mean, np.reshape(moments, (-1, DIMENSIONS)).sum(axis=1))


def _hash_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % NUM_HASH_BUCKETS).astype(np.int32)


def _index_positions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct positions of the +1 and -1 entries in each index vector."""
    plus = (hashes >> 24) % DIMENSIONS
    minus = (plus + 1 + (hashes >> 40) % (DIMENSIONS - 1)) % DIMENSIONS
    return plus.astype(np.int32), minus.astype(np.int32)


def _embed_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    num_classes = len(CHARACTER_CLASSES) + 1
    byte_to_class = np.full(256, num_classes - 1)
    for class_id, characters in enumerate(CHARACTER_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = flatten_bytes(vocabulary)
    has_class = np.zeros((len(vocabulary), num_classes), np.float32)
    has_class[
        np.repeat(np.arange(len(vocabulary)), np.diff(offsets)), byte_to_class[data]
    ] = 1
    index_vectors = np.random.default_rng(0).choice(
        np.float32([-1, 0, 0, 0, 1]), (num_classes, DIMENSIONS)
    )
    return _l2_normalize(has_class @ index_vectors)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued vectors to unit length, leaving zero vectors unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(NUM_HASH_BUCKETS * DIMENSIONS, np.int64)
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            words = WordBatch(batch["text"][chunk])
            hashes = hash_strings(words.vocabulary)
            bucket_offsets = (_hash_buckets(hashes) * DIMENSIONS)[words.codes]
            plus, minus = (
                positions[words.codes] for positions in _index_positions(hashes)
            )
            for distance in range(1, CONTEXT_WINDOW + 1):
                same_doc = (words.owners[distance:] == words.owners[:-distance]).astype(
                    np.int64
                )
                for positions, signs in ((plus, same_doc), (minus, -same_doc)):
                    np.add.at(
                        sums, bucket_offsets[distance:] + positions[:-distance], signs
                    )
                    np.add.at(
                        sums, bucket_offsets[:-distance] + positions[distance:], signs
                    )
    blocks = sums.reshape(TABLE_BLOCKS, -1)
    nonzero_blocks = np.flatnonzero(blocks.any(axis=1)).astype(np.int32)
    yield pa.record_batch(
        {
            "block": nonzero_blocks,
            "sums": pa.array(
                [blocks[block].tobytes() for block in nonzero_blocks], pa.binary()
            ),
        }
    )


def _sum_blocks(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        flatten_bytes(batch["sums"])[0]
        .view(np.int64)
        .reshape(len(batch), -1)
        .sum(axis=0)
        for batch in batches
    )
    yield pa.record_batch({"block": pa.array(key[:1]), "sums": [total.tobytes()]})
