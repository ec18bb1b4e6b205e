"""Near-duplicate detection using SimHash, with exact tiled comparison of fingerprints.

A tile holds distinct fingerprints with the same popcount. Tiles are compared exhaustively by Hamming distance (XOR
and popcount), unless their popcounts differ by more than the radius, in which case no pair can match.

To keep the number of tile pairs linear, tiles are built within buckets. The 64 bits are split into more blocks than
the radius, and near duplicates differ in at most ``radius`` of them. Each combination of matching blocks defines a
hash table, so no match is missed. Oversized buckets are split into slices whose pairs are distributed across tasks.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from airside.llm.documents import (
    DOCUMENT_KEY,
    deduplicate_documents,
    document_key_columns,
    long_id,
    sanitize_text,
)
from airside.operators.graphs import connected_components
from airside.operators.joins import find_hot_keys, lookup
from airside.scratch import stage

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = 2**15
COMPARISONS_PER_BATCH = 2**18


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the text's SimHash as a signed integer: the bits set in more than half of its shingle hashes.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` is one shingle; a text without words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for hashes in batched(
        map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)), SHINGLES_PER_BATCH
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. Null and empty texts have fingerprint 0
    and are matched normally. Duplicate rows are preserved. ``component_id`` is null only if all ids in the group are.
    """
    doc_fingerprints = _compute_fingerprints(docs, shingle_words)
    components = _with_group_representatives(doc_fingerprints, radius).select(
        "fingerprint", col("leader.doc_id").alias("component_id")
    )
    grouped = lookup(
        doc_fingerprints,
        components,
        "fingerprint",
        hot=find_hot_keys(doc_fingerprints, "fingerprint"),
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one full row, the one with the smallest id, per group from ``find_near_duplicate_groups``."""
    groups = _with_group_representatives(
        _compute_fingerprints(docs, shingle_words), radius
    )
    representatives = groups.filter(col("first") == col("leader")).select("leader.*")
    return (
        deduplicate_documents(docs)
        .join(representatives, DOCUMENT_KEY, "left_semi")
        .select("row.*")
    )


def build_similarity_edges(
    fingerprints: DataFrame, radius: int, slice_rows: int = 8192
) -> DataFrame:
    """Build ``src``/``dst`` edges over distinct fingerprints, with the same connectivity as all pairs within ``radius``.

    Buckets are split into slices of about ``slice_rows`` fingerprints, which bounds the tile size. Each tile pair emits
    only a spanning forest of its matches, so a dense cluster of near duplicates produces few edges.
    """
    if not 0 <= radius < FINGERPRINT_BITS // 2:
        raise ValueError(f"The radius must be from 0 to {FINGERPRINT_BITS // 2 - 1}")
    num_buckets = max(1, math.ceil(2 * fingerprints.count() / slice_rows))
    fingerprint_col = col("fingerprint")
    bucket_keys = [
        table_index * num_buckets
        + pmod(
            xxhash64(fingerprint_col.bitwiseAND(lit(mask).cast("long"))), num_buckets
        )
        for table_index, mask in enumerate(build_table_masks(radius, num_buckets))
    ]
    bucketed = fingerprints.select(
        fingerprint_col, explode(array(*bucket_keys)).alias("bucket")
    )
    slice_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / slice_rows).alias("slices")
    )
    oversized_buckets = stage(slice_counts.filter(col("slices") > 1))
    with_slice_counts = lookup(bucketed, oversized_buckets, "bucket", "left").fillna(
        {"slices": 1}
    )
    tiles = with_slice_counts.groupBy(
        "bucket",
        "slices",
        bit_count(fingerprint_col).alias("ones"),
        pmod(xxhash64(fingerprint_col), col("slices")).alias("slice"),
    ).agg(collect_list(fingerprint_col).alias("tile"))
    return _build_tile_pairs(tiles, radius).mapInArrow(
        partial(_compare_tiles, radius), "src long, dst long"
    )


def build_table_masks(radius: int, num_buckets: int) -> list[int]:
    """Return signed bit masks wide enough to fill the buckets. Any two values within ``radius`` match under some mask."""
    num_blocks = radius + 1
    while (
        num_blocks < FINGERPRINT_BITS
        and 2 ** (FINGERPRINT_BITS * (num_blocks - radius) // num_blocks)
        < 4 * num_buckets
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(combination)
        for combination in combinations(block_masks, num_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    @arrow_udf("long")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return stage(
        docs.select(
            *document_key_columns(),
            long_id(),
            fingerprint_texts(sanitize_text().cast("binary")).alias("fingerprint"),
        )
    )


def _with_group_representatives(doc_fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` document and its group's representative (``leader``)."""
    unique_fingerprints = stage(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first")
        )
    )
    roots = connected_components(
        build_similarity_edges(unique_fingerprints, radius)
    ).withColumnRenamed("node", "fingerprint")
    components = roots.union(roots.select("root", "root").distinct())
    members = stage(unique_fingerprints.join(components, "fingerprint"))
    representatives = members.groupBy("root").agg(F.min("first").alias("leader"))
    assignments = lookup(
        members, representatives, "root", hot=find_hot_keys(members, "root")
    ).select("fingerprint", "leader")
    return unique_fingerprints.join(assignments, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "first")
    )


def _build_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return each pair of same-bucket tiles with popcounts within ``radius`` once. Every join key matches one tile."""

    def explode_range(last: Column) -> Column:
        return explode(sequence(lit(0), last))

    replicated = tiles.withColumn("partner", explode_range(col("slices") - 1))
    lower = (
        replicated.withColumn("gap", explode_range(lit(radius)))
        .filter((col("gap") > 0) | (col("slice") <= col("partner")))
        .withColumn("ones", col("ones") + col("gap"))
        .select("bucket", "ones", "slice", "partner", col("tile").alias("lower"))
    )
    upper = replicated.select("bucket", "ones", "partner", "slice", "tile").toDF(
        *lower.columns[:-1], "upper"
    )
    return lower.join(upper, lower.columns[:-1]).select("lower", "upper")


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = np.empty((2, 0), np.uint64)
        for pair in zip(batch["lower"], batch["upper"]):
            lower, upper = (tile.values.to_numpy().view(np.uint64) for tile in pair)
            pair_edges = np.empty((2, 0), np.uint64)
            for chunk in np.array_split(
                lower, math.ceil(len(lower) * len(upper) / COMPARISONS_PER_BATCH)
            ):
                match_indices = np.flatnonzero(
                    np.bitwise_count(chunk[:, None] ^ upper) <= radius
                )
                if len(match_indices):
                    rows, columns = np.divmod(match_indices, len(upper))
                    pair_edges = _spanning_forest(
                        np.hstack([pair_edges, [chunk[rows], upper[columns]]])
                    )
            if pair_edges.size:
                edges = np.hstack([edges, pair_edges])
        yield pa.record_batch(
            list(_spanning_forest(edges).view(np.int64)), names=["src", "dst"]
        )


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents, (src, dst) = np.arange(len(nodes)), endpoints.reshape(2, -1)
    while (parents[src] != parents[dst]).any():
        np.minimum.at(
            parents,
            np.maximum(parents[src], parents[dst]),
            np.minimum(parents[src], parents[dst]),
        )
        while (parents[parents] != parents).any():
            parents = parents[parents]
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return np.stack([nodes[non_roots], nodes[parents[non_roots]]])
