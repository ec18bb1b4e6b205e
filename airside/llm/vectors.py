"""Shared vector search helpers: filtering invalid vectors, sizing shards to fit a task, and merging shard results."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    col,
    desc,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
)

from airside.llm.documents import long_id
from airside.operators.joins import union_all
from airside.operators.ranking import top_per_key
from airside.scratch import stage

SHARD_COMPONENTS = 2**22
MIN_SHARD_ROWS = 1024
QUERY_BLOCK_SIZE = 1024

# Takes a block of requests and returns, for each hit, the request's index in the block, the entry's index in the
# shard, and the score.
Searcher = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm. Null and non-finite components propagate to the result."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` (as doubles) for rows with an id and a non-empty, finite ``embedding``."""
    vectors = df.select(
        long_id("vec_id"), col("embedding").cast("array<double>").alias("vector")
    )
    return vectors.filter(
        isnotnull("vec_id")
        & (size("vector") > 0)
        & (squared_norm(col("vector")) < math.inf)
    )


def get_most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common dimension and its vector count. Ties go to the larger dimension."""
    counts = vectors.groupBy(size("vector").alias("dimension")).count()
    return tuple(counts.orderBy(desc("count"), desc("dimension")).first() or (1, 0))


def numbered(vectors: DataFrame, dimension: int, id_column: str) -> DataFrame:
    """Filter vectors to one dimension and add a unique row id. The result is staged to keep the ids stable."""
    return stage(
        vectors.filter(size("vector") == dimension).withColumn(
            id_column, monotonically_increasing_id()
        )
    )


def rows_per_shard(vectors: DataFrame, dimension: int, num_vectors: int) -> int:
    """Return a shard row count that targets one shard per core, capped by ``SHARD_COMPONENTS`` components."""
    rows_per_core = math.ceil(
        num_vectors / vectors.sparkSession.sparkContext.defaultParallelism
    )
    return min(
        max(rows_per_core, MIN_SHARD_ROWS), math.ceil(SHARD_COMPONENTS / dimension)
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def search_shards(
    entries: DataFrame,
    requests: DataFrame,
    shards: int,
    open_shard: Callable[[pa.RecordBatch], Searcher],
    score_type: str,
) -> DataFrame:
    """Search each request's ``shard``, returning ``query``, ``query_id``, ``entry``, ``vec_id`` and ``score``.

    Entries sort before requests, so each task first loads its shard's entries into memory. Requests are then
    streamed in blocks, so their number is not limited by memory.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry_batches, searcher = [], None
        for batch in batches:
            if num_entries := batch["query"].null_count:
                entry_batches.append(batch.slice(0, num_entries))
            if not entry_batches:
                continue
            for start in range(num_entries, len(batch), QUERY_BLOCK_SIZE):
                if searcher is None:
                    entry_batches = [pa.concat_batches(entry_batches)]
                    searcher = open_shard(entry_batches[0])
                block = batch.slice(start, QUERY_BLOCK_SIZE)
                query_indices, entry_indices, scores = searcher(block)
                queries = block.select(["query", "vec_id"])
                entry_ids = entry_batches[0].select(["entry", "vec_id"])
                columns = [
                    *queries.take(query_indices).columns,
                    *entry_ids.take(entry_indices).columns,
                    pa.array(scores),
                ]
                yield pa.record_batch(
                    columns, names=["query", "query_id", "entry", "vec_id", "score"]
                )

    sharded_df = union_all([entries, requests]).repartitionById(
        shards, col("shard").cast("int")
    )
    sorted_df = sharded_df.sortWithinPartitions(asc_nulls_first("query"))
    return sorted_df.mapInArrow(
        search_partition,
        f"query long, query_id long, entry long, vec_id long, score {score_type}",
    )


def select_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` hits by score, with a 1-based ``rank``. Ties go to the smaller ``vec_id``."""
    return top_per_key(hits, ["query"], [desc("score"), "vec_id", "entry"], k, "rank")
