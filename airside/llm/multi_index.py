"""Approximate nearest neighbour search by cosine, using an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of each unit vector are quantised separately, and the pair of centroids identifies its cell. A query
probes cells in order of summed distance until it has enough candidates, which are then reranked by exact cosine
similarity. The number of candidates needed depends on the data, so it is calibrated against a brute-force search.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, collect_list, xxhash64

from airside.llm.samples import bounded_sample
from airside.llm.vectors import (
    Searcher,
    select_top_k_hits,
    filter_finite_vectors,
    to_matrix,
    numbered,
    rows_per_shard,
    search_shards,
    squared_norm,
    get_most_common_dimension,
)
from airside.reporting import log_metrics

# Caps the index at 2**20 cells, so the cell sizes fit in 8 MB regardless of the number of vectors.
MAX_CENTROIDS = 1024
ENTRIES_PER_CELL = 16
TRAINING_STEPS = 10
DISTANCE_BLOCK = 2048
REQUESTS_PER_BATCH = 1024


@dataclass(frozen=True)
class Codebooks:
    """Two equally sized sets of centroids, one for each half of a unit vector."""

    halves: tuple[np.ndarray, ...]

    @classmethod
    def train(cls, sample: np.ndarray, num_centroids: int) -> "Codebooks":
        """Run k-means on each half of a shuffled sample's vectors, using the first rows as initial centroids."""
        return cls(
            tuple(
                _fit_k_means(half, num_centroids)
                for half in _normalize_and_split(sample)
            )
        )

    @property
    def size(self) -> int:
        """The number of centroids per half."""
        return len(self.halves[0])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = (
            _find_nearest_centroids(half, centroids)
            for half, centroids in zip(_normalize_and_split(vectors), self.halves)
        )
        return (first * self.size + second).astype(np.int32)

    def traverse(self, vector: np.ndarray) -> Iterator[int]:
        """Lazily yield all cell ids, nearest first. The heap holds at most one pair per centroid."""
        distances = [
            _centroid_distances(half, centroids)[0]
            for half, centroids in zip(_normalize_and_split(vector[None]), self.halves)
        ]
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_distances, column_distances = (np.sort(half).tolist() for half in distances)
        size = self.size
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * size + columns[column]
            if column == 0 and row + 1 < size:
                heapq.heappush(
                    frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )
            if column + 1 < size:
                heapq.heappush(
                    frontier,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )


class MultiIndex:
    """An index over all valid rows of ``vectors``, with codebooks trained on at most ``training_rows`` of them.

    A row is valid if it has an id and a finite, non-zero ``embedding`` of the most common dimension. Invalid rows are
    dropped from both the index and the queries. Duplicate rows are indexed separately, and other columns are ignored.

    Cells are concatenated and split into equally sized shards, so a large cell can span several shards.
    """

    def __init__(
        self,
        vectors: DataFrame,
        training_rows: int = 20_000,
        shard_rows: int | None = None,
        seed: int = 0,
    ):
        valid_df = _filter_nonzero_vectors(vectors)
        self._seed = seed
        self.dimension, self.size = get_most_common_dimension(valid_df)
        valid_df = valid_df.filter(F.size("vector") == self.dimension)
        self._shard_rows = shard_rows or rows_per_shard(
            vectors, self.dimension, self.size
        )

        sampled_vectors = (
            bounded_sample(valid_df, self.size, training_rows, seed)
            .toArrow()["vector"]
            .combine_chunks()
        )
        sample = (
            to_matrix(sampled_vectors)
            if len(sampled_vectors)
            else np.ones((1, self.dimension))
        )
        num_centroids = min(
            MAX_CENTROIDS, len(sample), math.isqrt(self.size // ENTRIES_PER_CELL) + 1
        )
        self._codebooks = codebooks = Codebooks.train(sample, num_centroids)

        @arrow_udf("int")
        def assign_cells(batch: pa.Array) -> pa.Array:
            return pa.array(codebooks.cells(to_matrix(batch)))

        entries = numbered(
            valid_df.withColumn("cell", assign_cells("vector")), self.dimension, "entry"
        )
        counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(num_centroids**2, np.int64)
        cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        self._bounds = vectors.sparkSession.sparkContext.broadcast(
            np.append(0, np.cumsum(cell_sizes))
        )
        self._entries = _with_shards(entries, self._bounds, self._shard_rows)

    def search(
        self, queries: DataFrame, k: int, candidates: int | None = None
    ) -> DataFrame:
        """Return the top ``k`` neighbours per query row: ``query_id``, ``rank``, ``vec_id`` and cosine ``score``.

        Entries with the query's own id are excluded, and ties go to the smaller id. Each query ranks at least
        ``candidates`` entries, by default ``candidates_for(k)``. Setting it to ``size`` makes the search exact.
        """
        valid_queries = numbered(
            _filter_nonzero_vectors(queries), self.dimension, "query"
        )
        hits = self._hits(valid_queries, k, candidates or self.candidates_for(k))
        return hits.select("query_id", "rank", "vec_id", "score")

    def candidates_for(
        self, k: int, recall: float = 0.98, sample_rows: int = 200
    ) -> int:
        """Estimate the number of candidates a query needs to reach the target ``recall``.

        Ground truth comes from a brute-force search of the whole index for ``sample_rows`` sampled entries.
        """
        sample = bounded_sample(
            self._entries.select("vec_id", "vector"),
            self.size,
            sample_rows,
            self._seed + 1,
        )
        queries = numbered(sample, self.dimension, "query")
        ground_truth = broadcast(
            self._hits(queries, k, self.size).select("query", "entry")
        )
        cells = (
            self._entries.join(ground_truth, "entry")
            .groupBy("query")
            .agg(collect_list("cell").alias("cells"))
        )
        compute_depths = partial(_compute_probe_depths, self._codebooks, self._bounds)
        depths = (
            _repartition_queries(cells.join(queries, "query"))
            .mapInArrow(compute_depths, "depth long")
            .toArrow()["depth"]
            .to_numpy()
        )
        candidates = max(
            k + 1,
            int(np.quantile(depths, recall, method="higher")) if len(depths) else 0,
        )
        found = int(np.count_nonzero(depths <= candidates))
        log_metrics(
            "multi-index",
            entries=self.size,
            candidates=candidates,
            true_neighbours=len(depths),
            found=found,
        )
        return candidates

    def _hits(self, queries: DataFrame, k: int, candidates: int) -> DataFrame:
        route = partial(
            _route_queries, self._codebooks, self._bounds, self._shard_rows, candidates
        )
        schema = "query long, vec_id long, vector array<double>, shard long, cells array<int>"
        requests = _repartition_queries(
            queries.select("query", "vec_id", "vector")
        ).mapInArrow(route, schema)
        num_shards = max(1, math.ceil(self.size / self._shard_rows))
        return select_top_k_hits(
            search_shards(
                self._entries,
                requests,
                num_shards,
                partial(_build_reranker, k),
                "double",
            ),
            k,
        )


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return filter_finite_vectors(df).filter(squared_norm(col("vector")) > 0)


def _repartition_queries(queries: DataFrame) -> DataFrame:
    """Repartition queries across all cores, since they are compute-heavy relative to their size in bytes."""
    return queries.repartition(queries.sparkSession.sparkContext.defaultParallelism)


def _with_shards(entries: DataFrame, bounds: Broadcast, shard_rows: int) -> DataFrame:
    @arrow_udf("long")
    def assign_shards(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        start = bounds.value[cells.to_numpy()]
        end = bounds.value[cells.to_numpy() + 1]
        return pa.array((start + hashes.to_numpy() % (end - start)) // shard_rows)

    return entries.withColumn("shard", assign_shards("cell", xxhash64("entry")))


def _iter_probed_cells(
    codebooks: Codebooks, bounds: list[int], vector: pa.Scalar
) -> Iterator[tuple[int, int]]:
    """Yield non-empty cells, nearest first, each with the total number of entries in the preceding cells."""
    entries_seen = 0
    for cell in codebooks.traverse(vector.values.to_numpy()):
        if cell_size := bounds[cell + 1] - bounds[cell]:
            yield cell, entries_seen
            entries_seen += cell_size


def _route_queries(
    codebooks: Codebooks,
    shared_bounds: Broadcast,
    shard_rows: int,
    candidates: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each query, emit one request per shard that contains any of its probed cells."""
    bounds = shared_bounds.value.tolist()
    for batch in batches:
        requests = defaultdict(list)
        for row, vector in enumerate(batch["vector"]):
            for cell, entries_seen in _iter_probed_cells(codebooks, bounds, vector):
                if entries_seen >= candidates:
                    break
                for shard in range(
                    bounds[cell] // shard_rows, (bounds[cell + 1] - 1) // shard_rows + 1
                ):
                    requests[row, shard].append(cell)
            if len(requests) >= REQUESTS_PER_BATCH or (
                requests and row == len(batch) - 1
            ):
                rows, shards = zip(*requests)
                routed = batch.take(list(rows)).append_column(
                    "shard", pa.array(shards, pa.int64())
                )
                yield routed.append_column(
                    "cells", pa.array(list(requests.values()), pa.list_(pa.int32()))
                )
                requests.clear()


def _compute_probe_depths(
    codebooks: Codebooks, shared_bounds: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each true neighbour, compute the minimum candidate count at which the query probes its cell."""
    bounds = shared_bounds.value.tolist()
    for batch in batches:
        for vector, neighbour_cells in zip(batch["vector"], batch["cells"].to_pylist()):
            depths = []
            for cell, entries_seen in _iter_probed_cells(codebooks, bounds, vector):
                depths += [entries_seen + 1] * neighbour_cells.count(cell)
                if len(depths) == len(neighbour_cells):
                    break
            yield pa.record_batch({"depth": pa.array(depths, pa.int64())})


def _build_reranker(k: int, shard: pa.RecordBatch) -> Searcher:
    order = np.argsort(shard["cell"].to_numpy(), kind="stable")
    cells = shard["cell"].to_numpy()[order]
    ids = shard["vec_id"].to_numpy()[order]
    vectors = to_matrix(shard["vector"])[order]
    norms = np.linalg.norm(vectors, axis=1)

    def rerank(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        hits = []
        for row, (query_id, query) in enumerate(
            zip(batch["vec_id"].to_numpy(), to_matrix(batch["vector"]))
        ):
            probed_cells = batch["cells"][row].values.to_numpy()
            starts = np.searchsorted(cells, probed_cells)
            sizes = np.searchsorted(cells, probed_cells, side="right") - starts
            candidates = np.repeat(
                starts - np.cumsum(sizes) + sizes, sizes
            ) + np.arange(sizes.sum())
            candidates = candidates[ids[candidates] != query_id]
            # Unlike a matrix product, einsum rounds every row the same way, so identical vectors tie exactly.
            scores = np.einsum("ij,j->i", vectors[candidates], query) / (
                norms[candidates] * np.linalg.norm(query)
            )
            shortlist = np.flatnonzero(
                scores
                >= (np.partition(scores, -k)[-k] if len(candidates) > k else -np.inf)
            )
            top_k = shortlist[
                np.lexsort((ids[candidates[shortlist]], -scores[shortlist]))[:k]
            ]
            hits.append(
                (np.full(len(top_k), row), order[candidates[top_k]], scores[top_k])
            )
        return tuple(map(np.concatenate, zip(*hits)))

    return rerank


def _normalize_and_split(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 2, axis=1
    )


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances, omitting each point's squared norm since it does not affect the ranking."""
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = np.array_split(points, math.ceil(len(points) / DISTANCE_BLOCK))
    return np.concatenate(
        [_centroid_distances(block, centroids).argmin(axis=1) for block in blocks]
    )


def _fit_k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    for _ in range(TRAINING_STEPS):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=num_centroids)[:, None]
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids
