"""Exact top-k search by inner product, with a ball tree per shard (Ram and Gray, 2012).

The score of any vector in a node is at most ``query . centre + |query| * radius``. Nodes are visited best-first by
this upper bound, and pruned for queries whose current kth score exceeds it. Each query searches one shard first, then
uses its kth score from that shard as the initial pruning threshold for the remaining shards.
"""

import heapq
import itertools
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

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
from airside.scratch import stage

LEAF_ROWS = 64
NO_SCORE = -(2**63) + 1
MAX_SQUARED_NORM = 2.0**62
# Relative margin added to the floating-point bounds so that rounding errors never prune a true hit.
ROUNDING_TOLERANCE = 1e-9


def find_top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 256.0,
    shard_rows: int | None = None,
) -> DataFrame:
    """Return the top ``k`` integer inner products per query row as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Each ``embedding`` component x is quantised to floor(scale * x). Rows with the query's own id are excluded, ties go
    to the smaller id, and duplicate rows are kept. Rows are dropped if they lack an id or a finite vector of the most
    common dimension, or if the scaled norm exceeds 2**31, since the score could then overflow a long.
    """
    quantised_df = _quantise(vectors, scale)
    dimension, count = get_most_common_dimension(quantised_df)
    num_shards = max(
        1, math.ceil(count / (shard_rows or rows_per_shard(vectors, dimension, count)))
    )
    entries_df = numbered(quantised_df, dimension, "entry").withColumn(
        "shard", pmod(xxhash64("entry"), num_shards)
    )
    queries_df = numbered(_quantise(queries, scale), dimension, "query")
    search = partial(
        search_shards,
        entries_df,
        shards=num_shards,
        open_shard=partial(_build_searcher, k),
        score_type="long",
    )

    initial_shard = pmod("query", num_shards)
    initial_hits_df = stage(
        search(queries_df.withColumns({"shard": initial_shard, "floor": lit(NO_SCORE)}))
    )
    thresholds_df = initial_hits_df.groupBy("query").agg(
        when(F.count("*") == k, F.min("score")).alias("floor")
    )
    requests_df = (
        queries_df.join(thresholds_df, "query", "left")
        .withColumn("floor", coalesce("floor", lit(NO_SCORE)))
        .repartition(vectors.sparkSession.sparkContext.defaultParallelism)
        .withColumn("shard", explode(sequence(lit(0), lit(num_shards - 1))))
        .filter(col("shard") != initial_shard)
    )
    return select_top_k_hits(initial_hits_df.union(search(requests_df)), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _quantise(df: DataFrame, scale: float) -> DataFrame:
    valid_df = filter_finite_vectors(df).filter(
        squared_norm(col("vector")) * scale**2 <= MAX_SQUARED_NORM
    )
    return valid_df.withColumn(
        "vector", transform("vector", lambda component: floor(component * scale))
    )


def _build_searcher(k: int, shard: pa.RecordBatch) -> Searcher:
    tree = BallTree(shard["vec_id"].to_numpy(), to_matrix(shard["vector"]))

    def search(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        return tree.search(
            batch["vec_id"].to_numpy(),
            to_matrix(batch["vector"]),
            batch["floor"].to_numpy(),
            k,
        )

    return search


@dataclass(frozen=True)
class _Ball:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple["_Ball", ...]


class BallTree:
    """Ball tree over integer vectors. Each node is split at the median along the axis between two distant points."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._points = vectors.astype(np.float64)
        self._longest = np.linalg.norm(self._points, axis=1).max()
        self._root = self._enclose(np.arange(len(ids)))
        self.scored_pairs = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return query indices, row indices and scores of each query's top ``k`` hits at or above its minimum score."""
        query_points = queries.astype(np.float64)
        top_k = _TopKBuffer(min_scores, k)
        query_norms = np.linalg.norm(query_points, axis=1)
        is_exact_in_float64 = query_norms.max() * self._longest < 2**52
        left, right = (
            (query_points, self._points)
            if is_exact_in_float64
            else (queries, self._vectors)
        )

        tiebreaker = itertools.count()
        frontier = [
            (
                0.0,
                next(tiebreaker),
                self._root,
                np.arange(len(queries)),
                np.full(len(queries), np.inf),
            )
        ]
        while frontier:
            *_, node, active_queries, upper_bounds = heapq.heappop(frontier)
            active_queries = active_queries[
                upper_bounds >= top_k.kth_scores[active_queries]
            ]
            if not len(active_queries):
                continue
            for child in node.children:
                upper_bounds = (
                    query_points[active_queries] @ child.centre
                    + query_norms[active_queries] * child.radius
                )
                heapq.heappush(
                    frontier,
                    (
                        -upper_bounds.mean(),
                        next(tiebreaker),
                        child,
                        active_queries,
                        upper_bounds,
                    ),
                )
            if not node.children:
                scores = (left[active_queries] @ right[node.rows].T).astype(np.int64)
                ids = self._ids[node.rows]
                top_k.offer(
                    active_queries,
                    node.rows,
                    ids,
                    scores,
                    allowed=query_ids[active_queries, None] != ids,
                )
                self.scored_pairs += scores.size
        return top_k.hits()

    def _enclose(self, rows: np.ndarray) -> _Ball:
        points = self._points[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        children = ()
        if len(rows) > LEAF_ROWS:
            left_pivot = points[distances.argmax()]
            right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
            projection_order = np.lexsort(
                (self._ids[rows], points @ (right_pivot - left_pivot))
            )
            children = tuple(
                self._enclose(child_rows)
                for child_rows in np.array_split(rows[projection_order], 2)
            )
        return _Ball(
            rows, centre, distances.max() + ROUNDING_TOLERANCE * self._longest, children
        )


class _TopKBuffer:
    """Running top ``k`` hits for each query in a batch. Empty slots hold the query's minimum score and row -1."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self._scores = np.repeat(min_scores[:, None], k, axis=1)
        self._ids = np.full_like(self._scores, np.iinfo(np.int64).max)
        self._rows = np.full_like(self._scores, -1)
        self.kth_scores = self._scores[:, -1]

    def offer(
        self,
        active_queries: np.ndarray,
        rows: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        allowed: np.ndarray,
    ) -> None:
        """Merge in a leaf's allowed candidates that beat each query's kth hit. ``scores`` has one row per query."""
        kth_score = self._scores[active_queries, -1:]
        kth_id = self._ids[active_queries, -1:]
        row_idx, col_idx = np.nonzero(
            allowed & ((scores > kth_score) | ((scores == kth_score) & (ids <= kth_id)))
        )
        if not len(row_idx):
            return
        updated = np.unique(active_queries[row_idx])
        k = self._scores.shape[1]
        all_queries = np.append(active_queries[row_idx], np.repeat(updated, k))
        all_scores = np.append(scores[row_idx, col_idx], self._scores[updated])
        all_ids = np.append(ids[col_idx], self._ids[updated])
        all_rows = np.append(rows[col_idx], self._rows[updated])
        order = np.lexsort((all_ids, -all_scores, all_queries))
        best = order[
            np.searchsorted(all_queries[order], updated)[:, None] + np.arange(k)
        ]
        self._scores[updated], self._ids[updated], self._rows[updated] = (
            all_scores[best],
            all_ids[best],
            all_rows[best],
        )

    def hits(self) -> tuple[np.ndarray, ...]:
        """Return the query index, row index and score of each filled slot."""
        is_filled = self._rows >= 0
        return np.nonzero(is_filled)[0], self._rows[is_filled], self._scores[is_filled]
