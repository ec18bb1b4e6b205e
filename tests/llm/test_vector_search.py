import math

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from airside.llm.ball_tree import NO_SCORE, BallTree, find_top_inner_products
from airside.llm.jobs import exact_top_matches, nearest_neighbours
from airside.llm.multi_index import Codebooks, MultiIndex
from airside.sqlspec import expected_sql
from tests.llm.corpora import embeddings, with_conflicting_columns
from tests.support import to_multiset, collect_rows

POINTS = np.random.default_rng(0).normal(size=(600, 7)).astype(np.float32)
# A third of the vectors are identical, and one row is duplicated.
VALID_ROWS = [(n - 100, POINTS[n if n % 3 else 0]) for n in range(600)] + [
    (1, POINTS[101])
]
ZERO_VECTOR_ROW = (1000, np.zeros(7))
INVALID_ROWS = [
    (1050, None),
    (1100, []),
    (1150, [1.0] * 6 + [None]),
    (1200, [1.0] * 6 + [math.nan]),
    (1250, [1.0] * 6 + [-math.inf]),
    (1300, [1.0] * 8),
    (None, POINTS[0]),
]


def cosine(left, right):
    return math.fsum(left * right) / math.sqrt(
        math.fsum(left * left) * math.fsum(right * right)
    )


def quantised_product(left, right):
    return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(left, right))


def reference_top_k(rows, similarity_fn, k=5):
    rows, expected = [
        (vec_id, np.array(vector, np.float64)) for vec_id, vector in rows
    ], []
    for query_id, query in (row for row in rows if row[0] % 50 == 0):
        ranked = sorted(
            (-similarity_fn(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return expected


def test_traversal_visits_each_cell_once_in_distance_order():
    codebooks = Codebooks.train(POINTS.astype(float), 9)
    query = POINTS[5] / np.linalg.norm(POINTS[5])
    cells = list(codebooks.traverse(query))
    first, second = codebooks.halves
    distances = [
        np.sum((query - np.append(first[cell // 9], second[cell % 9])) ** 2)
        for cell in cells
    ]
    assert sorted(cells) == list(range(81))
    assert np.all(np.diff(distances) > -1e-6)
    assert cells[0] == codebooks.cells(query[None])[0]


def test_exhaustive_multi_index_search_is_exact_with_ties_invalid_rows_and_multi_shard_cell(
    spark,
):
    vectors_df = with_conflicting_columns(
        embeddings(spark, [*VALID_ROWS, ZERO_VECTOR_ROW, *INVALID_ROWS])
    )
    index = MultiIndex(vectors_df, training_rows=200, shard_rows=80)
    result_df = index.search(
        vectors_df.filter("vec_id % 50 = 0"), 5, candidates=index.size
    )
    assert to_multiset(collect_rows(result_df)) == to_multiset(
        reference_top_k(VALID_ROWS, cosine)
    )


def test_clustered_vectors_need_few_candidates(spark):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(12, 16)), 250, axis=0) + 0.05 * rng.normal(
        size=(3000, 16)
    )
    assert MultiIndex(embeddings(spark, enumerate(points))).candidates_for(5) < 600


def test_job_reaches_ninety_percent_recall_without_exhaustive_search(
    spark, large_dir, reports
):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in pq.read_table(f"{large_dir}/embeddings.parquet").to_pylist()
    ]
    expected = to_multiset(
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in reference_top_k(rows, cosine)
    )
    actual = to_multiset(
        collect_rows(nearest_neighbours(spark, large_dir).drop("rank"))
    )
    assert actual.total() == expected.total()
    assert (actual & expected).total() >= 0.9 * expected.total()
    assert reports("multi-index")[0]["candidates"] < len(rows)


def test_ball_tree_search_is_exact_with_ties_invalid_rows_and_scores_beyond_double_precision(
    spark,
):
    large_rows = [
        (2000 + 25 * n, np.float32([3e6 + n, 1 / 256, 0, 0, 0, 0, 0])) for n in range(3)
    ]
    overflow_row = (3000, [1e30] * 7)
    vectors_df = with_conflicting_columns(
        embeddings(
            spark,
            [*VALID_ROWS, ZERO_VECTOR_ROW, *large_rows, overflow_row, *INVALID_ROWS],
        )
    )
    result_df = find_top_inner_products(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), 5, shard_rows=200
    )
    assert sorted(collect_rows(result_df)) == sorted(
        reference_top_k([*VALID_ROWS, ZERO_VECTOR_ROW, *large_rows], quantised_product)
    )


def test_bounds_prune_candidates_and_shared_threshold_improves_pruning():
    vectors = np.random.default_rng(2).integers(-1000, 1000, (20_000, 3))
    queries = vectors[:20]
    query_ids = np.arange(20)
    pair_counts = []
    products = queries @ vectors.T
    products[query_ids, query_ids] = NO_SCORE
    top_scores = np.sort(products)[:, :-4:-1]
    for thresholds in (np.full(20, NO_SCORE), top_scores[:, -1]):
        tree = BallTree(np.arange(len(vectors)), vectors)
        assert (
            tree.search(query_ids, queries, thresholds, 3)[2].tolist()
            == top_scores.ravel().tolist()
        )
        pair_counts.append(tree.scored_pairs)
    assert pair_counts[1] < pair_counts[0] < products.size / 3


def test_exact_job_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{medium_dir}/embeddings.parquet'"
        )
        expected = connection.execute(expected_sql(exact_top_matches)).fetchall()
    assert sorted(collect_rows(exact_top_matches(spark, medium_dir))) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [-2.0]), (50, [3.0])]]
)
def test_searches_return_all_candidates_when_fewer_than_k(spark, rows):
    vectors_df = embeddings(spark, rows)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    assert to_multiset(
        collect_rows(MultiIndex(vectors_df).search(queries_df, 5))
    ) == to_multiset(reference_top_k(rows, cosine))
    assert to_multiset(
        collect_rows(find_top_inner_products(vectors_df, queries_df, 5))
    ) == to_multiset(reference_top_k(rows, quantised_product))
