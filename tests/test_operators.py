"""Tests that compare the distributed operators with naive reference implementations."""

import itertools
import random
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, row_number, when, zeroifnull

from airside.operators import graphs, ordered, ranking, sampling, similarity
from tests.support import to_multiset, collect_rows, settings


@pytest.fixture(scope="module")
def grouped(spark):
    """Return a DataFrame with a skewed group that spans partitions and a group with a null key."""
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot"] * 9 + ["a", "z", None]),
            position,
            rng.choice([None, 1, 2, 9]),
        )
        for position in range(400)
    ]
    return spark.createDataFrame(rows, "name string, place int, value int")


@pytest.mark.parametrize("group", [["name"], []])
def test_ordered_scans_match_window_functions(spark, grouped, group):
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        groups = ordered.OrderedGroups(grouped, group, [desc("place")])
    actual_df = groups.scan(
        number=ordered.running_count(),
        total=ordered.running_sum("value"),
        most=ordered.running_max("value"),
        most_before=ordered.preceding_max("value"),
        before=ordered.previous_row("value"),
    ).withColumn("before", col("before.value"))
    window = Window.partitionBy(*group).orderBy(desc("place"))
    expected_df = grouped.select(
        "*",
        row_number().over(window),
        zeroifnull(F.sum("value").over(window)),
        F.max("value").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        lag("value").over(window),
    )
    assert to_multiset(collect_rows(actual_df)) == to_multiset(
        collect_rows(expected_df)
    )

    runs_df = groups.runs(
        "run", ["value"], lambda previous: previous.value <= col("value")
    )
    run_starts_df = grouped.withColumn(
        "run", when(lag("value").over(window) <= col("value"), 0).otherwise(1)
    )
    assert to_multiset(collect_rows(runs_df)) == to_multiset(
        collect_rows(run_starts_df.withColumn("run", F.sum("run").over(window)))
    )


@pytest.mark.parametrize("count", [3, ranking.HEAP_LIMIT + 1])
def test_top_n_rows_assigns_ranks_in_sort_order(spark, count):
    top_df = ranking.top_n_rows(spark.range(3000), [desc("id")], count, "place")
    assert sorted(collect_rows(top_df), reverse=True) == [
        (3000 - rank, rank) for rank in range(1, count + 1)
    ]


def test_repeat_rows_handles_counts_above_chunk_size(spark):
    counts = [
        None,
        -1,
        0,
        1,
        sampling.EXPANSION_CHUNK_SIZE,
        2 * sampling.EXPANSION_CHUNK_SIZE + 1,
    ]
    repeated_df = sampling.repeat_rows(
        spark.createDataFrame([(count,) for count in counts], "count int"),
        "count",
        "unit",
    )
    assert to_multiset(collect_rows(repeated_df)) == to_multiset(
        (count, i) for count in counts[1:] for i in range(1, count + 1)
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    ("max_edits", "common"), [(2, 1000), (2, 2), (2, 0), (1, 1), (3, 1000)]
)
def test_find_similar_pairs_matches_brute_force(spark, max_edits, common):
    rng, texts = random.Random(9), set()
    boundary_length = 64
    for length in [
        0,
        1,
        2,
        3,
        5,
        8,
        14,
        boundary_length - 1,
        boundary_length,
        boundary_length + 1,
        boundary_length + 3,
        90,
    ]:
        original = "".join(rng.choices("abé𠮷 ", k=length))
        for _ in range(7):
            variant = original
            for _ in range(rng.randrange(3)):
                pos = rng.randint(0, len(variant))
                variant = (
                    variant[:pos]
                    + rng.choice(["", "a", "𠮷"])
                    + variant[pos + rng.randrange(2) :]
                )
            texts.add((rng.choice("xxxy"), variant))
    expected = [
        (left_block, left, right, distance)
        for (left_block, left), (right_block, right) in itertools.combinations(
            sorted(texts), 2
        )
        if left_block == right_block
        and (distance := edit_distance(left, right)) <= max_edits
    ]
    df = spark.createDataFrame(sorted(texts), "block string, text string")
    assert to_multiset(
        collect_rows(similarity.find_similar_pairs(df, ["block"], max_edits, common))
    ) == to_multiset(expected)


def compute_shortest_distances(edges):
    adjacency, distances = defaultdict(set), {}
    for src, dst in edges:
        adjacency[src].add(dst)
    for start in list(adjacency):
        queue, visited = deque([(start, 0)]), {start}
        while queue:
            node, hops = queue.popleft()
            for neighbour in adjacency[node] - visited:
                visited.add(neighbour)
                distances[start, neighbour] = hops + 1
                queue.append((neighbour, hops + 1))
    return distances


def test_shortest_path_lengths_match_breadth_first_search(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(500)] + [
        (200, 200),
        (201, 202),
    ]
    distances_df = graphs.shortest_path_lengths(
        spark.createDataFrame(edges, "src int, dst int")
    )
    assert to_multiset(collect_rows(distances_df)) == to_multiset(
        (*pair, hops) for pair, hops in compute_shortest_distances(edges).items()
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(700, 900)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    roots = {}
    for node, reachable_node in compute_shortest_distances(
        edges + [edge[::-1] for edge in edges]
    ):
        roots[node] = min(roots.get(node, node), reachable_node)
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "src int, dst int")
    )
    assert to_multiset(collect_rows(components_df)) == to_multiset(
        (node, root) for node, root in roots.items() if node != root
    )


def test_page_rank_is_within_tolerance_with_directed_cycles_and_dangling_nodes(spark):
    edges = [
        (0, 1, 50),
        (1, 2, 1),
        (2, 3, 1),
        (3, 0, 1),
        (4, 0, 3),
        (4, 5, 1),
        (6, 7, 2),
        (7, 6, 9),
        (8, 4, 1),
    ]
    num_nodes = 9
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for src, dst, weight in edges:
        transition_matrix[src, dst] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    scores = dict(
        collect_rows(
            graphs.page_rank(
                spark.createDataFrame(edges, "src int, dst int, weight long")
            )
        )
    )
    assert [scores[node] for node in range(num_nodes)] == pytest.approx(
        expected, rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)
