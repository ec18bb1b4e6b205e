import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash

from airside.llm import simhash
from airside.llm.jobs import simhash_groups
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import to_multiset, collect_rows

ORIGINAL_TEXT = generate_text("original", 1500)
ROWS = [
    (n, f"{ORIGINAL_TEXT} edit{n}" if n % 3 else generate_text(n, 50), "web")
    for n in range(60)
] + make_edge_case_rows()


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components |= dict.fromkeys(
                components[left] | components[right],
                components[left] | components[right],
            )
    return components


def reference_hamming_clusters(values, radius=3):
    return reference_components(
        values,
        [
            (a, b)
            for a, b in combinations(set(values), 2)
            if (a ^ b).bit_count() <= radius
        ],
    )


def reference_near_duplicates(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    groups = reference_hamming_clusters([value for _, value in fingerprints])
    return [
        (
            doc_id,
            value,
            min(
                (
                    n
                    for n, other in fingerprints
                    if other in groups[value] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


@pytest.mark.parametrize(("radius", "slice_rows"), [(3, 40), (0, 40), (5, 8192)])
def test_tiled_edges_match_brute_force_components_for_chains_and_skewed_bucket(
    spark, radius, slice_rows
):
    rng, values = random.Random(radius), {0, 1, 2**64 - 1, 2**63 - 1}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            values.add(value)
    values |= {
        value ^ sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(300)
    }
    signed_df = spark.createDataFrame(
        [(value - 2**64 * (value >> 63),) for value in values], "fingerprint long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in collect_rows(
            simhash.build_similarity_edges(signed_df, radius, slice_rows)
        )
    ]
    assert reference_components(values, edges) == reference_hamming_clusters(
        values, radius
    )


@pytest.mark.parametrize("buckets", [1, 10**5, 10**8])
def test_any_three_bits_are_excluded_by_some_table_mask(buckets):
    masks = simhash.build_table_masks(3, buckets)
    assert min((mask % 2**64).bit_count() for mask in masks) > buckets.bit_length()
    for bits in combinations(range(64), 3):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spark):
    docs_df = documents(spark, ROWS, clashing=True)
    expected = reference_near_duplicates(ROWS)
    grouped = collect_rows(simhash.find_near_duplicate_groups(docs_df))
    assert to_multiset(
        (doc_id, value % 2**64, group) for doc_id, value, group in grouped
    ) == to_multiset(expected)
    assert len({value for _, value, group in expected if group == 1}) > 1

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    representatives = {
        row for row, (doc_id, _, group) in zip(ROWS, expected) if doc_id == group
    }
    assert to_multiset(
        collect_rows(deduplicated_df.select("doc_id", "text", "source"))
    ) == to_multiset(representatives)


def test_empty_table_has_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    ]
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in reference_near_duplicates(rows)
    ]
    assert to_multiset(collect_rows(simhash_groups(spark, small_dir))) == to_multiset(
        expected
    )
