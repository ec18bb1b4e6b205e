import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from airside.llm.jobs import dedup_passages
from airside.llm.passages import remove_repeated_passages
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words
from tests.support import to_multiset, collect_rows, settings


def reference_passage_dedup(rows, length):
    """Map each document ID to its words in repeated passages and its words retained after deduplication."""
    locations = defaultdict(list)
    repeated = defaultdict(set)
    removed = defaultdict(set)
    words_by_doc = {doc_id: split_words(text) for doc_id, text in sorted(rows)}
    for doc_id, words in words_by_doc.items():
        for start in range(len(words) - length + 1):
            locations[" ".join(words[start : start + length])].append((doc_id, start))
    for occurrences in (
        occurrences for occurrences in locations.values() if len(occurrences) > 1
    ):
        for positions_by_doc, selected_occurrences in (
            (repeated, occurrences),
            (removed, occurrences[1:]),
        ):
            for doc_id, start in selected_occurrences:
                positions_by_doc[doc_id].update(range(start, start + length))
    return {
        doc_id: (
            [words[position] for position in sorted(repeated[doc_id])],
            [
                word
                for position, word in enumerate(words)
                if position not in removed[doc_id]
            ],
        )
        for doc_id, words in words_by_doc.items()
    }


def assert_matches_reference(result_df, rows, length):
    originals = dict(rows)
    expected = reference_passage_dedup(rows, length)
    actual = collect_rows(
        result_df.select(
            "doc_id", "text", "passages", "repeated_words", "removed_words"
        )
    )
    assert len(actual) == len(rows)
    for doc_id, text, passages, repeated_words, removed_words in actual:
        repeated = [
            word
            for span in passages
            for word in split_words(originals[doc_id][span["start"] : span["end"]])
        ]
        assert (repeated, split_words(text)) == expected[doc_id]
        assert repeated_words == len(repeated)
        assert removed_words == len(split_words(originals[doc_id])) - len(
            split_words(text)
        )


@pytest.mark.parametrize(
    ("length", "core", "block_rows"), [(12, 3, 7), (13, 1, 10_000), (11, 10, 50)]
)
def test_finds_all_repeated_windows_among_near_matches_and_across_batches(
    spark, length, core, block_rows
):
    rng = random.Random(length)
    rows = [
        (n, " ".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(80)
    ] + [(80, "a " * 200)]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(block_rows)}
    ):
        assert_matches_reference(
            remove_repeated_passages(documents(spark, rows), length, core), rows, length
        )


def test_default_minimum_passage_length_is_fifty_words(spark):
    long, short = (
        " ".join(f"{prefix}{n}" for n in range(count))
        for prefix, count in (("é", 50), ("s", 49))
    )
    rows = [
        (1, f"a {long} b {short} c"),
        (2, f"𠮷\n{long.replace(' ', '\t ')}\n\ne {short} f"),
    ]
    result_df = remove_repeated_passages(documents(spark, rows))
    assert sorted(
        collect_rows(result_df.select("doc_id", "text", "removed_words"))
    ) == [
        (*rows[0], 0),
        (2, f"𠮷\ne {short} f", 50),
    ]


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    shared = generate_text("shared", 70)
    rows = [
        (n, f"{generate_text(n, n % 40)} {shared} {generate_text(-n, n % 30)}")
        for n in range(400)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}):
        assert_matches_reference(
            remove_repeated_passages(documents(spark, rows)), rows, 50
        )


def test_preserves_edge_case_rows_and_deduplicates_identical_rows(spark):
    docs_df = documents(spark, make_edge_case_rows(), clashing=True)
    result_df = remove_repeated_passages(docs_df)
    assert result_df.columns == [*docs_df.columns, "repeated_words", "removed_words"]
    actual = collect_rows(
        result_df.select("doc_id", "text", "source", "repeated_words")
    )
    assert to_multiset(actual) == to_multiset(
        (*row, 0) for row in set(make_edge_case_rows())
    )
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_job_matches_reference(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    ]
    assert_matches_reference(dedup_passages(spark, small_dir), rows, 50)
