import random
from collections import Counter, defaultdict

import pytest

from airside.llm.jobs import mix_sources, build_default_mix
from airside.llm.mixing import CorpusMix
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words
from tests.support import to_multiset, collect_rows, settings

SOURCES = ["a", "b", "c", "Z", None, "web", "web", "web"]
ROWS = [
    (n, generate_text(n, random.Random(n).randint(1, 300)), SOURCES[n % 8])
    for n in range(160)
] + make_edge_case_rows()


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: capped.get(
                source, remaining_budget * weights[source] / uncapped_weight
            )
            for source in sizes
        }
        newly_capped = {
            source: 2.0 * size
            for source, size in sizes.items()
            if targets[source] > 2 * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def count_words_by_source(rows):
    totals = defaultdict(int)
    for source, word_count in rows:
        totals[source] += word_count
    return totals


@pytest.fixture(scope="module")
def mix(spark):
    return build_default_mix(documents(spark, ROWS, clashing=True))


@pytest.fixture(scope="module")
def ledger(mix):
    return collect_rows(mix.ledger())


def test_ledger_reports_word_counts_and_meets_redistributed_targets_within_one_block(
    mix, ledger
):
    sizes = count_words_by_source(
        (source, len(split_words(text))) for _, text, source in ROWS
    )
    targets = reference_targets(sizes)
    expected = [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, source in ROWS
    ]
    assert to_multiset(row[:4] for row in ledger) == to_multiset(expected)
    assert all(
        0 <= sampled_words <= 2 * size for _, size, _, _, sampled_words, *_ in ledger
    )
    for source, sampled_words in count_words_by_source(
        (row[5], row[4]) for row in ledger
    ).items():
        assert abs(sampled_words - targets[source]) <= mix.block_words


def test_mixed_documents_match_ledger(mix, ledger):
    mixed_df = mix.documents()
    assert (
        mixed_df.columns == documents(mixed_df.sparkSession, [], clashing=True).columns
    )
    rows = collect_rows(mixed_df.select("doc_id", "text", "n_chars", "source"))
    sampled_words = count_words_by_source(
        ((doc_id, source), len(split_words(text))) for doc_id, text, _, source in rows
    )
    for key, word_count in count_words_by_source(
        ((row[0], row[5]), row[4]) for row in ledger
    ).items():
        assert abs(sampled_words[key] - word_count) <= (key[0] == 9001)
    originals = {text for _, text, _ in ROWS if text}
    truncated = [(text, source) for _, text, _, source in rows if text not in originals]
    assert max(Counter(source for _, source in set(truncated)).values()) == 1
    assert all(
        any(original.startswith(text) for original in originals)
        for text, _ in truncated
    )
    assert all(n_chars == len(text) for _, text, n_chars, _ in rows)


def test_mix_is_independent_of_row_order_and_plan_and_uses_no_python_udfs(
    spark, ledger, capsys
):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        recomputed_df = build_default_mix(documents(spark, ROWS[::-1])).ledger()
        assert to_multiset(collect_rows(recomputed_df)) == to_multiset(ledger)
    recomputed_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_quotas_match_sainte_lague_apportionment(spark):
    weights = {"a": 53.0, "b": 24.0, "c": 23.0, "unwanted": 0.0}
    docs_df = documents(
        spark,
        [(n, generate_text(n, 100), [*weights, "unlisted"][n % 5]) for n in range(100)],
    )
    weights_df = spark.createDataFrame(
        list(weights.items()), "source string, weight double"
    )
    mixes = [
        CorpusMix(
            docs_df,
            weights_df,
            share=0.5,
            max_block_words=4,
            blocks_per_shard=7,
            seed=seed,
        )
        for seed in (0, 1)
    ]

    block_counts, expected = Counter(), Counter()
    for block_index in range(5000 // 4):
        selected_source = max(
            "abc", key=lambda source: weights[source] / (2 * block_counts[source] + 1)
        )
        block_counts[selected_source] += 1
        expected[block_index // 7, selected_source] += 1
    assert [expected[0, source] for source in "abc"] == [3, 2, 2]
    assert {
        (shard, source): blocks
        for shard, source, blocks in collect_rows(mixes[0].quotas())
    } == expected

    first, second = (
        collect_rows(mix.pieces().select("shard", "source", "doc_id", "length"))
        for mix in mixes
    )
    assert count_words_by_source((row[:2], row[3]) for row in first) == {
        key: 4 * blocks for key, blocks in expected.items()
    }
    assert {row[2] for row in first} != {row[2] for row in second}


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "", None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = build_default_mix(documents(spark, rows))
    assert sorted(collect_rows(mix.ledger())) == [
        (doc_id, 0, 0, 0.0, 0, source, None) for doc_id, _, source in rows
    ]
    assert mix.documents().isEmpty()


def test_job_meets_targets_within_one_percent_across_multiple_shards(spark, medium_dir):
    ledger = mix_sources(spark, medium_dir).toPandas()
    by_source = ledger.groupby("source")
    targets = reference_targets(by_source["size"].sum().to_dict())
    assert by_source.taken.sum().to_dict() == pytest.approx(targets, rel=0.01)
    assert by_source.shard.nunique().min() > 1
