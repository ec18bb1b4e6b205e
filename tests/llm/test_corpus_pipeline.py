from collections import Counter

import pytest

import corpus_pipeline
from airside.scratch import stage
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words
from tests.support import collect_rows

HIGH_QUALITY_DOCS = [(n, generate_text(n, 40 + 7 * n), "abc"[n % 3]) for n in range(90)]
# The low-quality documents and the email address are synthetic.
LOW_QUALITY_DOCS = [
    (100 + n, generate_text(-n, 40 + 20 * n).upper().replace(" ", "!! "), "a")
    for n in range(30)
]
DUPLICATE_DOCS = [
    (200, HIGH_QUALITY_DOCS[80][1], "a"),
    (201, HIGH_QUALITY_DOCS[80][1].replace(". ", ".  "), None),
]
PII_DOC = (202, f"{generate_text('private', 400)} ann@example.com", "a")


def apply_stages(spark, docs_df, data_dir):
    labels = [(row[0], 1) for row in HIGH_QUALITY_DOCS[::2]] + [
        (row[0], 0) for row in LOW_QUALITY_DOCS[::2]
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    results = [docs_df]
    for _, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], str(data_dir))))
    return results


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    docs_df = documents(
        spark,
        [
            *HIGH_QUALITY_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            PII_DOC,
            *make_edge_case_rows(),
        ],
        clashing=True,
    )
    _, *stage_dfs, segments_df = apply_stages(spark, docs_df, tmp_path)
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, deduplicated, redacted, mixed = (
        collect_rows(df.select("doc_id", "text")) for df in stage_dfs
    )

    assert {row[0] for row in [*HIGH_QUALITY_DOCS, *DUPLICATE_DOCS, PII_DOC]} <= set(
        dict(filtered)
    )
    assert not {row[0] for row in LOW_QUALITY_DOCS} & set(dict(filtered))
    assert set(dict(filtered)) - set(dict(deduplicated)) == {200, 201}
    assert len(set(deduplicated)) == len(deduplicated)
    assert set(redacted) - set(deduplicated) == {
        (202, PII_DOC[1].replace("ann@example.com", "<EMAIL>"))
    }

    words_before, words_after = (
        sum(len(split_words(text)) for _, text in rows) for rows in (redacted, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01)
    assert Counter(
        collect_rows(segments_df.filter("start = 0").select("doc_id"))
    ) == Counter(row[:1] for row in mixed)


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert apply_stages(spark, documents(spark, []), tmp_path)[-1].isEmpty()


def test_run_packs_the_corpus(spark, small_dir):
    sequence_lengths = collect_rows(
        corpus_pipeline.run(spark, small_dir).groupBy("sequence_id").sum("length")
    )
    assert sequence_lengths and all(
        0 < length <= 4096 for _, length in sequence_lengths
    )
