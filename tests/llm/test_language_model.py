import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from airside.llm import language_model
from airside.llm.jobs import language_model_scores
from airside.llm.language_model import score_documents
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import to_multiset, collect_rows, settings

HELD_OUT_IDS = [1, 5, 9, 9002, 9005]


def extract_bit_contexts(text, depth):
    """Yield (prefix, context, bit) for each bit of the text and its end marker.

    The prefix holds the earlier bits of the current byte. The context holds the preceding bytes, most recent first.
    """
    stream = [255] * depth + list(ascii_lower(text).encode()) + [255]
    for position in range(depth, len(stream)):
        bits = f"{stream[position]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], tuple(
                reversed(stream[position - depth : position])
            ), int(bits[bit_index])


def weighted_probability(observations, level, depth):
    """Compute the context-tree weighting (CTW) probability of (context, bit) pairs as an exact fraction."""
    estimate = Fraction(1)
    counts = [0, 0]
    children = defaultdict(list)
    for _, bit in observations:
        estimate *= Fraction(2 * counts[bit] + 1, 2 * sum(counts) + 2)
        counts[bit] += 1
    if level == depth:
        return estimate
    for context, bit in observations:
        children[context[level]].append((context, bit))
    return (
        estimate
        + math.prod(
            weighted_probability(child, level + 1, depth) for child in children.values()
        )
    ) / 2


def reference_score(training_texts, text, depth):
    """Return the log10 probability of the text under a CTW model of the training texts.

    Each bit's probability is the ratio of the training data's probability with and without that bit appended.
    """
    trees, score = defaultdict(list), 0.0
    for training_text in training_texts:
        for prefix, context, bit in extract_bit_contexts(training_text, depth):
            trees[prefix].append((context, bit))
    for prefix, context, bit in extract_bit_contexts(text, depth):
        before, after = (
            weighted_probability(trees[prefix] + extra, 0, depth)
            for extra in ([], [(context, bit)])
        )
        score += math.log10(after / before)
    return score


@pytest.mark.parametrize(("depth", "broadcast"), [(2, 2**20), (4, 12)])
def test_scores_match_context_tree_weighting_reference(spark, depth, broadcast):
    training_texts = ["Abra cadabra abra", "é abra", "", "cad bra " * 70]
    texts = dict(enumerate([*training_texts, "abra Zé\ncad", None]))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        scored_df = score_documents(
            documents(spark, texts.items()), col("doc_id") >= 4, depth, 0.1, broadcast
        )
        actual = {
            row[0]: row[1:]
            for row in collect_rows(
                scored_df.select("doc_id", "score", "bits_per_byte")
            )
        }
    for doc_id in (1, 4, 5):
        score = reference_score(training_texts, texts[doc_id], depth)
        num_bytes = len((texts[doc_id] or "").encode()) + 1
        assert actual[doc_id] == pytest.approx(
            (score, -score * math.log2(10) / num_bytes), rel=1e-9
        )


def test_unigram_baseline_handles_edge_cases_regardless_of_broadcast_and_flush_limits(
    spark, monkeypatch
):
    rows = [(n, generate_text(n, 30)) for n in range(40)] + make_edge_case_rows()
    tokenized = [
        (row[0], row[0] in HELD_OUT_IDS, [*split_words(ascii_lower(row[1])), ""])
        for row in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(
                math.log10(
                    (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
                )
                for token in tokens
            ),
        )
        for doc_id, held_out, tokens in tokenized
    ]
    docs_df = documents(spark, rows, clashing=True)
    held_out = col("doc_id").isin(HELD_OUT_IDS)
    scored_rows = collect_rows(score_documents(docs_df, held_out))
    assert to_multiset(row[:6] for row in scored_rows) == to_multiset(expected)
    monkeypatch.setattr(language_model, "KEYS_PER_TASK", 100)
    assert to_multiset(
        collect_rows(score_documents(docs_df, held_out, broadcast_features=0))
    ) == to_multiset(scored_rows)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    assert collect_rows(
        score_documents(documents(spark, [(1, "abc")]), lit(True)).select(
            "bits_per_byte"
        )
    ) == [(pytest.approx(8),)]
    assert score_documents(documents(spark, []), lit(False)).isEmpty()


def test_job_achieves_low_bits_per_byte_on_held_out_text(spark, medium_dir):
    scores = language_model_scores(spark, medium_dir).toPandas()
    assert scores.held_out.equals(
        scores.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0)
    )
    assert scores[scores.held_out].bits_per_byte.median() < 3
