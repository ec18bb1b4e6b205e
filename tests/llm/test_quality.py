import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from airside.llm import network, random_indexing
from airside.llm.jobs import quality_scores
from airside.llm.quality import QualityClassifier
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words
from tests.support import to_multiset, collect_rows

LABEL_SCHEMA = "doc_id long, quality int"
DIMENSIONS = random_indexing.DIMENSIONS


def test_context_vector_is_the_sum_of_the_neighbours_index_vectors(spark):
    vectors = random_indexing.learn_word_vectors(
        documents(spark, enumerate(["a b c d", "e", None, "d a"] * 9))
    )
    vectors_by_word = dict(zip("abcde", vectors.of(pa.array(list("abcde")))))
    for word, neighbours in {"a": "bcd", "b": "acd", "d": "bca"}.items():
        total = sum(
            vectors_by_word[neighbour][DIMENSIONS : 2 * DIMENSIONS]
            for neighbour in neighbours
        )
        assert vectors_by_word[word][:DIMENSIONS] == pytest.approx(
            total / np.linalg.norm(total), abs=1e-6
        )
    assert not vectors_by_word["e"][:DIMENSIONS].any()


def test_pooling_covers_entire_text_regardless_of_chunk_size(monkeypatch):
    contexts = (
        np.random.default_rng(0)
        .normal(size=(random_indexing.NUM_HASH_BUCKETS, DIMENSIONS))
        .astype(np.float32)
    )
    vectors = random_indexing.WordVectors(contexts)
    text = generate_text(0, 1000)
    pooled = vectors.pool(pa.array([text]))[0]
    assert pooled[: 3 * DIMENSIONS] == pytest.approx(
        vectors.of(pa.array(split_words(text))).mean(axis=0), abs=1e-4
    )
    monkeypatch.setattr(random_indexing, "STRETCH_WORDS", 37)
    assert vectors.pool(pa.array(["", text]))[1] == pytest.approx(pooled, abs=1e-3)


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 4))
    labels = (
        rng.random(6000) < network.sigmoid(4 * features[:, 0] * features[:, 1])
    ).astype(int)
    predicted = network.train_calibrated(features[:3000], labels[:3000]).probabilities(
        features[3000:]
    )
    assert ((predicted > 0.5) == labels[3000:]).mean() > 0.75
    for bin_start in (0, 0.25, 0.5, 0.75):
        in_bin = (bin_start <= predicted) & (predicted < bin_start + 0.25)
        assert labels[3000:][in_bin].mean() == pytest.approx(
            predicted[in_bin].mean(), abs=0.06
        )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=20_000)
    labels = (rng.random(20_000) < network.sigmoid(logits)).astype(int)
    assert network.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_job_is_accurate_on_held_out_rows_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs, labels = (
        pd.read_parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    scores = (
        quality_scores(spark, medium_dir)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    eval_set = labels[held_out].merge(scores)
    assert len(scores) == len(docs) and eval_set.held_out.all()
    assert (eval_set.predicted == eval_set.quality).groupby(
        eval_set.quality
    ).mean().min() > 0.9

    docs.assign(lang="xx", source="other").to_parquet(tmp_path / "documents.parquet")
    labels.assign(
        quality=labels.quality.where(~held_out, 1 - labels.quality)
    ).to_parquet(tmp_path / "labels.parquet")
    assert (
        quality_scores(spark, str(tmp_path))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
        .equals(scores)
    )


def test_classifier_handles_edge_case_rows_and_labels(spark):
    # Low-quality texts are synthesized by uppercasing good ones and adding exclamation marks.
    rows = [
        (
            n,
            (
                generate_text(n, 20 + 9 * n)
                if n % 3
                else generate_text(n, 20 + 9 * n).upper().replace(" ", "!! ")
            ),
        )
        for n in range(90)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(60)] * 2
    labels += [(None, 1), (61, None), (62, 0), (62, 1), (777, 0), (9000, 0)]
    docs_df = documents(spark, rows + make_edge_case_rows(), clashing=True)
    classifier = QualityClassifier.train(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_examples=50
    )

    scored_rows = collect_rows(
        classifier.score(docs_df).select("doc_id", "text", "score")
    )
    assert len(scored_rows) == len(rows + make_edge_case_rows())
    assert all(
        0 <= score <= 1 and (score == 0 or split_words(text))
        for _, text, score in scored_rows
    )
    filtered_df = classifier.keep_good(docs_df, 0.7)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(
        collect_rows(filtered_df.where("doc_id BETWEEN 0 AND 89").select("doc_id"))
    ) == to_multiset((n,) for n in range(90) if n % 3)


@pytest.mark.parametrize(("labels", "score"), [([], 1.0), ([(1, 0)], 0.0)])
def test_empty_or_single_class_labels_produce_constant_score(spark, labels, score):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    classifier = QualityClassifier.train(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert sorted(
        collect_rows(classifier.score(docs_df).select("doc_id", "score"))
    ) == [(1, score), (2, 0.0)]
