"""Document quality classification with a calibrated two-layer network over pooled random-indexing word vectors."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col

from airside.llm.documents import long_id, sanitize_text
from airside.llm.network import NeuralNetwork, train_calibrated
from airside.llm.random_indexing import NUM_FEATURES, learn_word_vectors
from airside.llm.samples import bounded_sample
from airside.llm.shipping import broadcast_with_code
from airside.operators.joins import lookup
from airside.operators.ranking import first_per_key
from airside.reporting import log_metrics
from airside.scratch import stage


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a document is labelled high quality, using only its text.

    Null texts and texts without words score 0. If the training data did not contain both classes, ``network`` is None
    and all other texts score ``only_label``, which defaults to 1 when there were no examples.
    """

    vectors: Broadcast
    network: NeuralNetwork | None
    only_label: float = 1.0

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        seed: int = 0,
    ) -> Self:
        """Train word vectors on all ``docs`` and the network on a sample of up to ``max_examples`` labelled documents.

        ``labels`` holds a ``doc_id`` and a ``quality`` of 0 or 1; invalid or unmatched labels are ignored.
        Duplicate ids count as one example, and ids with conflicting labels are dropped.
        """
        vectors = broadcast_with_code(docs.sparkSession, learn_word_vectors(docs))

        @arrow_udf("array<double>")
        def extract_features(texts: pa.Array) -> pa.Array:
            return pa.array(list(vectors.value.pool(texts)), pa.list_(pa.float64()))

        texts = docs.select(long_id(), sanitize_text().alias("text"))
        valid_labels = stage(_agreed(labels, texts))
        labelled = texts.join(
            broadcast(
                bounded_sample(valid_labels, valid_labels.count(), max_examples, seed)
            ),
            "doc_id",
        )
        labelled_features = labelled.select(
            "doc_id", "quality", extract_features("text").alias("features")
        )
        examples = (
            first_per_key(labelled_features, ["doc_id"], ["features"])
            .toArrow()
            .sort_by("doc_id")
        )

        targets = examples["quality"].to_numpy()
        if len(np.unique(targets)) < 2:
            return cls(vectors, None, float(targets.min(initial=1)))
        features = (
            examples["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, NUM_FEATURES)
        )
        network = train_calibrated(features, targets, seed)
        log_metrics(
            "quality classifier",
            examples=len(targets),
            good=int(targets.sum()),
            temperature=network.temperature,
        )
        return cls(vectors, network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite a ``score`` column with each row's quality score. No shuffle is required."""
        return docs.withColumn("score", self._score())

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to the rows that score at least ``threshold``, leaving their columns unchanged."""
        return docs.filter(self._score() >= threshold)

    def _score(self) -> Column:
        vectors = self.vectors
        network = self.network
        only_label = self.only_label

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            features = vectors.value.pool(texts)
            return pa.array(
                features.any(axis=1)
                * (network.probabilities(features) if network else only_label)
            )

        return score_texts(sanitize_text())


def _agreed(labels: DataFrame, docs: DataFrame) -> DataFrame:
    quality = col("quality").cast("int")
    labels_by_id = labels.filter(quality.isin(0, 1)).groupBy(long_id())
    consistent_labels = labels_by_id.agg(
        F.min(quality).alias("quality"), F.max(quality).alias("best")
    ).filter("quality = best")
    return lookup(
        consistent_labels.drop("best"),
        docs.select("doc_id").distinct(),
        "doc_id",
        "left_semi",
    )
