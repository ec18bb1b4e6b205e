"""Score texts with a byte-level context-tree weighting model and a word unigram baseline.

Both models score a text by summing its features' log probabilities, so they share one table: byte n-grams have
non-negative keys, and words have negative keys derived from a 63-bit hash. Feature counts are pre-aggregated within
each task and then summed across the corpus, without pruning. For scoring, the most frequent features are broadcast
and only the rare ones are joined, so the join has no hot keys.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from airside.llm.context_tree import (
    BRANCH_DEPTH,
    MAX_DEPTH,
    compute_ngram_log_probabilities,
    extract_ngrams,
)
from airside.llm.documents import limit_arrow_batch_size, long_id, sanitize_text
from airside.llm.texts import WordBatch, iter_chunks, run_starts
from airside.operators.joins import lookup
from airside.reporting import log_metrics
from airside.scratch import stage

END_TOKEN = -1
KEYS_PER_TASK = 2**21

_PARTIAL_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_bytes long, n_known long, base_score double, score double, "
    "rare array<long>"
)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    depth: int = 4,
    smoothing: float = 0.1,
    broadcast_features: int = 2**20,
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score the full text of every row, after ASCII lowercasing.

    Returns each row's ``doc_id``, ``held_out`` and:

    * ``n_tokens``, its word count plus one end token; ``n_known``, the number of those seen in training; and
      ``train_tokens``, the total number of training tokens;
    * ``base_score``, its log10 probability under the unigram model with additive ``smoothing``;
    * ``score``, the log10 probability of its bytes and end marker given contexts of up to ``depth`` bytes; and
      ``bits_per_byte``, the corresponding code length.

    ``broadcast_features`` caps the number of broadcast features and does not affect results. Null text is treated as
    empty, so only its end marker is scored. Duplicate rows and rows with a null id are included in both training and
    scoring, and a null ``held_out`` is treated as false. With no training data, every bit has probability 0.5. Other
    columns are ignored.
    """
    if not BRANCH_DEPTH <= depth <= MAX_DEPTH or smoothing <= 0:
        raise ValueError(
            f"The depth must be from {BRANCH_DEPTH} to {MAX_DEPTH}, and the smoothing positive"
        )
    limit_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(
        long_id(),
        held_out.eqNullSafe(True).alias("held_out"),
        sanitize_text().alias("text"),
    )
    partial_counts_df = texts_df.mapInArrow(
        partial(_count_features, depth), "key long, trained long, seen long"
    )
    counts_df = stage(
        partial_counts_df.groupBy("key").agg(
            F.sum("trained").alias("trained"), F.sum("seen").alias("seen")
        )
    )

    is_word = col("key") < 0
    is_known = col("trained") > 0
    train_tokens, vocab_size = (
        counts_df.where(is_word)
        .agg(zeroifnull(F.sum("trained")), count_if(is_known))
        .first()
    )
    word_probability = (col("trained") + smoothing) / (
        train_tokens + smoothing * (vocab_size + 1)
    )
    words_df = counts_df.where(is_word).withColumn("log10p", log10(word_probability))
    model_df = stage(
        words_df.unionByName(
            compute_ngram_log_probabilities(counts_df.where(~is_word), depth)
        )
    )

    frequent = (
        _select_frequent_features(model_df, broadcast_features)
        .select("key", "log10p", is_known.alias("known"))
        .toArrow()
    )
    log_metrics(
        "language model",
        train_tokens=train_tokens,
        distinct_tokens=vocab_size,
        broadcast=len(frequent),
    )
    frequent_broadcast = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent.columns]
    )
    partial_scores_df = texts_df.mapInArrow(
        partial(_score_frequent_features, frequent_broadcast, depth),
        _PARTIAL_SCORE_SCHEMA,
    )
    staged_scores_df = stage(
        partial_scores_df.withColumn("row", monotonically_increasing_id())
    )
    rare_scores_df = (
        lookup(
            staged_scores_df.select("row", explode("rare").alias("key")),
            model_df,
            "key",
        )
        .groupBy("row")
        .agg(
            count_if(is_word & is_known).alias("rare_known"),
            _deterministic_sum(when(is_word, col("log10p"))).alias("rare_words"),
            _deterministic_sum(when(~is_word, col("log10p"))).alias("rare_grams"),
        )
    )
    score = col("score") + zeroifnull("rare_grams")
    return staged_scores_df.join(rare_scores_df, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("base_score") + zeroifnull("rare_words")).alias("base_score"),
        score.alias("score"),
        (-score * log2(lit(10)) / col("n_bytes")).alias("bits_per_byte"),
    )


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(values.cast("decimal(18, 14)")).cast("double")


def _select_frequent_features(model_df: DataFrame, limit: int) -> DataFrame:
    """Select the highest frequency buckets that fit within ``limit`` features. There are at most 256 buckets."""
    bucket = floor(4 * log2("seen"))
    cumulative_size = 0
    for bucket_id, bucket_size in sorted(
        model_df.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_size += bucket_size
        if cumulative_size > limit:
            return model_df.where(bucket > bucket_id)
    return model_df


def _extract_features(
    texts: pa.Array, depth: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the token keys and the n-gram keys, each paired with the offsets that delimit the texts."""
    lowercased = pc.ascii_lower(texts)
    words = WordBatch(lowercased)
    tokens = np.insert(
        (words.hashes() | np.uint64(2**63)).view(np.int64), words.bounds[1:], END_TOKEN
    )
    return [
        (tokens, words.bounds + np.arange(len(words.bounds))),
        extract_ngrams(lowercased, depth),
    ]


def _count_features(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partial_counts = []
    for batch in batches:
        for is_train in (True, False):
            texts = batch["text"].filter(pc.not_equal(batch["held_out"], is_train))
            for chunk in iter_chunks(texts):
                for keys, _ in _extract_features(texts[chunk], depth):
                    unique_keys, counts = np.unique(keys, return_counts=True)
                    partial_counts.append((unique_keys, counts * is_train, counts))
                if sum(len(keys) for keys, *_ in partial_counts) > KEYS_PER_TASK:
                    partial_counts = [_merge_counts(partial_counts)]
                    if len(partial_counts[0][0]) > KEYS_PER_TASK * 3 // 4:
                        yield from _to_record_batches(partial_counts.pop())
    if partial_counts:
        yield from _to_record_batches(_merge_counts(partial_counts))


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, ...]],
) -> tuple[np.ndarray, ...]:
    keys, *counts = zip(*partial_counts)
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return keys[order[starts]], *(
        np.add.reduceat(np.concatenate(column)[order], starts) for column in counts
    )


def _to_record_batches(feature_counts: tuple[np.ndarray, ...]) -> list[pa.RecordBatch]:
    return pa.table(list(feature_counts), names=["key", "trained", "seen"]).to_batches(
        2**16
    )


def _score_frequent_features(
    frequent: Broadcast, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each text's partial scores from the broadcast features, and list its remaining keys in ``rare``."""
    keys, log10p, is_known = frequent.value
    # get_indexer returns -1 for missing keys, which selects the defaults appended here.
    index = pd.Index(keys)
    log10p = np.append(log10p, 0.0)
    is_known = np.append(is_known, False)
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            (tokens, token_offsets), (ngrams, ngram_offsets) = _extract_features(
                batch["text"][chunk], depth
            )
            token_indices = index.get_indexer(tokens)
            ngram_indices = index.get_indexer(ngrams)
            rare_tokens = _find_missing_keys(tokens, token_indices, token_offsets)
            rare_keys = map(
                np.append,
                rare_tokens,
                _find_missing_keys(ngrams, ngram_indices, ngram_offsets),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "held_out": batch["held_out"][chunk],
                    "n_tokens": np.diff(token_offsets),
                    "n_bytes": np.diff(ngram_offsets),
                    "n_known": np.add.reduceat(
                        is_known[token_indices], token_offsets[:-1], dtype=np.int64
                    ),
                    "base_score": np.add.reduceat(
                        log10p[token_indices], token_offsets[:-1]
                    ),
                    "score": np.add.reduceat(log10p[ngram_indices], ngram_offsets[:-1]),
                    "rare": pa.array(list(rare_keys), pa.list_(pa.int64())),
                }
            )


def _find_missing_keys(
    keys: np.ndarray, places: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    missing = np.flatnonzero(places < 0)
    return np.split(keys[missing], np.searchsorted(missing, offsets[1:-1]))
