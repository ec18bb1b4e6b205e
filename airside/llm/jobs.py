"""Jobs that run the operators with production settings on the tables in a corpus directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from airside.llm.ball_tree import find_top_inner_products
from airside.llm.chat import format_conversations, turns_to_event_log
from airside.llm.documents import in_fold, long_id, read_corpus_table, read_documents
from airside.llm.language_model import score_documents
from airside.llm.mixing import CorpusMix, cycle_weights
from airside.llm.multi_index import MultiIndex
from airside.llm.packing import pack_documents, explode_segments
from airside.llm.passages import remove_repeated_passages
from airside.llm.personal_data import find_personal_data
from airside.llm.quality import QualityClassifier
from airside.llm.simhash import find_near_duplicate_groups
from airside.llm.tokenizing import WordEncoder

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
REPORTED_PII_TYPES = ("email", "ip", "card", "phone")
SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
NEIGHBOURS = 5
QUERY_STRIDE = 50
QUALITY_THRESHOLD = 0.7
QUALITY_HOLDOUT = {"fold": 2, "folds": 4}
MODEL_HOLDOUT = {"fold": 0, "folds": 10}
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_TOKENS = 4096


def build_default_mix(docs: DataFrame) -> CorpusMix:
    """Build a mix targeting 1.5x the corpus size, with source weights cycling 5, 2, 1 and at most two epochs each."""
    return CorpusMix(docs, cycle_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS)


def train_default_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a document quality classifier on the ``labels`` table, holding out one of four folds."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return QualityClassifier.train(docs, labels.filter(~in_fold(**QUALITY_HOLDOUT)))


def pack_default_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` env variable."""
    encoder = WordEncoder(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return pack_documents(docs, encoder, EOS_TOKEN_ID, SEQUENCE_TOKENS)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the default mix samples from each document, with its source's size and target."""
    return build_default_mix(read_documents(spark, data_dir)).ledger()


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's email, IP address, card and phone counts, a digest of those spans, and all PII spans."""
    spans = col("spans")
    reported_spans = F.filter(spans, lambda span: span.kind.isin(*REPORTED_PII_TYPES))
    reported_spans_str, all_spans_str = (
        array_join(
            transform(
                span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )
        for span_array in (reported_spans, spans)
    )
    kinds = spans.getField("kind")
    counts = [
        (size(kinds) - size(array_remove(kinds, kind))).cast("long")
        for kind in REPORTED_PII_TYPES
    ]
    return find_personal_data(read_documents(spark, data_dir)).select(
        long_id(),
        *(count.alias(f"n_{kind}") for count, kind in zip(counts, REPORTED_PII_TYPES)),
        sha2(reported_spans_str, 256).alias("base_sha256"),
        all_spans_str.alias("spans"),
    )


def dedup_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate passages of 50 or more words, and remove all but the first occurrence."""
    deduplicated_df = remove_repeated_passages(
        read_documents(spark, data_dir).select(long_id(), "text")
    )
    return deduplicated_df.select(
        "doc_id", "repeated_words", "removed_words", "passages", "text"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the multi-index for the five approximate nearest neighbours by cosine similarity of every fiftieth id."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return MultiIndex(vectors).search(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )


def chat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the ``conversations`` table as training text, with loss spans over the assistant's responses."""
    return format_conversations(
        turns_to_event_log(read_corpus_table(spark, data_dir, "conversations"))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, HAMMING_RADIUS
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top five inner products over the quantised embeddings for every fiftieth id."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_top_inner_products(
        vectors, vectors.filter(col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label and whether it was held out of training."""
    docs = read_documents(spark, data_dir)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = train_default_classifier(docs, data_dir).score(docs)
    return scored_df.select(
        long_id(), in_fold(**QUALITY_HOLDOUT).alias("held_out"), "score", predicted
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document segment in the packed sequences."""
    return explode_segments(
        pack_default_sequences(read_documents(spark, data_dir), tokenizer_dir)
    ).drop("ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under language models trained on nine tenths of the corpus."""
    return score_documents(read_documents(spark, data_dir), in_fold(**MODEL_HOLDOUT))
