"""Pipeline that turns raw documents into packed training sequences using the ``airside.llm`` operators.

Each stage takes the session, the previous stage's output and the corpus directory. Every stage but the last preserves
its input columns. See the operators' docstrings for how null, empty and duplicate rows are handled.

Usage: ``spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from airside.llm import jobs
from airside.llm.documents import read_documents
from airside.llm.packing import explode_segments
from airside.llm.personal_data import redact_personal_data
from airside.llm.simhash import drop_near_duplicates
from airside.scratch import stage
from airside.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in ``sf_dir`` and drop the documents it rejects."""
    return jobs.train_default_classifier(docs, sf_dir).keep_good(
        docs, jobs.QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash cluster."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.HAMMING_RADIUS)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders."""
    return redact_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word count."""
    return jobs.build_default_mix(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents into sequences and return each segment's token IDs and position."""
    return explode_segments(jobs.pack_default_sequences(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii_redaction", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact, mix and pack a corpus."
    )
    parser.add_argument(
        "corpus_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.corpus_dir).write.parquet(
        options.output_dir
    )
