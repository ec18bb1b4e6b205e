"""Command-line interface for the corpus jobs: ``python -m airside.llm JOB CORPUS_DIR OUTPUT_DIR``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from airside.llm import jobs
from airside.session import build_session

JOBS = (
    jobs.quality_scores,
    jobs.language_model_scores,
    jobs.simhash_groups,
    jobs.dedup_passages,
    jobs.personal_data_report,
    jobs.mix_sources,
    jobs.pack_sequences,
    jobs.chat_records,
    jobs.nearest_neighbours,
    jobs.exact_top_matches,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job on a corpus and write the result as Parquet, creating a Spark session if none is given."""
    parser = argparse.ArgumentParser(
        prog="airside.llm", description="Spark jobs that prepare training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "corpus_dir", help="a folder with the corpus's Parquet tables"
        )
        subparser.add_argument(
            "output_dir", help="a new folder for the result as Parquet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("airside").setLevel(logging.INFO)
    args.job(spark or build_session(args.job.__name__), args.corpus_dir).write.parquet(
        args.output_dir
    )
