"""Command-line interface. Options are derived from the signature of each batch function or streaming class."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from airside.catalog import discover_jobs, discover_streams
from airside.session import build_session
from airside.sources.dataset import stream_table
from airside.sources.topics import KafkaTopic

OPTION_TYPES = {str: str, str | None: str, int: int, float: float, bool: bool}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a SparkSession if none is provided."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("airside").setLevel(logging.INFO)
    options.command(spark or build_session(), options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airside", description="Spark jobs for flight, ticket and fleet data."
    )
    subparsers = parser.add_subparsers(required=True)

    run_parsers = subparsers.add_parser(
        "run", help="run a job to its end"
    ).add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        job_parser = _configure_job_parser(
            run_parsers.add_parser(name, help=_get_help_summary(job)),
            job,
            _run_batch_job,
        )
        job_parser.add_argument(
            "--save",
            help="a new folder for the result as Parquet; without it, rows are shown",
        )

    stream_parsers = subparsers.add_parser(
        "stream", help="start a stream"
    ).add_subparsers(required=True, metavar="STREAM")
    for name, job in sorted(discover_streams().items()):
        job_parser = _configure_job_parser(
            stream_parsers.add_parser(name, help=_get_help_summary(job)),
            job,
            _run_stream_job,
        )
        source_group = job_parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--source-dir",
            help=f"a folder whose {job.source_table}.parquet folder gains files",
        )
        source_group.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
        job_parser.add_argument(
            "--every",
            help="a batch interval like '30 seconds'; without it, drain and stop",
        )
    return parser


def _get_help_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("%", "%%")


def _get_cli_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter for parameter in parameters if parameter.annotation in OPTION_TYPES
    ]


def _configure_job_parser(
    parser: argparse.ArgumentParser, job: Callable, handler: Callable
) -> argparse.ArgumentParser:
    parser.description = inspect.getdoc(job)
    parser.set_defaults(job=job, command=handler)
    for parameter in _get_cli_parameters(job):
        required = parameter.default is inspect.Parameter.empty
        option_type = OPTION_TYPES[parameter.annotation]
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            **(
                {"action": argparse.BooleanOptionalAction}
                if option_type is bool
                else {"type": option_type}
            ),
            required=required,
            default=None if required else parameter.default,
            help=(
                None
                if required or parameter.default is None
                else "default: %(default).60s"
            ),
        )
    return parser


def _get_job_kwargs(options: argparse.Namespace) -> dict[str, object]:
    return {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_cli_parameters(options.job)
    }


def _run_batch_job(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = options.job(spark, **_get_job_kwargs(options))
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=False)


def _run_stream_job(spark: SparkSession, options: argparse.Namespace) -> None:
    if not options.folder:
        raise SystemExit("Name a --folder, from which the stream can be resumed")
    job = options.job(spark, **_get_job_kwargs(options))
    if options.kafka:
        source_df = KafkaTopic(spark, *options.kafka).subscribe()
    else:
        source_df = stream_table(spark, options.source_dir, job.source_table)
    job.watch(job.start(source_df, options.every))
