"""Versioned outputs that are fully rewritten on each run, such as reports and prepared files.

Each run writes plain files to a new numbered directory under the output path and logs that directory. Previous runs
are left untouched, so a failed run loses no data and no job deletes existing data at its output path.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airside.reporting import log_metrics
from airside.sources.files import MarkerFolder

_RUN_PREFIX = "run-"
_SUCCESS_MARKER = "_SUCCESS"


def write_output(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> str:
    """Call ``write_fn`` with the next run directory, mark the run as successful, and return the directory path."""
    root = MarkerFolder(spark, path)
    run_name = f"{_RUN_PREFIX}{max(map(_number, root.glob(f'{_RUN_PREFIX}[0-9]*')), default=0) + 1}"
    write_fn(f"{root.path}/{run_name}")
    if not root.exists(f"{run_name}/{_SUCCESS_MARKER}"):
        root.create(f"{run_name}/{_SUCCESS_MARKER}")
    log_metrics("output written", folder=f"{root.path}/{run_name}")
    return f"{root.path}/{run_name}"


def resolve_latest_run(spark: SparkSession, path: str) -> str:
    """Return the latest successful run directory, or ``path`` if there is none (e.g. a plain file or directory)."""
    root = MarkerFolder(spark, path)
    completed_runs = [
        _number(marker)
        for marker in root.glob(f"{_RUN_PREFIX}[0-9]*/{_SUCCESS_MARKER}")
    ]
    return f"{root.path}/{_RUN_PREFIX}{max(completed_runs)}" if completed_runs else path


def save_report(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the next run directory and return a DataFrame that reads the written files."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        write_output(spark, path, df.write.parquet)
    )


def _number(name: str) -> int:
    return int(name.split("/")[0].removeprefix(_RUN_PREFIX))
