"""Scratch space on shared storage, and helpers for materializing intermediate results there.

No data that a job needs later is stored only on an executor, so executor loss causes at most a recomputation.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from airside.sources.files import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not runs_in_one_process(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="airside-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    return f"{get_shared_folder(spark)}/airside-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder, truncating its lineage.

    Unlike a checkpoint, the result is compressed, supports pruning and has a known size. An iterative job can
    therefore join a small frontier without shuffling the large side, and size estimates do not compound.
    """
    return _materialize(rows, _staging_folder(rows.sparkSession))


class IterationStager:
    """Stages each iteration of a loop, deleting the previous iteration's folder once the new one is written."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, _staging_folder(rows.sparkSession)
        staged = _materialize(rows, self._folder)
        if previous_folder:
            _delete_folder(rows.sparkSession, previous_folder)
        return staged


class BucketedStager:
    """Stages rows bucketed by the given columns, so later joins and aggregations on them avoid a shuffle.

    Rows can be appended without rewriting existing data.
    """

    def __init__(self, columns: Sequence[str], num_buckets: int) -> None:
        self._columns = list(columns)
        self._buckets = num_buckets
        self._folder: str | None = None
        self._added: DataFrame | None = None

    def add(self, rows: DataFrame) -> DataFrame:
        """Append a batch and return only that batch, read back from storage. All batches must have the same columns."""
        spark = rows.sparkSession
        self._folder = self._folder or _staging_folder(spark)
        writer = rows.repartition(self._buckets, *self._columns).write.bucketBy(
            self._buckets, self._columns
        )
        with _temporary_table_name(spark) as table_name:
            writer.sortBy(self._columns).saveAsTable(
                table_name, "parquet", path=f"{self._folder}/{uuid.uuid4().hex}"
            )
            self._added = spark.table(table_name)
        return self._added

    def read(self) -> DataFrame:
        """Return all rows added so far. ``add`` must have been called at least once."""
        spark = self._added.sparkSession
        columns = ", ".join(f"`{column}`" for column in self._columns)
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({self._added.schema.toDDL()}) USING parquet OPTIONS (recursiveFileLookup true) "
                f"CLUSTERED BY ({columns}) INTO {self._buckets} BUCKETS LOCATION :folder",
                {"folder": self._folder},
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark tracks bucketing only in its catalog. An external table's files and DataFrames remain valid after the drop.
    """
    table_name = f"airside_staged_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _staging_folder(spark: SparkSession) -> str:
    temp_folder = _temporary_folder.get()
    return (
        f"{temp_folder}/{uuid.uuid4().hex}"
        if temp_folder
        else new_scratch_path(spark, "staged")
    )


def _materialize(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _delete_folder(spark: SparkSession, scratch_folder: str) -> None:
    file_system, path = resolve_hadoop_path(spark, scratch_folder)
    file_system.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Use instead of ``stage`` if Parquet may reject it, e.g. for duplicate column names."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """Redirect staging to a temporary folder within the block, and delete the folder on exit."""
    folder = new_scratch_path(spark, "temporary")
    token = _temporary_folder.set(folder)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        _delete_folder(spark, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame on the executors for the duration of the block, preserving its lineage.

    The cache is populated eagerly so that concurrent writes do not each compute it.
    """
    rows.persist()
    try:
        rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
