"""Append-only and mutable Parquet tables with a fixed schema."""

import json
import uuid
from collections import deque
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lit

from airside.model import to_ddl_schema
from airside.operators.joins import join_null_safe
from airside.operators.ranking import first_per_key
from airside.scratch import stage
from airside.sources.files import MarkerFolder, resolve_hadoop_path

FIRST_SNAPSHOT = "_snapshots/0.json"
RESTORED_MARKERS_DIR = "_restored"
BUCKETS_SETTING = "spark.airside.buckets"
# A running job deletes directories it wrote once they have been unreferenced for this many of its own writes.
WRITES_KEPT = 20

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentWriteError(RuntimeError):
    """Another job modified the table after this job read it. Nothing was committed; rerun the job."""


class Partitioning(NamedTuple):
    """A partition column and the SQL expression that derives it from the ``source`` column."""

    name: str
    source: str
    expression: str


def partition_by_value(column: str) -> Partitioning:
    """Partition by the distinct values of a date or integer column."""
    return Partitioning(column, column, column)


def partition_by_bucket(spark: SparkSession, column: str) -> Partitioning:
    """Hash-partition into ``spark.airside.buckets`` buckets (default: one per core), fixed at table creation."""
    num_buckets = int(
        spark.conf.get(BUCKETS_SETTING, None) or spark.sparkContext.defaultParallelism
    )
    return Partitioning("bucket", column, f"pmod(xxhash64({column}), {num_buckets})")


def conform_to_schema(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the given columns, filling missing ones with null."""
    exprs = dict.fromkeys(columns, "NULL") | {name: name for name in rows.columns}
    return rows.selectExpr(
        *(
            f"CAST({exprs[name]} AS {dtype}) AS {name}"
            for name, dtype in columns.items()
        )
    )


def _empty_dataframe(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    return conform_to_schema(spark.range(0).drop("id"), columns).limit(0)


class AppendTable:
    """An append-only table in a plain Parquet directory, optionally partitioned by the column named in ``day``.

    The first ``key`` column must be numeric and increase as rows arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        key: Sequence[str],
        day: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.columns = dict(columns)
        self.key = list(key)
        self._partition_by = [day] if day else []

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        if not MarkerFolder(self.spark, self.path).exists("."):
            return _empty_dataframe(self.spark, self.columns)
        return self.spark.read.schema(to_ddl_schema(self.columns)).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        """Append the rows without reading the table or checking for duplicates."""
        rows = conform_to_schema(rows, self.columns).hint(
            "rebalance", *self._partition_by
        )
        rows.write.parquet(self.path, mode="append", partitionBy=self._partition_by)

    def insert_new(self, rows: DataFrame) -> None:
        """Insert rows with new keys. Parquet statistics let the scan skip data outside the incoming key range."""
        self.append(self._lacking(rows))

    def restore(self, rows: DataFrame) -> None:
        """Backfill missing rows from outside the table's stream, first recording their high-water mark for ``feed``."""
        (max_key,) = rows.agg(F.max(self.key[0])).first()
        table_dir = MarkerFolder(self.spark, self.path)
        marker = f"{RESTORED_MARKERS_DIR}/{max_key}"
        if max_key is not None and not table_dir.exists(marker):
            table_dir.create(marker)
        self.insert_new(rows)

    def feed(self, rows: DataFrame) -> None:
        """Append rows new to the stream, checking for existing keys only up to the ``restore`` high-water mark."""
        markers = MarkerFolder(self.spark, f"{self.path}/{RESTORED_MARKERS_DIR}").glob(
            "*[0-9]"
        )
        if markers:
            in_backfill_range = col(self.key[0]) <= max(map(int, markers))
            rows = rows.filter(~in_backfill_range).unionByName(
                self._lacking(rows.filter(in_backfill_range))
            )
        self.append(rows)

    def _lacking(self, rows: DataFrame) -> DataFrame:
        if not MarkerFolder(self.spark, self.path).exists("."):
            return rows
        min_key, max_key = rows.agg(F.min(self.key[0]), F.max(self.key[0])).first()
        if min_key is None:
            return rows
        return rows.join(
            self.read().filter(col(self.key[0]).between(min_key, max_key)),
            self.key,
            "left_anti",
        )


class Table:
    """A mutable copy-on-write table, created at ``path`` if it does not exist.

    Each write rewrites the affected partitions to a new directory, then commits a versioned snapshot file that maps
    every partition to its current directory. Writes are therefore atomic, and reads are plain Parquet scans.
    A write raises ``ConcurrentWriteError`` if its snapshot version already exists.

    ``precedence`` is the sort order used to deduplicate rows with the same key, e.g. ``["publish_time DESC"]``.
    The first row is kept, and ties go to the most recent write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        key: Sequence[str] = (),
        precedence: Sequence[str] = (),
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self._root = MarkerFolder(spark, path)
        self.path = self._root.path
        self.columns = dict(columns)
        self.key = list(key)
        self.precedence = list(precedence)
        definition = {
            "columns": self.columns,
            "key": self.key,
            "precedence": self.precedence,
        }
        if not self._root.exists(FIRST_SNAPSHOT):
            self._root.create(
                FIRST_SNAPSHOT,
                json.dumps({"table": definition, "by": partitioning, "folders": {}}),
            )
        metadata = json.loads(self._root.read(FIRST_SNAPSHOT))
        if metadata["table"] != definition:
            raise ValueError(f"{self.path} holds a table with another definition")
        self._partitioning = metadata["by"] and Partitioning(*metadata["by"])
        self._number = 0
        self._folders = {}
        self._last_read = None
        self._own_writes = 0
        self._own_folders = set()
        self._retired = deque()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table using its stored definition."""
        return cls(
            spark,
            path,
            **json.loads(MarkerFolder(spark, path).read(FIRST_SNAPSHOT))["table"],
        )

    @property
    def is_new(self) -> bool:
        """Whether the table has no committed writes."""
        return self._catch_up() == 0

    @property
    def writes_by_others(self) -> int:
        """The number of writes not committed through this instance."""
        return self._catch_up() - self._own_writes

    @property
    def order(self) -> list[Column]:
        """The sort expressions for ``precedence``."""
        return [
            desc(term.split()[0]) if term.endswith(" DESC") else asc(term)
            for term in self.precedence
        ]

    def read(self) -> DataFrame:
        """Read the latest snapshot. Later writes do not affect the returned DataFrame."""
        self._last_read = self._catch_up()
        return self._scan(self._folders)

    def matching(self, rows: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return existing rows that match ``rows`` on the join keys ``on``, which default to the table key.

        Only partitions that can contain a match are scanned.
        """
        on = list(on or self.key)
        self._catch_up()
        return join_null_safe(
            self._scan(self._touched(rows.select(on))),
            rows.select(on).distinct(),
            on,
            "left_semi",
        )

    def append(self, rows: DataFrame) -> None:
        """Append the rows without checking for duplicates. Missing columns are filled with null."""
        rows = conform_to_schema(rows, self.columns)
        self._rewrite([rows], rows.union)

    def insert_new(self, rows: DataFrame) -> DataFrame:
        """Insert and return the rows whose key is not yet in the table. ``rows`` must be unique on the key."""
        base_version = self._catch_up()
        rows = conform_to_schema(rows, self.columns)
        if not self._folders:
            self._commit(base_version, rows, [])
            return self._scan(self._folders)
        new_df = stage(join_null_safe(rows, self.matching(rows), self.key, "left_anti"))
        affected_partitions = self._touched(new_df)
        self._commit(
            base_version,
            new_df.union(self._scan(affected_partitions)),
            affected_partitions,
        )
        return new_df

    def upsert(self, rows: DataFrame, remove: DataFrame | None = None) -> None:
        """Atomically delete existing rows that match ``remove`` on its columns and upsert ``rows`` by precedence."""
        rows = conform_to_schema(rows, self.columns)

        def merge(existing_df: DataFrame) -> DataFrame:
            if remove is not None:
                existing_df = join_null_safe(
                    existing_df, remove, remove.columns, "left_anti"
                )
            combined_df = rows.withColumn("_age", lit(0)).union(
                existing_df.withColumn("_age", lit(1))
            )
            return first_per_key(combined_df, self.key, [*self.order, "_age"]).drop(
                "_age"
            )

        self._rewrite([rows] if remove is None else [rows, remove], merge)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table. Raise ``ConcurrentWriteError`` if it has changed since this instance last read it."""
        base_version = self._catch_up() if self._last_read is None else self._last_read
        self._commit(
            base_version, conform_to_schema(rows, self.columns), list(self._folders)
        )

    def replace_partitions(
        self, rows: DataFrame, partition_values: Collection[object]
    ) -> None:
        """Overwrite the given partitions. Every row must belong to one of them."""
        partitions = [
            f"{self._partitioning.name}={value}" for value in partition_values
        ]
        self._commit(
            self._catch_up(), conform_to_schema(rows, self.columns), partitions
        )

    def _catch_up(self) -> int:
        """Load the latest snapshot and return its version, using exponential search to avoid a directory listing."""
        version, step = self._number, 1
        while step:
            found = self._root.exists(_snapshot_path(version + step))
            version, step = (
                (version + step, step * 2) if found else (version, step // 2)
            )
        if version > self._number:
            self._folders, self._number = (
                json.loads(self._root.read(_snapshot_path(version)))["folders"],
                version,
            )
        return version

    def _touched(self, rows: DataFrame) -> list[str]:
        """Return the existing partitions the rows map to. The collect is bounded by the number of days or buckets."""
        if (
            not self._folders
            or not self._partitioning
            or self._partitioning.source not in rows.columns
        ):
            return list(self._folders)
        name, _, expression = self._partitioning
        values = (
            rows.selectExpr(f"ifnull(string({expression}), '{_NULL_PARTITION}')")
            .distinct()
            .collect()
        )
        return [
            partition
            for (value,) in values
            if (partition := f"{name}={value}") in self._folders
        ]

    def _scan(self, partitions: Collection[str]) -> DataFrame:
        if not partitions:
            return _empty_dataframe(self.spark, self.columns)
        reader = self.spark.read.schema(
            to_ddl_schema({**self.columns, "write": "string"})
        ).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{self._folders[name]}" for name in partitions)
        ).select(*self.columns)

    def _rewrite(
        self,
        change_dfs: Sequence[DataFrame],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        base_version = self._catch_up()
        affected_partitions = {
            partition for df in change_dfs for partition in self._touched(df)
        }
        self._commit(
            base_version,
            transform(self._scan(affected_partitions)),
            affected_partitions,
        )

    def _commit(
        self, base_version: int, rows: DataFrame, replaced_partitions: Collection[str]
    ) -> None:
        write_dir = f"write={base_version + 1}-{uuid.uuid4().hex[:12]}"
        if self._partitioning:
            name, _, expression = self._partitioning
            partitioned_df = rows.withColumn(name, expr(expression)).hint(
                "rebalance", name
            )
            partitioned_df.write.parquet(f"{self.path}/{write_dir}", partitionBy=name)
            new_dirs = {
                path.split("/")[1]: path
                for path in self._root.glob(f"{write_dir}/{name}=*")
            }
        else:
            rows.write.parquet(f"{self.path}/{write_dir}")
            new_dirs = {"": write_dir}
        active_dirs = {
            name: path
            for name, path in self._folders.items()
            if name not in replaced_partitions
        } | new_dirs
        try:
            self._root.create(
                _snapshot_path(base_version + 1), json.dumps({"folders": active_dirs})
            )
        except FileExistsError:
            raise ConcurrentWriteError(self.path) from None
        self._folders, self._number, self._last_read = (
            active_dirs,
            base_version + 1,
            None,
        )
        self._own_writes += 1
        self._retire(set(new_dirs.values()))

    def _retire(self, new_dirs: set[str]) -> None:
        active_dirs = set(self._folders.values())
        self._retired.append(self._own_folders - active_dirs)
        self._own_folders = self._own_folders & active_dirs | new_dirs
        for expired_dir in (
            self._retired.popleft() if len(self._retired) > WRITES_KEPT else ()
        ):
            file_system, path = resolve_hadoop_path(
                self.spark, f"{self.path}/{expired_dir}"
            )
            file_system.delete(path, True)


def _snapshot_path(number: int) -> str:
    return f"_snapshots/{number}.json"
