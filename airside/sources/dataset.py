"""Read tables from a dataset: a directory with one ``<name>.parquet`` file or directory per table.

A store directory can be used in place of a dataset, so every report also runs on data loaded by the
import and streaming jobs.
"""

from pyspark.sql import DataFrame, SparkSession

from airside.model import ENTITIES, PEOPLE, STAFF, to_ddl_schema
from airside.sources.files import MarkerFolder, escape_glob
from airside.sources.tables import FIRST_SNAPSHOT, Table

# Limit a micro-batch to about one full-sized task per core so that it fits in the cluster's cache.
BATCH_BYTES_PER_CORE = 128 * 2**20

TABLE_SCHEMAS = {name: entity.columns for name, entity in ENTITIES.items()} | {
    "people": dict.fromkeys(PEOPLE.columns, "string"),
    "staff": dict.fromkeys(STAFF.columns, "string"),
    "messages": {
        "message_id": "bigint",
        "publish_time": "timestamp_ntz",
        "payload": "string",
    },
    "airport_codes": dict.fromkeys(
        ["ident", "airport_type", "airport_name", "iso_country", "iata_code"], "string"
    ),
    "airport_sites": {
        "site_id": "bigint",
        "iata_code": "string",
        "elevation_ft": "int",
    },
    "runways": {
        "runway_id": "bigint",
        "airport_ref": "bigint",
        "length_ft": "int",
        "surface": "string",
    },
    "country_codes": dict.fromkeys(["iso2", "iso3", "country"], "string"),
}


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """List the known tables present in ``data_dir``."""
    present = {
        entry.removesuffix(".parquet")
        for entry in MarkerFolder(spark, data_dir).glob("*")
    }
    return [name for name in TABLE_SCHEMAS if name in present]


def is_store_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether ``data_dir`` is a store containing the named table."""
    return MarkerFolder(spark, data_dir).exists(f"{name}/{FIRST_SNAPSHOT}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    if name not in TABLE_SCHEMAS:
        raise ValueError(
            f"No table is called {name!r}; choose from {', '.join(TABLE_SCHEMAS)}"
        )
    if is_store_table(spark, data_dir, name):
        return (
            Table.open(spark, f"{data_dir}/{name}").read().select(*TABLE_SCHEMAS[name])
        )
    return spark.read.schema(to_ddl_schema(TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's files as a stream, limiting each micro-batch by size or file count."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": batch_bytes}
    )
    # By default, Spark would skip a newly arrived file whose timestamp is more than a week old.
    options = {**rate_limit, "maxFileAge": "36500d"}
    # The file source requires a directory or a glob pattern; a glob also matches single-file tables.
    pattern = f"{escape_glob(data_dir)}/{name}[.]parquet"
    return (
        spark.readStream.schema(to_ddl_schema(TABLE_SCHEMAS[name]))
        .options(**options)
        .parquet(pattern)
    )
