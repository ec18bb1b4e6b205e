"""Import CSV files into the store, validating column, primary key and foreign key constraints.

Rejected rows are written to the store's quarantine with a reason. Re-importing a file is idempotent.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc_nulls_last,
    lit,
    when,
    zeroifnull,
)

from airside.concurrency import run_concurrently
from airside.functions.columns import nulls_last
from airside.model import AIRPORTS, ENTITIES, FLIGHTS, PEOPLE, Entity
from airside.operators.constraints import BAD_VALUE, UNKNOWN_PARENT
from airside.operators.joins import union_all
from airside.operators.loading import LOADED, REPEATED_KEY, load_rows
from airside.reporting import log_metrics
from airside.scratch import stage
from airside.sources.csv_files import CORRUPT_RECORD_COLUMN, read_csv
from airside.sources.files import MarkerFolder
from airside.sources.store import Store
from airside.views import TIME_COLUMNS


def import_file(
    store: Store,
    entity: Entity,
    path: str,
    columns: Sequence[str] | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Import one CSV file, ignoring its header names, and return the load outcomes of its rows.

    Fields map by position to ``columns`` (the entity's columns by default); lines with the wrong field count are
    rejected. Deduplication by key keeps the airport with the most runways and the person who sorts first by name.
    """
    dedup_order = {
        PEOPLE.name: nulls_last("last_name", "first_name", "dob"),
        AIRPORTS.name: [
            desc_nulls_last("runway_count"),
            *nulls_last("airport_name", "country"),
        ],
    }
    raw_df = _read_fields(store.spark, path, columns or entity.columns, line_breaks)
    return load_rows(store, entity, raw_df, dedup_order.get(entity.name, ()))


def import_table(
    spark: SparkSession,
    table: str,
    csv: str,
    store_dir: str,
    columns: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Import one CSV file into the named store table, and return the table.

    ``columns`` is a comma-separated list of the file's fields, needed if their order differs from the table's.
    Disable ``line_breaks`` for a large file with no multiline fields, so that it can be read in parallel.
    """
    store = Store(spark, store_dir)
    entity = ENTITIES[table]
    import_file(
        store, entity, csv, columns.split(",") if columns else None, line_breaks
    )
    return store.table(entity).read().select(*entity.columns)


def import_folder(spark: SparkSession, csv_dir: str, store_dir: str) -> DataFrame:
    """Create the eight tables and import each ``<table>.csv`` in a folder, parent tables first.

    Returns one row per file, with the number of rows read, loaded, and rejected for each reason.
    """
    store = Store(spark, store_dir)
    folder = MarkerFolder(spark, csv_dir)
    entities = [
        entity for entity in ENTITIES.values() if folder.exists(f"{entity.name}.csv")
    ]
    if not entities:
        raise FileNotFoundError(
            f"{csv_dir} has no CSV file named after one of {', '.join(ENTITIES)}"
        )
    store.create_tables()

    def import_and_count(entity: Entity) -> DataFrame:
        return _count_outcomes(
            entity, import_file(store, entity, f"{folder.path}/{entity.name}.csv")
        )

    counts = []
    for depth in sorted({_dependency_depth(entity) for entity in entities}):
        entities_at_depth = [
            entity for entity in entities if _dependency_depth(entity) == depth
        ]
        counts += run_concurrently(
            spark, *(partial(import_and_count, entity) for entity in entities_at_depth)
        )
    return union_all(counts)


def import_flights(
    spark: SparkSession,
    csv: str,
    store_dir: str,
    parents: Mapping[str, DataFrame] | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Import a batch flight file, and return the ``outcome`` and row count (``copies``) for each flight id.

    Referenced aircraft and airports must exist in the store or in ``parents``. Timestamps are not validated:
    unparseable values are stored as null, and their count is logged.
    """
    raw_df = stage(_read_fields(spark, csv, FLIGHTS.columns, line_breaks))
    parsed_times = {name: col(name).try_cast("timestamp_ntz") for name in TIME_COLUMNS}
    unparseable_counts = raw_df.agg(
        *(
            (count(name) - count(parsed)).alias(name)
            for name, parsed in parsed_times.items()
        )
    )
    log_metrics("unreadable flight times", **unparseable_counts.first().asDict())
    outcomes = load_rows(
        Store(spark, store_dir),
        FLIGHTS,
        raw_df.withColumns(parsed_times),
        parents=parents,
    )
    outcome = when(bool_or(col("outcome") == LOADED), LOADED).otherwise(
        F.min("outcome")
    )
    return outcomes.groupBy("flight_id").agg(
        outcome.alias("outcome"), F.sum("copies").alias("copies")
    )


def _read_fields(
    spark: SparkSession, path: str, column_names: Iterable[str], line_breaks: bool
) -> DataFrame:
    return read_csv(
        spark,
        path,
        dict.fromkeys([*column_names, CORRUPT_RECORD_COLUMN], "string"),
        line_breaks=line_breaks,
    )


def _dependency_depth(entity: Entity) -> int:
    """Return the length of the entity's longest foreign key dependency chain."""
    return max(
        (_dependency_depth(key.parent) + 1 for key in entity.foreign_keys), default=0
    )


def _count_outcomes(entity: Entity, outcomes: DataFrame) -> DataFrame:
    def count_rows(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("copies"))))

    outcome = col("outcome")
    return outcomes.agg(
        lit(entity.name).alias("table_name"),
        count_rows(lit(True)).alias("rows_read"),
        count_rows(outcome == LOADED).alias("loaded"),
        count_rows(outcome == BAD_VALUE).alias("bad_value"),
        count_rows(outcome.startswith(UNKNOWN_PARENT)).alias("no_parent"),
        count_rows(outcome == REPEATED_KEY).alias("repeated_key"),
    )
