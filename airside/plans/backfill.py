"""Backfill a date range of the date-partitioned warehouse tables from the topic.

Dates outside the range are neither read from the topic nor written. Backfills are idempotent.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from airside.functions.clock import date_literal, timestamp_literal
from airside.model import FLIGHTS
from airside.operators.joins import flag_matches
from airside.operators.messages import (
    parse_flights,
    well_formed_flights,
    with_ingest_date,
)
from airside.reporting import log_metrics
from airside.scratch import stage
from airside.sources.dataset import read_table
from airside.sources.tables import AppendTable, Table, partition_by_value

STATUS_LOG_COLUMNS = {
    "message_id": "bigint",
    "flight_id": "string",
    "flight_status": "string",
    "ingest_date": "date",
}
WAREHOUSE_COLUMNS = {"message_id": "bigint", **FLIGHTS.columns, "ingest_date": "date"}


def get_or_create_status_log(spark: SparkSession, table_dir: str) -> Table:
    """Open or create the table of every flight message's id and status, including malformed messages."""
    return Table(
        spark,
        table_dir,
        STATUS_LOG_COLUMNS,
        partitioning=partition_by_value("ingest_date"),
    )


def backfill_status_log(
    spark: SparkSession, data_dir: str, table_dir: str, first_day: str, last_day: str
) -> DataFrame:
    """Rebuild status log partitions with one row per flight message, and return daily row counts before and after.

    The partitions are replaced atomically.
    """
    table = get_or_create_status_log(spark, table_dir)
    start_date = date.fromisoformat(first_day)
    end_date = date.fromisoformat(last_day)
    before = table.read()
    partition_dates = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    table.replace_partitions(
        with_ingest_date(_read_flight_messages(spark, data_dir, start_date, end_date)),
        partition_dates,
    )
    return _compare_daily_counts(before, table.read(), start_date, end_date)


def backfill_flights(
    spark: SparkSession, data_dir: str, table_dir: str, first_day: str, last_day: str
) -> DataFrame:
    """Backfill missing rows in a stream's warehouse flight table, and return the table with a ``restored`` flag.

    Drain the stream first; it can resume afterwards without duplicating restored messages. The table is append-only,
    so rows in the date range that are no longer on the topic are retained and reported as ``not_on_topic``.
    """
    table = AppendTable(
        spark, table_dir, WAREHOUSE_COLUMNS, ["message_id"], "ingest_date"
    )
    before = table.read()
    start_date = date.fromisoformat(first_day)
    end_date = date.fromisoformat(last_day)
    topic_flights = stage(
        with_ingest_date(
            well_formed_flights(
                _read_flight_messages(spark, data_dir, start_date, end_date)
            )
        )
    )
    table.restore(topic_flights)
    not_on_topic = before.filter(_in_date_range(start_date, end_date)).join(
        topic_flights, table.key, "left_anti"
    )
    log_metrics(
        "backfill",
        table=table_dir,
        on_topic=topic_flights.count(),
        not_on_topic=not_on_topic.count(),
    )
    after = flag_matches(
        table.read(),
        before.filter(_in_date_range(start_date, end_date)),
        table.key,
        "was_stored",
    )
    return after.select(
        *WAREHOUSE_COLUMNS,
        (_in_date_range(start_date, end_date) & ~col("was_stored")).alias("restored")
    )


def _in_date_range(start_date: date, end_date: date) -> Column:
    return col("ingest_date").between(date_literal(start_date), date_literal(end_date))


def _read_flight_messages(
    spark: SparkSession, data_dir: str, start_date: date, end_date: date
) -> DataFrame:
    publish_time = col("publish_time")
    in_range = (publish_time >= timestamp_literal(str(start_date))) & (
        publish_time < timestamp_literal(str(end_date + timedelta(days=1)))
    )
    return parse_flights(
        read_table(spark, data_dir, "messages").filter(in_range).distinct()
    )


def _compare_daily_counts(
    before: DataFrame, after: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    return (
        after.groupBy("ingest_date")
        .agg(
            count("*").alias("rows_after"), count_distinct("flight_id").alias("flights")
        )
        .join(
            before.groupBy("ingest_date").agg(count("*").alias("rows_before")),
            "ingest_date",
            "left",
        )
        .fillna(0, ["rows_before"])
        .select(
            "ingest_date",
            _in_date_range(start_date, end_date).alias("rebuilt"),
            "rows_before",
            "rows_after",
            "flights",
        )
    )
