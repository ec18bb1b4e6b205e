"""Streaming jobs that monitor, clean or forward their input without loading the store."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    ifnull,
    octet_length,
    sha2,
    struct,
    unhex,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from airside.functions.clock import timestamp_literal, time_bucket
from airside.model import to_ddl_schema
from airside.operators.joins import labels, union_all
from airside.operators.messages import (
    BRANCHES,
    PUBLISH_ORDER,
    MESSAGE_ROUTES,
    classify,
    parse_messages,
    get_rejected_messages,
    route,
)
from airside.scratch import stage
from airside.sources.dataset import TABLE_SCHEMAS, stream_table
from airside.sources.files import MarkerFolder
from airside.sources.tables import AppendTable, Partitioning
from airside.streaming.base import MessageBatchJob, StreamJob
from airside.views import airport_events

MESSAGE_COLUMNS = TABLE_SCHEMAS["messages"]
EVENT_COLUMNS = {
    "airport": "string",
    "event": "string",
    "flight_id": "string",
    "event_time": "timestamp_ntz",
}
RETRY_WINDOW = timedelta(minutes=10)


class Quarantine(StreamJob):
    """Writes messages that fail parsing, routing, type or key checks to ``quarantine``, with the rejection reason."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.quarantine = self.quarantine_table()

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return _deduplicating_writer(
            self.quarantine,
            get_rejected_messages(parse_messages(source), BRANCHES, keyed=True),
        )


class BacklogSkipper(StreamJob):
    """Writes messages published at or after a cutoff to ``messages``, and reports the number of discarded rows.

    Cutoffs are persisted and the maximum applies, so a restart cannot reintroduce a discarded message.
    """

    CUTOFF_FORMAT = "%Y%m%dT%H%M%S.%f"

    def __init__(
        self, spark: SparkSession, folder: str | None = None, cutoff: str = "1970-01-01"
    ):
        super().__init__(spark, folder)
        self.messages = self.message_table("messages", MESSAGE_COLUMNS)
        cutoff_markers = MarkerFolder(spark, f"{self.folder}/cutoffs")
        name = datetime.fromisoformat(cutoff).strftime(self.CUTOFF_FORMAT)
        if not cutoff_markers.exists(name):
            cutoff_markers.create(name)
        self.cutoff = max(
            datetime.strptime(name, self.CUTOFF_FORMAT)
            for name in cutoff_markers.glob("[0-9]*")
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        is_stale = col("publish_time") < timestamp_literal(self.cutoff)
        observed = source.observe(
            "backlog skipped", count_if(is_stale).alias("discarded")
        )
        return _deduplicating_writer(self.messages, observed.filter(~is_stale))


def _deduplicating_writer(table: AppendTable, df: DataFrame) -> DataStreamWriter:
    return (
        df.dropDuplicates(table.key)
        .writeStream.format("parquet")
        .option("path", table.path)
    )


class RetryFilter(MessageBatchJob):
    """Drops messages whose payload was also published in the preceding ten minutes; ``cleaned`` returns the rest.

    Within a ten-minute slot, every message after a payload's first is a retry. The first is also a retry if it is
    within ``RETRY_WINDOW`` of the previous slot's last message. State is therefore limited to each slot's first message
    and last publish time, however often a payload repeats. A late message can reclassify an accepted one as a retry,
    which is then retracted.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        key_columns = {"digest": "binary", "slot": "bigint"}
        columns = {
            **key_columns,
            **MESSAGE_COLUMNS,
            "last_time": "timestamp_ntz",
            "is_retry": "boolean",
        }
        daily_partitioning = Partitioning(
            "day", "slot", f"slot div {timedelta(days=1) // RETRY_WINDOW}"
        )
        self.slots = self.table(
            "messages", columns, [*key_columns], partitioning=daily_partitioning
        )

    def process(self, changes: DataFrame) -> None:
        # Null payloads are never duplicates of each other, so fall back to the message ID as the digest.
        digest = ifnull(
            unhex(sha2("payload", 256)), col("message_id").cast("string").cast("binary")
        )
        slot_columns = {
            "digest": digest,
            "slot": time_bucket("publish_time", RETRY_WINDOW),
            "last_time": col("publish_time"),
        }
        slots = stage(self._fold(changes.withColumns(slot_columns)))
        if not self.slots.is_new:
            affected_slots = self.slots.matching(slots.union(self._shifted(slots, 1)))
            slots = stage(self._fold(union_all([slots, affected_slots])))

        previous_slots = self._shifted(
            union_all([slots, self.slots.matching(self._shifted(slots, -1))]), 1
        )
        previous_times = previous_slots.groupBy(self.slots.key).agg(
            F.max("last_time").alias("time_before")
        )
        is_retry = (
            col("publish_time") <= col("time_before") + RETRY_WINDOW
        ).eqNullSafe(True)
        self.slots.upsert(
            slots.join(previous_times, self.slots.key, "left").withColumn(
                "is_retry", is_retry
            )
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per payload and slot, with its first message and latest ``last_time``."""
        first_message = F.min(struct(*PUBLISH_ORDER, "payload")).alias("first")
        aggregated = df.groupBy(self.slots.key).agg(
            first_message, F.max("last_time").alias("last_time")
        )
        return aggregated.select(*self.slots.key, "first.*", "last_time")

    @staticmethod
    def _shifted(df: DataFrame, offset: int) -> DataFrame:
        return df.withColumn("slot", col("slot") + offset)

    def cleaned(self) -> DataFrame:
        """Return the messages that are not retries."""
        return self.slots.read().filter(~col("is_retry")).select(*MESSAGE_COLUMNS)


class TrafficMonitor(StreamJob):
    """Forwards every delivery unchanged, tagged with its route, and reports per-route metrics for each micro-batch."""

    def writer(self, source: DataFrame) -> DataStreamWriter:
        routed = classify(source).select(*MESSAGE_COLUMNS, route().alias("route"))
        counts = (count_if(col("route") == name).alias(name) for name in MESSAGE_ROUTES)
        observed = routed.observe("deliveries by route", *counts, _payload_bytes())
        return observed.writeStream.format("parquet").option(
            "path", f"{self.folder}/messages"
        )

    def totals(self) -> DataFrame:
        """Return each route's delivery count, bytes and latest publish time across all runs, including unused routes."""
        schema = to_ddl_schema({**MESSAGE_COLUMNS, "route": "string"})
        forwarded = self.spark.read.schema(schema).parquet(f"{self.folder}/messages")
        by_route = union_all(
            [labels(self.spark, "route", MESSAGE_ROUTES), forwarded]
        ).groupBy("route")
        last_publish_time = F.max("publish_time").alias("last_publish_time")
        return by_route.agg(
            count("message_id").alias("deliveries"), _payload_bytes(), last_publish_time
        )


def _payload_bytes() -> Column:
    return zeroifnull(F.sum(octet_length("payload"))).alias("payload_bytes")


class AirportEventFeed(StreamJob):
    """Emits a departure event and an arrival event for each row of a flights stream."""

    source_table = "flights"

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return (
            airport_events(source)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/events")
        )

    def events(self) -> DataFrame:
        """Return the events emitted so far."""
        return self.spark.read.schema(to_ddl_schema(EVENT_COLUMNS)).parquet(
            f"{self.folder}/events"
        )


def stream_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine the topic's invalid messages and return the quarantined rows."""
    job = Quarantine(spark, folder)
    job.drain(stream_table(spark, data_dir, "messages"))
    return job.quarantine.read()


def stream_skip_backlog(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2025-03-08",
    folder: str | None = None,
) -> DataFrame:
    """Read the topic, discarding the backlog published before ``cutoff``."""
    job = BacklogSkipper(spark, folder, cutoff)
    job.drain(stream_table(spark, data_dir, "messages"))
    return job.messages.read()


def stream_drop_retries(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the topic by dropping broker redeliveries and producer retries."""
    job = RetryFilter(spark, folder)
    job.drain(stream_table(spark, data_dir, "messages"))
    return job.cleaned()


def stream_observe(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Monitor the topic's traffic by route while forwarding every message, and return the totals."""
    job = TrafficMonitor(spark, folder)
    job.drain(stream_table(spark, data_dir, "messages"))
    return job.totals()
