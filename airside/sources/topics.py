"""Message topics. Subscribers receive rows with ``message_id``, ``publish_time`` and ``payload`` columns."""

from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_micros, zeroifnull

from airside.functions.clock import timestamp_literal
from airside.sources.dataset import read_table, stream_table, list_tables

# Kafka message IDs are computed as offset * MAX_KAFKA_PARTITIONS + partition.
MAX_KAFKA_PARTITIONS = 2**16


class Topic(Protocol):
    """The topic interface used by publishers and streaming jobs."""

    def publish(self, df: DataFrame) -> None:
        """Publish each row's ``payload``. Rows must also have a unique, 1-based ``position``."""

    def subscribe(self) -> DataFrame:
        """Return the messages as a streaming DataFrame."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a dataset's ``messages`` table. Supports only one publisher at a time."""

    spark: SparkSession
    data_dir: str
    files_per_batch: int | None = None

    def publish(self, df: DataFrame) -> None:
        """Append the payloads, assigning message IDs in ``position`` order."""
        df.select(
            (col("position") + self.last_id()).alias("message_id"),
            timestamp_literal(datetime.now(UTC).replace(tzinfo=None)).alias(
                "publish_time"
            ),
            "payload",
        ).write.parquet(f"{self.data_dir}/messages.parquet", mode="append")

    def subscribe(self) -> DataFrame:
        """Stream the messages, oldest files first."""
        return stream_table(self.spark, self.data_dir, "messages", self.files_per_batch)

    def last_id(self) -> int:
        """Return the highest published message ID, or 0 if the topic is empty."""
        if "messages" not in list_tables(self.spark, self.data_dir):
            return 0
        return self.read().agg(zeroifnull(F.max("message_id"))).first()[0]

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return read_table(self.spark, self.data_dir, "messages")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    messages_per_batch: int = 50_000_000

    def publish(self, df: DataFrame) -> None:
        """Publish the payloads without a key to avoid partition skew by flight. Consumers tolerate any order."""
        records_df = df.sortWithinPartitions("position").select(
            col("payload").alias("value")
        )
        records_df.write.format("kafka").options(
            **{"kafka.bootstrap.servers": self.servers}, topic=self.name
        ).save()

    def subscribe(self) -> DataFrame:
        """Stream the messages, starting from the earliest retained offset."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": self.messages_per_batch,
        }
        return messages_from_kafka(
            self.spark.readStream.format("kafka").options(**options).load()
        )


def messages_from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, with publish times in UTC."""
    since_epoch = expr("INTERVAL '0.000001' SECOND") * unix_micros("timestamp")
    return records_df.select(
        (col("offset") * MAX_KAFKA_PARTITIONS + col("partition")).alias("message_id"),
        (timestamp_literal("1970-01-01") + since_epoch).alias("publish_time"),
        col("value").cast("string").alias("payload"),
    )
