"""Base classes for streaming jobs.

Jobs must not drop late messages, so none uses a watermark. Results are stored in tables and every write is
idempotent, so both a replayed batch and a failure between two writes are safe.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airside.reporting import log_metrics
from airside.scratch import new_scratch_path, temporary_staging
from airside.sources.tables import AppendTable, Partitioning, Table

PROGRESS_POLL_SECONDS = 5
QUARANTINE_COLUMNS = {
    "message_id": "bigint",
    "branch": "string",
    "reason": "string",
    "payload": "string",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one directory. Reuse the directory to resume it."""

    source_table = "messages"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, type(self).__name__)

    @abstractmethod
    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        """Define the streaming transformations and sink."""

    def start(self, source_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval ``every``, e.g. ``30 seconds``.

        Without an interval, the query processes the available input and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.writer(source_df)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self, source_df: DataFrame) -> None:
        """Process all available input and stop."""
        self.watch(self.start(source_df))

    def watch(self, query: StreamingQuery) -> None:
        """Log each batch's observed metrics until the query terminates or fails. Stop the query if interrupted."""
        last_batch_id, terminated = -1, False
        try:
            while not terminated:
                terminated = query.awaitTermination(PROGRESS_POLL_SECONDS)
                last_batch_id = self._report_after(last_batch_id, query)
        finally:
            query.stop()

    def message_table(
        self, name: str, columns: Mapping[str, str], day: str | None = None
    ) -> AppendTable:
        """Return a job table with one row per message, optionally partitioned by the column named in ``day``."""
        columns = {"message_id": "bigint", **columns, **({day: "date"} if day else {})}
        return AppendTable(
            self.spark, f"{self.folder}/{name}", columns, ["message_id"], day
        )

    def quarantine_table(self) -> AppendTable:
        """Return the table of messages rejected by a pipeline branch, with the failure reason and raw payload."""
        return AppendTable(
            self.spark,
            f"{self.folder}/quarantine",
            QUARANTINE_COLUMNS,
            ["message_id", "branch"],
        )

    def _report_after(self, last_batch_id: int, query: StreamingQuery) -> int:
        """Log metrics for batches completed after ``last_batch_id`` and return the ID of the last batch logged."""
        for progress in query.recentProgress:
            if progress.batchId > last_batch_id and progress.observedMetrics:
                last_batch_id = progress.batchId
                for name, metrics in progress.observedMetrics.items():
                    log_metrics(
                        name,
                        job=type(self).__name__,
                        batch=last_batch_id,
                        **metrics.asDict(),
                    )
        return last_batch_id


class MessageBatchJob(StreamJob):
    """A streaming job that applies changes from messages to tables using batch operations in ``foreachBatch``."""

    def changes(self, messages_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. By default, pass all messages through, including redeliveries."""
        return messages_df

    @abstractmethod
    def process(self, changes_df: DataFrame) -> None:
        """Apply a micro-batch of new or updated rows, which may have been applied before.

        Each action on ``changes_df`` rereads the source, so cache or stage any data that is used more than once.
        """

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        """Count message deliveries and pass each micro-batch of changes to ``process``."""
        observed_df = source_df.observe(
            "messages processed", count("*").alias("deliveries")
        )
        return (
            self.changes(observed_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply)
        )

    def table(
        self,
        name: str,
        columns: Mapping[str, str],
        key: Sequence[str],
        precedence: Sequence[str] = (),
        partitioning: Partitioning | None = None,
    ) -> Table:
        """Return a mutable job table, creating it if it does not exist."""
        return Table(
            self.spark, f"{self.folder}/{name}", columns, key, precedence, partitioning
        )

    def _apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        # Let AQE size the partitions of a cached batch. This only affects the stream's own copy of the session.
        batch_df.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        with temporary_staging(self.spark):
            self.process(batch_df)


class AppendOnlyJob(MessageBatchJob):
    """A streaming job that appends each message exactly once to plain Parquet tables, including ``quarantine``.

    Redeliveries are deduplicated in Spark's state store, so batches append without reading the target tables. Only the
    first batch after a start can be a replay, so only that batch is checked against existing rows.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.quarantine = self.quarantine_table()
        self._may_be_replay = True

    def changes(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.dropDuplicates(["message_id"])

    def start(self, source_df: DataFrame, every: str | None = None) -> StreamingQuery:
        self._may_be_replay = True
        return super().start(source_df, every)

    def append(self, table: AppendTable, df: DataFrame) -> None:
        """Append the batch's rows to a table, skipping any already written by an interrupted run or a backfill."""
        if self._may_be_replay:
            table.insert_new(df)
        else:
            table.feed(df)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._apply(batch_df, batch_id)
        self._may_be_replay = False
