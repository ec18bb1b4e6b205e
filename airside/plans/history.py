"""Flight status history, built from the topic as a Type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from airside.operators.messages import PUBLISH_ORDER, classify, is_flight_candidate
from airside.operators.ordered import OrderedGroups
from airside.scratch import new_scratch_path, stage
from airside.sources.dataset import read_table
from airside.sources.outputs import save_report

HISTORY_COLUMNS = [
    "flight_id",
    "version_no",
    "flight_status",
    "valid_from",
    "valid_to",
    "messages",
]


def flight_status_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one version per run of consecutive same-status messages for a flight, valid until the next version starts."""
    messages = classify(
        read_table(spark, data_dir, "messages").filter(is_flight_candidate()),
        "Flight_ID",
        "Flight_Status",
    )
    flight_messages = messages.filter(col("is_flight") & isnotnull("flight_id"))
    updates = flight_messages.select(
        "flight_id", "flight_status", *PUBLISH_ORDER
    ).distinct()

    def has_same_status(previous: Column) -> Column:
        return previous.flight_status.eqNullSafe(col("flight_status"))

    versions = stage(
        OrderedGroups(updates, ["flight_id"], PUBLISH_ORDER)
        .runs("version_no", ["flight_status"], has_same_status)
        .groupBy(
            "flight_id",
            col("version_no").cast("int").alias("version_no"),
            "flight_status",
        )
        .agg(F.min("publish_time").alias("valid_from"), count("*").alias("messages"))
    )
    end_times = versions.select("flight_id", col("version_no") - 1, "valid_from")
    history = versions.join(
        end_times.toDF("flight_id", "version_no", "valid_to"),
        ["flight_id", "version_no"],
        "left",
    )
    return save_report(
        history.select(HISTORY_COLUMNS),
        output or new_scratch_path(spark, "status-history"),
    )
