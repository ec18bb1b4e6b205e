"""Data profiling jobs for the tables and the topic."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    regexp_replace,
    struct,
    substr,
    when,
)

from airside.concurrency import run_concurrently
from airside.functions.clock import try_parse_date, readable_time, seconds_between
from airside.functions.payloads import (
    STRING_TAG,
    with_pushdown_barrier,
    tag_strings,
    infer_json_type,
    parse_members,
    get_value_by_key,
)
from airside.functions.text import regexp_extract_or_null
from airside.operators.joins import union_all
from airside.operators.messages import TIME_KEYS, decode, text_value
from airside.operators.ordered import OrderedGroups, running_max
from airside.sources.csv_files import read_csv
from airside.sources.dataset import read_table
from airside.sources.files import MarkerFolder

LATE_AFTER_SECONDS = {"late_minute": 60, "late_hour": 3_600, "late_day": 86_400}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its row, non-null and distinct counts, computed in a single scan."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count(name).alias("non_null"),
            count_distinct(name).alias("distinct_values"),
        )
        for name in df.columns
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def column_fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-null and exact distinct counts for each column of flights, tickets and people."""
    return union_all(
        profile_columns(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("flights", "tickets", "people")
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile top-level payload keys and JSON types, with first and last seen times, to detect schema drift."""
    messages = read_table(spark, data_dir, "messages").distinct()
    parsed = messages.select(
        "publish_time",
        with_pushdown_barrier(members=parse_members(tag_strings("payload"))),
    )
    keys = col("members.key")
    values = col("members.value")
    key_name = substr("key", lit(len(STRING_TAG) + 1))
    return (
        parsed.select("publish_time", keys.alias("keys"), values.alias("values"))
        .withColumn("key", explode(array_distinct("keys")))
        .withColumn("value", get_value_by_key(col("key"), col("keys"), col("values")))
        .groupBy(
            key_name.alias("key_name"), infer_json_type("value").alias("value_type")
        )
        .agg(
            count("*").alias("messages"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
    )


def time_spelling_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload timestamp formats, masking each digit as 9, and count the parseable values per format."""
    decoded = decode(read_table(spark, data_dir, "messages").distinct(), TIME_KEYS)
    time_strings = decoded.select(*(text_value(key).alias(key) for key in TIME_KEYS))
    return (
        time_strings.unpivot([], list(TIME_KEYS), "key_name", "text")
        .filter(isnotnull("text"))
        .select(
            "key_name",
            regexp_replace("text", r"\d", "9").alias("spelling"),
            readable_time("text").alias("time"),
        )
        .groupBy("key_name", "spelling")
        .agg(
            count("*").alias("messages"),
            count("time").alias("readable"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure message lateness and redeliveries per day, to help choose a streaming watermark delay.

    A message's lateness is the maximum publish time seen up to its arrival minus its own publish time.
    """
    deliveries = (
        read_table(spark, data_dir, "messages")
        .groupBy("message_id", "publish_time")
        .count()
    )
    arrivals = OrderedGroups(deliveries, [], ["message_id"]).scan(
        newest=running_max("publish_time")
    )
    return (
        arrivals.withColumn("late", seconds_between("publish_time", "newest"))
        .groupBy(col("publish_time").cast("date").alias("publish_date"))
        .agg(
            count("*").alias("messages"),
            F.sum(col("count") - 1).alias("redeliveries"),
            *(
                count_if(col("late") > seconds).alias(name)
                for name, seconds in LATE_AFTER_SECONDS.items()
            ),
            F.max("late").alias("max_late_seconds"),
        )
    )


def csv_column_types(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read each ``<table>.csv`` in a folder as strings, then infer column types and count non-nulls in one pass.

    A column is ``int`` or ``date`` if it has non-null values and they all parse as that type; otherwise ``string``.
    """
    folder = MarkerFolder(spark, csv_dir)

    def infer_type(column: Column) -> Column:
        parsed_by_type = {
            "int": regexp_extract_or_null(column, r"^([+-]?\d+)\z").try_cast("int"),
            "date": try_parse_date(column),
        }
        inferred_type = when(count(column) == 0, "string")
        for type_name, parsed in parsed_by_type.items():
            inferred_type = inferred_type.when(
                count(parsed) == count(column), type_name
            )
        return inferred_type.otherwise("string")

    def profile_file(file: str) -> DataFrame:
        df = read_csv(spark, f"{folder.path}/{file}")
        column_stats = (
            struct(lit(name), infer_type(col(f"`{name}`")), count(f"`{name}`"))
            for name in df.columns
        )
        table_name = lit(file.removesuffix(".csv")).alias("table_name")
        exploded_stats = inline("columns").alias(
            "column_name", "inferred_type", "filled"
        )
        return df.agg(array(*column_stats).alias("columns")).select(
            table_name, exploded_stats
        )

    files = folder.glob("*.csv")
    if not files:
        raise FileNotFoundError(f"{csv_dir} has no CSV file")
    return union_all(
        run_concurrently(spark, *(partial(profile_file, file) for file in files))
    )
