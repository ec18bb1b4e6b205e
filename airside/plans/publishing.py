"""Jobs that publish flights and tickets to the topic as JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    ifnull,
    inline,
    lit,
    monotonically_increasing_id,
)

from airside.functions.clock import format_iso_timestamp
from airside.functions.columns import nulls_last
from airside.model import PERSON_KEY, TICKET_KEY
from airside.operators.joins import find_hot_keys, lookup, union_all
from airside.operators.messages import FLIGHT_KEYS, TICKET_KEYS, WIDE_KEYS, encode
from airside.operators.ordered import OrderedGroups, running_count
from airside.scratch import new_scratch_path
from airside.sources.dataset import read_tables
from airside.sources.topics import FolderTopic, Topic
from airside.views import TIME_COLUMNS

WIDE_RECEIPT_SCHEMA = "Passport_No string, Citizenship string, Seat_No int, Flight_ID string, Flight_Status string, Departure_Time string"


def publish_flights(topic: Topic, flights: DataFrame, tickets: DataFrame) -> DataFrame:
    """Publish each flight followed by its tickets in seat order, and return the published messages.

    ``seq`` is 0 for a flight and numbers its tickets from 1. Rows are deduplicated, and tickets with no
    matching flight are dropped.
    """
    flights = flights.distinct()
    hot_keys = find_hot_keys(tickets, "flight_id")
    flight_rows = flights.select(
        "flight_id", lit("flight").alias("kind"), encode(FLIGHT_KEYS).alias("payload")
    )
    ticket_rows = lookup(
        tickets.distinct(), flights, "flight_id", "left_semi", hot_keys
    ).withColumn("kind", lit("ticket"))
    sort_order = nulls_last("kind", "seat_no", *PERSON_KEY)
    ordered = OrderedGroups(
        union_all([flight_rows, ticket_rows]), ["flight_id"], sort_order
    )
    # Encode tickets after the sort to shuffle four small columns instead of the full JSON payload.
    payload = ifnull("payload", encode(TICKET_KEYS)).alias("payload")
    topic.publish(ordered.numbered("position").select("position", payload))
    numbered = ordered.scan(place=running_count())
    return numbered.select(
        "flight_id",
        (col("place") - 1).alias("seq"),
        "kind",
        *PERSON_KEY,
        "seat_no",
        payload
    )


def publish_wide(topic: Topic, flights: DataFrame, tickets: DataFrame) -> None:
    """Publish the legacy wide format: one message per distinct ticket, denormalized with its flight's fields."""
    formatted_flights = flights.withColumns(
        {
            name: concat(format_iso_timestamp(name, decimals=3), lit("Z"))
            for name in TIME_COLUMNS
        }
    )
    message_columns = {
        "position": monotonically_increasing_id() + 1,
        "payload": encode(WIDE_KEYS, spell_time=col),
    }
    wide_df = lookup(
        tickets.distinct(),
        formatted_flights.distinct(),
        "flight_id",
        hot=find_hot_keys(tickets, "flight_id"),
    )
    topic.publish(wide_df.withColumns(message_columns))


def publish_messages(
    spark: SparkSession, data_dir: str, topic_dir: str | None = None
) -> DataFrame:
    """Publish a dataset's flights and their tickets to a folder topic, each flight before its tickets."""
    flights, tickets = read_tables(spark, data_dir, "flights", "tickets")
    topic = FolderTopic(spark, topic_dir or new_scratch_path(spark, "topic"))
    return publish_flights(topic, flights, tickets)


def publish_wide_messages(
    spark: SparkSession, data_dir: str, topic_dir: str | None = None
) -> DataFrame:
    """Publish a dataset's tickets in the wide format, then read back the new payloads with their parsed fields."""
    flights, tickets = read_tables(spark, data_dir, "flights", "tickets")
    topic = FolderTopic(spark, topic_dir or new_scratch_path(spark, "topic"))
    previous_last_id = topic.last_id()
    publish_wide(topic, flights, tickets)
    new_messages = topic.read().filter(col("message_id") > previous_last_id)
    parsed = new_messages.select(
        inline(array(from_json("payload", WIDE_RECEIPT_SCHEMA))), "payload"
    )
    return parsed.toDF(*TICKET_KEY, "flight_status", "departure_text", "payload")
