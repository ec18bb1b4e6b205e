"""Streaming jobs for booking metrics: ticket rates, sessions, flight status at booking, and overbooking.

Late messages update the stored results, however late they arrive. Running counts live in Spark's state store, and
results in tables partitioned by day or flight, so a micro-batch reads and writes only the partitions it affects.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    date_add,
    date_diff,
    explode,
    inline,
    isnotnull,
    lag,
    lit,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from airside.concurrency import run_concurrently
from airside.functions.clock import (
    extract_date,
    seconds_between,
    time_bucket,
    time_bucket_start,
)
from airside.functions.columns import all_not_null
from airside.model import PERSON_KEY
from airside.operators.joins import lookup, union_all
from airside.operators.messages import PUBLISH_ORDER, classify
from airside.operators.ordered import OrderedGroups, running_max
from airside.operators.ranking import top_per_key
from airside.scratch import cached, stage
from airside.sources.dataset import stream_table
from airside.sources.tables import partition_by_bucket, partition_by_value
from airside.streaming.base import MessageBatchJob
from airside.views import read_fleet, with_aircraft

WINDOW_LENGTH = timedelta(hours=1)
WINDOW_SLIDE = timedelta(minutes=15)
SLIDES_PER_WINDOW = WINDOW_LENGTH // WINDOW_SLIDE
SESSION_GAP = timedelta(minutes=10)
STATUS_LOOKBACK = timedelta(hours=6)

TIMESTAMP_TYPE = "timestamp_ntz"
DAILY_PARTITIONING = partition_by_value("day")
FLIGHT_DAY_KEY = ["flight_id", "day"]


def merge_sessions(intervals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each group's non-overlapping intervals that are at most ``SESSION_GAP`` apart into sessions.

    A flight has at most one interval per ten minutes, so window size is bounded by the time range, not ticket volume.
    """
    time_window = Window.partitionBy(*group_cols).orderBy("session_start")
    is_within_gap = (
        col("session_start") <= lag("session_end").over(time_window) + SESSION_GAP
    )
    flagged = intervals.withColumn("starts", when(is_within_gap, 0).otherwise(1))
    return (
        flagged.withColumn("session", F.sum("starts").over(time_window))
        .groupBy(*group_cols, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("tickets").alias("tickets"),
        )
        .drop("session")
    )


def join_status_at_booking(tickets: DataFrame, statuses: DataFrame) -> DataFrame:
    """Join each ticket message to its flight's latest status at or before it, within ``STATUS_LOOKBACK``.

    This as-of join is a running maximum over the time-ordered union of both inputs, so it generates no candidate pairs.
    """
    status = struct(*PUBLISH_ORDER, "flight_status").alias("status")
    status_events = statuses.select(
        "flight_id", *PUBLISH_ORDER, lit(False).alias("asks"), status
    )
    events = union_all([status_events, tickets.withColumn("asks", lit(True))])
    timeline = OrderedGroups(
        events, ["flight_id"], ["publish_time", "asks", "message_id"]
    )
    latest = col("latest")
    matched_status = when(
        latest.publish_time >= col("publish_time") - STATUS_LOOKBACK, latest
    )
    return (
        timeline.scan(latest=running_max("status"))
        .filter("asks")
        .select(
            *tickets.columns,
            matched_status.message_id.alias("flight_message_id"),
            matched_status.flight_status.alias("flight_status"),
            seconds_between(matched_status.publish_time, "publish_time").alias(
                "lag_seconds"
            ),
        )
    )


def detect_overbooking(passengers: DataFrame, capacities: DataFrame) -> DataFrame:
    """Return flights with more passengers than ``seats``, with the count and the time capacity was first exceeded.

    Each task emits only a flight's earliest passengers, at most one more than the largest overbooked capacity.
    """
    passenger_counts = passengers.groupBy("flight_id").agg(
        count("*").alias("passengers")
    )
    overbooked = stage(
        capacities.join(passenger_counts, "flight_id").filter(
            col("passengers") > col("seats")
        )
    )
    max_seats = overbooked.agg(zeroifnull(F.max("seats"))).first()[0]
    earliest = top_per_key(
        lookup(passengers, overbooked, "flight_id"),
        ["flight_id"],
        ["joined_at"],
        max_seats + 1,
    )
    first_over_capacity = earliest.filter(col("place") == col("seats") + 1)
    return first_over_capacity.select(
        *overbooked.columns, col("joined_at").alias("alert_time")
    )


class TicketWindows(MessageBatchJob):
    """Maintains ticket message and distinct flight counts by citizenship, in sliding one-hour ``windows``.

    Each message is exploded into one key for itself and one key per window for its flight. The keys are deduplicated,
    so both metrics are plain running counts.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        key_columns = {"window_start": TIMESTAMP_TYPE, "citizenship": "string"}
        columns = {
            **key_columns,
            "tickets": "bigint",
            "flights": "bigint",
            "day": "date",
        }
        self.windows = self.table(
            "windows", columns, [*key_columns], partitioning=DAILY_PARTITIONING
        )

    def changes(self, messages: DataFrame) -> DataFrame:
        def get_covering_windows(slide: Column) -> Column:
            return sequence(slide - (SLIDES_PER_WINDOW - 1), slide)

        def make_key(slide: Column, message_id: Column, flight_id: Column) -> Column:
            return struct(
                slide.alias("slide"),
                message_id.alias("message_id"),
                flight_id.alias("flight_id"),
            )

        slide = time_bucket("publish_time", WINDOW_SLIDE)
        is_message = isnotnull("message_id")
        flight_keys = transform(
            get_covering_windows(slide),
            lambda start: make_key(start, lit(None), col("flight_id")),
        )
        dedup_keys = concat(
            array(make_key(slide, col("message_id"), lit(None))), flight_keys
        )
        target_windows = when(is_message, get_covering_windows(col("slide"))).otherwise(
            array("slide")
        )
        return (
            classify(messages, "Citizenship", "Flight_ID")
            .filter(col("is_ticket") & isnotnull("citizenship"))
            .select("citizenship", inline(dedup_keys))
            .dropDuplicates()
            .withColumn("slide", explode(target_windows))
            .groupBy("slide", "citizenship")
            .agg(
                count("message_id").alias("tickets"),
                count("flight_id").alias("flights"),
            )
        )

    def process(self, changes: DataFrame) -> None:
        window_start = time_bucket_start("slide", WINDOW_SLIDE)
        with cached(
            changes.withColumns(
                {"window_start": window_start, "day": extract_date(window_start)}
            )
        ) as windows:
            self.windows.upsert(windows)


class BookingSessions(MessageBatchJob):
    """Sessionizes ticket messages per flight and day. A late message can merge two sessions."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        columns = {
            "flight_id": "string",
            "session_start": TIMESTAMP_TYPE,
            "session_end": TIMESTAMP_TYPE,
            "tickets": "bigint",
            "day": "date",
        }
        self.slots = self.table(
            "slots",
            {**columns, "slot": "bigint"},
            ["flight_id", "slot"],
            partitioning=DAILY_PARTITIONING,
        )
        self.daily_sessions = self.table(
            "sessions",
            columns,
            ["flight_id", "session_start"],
            partitioning=DAILY_PARTITIONING,
        )

    def changes(self, messages: DataFrame) -> DataFrame:
        return (
            classify(messages, "Flight_ID")
            .filter(col("is_ticket") & isnotnull("flight_id"))
            .select("flight_id", *PUBLISH_ORDER)
            .dropDuplicates(["message_id"])
            .groupBy(
                "flight_id", time_bucket("publish_time", SESSION_GAP).alias("slot")
            )
            .agg(
                F.min("publish_time").alias("session_start"),
                F.max("publish_time").alias("session_end"),
                count("*").alias("tickets"),
            )
        )

    def process(self, changes: DataFrame) -> None:
        with cached(changes.withColumn("day", extract_date("session_start"))) as slots:
            self.slots.upsert(slots)
            sessions = merge_sessions(
                self.slots.matching(slots, FLIGHT_DAY_KEY), FLIGHT_DAY_KEY
            )
            self.daily_sessions.upsert(
                stage(sessions), remove=slots.select(FLIGHT_DAY_KEY)
            )

    def sessions(self) -> DataFrame:
        """Return all sessions so far, merging those that span midnight."""
        return merge_sessions(self.daily_sessions.read(), ["flight_id"])


class TicketStatusJoin(MessageBatchJob):
    """Maintains ``matches``, an as-of join of each ticket message to its flight's latest published status."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._event = {
            "message_id": "bigint",
            "flight_id": "string",
            "publish_time": TIMESTAMP_TYPE,
            "day": "date",
        }
        status_columns = {"flight_status": "string"}
        match_columns = {
            "flight_message_id": "bigint",
            **status_columns,
            "lag_seconds": "double",
        }
        self.statuses = self.table(
            "statuses",
            self._event | status_columns,
            ["message_id"],
            partitioning=DAILY_PARTITIONING,
        )
        self.matches = self.table(
            "matches",
            self._event | match_columns,
            ["message_id"],
            partitioning=DAILY_PARTITIONING,
        )

    def process(self, changes: DataFrame) -> None:
        time = col("publish_time")
        event_columns = list(self._event)
        keyed = classify(changes, "Flight_ID", "Flight_Status").filter(
            isnotnull("flight_id")
        )
        events = keyed.withColumn("day", extract_date(time)).select(
            *event_columns, "flight_status", "is_flight", "is_ticket"
        )
        with cached(events) as batch:
            statuses = batch.filter("is_flight")
            affected = self.matches.matching(
                _explode_flight_days(statuses, time, time + STATUS_LOOKBACK),
                FLIGHT_DAY_KEY,
            )
            tickets, _ = run_concurrently(
                self.spark,
                lambda: stage(
                    batch.filter("is_ticket")
                    .select(event_columns)
                    .union(affected.select(event_columns))
                    .distinct()
                ),
                lambda: self.statuses.upsert(statuses),
            )
        candidates = self.statuses.matching(
            _explode_flight_days(tickets, time - STATUS_LOOKBACK, time), FLIGHT_DAY_KEY
        )
        self.matches.upsert(stage(join_status_at_booking(tickets, candidates)))


def _explode_flight_days(events: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each event into one ``(flight_id, day)`` row per day from ``start`` to ``end``, inclusive."""
    offset = explode(
        sequence(lit(0), date_diff(extract_date(end), extract_date(start)))
    )
    return events.withColumn("offset", offset).select(
        "flight_id", date_add(extract_date(start), "offset").alias("day")
    )


class OverbookingAlerts(MessageBatchJob):
    """Maintains one row in ``alerts`` per flight with more passengers than its first reported aircraft has seats.

    The aircraft and model tables are reloaded for each micro-batch from the dataset or store at ``registers_dir``.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, *, registers_dir: str
    ):
        super().__init__(spark, folder)
        self._registers_dir = registers_dir
        partitioning = partition_by_bucket(spark, "flight_id")
        aircraft_columns = {
            "flight_id": "string",
            "aircraft_id": "string",
            "message_id": "bigint",
        }
        self.aircraft = self.table(
            "aircraft", aircraft_columns, ["flight_id"], ["message_id"], partitioning
        )
        passenger_key = dict.fromkeys(["flight_id", *PERSON_KEY], "string")
        self.passengers = self.table(
            "passengers",
            {**passenger_key, "joined_at": TIMESTAMP_TYPE},
            [*passenger_key],
            ["joined_at"],
            partitioning,
        )
        alert_columns = {
            "flight_id": "string",
            "seats": "int",
            "passengers": "bigint",
            "alert_time": TIMESTAMP_TYPE,
        }
        self.alerts = self.table(
            "alerts", alert_columns, ["flight_id"], partitioning=partitioning
        )

    def process(self, changes: DataFrame) -> None:
        classified = classify(
            changes, "Flight_ID", "Aircraft_ID", "Passport_No", "Citizenship"
        )
        keyed = classified.filter(isnotnull("flight_id")).withColumnRenamed(
            "publish_time", "joined_at"
        )
        with cached(
            keyed.select(
                "is_flight", "aircraft_id", "message_id", *self.passengers.columns
            )
        ) as batch:
            affected_flights, *_ = run_concurrently(
                self.spark,
                lambda: stage(batch.select("flight_id").distinct()),
                lambda: self.aircraft.upsert(
                    batch.filter(col("is_flight") & isnotnull("aircraft_id"))
                ),
                lambda: self.passengers.upsert(batch.filter(all_not_null(*PERSON_KEY))),
            )
        fleet = read_fleet(self.spark, self._registers_dir)
        enriched_flights = with_aircraft(
            self.aircraft.matching(affected_flights), fleet
        ).filter(col("seats_qty") >= 0)
        capacities = enriched_flights.select(
            "flight_id", col("seats_qty").alias("seats")
        )
        alerts = detect_overbooking(
            self.passengers.matching(affected_flights, ["flight_id"]), capacities
        )
        self.alerts.upsert(stage(alerts), remove=affected_flights)


def stream_ticket_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count the topic's tickets by citizenship in one-hour windows that slide every 15 minutes."""
    job = TicketWindows(spark, folder)
    job.drain(stream_table(spark, data_dir, "messages"))
    return job.windows.read().drop("day")


def stream_booking_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize each flight's ticket messages with a ten-minute inactivity gap."""
    job = BookingSessions(spark, folder)
    job.drain(stream_table(spark, data_dir, "messages"))
    return job.sessions()


def stream_ticket_flight_join(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Join each ticket message to its flight's latest status within a six-hour lookback."""
    job = TicketStatusJoin(spark, folder)
    job.drain(stream_table(spark, data_dir, "messages"))
    return job.matches.read().drop("publish_time", "day")


def stream_overbooking_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit an alert for each flight on the topic whose passenger count exceeds its seat capacity."""
    job = OverbookingAlerts(spark, folder, registers_dir=data_dir)
    job.drain(stream_table(spark, data_dir, "messages"))
    return job.alerts.read()
