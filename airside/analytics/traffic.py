"""Route and airport traffic reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    stack,
    struct,
    unix_date,
)

from airside.functions.clock import extract_date
from airside.functions.columns import all_not_null
from airside.model import ROUTE_KEY
from airside.operators.ordered import OrderedGroups, running_sum
from airside.sources.dataset import read_tables
from airside.views import (
    TIME_COLUMNS,
    airport_events,
    distinct_flights,
    not_cancelled,
    site_runway_counts,
    with_ticket_counts,
)

DISRUPTED_STATUSES = ["Cancelled", "Delayed"]
TRAILING_DAYS = 7
PEAK_PERIOD = timedelta(minutes=60)


def route_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flights, disruptions and tickets per route and day, with a rolling 7-day ticket total.

    The window runs over daily totals, so partition size is bounded by the number of days, even on the busiest route.
    """
    flights, tickets = read_tables(spark, data_dir, "flights", "tickets")
    flight_date = extract_date("departure_time").alias("flight_date")
    valid_flights = distinct_flights(
        flights.filter(all_not_null(*ROUTE_KEY, "departure_time")),
        *ROUTE_KEY,
        "flight_status",
        flight_date
    )
    daily_totals = (
        with_ticket_counts(valid_flights, tickets)
        .groupBy(*ROUTE_KEY, "flight_date")
        .agg(
            count("*").alias("flights"),
            count_if(col("flight_status").isin(DISRUPTED_STATUSES)).alias("disrupted"),
            F.sum("tickets").alias("tickets"),
        )
    )
    rolling_window = (
        Window.partitionBy(ROUTE_KEY)
        .orderBy(unix_date("flight_date"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    return daily_totals.withColumn("tickets_7d", F.sum("tickets").over(rolling_window))


def runway_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's busiest 60-minute window and its peak movements per runway.

    Uses a sweep line in descending time order. Each movement adds 1 at its event time and subtracts 1 an hour
    earlier, so a single running sum counts the movements in the hour starting at each timestamp.
    """
    flights, sites, runways = read_tables(
        spark, data_dir, "flights", "airport_sites", "runways"
    )
    movements = airport_events(
        distinct_flights(flights.filter(not_cancelled()), *ROUTE_KEY, *TIME_COLUMNS)
    )
    sweep_events = stack(
        lit(2), "event_time", lit(1), col("event_time") - PEAK_PERIOD, lit(-1)
    )
    deltas = (
        movements.filter(all_not_null("airport", "event_time"))
        .select("airport", sweep_events.alias("start", "step"))
        .groupBy("airport", "start")
        .agg(F.sum("step").alias("change"), count_if(col("step") > 0).alias("moved"))
    )
    window_counts = OrderedGroups(deltas, ["airport"], [desc("start")]).scan(
        in_period=running_sum("change")
    )
    peak = F.min(struct((-col("in_period")).alias("negated"), "start"))
    peaks = (
        window_counts.filter(col("moved") > 0)
        .groupBy("airport")
        .agg(
            F.sum("moved").alias("movements"),
            (-peak.negated).alias("peak_movements"),
            peak.start.alias("peak_start"),
        )
    )
    runways_by_airport = site_runway_counts(sites, runways).groupBy(
        col("iata_code").alias("airport")
    )
    with_runways = peaks.join(
        runways_by_airport.agg(F.sum("runway_count").cast("int").alias("runway_count")),
        "airport",
        "left",
    )
    return with_runways.withColumn(
        "peak_per_runway", col("peak_movements") / col("runway_count")
    )
