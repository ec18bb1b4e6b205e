"""Passenger itinerary reports: overlapping flights, journeys and transfers."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    stack,
    struct,
    try_divide,
    when,
)

from airside.functions.clock import (
    timestamp_literal,
    minutes_between,
    time_bucket,
    time_bucket_start,
)
from airside.model import PERSON_KEY, ROUTE_KEY
from airside.operators.joins import find_hot_keys, lookup, union_all
from airside.operators.ordered import OrderedGroups, running_sum
from airside.scratch import stage
from airside.sources.dataset import read_tables
from airside.views import TIME_COLUMNS, flown_flights, flown_legs, trips_for_flights

MIN_CONNECTION_TIME = timedelta(minutes=30)
MAX_CONNECTION_TIME = timedelta(hours=6)
OVERLAP_BUCKET_WIDTH = timedelta(hours=3)


def _explode_time_buckets(start: Column, end: Column, width: timedelta) -> Column:
    """Explode an interval into one ``slot`` per time bucket it overlaps."""
    return explode(sequence(time_bucket(start, width), time_bucket(end, width))).alias(
        "slot"
    )


def passenger_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passengers ticketed on two flights that overlap in time.

    An equi-join on person key and time bucket limits the candidate pairs to flights that are close in time.
    """
    tickets, flights = read_tables(spark, data_dir, "tickets", "flights")
    trips = trips_for_flights(tickets, flown_flights(flights))
    flight = struct("flight_id", *TIME_COLUMNS)
    airborne = trips.select(
        *PERSON_KEY,
        flight.alias("first"),
        _explode_time_buckets(*map(col, TIME_COLUMNS), OVERLAP_BUCKET_WIDTH),
    )
    departures = trips.select(
        *PERSON_KEY,
        flight.alias("second"),
        time_bucket("departure_time", OVERLAP_BUCKET_WIDTH).alias("slot"),
    )
    first, second = col("first"), col("second")
    departs_later = struct(second.departure_time, second.flight_id) > struct(
        first.departure_time, first.flight_id
    )
    overlap_end = least(first.arrival_time, second.arrival_time)
    return (
        lookup(
            airborne,
            departures,
            [*PERSON_KEY, "slot"],
            hot=find_hot_keys(tickets, PERSON_KEY),
            hot_by=PERSON_KEY,
        )
        .filter(departs_later & (second.departure_time < first.arrival_time))
        .select(
            *PERSON_KEY,
            least(first.flight_id, second.flight_id).alias("flight_a"),
            greatest(first.flight_id, second.flight_id).alias("flight_b"),
            minutes_between(second.departure_time, overlap_end).alias(
                "overlap_minutes"
            ),
        )
    )


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transfer count and mean wait at each airport, by origin and destination.

    A direct return to the origin is not a transfer. To avoid materializing flight pairs, the job computes a running
    count of departures and a running sum of their timestamps per passenger and onward route. Each arrival then
    takes the difference of those running totals between the start and end of its connection window.
    """
    tickets, flights = read_tables(spark, data_dir, "tickets", "flights")
    legs = stage(trips_for_flights(tickets, flown_legs(flights)).drop("flight_id"))
    onward_key = [*PERSON_KEY, "via_airport", "destination"]
    departures = legs.select(*PERSON_KEY, *ROUTE_KEY, "departure_time").toDF(
        *onward_key, "time"
    )
    routes = departures.select(
        *onward_key, time_bucket("time", MAX_CONNECTION_TIME).alias("slot")
    ).distinct()

    window_start = col("arrival_time") + MIN_CONNECTION_TIME
    window_end = col("arrival_time") + MAX_CONNECTION_TIME
    arrivals = legs.select(*PERSON_KEY, *ROUTE_KEY, "arrival_time").toDF(
        *PERSON_KEY, "origin", "via_airport", "arrival_time"
    )
    bucketed_arrivals = arrivals.select(
        "*", _explode_time_buckets(window_start, window_end, MAX_CONNECTION_TIME)
    )
    windows = stage(
        lookup(bucketed_arrivals, routes, [*PERSON_KEY, "via_airport", "slot"]).filter(
            "destination <> origin"
        )
    )

    # Clip windows to bucket boundaries. Both ends are inclusive because ties sort by sign: start, departure, end.
    bucket_start = time_bucket_start("slot", MAX_CONNECTION_TIME)
    bucket_end = bucket_start + (MAX_CONNECTION_TIME - timedelta.resolution)
    bounds = stack(
        lit(2),
        lit(-1),
        greatest(window_start, bucket_start),
        lit(1),
        least(window_end, bucket_end),
    )
    candidate_departures = lookup(
        departures, windows.select(onward_key).distinct(), onward_key, "left_semi"
    )
    events = union_all(
        [
            windows.select("*", bounds.alias("sign", "time")),
            candidate_departures.withColumn("sign", lit(0)),
        ]
    )
    sign = col("sign")
    running_totals = OrderedGroups(events, onward_key, ["time", "sign"]).scan(
        departed=running_sum(when(sign == 0, 1)),
        seconds=running_sum(when(sign == 0, _to_decimal_seconds("time"))),
    )
    transfers = F.sum(sign * col("departed"))
    total_wait_seconds = F.sum(
        sign * (col("seconds") - col("departed") * _to_decimal_seconds("arrival_time"))
    )
    by_route = running_totals.filter(sign != 0).groupBy(
        "origin", "via_airport", "destination"
    )
    mean_wait = try_divide(total_wait_seconds.cast("double") / 60, transfers)
    return by_route.agg(
        transfers.alias("transfers"), mean_wait.alias("mean_wait_minutes")
    ).filter("transfers > 0")


def _to_decimal_seconds(time_col: str) -> Column:
    """Convert a timestamp to decimal seconds, so that subtracting large running sums loses no precision."""
    return (col(time_col) - timestamp_literal(datetime.min)).cast("decimal(18,6)")


def passenger_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each passenger's connecting flights into journeys from first origin to final destination."""
    tickets, flights = read_tables(spark, data_dir, "tickets", "flights")
    order_by = ["departure_time", "flight_id"]
    legs = OrderedGroups(
        trips_for_flights(tickets, flown_legs(flights)), PERSON_KEY, order_by
    )

    def is_connection(prev_leg: Column) -> Column:
        in_window = col("departure_time").between(
            prev_leg.arrival_time, prev_leg.arrival_time + MAX_CONNECTION_TIME
        )
        return in_window & (col("departure_airport") == prev_leg.destination_airport)

    return (
        legs.runs("journey_no", ["destination_airport", "arrival_time"], is_connection)
        .groupBy(*PERSON_KEY, col("journey_no").cast("int").alias("journey_no"))
        .agg(
            min_by("departure_airport", "departure_time").alias("origin"),
            max_by("destination_airport", "departure_time").alias("destination"),
            F.min("departure_time").alias("start_time"),
            F.max("arrival_time").alias("end_time"),
            count("*").cast("int").alias("legs"),
        )
    )
