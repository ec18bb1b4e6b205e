"""Seat inventory reports: load factors, double-booked seats and free seat ranges."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, struct, when

from airside.functions.columns import all_not_null
from airside.model import PERSON_KEY, TICKET_KEY
from airside.operators.joins import lookup
from airside.sources.dataset import read_table, read_tables
from airside.views import (
    distinct_flights,
    read_fleet,
    with_aircraft,
    with_passenger_counts,
)


def flight_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's ratio of passengers to seat capacity, and flag overbooking."""
    flights, tickets = read_tables(spark, data_dir, "flights", "tickets")
    flights_with_aircraft = with_aircraft(
        distinct_flights(flights, "aircraft_id"), read_fleet(spark, data_dir)
    )
    seats = col("seats_qty")
    passengers = col("passengers")
    return with_passenger_counts(flights_with_aircraft, tickets).select(
        "flight_id",
        "airline_name",
        seats.alias("seats"),
        passengers,
        when(seats > 0, passengers / seats).alias("load_factor"),
        (passengers > seats).alias("overbooked"),
    )


def seat_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find double-booked seats, which the ticket key allows, and assign each to the holder with the minimum key."""
    tickets = (
        read_table(spark, data_dir, "tickets")
        .filter(all_not_null(*TICKET_KEY))
        .distinct()
    )
    min_person_key = F.min(struct(*PERSON_KEY)).alias("keeper")
    seats = tickets.groupBy("flight_id", "seat_no").agg(
        count("*").alias("holders"), min_person_key
    )
    return seats.filter(col("holders") > 1).select(
        "flight_id",
        "seat_no",
        "holders",
        col("keeper.passport_no").alias("keeper_passport"),
        col("keeper.citizenship").alias("keeper_citizenship"),
    )


def free_seat_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each flight's contiguous ranges of unsold seats, for group seating.

    A range is the gap before an occupied seat or before the end of the cabin. Seats are deduplicated first, so
    each window partition is bounded by the aircraft's capacity regardless of the flight's ticket count.
    """
    flights, tickets = read_tables(spark, data_dir, "flights", "tickets")
    seat = col("seat_no")
    capacity = col("seats_qty")
    capacities = with_aircraft(
        distinct_flights(flights, "aircraft_id"), read_fleet(spark, data_dir)
    ).filter(capacity > 0)
    sold_seats = tickets.select("flight_id", "seat_no").distinct()
    occupied_seats = (
        lookup(sold_seats, capacities, "flight_id")
        .filter(seat.between(1, capacity))
        .select("flight_id", "seat_no")
    )
    bounds = occupied_seats.union(
        capacities.select("flight_id", capacity.cast("long") + 1)
    )
    range_start = (
        lag(seat, 1, 0).over(Window.partitionBy("flight_id").orderBy(seat)) + 1
    )
    return (
        bounds.withColumn("first_seat", range_start)
        .filter(col("first_seat") < seat)
        .select(
            "flight_id",
            col("first_seat").cast("int"),
            (seat - 1).cast("int").alias("last_seat"),
            (seat - col("first_seat")).cast("int").alias("free_seats"),
        )
    )
