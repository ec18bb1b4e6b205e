"""Passenger reports: frequent flyers, arrivals by citizenship and staff travel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from airside.functions.clock import date_literal, try_parse_date
from airside.functions.columns import all_not_null
from airside.model import PERSON_KEY
from airside.operators.joins import find_hot_keys, lookup
from airside.operators.partitions import Partitioning, estimate_task_count
from airside.operators.ranking import top_per_key
from airside.scratch import stage
from airside.sources.dataset import read_tables
from airside.views import (
    TRIP_KEY,
    distinct_flights,
    not_cancelled,
    distinct_persons,
    trips,
    trips_for_flights,
    with_aircraft,
)

ADULT_AGE = 18
SENIOR_AGE = 65


def top_flyers(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Rank each airline's most frequent passengers by trip count, excluding cancelled flights."""
    tickets, flights, aircraft = read_tables(
        spark, data_dir, "tickets", "flights", "aircraft"
    )
    operated_flights = with_aircraft(
        distinct_flights(flights.filter(not_cancelled()), "aircraft_id"), aircraft
    )
    airline_trips = trips_for_flights(
        tickets, operated_flights.filter(isnotnull("airline_name"))
    )
    trip_counts = airline_trips.groupBy("airline_name", *PERSON_KEY).agg(
        count("*").alias("trips")
    )
    top_passengers = top_per_key(
        trip_counts, ["airline_name"], [desc("trips"), *PERSON_KEY], places
    )
    return top_passengers.select("airline_name", "place", *PERSON_KEY, "trips")


def arrivals_by_citizenship(
    spark: SparkSession, data_dir: str, ages_on: str = "2025-03-01"
) -> DataFrame:
    """Count arriving passengers, minors and seniors by airport and citizenship for border control."""
    tickets, flights, people = read_tables(
        spark, data_dir, "tickets", "flights", "people"
    )
    valid_flights = flights.filter(not_cancelled() & isnotnull("destination_airport"))
    inbound = distinct_flights(valid_flights, "destination_airport")
    birth_dates = people.groupBy(PERSON_KEY).agg(
        F.min(try_parse_date("dob")).alias("born")
    )
    arrivals = lookup(
        trips_for_flights(tickets, inbound),
        birth_dates,
        PERSON_KEY,
        "left",
        find_hot_keys(tickets, PERSON_KEY),
    )
    birth_date = col("born")
    as_of_date = date_literal(ages_on)
    arrival_counts = stage(
        arrivals.groupBy("destination_airport", "citizenship").agg(
            count("*").alias("arrivals"),
            count_if(birth_date > add_months(as_of_date, -12 * ADULT_AGE)).alias(
                "minors"
            ),
            count_if(birth_date <= add_months(as_of_date, -12 * SENIOR_AGE)).alias(
                "seniors"
            ),
            count_if(birth_date.isNull()).alias("age_unknown"),
        )
    )
    totals = arrival_counts.groupBy("destination_airport").agg(
        F.sum("arrivals").alias("total")
    )
    with_share = lookup(arrival_counts, totals, "destination_airport").withColumn(
        "share", col("arrivals") / col("total")
    )
    return with_share.drop("total")


def staff_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each airline's staff travel, and their trips on its own, other and unknown carriers."""
    staff, tickets, flights, aircraft = read_tables(
        spark, data_dir, "staff", "tickets", "flights", "aircraft"
    )
    employee_key = [*PERSON_KEY, "airline_name"]
    employees = (
        staff.filter(all_not_null(*employee_key)).select(employee_key).distinct()
    )
    carriers = with_aircraft(distinct_flights(flights, "aircraft_id"), aircraft)
    staff_tickets = lookup(
        tickets,
        distinct_persons(employees),
        PERSON_KEY,
        "left_semi",
        find_hot_keys(tickets, PERSON_KEY),
    )
    distinct_trips = trips(
        staff_tickets, Partitioning(TRIP_KEY, estimate_task_count(tickets))
    )
    staff_trips = lookup(
        distinct_trips, carriers, "flight_id", hot=find_hot_keys(tickets, "flight_id")
    )
    carrier_counts = stage(
        staff_trips.groupBy(employee_key).agg(count("*").alias("trips"))
    )
    person_totals = carrier_counts.groupBy(PERSON_KEY).agg(
        F.sum("trips").alias("total"),
        F.sum(when(isnull("airline_name"), col("trips"))).alias("unknown"),
    )
    own_trips, total_trips, unknown_trips = (
        zeroifnull(F.sum(name)) for name in ("trips", "total", "unknown")
    )
    return (
        lookup(
            lookup(employees, carrier_counts, employee_key, "left"),
            person_totals,
            PERSON_KEY,
            "left",
        )
        .groupBy("airline_name")
        .agg(
            count("*").alias("employees"),
            count("total").alias("travellers"),
            own_trips.alias("own_trips"),
            (total_trips - own_trips - unknown_trips).alias("other_trips"),
            unknown_trips.alias("unknown_trips"),
        )
    )
