"""Aircraft utilisation reports and reconciliation of the aircraft register with declared fleet sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    date_from_unix_date,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from airside.functions.clock import (
    date_literal,
    extract_date,
    interval_to_seconds,
    minutes_between,
)
from airside.model import ROUTE_KEY
from airside.operators.joins import flag_matches
from airside.operators.ordered import (
    OrderedGroups,
    preceding_max,
    previous_row,
    running_count,
)
from airside.sources.dataset import read_table, read_tables
from airside.views import TIME_COLUMNS, flown_flights, read_fleet

DAYS_PER_YEAR = 365.25


def aircraft_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence each aircraft's flown flights to report turnaround times, airport mismatches and double bookings."""
    flights = read_table(spark, data_dir, "flights").filter(isnotnull("aircraft_id"))
    legs = flown_flights(flights, "aircraft_id", *ROUTE_KEY)
    rotations = OrderedGroups(
        legs, ["aircraft_id"], ["departure_time", "flight_id"]
    ).scan(
        leg_no=running_count(),
        before=previous_row("flight_id", "destination_airport", "arrival_time"),
        busy_until=preceding_max("arrival_time"),
    )
    prev_leg = col("before")
    return rotations.select(
        "flight_id",
        "aircraft_id",
        col("leg_no").cast("int"),
        prev_leg.flight_id.alias("previous_flight_id"),
        minutes_between(prev_leg.arrival_time, "departure_time").alias(
            "ground_minutes"
        ),
        (prev_leg.destination_airport != col("departure_airport"))
        .eqNullSafe(True)
        .alias("out_of_place"),
        (col("departure_time") < col("busy_until"))
        .eqNullSafe(True)
        .alias("double_booked"),
    )


def aircraft_daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute airborne time per aircraft and calendar day, counting overlapping intervals once."""
    flights = read_table(spark, data_dir, "flights").filter(isnotnull("aircraft_id"))
    epoch_days = sequence(
        *(unix_date(extract_date(time_col)) for time_col in TIME_COLUMNS)
    )
    daily_intervals = (
        flown_flights(flights, "aircraft_id")
        .withColumn("day", explode(epoch_days))
        .withColumn("flight_date", date_from_unix_date("day"))
        .select(
            "aircraft_id",
            "flight_date",
            "flight_id",
            greatest("departure_time", col("flight_date").cast("timestamp_ntz")).alias(
                "start"
            ),
            least(
                "arrival_time", date_add("flight_date", 1).cast("timestamp_ntz")
            ).alias("end"),
        )
        .filter(col("start") < col("end"))
    )
    group_key = ["aircraft_id", "flight_date"]
    with_coverage = OrderedGroups(
        daily_intervals, group_key, ["start", "flight_id"]
    ).scan(covered=preceding_max("end"))
    incremental_duration = col("end") - least("end", greatest("start", "covered"))
    return with_coverage.groupBy(group_key).agg(
        count("*").alias("flights"),
        (interval_to_seconds(F.sum(incremental_duration)) / 60).alias(
            "airborne_minutes"
        ),
    )


def fleet_reconciliation(
    spark: SparkSession, data_dir: str, ages_on: str = "2025-03-01"
) -> DataFrame:
    """Reconcile each airline's declared fleet size with the register, and report seats, mean age and idle aircraft."""
    airlines, flights = read_tables(spark, data_dir, "airlines", "flights")
    fleet = read_fleet(spark, data_dir).filter(isnotnull("airline_name"))
    age_days = date_diff(date_literal(ages_on), "manufactured_date")
    registered_fleets = (
        flag_matches(fleet, flights, "aircraft_id", "flies")
        .groupBy("airline_name")
        .agg(
            count("*").alias("registered"),
            count_if(~col("flies")).alias("idle"),
            F.sum(greatest("seats_qty", lit(0))).alias("seats"),
            (avg(when(age_days >= 0, age_days)) / DAYS_PER_YEAR).alias(
                "mean_age_years"
            ),
        )
    )
    declared_fleets = airlines.withColumnRenamed(
        "aircraft_count", "declared"
    ).withColumn("listed", lit(True))
    return (
        declared_fleets.join(registered_fleets, "airline_name", "full")
        .fillna({"listed": False, "registered": 0, "idle": 0, "seats": 0})
        .withColumn("difference", col("registered") - col("declared"))
        .select(
            "airline_name",
            "listed",
            "declared",
            "registered",
            "difference",
            "idle",
            "seats",
            "mean_age_years",
        )
    )
