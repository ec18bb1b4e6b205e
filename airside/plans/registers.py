"""Jobs that generate and renumber aircraft, person and ticket records.

Random values are deterministic: the same seed produces the same rows regardless of row order or partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airside.functions.clock import date_literal, age_in_years
from airside.functions.columns import all_not_null, nulls_last
from airside.functions.draws import (
    DEFAULT_SEED,
    SeededRandom,
    pattern_capacity,
    generate_pattern_key,
)
from airside.functions.text import format_serial_id
from airside.model import AIRCRAFT, PERSON_KEY, TICKET_KEY
from airside.operators.ordered import (
    OrderedGroups,
    number_rows,
    running_count,
    running_sum,
)
from airside.operators.sampling import SamplingPool, repeat_rows, sample_exact
from airside.scratch import new_scratch_path, stage
from airside.sources.csv_files import write_csv
from airside.sources.dataset import read_table, read_tables
from airside.views import distinct_persons, ticket_order

# Ranges and pattern for randomly generated values.
FLEET_SIZE_RANGE = (50, 299)
BUILD_DATE_RANGE = ("1995-01-01", "2022-12-31")
PASSPORT_PATTERN = "??########????"


def expand_fleets(airlines: DataFrame, models: DataFrame, seed: int) -> DataFrame:
    """Generate ``aircraft_count`` aircraft for each airline, numbered sequentially in airline name order."""
    fleets = OrderedGroups(
        airlines.filter(col("aircraft_count") > 0), [], ["airline_name"]
    )
    aircraft = repeat_rows(
        fleets.scan(last_number=running_sum("aircraft_count")), "aircraft_count", "unit"
    )
    serial_no = col("last_number") - col("aircraft_count") + col("unit")
    rng = SeededRandom(seed, "airline_name", "unit")
    aircraft_with_models = SamplingPool(
        models.select("model_id"), ["model_id"], seed
    ).draw_one(aircraft, rng, "model")
    generated_columns = {
        "aircraft_id": format_serial_id("AC", serial_no),
        "manufactured_date": rng.day("built", *BUILD_DATE_RANGE),
    }
    return aircraft_with_models.withColumns(generated_columns).select(*AIRCRAFT.columns)


def with_pattern_keys(
    df: DataFrame, key: Sequence[str], pattern: str, seed: int
) -> DataFrame:
    """Add a unique ``new_key`` matching the pattern (``?`` is a letter, ``#`` a digit). ``key`` must be unique."""
    pool = SamplingPool(df, key, seed)
    if pool.size > pattern_capacity(pattern):
        raise ValueError(
            f"The pattern {pattern!r} has {pattern_capacity(pattern)} keys, too few for {pool.size} rows"
        )
    return pool.numbered("new_key").withColumn(
        "new_key", generate_pattern_key("new_key", pattern, seed)
    )


def build_fleet(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    target: str | None = None,
) -> DataFrame:
    """Write the aircraft file from each airline's declared fleet size, with random models and build dates."""
    airlines, models = read_tables(spark, data_dir, "airlines", "airplane_models")
    fleet = stage(expand_fleets(airlines, models, seed))
    write_csv(fleet, target or new_scratch_path(spark, "fleet"))
    return fleet


def assign_fleet_sizes(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each airline a random fleet size, for building fleets when the declared sizes are unusable."""
    size = SeededRandom(seed, "airline_name").integer("fleet size", *FLEET_SIZE_RANGE)
    return read_table(spark, data_dir, "airlines").withColumn(
        "aircraft_count", size.cast("int")
    )


def assign_in_range(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    first_day: str = "1920-03-02",
    last_day: str = "2025-03-01",
) -> DataFrame:
    """Assign each person a synthetic birth date within a range, and compute their age as of ``last_day``."""
    birth_date = SeededRandom(seed, *PERSON_KEY).day("born", first_day, last_day)
    people_with_dob = distinct_persons(
        read_table(spark, data_dir, "people")
    ).withColumn("drawn_dob", birth_date)
    return people_with_dob.withColumn(
        "drawn_age", age_in_years("drawn_dob", date_literal(last_day))
    )


def assign_citizenships(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each person a synthetic citizenship sampled from the country list."""
    people, countries = read_tables(spark, data_dir, "people", "country_codes")
    codes = (
        countries.filter(col("iso3") != "")
        .select(col("iso3").alias("drawn_citizenship"))
        .distinct()
    )
    return SamplingPool(codes, ["drawn_citizenship"], seed).draw_one(
        distinct_persons(people), SeededRandom(seed, *PERSON_KEY), "citizenship"
    )


def assign_pattern_keys(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    pattern: str = PASSPORT_PATTERN,
) -> DataFrame:
    """Assign each person a new passport number that matches the pattern and is guaranteed to be unique."""
    return with_pattern_keys(
        distinct_persons(read_table(spark, data_dir, "people")),
        PERSON_KEY,
        pattern,
        seed,
    )


def sample_people(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, size: int = 500
) -> DataFrame:
    """Sample exactly ``size`` distinct people, or all if there are fewer, numbered in sampling order."""
    people = distinct_persons(read_table(spark, data_dir, "people"))
    return sample_exact(people, PERSON_KEY, size, seed, "draw_no").select(
        "draw_no", *PERSON_KEY
    )


def renumber_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign each flight's passengers to seats 1..n in their original seat order, removing gaps and duplicates."""
    tickets = read_table(spark, data_dir, "tickets").filter(
        all_not_null("flight_id", *PERSON_KEY)
    )
    passengers = tickets.groupBy("flight_id", *PERSON_KEY).agg(
        F.min("seat_no").alias("old_seat")
    )
    return OrderedGroups(
        passengers, ["flight_id"], nulls_last("old_seat", *PERSON_KEY)
    ).scan(new_seat=running_count())


def number_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign distinct tickets consecutive serial numbers and formatted IDs, ordered by flight, seat and passenger."""
    numbered = number_rows(
        read_table(spark, data_dir, "tickets").distinct(), ticket_order(), "serial_no"
    )
    return numbered.select(
        "serial_no", format_serial_id("TK", "serial_no").alias("ticket_id"), *TICKET_KEY
    )
