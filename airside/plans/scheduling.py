"""Jobs that generate a random status, route, times, aircraft and passengers for every flight in a table.

They build test traffic and what-if schedules at the scale of the historical data. The same seed produces the
same rows regardless of row order or partitioning.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from airside.functions.draws import DEFAULT_SEED, SeededRandom
from airside.model import HUB, PERSON_KEY, ROUTE_KEY
from airside.operators.sampling import SamplingPool
from airside.sources.dataset import read_table, read_tables
from airside.views import (
    distinct_flights,
    known_airports,
    distinct_persons,
    read_fleet,
    with_aircraft,
)

# Base probability of each status, and the maximum per-flight noise applied to each weight.
STATUS_WEIGHTS = {
    "Cancelled": 0.05,
    "Delayed": 0.10,
    "Boarding": 0.175,
    "Landed": 0.175,
    "En Route": 0.50,
}
WEIGHT_NOISE = 0.02

# Statuses that determine a flight's direction.
TO_HUB_STATUSES = ["En Route"]
FROM_HUB_STATUSES = ["Landed", "Boarding"]

# Random schedule offsets range from 1 to this many whole minutes or hours.
MAX_MINUTES = 30
MAX_HOURS = 12


def _flight_rng(seed: int) -> SeededRandom:
    return SeededRandom(seed, "flight_id")


def _weight_noise(seed: int, status: str) -> Column:
    return _flight_rng(seed).uniform(f"noise of {status}", -WEIGHT_NOISE, WEIGHT_NOISE)


def _noisy_weights(seed: int, weights: Mapping[str, float]) -> dict[str, Column]:
    return {
        status: greatest(lit(0.0), weight + _weight_noise(seed, status))
        for status, weight in weights.items()
    }


def _random_interval(seed: int, salt: str, unit: timedelta, max_units: int) -> Column:
    return lit(unit) * _flight_rng(seed).integer(salt, 1, max_units)


def _random_duration(seed: int) -> Column:
    return _random_interval(seed, "duration", timedelta(hours=1), MAX_HOURS)


def drawn_status(seed: int, weights: Mapping[str, float] = STATUS_WEIGHTS) -> Column:
    """Sample a weighted random status for each ``flight_id``, adding independent noise to each flight's weights."""
    return _flight_rng(seed).weighted("status", _noisy_weights(seed, weights))


def with_hub_route(
    flights: DataFrame, airports: DataFrame, hub: str, seed: int
) -> DataFrame:
    """Add a route between the hub and a random spoke airport, and the status-based ``rule`` for its direction."""
    spokes = SamplingPool(
        airports.filter(col("airport_code") != hub), ["airport_code"], seed
    )
    status = col("flight_status")
    spoke = col("airport_code")
    rule = when(status.isin(TO_HUB_STATUSES), "to_hub").when(
        status.isin(FROM_HUB_STATUSES), "from_hub"
    )
    is_outbound = coalesce(
        rule == "from_hub", _flight_rng(seed).uniform("direction") < 0.5
    )
    route_columns = {
        "rule": rule.otherwise("either"),
        "departure_airport": when(is_outbound, hub).otherwise(spoke),
        "destination_airport": when(is_outbound, spoke).otherwise(hub),
    }
    return (
        spokes.draw_one(flights, _flight_rng(seed), "spoke")
        .withColumns(route_columns)
        .drop("airport_code")
    )


def generate_flight_times(base_time: Column, seed: int) -> tuple[Column, Column]:
    """Return a departure time and a later arrival time consistent with each flight's status at ``base_time``.

    Landed flights arrive at ``base_time`` and en route flights arrive minutes after it. Delayed flights depart
    hours after it, and all other flights depart minutes after it.
    """
    minutes = _random_interval(seed, "minutes", timedelta(minutes=1), MAX_MINUTES)
    hours = _random_interval(seed, "hours", timedelta(hours=1), MAX_HOURS)
    is_landed, is_en_route, is_delayed = (
        col("flight_status") == status for status in ("Landed", "En Route", "Delayed")
    )
    departure = base_time + when(is_landed | is_en_route, -hours).when(
        is_delayed, hours
    ).otherwise(minutes)
    arrival = (
        when(is_landed, base_time)
        .when(is_en_route, base_time + minutes)
        .otherwise(departure + _random_duration(seed))
    )
    return departure, arrival


def with_random_aircraft(flights: DataFrame, fleet: DataFrame, seed: int) -> DataFrame:
    """Add a random aircraft from the fleet, with its model and seat count."""
    pool = SamplingPool(
        fleet.select("aircraft_id", "model_id", "seats_qty"), ["aircraft_id"], seed
    )
    return pool.draw_one(flights, _flight_rng(seed), "aircraft")


def generate_tickets(flights: DataFrame, people: DataFrame, seed: int) -> DataFrame:
    """Generate ``seats_qty`` tickets per flight for distinct people, capped at the number of people available."""
    pool = SamplingPool(distinct_persons(people), PERSON_KEY, seed)
    seat_assignments = pool.draw_distinct(
        flights.select("flight_id", "seats_qty"),
        _flight_rng(seed),
        "seats_qty",
        "seat_no",
    )
    return seat_assignments.select("flight_id", col("seat_no").cast("int"), *PERSON_KEY)


def normalize_status_weights(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each flight's five status weights after adding noise and normalizing them to sum to one."""
    noisy_weights = _noisy_weights(seed, STATUS_WEIGHTS)
    status_structs = (
        struct(
            lit(status).alias("status"),
            lit(weight).alias("base_weight"),
            _weight_noise(seed, status).alias("noise"),
            (noisy_weights[status] / sum(noisy_weights.values())).alias("weight"),
        )
        for status, weight in STATUS_WEIGHTS.items()
    )
    return distinct_flights(read_table(spark, data_dir, "flights")).select(
        "flight_id", inline(array(*status_structs))
    )


def assign_weighted_status(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each flight a status by weighted random sampling."""
    return distinct_flights(read_table(spark, data_dir, "flights")).withColumn(
        "drawn_status", drawn_status(seed)
    )


def orient_routes(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, hub: str = HUB
) -> DataFrame:
    """Assign each flight a route between the hub and a random large airport, with the direction based on its status."""
    flights, codes = read_tables(spark, data_dir, "flights", "airport_codes")
    return with_hub_route(
        distinct_flights(flights, "flight_status"), known_airports(codes), hub, seed
    )


def derive_schedule(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate new times consistent with each flight's status, relative to its stored departure time."""
    flights = read_table(spark, data_dir, "flights")
    departure, arrival = generate_flight_times(col("base_time"), seed)
    flights_with_base_time = distinct_flights(
        flights, "flight_status", col("departure_time").alias("base_time")
    )
    return flights_with_base_time.withColumns(
        {"new_departure": departure, "new_arrival": arrival}
    )


def scatter_schedule(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, days: int = 7
) -> DataFrame:
    """Move each departure to a random second in the preceding ``days`` days, and set the arrival whole hours later."""
    flights = distinct_flights(
        read_table(spark, data_dir, "flights"), col("departure_time").alias("base_time")
    )
    second = timedelta(seconds=1)
    offset = lit(second) * _flight_rng(seed).integer(
        "earlier by", 0, timedelta(days=days) // second
    )
    departure = col("base_time") - offset
    return flights.withColumns(
        {"new_departure": departure, "new_arrival": departure + _random_duration(seed)}
    )


def assign_aircraft(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each flight a random aircraft from the fleet, with its model and seat count."""
    flights = distinct_flights(read_table(spark, data_dir, "flights"))
    return with_random_aircraft(flights, read_fleet(spark, data_dir), seed)


def assign_airport_pair(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each flight a random origin and a different random destination from the large airports."""
    flights, codes = read_tables(spark, data_dir, "flights", "airport_codes")
    pool = SamplingPool(known_airports(codes), ["airport_code"], seed)
    return pool.draw_pair(
        distinct_flights(flights), _flight_rng(seed), "airport_code", tuple(ROUTE_KEY)
    )


def fill_flights(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fill every seat on each flight with distinct passengers sampled from the people table."""
    flights, people = read_tables(spark, data_dir, "flights", "people")
    flights_with_aircraft = with_aircraft(
        distinct_flights(flights, "aircraft_id"), read_fleet(spark, data_dir)
    )
    return generate_tickets(flights_with_aircraft, people, seed)
