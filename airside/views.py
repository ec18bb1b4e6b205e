"""Views shared across jobs: valid airports, flown flights, persons and trips.

The history tables are unvalidated and contain duplicates. Flights with the same ID are exact duplicates, so any
distinct projection of their columns is unique on ``flight_id``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, lower, stack, trim

from airside.functions.columns import ColumnOrName, all_not_null, nulls_last
from airside.model import PERSON_KEY, ROUTE_KEY
from airside.operators.joins import lookup
from airside.operators.partitions import Partitioning, estimate_task_count
from airside.sources.dataset import read_tables

LARGE_AIRPORT = "large_airport"
INVALID_AIRPORT_CODES = ["", "0"]
TIME_COLUMNS = ["departure_time", "arrival_time"]
TRIP_KEY = [*PERSON_KEY, "flight_id"]


def large_airports(airport_codes: DataFrame) -> DataFrame:
    """Filter the raw airport codes to large airports with a valid IATA code."""
    return airport_codes.filter(
        (col("airport_type") == LARGE_AIRPORT)
        & ~col("iata_code").isin(INVALID_AIRPORT_CODES)
    )


def known_airports(airport_codes: DataFrame) -> DataFrame:
    """Return the distinct valid codes of large airports as ``airport_code``."""
    return (
        large_airports(airport_codes)
        .select(col("iata_code").alias("airport_code"))
        .distinct()
    )


def site_runway_counts(airport_sites: DataFrame, runways: DataFrame) -> DataFrame:
    """Return each site's ``iata_code`` and ``runway_count``. The count is null, not 0, for sites without runways."""
    counts = runways.groupBy(col("airport_ref").alias("site_id")).agg(
        count("*").cast("int").alias("runway_count")
    )
    return lookup(airport_sites, counts, "site_id", "left").select(
        "iata_code", "runway_count"
    )


def not_cancelled() -> Column:
    """Return true unless the status is exactly ``Cancelled``; a null status counts as not cancelled."""
    return ~col("flight_status").eqNullSafe("Cancelled")


def normalized_status() -> Column:
    """Return the flight status, trimmed and lowercased."""
    return lower(trim("flight_status"))


def distinct_flights(flights: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Deduplicate flights, selecting only ``flight_id`` and the given columns."""
    return flights.select("flight_id", *columns).distinct()


def flown_flights(flights: DataFrame, *columns: str) -> DataFrame:
    """Return distinct non-cancelled flights that arrived after departure, with their times and the given columns."""
    is_flown = not_cancelled() & (col("arrival_time") > col("departure_time"))
    return distinct_flights(flights.filter(is_flown), *TIME_COLUMNS, *columns)


def flown_legs(flights: DataFrame) -> DataFrame:
    """Return flown flights where both airports are non-null, with their times and airports."""
    return flown_flights(flights.filter(all_not_null(*ROUTE_KEY)), *ROUTE_KEY)


def airport_events(flights: DataFrame) -> DataFrame:
    """Unpivot each flight row into a departure and an arrival event, each with ``airport`` and ``event_time``."""
    events = stack(
        lit(2),
        *("departure_airport", lit("Flight Departure"), "departure_time"),
        *("destination_airport", lit("Flight Arrival"), "arrival_time"),
    )
    stacked = flights.select(
        "flight_id", events.alias("airport", "event", "event_time")
    )
    return stacked.select("airport", "event", "flight_id", "event_time")


def read_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's aircraft with their model's ``seats_qty``, which is null for unmatched models."""
    aircraft, models = read_tables(spark, data_dir, "aircraft", "airplane_models")
    return lookup(aircraft, models.select("model_id", "seats_qty"), "model_id", "left")


def with_aircraft(flights: DataFrame, fleet: DataFrame) -> DataFrame:
    """Left join flights to the fleet on ``aircraft_id``; fleet columns are null for unmatched aircraft."""
    return lookup(flights, fleet, "aircraft_id", "left")


def distinct_persons(df: DataFrame) -> DataFrame:
    """Return the distinct passport and citizenship pairs where neither is null."""
    return df.filter(all_not_null(*PERSON_KEY)).select(PERSON_KEY).distinct()


def ticket_order() -> list[Column]:
    """Return the sort order for listing and numbering tickets: by flight, seat and holder, nulls last."""
    return nulls_last("flight_id", "seat_no", *PERSON_KEY)


def trips(tickets: DataFrame, partitioning: Partitioning | None = None) -> DataFrame:
    """Deduplicate tickets to one row per person and flight, regardless of seat.

    Duplicates are rare, so tickets are repartitioned first: a scan task would otherwise buffer nearly all its input.
    If ``partitioning`` is omitted, the tickets are counted to choose one.
    """
    partitioning = partitioning or Partitioning(TRIP_KEY, estimate_task_count(tickets))
    return partitioning.deal(
        tickets.filter(all_not_null(*TRIP_KEY)).select(TRIP_KEY)
    ).distinct()


def trips_for_flights(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Join trips to the given flights, which must already be deduplicated."""
    partitioning = Partitioning.sampled(
        tickets, ["flight_id"], estimate_task_count(tickets)
    )
    return partitioning.lookup(trips(tickets, partitioning), flights).select(
        *TRIP_KEY, *flights.drop("flight_id").columns
    )


def with_ticket_counts(flights: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add ``tickets``, the number of distinct ticket rows per flight."""
    return _with_count(flights, tickets.distinct(), "tickets")


def with_passenger_counts(flights: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add ``passengers``, the number of distinct ticket holders per flight."""
    return _with_count(flights, trips(tickets), "passengers")


def _with_count(flights: DataFrame, df: DataFrame, count_col: str) -> DataFrame:
    counts = df.groupBy("flight_id").agg(count("*").alias(count_col))
    return flights.join(counts, "flight_id", "left").fillna(0, [count_col])
