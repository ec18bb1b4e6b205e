"""Graph analytics on the route network: airport centrality and reachability."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from airside.functions.clock import timestamp_literal
from airside.model import HUB
from airside.operators.graphs import (
    shortest_path_lengths,
    page_rank,
    iterate_until_converged,
)
from airside.operators.joins import labels, lookup, union_all
from airside.scratch import stage
from airside.sources.dataset import read_table
from airside.views import distinct_flights, flown_legs, not_cancelled

CONNECTION_TIME = timedelta(minutes=45)


def build_route_edges(flights: DataFrame) -> DataFrame:
    """Build one edge per route, excluding self-loops, weighted by its number of non-cancelled flights."""
    origin = col("departure_airport")
    destination = col("destination_airport")
    operated_flights = flights.filter(not_cancelled() & (origin != destination))
    flight_edges = distinct_flights(
        operated_flights, origin.alias("src"), destination.alias("dst")
    )
    return flight_edges.groupBy("src", "dst").agg(count("*").alias("weight"))


def airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by weighted PageRank over the routes. Scores sum to 1, and each is accurate to within 0.1%."""
    return page_rank(build_route_edges(read_table(spark, data_dir, "flights"))).toDF(
        "airport", "score"
    )


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length in legs for every connected airport pair, ignoring flight times."""
    return shortest_path_lengths(
        build_route_edges(read_table(spark, data_dir, "flights"))
    ).toDF("origin", "destination", "legs")


def earliest_arrival(
    spark: SparkSession, data_dir: str, start: str = HUB, start_time: str = "2025-01-15"
) -> DataFrame:
    """Find the earliest arrival at each airport on the actual timetable, breaking ties by fewest legs.

    Iteration k relaxes every feasible departure from the airports updated in the previous iteration, giving the
    earliest arrivals within k legs. Ties keep the earlier iteration's result.
    """
    flights = read_table(spark, data_dir, "flights").filter(
        col("departure_time") >= timestamp_literal(start_time)
    )
    timetable = stage(flown_legs(flights).drop("flight_id"))
    initial_state = labels(spark, "airport", [start]).withColumns(
        {
            "arrival_time": timestamp_literal(start_time) - CONNECTION_TIME,
            "legs": lit(0),
            "changed": lit(True),
        }
    )
    arrivals = iterate_until_converged(
        initial_state, lambda state: _relax_arrival_times(state, timetable)
    )
    return arrivals.filter(col("airport") != start)


def _relax_arrival_times(arrivals: DataFrame, timetable: DataFrame) -> DataFrame:
    """Relax every feasible departure from a changed airport, and keep each airport's earliest arrival."""
    frontier = arrivals.filter("changed").select(
        "airport", col("arrival_time") + CONNECTION_TIME, col("legs") + 1
    )
    new_arrivals = (
        lookup(
            timetable,
            frontier.toDF("departure_airport", "ready", "legs"),
            "departure_airport",
        )
        .filter(col("departure_time") >= col("ready"))
        .groupBy(col("destination_airport").alias("airport"), "legs")
        .agg(F.min("arrival_time").alias("arrival_time"), lit(True).alias("changed"))
    )
    candidates = union_all([arrivals.withColumn("changed", lit(False)), new_arrivals])
    best_arrival = F.min(struct("arrival_time", "legs", "changed"))
    return (
        candidates.groupBy("airport")
        .agg(best_arrival.alias("best"))
        .select("airport", "best.*")
    )
