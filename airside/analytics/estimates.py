"""Approximate aggregations using mergeable sketches, which shuffle a few kilobytes per group instead of raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_sub,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    weekday,
    when,
    xxhash64,
)

from airside.functions.clock import extract_date, minutes_between
from airside.functions.columns import all_not_null
from airside.model import PERSON_KEY, ROUTE_KEY
from airside.operators.joins import find_hot_keys, lookup
from airside.operators.ranking import top_n_rows
from airside.scratch import stage
from airside.sources.dataset import read_table, read_tables
from airside.views import TIME_COLUMNS, distinct_flights, flown_legs

# 2**14 buckets give a standard error of 0.8%, and small sets are counted almost exactly.
SKETCH_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 1_000
HITTER_COLUMNS = ["flight_id", "citizenship", "passport_no"]


def _join_flight_passengers(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Join tickets to their flights, hashing the person key into a ``person`` column."""
    passengers = tickets.filter(all_not_null(*PERSON_KEY)).select(
        "flight_id", xxhash64(*PERSON_KEY).alias("person")
    )
    return lookup(
        passengers, flights, "flight_id", hot=find_hot_keys(tickets, "flight_id")
    )


def approx_distinct_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct departing passengers per airport and week; a null marks a total over that dimension.

    Totals are unions of the weekly HyperLogLog sketches, so tickets are read once and not expanded by the cube.
    """
    tickets, flights = read_tables(spark, data_dir, "tickets", "flights")
    day = extract_date("departure_time")
    valid_flights = flights.filter(all_not_null("departure_airport", "departure_time"))
    flight_weeks = distinct_flights(
        valid_flights,
        "departure_airport",
        date_sub(day, weekday(day)).alias("week_start"),
    )
    return (
        _join_flight_passengers(tickets, flight_weeks)
        .groupBy("departure_airport", "week_start")
        .agg(hll_sketch_agg("person", SKETCH_BITS).alias("sketch"))
        .cube("departure_airport", "week_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("passengers"))
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each route's flight time in minutes."""
    quantiles = percentile_approx(
        minutes_between(*TIME_COLUMNS), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        flown_legs(read_table(spark, data_dir, "flights"))
        .groupBy(ROUTE_KEY)
        .agg(
            count("*").alias("flights"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the flights, citizenships and passports that appear in at least ``share`` of the ticket rows.

    A frequent-items sketch returns at most ``2 / share`` candidates per column with no false negatives. Only
    the candidates are counted, so the long tail of rare passports is never shuffled.
    """
    tickets = read_table(spark, data_dir, "tickets")
    candidates = dict(
        zip(HITTER_COLUMNS, tickets.freqItems(HITTER_COLUMNS, share / 2).first())
    )
    candidate_cols = (
        when(col(name).isin(values), col(name)).alias(name)
        for name, values in candidates.items()
    )
    return (
        tickets.select(*candidate_cols)
        .unpivot([], HITTER_COLUMNS, "column_name", "key_value")
        .filter(isnotnull("key_value"))
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("estimated_rows"))
        .filter(col("estimated_rows") / max(tickets.count(), 1) >= share)
    )


def approx_passenger_overlap(
    spark: SparkSession, data_dir: str, airports: int = 20
) -> DataFrame:
    """Estimate the union and intersection sizes of departing passengers for each pair of the busiest airports."""
    tickets, flights = read_tables(spark, data_dir, "tickets", "flights")
    departures = distinct_flights(
        flights, col("departure_airport").alias("airport")
    ).filter(isnotnull("airport"))
    ranked = top_n_rows(
        departures.groupBy("airport").count(),
        [desc("count"), "airport"],
        airports,
        "place",
    )
    top_airports = stage(ranked.drop("count"))
    # The broadcast has at most ``airports`` rows. The union below gives airports without tickets an empty sketch.
    passengers = _join_flight_passengers(
        tickets, departures.join(broadcast(top_airports), "airport")
    )
    sketches = stage(
        passengers.unionByName(top_airports, allowMissingColumns=True)
        .groupBy("place", "airport")
        .agg(theta_sketch_agg("person", SKETCH_BITS).alias("sketch"))
    )
    preceding_ranks = explode(sequence(lit(1), col("place") - 1))
    pairs = (
        sketches.filter(col("place") > 1)
        .withColumn("other_place", preceding_ranks)
        .join(
            sketches.toDF("other_place", "other_airport", "other_sketch"), "other_place"
        )
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch", "other_sketch", SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch", "other_sketch")
    )
    return pairs.select(
        least("airport", "other_airport").alias("airport_a"),
        greatest("airport", "other_airport").alias("airport_b"),
        union_size.alias("in_either"),
        least(intersection_size, union_size).alias("in_both"),
    )
