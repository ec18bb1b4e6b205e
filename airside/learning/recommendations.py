"""Destination recommendations for each traveller."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from airside.learning.features import DEFAULT_CUTOFF, departs_before
from airside.model import PERSON_KEY
from airside.operators.joins import lookup, union_all
from airside.operators.ordered import number_rows
from airside.operators.partitions import Partitioning, estimate_task_count
from airside.operators.ranking import top_per_key
from airside.reporting import log_metrics
from airside.scratch import stage
from airside.sources.dataset import read_tables
from airside.views import distinct_flights, distinct_persons, trips_for_flights

# Smoothing prior: a home airport's statistics outweigh the global ones above this many travellers.
PRIOR_TRAVELLERS = 200


def recommend_destinations(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, places: int = 5
) -> DataFrame:
    """Recommend unvisited airports to each traveller, based on similar travellers' flights before the cutoff.

    Travellers are similar if they share a home airport, the one they use most. ``score`` is the fraction of that
    cohort who visited the airport, smoothed towards global popularity for small cohorts. To avoid a cross join with
    all airports, each traveller's candidates are the top N for their home airport, where N is ``places`` plus the
    number of airports they have visited. Travellers are partitioned once, with a fixed share per task, and are
    ranked and evaluated within those partitions.
    """
    tickets_df, flights_df = read_tables(spark, data_dir, "tickets", "flights")
    arrivals_df = flights_df.withColumnRenamed("destination_airport", "airport").filter(
        isnotnull("airport")
    )
    train_flights_df = distinct_flights(
        arrivals_df.filter(departs_before(cutoff)), "departure_airport", "airport"
    )
    person_partitioning = Partitioning.sampled(
        tickets_df, PERSON_KEY, estimate_task_count(tickets_df)
    )
    unsalted_partitioning = person_partitioning.unsalted()
    travellers_df = unsalted_partitioning.stage(
        person_partitioning.aggregate(
            trips_for_flights(tickets_df, train_flights_df),
            partial(_build_traveller_profiles, places=places),
        )
    )

    candidate_ranks_df = travellers_df.withColumn(
        "rank", explode(sequence(lit(1), "depth"))
    )
    candidates_df = lookup(
        candidate_ranks_df,
        stage(_rank_airports_by_home(travellers_df)),
        ["home", "rank"],
    )
    unvisited_df = unsalted_partitioning.deal(
        candidates_df.filter(~array_contains("seen", col("airport")))
    )
    top_candidates_df = top_per_key(unvisited_df, PERSON_KEY, ["rank"], places)
    recommendations_df = unsalted_partitioning.stage(
        top_candidates_df.select(*PERSON_KEY, "place", "airport", "score")
    )

    test_legs_df = trips_for_flights(
        tickets_df,
        distinct_flights(arrivals_df.filter(~departs_before(cutoff)), "airport"),
    )
    visited_airports = collect_set("airport").alias("went_to")
    test_visits_df = person_partitioning.aggregate(
        test_legs_df, lambda legs: legs.groupBy(PERSON_KEY).agg(visited_airports)
    )
    hits_df = distinct_persons(
        unsalted_partitioning.lookup(recommendations_df, test_visits_df).filter(
            array_contains("went_to", col("airport"))
        )
    )
    log_metrics(
        "recommendations",
        travellers=travellers_df.count(),
        who_later_went=hits_df.count(),
    )
    return recommendations_df


def _aggregate_airport_usage(legs: DataFrame) -> DataFrame:
    """Count departures and arrivals (``uses``) per person and airport, and flag any arrival as ``visited``."""
    endpoints_df = legs.select(
        *PERSON_KEY,
        posexplode(array("departure_airport", "airport")).alias("arrives", "airport")
    )
    return (
        endpoints_df.filter(isnotnull("airport"))
        .groupBy(*PERSON_KEY, "airport")
        .agg(count("*").alias("uses"), (F.max("arrives") == 1).alias("visited"))
    )


def _build_traveller_profiles(legs: DataFrame, places: int) -> DataFrame:
    """Return each person's ``home`` airport, visited airports (``seen``) and required candidate count (``depth``)."""
    return (
        _aggregate_airport_usage(legs)
        .groupBy(PERSON_KEY)
        .agg(
            F.max(struct("uses", "airport")).airport.alias("home"),
            collect_list(when(col("visited"), col("airport"))).alias("seen"),
            (count_if("visited") + places).alias("depth"),
        )
    )


def _rank_airports_by_home(travellers_df: DataFrame) -> DataFrame:
    """Score and rank destinations for each home airport, up to the maximum ``depth`` of its travellers.

    Airports with no visitors from a given home rank by global popularity, so only the most popular need to be
    added as fallback candidates. Each window partition contains at most one row per airport.
    """
    home_visits_df = stage(
        travellers_df.select("home", explode("seen").alias("airport"))
        .groupBy("home", "airport")
        .count()
    )
    popularity_df = home_visits_df.groupBy("airport").agg(
        (F.sum("count") / travellers_df.count()).alias("popularity")
    )
    global_ranks_df = number_rows(
        popularity_df, [desc("popularity"), "airport"], "rank"
    )
    home_stats_df = travellers_df.groupBy("home").agg(
        count("*").alias("residents"), F.max("depth").alias("depth")
    )
    fallbacks_df = lookup(
        home_stats_df.select("home", explode(sequence(lit(1), "depth")).alias("rank")),
        global_ranks_df,
        "rank",
    )
    candidates_df = (
        union_all([home_visits_df, fallbacks_df])
        .groupBy("home", "airport")
        .agg(F.sum("count").alias("visitors"))
    )

    smoothed_visitors = zeroifnull("visitors") + PRIOR_TRAVELLERS * col("popularity")
    rank_window = Window.partitionBy("home").orderBy(desc("score"), "airport")
    return (
        lookup(lookup(candidates_df, popularity_df, "airport"), home_stats_df, "home")
        .select(
            "home",
            "airport",
            "depth",
            (smoothed_visitors / (col("residents") + PRIOR_TRAVELLERS)).alias("score"),
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= col("depth"))
        .drop("depth")
    )
