"""Tests for the query plan properties needed to handle data skew and much larger inputs."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from airside.analytics import identity, journeys, neighbours
from airside.model import PERSON_KEY
from airside.operators.joins import find_hot_keys, lookup
from airside.operators.ordered import OrderedGroups, running_count
from airside.operators.ranking import top_per_key
from airside.sources.dataset import read_table
from airside.sqlspec import expected_sql
from tests.support import assert_matches_sql, to_multiset, collect_rows, settings

NUM_ROWS = 120_000
SHUFFLE_JOIN_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(NUM_ROWS, numPartitions=16).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_triggers_skew_join_optimization_when_plain_join_does_not(
    spark, skewed, plan_of, how
):
    dimension_df = spark.range(1000).groupBy((col("id") % 500).alias("key")).count()

    def uses_skew_join(joined_df):
        totals_df = (
            joined_df.groupBy("key").agg(F.sum("id").alias("total")).agg(F.max("total"))
        )
        totals_df.collect()
        return "skew=true" in plan_of(totals_df)

    with settings(spark, SHUFFLE_JOIN_CONF):
        assert uses_skew_join(lookup(skewed, dimension_df, "key", how))
        assert not uses_skew_join(skewed.join(dimension_df, "key", how))


def test_salting_distributes_hot_key_without_adaptive_execution(spark, skewed):
    hot_keys = find_hot_keys(skewed, "key")
    assert len(hot_keys) == 1
    with settings(spark, SHUFFLE_JOIN_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup(
            skewed, spark.range(NUM_ROWS).toDF("key"), "key", hot=hot_keys
        )
        partition_sizes = [
            size
            for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == NUM_ROWS
    assert max(partition_sizes) < NUM_ROWS // 9


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    key = lit([1, 2, 3, None])[col("id") % 4]
    fact_df = spark.range(4000).withColumn(
        "key", when(col("id") > 9, key).otherwise(col("id").cast("int"))
    )
    dimension_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (2, "c"), (None, "d"), (7, "e")], "key long, name string"
    )
    hot_keys = find_hot_keys(fact_df, "key")
    salted_df = lookup(fact_df, dimension_df, "key", how, hot_keys)
    assert len(hot_keys) == 4
    assert to_multiset(collect_rows(salted_df)) == to_multiset(
        collect_rows(fact_df.join(dimension_df, "key", how).select(salted_df.columns))
    )


def test_scan_distributes_skewed_group_across_partitions(spark, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        numbered_df = OrderedGroups(skewed, ["key"], ["id"]).scan(place=running_count())
        by_partition = (
            numbered_df.withColumn("task", spark_partition_id())
            .filter("key = 0")
            .groupBy("task")
        )
        partition_sizes, max_row_numbers = zip(
            *collect_rows(by_partition.agg(count("*"), F.max("place")).drop("task"))
        )
    assert max(max_row_numbers) == NUM_ROWS // 3
    assert max(partition_sizes) < NUM_ROWS // 9


def test_rank_limit_is_applied_before_the_shuffle(skewed, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        top_per_key(skewed, ["key"], ["id"], 10)
    )


@pytest.fixture
def crowded_dir(dataset):
    """Create a dataset in which the same 100,000 passengers share a few seats on two flights.

    Materializing all adjacent passenger pairs would produce billions of rows. Even- and odd-numbered passengers
    are adjacent on the first flight; on the second, only passengers with the same parity are adjacent.
    """
    tickets = [(f"P{i}", "AUS", i % 2, "ZZ000") for i in range(100_000)]
    tickets += [
        (f"P{i}", "AUS", [1, 11, 2, 12][i % 4], "ZZ001") for i in range(100_000)
    ]
    return dataset(
        tickets=[
            *tickets,
            ("P0", "AUS", 1, "QA1"),
            ("P1", "AUS", 2, "QA1"),
            ("P2", "AUS", 4, "QA1"),
        ],
        flights=[
            (
                "ZZ000",
                None,
                None,
                None,
                None,
                datetime(2025, 1, 1),
                datetime(2025, 1, 2),
            )
        ],
        staff=[("P0", "AUS", None, "Velmora Skyways")],
    )


def test_neighbour_jobs_avoid_materializing_pairs_on_skewed_flights(spark, crowded_dir):
    assert collect_rows(neighbours.travel_companions(spark, crowded_dir)) == [
        ("P0", "AUS", "P1", "AUS", 2)
    ]
    assert (
        neighbours.contact_tracing(spark, crowded_dir)
        .select(PERSON_KEY)
        .distinct()
        .count()
        == 99_999
    )


@pytest.mark.parametrize("crowd", [0, 5, 12])
def test_travel_companions_are_independent_of_skew_threshold(spark, dataset, crowd):
    rng = random.Random(4)
    passports = ["frequent"] * 20 + [f"P{i}" for i in range(150)]
    flight_ids = ["A", "A", "A", "B", "B", "C"] * 5 + [f"F{i}" for i in range(12)]
    tickets = [
        (rng.choice(passports), "AUS", rng.randrange(9), rng.choice(flight_ids))
        for _ in range(600)
    ]
    data_dir = dataset(tickets=tickets)
    companions_df = neighbours.travel_companions(spark, data_dir, crowd)
    assert_matches_sql(
        companions_df, data_dir, expected_sql(neighbours.travel_companions)
    )


def test_large_identity_cluster_is_resolved_without_materializing_pairs(spark, dataset):
    people = [("Ann", "Lee", "1900-01-01", "AUS", f"P{i}") for i in range(100_000)]
    clusters_df = (
        identity.identity_clusters(spark, dataset(people=people))
        .drop(*PERSON_KEY)
        .distinct()
    )
    assert collect_rows(clusters_df) == [("P0", "AUS", 100_000)]


def test_transfers_for_skewed_passport_are_counted_without_materializing_pairs(
    spark, dataset
):
    num_flights = 50_000
    hours = [datetime(2025, 1, 1, hour) for hour in range(5)]
    flights = [
        (f"IN{i}", None, None, "VIA", "AAA", hours[0], hours[1])
        for i in range(num_flights)
    ]
    flights += [
        (f"OUT{i}", None, None, "BBB", "VIA", hours[2 + i % 2], hours[4])
        for i in range(num_flights)
    ]
    data_dir = dataset(
        flights=flights, tickets=[("P0", "AUS", 1, flight[0]) for flight in flights]
    )
    assert collect_rows(journeys.transfer_flows(spark, data_dir)) == [
        ("AAA", "VIA", "BBB", num_flights**2, 90.0)
    ]
