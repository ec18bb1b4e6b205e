"""Scalability tests for shuffle and write volume and per-task row counts. All people and flights are synthetic."""

import json
from contextlib import contextmanager
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from airside.analytics import neighbours
from airside.learning import recommendations, segments
from airside.operators import partitions
from airside.operators.partitions import Partitioning, estimate_task_count
from airside.plans import audits
from airside.sqlspec import expected_sql
from airside.views import trips
from tests.support import assert_matches_sql, to_multiset, collect_rows, settings

NUM_TICKETS = 24_000
MAX_ROWS_PER_TASK = 2_000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def timestamp_at_hour(hour):
    return datetime(2025, 2, 1) + timedelta(hours=hour)


def make_traffic_data():
    """Build twenty-seat flights departing before and after mid-February, with two tickets per passenger."""
    flights = [
        (
            f"F{n}",
            None,
            None,
            f"A{n % 7}",
            "SYD",
            timestamp_at_hour(n),
            timestamp_at_hour(n + 1),
        )
        for n in range(NUM_TICKETS // 20)
    ]
    tickets = [
        (f"P{n % (NUM_TICKETS // 2)}", "AUS", n % 20, f"F{n // 20}")
        for n in range(NUM_TICKETS)
    ]
    return {"flights": flights, "tickets": tickets}


@pytest.fixture
def small_shares(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", MAX_ROWS_PER_TASK)


@pytest.fixture
def measured(spark, tmp_path):
    """Provide a context manager that collects Spark task metrics for a block.

    On exit, ``moved`` is the total shuffle and output records written, and ``most`` is the maximum
    number of shuffle records read by a single task.
    """

    @contextmanager
    def capture_metrics():
        spark_context = spark.sparkContext._jsc.sc()
        jvm = spark._jvm
        metrics = SimpleNamespace()
        log_conf = (
            spark_context.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        log_dir = jvm.java.net.URI(tmp_path.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            log_dir,
            log_conf,
            spark_context.hadoopConfiguration(),
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            yield metrics
            spark_context.listenerBus().waitUntilEmpty()
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (tmp_path / "events").read_text().splitlines())
        tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
        metrics.moved = sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        )
        metrics.moved += sum(
            task["Output Metrics"]["Records Written"] for task in tasks
        )
        metrics.most = max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
        )

    return capture_metrics


def test_partitioning_balances_skewed_key_and_preserves_results(spark, small_shares):
    skewed_df = spark.range(NUM_TICKETS).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    )
    partitioning = Partitioning.sampled(
        skewed_df, ["key"], estimate_task_count(skewed_df)
    )
    even_keys_df = spark.range(0, 5000, 2).toDF("key")
    assert (
        max(
            size
            for _, size in collect_rows(
                partitioning.deal(skewed_df).groupBy(spark_partition_id()).count()
            )
        )
        < 2 * MAX_ROWS_PER_TASK
    )
    joined_df = partitioning.lookup(
        partitioning.stage(partitioning.deal(skewed_df)), even_keys_df
    )
    assert to_multiset(collect_rows(joined_df)) == to_multiset(
        collect_rows(skewed_df.join(even_keys_df, "key"))
    )
    counts_df = partitioning.aggregate(skewed_df, lambda df: df.groupBy("key").count())
    assert to_multiset(collect_rows(counts_df)) == to_multiset(
        collect_rows(skewed_df.groupBy("key").count())
    )
    assert not spark.catalog.listTables(pattern="airside_staged_*")


def test_contact_tracing_does_not_reshuffle_tickets_each_iteration(
    spark, dataset, measured
):
    tables = make_traffic_data()
    seat_pairs = [(63, 64), (64, 63), (0, -1), (-1, 0), (2**31 - 1, 2**31 - 2)]
    for hop, (seat, adjacent_seat) in enumerate(seat_pairs):
        tables["flights"].append(
            (
                f"L{hop}",
                None,
                None,
                None,
                None,
                timestamp_at_hour(hop),
                timestamp_at_hour(hop + 1),
            )
        )
        seat_assignments = {
            f"C{hop}": seat,
            f"C{hop + 1}": adjacent_seat,
            "FAR": seat - 64,
        }
        tables["tickets"] += [
            (passport, "AUS", seat_no, f"L{hop}")
            for passport, seat_no in seat_assignments.items()
        ]
    data_dir = dataset(**tables, staff=[("C0", "AUS", None, "Velmora Skyways")])
    with settings(spark, NO_BROADCAST_CONF), measured() as metrics:
        actual = collect_rows(neighbours.contact_tracing(spark, data_dir))
    assert sorted(actual) == [
        (f"C{hop + 1}", "AUS", timestamp_at_hour(hop + 1), f"L{hop}")
        for hop in range(len(seat_pairs))
    ]
    assert metrics.moved < 6 * NUM_TICKETS


def test_foreign_key_audit_limits_rows_per_task(spark, dataset, small_shares, measured):
    tables = make_traffic_data()
    tables["tickets"] += [
        (f"P{n}", "AUS", 1, "UNKNOWN") for n in range(3 * MAX_ROWS_PER_TASK)
    ] + [(None, "AUS", 1, None)]
    data_dir = dataset(
        **tables,
        people=[(None, None, None, "AUS", f"P{n}") for n in range(5, NUM_TICKETS // 2)],
    )
    with settings(spark, NO_BROADCAST_CONF), measured() as metrics:
        audit_df = audits.check_foreign_keys(spark, data_dir)
        assert_matches_sql(audit_df, data_dir, expected_sql(audits.check_foreign_keys))
    assert metrics.most < 2 * MAX_ROWS_PER_TASK


def test_companions_shuffle_tickets_and_passenger_pairs_once(spark, dataset, measured):
    data_dir = dataset(**make_traffic_data())
    with settings(spark, NO_BROADCAST_CONF), measured() as metrics:
        companions_df = neighbours.travel_companions(spark, data_dir)
        assert_matches_sql(
            companions_df, data_dir, expected_sql(neighbours.travel_companions)
        )
    assert metrics.moved < 6 * NUM_TICKETS


def test_companions_are_matched_across_small_and_skewed_flights(spark, dataset):
    tickets = [(f"P{n}", "AUS", n % 4, f"F{n // 4}") for n in range(8000)]
    data_dir = dataset(
        tickets=tickets + [(f"P{n}", "AUS", n % 131 - 3, "ZZ000") for n in range(2000)]
    )
    companions_df = neighbours.travel_companions(spark, data_dir)
    assert_matches_sql(
        companions_df, data_dir, expected_sql(neighbours.travel_companions)
    )


def test_trips_limit_rows_per_task(spark, dataset, small_shares, measured):
    tickets_df = spark.read.parquet(f"{dataset(**make_traffic_data())}/tickets.parquet")
    with measured() as metrics:
        assert trips(tickets_df).count() == NUM_TICKETS
    assert metrics.most < 2 * MAX_ROWS_PER_TASK


def test_segments_limit_rows_per_task(spark, dataset, small_shares, measured):
    with measured() as metrics:
        actual = collect_rows(
            segments.segment_travellers(spark, dataset(**make_traffic_data())).select(
                segments.FEATURE_COLUMNS
            )
        )
    assert actual == [(2, 2, 1.0)] * (NUM_TICKETS // 2)
    assert metrics.most < 2 * MAX_ROWS_PER_TASK


def test_recommendations_limit_rows_per_task(spark, dataset, small_shares, measured):
    with measured() as metrics:
        assert (
            recommendations.recommend_destinations(
                spark, dataset(**make_traffic_data()), "2025-02-26"
            ).count()
            == 60_000
        )
    assert metrics.most < 2 * MAX_ROWS_PER_TASK
