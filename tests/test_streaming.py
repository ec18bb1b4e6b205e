"""Tests that streaming jobs match their reference SQL regardless of batching, order, redelivery, restarts or failures."""

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from airside.catalog import discover_jobs
from airside.sources.dataset import stream_table
from airside.sources.files import MarkerFolder
from airside.sources.tables import Table
from airside.sqlspec import expected_sql
from airside.streaming import bookings, hygiene, recovery
from tests.awkward import make_edge_case_tables
from tests.support import (
    TABLES,
    assert_matches_sql,
    to_multiset,
    collect_rows,
    run_checks_concurrently,
    write_rows,
)

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
NOON = datetime(2025, 3, 10, 12)


class FileBackedTopic:
    """A test dataset that simulates a topic by writing each batch of messages to a new Parquet file."""

    def __init__(self, folder, **tables):
        self.path, self.files = str(folder / "data"), 0
        for name in set(TABLES) - {"messages"}:
            write_rows(f"{self.path}/{name}.parquet", name, tables.get(name, []))

    def deliver(self, *messages):
        self.files += 1
        write_rows(
            f"{self.path}/messages.parquet/{self.files}.parquet", "messages", messages
        )

    def drain(self, job, *messages):
        self.deliver(*messages)
        job.drain(stream_table(job.spark, self.path, "messages"))


def ticket(message_id, minute=0, flight_id="QA1", passport="P1"):
    payload = {
        "Passport_No": passport,
        "Citizenship": "AUS",
        "Seat_No": 1,
        "Flight_ID": flight_id,
    }
    return message_id, NOON + timedelta(minutes=minute), json.dumps(payload)


def flight(message_id, minute=0, flight_id="QA1", status="Boarding", aircraft=None):
    null_fields = dict.fromkeys(
        ["Destination_airport", "Departure_airport", "Departure_Time", "Arrival_Time"]
    )
    payload = {
        "Flight_ID": flight_id,
        "Flight_Status": status,
        "Aircraft_ID": aircraft,
        **null_fields,
    }
    return message_id, NOON + timedelta(minutes=minute), json.dumps(payload)


def inject_commit_failures(monkeypatch, table_name):
    """Make writes to a table fail after writing data files but before committing the snapshot."""
    original_create = MarkerFolder.create

    def create_or_fail(folder, name, text=""):
        if folder.path.endswith(f"/{table_name}") and name.startswith("_snapshots/"):
            raise OSError("made-up storage failure")
        original_create(folder, name, text)

    monkeypatch.setattr(MarkerFolder, "create", create_or_fail)


@pytest.fixture(scope="module")
def after_three_shuffled_runs(spark, request, tmp_path_factory):
    root = tmp_path_factory.mktemp("shuffled")

    def run_job(name):
        tables = make_edge_case_tables(seed=1)
        topic = FileBackedTopic(root / name, **tables)
        messages = tables["messages"]
        random.Random(name).shuffle(messages)
        for batch_index in range(3):
            topic.deliver(*messages[batch_index::3])
            result_df = STREAMING_JOBS[name](
                spark, topic.path, folder=str(root / name / "job")
            )
        return result_df

    return run_checks_concurrently(request, run_job)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_results_are_independent_of_batching_message_order_and_restarts(
    after_three_shuffled_runs, awkward_dir, name
):
    assert_matches_sql(
        after_three_shuffled_runs[name].result(),
        awkward_dir,
        expected_sql(STREAMING_JOBS[name]),
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_ticket_flight_join", "matches"),
        ("stream_booking_sessions", "slots"),
        ("stream_ticket_windows", "windows"),
    ],
)
def test_replay_recovers_from_partially_committed_batch(
    spark, awkward_dir, tmp_path, monkeypatch, name, table
):
    tables = make_edge_case_tables(seed=1)
    job = STREAMING_JOBS[name]
    job_dir = str(tmp_path / "job")
    topic = FileBackedTopic(tmp_path, **tables)
    topic.deliver(*tables["messages"][::2])
    job(spark, topic.path, folder=job_dir)
    topic.deliver(*tables["messages"][1::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up storage failure"
    ):
        inject_commit_failures(patch, table)
        job(spark, topic.path, folder=job_dir)
    assert_matches_sql(
        job(spark, topic.path, folder=job_dir), awkward_dir, expected_sql(job)
    )


def test_quarantine_replay_is_idempotent_and_recovers_only_misspelled_keys(
    spark, tmp_path
):
    def replace_in_payload(message, old, new):
        return *message[:2], message[2].replace(old, new)

    # The payloads are corrupted on purpose for the test.
    missing_seat = replace_in_payload(
        replace_in_payload(ticket(3), "Passport_No", "passport_no"), "Seat_No", "Row"
    )
    conflicting_keys = replace_in_payload(
        flight(4, aircraft="kept"),
        '"Departure_airport"',
        '"aircraft_ID": "x", "Departure_Airport"',
    )
    topic = FileBackedTopic(tmp_path)
    job = recovery.MessageWarehouse(spark)
    topic.drain(
        job,
        replace_in_payload(flight(1, aircraft="AC1"), "Aircraft_ID", "aircraft_ID"),
        replace_in_payload(ticket(2), "Passport_No", "passport_no"),
        missing_seat,
        conflicting_keys,
        (5, NOON, "{"),
        ticket(6),
    )
    for _ in range(2):
        outcomes_df = recovery.replay_stored_quarantine(spark, job.folder)
        assert sorted(
            collect_rows(
                outcomes_df.select(
                    *outcomes_df.columns[:4], "aircraft_id", "passport_no"
                )
            )
        ) == [
            (1, True, False, False, "AC1", None),
            (2, False, True, False, None, "P1"),
            (3, False, False, True, None, None),
            (4, True, False, False, "kept", None),
            (5, False, False, True, None, None),
        ]
        assert (job.flights.read().count(), job.tickets.read().count()) == (2, 2)
        assert sorted(row[:4] for row in collect_rows(job.outstanding())) == [
            (3, "ticket", "missing_key", missing_seat[2]),
            (5, "none", "not_object", "{"),
        ]
    recovery.replay_stored_quarantine(
        spark, job.folder, "passport_no=Passport_No,Row=Seat_No"
    )
    assert [row[0] for row in collect_rows(job.outstanding())] == [5]


@pytest.mark.parametrize(
    "stream",
    [
        bookings.TicketWindows,
        bookings.BookingSessions,
        bookings.TicketStatusJoin,
        hygiene.RetryFilter,
    ],
)
def test_late_message_does_not_scan_intermediate_date_partitions(
    spark, tmp_path, monkeypatch, stream
):
    topic = FileBackedTopic(tmp_path)
    job = stream(spark)
    minutes_per_day = 24 * 60
    original_scan = Table._scan
    scanned_days = set()
    topic.drain(
        job,
        *(
            make_message(10 * day + i, day * minutes_per_day)
            for day in range(4)
            for i, make_message in enumerate([flight, ticket])
        ),
    )
    monkeypatch.setattr(
        Table,
        "_scan",
        lambda table, days: scanned_days.update(days) or original_scan(table, days),
    )
    topic.drain(job, ticket(50, minute=3 * minutes_per_day + 1), ticket(51, minute=1))
    assert len(scanned_days) == 2


def test_late_status_updates_match_for_next_day_ticket(spark, tmp_path):
    topic = FileBackedTopic(tmp_path)
    job = bookings.TicketStatusJoin(spark)
    topic.drain(job, ticket(1, minute=13 * 60))
    topic.drain(job, flight(2, minute=11 * 60))
    assert collect_rows(
        job.matches.read().select("message_id", "flight_message_id", "lag_seconds")
    ) == [(1, 2, 7200.0)]


def test_late_message_merges_two_sessions(spark, tmp_path):
    topic = FileBackedTopic(tmp_path)
    job = bookings.BookingSessions(spark)
    topic.drain(job, ticket(1, minute=0), ticket(2, minute=20))
    assert job.sessions().count() == 2
    topic.drain(job, ticket(3, minute=10), ticket(2, minute=20))
    assert collect_rows(job.sessions()) == [
        ("QA1", NOON, NOON + timedelta(minutes=20), 3)
    ]


def test_late_original_message_retracts_its_retry(spark, tmp_path):
    topic = FileBackedTopic(tmp_path)
    job = hygiene.RetryFilter(spark)
    topic.drain(job, ticket(1, minute=15))
    topic.drain(job, ticket(2, minute=5))
    assert collect_rows(job.cleaned()) == [ticket(2, minute=5)]


def test_overbooking_alert_is_retracted_when_late_message_assigns_larger_aircraft(
    spark, tmp_path
):
    topic = FileBackedTopic(
        tmp_path,
        aircraft=[("small", None, "S", None), ("large", None, "L", None)],
        airplane_models=[("S", None, 1, 0), ("L", None, 9, 0)],
    )
    job = bookings.OverbookingAlerts(spark, registers_dir=topic.path)
    topic.drain(
        job,
        flight(5, aircraft="small"),
        ticket(6, minute=1),
        ticket(7, minute=2, passport="P2"),
    )
    assert collect_rows(job.alerts.read()) == [
        ("QA1", 1, 2, NOON + timedelta(minutes=2))
    ]
    topic.drain(job, flight(4, aircraft="large"))
    assert job.alerts.read().isEmpty()


def test_backlog_skipper_reports_discards_and_persists_cutoff_across_restarts(
    spark, tmp_path, reports
):
    topic = FileBackedTopic(tmp_path)
    job_dir = str(tmp_path / "job")
    topic.drain(
        hygiene.BacklogSkipper(spark, job_dir, cutoff=str(NOON)),
        ticket(1, minute=-1),
        ticket(2),
    )
    restarted_job = hygiene.BacklogSkipper(spark, job_dir)
    topic.drain(restarted_job, ticket(1, minute=-1))
    assert collect_rows(restarted_job.messages.read()) == [ticket(2)]
    assert [metrics["discarded"] for metrics in reports("backlog skipped")] == [1, 1]


def test_traffic_monitor_reports_route_counts_and_forwards_all_messages(
    spark, tmp_path, reports
):
    topic = FileBackedTopic(tmp_path)
    job = hygiene.TrafficMonitor(spark)
    messages = [ticket(1), ticket(1), flight(2), (3, NOON, None)]
    topic.drain(job, *messages)
    (metrics,) = reports("deliveries by route")
    assert (
        metrics["ticket"],
        metrics["flight"],
        metrics["not_object"],
        metrics["both"],
    ) == (2, 1, 1, 0)
    assert to_multiset(
        collect_rows(spark.read.parquet(f"{job.folder}/messages").drop("route"))
    ) == to_multiset(messages)


def test_event_feed_emits_each_micro_batch_while_query_is_active(spark, tmp_path):
    job = hygiene.AirportEventFeed(spark)
    row = ("QA1", None, None, "AAA", None, NOON, None)
    write_rows(tmp_path / "flights.parquet/1.parquet", "flights", [row])
    query = job.start(
        stream_table(spark, str(tmp_path), "flights"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert job.events().count() == 2
        write_rows(tmp_path / "2.parquet", "flights", [row])
        (tmp_path / "2.parquet").rename(tmp_path / "flights.parquet/2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    events = [
        (None, "Flight Departure", "QA1", NOON),
        ("AAA", "Flight Arrival", "QA1", None),
    ]
    assert to_multiset(collect_rows(job.events())) == to_multiset(events * 2)
