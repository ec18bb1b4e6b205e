"""Changes to stored tables can be repeated, and audits write out what they find."""

import json
from datetime import date, datetime

import pytest
from airside.operators.messages import parse_flights, with_ingest_date
from airside.plans import audits, backfill, maintenance
from airside.sources.dataset import read_table
from airside.sources.outputs import resolve_latest_run
from airside.sources.tables import Table
from tests.support import collect_rows


def test_inserting_again_adds_nothing(spark, awkward_dir, tmp_path, reports):
    first = maintenance.insert_rows(spark, awkward_dir, str(tmp_path))
    second = maintenance.insert_rows(spark, awkward_dir, str(tmp_path))
    assert not first.filter("inserted").isEmpty()
    assert second.filter("inserted").isEmpty()
    assert first.count() == second.count()
    assert set(reports("insert into flights")[0]) == {
        "loaded",
        "bad_value",
        "unknown_aircraft",
        "repeated_key",
    }


def test_merging_again_inserts_nothing(spark, awkward_dir, tmp_path):
    first = (
        maintenance.merge_new_tickets(spark, awkward_dir, str(tmp_path))
        .groupBy()
        .sum()
        .first()
    )
    second = (
        maintenance.merge_new_tickets(spark, awkward_dir, str(tmp_path))
        .groupBy()
        .sum()
        .first()
    )
    assert first["sum(inserted)"] > 0
    assert (second["sum(inserted)"], second["sum(stored_after)"]) == (
        0,
        first["sum(stored_after)"],
    )


def test_backfill_replaces_only_its_days_and_empties_those_the_topic_lacks(
    spark, dataset, tmp_path
):
    messages = [
        (day, datetime(2025, 3, day), '{"Flight_ID": "F1", "Flight_Status": null}')
        for day in (1, 2, 3, 4)
    ] * 2
    log = backfill.get_or_create_status_log(spark, str(tmp_path))
    log.append(
        with_ingest_date(
            parse_flights(read_table(spark, dataset(messages=messages), "messages"))
        )
    )

    topic = dataset(messages=[message for message in messages if message[0] != 2])
    for rows_before in (2, 1):
        assert sorted(
            collect_rows(
                backfill.backfill_status_log(
                    spark, topic, log.path, "2025-03-02", "2025-03-03"
                )
            )
        ) == [
            (date(2025, 3, 1), False, 2, 2, 1),
            (date(2025, 3, 3), True, rows_before, 1, 1),
            (date(2025, 3, 4), False, 2, 2, 1),
        ]
    assert {day.name for day in tmp_path.glob("write=[23]-*/ingest_date=*")} == {
        "ingest_date=2025-03-03"
    }


def test_audits_write_out_their_findings(spark, dataset, tmp_path):
    people = [("Ann", "A", None, "AUS", "P1"), ("Anne", "A", None, "AUS", "P1")]
    data_dir = dataset(
        people=people, tickets=[("P1", "AUS", 1, "F9"), (None, "AUST", 1, None)]
    )

    def findings(audit):
        audit(spark, data_dir, f"{tmp_path}/{audit.__name__}")
        return collect_rows(
            spark.read.parquet(
                resolve_latest_run(spark, f"{tmp_path}/{audit.__name__}")
            )
        )

    ((table, reasons, record),) = findings(audits.check_columns)
    assert (table, json.loads(record)["citizenship"]) == ("tickets", "AUST")
    assert reasons == [
        "passport_no:not_null",
        "citizenship:too_long",
        "flight_id:not_null",
    ]
    assert findings(audits.check_primary_keys) == [
        ("people", '{"passport_no":"P1","citizenship":"AUS"}', 2, 2)
    ]
    assert [row[:2] for row in findings(audits.check_foreign_keys)] == [
        ("tickets.flight_id", '{"flight_id":"F9"}')
    ]
