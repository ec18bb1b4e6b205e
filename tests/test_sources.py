from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from airside import scratch
from airside.sources import database, tables
from airside.sources.csv_files import read_csv, write_csv
from airside.sources.database import DatabaseTable
from airside.sources.dataset import read_table
from airside.sources.tables import (
    ConcurrentWriteError,
    Table,
    partition_by_bucket,
    partition_by_value,
)
from airside.sources.topics import messages_from_kafka
from tests.support import to_multiset, collect_rows

COLUMNS = {"name": "string", "rank": "int", "note": "string"}


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "name string, rank int, note string"
    )


def test_insert_new_preserves_existing_rows_and_treats_null_keys_as_equal(
    spark, rows, tmp_path
):
    table = Table(spark, str(tmp_path), COLUMNS, ["name"])
    assert table.read().isEmpty()
    table.insert_new(rows(("a", 1, "first"), (None, 1, "first")))
    inserted_df = table.insert_new(
        rows(("a", 2, "second"), (None, 2, "second"), ("b", 2, "second"))
    )
    assert collect_rows(inserted_df) == [("b", 2, "second")]
    assert to_multiset(collect_rows(table.read())) == to_multiset(
        [("a", 1, "first"), (None, 1, "first"), ("b", 2, "second")]
    )


def test_upsert_applies_precedence_and_deletes_at_write_time(
    spark, rows, tmp_path, capsys
):
    table = Table(
        spark,
        str(tmp_path),
        COLUMNS,
        ["name"],
        ["rank DESC"],
        partition_by_bucket(spark, "name"),
    )
    table.upsert(
        rows(
            ("a", 5, "kept"),
            ("a", 4, "lower"),
            ("b", 1, "tied"),
            ("c", 9, "removed"),
            ("d", 9, "removed"),
        )
    )
    table.upsert(
        rows(("a", 3, "lower"), ("b", 1, "later")),
        remove=rows(("c", 0, ""), ("d", 0, "")).select("name"),
    )
    table.upsert(rows(("c", 1, "back")))
    stored_df = Table.open(spark, str(tmp_path)).read()
    expected = [("a", 5, "kept"), ("b", 1, "later"), ("c", 1, "back")]
    assert (
        to_multiset(collect_rows(stored_df))
        == to_multiset(collect_rows(spark.read.parquet(*stored_df.inputFiles())))
        == to_multiset(expected)
    )
    stored_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_replace_fails_after_concurrent_write(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path), COLUMNS, ["name"])
    table.append(rows(("a", 1, None)))
    stale_df = table.read()
    Table.open(spark, str(tmp_path)).upsert(rows(("b", 2, None)))
    with pytest.raises(ConcurrentWriteError):
        table.replace(stale_df)
    assert sorted(collect_rows(table.read())) == [("a", 1, None), ("b", 2, None)]


def test_cleanup_deletes_only_expired_directories_from_same_writer(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "WRITES_KEPT", 1)
    Table(spark, str(tmp_path), COLUMNS, ["name"]).upsert(rows(("a", 0, None)))
    table = Table.open(spark, str(tmp_path))
    for rank in range(4):
        table.upsert(rows(("b", rank, None)))
    assert sorted(
        write_dir.name.split("-")[0] for write_dir in tmp_path.glob("write=*")
    ) == ["write=1", "write=4", "write=5"]
    assert sorted(collect_rows(table.read())) == [("a", 0, None), ("b", 3, None)]


def test_writes_are_atomic_and_reads_are_snapshot_isolated(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path), COLUMNS)
    table.append(rows(("a", 1, None)))
    snapshot_df = table.read()
    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace(snapshot_df.withColumn("note", raise_error("made-up failure")))
    assert collect_rows(table.read()) == [("a", 1, None)]
    table.replace(rows(("b", 2, None)))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == (
        [("a", 1, None)],
        [("b", 2, None)],
    )


def test_table_rejects_schema_mismatch(spark, tmp_path):
    Table(spark, str(tmp_path), COLUMNS, ["name"])
    with pytest.raises(ValueError, match="another definition"):
        Table(spark, str(tmp_path), COLUMNS | {"rank": "string"}, ["name"])


def test_lookup_and_upsert_prune_partitions_not_in_batch(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path),
        {"id": "bigint", "day": "date"},
        ["id", "day"],
        partitioning=partition_by_value("day"),
    )
    stored_df = spark.createDataFrame(
        [(day, date(2025, 3, day)) for day in (1, 2, 3)] + [(4, None)],
        "id long, day date",
    )
    table.append(stored_df)
    batch_df = stored_df.filter("id <> 2")
    files_before = set(table.read().inputFiles())
    (pruned_file,) = files_before - set(table.matching(batch_df).inputFiles())
    table.upsert(batch_df)
    assert "day=2025-03-02" in pruned_file
    assert files_before & set(table.read().inputFiles()) == {pruned_file}
    assert to_multiset(collect_rows(table.read())) == to_multiset(
        collect_rows(stored_df)
    )


def test_csv_round_trip_preserves_all_values_except_empty_strings(spark, tmp_path):
    texts = [
        " a ",
        "a,b",
        '"',
        'a\\"b',
        "\\",
        "a\nb",
        "a\r\nb",
        "#a",
        "NA",
        "None",
        "𠮷",
        "x" * 50_000,
        None,
    ]
    df = spark.createDataFrame(
        [(text, text) for text in [*texts, ""]], "a string, b string"
    )
    written_df = write_csv(df, str(tmp_path))
    assert to_multiset(collect_rows(written_df)) == to_multiset(
        (text, text) for text in [*texts, None]
    )


def test_read_csv_strips_byte_order_mark_from_header(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes("\ufeffcode,name\r\nNA,Namibia\r\n".encode())
    assert read_csv(spark, f"{tmp_path}/t.csv").toArrow().to_pylist() == [
        {"code": "NA", "name": "Namibia"}
    ]


def test_kafka_records_are_converted_to_messages(spark):
    sent_at = datetime(2025, 3, 9, 2, 30, 0, 7000, UTC)
    records = [
        (partition, offset, sent_at, "é".encode())
        for offset in (0, 1)
        for partition in (0, 1)
    ]
    kafka_df = spark.createDataFrame(
        records, "partition int, offset long, timestamp timestamp, value binary"
    )
    ids, timestamps, payloads = zip(*collect_rows(messages_from_kafka(kafka_df)))
    assert list(ids) == sorted(set(ids))
    assert (set(timestamps), set(payloads)) == ({sent_at.replace(tzinfo=None)}, {"é"})


def test_jdbc_url_is_required_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(database, "runs_in_one_process", lambda _: False)
    with pytest.raises(RuntimeError, match="spark.airside.jdbc.url"):
        DatabaseTable.configured(spark, "tickets")


def test_temporary_staging_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    outer_df = scratch.stage(spark.range(3))
    with scratch.temporary_staging(spark):
        files = [
            Path(file.removeprefix("file://"))
            for file in scratch.stage(outer_df).inputFiles()
        ]
        assert all(
            file.exists()
            and file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_iteration_stager_retains_only_latest_iteration(spark):
    stager = scratch.IterationStager()
    first_df = stager(spark.range(3))
    files = [Path(file.removeprefix("file://")) for file in first_df.inputFiles()]
    assert stager(first_df.filter("id > 0")).count() == 2
    assert not any(file.exists() for file in files)
