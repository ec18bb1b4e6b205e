"""Tests for the SQL console and the CLI."""

import pytest

from airside import catalog, cli
from airside.plans import console, publishing
from airside.sources.dataset import read_table
from tests.support import assert_matches_sql, collect_rows


def test_console_runs_query_across_all_tables(spark, small_dir):
    assert_matches_sql(
        console.sql_console(spark, small_dir), small_dir, console.AIRLINE_OVERVIEW_SQL
    )


def test_console_binds_parameters_and_preserves_duplicate_column_names(
    spark, awkward_dir
):
    statement = (
        "SELECT airline_name AS a, 1 AS a FROM airlines WHERE airline_name = :name"
    )
    result = console.SqlConsole(spark, awkward_dir).run(statement, {"name": "O'Air"})
    assert (result.rows.columns, result.rows.collect(), result.error) == (
        ["a", "a"],
        [("O'Air", 1)],
        None,
    )


@pytest.mark.parametrize(
    ("statement", "message"),
    [
        ("SELEC 1", "PARSE_SYNTAX_ERROR"),
        ("SELECT * FROM hangars", "TABLE_OR_VIEW_NOT_FOUND"),
        ("SELECT raise_error('fails on a row') FROM flights", "fails on a row"),
    ],
)
def test_console_returns_error_for_failed_query(spark, awkward_dir, statement, message):
    assert message in console.sql_console(spark, awkward_dir, statement).first().error


@pytest.mark.parametrize(
    "statement", ["INSERT OVERWRITE airlines VALUES ('B', 1)", "DELETE FROM airlines"]
)
def test_console_rejects_writes_that_bypass_constraints(spark, dataset, statement):
    data_dir = dataset(airlines=[("A", 1)])
    assert console.SqlConsole(spark, data_dir).run(statement).error
    assert collect_rows(read_table(spark, data_dir, "airlines")) == [("A", 1)]


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT OVERWRITE DIRECTORY '{}' USING parquet SELECT 1",
        "/* report */ WITH one AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{}' USING parquet SELECT * FROM one",
        "CREATE TABLE copy USING parquet LOCATION '{}' AS SELECT 1",
        "BEGIN INSERT OVERWRITE DIRECTORY '{}' USING parquet SELECT 1; END",
    ],
)
def test_console_rejects_unsupported_write_statements(
    spark, empty_dir, tmp_path, statement
):
    assert (
        "The console runs"
        in console.SqlConsole(spark, empty_dir)
        .run(statement.format(tmp_path / "out"))
        .error
    )
    assert not (tmp_path / "out").exists()


def test_publish_wide_messages_excludes_previously_published_messages(
    spark, dataset, tmp_path
):
    data_dir = dataset(flights=[("QA1", "Boarding")], tickets=[("P1", "AUS", 1, "QA1")])
    publishing.publish_messages(spark, data_dir, str(tmp_path))
    published_df = publishing.publish_wide_messages(spark, data_dir, str(tmp_path))
    assert collect_rows(published_df.drop("payload")) == [
        ("P1", "AUS", 1, "QA1", "Boarding", None)
    ]


def test_view_table_applies_filter_and_rejects_unknown_table(spark, awkward_dir):
    assert collect_rows(
        console.view_table(spark, awkward_dir, "airlines", "aircraft_count < 0")
    ) == [("Grounded", -1)]
    with pytest.raises(ValueError, match="hangars"):
        console.view_table(spark, awkward_dir, "hangars")


def test_every_command_has_help(capsys):
    commands = [["run", name] for name in catalog.discover_jobs()] + [
        ["stream", name] for name in catalog.discover_streams()
    ]
    for command in [[], ["run"], ["stream"], *commands]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*command, "--help"])
        assert "usage: airside" in capsys.readouterr().out
