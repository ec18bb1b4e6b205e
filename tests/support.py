"""Helpers for building small test datasets and comparing results against reference SQL."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from airside.sources.dataset import TABLE_SCHEMAS
from airside.sqlspec import expand_subqueries

TABLES = [name for name in TABLE_SCHEMAS if name != "airports"]
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path, table, rows):
    """Write tuples in the table's column order to Parquet. Omitted trailing columns are null."""
    schema = pa.schema(
        (name, ARROW_TYPES[data_type])
        for name, data_type in TABLE_SCHEMAS[table].items()
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_dataset(folder, **tables):
    for name in TABLES:
        write_rows(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def collect_rows(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def to_multiset(rows):
    """Return a multiset of rows for order-independent comparison, rounding floats to nine significant digits."""
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def run_sql(data_dir, query):
    """Run a DuckDB query against a dataset and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(expand_subqueries(query))
        return [column[0] for column in result.description], result.fetchall()


def sql_rows(data_dir, query):
    return run_sql(data_dir, query)[1]


def assert_matches_sql(df, data_dir, query):
    columns, rows = run_sql(data_dir, query)
    assert df.columns == columns
    actual = to_multiset(collect_rows(df))
    expected = to_multiset(rows)
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"


def run_checks_concurrently(request, check):
    """Run ``check`` in a thread pool for the ``name`` of each selected test that uses the requesting fixture.

    Small jobs are dominated by Spark latency. Returns futures keyed by name so each test reports its own result.
    """
    names = {
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    }
    with ThreadPoolExecutor(4) as executor:
        return {name: executor.submit(check, name) for name in sorted(names)}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
