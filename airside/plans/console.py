"""SQL console for running ad hoc Spark SQL statements against a dataset's tables."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airside.model import ENTITIES, Entity
from airside.operators.constraints import ConstraintViolation
from airside.operators.loading import LOADED, load_all_or_none
from airside.plans.maintenance import delete_from
from airside.scratch import checkpoint
from airside.sources.dataset import is_store_table, read_table, list_tables
from airside.sources.store import Store
from airside.sources.tables import ConcurrentWriteError

INSERT_PATTERN = re.compile(
    r"(?is)INSERT\s+INTO\s+`?(\w+)\b`?\s*(?:\(([\w\s,`]+)\))?\s*((?:VALUES|SELECT|WITH)\b.*)"
)
DELETE_PATTERN = re.compile(r"(?is)DELETE\s+FROM\s+`?(\w+)`?(?:\s+WHERE\b(.+))?\s*")
METADATA_QUERY_PATTERN = re.compile(r"(?i)(SHOW|DESC|DESCRIBE)\b")
SCRIPT_LOG_SCHEMA = (
    "statement_no int, ok boolean, error string, rows_changed long, rows_after long"
)

IRREGULAR_HUB_DEPARTURES_FILTER = "departure_airport = 'SYD' AND (flight_status = 'Delayed' OR arrival_time <= departure_time)"

BUSY_AIRPORTS_SQL = """
WITH operated AS (
    SELECT f.departure_airport, f.destination_airport, a.airline_name
    FROM (SELECT DISTINCT flight_id, aircraft_id, departure_airport, destination_airport FROM flights) f
    LEFT JOIN aircraft a ON a.aircraft_id = f.aircraft_id
), movement AS (
    SELECT departure_airport AS airport, 1 AS departure, 0 AS arrival, airline_name FROM operated
    UNION ALL
    SELECT destination_airport, 0, 1, airline_name FROM operated
), per_airport AS (
    SELECT airport, sum(departure) AS departures, sum(arrival) AS arrivals, count(*) AS movements,
           count(DISTINCT airline_name) AS airlines
    FROM movement
    WHERE airport IS NOT NULL
    GROUP BY airport
)
SELECT * FROM per_airport WHERE movements > (SELECT avg(movements) FROM per_airport)
"""

AIRLINE_OVERVIEW_SQL = """
WITH fleet AS (
    SELECT airline_name, count(*) AS aircraft, sum(seats_qty) AS seats
    FROM aircraft LEFT JOIN airplane_models USING (model_id)
    GROUP BY airline_name
), traffic AS (
    SELECT airline_name, count(*) AS flights, sum(tickets) AS tickets, count(DISTINCT country) AS countries
    FROM (SELECT DISTINCT flight_id, aircraft_id, destination_airport AS iata_code FROM flights)
    JOIN aircraft USING (aircraft_id)
    LEFT JOIN (SELECT flight_id, count(*) AS tickets FROM tickets GROUP BY flight_id) USING (flight_id)
    LEFT JOIN (SELECT iata_code, min(iso_country) AS country FROM airport_codes GROUP BY iata_code) USING (iata_code)
    GROUP BY airline_name
), workforce AS (
    SELECT airline_name, count(*) AS employees
    FROM (SELECT DISTINCT passport_no, citizenship, airline_name FROM staff) s
    WHERE EXISTS (SELECT 1 FROM people p WHERE p.passport_no = s.passport_no AND p.citizenship = s.citizenship)
    GROUP BY airline_name
)
SELECT airline_name, aircraft, seats, flights, tickets, countries, employees
FROM airlines
LEFT JOIN fleet USING (airline_name)
LEFT JOIN traffic USING (airline_name)
LEFT JOIN workforce USING (airline_name)
"""


@dataclass(frozen=True)
class StatementResult:
    """The outcome of a statement: a result DataFrame on success, or an error message on failure."""

    rows: DataFrame | None = None
    error: str | None = None
    rows_changed: int = 0


class UnsupportedStatementError(Exception):
    """Raised for a statement that the console does not support."""


class SqlConsole:
    """Runs SQL against a dataset's or a store's tables, registered as temporary views.

    Queries run unmodified. On a store, ``INSERT INTO`` and ``DELETE FROM`` are atomic, enforce the table's constraints
    and return the affected row count. Any other command that could write is rejected.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self._data_dir = spark, data_dir
        self._parser = spark._jsparkSession.sessionState().sqlParser()
        for name in list_tables(spark, data_dir):
            self._register(name)

    def run(
        self, statement: str, parameters: Mapping[str, object] | None = None
    ) -> StatementResult:
        """Run a statement, binding any ``:name`` parameters.

        The result is eagerly materialized on the cluster, so row-level runtime errors are also reported.
        """
        statement = _strip_statement(statement)
        parameters = parameters and dict(parameters)
        try:
            if insert_match := INSERT_PATTERN.fullmatch(statement):
                return self._insert(*insert_match.groups(), parameters)
            if delete_match := DELETE_PATTERN.fullmatch(statement):
                return self._delete(*delete_match.groups("true"), parameters)
            return StatementResult(rows=checkpoint(self._query(statement, parameters)))
        except (
            PySparkException,
            UnsupportedStatementError,
            ConstraintViolation,
            ConcurrentWriteError,
        ) as exc:
            return StatementResult(error=str(exc))
        except Py4JJavaError as exc:
            return StatementResult(error=exc.java_exception.getMessage())

    def run_script(self, statements: Iterable[str]) -> DataFrame:
        """Run statements in order, continuing on error, and return one log row per statement.

        ``rows_after`` is the target table's row count, re-read after an INSERT or DELETE; otherwise it is null.
        """
        log_rows = []
        for statement_no, statement in enumerate(map(_strip_statement, statements), 1):
            result = self.run(statement)
            dml_match = INSERT_PATTERN.fullmatch(statement) or DELETE_PATTERN.fullmatch(
                statement
            )
            table_exists = dml_match and dml_match[1].lower() in list_tables(
                self.spark, self._data_dir
            )
            row_count = (
                read_table(self.spark, self._data_dir, dml_match[1].lower()).count()
                if table_exists
                else None
            )
            log_rows.append(
                (
                    statement_no,
                    result.error is None,
                    result.error,
                    result.rows_changed,
                    row_count,
                )
            )
        return self.spark.createDataFrame(log_rows, SCRIPT_LOG_SCHEMA)

    def _query(self, statement: str, parameters: dict | None) -> DataFrame:
        """Run a read-only statement. Spark executes commands eagerly, so validate it with the parser first."""
        self._parser.parsePlan(statement)
        if not METADATA_QUERY_PATTERN.match(statement):
            try:
                self._parser.parseQuery(statement)
            except ParseException:
                raise UnsupportedStatementError(
                    "The console runs queries, SHOW, DESCRIBE, INSERT INTO and DELETE FROM only"
                ) from None
        return self.spark.sql(statement, parameters)

    def _insert(
        self,
        table: str,
        columns: str | None,
        source_query: str,
        parameters: dict | None,
    ) -> StatementResult:
        entity = self._stored(table)
        source_df = self._query(source_query, parameters)
        column_names = (
            [name.strip().strip("`").lower() for name in columns.split(",")]
            if columns
            else list(entity.columns)
        )
        if len(column_names) != len(source_df.columns) or len(
            entity.columns.keys() & column_names
        ) != len(column_names):
            raise UnsupportedStatementError(
                f"Name one column of {entity.name} for each value, from {', '.join(entity.columns)}"
            )
        string_df = source_df.toDF(*column_names).select(
            *(col(name).cast("string") for name in column_names)
        )
        return self._changed(
            entity,
            LOADED,
            load_all_or_none(Store(self.spark, self._data_dir), entity, string_df),
        )

    def _delete(
        self, table: str, condition: str, parameters: dict | None
    ) -> StatementResult:
        entity = self._stored(table)
        counts = delete_from(
            Store(self.spark, self._data_dir),
            entity,
            condition,
            parameters,
            all_or_none=True,
        )
        return self._changed(entity, "deleted", counts["deleted"])

    def _stored(self, table: str) -> Entity:
        if table.lower() not in ENTITIES or not is_store_table(
            self.spark, self._data_dir, table.lower()
        ):
            raise UnsupportedStatementError(
                f"{table} is no table of a store; a dataset's own files are read-only"
            )
        return ENTITIES[table.lower()]

    def _changed(self, entity: Entity, outcome: str, row_count: int) -> StatementResult:
        self._register(entity.name)
        return StatementResult(
            self.spark.sql(
                "SELECT ? AS outcome, bigint(?) AS rows", [outcome, row_count]
            ),
            rows_changed=row_count,
        )

    def _register(self, name: str) -> None:
        read_table(self.spark, self._data_dir, name).createOrReplaceTempView(name)


def _strip_statement(statement: str) -> str:
    return statement.strip().rstrip(";")


def sql_console(
    spark: SparkSession, data_dir: str, statement: str = AIRLINE_OVERVIEW_SQL
) -> DataFrame:
    """Run a SQL statement and return its result, or a single ``error`` row. Defaults to a per-airline summary."""
    result = SqlConsole(spark, data_dir).run(statement)
    return (
        result.rows
        if result.error is None
        else spark.sql("SELECT :message AS error", {"message": result.error})
    )


def sql_console_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved report of airports with an above-average number of movements."""
    return sql_console(spark, data_dir, BUSY_AIRPORTS_SQL)


def view_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "flights",
    condition: str = IRREGULAR_HUB_DEPARTURES_FILTER,
) -> DataFrame:
    """Return all columns of a table, filtered by a SQL condition."""
    return read_table(spark, data_dir, table).filter(condition)
