"""Read and write relational database tables over JDBC with a bounded number of connections."""

import string
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime
from itertools import pairwise, product
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airside.reporting import log_metrics
from airside.scratch import new_scratch_path, runs_in_one_process

SETTING_PREFIX = "spark.airside.jdbc"
DEFAULT_CONNECTIONS = 8
JDBC_BATCH_SIZE = 10_000
MAX_INSERT_ATTEMPTS = 3
# CLOB columns must be cast to this type before they can be compared.
MAX_VARCHAR_TYPE = "VARCHAR(32672)"

# Default mapping from Spark types to SQL column types, followed by per-database overrides.
COMMON_TYPES = {
    "string": "TEXT",
    "bounded string": "VARCHAR({})",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}
TYPES_BY_DATABASE = {
    "derby": {"string": "CLOB"},
    "mysql": {
        "string": "LONGTEXT",
        "bounded string": "VARCHAR({}) BINARY",
        "timestamp_ntz": "DATETIME(6)",
    },
}
# Derby measures string length in UTF-16 code units, and one character can take two.
UNITS_PER_CHARACTER = {"derby": 2}


@dataclass(frozen=True)
class DatabaseTable:
    """A database table and its JDBC connection settings."""

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    login: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    @classmethod
    def configured(
        cls, spark: SparkSession, role: str, embedded_dir: str | None = None
    ) -> "DatabaseTable":
        """Return the table configured for ``role`` in the session's ``spark.airside.jdbc.*`` settings.

        The settings are ``url``, ``user``, ``password``, ``connections`` and ``table.<role>``. Without a URL, a
        single-process session falls back to an embedded Derby database in ``embedded_dir`` or a new scratch directory.
        """

        def get_setting(name: str, default: str | None = None) -> str | None:
            return spark.conf.get(f"{SETTING_PREFIX}.{name}", default)

        return cls(
            spark,
            url=get_setting("url")
            or _embedded_url(
                spark, embedded_dir or new_scratch_path(spark, "database")
            ),
            name=get_setting(f"table.{role}", role),
            login={
                name: value
                for name in ("user", "password")
                if (value := get_setting(name)) is not None
            },
            connections=int(get_setting("connections", str(DEFAULT_CONNECTIONS))),
        )

    def create_if_absent(
        self,
        columns: Mapping[str, str],
        key: Sequence[str] = (),
        lengths: Mapping[str, int] | None = None,
        parents: Mapping[str, "DatabaseTable"] | None = None,
    ) -> None:
        """Create the table if it does not exist.

        String columns are unbounded unless listed in ``lengths``, which is required for those in the primary key.
        ``parents`` maps each foreign key column to the table it references, where the key has the same name.
        """
        dialect = self.url.split(":")[1]
        types = COMMON_TYPES | TYPES_BY_DATABASE.get(dialect, {})
        units = UNITS_PER_CHARACTER.get(dialect, 1)
        varchars = {
            name: types["bounded string"].format(units * length)
            for name, length in (lengths or {}).items()
        }
        with self._statement() as statement:
            if self._exists(statement):
                return
            quoted = {name: _quote_identifier(statement, name) for name in columns}
            definitions = [
                f"{quoted[name]} {varchars.get(name) or types[dtype]}{' NOT NULL' if name in key else ''}"
                for name, dtype in columns.items()
            ]
            if key:
                definitions.append(
                    f"PRIMARY KEY ({', '.join(quoted[name] for name in key)})"
                )
            for name, parent in (parents or {}).items():
                definitions.append(
                    f"FOREIGN KEY ({quoted[name]}) REFERENCES {parent.name} ({quoted[name]})"
                )
            statement.executeUpdate(
                f"CREATE TABLE {self.name} ({', '.join(definitions)})"
            )

    def read(self, predicates: Sequence[str] | None = None) -> DataFrame:
        """Read the table with one partition per SQL predicate. The predicates must not overlap."""
        options = {
            **self.login,
            "fetchsize": str(JDBC_BATCH_SIZE),
            "preferTimestampNTZ": "true",
        }
        return self.spark.read.jdbc(
            self.url,
            self.name,
            predicates=predicates and list(predicates),
            properties=options,
        )

    def append(self, rows: DataFrame, sort_columns: Sequence[str]) -> None:
        """Insert the rows. Each connection writes one sorted range to avoid contention on index pages."""
        sorted_df = rows.repartitionByRange(
            self.connections, *sort_columns
        ).sortWithinPartitions(*sort_columns)
        options = {**self.login, "batchsize": str(JDBC_BATCH_SIZE)}
        sorted_df.write.jdbc(self.url, self.name, mode="append", properties=options)

    def insert_new(
        self, rows: DataFrame, key: Sequence[str], predicates: Sequence[str]
    ) -> None:
        """Insert the rows whose key is not among the existing rows selected by ``predicates``.

        ``rows`` must be unique on ``key``. Tasks commit independently, so a task retried after committing hits
        duplicate keys. The insert is then retried with the anti join recomputed against the current table contents.
        """
        for attempt in range(1, MAX_INSERT_ATTEMPTS + 1):
            new_df = rows.join(
                self.read(predicates).select(*key), list(key), "left_anti"
            ).select(rows.columns)
            try:
                self.append(new_df, key)
                return
            except (Py4JJavaError, PySparkException):
                if attempt == MAX_INSERT_ATTEMPTS:
                    raise
                log_metrics(
                    "database insert interrupted", table=self.name, attempt=attempt
                )

    def update(self, rows: DataFrame, key: str, length: int) -> None:
        """Update existing rows with the values in ``rows`` in a single transaction.

        ``rows`` must be unique on ``key``, a string column of at most ``length`` characters.
        """
        with self._companion(
            rows, key, length
        ) as staging, self._statement() as statement:
            quoted_key = _quote_identifier(statement, key)
            from_clause = f"FROM {staging.name} changed WHERE changed.{quoted_key} = {self.name}.{quoted_key}"
            value_columns = [
                _quote_identifier(statement, column)
                for column in rows.columns
                if column != key
            ]
            assignments = ", ".join(
                f"{column} = (SELECT changed.{column} {from_clause})"
                for column in value_columns
            )
            key_filter = f"{quoted_key} IN (SELECT {quoted_key} FROM {staging.name})"
            statement.executeUpdate(
                f"UPDATE {self.name} SET {assignments} WHERE {key_filter}"
            )

    def bounds(self, column: str) -> tuple[int, int]:
        """Return the minimum and maximum of an integer column, or ``(0, 0)`` if the table is empty."""
        with self._statement() as statement:
            name = _quote_identifier(statement, column)
            result = statement.executeQuery(
                f"SELECT MIN({name}), MAX({name}) FROM {self.name}"
            )
            result.next()
            return result.getLong(1), result.getLong(2)

    def number_parts(self, column: str, low: int, high: int) -> list[str]:
        """Build predicates that split the inclusive integer range ``[low, high]`` across the connections."""
        boundaries = {
            low + (high + 1 - low) * i // self.connections
            for i in range(self.connections + 1)
        }
        return self._between(column, [str(boundary) for boundary in sorted(boundaries)])

    def time_parts(self, column: str, start: datetime, end: datetime) -> list[str]:
        """Build predicates that split the time range ``[start, end)`` across the connections."""
        boundaries = [
            start + (end - start) * i / self.connections
            for i in range(self.connections + 1)
        ]
        return self._between(
            column, [f"{{ts '{boundary.isoformat(' ')}'}}" for boundary in boundaries]
        )

    def text_parts(self, column: str) -> list[str]:
        """Build predicates that split all non-null strings at two-letter boundaries.

        These boundaries sort in the same order under every collation.
        """
        prefixes = ["".join(pair) for pair in product(string.ascii_uppercase, repeat=2)]
        boundaries = {
            prefixes[len(prefixes) * i // self.connections]
            for i in range(1, self.connections)
        }
        return self._between(
            column, [None, *(f"'{boundary}'" for boundary in sorted(boundaries)), None]
        )

    def all_parts(self, column: str) -> list[str]:
        """Build ``text_parts`` predicates that cover every row by including nulls in the first partition."""
        first, *others = self.text_parts(column)
        with self._statement() as statement:
            return [
                f"({first} OR {_quote_identifier(statement, column)} IS NULL)",
                *others,
            ]

    @contextmanager
    def parts_among(self, keys_df: DataFrame, length: int) -> Iterator[list[str]]:
        """Yield ``text_parts`` predicates restricted to the values in the single-column ``keys_df``.

        The values must be at most ``length`` characters long. They are loaded into a staging table for the duration
        of the context so that the database can use its index.
        """
        (column,) = keys_df.columns
        with self._companion(keys_df.distinct(), column, length) as staging:
            with self._statement() as statement:
                name = _quote_identifier(statement, column)
            yield [
                f"{name} IN (SELECT {name} FROM {staging.name} WHERE {pred})"
                for pred in staging.text_parts(column)
            ]

    @contextmanager
    def _companion(
        self, rows: DataFrame, key: str, length: int
    ) -> Iterator["DatabaseTable"]:
        """Load the rows into a new staging table in the same database, and drop it on exit."""
        staging = replace(self, name=f"{self.name}_{uuid.uuid4().hex[:16]}")
        staging.create_if_absent(dict(rows.dtypes), [key], {key: length})
        try:
            staging.insert_new(rows, [key], staging.text_parts(key))
            yield staging
        finally:
            with self._statement() as statement:
                statement.executeUpdate(f"DROP TABLE {staging.name}")

    def _between(self, column: str, boundaries: Sequence[str | None]) -> list[str]:
        with self._statement() as statement:
            column_sql = _quote_identifier(statement, column)
            metadata = statement.executeQuery(
                f"SELECT {column_sql} FROM {self.name} WHERE 1 = 0"
            ).getMetaData()
            if metadata.getColumnTypeName(1) == "CLOB":
                column_sql = f"CAST({column_sql} AS {MAX_VARCHAR_TYPE})"
        return [
            " AND ".join(
                [
                    f"{column_sql} >= {low}" if low else "1 = 1",
                    f"{column_sql} < {high}" if high else "1 = 1",
                ]
            )
            for low, high in pairwise(boundaries)
        ]

    def _exists(self, statement: JavaObject) -> bool:
        try:
            statement.executeQuery(f"SELECT 1 FROM {self.name} WHERE 1 = 0").close()
        except Py4JJavaError:
            return False
        return True

    @contextmanager
    def _statement(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.login))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection.createStatement()
        finally:
            connection.close()


def _embedded_url(spark: SparkSession, folder: str) -> str:
    location = urlsplit(folder)
    if not runs_in_one_process(spark) or location.scheme not in ("", "file"):
        raise RuntimeError(
            f"Set {SETTING_PREFIX}.url to a database that every executor can reach"
        )
    return f"jdbc:derby:{location.path};create=true"


def _quote_identifier(statement: JavaObject, column: str) -> str:
    quote = statement.getConnection().getMetaData().getIdentifierQuoteString()
    return f"{quote}{column}{quote}"


def equals_exactly(column: str, text: str) -> Column:
    """Build an exact-match filter, regardless of how the database collation treats case and trailing spaces.

    The prefix filter is pushed down to the database, and Spark compares the remaining values byte for byte.
    """
    return col(column).startswith(text) & (
        col(column).cast("binary") == lit(text).cast("binary")
    )
