"""Helpers for building multi-column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, struct, to_json

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning existing expressions unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical AND."""
    return reduce(operator.and_, conditions)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    return all_of(to_column(column).isNotNull() for column in columns)


def nulls_last(*columns: ColumnOrName) -> list[Column]:
    """Return ascending sort expressions for the columns, with nulls last."""
    return [to_column(column).asc_nulls_last() for column in columns]


def as_json(*columns: ColumnOrName) -> Column:
    """Serialize the columns as a single-line JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
