"""Top-N row selection, per key or across a whole table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from airside.functions.columns import ColumnOrName
from airside.operators.ordered import number_rows

# Maximum number of rows each task may send to the single final task in top_n_rows.
HEAP_LIMIT = 1_000


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows for each key, ranked from 1.

    Spark applies a small constant rank limit before the shuffle, so a hot key sends only ``n``
    rows from each task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key in the given sort order."""
    return top_per_key(df, key, order_by, 1, "_place").drop("_place")


def top_n_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of the table, ranked from 1. Avoids a full sort when ``n`` is small."""
    if n <= HEAP_LIMIT:
        return (
            df.orderBy(*order_by)
            .limit(n)
            .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
        )
    return (
        number_rows(df, order_by, rank_col)
        .filter(col(rank_col) <= n)
        .withColumn(rank_col, col(rank_col).cast("int"))
    )
