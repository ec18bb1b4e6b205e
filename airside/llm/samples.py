"""Bounded sampling for training small models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def bounded_sample(
    df: DataFrame, total_rows: int, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` of ``total_rows`` rows by value hash, so the result is independent of partitioning.

    A pre-filter keeps about twice ``max_rows`` rows, so total task output does not grow with the table size.
    """
    row_hash = xxhash64(lit(seed), *df.columns)
    return (
        df.filter(pmod(row_hash, max(total_rows, 1)) < 2 * max_rows)
        .orderBy(row_hash)
        .limit(max_rows)
    )
