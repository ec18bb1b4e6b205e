"""Skew-aware joins that distribute hot keys across tasks, and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from airside.functions.columns import all_of, all_not_null

HOT_KEY_THRESHOLD = 0.02
HOT_KEY_SAMPLE_FRACTION = 0.02
SALTS_PER_PARTITION = 4

_SALT_COLUMN = "_salt"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns using null-safe equality. The left side's key columns are kept."""
    aliases = {name: f"_right_{name}" for name in _normalize_join_keys(on)}
    condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def find_hot_keys(
    df: DataFrame, on: str | Sequence[str], threshold: float = HOT_KEY_THRESHOLD
) -> list[int]:
    """Return hashes of the keys found in at least a ``threshold`` fraction of sampled rows (at most 50 by default).

    This scans the key columns, so call it on a stored table rather than on a join result.
    """
    sampled = df.select(xxhash64(*_normalize_join_keys(on)).alias("key")).sample(
        HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    counts = dict(
        sampled.rollup("key")
        .count()
        .orderBy(desc("count"))
        .take(int(1 / threshold) + 1)
    )
    total = counts.pop(None, 0)
    return [key for key, count in counts.items() if count >= threshold * total]


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: Sequence[int] = (),
    spread_by: Sequence[str] = (),
    hot_by: Sequence[str] = (),
) -> DataFrame:
    """Equi-join (inner, left, semi or anti) a possibly heavily skewed fact table to a dimension.

    Spark broadcasts the dimension if it is small enough. Otherwise skew is handled in two ways:

    * Fact rows with ``hot`` keys, from ``find_hot_keys``, are salted across all partitions, and only those keys'
      dimension rows are replicated. The salt hashes the ``spread_by`` columns, by default all. With ``hot_by``, hot
      keys are identified by a subset of the join key, such as a seat's flight. None of this changes the result.
    * Adaptive query execution splits any partition that is still too large. This requires that both sides come
      directly from a shuffle and that nothing downstream relies on the join's partitioning. A dimension just
      deduplicated on the key would prevent it, so the null-safe comparison gives the join its own shuffle keys. Null
      keys still never match, because they are filtered out of the dimension first.
    """
    on = _normalize_join_keys(on)
    dimension = dimension.filter(all_not_null(*on))
    if how in ("inner", "left_semi"):
        facts = facts.filter(all_not_null(*on))
    if not hot:
        return join_null_safe(facts, dimension, on, how)

    # Cast keys to the fact table's types before hashing so that both sides agree on which rows are hot.
    key_hash = xxhash64(
        *(col(name).try_cast(facts.schema[name].dataType) for name in hot_by or on)
    )
    num_salts = when(
        key_hash.isin(list(hot)), SALTS_PER_PARTITION * get_shuffle_partitions(facts)
    ).otherwise(1)
    salted_facts = facts.withColumn(
        _SALT_COLUMN, pmod(F.hash(*(spread_by or facts.columns)), num_salts)
    )
    replicated_dimension = dimension.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return join_null_safe(
        salted_facts, replicated_dimension, [*on, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)


def flag_matches(
    facts: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    flag_column: str,
    hot: Sequence[int] = (),
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``lookup_df``, without duplicating rows."""
    keys = (
        lookup_df.select(_normalize_join_keys(on))
        .distinct()
        .withColumn(flag_column, lit(True))
    )
    return lookup(facts, keys, on, "left", hot).withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def labels(spark: SparkSession, column: str, values: Iterable[str]) -> DataFrame:
    """Return one row per value. Union it with the data before grouping by ``column`` to include empty groups."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )


def count_rows_by(key: str, **tables: DataFrame) -> DataFrame:
    """Count rows per ``key`` value found in any table, including null, with one count column per table."""
    tagged = union_all(
        df.select(key, lit(name).alias("_table")) for name, df in tables.items()
    )
    return tagged.groupBy(key).agg(
        *(count_if(col("_table") == name).alias(name) for name in tables)
    )
