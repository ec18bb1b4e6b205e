"""Seeded sampling using equi-joins: a pool is indexed once, and each row joins to it on a random index."""

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, explode, least, lit, sequence

from airside.functions.draws import SeededRandom
from airside.operators.joins import lookup, get_shuffle_partitions
from airside.operators.ordered import OrderedGroups
from airside.operators.ranking import top_n_rows

EXPANSION_CHUNK_SIZE = 10_000

_INDEX_COLUMN = "_pool_index"
_NUM_STRIDES = 64
_STRIDE_LIMIT = 2**20


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, indexed from 1. Rows with a null, zero or negative count are dropped.

    Counts are split into chunks and repartitioned first, so a very large count is expanded by multiple tasks.
    """
    total = col(count_col).cast("long")
    chunk_start = col("_first")
    chunks = df.filter(total > 0).withColumn(
        "_first", explode(sequence(lit(1), total, lit(EXPANSION_CHUNK_SIZE)))
    )
    repartitioned = chunks.repartition(get_shuffle_partitions(df), *chunks.columns)
    indices = sequence(
        chunk_start, least(total, chunk_start + EXPANSION_CHUNK_SIZE - 1)
    )
    return repartitioned.withColumn(index_col, explode(indices)).drop("_first")


def sample_exact(
    df: DataFrame, key: Sequence[str], size: int, seed: int, position_col: str
) -> DataFrame:
    """Sample exactly ``size`` rows, or all rows if there are fewer, numbered in sampling order."""
    return top_n_rows(
        df, [SeededRandom(seed, *key).bits("sample"), *key], size, position_col
    )


class SamplingPool:
    """A population to sample from. Members must be unique by ``key`` and are indexed from 0 in seeded random order."""

    def __init__(self, members: DataFrame, key: Sequence[str], seed: int):
        randomized = members.withColumn(
            _INDEX_COLUMN, SeededRandom(seed, *key).bits("pool order")
        )
        ordered = OrderedGroups(randomized, [], [_INDEX_COLUMN, *key])
        self._members = ordered.numbered(_INDEX_COLUMN, start=0)
        self._seed = seed
        self.size = ordered.size

    def numbered(self, index_col: str) -> DataFrame:
        """Return the members with their pool index in ``index_col``."""
        return self._members.withColumnRenamed(_INDEX_COLUMN, index_col)

    def draw_one(self, df: DataFrame, rng: SeededRandom, purpose: str) -> DataFrame:
        """Join each row to one member sampled with replacement. Member columns are null if the pool is empty."""
        return _lookup_by_index(
            df, rng.below(purpose, max(self.size, 1)), self._members
        )

    def draw_pair(
        self,
        df: DataFrame,
        rng: SeededRandom,
        column: str,
        output_cols: tuple[str, str],
    ) -> DataFrame:
        """Add ``column`` from two distinct sampled members to each row, or nulls if the pool has fewer than two."""
        first_index = second_index = lit(None).cast("long")
        if self.size >= 2:
            first_index = rng.below(output_cols[0], self.size)
            second_index = (
                first_index + 1 + rng.below(output_cols[1], self.size - 1)
            ) % self.size
        for name, index in zip(output_cols, (first_index, second_index)):
            df = _lookup_by_index(
                df, index, self._members.select(_INDEX_COLUMN, col(column).alias(name))
            )
        return df

    def draw_distinct(
        self, df: DataFrame, rng: SeededRandom, count_col: str, position_col: str
    ) -> DataFrame:
        """Sample ``count_col`` distinct members per row, up to the pool size, with one output row per position.

        The pool is split into one stratum per position and each position samples from its own stratum,
        so no member repeats. A per-row rotation and stride then permute the pool, which makes every
        member equally likely at every position. Cost scales with the output size, not rows times pool size.
        """
        pool_size = max(self.size, 1)
        sample_size = col("_wanted")
        capped = df.filter(col(count_col) > 0).withColumn(
            "_wanted", least(col(count_col), lit(self.size))
        )
        stratum_start = call_function(
            "div", (col(position_col) - 1) * pool_size, sample_size
        )
        stratum_end = call_function("div", col(position_col) * pool_size, sample_size)
        offset = SeededRandom(rng.seed, *rng.key, position_col).below(
            "member", stratum_end - stratum_start
        )
        stride = lit(self._strides(pool_size))[rng.below("stride", _NUM_STRIDES)]
        index = (
            (stratum_start + offset) * stride + rng.below("rotation", pool_size)
        ) % pool_size
        return _lookup_by_index(
            repeat_rows(capped, "_wanted", position_col), index, self._members
        ).drop("_wanted")

    def _strides(self, pool_size: int) -> list[int]:
        """Generate multipliers that are coprime with the pool size, so each one permutes the indices."""
        rng, strides = random.Random(self._seed), []
        while len(strides) < _NUM_STRIDES:
            candidate = rng.randrange(1, _STRIDE_LIMIT)
            if math.gcd(candidate, pool_size) == 1:
                strides.append(candidate)
        return strides


def _lookup_by_index(df: DataFrame, index: Column, members: DataFrame) -> DataFrame:
    return lookup(
        df.withColumn(_INDEX_COLUMN, index), members, _INDEX_COLUMN, "left"
    ).drop(_INDEX_COLUMN)
