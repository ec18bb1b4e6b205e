"""Hash partitioning by key, with a partition count that scales with the row count.

Rows per task, and therefore task memory, stay constant as the tables grow. Co-partitioned DataFrames are grouped
and joined without reshuffling, so several operations on the same key cost one shuffle.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, when, xxhash64

from airside.operators.joins import (
    HOT_KEY_THRESHOLD,
    SALTS_PER_PARTITION,
    find_hot_keys,
    union_all,
)
from airside.scratch import BucketedStager

ROWS_PER_TASK = 500_000

_SALT_COLUMN = "_share"


def estimate_task_count(*tables: DataFrame) -> int:
    """Estimate the tasks needed for the tables' combined rows. Triggers a count, so pass materialized tables."""
    row_count = union_all(table.select() for table in tables).count()
    return max(
        tables[0].sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / ROWS_PER_TASK),
    )


@dataclass(frozen=True)
class Partitioning:
    """Hash partitioning by key, with the ``hot`` keys from ``find_hot_keys`` salted across all partitions.

    If ``hot_by`` is set, hot keys are identified by that subset of the key columns. Partitioning never affects results.
    """

    key: Sequence[str]
    tasks: int
    hot: Sequence[int] = ()
    hot_by: Sequence[str] = ()

    @classmethod
    def sampled(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        num_tasks: int,
        hot_by: Sequence[str] = (),
    ) -> "Partitioning":
        """Sample the rows and build a partitioning that salts every key large enough to fill a partition."""
        return cls(
            key,
            num_tasks,
            find_hot_keys(rows, hot_by or key, min(HOT_KEY_THRESHOLD, 1 / num_tasks)),
            hot_by,
        )

    @property
    def columns(self) -> list[str]:
        """The partitioning columns: the key, plus the salt if there are hot keys."""
        return [*self.key, _SALT_COLUMN] if self.hot else list(self.key)

    @property
    def is_hot(self) -> Column:
        """A predicate that is true for rows with a hot key."""
        return xxhash64(*(self.hot_by or self.key)).isin(list(self.hot))

    def unsalted(self) -> "Partitioning":
        """Return this partitioning without salting, for tables with few rows per key."""
        return Partitioning(self.key, self.tasks)

    def deal(self, rows: DataFrame, spread_by: Sequence[str] = ()) -> DataFrame:
        """Repartition by key, salting hot keys with a hash of ``spread_by`` (all columns by default)."""
        return self._send(
            rows, pmod(xxhash64(*(spread_by or rows.columns)), self._salts())
        )

    def copy(self, rows: DataFrame) -> DataFrame:
        """Repartition by key, replicating each row for every salt value of its key."""
        return self._send(rows, explode(sequence(lit(0), self._salts() - 1)))

    def lookup(
        self, partitioned: DataFrame, dimension: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run an inner, left, semi or anti join on the key, shuffling only the dimension. Key types must match."""
        return partitioned.join(self.copy(dimension), self.columns, how).drop(
            _SALT_COLUMN
        )

    def aggregate(
        self, rows: DataFrame, agg_func: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``agg_func``, which must group by at least the key. Hot keys are pre-aggregated before the shuffle."""
        if not self.hot:
            return agg_func(self.deal(rows))
        non_hot_rows = self.unsalted().deal(rows.filter(~self.is_hot))
        return agg_func(non_hot_rows).unionByName(agg_func(rows.filter(self.is_hot)))

    def new_stage(self) -> BucketedStager:
        """Create an empty bucketed stager that preserves the partitioning from ``deal`` or ``copy``."""
        return BucketedStager(self.columns, self.tasks)

    def stage(self, partitioned: DataFrame) -> DataFrame:
        """Materialize partitioned rows so later operations on the key can reuse them without a shuffle."""
        return self.new_stage().add(partitioned)

    def _salts(self) -> Column:
        return (
            when(self.is_hot, SALTS_PER_PARTITION * self.tasks)
            .otherwise(1)
            .cast("long")
        )

    def _send(self, rows: DataFrame, salt: Column) -> DataFrame:
        return (rows.withColumn(_SALT_COLUMN, salt) if self.hot else rows).repartition(
            self.tasks, *self.columns
        )
