"""Row numbering and running aggregates over groups of any size.

A window function sends each group to one task, which does not scale when a group holds a large share of the
rows or there is no grouping key. Here the rows are instead range-partitioned by group and sort order into evenly
sized *slices*, so a large group spans several. Each slice is scanned independently and then combined with a
one-row aggregate of the preceding slices.
"""

import json
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    from_json,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from airside.functions.columns import ColumnOrName, to_column
from airside.operators.joins import join_null_safe
from airside.scratch import stage

_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_position"

# monotonically_increasing_id stores the row's offset within its partition in the low 33 bits.
_SLICE_OFFSET_MASK = 2**33 - 1


class RunningAggregate(NamedTuple):
    """An associative aggregate over a group's rows, up to either the current or the previous row."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return the cumulative sum, including the current row. Nulls count as 0."""
    return RunningAggregate(
        zeroifnull(value), F.sum, lambda local, prefix: local + zeroifnull(prefix)
    )


def running_count() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum non-null value up to and including the current row."""
    return RunningAggregate(to_column(value), F.max, greatest)


def preceding_max(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum non-null value before the current row."""
    return RunningAggregate(to_column(value), F.max, greatest, last_row=-1)


def previous_row(*columns: str) -> RunningAggregate:
    """Return the previous row's ``columns`` as a struct, like ``lag``. Null for a group's first row."""
    return preceding_max(struct(_SLICE_COLUMN, _POSITION_COLUMN, *columns))


class OrderedGroups:
    """Rows sorted by group and then by a sort key that must be unique within each group.

    Slice boundaries come from sampling, so the sorted rows are staged on construction to ensure that every later
    read and every retry sees the same slices.
    """

    def __init__(
        self, rows: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName]
    ):
        self._group = list(group_by)
        sorted_df = rows.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
            *group_by, *order_by
        )
        position = monotonically_increasing_id().bitwiseAND(_SLICE_OFFSET_MASK)
        self._rows = stage(
            sorted_df.withColumns(
                {_SLICE_COLUMN: spark_partition_id(), _POSITION_COLUMN: position}
            )
        )

    @property
    def size(self) -> int:
        """The number of rows."""
        return self._offsets[-1]

    def numbered(self, output_column: str, start: int = 1) -> DataFrame:
        """Assign consecutive row numbers across all groups, without an additional shuffle."""
        offsets = from_json(lit(json.dumps(self._offsets)), "array<long>")
        return self._rows.withColumn(
            output_column, offsets[col(_SLICE_COLUMN)] + col(_POSITION_COLUMN) + start
        ).drop(_SLICE_COLUMN, _POSITION_COLUMN)

    def scan(self, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column for each running aggregate."""
        return self._scan(
            self._by_slice, aggregates, self._carried(self._spanning, aggregates)
        ).drop(_SLICE_COLUMN, _POSITION_COLUMN)

    def runs(
        self,
        output_column: str,
        lag_columns: Sequence[str],
        is_same_run: Callable[[Column], Column],
    ) -> DataFrame:
        """Number each group's runs of consecutive rows from 1 (gaps and islands).

        ``is_same_run`` receives the previous row's ``lag_columns`` as a struct and returns whether the current
        row belongs to the same run.
        """
        previous = col("_before")
        lag_aggregates = {"_before": previous_row(*lag_columns)}
        run_aggregates = {
            output_column: running_sum(
                when(previous.isNotNull() & is_same_run(previous), 0).otherwise(1)
            )
        }
        lag_prefixes = self._carried(self._spanning, lag_aggregates)
        run_prefixes = self._carried(
            self._scan(self._spanning, lag_aggregates, lag_prefixes), run_aggregates
        )
        lagged = self._scan(self._by_slice, lag_aggregates, lag_prefixes)
        return self._scan(lagged, run_aggregates, run_prefixes).drop(
            "_before", _SLICE_COLUMN, _POSITION_COLUMN
        )

    @cached_property
    def _offsets(self) -> list[int]:
        """The starting row offset of each slice, followed by the total row count."""
        sizes = dict(self._rows.groupBy(_SLICE_COLUMN).count().collect())
        return list(
            accumulate(
                (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
                initial=0,
            )
        )

    @property
    def _by_slice(self) -> DataFrame:
        """The rows with one partition per slice. Hash partitioning would distribute the slices unevenly."""
        return self._rows.repartitionById(
            len(self._rows.inputFiles()), col(_SLICE_COLUMN)
        )

    @property
    def _spanning(self) -> DataFrame:
        """The rows of groups that may span slices: those at the start of a slice, so at most one group per slice."""
        if not self._group:
            return self._rows
        boundary_groups = self._rows.filter(
            (col(_POSITION_COLUMN) == 0) & (col(_SLICE_COLUMN) > 0)
        ).select(self._group)
        return join_null_safe(
            self._rows, broadcast(boundary_groups), self._group, "left_semi"
        )

    def _carried(
        self, spanning_rows: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Return one row per slice that a group continues into, with the group's aggregates over preceding slices."""
        partials = spanning_rows.groupBy(_SLICE_COLUMN, *self._group).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        window = (
            Window.partitionBy(*self._group)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        totals = struct(
            *(
                agg.aggregate(name).over(window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        prefix = when(count(_SLICE_COLUMN).over(window) > 0, totals)
        return partials.select(
            _SLICE_COLUMN, *self._group, prefix.alias("_carried")
        ).filter(isnotnull("_carried"))

    def _scan(
        self,
        rows: DataFrame,
        aggregates: dict[str, RunningAggregate],
        prefixes: DataFrame,
    ) -> DataFrame:
        partition_keys = [_SLICE_COLUMN, *self._group]
        slice_window = Window.partitionBy(*partition_keys).orderBy(_POSITION_COLUMN)
        local_columns, combined_columns = {}, {}
        for name, agg in aggregates.items():
            running_window = slice_window.rowsBetween(
                Window.unboundedPreceding, agg.last_row
            )
            local_columns[name] = agg.aggregate(agg.value).over(running_window)
            combined_columns[name] = agg.combine(col(name), col("_carried")[name])
        joined = join_null_safe(
            rows.withColumns(local_columns), broadcast(prefixes), partition_keys, "left"
        )
        return joined.withColumns(combined_columns).drop("_carried")


def number_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], output_column: str
) -> DataFrame:
    """Number all rows 1..N in the given order."""
    return OrderedGroups(rows, [], order_by).numbered(output_column)
