"""Running aggregates over arbitrarily large ordered groups.

A window function processes each group in a single task. This module samples the data to find oversized
groups and range-partitions them into evenly sized slices. Windows then run within each slice, and the
contribution of the group's other slices is carried in from one partial aggregate per slice. Sampling
only affects load balancing: the result is the same for any slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.operators.columns import compute_once
from shelfgap.operators.joins import join_lookup
from shelfgap.workspace import materialize, default_task_count

# Column holding a row's slice index within its group; null if the group isn't split.
SLICE = "_slice"

# Slices are hash-partitioned across tasks, so each task needs several small ones for an even distribution.
SLICES_PER_TASK = 8
SAMPLES_PER_SLICE = 16


class RunningAggregate(NamedTuple):
    """An input expression, its aggregate function, and a function that merges two partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum, which is 0 over an empty frame."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum, ignoring nulls. For a struct prefixed by the sort key, this is the last row."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum, ignoring nulls. For a struct prefixed by the sort key, this is the first row."""
    return RunningAggregate(value, F.min, F.least)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must be unique within each group."""

    keys: Sequence[str]
    order: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Assign rows to slices for ``before`` and ``after``. The result may be filtered or extended first."""
        df = materialize(df)
        num_slices = SLICES_PER_TASK * default_task_count(df.sparkSession)
        sliced = join_lookup(
            df, F.broadcast(self._cuts(df, num_slices)), self.keys, "left"
        )
        # Binary search, one bit at a time, for the number of boundaries at or before the row.
        sliced = sliced.withColumn("_passed", F.when(F.isnotnull("_cuts"), 0))
        slice_index = F.col("_passed")
        for bit in reversed(range(num_slices.bit_length())):
            probe_index = slice_index + (1 << bit)
            reaches_boundary = F.get("_cuts", probe_index - 1) <= F.struct(*self.order)
            sliced = sliced.withColumn(
                "_passed", F.when(reaches_boundary, probe_index).otherwise(slice_index)
            )
        return compute_once(sliced, **{SLICE: slice_index}).drop("_cuts", "_passed")

    def before(self, sliced: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add columns that aggregate over the preceding rows in each row's group."""
        return self._scan(sliced, aggs, F.asc)

    def after(self, sliced: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add columns that aggregate over the following rows in each row's group."""
        return self._scan(sliced, aggs, F.desc)

    def _cuts(self, df: DataFrame, num_slices: int) -> DataFrame:
        """Return sorted slice boundaries for each large group: about ``num_slices`` in total, for any row count."""
        sample = df.sample(
            min(1.0, num_slices * SAMPLES_PER_SLICE / max(df.count(), 1)), seed=0
        )
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        boundaries = (
            sample.withColumn("_place", row_number)
            .where(F.col("_place") % SAMPLES_PER_SLICE == 0)
            .groupBy(*self.keys)
            .agg(F.sort_array(F.collect_list(F.struct(*self.order))).alias("_cuts"))
        )
        # A local relation keeps the boundaries stable across retries. If it is empty, Catalyst prunes the carry step.
        return df.sparkSession.createDataFrame(boundaries.toArrow(), boundaries.schema)

    def _scan(
        self,
        sliced: DataFrame,
        aggs: Mapping[str, RunningAggregate],
        direction: Callable,
    ) -> DataFrame:
        row_window = (
            Window.partitionBy(SLICE, *self.keys)
            .orderBy(*map(direction, self.order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        partials = sliced.withColumns(
            {
                name: agg.aggregate(agg.value).over(row_window)
                for name, agg in aggs.items()
            }
        )
        # Safe to broadcast: there is one carry row per slice, so the size scales with the cluster, not the data.
        carries = F.broadcast(self._carries(sliced, aggs, direction))
        totals = (
            agg.combine(F.col(name), F.col(f"_carry_{name}")).alias(name)
            for name, agg in aggs.items()
        )
        return join_lookup(partials, carries, [SLICE, *self.keys], "left").select(
            *sliced.columns, *totals
        )

    def _carries(
        self,
        sliced: DataFrame,
        aggs: Mapping[str, RunningAggregate],
        direction: Callable,
    ) -> DataFrame:
        slice_totals = (
            sliced.where(F.isnotnull(SLICE))
            .groupBy(SLICE, *self.keys)
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
        )
        slice_window = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return slice_totals.select(
            SLICE,
            *self.keys,
            *(
                agg.aggregate(F.col(name)).over(slice_window).alias(f"_carry_{name}")
                for name, agg in aggs.items()
            ),
        )


def add_ordered_id(
    df: DataFrame, order: Sequence[Column | str], id_col: str
) -> DataFrame:
    """Add a unique id that increases with ``order``. Ids aren't consecutive, which avoids a single-partition sort."""
    return materialize(
        df.orderBy(*order).withColumn(id_col, F.monotonically_increasing_id())
    )


def composite_sort_key(major: Column, minor: Column, minor_digits: int) -> Column:
    """Pack two integers into one key that orders like ``(major, minor)``, without sorting any rows.

    ``minor`` must have fewer than ``minor_digits`` digits, and the combined key at most 38.
    """
    return major.cast("decimal(19, 0)") * F.lit(Decimal(10**minor_digits)) + minor
