"""Helpers for building summary tables."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.operators.columns import union_by_name


def build_summary_rows(
    rows: DataFrame,
    row_specs: Iterable[Mapping[str, Column | str | int]],
    **groups: Column
) -> DataFrame:
    """Build one row per spec and group in a single pass. Each spec maps column names to constants or aggregates."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    )
    grouped = rows.groupBy(*(value.alias(name) for name, value in groups.items()))
    return grouped.agg(F.array(*structs).alias("_lines")).select(
        *groups, F.inline("_lines")
    )


def ensure_grand_total(rollup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ensure a rollup of counts has a grand total row. On empty input, Spark omits it instead of returning zeros."""
    count_cols = [name for name in rollup.columns if name not in keys]
    zero_row = rollup.sparkSession.range(0, 1, numPartitions=1).select(
        *(F.lit(0).alias(name) for name in count_cols)
    )
    return (
        union_by_name([rollup, zero_row])
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
