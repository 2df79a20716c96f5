"""Deduplication and top-N per key. Rows are reduced map-side, so even a skewed key shuffles only a few."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfgap.operators.columns import column

Order = Sequence[Column | str]


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, count: int, rank: str = "rank"
) -> DataFrame:
    """Return the first ``count`` rows per key by ``order``, with a 1-based row number in the ``rank`` column.

    For counts up to 1,000, Spark plans this as a partial ``WindowGroupLimit`` before the shuffle.
    """
    # Lead with a hash: sorting is fast only if keys differ in their 8-byte prefix, and keys like "Samsung ..." don't.
    sort_prefix = (
        [] if isinstance(rows.schema[keys[0]].dataType, LongType) else [F.hash(*keys)]
    )
    row_number = F.row_number().over(
        Window.partitionBy(*sort_prefix, *keys).orderBy(*order)
    )
    return rows.withColumn(rank, row_number).where(F.col(rank) <= count)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, **measures: Column
) -> DataFrame:
    """Return the first row per key by ``order``, plus any per-key aggregates in ``measures``. Nulls sort first."""
    if measures:
        return _select_row_per_key(rows, keys, order, F.min_by, measures)
    return top_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, **measures: Column
) -> DataFrame:
    """Return the last row per key by ``order``, plus any per-key aggregates in ``measures``. Nulls sort first."""
    if measures:
        return _select_row_per_key(rows, keys, order, F.max_by, measures)
    return top_per_key(
        rows, keys, [F.desc(sort_col) for sort_col in order], 1, "_rank"
    ).drop("_rank")


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    agg_fn: Callable[[Column, Column], Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    payload = F.struct(
        *(column(name) for name in rows.columns if name not in (*keys, *measures))
    )
    aggregated = rows.groupBy(*keys).agg(
        agg_fn(payload, F.struct(*order)).alias("_picked"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return aggregated.select(*keys, "_picked.*", *measures)
