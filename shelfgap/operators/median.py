"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.operators.joins import join_lookup
from shelfgap.operators.ordered import OrderedGroups, running_sum


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``median`` and ``value_count`` of each group's non-null values.

    Spark's built-in ``median`` holds all of a group's distinct values in one task's memory. This ranks
    them across tasks instead and averages the one or two middle values.
    """
    histogram = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
    )
    by_value = OrderedGroups(keys, [value_col])
    histogram = by_value.slice(histogram)
    group_sizes = histogram.groupBy(*keys).agg(F.sum("copies").alias("value_count"))
    ranked = join_lookup(
        by_value.before(histogram, below=running_sum(F.col("copies"))),
        group_sizes,
        keys,
    )
    is_middle_value = F.col("value_count").between(
        2 * F.col("below"), 2 * (F.col("below") + F.col("copies"))
    )
    return (
        ranked.where(is_middle_value)
        .groupBy(*keys, "value_count")
        .agg(F.avg(value_col).alias("median"))
    )
