"""Column profiling for arbitrary tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.numbers import distinct_sketch, percent
from shelfgap.operators.columns import column, union_by_name
from shelfgap.operators.totals import build_summary_rows


def exact_profile(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return one row per column with its type, null count, distinct count and first non-null value by ``order``.

    Null counts as one distinct value. Each distinct count scans only its own column, because computing them all
    in a single aggregation would expand every row once per column.
    """
    column_metrics, distinct_counts = [], []
    for name, data_type in df.dtypes:
        value = column(name)
        first_value = F.min_by(value, F.when(value.isNotNull(), F.struct(*order)))
        column_metrics.append(
            {
                **_null_counts(name),
                "data_type": data_type,
                "sample_value": first_value.cast("string"),
            }
        )
        distinct_counts.append(
            df.agg(
                F.lit(name).alias("column_name"),
                F.count_distinct(value).alias("distinct"),
            )
        )

    has_nulls = F.col("null_count") > 0
    return (
        build_summary_rows(df, column_metrics)
        .join(F.broadcast(union_by_name(distinct_counts)), "column_name")
        .select(
            "column_name",
            "data_type",
            "null_count",
            percent(F.col("null_count"), F.col("row_count")).alias("percent_null"),
            (F.col("distinct") + has_nulls.cast("long")).alias("unique_count"),
            has_nulls.alias("has_nulls"),
            "sample_value",
        )
    )


def estimated_profile(df: DataFrame, **groups: Column) -> DataFrame:
    """Return exact row and null counts and an HLL distinct estimate per group and column, shuffling only sketches."""
    column_metrics = (
        {
            **_null_counts(name),
            "distinct_estimate": F.hll_sketch_estimate(distinct_sketch(column(name))),
        }
        for name in df.columns
    )
    return build_summary_rows(df, column_metrics, **groups)


def _null_counts(name: str) -> dict[str, Column | str]:
    return {
        "column_name": name,
        "row_count": F.count("*"),
        "null_count": F.count_if(column(name).isNull()),
    }
