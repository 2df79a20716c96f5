"""Helpers for rounding and approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers keep a distinct count's standard error below 1% in about 8 KB.
SKETCH_BITS = 14


def round_cents(value: Column) -> Column:
    """Round half away from zero to two decimals.

    Rounding to six decimals first removes floating-point noise, so the result doesn't depend on
    summation order.
    """
    return F.round(F.round(value, 6), 2)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a rounded percentage of ``total``, or null if ``total`` is zero."""
    return round_cents(F.try_divide(part * 100.0, total))


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch supports few input types and would skip empty strings.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS)
