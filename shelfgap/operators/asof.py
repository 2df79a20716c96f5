"""As-of join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.operators.columns import union_by_name
from shelfgap.operators.ordered import OrderedGroups, running_max


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    tolerance: Column,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its timestamp.

    The match is added as the struct ``partner``, which is null if there is none within ``tolerance``. Ties are broken
    by highest ``id_col``. Both sides are unioned into one timeline and scanned once, avoiding a pairwise join.
    """
    value_cols = [
        name for name in right.columns if name not in (*keys, time_col, id_col)
    ]
    candidates = right.select(
        *keys, time_col, id_col, F.struct(time_col, id_col, *value_cols).alias("_offer")
    )
    events = union_by_name([left, candidates]).withColumn(
        "_is_left", F.col("_offer").isNull()
    )
    timeline = OrderedGroups(keys, [time_col, "_is_left", id_col])
    matched = timeline.before(
        timeline.slice(events), partner=running_max(F.col("_offer"))
    )
    partner = F.col("partner")
    return matched.where("_is_left").select(
        *left.columns,
        F.when(partner[time_col] >= F.col(time_col) - tolerance, partner).alias(
            "partner"
        )
    )
