"""Many-to-one joins and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcast size threshold, and the estimated size of a row excluding its string columns.
BROADCAST_BYTES = 32 << 20
ROW_BYTES = 48


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``keys`` using null-safe equality.

    AQE splits a skewed join key across tasks only if both sides read directly from a shuffle.
    If the lookup was just aggregated by the same keys, a plain join reuses its partitioning and
    the skewed key stays in one task. The null-safe condition partitions by different expressions,
    which forces a shuffle on both sides and enables the skew join optimization.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def estimate_row_bytes(*texts: str) -> Column:
    """Estimate the row size in bytes, assuming ``texts`` are the only large columns."""
    return sum(
        (F.zeroifnull(F.octet_length(text_col)) for text_col in texts), F.lit(ROW_BYTES)
    )


def fits_broadcast(bytes_per_row: Column) -> Column:
    """Return an aggregate expression that checks whether the total size is within the broadcast threshold."""
    return F.zeroifnull(F.sum(bytes_per_row)) <= BROADCAST_BYTES


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to the distinct string ``keys``, broadcasting them if small enough to avoid a shuffle."""
    can_broadcast = keys.agg(fits_broadcast(estimate_row_bytes(*keys.columns))).first()[
        0
    ]
    return rows.join(
        F.broadcast(keys) if can_broadcast else keys, keys.columns, "left_semi"
    )


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    preserve: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``updates`` into ``target`` by key. Null values in an update overwrite existing values.

    Both sides must have one row per key. Updated rows keep their existing values in the ``preserve`` columns.
    Columns present on only one side are null in rows from the other.
    """
    target, updates = (
        target.unionByName(updates.limit(0), allowMissingColumns=True),
        target.limit(0).unionByName(updates, allowMissingColumns=True),
    )
    value_cols = [name for name in target.columns if name not in keys]
    joined = target.select(*keys, F.struct(*value_cols).alias("_old")).join(
        updates.select(*keys, F.struct(*value_cols).alias("_new")), list(keys), "full"
    )
    latest = F.coalesce("_new", "_old")
    original = F.coalesce("_old", "_new")
    return joined.select(
        *keys,
        *(
            (original if name in preserve else latest)[name].alias(name)
            for name in value_cols
        ),
    )
