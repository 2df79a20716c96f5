"""Deduplicate a stream without shuffling all rows of a hot key to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears. The query must run in update mode.

    ``dropDuplicates`` shuffles every row, whereas ``groupBy`` allows map-side partial aggregation. A key is new
    if its earliest and latest batch timestamps are equal. Its state is evicted once the watermark
    passes it, so one of the keys must be the watermarked column.
    """
    value_cols = [name for name in stream.columns if name not in keys]
    aggregated = (
        stream.withColumn("_batch", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            (F.min("_batch") == F.max("_batch")).alias("_is_new"),
            F.first(F.struct(*value_cols)).alias("_row"),
        )
    )
    return aggregated.where("_is_new").select(*keys, "_row.*")
