"""Run vectorized code inside Spark tasks on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfgap.workspace import distribute_library

Batches = Iterable[pa.RecordBatch]

# Bytes of text processed at a time. Intermediate arrays are tens of times larger.
SLICE_BYTES = 2 << 20
# Per-row overhead added to the text size, so that a slice of empty texts is also bounded.
ROW_BYTES = 256


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema
) -> DataFrame:
    """Ship this package to the executors and call ``mapInArrow``."""
    distribute_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], pa.Table], schema
) -> DataFrame:
    """Ship this package to the executors and call ``applyInArrow``. The caller must bound the group sizes."""
    distribute_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda table: func(table), schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to size-bounded batch slices. ``text`` must not be null."""

    def apply(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield pa.record_batch(func(batch[row_slice]))

    return map_partitions(df, apply, schema)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes``. A text that exceeds the limit gets its own slice."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + ROW_BYTES, dtype=np.int64
    )
    start = 0
    while start < len(cumulative_bytes):
        consumed_bytes = cumulative_bytes[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(cumulative_bytes, consumed_bytes + max_bytes, "right")),
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_size(batches: Batches, max_rows: int) -> Batches:
    """Split batches so that each has at most ``max_rows`` rows."""
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
