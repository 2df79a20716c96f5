"""Shared streaming job logic: starting, resuming, and backfilling from a stored table."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfgap.sources.stored import StoredTable
from shelfgap.sources.tables import spread
from shelfgap.workspace import SHUFFLE_PARTITIONS_SETTING, default_task_count

NUM_DELIVERIES = 3

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Stops concurrently starting streams from mistaking each other's config overrides for the session's original values.
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Base class for streaming jobs with exactly-once semantics.

    On restart, Spark reruns the unfinished micro-batch with the same batch ID. Every write is labelled
    with the query ID and batch ID, so writes that already succeeded are skipped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful ones."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Write one prepared micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all micro-batches processed so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. It stops once caught up, unless ``every`` sets a trigger interval."""
        stream_id: Future[str] = Future()
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.location}/progress")
            .foreachBatch(
                lambda batch, batch_id: self.apply(
                    batch, f"{stream_id.result()}-{batch_id}"
                )
            )
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        settings = {
            # This fixes the number of state partitions for the lifetime of the stream.
            SHUFFLE_PARTITIONS_SETTING: default_task_count(self.spark),
            # Several days of listings don't fit in Spark's default on-heap state store.
            STATE_STORE_SETTING: self.spark.conf.get(
                STATE_STORE_SETTING, ROCKSDB_STATE_STORE_PROVIDER
            ),
            # No output waits for the watermark, so state eviction can be deferred to the next non-empty batch.
            "spark.sql.streaming.noDataMicroBatches.enabled": False,
        }
        with _START_LOCK, _override_settings(self.spark, settings):
            query = writer.start()
        stream_id.set_result(f"stream{query.id[:8]}")
        return query

    def replay(
        self, df: DataFrame, order: str, deliveries: int = NUM_DELIVERIES
    ) -> DataFrame:
        """Backfill from a stored table in chunks of ascending ``order``, resuming the stream for each chunk.

        After an interruption, repeating the call completes the backfill without duplicating data.
        """
        staging_table = StoredTable(self.spark, f"{self.location}/inbox")
        for chunk_index, chunk_df in enumerate(self._split(df, order, deliveries)):
            staging_table.append(spread(chunk_df), f"delivery{chunk_index}")
            committed_dirs = ",".join(
                folder.rpartition("/")[2] for folder in staging_table.folders()
            )
            stream = self.spark.readStream.schema(df.schema).parquet(
                f"{staging_table.location}/{{{committed_dirs}}}"
            )
            self.start(stream).awaitTermination()
        return self.read()

    def _split(self, df: DataFrame, order: str, num_chunks: int) -> list[DataFrame]:
        """Split into roughly equal-sized ranges of a non-null column, persisting the boundaries for reruns."""
        quantiles = [i / num_chunks for i in range(1, num_chunks + 1)]
        bounds_df = df.agg(
            F.percentile_approx(order, quantiles, 100)
            .cast("array<string>")
            .alias("ends")
        )
        bounds = (
            StoredTable(self.spark, f"{self.location}/delivery_plan")
            .replace(bounds_df, "plan")
            .read()
            .first()
            .ends
        )
        cutoffs = (
            F.lit(bound).cast(df.schema[order].dataType)
            for bound in (bounds or [])[:-1]
        )
        cumulative_filters = [
            F.lit(False),
            *(F.col(order) <= cutoff for cutoff in cutoffs),
            F.lit(True),
        ]
        return [
            df.where(~previous & current)
            for previous, current in pairwise(cumulative_filters)
        ]


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings. A query started within the context keeps its own copy of them."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
