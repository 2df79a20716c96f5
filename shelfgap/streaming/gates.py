"""Streaming deduplication and data quality checks for incoming listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.prices import parse_price_from_digits
from shelfgap.functions.times import as_instant, utc_date
from shelfgap.operators.columns import compute_once, all_not_null
from shelfgap.plans.lake.listings import read_listings
from shelfgap.sources.stored import GrowingTable, MergedTable
from shelfgap.streaming.arrivals import deduplicate_stream
from shelfgap.streaming.job import StreamJob
from shelfgap.workspace import new_scratch_dir, run_in_parallel, materialize

QUALITY_OUTCOMES = (
    "missing_title",
    "missing_price",
    "unparsable_price",
    "zero_price",
    "accepted",
)


class TitleDedupJob(StreamJob):
    """Deduplicate titles per day. Rows must arrive in ingestion order; a day's state expires when the next begins."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.passed = GrowingTable(spark, f"{location}/daily_titles")

    def prepare(self, stream: DataFrame) -> DataFrame:
        load_date = utc_date(F.col("ingestion_timestamp"))
        listings_df = stream.where(all_not_null("title")).select(
            "title",
            load_date.alias("load_date"),
            "listing_id",
            "price",
            as_instant(load_date.cast("timestamp_ntz")).alias("day"),
        )
        deduped_df = deduplicate_stream(
            listings_df.withWatermark("day", "1 day"), ["title", "load_date", "day"]
        )
        return deduped_df.drop("day")

    def apply(self, batch: DataFrame, label: str) -> None:
        # Materialize the batch even if its write is skipped; state only advances when the batch is computed.
        self.passed.append(
            materialize(batch) if self.passed.holds(label) else batch, label
        )

    def read(self) -> DataFrame:
        return self.passed.read()


class QualityGateJob(StreamJob):
    """Store listings with a title and a valid price, quarantine the rest, and count the outcomes per load."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.accepted = GrowingTable(spark, f"{location}/accepted")
        self.quarantine = GrowingTable(spark, f"{location}/quarantine")
        self.record = MergedTable(
            spark, f"{location}/quality_record", _sum_counts_by_load
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        amount = F.col("amount")
        outcome = (
            F.when(F.isnull("title"), "missing_title")
            .when(F.isnull("price"), "missing_price")
            .when(amount > 0, "accepted")
            .when(amount == 0, "zero_price")
            .otherwise("unparsable_price")
        )
        parsed_df = compute_once(stream, amount=parse_price_from_digits(F.col("price")))
        return parsed_df.withColumn("outcome", outcome).drop("amount")

    def apply(self, batch: DataFrame, label: str) -> None:
        outcome = F.col("outcome")
        indicator_cols = {
            "row_count": F.lit(1),
            **{name: (outcome == name).cast("int") for name in QUALITY_OUTCOMES},
        }
        run_in_parallel(
            self.spark,
            lambda: self.accepted.append(
                batch.where(outcome == "accepted").drop("outcome"), label
            ),
            lambda: self.quarantine.append(batch.where(outcome != "accepted"), label),
            lambda: self.record.upsert(batch.withColumns(indicator_cols), label),
        )

    def read(self) -> DataFrame:
        return self.record.read()


def _sum_counts_by_load(counts: DataFrame) -> DataFrame:
    return counts.groupBy("ingestion_timestamp").agg(
        *(F.sum(name).alias(name) for name in ("row_count", *QUALITY_OUTCOMES))
    )


def stream_title_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the listing history as a stream and return one row per title and day."""
    listings_df = read_listings(spark, data_dir).select(
        "title", "listing_id", "price", "ingestion_timestamp"
    )
    return TitleDedupJob(spark, new_scratch_dir(spark, "title-stream")).replay(
        listings_df, "ingestion_timestamp"
    )


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the listing history as a stream and return the data quality metrics per load."""
    job = QualityGateJob(spark, new_scratch_dir(spark, "quality-stream"))
    return job.replay(read_listings(spark, data_dir), "ingestion_timestamp")
