"""Daily price aggregates by fetch time, from listings that arrive in ingestion order but up to two days late."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.labels import rule_based_category
from shelfgap.functions.times import as_instant, utc_date, hours
from shelfgap.operators.columns import all_not_null, union_by_name
from shelfgap.plans.lake.listings import filter_priced_listings, read_listings
from shelfgap.sources.stored import GrowingTable, MergedTable
from shelfgap.streaming.arrivals import deduplicate_stream
from shelfgap.streaming.job import StreamJob
from shelfgap.workspace import new_scratch_dir, run_in_parallel, materialize

LATE_AFTER_HOURS = 48

# Add an hour: Spark drops rows exactly on the watermark, but a row exactly two days late is still on time.
WATERMARK_DELAY = f"{LATE_AFTER_HOURS + 1} hours"


class DailyStreamJob(StreamJob):
    """Base class for jobs that keep state only for open days and route late rows to a separate table.

    The on-time branch is watermarked on fetch time, and the late branch on the ingestion time of all rows.
    Spark evicts state using the minimum of the two watermarks, so a row with an erroneous future fetch
    time can't close days that are still open.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.figures = MergedTable(spark, f"{location}/daily_figures", self.combine)
        self.too_late = GrowingTable(spark, f"{location}/too_late")

    @abstractmethod
    def track(self, on_time_df: DataFrame) -> DataFrame:
        """Apply stateful transformations to the on-time rows, using ``fetched`` as the event time."""

    @abstractmethod
    def combine(self, metrics_df: DataFrame) -> DataFrame:
        """Merge the output of ``track`` into one row per key."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        events_df = stream.withColumns(
            {
                "fetched": as_instant(F.col("fetched_at")),
                "loaded": as_instant(F.col("ingestion_timestamp")),
            }
        )
        is_late = F.col("loaded") > as_instant(
            F.col("fetched_at") + hours(LATE_AFTER_HOURS)
        )
        tracked_df = self.track(
            events_df.where(~is_late).withWatermark("fetched", WATERMARK_DELAY)
        )
        late_df = events_df.withWatermark("loaded", WATERMARK_DELAY).where(is_late)
        return union_by_name(
            [
                tracked_df.select(F.struct("*").alias("tracked")),
                late_df.select(F.struct(stream.columns).alias("late")),
            ]
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        batch = materialize(batch)
        run_in_parallel(
            self.spark,
            lambda: self.figures.upsert(
                batch.where(all_not_null("tracked")).select("tracked.*"), label
            ),
            lambda: self.too_late.append(
                batch.where(all_not_null("late")).select("late.*"), label
            ),
        )


class DailyPricesJob(DailyStreamJob):
    """Compute price statistics per day, market and category, deduplicating re-ingested listings."""

    def track(self, on_time_df: DataFrame) -> DataFrame:
        listings_df = filter_priced_listings(on_time_df).select(
            "listing_id",
            "fetched",
            # Store a hash instead of the raw strings; the state only needs to distinguish versions of a listing.
            F.xxhash64("title", "price").alias("version"),
            utc_date(F.col("fetched_at")).alias("fetch_date"),
            "market",
            rule_based_category(F.col("title")).alias("category"),
            "price_sar",
        )
        price_cols = dict.fromkeys(
            ("min_price", "max_price", "price_total"), F.col("price_sar")
        )
        deduped_df = deduplicate_stream(listings_df, listings_df.columns).withColumns(
            {"listings": F.lit(1), **price_cols}
        )
        return deduped_df.drop("listing_id", "fetched", "version", "price_sar")

    def combine(self, metrics_df: DataFrame) -> DataFrame:
        return metrics_df.groupBy("fetch_date", "market", "category").agg(
            F.sum("listings").alias("listings"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            F.sum("price_total").alias("price_total"),
        )

    def read(self) -> DataFrame:
        return (
            self.figures.read()
            .withColumn("avg_price", F.col("price_total") / F.col("listings"))
            .drop("price_total")
        )


class MarketGapJob(DailyStreamJob):
    """Compute each product's minimum Saudi and US price per day.

    Uses a single aggregation over both markets instead of a stream-stream join, so the state is one row per
    product and open day regardless of the number of observations.
    """

    def track(self, on_time_df: DataFrame) -> DataFrame:
        daily_groups = filter_priced_listings(on_time_df, "asin").groupBy(
            "asin",
            F.window("fetched", "1 day"),
            utc_date(F.col("fetched_at")).alias("fetch_date"),
        )
        min_prices_df = daily_groups.agg(
            F.min(F.when(F.col("market") == "SA", F.col("price_sar"))).alias(
                "sa_price_sar"
            ),
            F.min(F.when(F.col("market") == "US", F.col("price_sar"))).alias(
                "us_price_sar"
            ),
        )
        return min_prices_df.drop("window").where(
            all_not_null("sa_price_sar", "us_price_sar")
        )

    def combine(self, metrics_df: DataFrame) -> DataFrame:
        min_price_exprs = (
            F.min(name).alias(name) for name in ("sa_price_sar", "us_price_sar")
        )
        return metrics_df.groupBy("asin", "fetch_date").agg(*min_price_exprs)

    def read(self) -> DataFrame:
        return self.figures.read().withColumn(
            "price_ratio", F.col("sa_price_sar") / F.col("us_price_sar")
        )


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the listing history as a stream and return the daily price statistics."""
    job = DailyPricesJob(spark, new_scratch_dir(spark, "daily-price-stream"))
    return job.replay(read_listings(spark, data_dir), "ingestion_timestamp")


def stream_market_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the listing history as a stream and return the daily price gap per product."""
    job = MarketGapJob(spark, new_scratch_dir(spark, "market-gap-stream"))
    return job.replay(read_listings(spark, data_dir), "ingestion_timestamp")
