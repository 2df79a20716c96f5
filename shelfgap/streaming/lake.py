"""Incrementally update the bronze, silver and gold layers as data arrives."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfgap.functions.numbers import round_cents
from shelfgap.operators.columns import all_not_null, union_by_name
from shelfgap.plans.lake.bronze import BronzeTable, read_landed_files
from shelfgap.plans.lake.listings import read_listings
from shelfgap.plans.lake.silver import (
    get_latest_per_title,
    build_silver_candidates,
    with_labels,
)
from shelfgap.sources.raw_files import read_skipped_landing, stream_landing
from shelfgap.sources.stored import KeyedTable, MergedTable, StoredTable
from shelfgap.streaming.job import StreamJob
from shelfgap.workspace import new_scratch_dir, run_in_parallel, materialize

# Scale factor between magnitude buckets. Amounts in the same bucket share one decimal total.
MAGNITUDE = 1e12


class BronzeIngestJob(StreamJob):
    """Append the items from landing files to bronze.

    The stream's checkpoint tracks which files have been read. Incoming files are also checked against bronze
    only if it contains loads from other writers.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.bronze = BronzeTable(spark, location)
        self._folder: str | None = None

    def follow(self, landing_dir: str, every: str | None = None) -> StreamingQuery:
        """Start or resume ingesting a landing directory. Quarantine empty and hidden files at startup and per batch."""
        stream, self._folder = stream_landing(self.spark, landing_dir), landing_dir
        self.bronze.set_aside_new(read_skipped_landing(self.spark, landing_dir))
        return self.start(stream, every)

    def apply(self, batch: DataFrame, label: str) -> None:
        stream_id = label.partition("-")[0]
        is_only_writer = all(
            stream_id in folder for folder in self.bronze.items.folders()
        )
        load_batch = self.bronze.append if is_only_writer else self.bronze.load_new
        load_batch(batch, label)
        if self._folder:
            self.bronze.set_aside_new(read_skipped_landing(self.spark, self._folder))

    def read(self) -> DataFrame:
        return self.bronze.items.read()


class SilverUpsertJob(StreamJob):
    """Upsert bronze rows into two-market silver, keeping each title's last ingested row regardless of batch order."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.silver = MergedTable(spark, f"{location}/silver", _get_current_products)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return build_silver_candidates(stream)

    def apply(self, batch: DataFrame, label: str) -> None:
        self.silver.upsert(batch, label)

    def read(self) -> DataFrame:
        return self.silver.read()


class GoldBrandJob(SilverUpsertJob):
    """Upsert silver and incrementally update the brand table by adding new rows and retracting superseded ones.

    A floating-point sum would retain the rounding error from an extreme price after that price was retracted.
    Totals are therefore decimals, and amounts that would overflow are summed separately by magnitude bucket.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.silver = KeyedTable(
            spark, self.silver.location, _get_current_products, ["product_title"]
        )
        self.totals = MergedTable(spark, f"{location}/brand_totals", _sum_brand_totals)
        self.brands = StoredTable(spark, f"{location}/gold_brand")

    def apply(self, batch: DataFrame, label: str) -> None:
        updates_df = materialize(_get_current_products(batch))
        deltas_df = _compute_brand_deltas(updates_df, 1)
        if self.silver.exists():
            existing_df = materialize(
                self.silver.lookup(updates_df.select("product_title"))
            )
            deltas_df = union_by_name(
                [
                    _compute_brand_deltas(
                        get_latest_per_title(union_by_name([existing_df, updates_df])),
                        1,
                    ),
                    _compute_brand_deltas(existing_df, -1),
                ]
            )
        # Write totals first: once silver is updated, a retried batch can no longer find the rows to retract.
        self.totals.upsert(deltas_df, label)
        run_in_parallel(
            self.spark,
            lambda: self.silver.upsert(updates_df, label),
            lambda: self.brands.replace(_build_brand_table(self.totals.read()), label),
        )

    def read(self) -> DataFrame:
        return self.brands.read()


def _get_current_products(rows: DataFrame) -> DataFrame:
    return with_labels(get_latest_per_title(rows))


def _compute_brand_deltas(products_df: DataFrame, sign: int) -> DataFrame:
    """Return each product's signed contribution to its brand's counts and totals of prices, ratings and ASINs."""
    flagged_df = products_df.withColumn("asin", F.when(all_not_null("asin"), 1.0))
    measures_df = flagged_df.unpivot(
        "brand", ["product_price", "product_star_rating", "asin"], "measure", "value"
    )
    unit = F.pow(
        MAGNITUDE, F.greatest(F.floor(F.log(MAGNITUDE, F.abs("value"))), F.lit(0))
    )
    total = (F.col("value") / unit * sign).try_cast("decimal(28, 12)")
    return measures_df.where(all_not_null("value")).withColumns(
        {"unit": unit, "count": F.lit(sign), "total": total}
    )


def _sum_brand_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("brand", "measure", "unit").agg(
        F.sum("count").alias("count"), F.sum("total").alias("total")
    )


def _build_brand_table(totals: DataFrame) -> DataFrame:
    def count(measure: str) -> Column:
        return F.sum(F.when(F.col("measure") == measure, F.col("count")).otherwise(0))

    def mean(measure: str) -> Column:
        total = F.sum(
            F.when(F.col("measure") == measure, F.col("total") * F.col("unit"))
        )
        return round_cents(F.try_divide(total, count(measure)))

    return totals.groupBy("brand").agg(
        count("product_price").alias("titles"),
        count("asin").alias("total_products"),
        mean("product_price").alias("avg_price"),
        mean("product_star_rating").alias("avg_rating"),
    )


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed files as a stream and return the bronze table."""
    job = BronzeIngestJob(spark, new_scratch_dir(spark, "bronze-stream"))
    return job.replay(read_landed_files(spark, data_dir), "landed_at").select(
        "file_name",
        "item_no",
        "platform",
        "search_category",
        "fetched_at",
        "asin",
        "title",
        "price",
        "rating",
        "rating_count",
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the listing history as a stream and return the silver table."""
    job = SilverUpsertJob(spark, new_scratch_dir(spark, "silver-stream"))
    return job.replay(read_listings(spark, data_dir), "ingestion_timestamp").select(
        "product_title",
        "listing_id",
        "asin",
        "product_price",
        "product_star_rating",
        "source",
        "rating_count",
        "market",
        "category",
        "brand",
    )


def stream_gold_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the listing history as a stream and return the gold brand table."""
    job = GoldBrandJob(spark, new_scratch_dir(spark, "gold-stream"))
    return job.replay(read_listings(spark, data_dir), "ingestion_timestamp")
