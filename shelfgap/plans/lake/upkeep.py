"""Bronze table monitoring and maintenance: profiling, duplicate counts and compaction."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgap.functions.times import utc_date, utc_week_start
from shelfgap.operators.dedupe import first_per_key, last_per_key
from shelfgap.operators.profile import estimated_profile, exact_profile
from shelfgap.plans.lake.listings import LOAD_ORDER, read_listings
from shelfgap.sources.stored import StoredTable
from shelfgap.workspace import new_scratch_dir


def compact(listings: DataFrame, location: str) -> StoredTable:
    """Write each listing's earliest row with its copy count and last ingestion time. The input is not modified.

    Previously compacted rows carry forward their ``copies`` and ``last_ingested_at`` values.
    """
    last_ingested_at = F.col("ingestion_timestamp")
    copies = F.lit(1)
    if "copies" in listings.columns:
        last_ingested_at = F.coalesce("last_ingested_at", last_ingested_at)
        copies = F.coalesce("copies", copies)
    deduplicated_df = first_per_key(
        listings,
        ["listing_id"],
        ["ingestion_timestamp"],
        last_ingested_at=F.max(last_ingested_at),
        copies=F.sum(copies),
    )
    return StoredTable(listings.sparkSession, location).replace(deduplicated_df)


def count_duplicates_per_day(listings: DataFrame) -> DataFrame:
    """Count exact duplicates, re-appended listings and new listings per load date.

    Rows with the same ``listing_id`` and ``ingestion_timestamp`` are duplicates, so only those two columns are read.
    """
    daily_counts = listings.groupBy(
        "listing_id", utc_date(F.col("ingestion_timestamp")).alias("load_date")
    ).agg(
        F.count("*").alias("copies"),
        F.count_distinct("ingestion_timestamp").alias("loads"),
    )
    # Each window partition holds at most one row per day.
    is_first_day = F.col("load_date") == F.min("load_date").over(
        Window.partitionBy("listing_id")
    )
    return (
        daily_counts.withColumn("is_new", is_first_day)
        .groupBy("load_date")
        .agg(
            F.sum("copies").alias("row_count"),
            (F.sum("copies") - F.sum("loads")).alias("duplicate_rows"),
            (F.sum("loads") - F.count_if("is_new")).alias("reappended_rows"),
            F.count_if("is_new").alias("new_rows"),
        )
    )


def get_latest_per_asin(listings: DataFrame) -> DataFrame:
    """Return the most recently ingested row and the row count for each ASIN. Null ASINs form one group."""
    df = listings.select(
        "asin", "listing_id", "title", "price", "source", "ingestion_timestamp"
    )
    return last_per_key(df, ["asin"], LOAD_ORDER, row_count=F.count("*"))


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite bronze without the duplicates appended by repeated loads."""
    table = compact(
        read_listings(spark, data_dir), new_scratch_dir(spark, "compacted-bronze")
    )
    return table.read().select(
        "listing_id",
        "title",
        "price",
        "fetched_at",
        "ingestion_timestamp",
        "last_ingested_at",
        "copies",
    )


def bronze_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of duplicate bronze rows per day."""
    return count_duplicates_per_day(read_listings(spark, data_dir))


def current_listing_per_asin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the listing history to the latest row per ASIN."""
    return get_latest_per_asin(read_listings(spark, data_dir))


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact null and distinct counts and a sample value for every bronze column."""
    return exact_profile(read_listings(spark, data_dir), LOAD_ORDER)


def approx_bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate weekly profile of every bronze column in a single pass, for drift detection."""
    return estimated_profile(
        read_listings(spark, data_dir),
        week_start=utc_week_start(F.col("ingestion_timestamp")),
    )
