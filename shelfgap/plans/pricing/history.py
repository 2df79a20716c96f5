"""Track price changes over time using the append-only listing history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgap.functions.times import utc_date, hours
from shelfgap.operators.asof import asof_join
from shelfgap.operators.dedupe import first_per_key
from shelfgap.operators.ordered import OrderedGroups, running_min, running_sum
from shelfgap.plans.lake.listings import (
    OFFER_KEY,
    filter_priced_listings,
    read_listings,
)
from shelfgap.plans.lake.silver import MERGE_VALUE_COLUMNS, clean_batch
from shelfgap.workspace import materialize

# As-of join tolerance: older US prices are too stale to compare with a Saudi observation.
MAX_PRICE_AGE_HOURS = 168


def get_price_observations(listings: DataFrame, *required_columns: str) -> DataFrame:
    """Keep each listing's first ingested record if it has a positive price and non-null required columns."""
    return filter_priced_listings(
        first_per_key(listings, ["listing_id"], ["ingestion_timestamp"]),
        *required_columns,
    )


def build_price_periods(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per title, market and seller, with one version per constant-price period."""
    timeline = OrderedGroups(OFFER_KEY, ["fetched_at", "listing_id"])
    observation_columns = [*timeline.order, "price_sar"]
    observations = timeline.slice(
        get_price_observations(listings, "title", "source").select(
            *OFFER_KEY, *observation_columns
        )
    )

    ends_at = F.when(
        F.col("next.price_sar") != F.col("price_sar"), F.col("next.fetched_at")
    )
    observations = timeline.after(
        observations, next=running_min(F.struct(*observation_columns))
    ).withColumn("ends_at", ends_at)
    versioned = timeline.before(
        observations, ended=running_sum(F.isnotnull("ends_at").cast("int"))
    )
    return versioned.groupBy(
        *OFFER_KEY, (F.col("ended") + 1).cast("int").alias("version_no"), "price_sar"
    ).agg(
        F.min("fetched_at").alias("valid_from"),
        F.max("ends_at").alias("valid_to"),
        F.count("*").alias("sightings"),
    )


def compute_daily_changes(listings: DataFrame) -> DataFrame:
    """Return the inserts and updates produced by each daily upsert, with the old and new prices."""
    daily_listings = clean_batch(
        listings.withColumn("load_date", utc_date(F.col("ingestion_timestamp"))),
        per=["load_date"],
    )
    # Each window partition has at most one row per day.
    new_values = F.struct(*MERGE_VALUE_COLUMNS)
    old_values = F.col("old")
    with_previous = daily_listings.withColumn(
        "old", F.lag(new_values).over(Window.partitionBy("title").orderBy("load_date"))
    )
    return with_previous.where(~old_values.eqNullSafe(new_values)).select(
        "load_date",
        "title",
        F.when(old_values.isNull(), "insert").otherwise("update").alias("change_type"),
        old_values["price"].alias("old_price"),
        F.col("price").alias("new_price"),
    )


def compute_asof_gaps(
    listings: DataFrame, max_age_hours: int = MAX_PRICE_AGE_HOURS
) -> DataFrame:
    """As-of join each Saudi observation to the latest US price for the same ASIN within ``max_age_hours``."""
    columns = ["listing_id", "asin", "fetched_at", "price_sar"]
    observations = materialize(
        get_price_observations(listings, "asin").select("market", *columns)
    )
    ksa, us = (
        observations.where(F.col("market") == market).select(*columns)
        for market in ("SA", "US")
    )
    return asof_join(
        ksa, us, ["asin"], "fetched_at", "listing_id", hours(max_age_hours)
    ).select(
        *columns,
        F.col("partner.listing_id").alias("us_listing_id"),
        F.col("partner.price_sar").alias("us_price_sar"),
        (F.col("price_sar") / F.col("partner.price_sar")).alias("price_ratio"),
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing history as price validity periods."""
    return build_price_periods(read_listings(spark, data_dir))


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of daily upserts to the silver table."""
    return compute_daily_changes(read_listings(spark, data_dir))


def asof_market_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each Saudi price with the point-in-time US price of the same product."""
    return compute_asof_gaps(read_listings(spark, data_dir))
