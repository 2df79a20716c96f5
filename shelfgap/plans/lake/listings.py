"""Listing history: sort keys and row-level price, brand and category columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.labels import rule_based_brand, rule_based_category
from shelfgap.functions.prices import infer_market, parse_price_from_digits, to_sar
from shelfgap.operators.columns import compute_once, all_not_null
from shelfgap.sources.tables import read_table

# Sorts the most recently ingested row last.
LOAD_ORDER = ("ingestion_timestamp", "listing_id")

# Sorts the most recently fetched row last, even if an older row was ingested after it.
FRESHNESS_ORDER = ("fetched_at", "listing_id", "ingestion_timestamp")

# Business key that identifies a seller's offer over time.
OFFER_KEY = ("title", "market", "source")


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the append-only listing history."""
    return read_table(spark, data_dir, "bronze_listings")


def with_prices(listings: DataFrame) -> DataFrame:
    """Add ``market``, the parsed ``price_value`` and its SAR equivalent ``price_sar``, all from the price string."""
    raw_price = F.col("price")
    priced = compute_once(
        listings,
        market=infer_market(raw_price),
        price_value=parse_price_from_digits(raw_price),
    )
    return priced.withColumn("price_sar", to_sar(F.col("price_value"), F.col("market")))


def filter_priced_listings(listings: DataFrame, *required_columns: str) -> DataFrame:
    """Apply ``with_prices`` and keep the rows with a positive price and no nulls in the required columns."""
    return with_prices(listings.where(all_not_null(*required_columns))).where(
        F.col("price_value") > 0
    )


def price_in_sar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's market and parsed price, with USD converted to SAR."""
    return with_prices(read_listings(spark, data_dir).select("listing_id", "price"))


def brand_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each listing's brand from keywords in its title."""
    return read_listings(spark, data_dir).select(
        "listing_id", "title", rule_based_brand(F.col("title")).alias("brand")
    )


def category_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each listing's device category from keywords in its title."""
    return read_listings(spark, data_dir).select(
        "listing_id", "title", rule_based_category(F.col("title")).alias("category")
    )
