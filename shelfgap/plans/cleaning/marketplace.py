"""Clean and label the marketplace extract independently of the search extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.labels import dashboard_brand, rule_based_brand
from shelfgap.functions.lexicon import DASHBOARD_DEFAULTS
from shelfgap.functions.text import null_if_marker
from shelfgap.plans.cleaning.catalog import clean_each_source, clean_with_report
from shelfgap.plans.cleaning.rules import PRICE_COLUMNS, parse_prices
from shelfgap.plans.cleaning.standardize import MARKETPLACE, standardize
from shelfgap.sources.exports import export
from shelfgap.sources.tables import read_table
from shelfgap.workspace import new_scratch_dir

PLAIN_NUMBER_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"


def clean_marketplace(products: DataFrame, out: str) -> DataFrame:
    """Export each market's cleaned rows with all columns, report row counts per stage, and return the rows."""
    cleaned = clean_with_report(standardize(products, MARKETPLACE), out)
    export(cleaned, f"{out}/cleaned_marketplace", per=["market"])
    return cleaned


def fill_defaults(products: DataFrame) -> DataFrame:
    """Fill missing or invalid ratings and missing availability with the dashboard defaults, and flag filled values."""
    raw_rating = F.col("product_star_rating")
    rating = F.when(
        raw_rating.rlike(PLAIN_NUMBER_PATTERN), raw_rating.try_cast("double")
    )
    availability = null_if_marker("product_availability")
    return products.select(
        "row_id",
        F.coalesce(rating, F.lit(0.0)).alias("product_star_rating"),
        F.coalesce(
            availability, F.lit(DASHBOARD_DEFAULTS["product_availability"])
        ).alias("product_availability"),
        rating.isNull().alias("rating_defaulted"),
        availability.isNull().alias("availability_defaulted"),
    )


def summarize_discounts(cleaned: DataFrame) -> DataFrame:
    """Summarize flagged discounts, real discounts (higher original price) and percent off per market and brand."""
    price = F.col("product_price")
    original_price = F.col("product_original_price")
    discount_percent = F.when(
        F.col("has_discount") & (price > 0) & (original_price > price),
        100 * (1 - price / original_price),
    )
    return cleaned.groupBy(
        "market", rule_based_brand(F.col("product_title")).alias("brand")
    ).agg(
        F.count("*").alias("products"),
        F.count_if("has_discount").alias("flagged"),
        F.count(discount_percent).alias("real_discounts"),
        F.avg(discount_percent).alias("avg_depth_percent"),
        F.max(discount_percent).alias("max_depth_percent"),
    )


def _read_marketplace_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extra_products")


def clean_extra_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's deduplicated marketplace devices with parsed prices, and export them as CSV."""
    cleaned = clean_marketplace(
        _read_marketplace_products(spark, data_dir),
        new_scratch_dir(spark, "marketplace"),
    )
    return cleaned.select(
        "market",
        "asin",
        "row_id",
        "product_title",
        *PRICE_COLUMNS,
        "price_missing",
        "has_discount",
    )


def discount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare real and flagged discounts for the cleaned marketplace products."""
    return summarize_discounts(
        clean_each_source(
            standardize(_read_marketplace_products(spark, data_dir), MARKETPLACE)
        )
    )


def fill_product_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return marketplace ratings and availability with the dashboard defaults applied."""
    return fill_defaults(_read_marketplace_products(spark, data_dir))


def price_by_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the marketplace's three price columns from strings to numbers."""
    return parse_prices(_read_marketplace_products(spark, data_dir)).select(
        "row_id", *PRICE_COLUMNS
    )


def brand_by_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first known brand name from each marketplace title."""
    return _read_marketplace_products(spark, data_dir).select(
        "row_id", dashboard_brand(F.col("product_title")).alias("brand")
    )
