"""Price dispersion within a market: seller price ranges, category quantiles and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.labels import rule_based_category
from shelfgap.operators.dedupe import last_per_key
from shelfgap.operators.median import exact_median
from shelfgap.plans.lake.gold import SEGMENT_COLUMNS
from shelfgap.plans.lake.listings import (
    FRESHNESS_ORDER,
    OFFER_KEY,
    filter_priced_listings,
    read_listings,
)
from shelfgap.plans.lake.silver import build_silver
from shelfgap.workspace import materialize

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Minimum sample size for a segment's median to be a reliable baseline.
MIN_SEGMENT_PRICES = 5

# Prices outside 0.1x to 10x the segment median are outliers.
PLAUSIBLE_RATIO_BOUNDS = (0.1, 10)


def compute_seller_spread(listings: DataFrame) -> DataFrame:
    """Return the seller count, cheapest seller and price range of the latest offers per title and market."""
    latest_offers = last_per_key(
        filter_priced_listings(listings, "title", "source"), OFFER_KEY, FRESHNESS_ORDER
    )
    return latest_offers.groupBy("title", "market").agg(
        F.count("*").alias("sellers"),
        F.min(F.struct("price_sar", "source"))["source"].alias("cheapest_source"),
        F.min("price_sar").alias("lowest_price_sar"),
        F.max("price_sar").alias("highest_price_sar"),
    )


def find_price_outliers(silver: DataFrame) -> DataFrame:
    """Find price outliers relative to the exact median for each market, category and brand."""
    price = F.col("product_price")
    median = F.col("median")
    products = materialize(
        silver.select("product_title", *SEGMENT_COLUMNS, "product_price")
    )
    medians = exact_median(products.where(price > 0), SEGMENT_COLUMNS, "product_price")
    ratio = F.round(price / median, 6)
    # The medians are safe to broadcast: the label rules bound the segment count regardless of data volume.
    return (
        products.join(
            F.broadcast(medians.where(F.col("value_count") >= MIN_SEGMENT_PRICES)),
            list(SEGMENT_COLUMNS),
        )
        .where(~ratio.between(*PLAUSIBLE_RATIO_BOUNDS))
        .select(*products.columns, median.alias("median_price"))
        .withColumn(
            "direction", F.when(price < F.col("median_price"), "low").otherwise("high")
        )
    )


def estimate_price_quantiles(listings: DataFrame) -> DataFrame:
    """Compute approximate SAR price quantiles per market and category. Only bounded-size sketches are shuffled."""
    estimates = F.percentile_approx(
        "price_sar", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    groups = filter_priced_listings(listings).groupBy(
        "market", rule_based_category(F.col("title")).alias("category")
    )
    return groups.agg(
        F.count("*").alias("row_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES))
    )


def cheapest_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller with the lowest current price for each title in each market."""
    return compute_seller_spread(read_listings(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price outliers in the silver table that would distort the gold averages."""
    return find_price_outliers(build_silver(read_listings(spark, data_dir)))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quantiles per market and category over the full listing history."""
    return estimate_price_quantiles(read_listings(spark, data_dir))
