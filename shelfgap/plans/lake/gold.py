"""Gold tables: the brand summary and the dashboard's star schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.lexicon import DASHBOARD_DEFAULTS
from shelfgap.functions.numbers import round_cents
from shelfgap.plans.lake.listings import read_listings
from shelfgap.plans.lake.silver import build_silver, upsert_history, rebuild_silver
from shelfgap.sources.stored import StoredTable
from shelfgap.workspace import new_scratch_dir, run_in_parallel, materialize

DIMENSION_TABLE = "gold_dim_product"
FACT_TABLE = "gold_fact_products"
MERGED_DIMENSION_TABLE = "gold_dim_listing"
MERGED_FACT_TABLE = "gold_fact_listings"

# Columns of each published table. The first two come from two-market silver, the others from merged silver.
STAR_COLUMNS = {
    DIMENSION_TABLE: (
        "product_title",
        "asin",
        "brand",
        "category",
        "source",
        *DASHBOARD_DEFAULTS,
        "market",
    ),
    FACT_TABLE: (
        "product_title",
        "product_price",
        "product_star_rating",
        "rating_count",
        *DASHBOARD_DEFAULTS,
        "market",
        "category",
    ),
    MERGED_DIMENSION_TABLE: ("title", "asin", "brand", "source"),
    MERGED_FACT_TABLE: ("title", "price", "rating", "rating_count"),
}

SEGMENT_COLUMNS = ("market", "category", "brand")


def build_average_columns(
    price_col: str = "product_price", rating_col: str = "product_star_rating"
) -> list[Column]:
    """Build aggregate expressions for the rounded average price and rating. Null ratings are ignored."""
    return [
        round_cents(F.avg(price_col)).alias("avg_price"),
        round_cents(F.avg(rating_col)).alias("avg_rating"),
    ]


def write_brand_summary(silver: DataFrame, lake: str) -> StoredTable:
    """Overwrite the brand table from two-market silver. Only marketplace products, which have an ASIN, are counted."""
    summary = silver.groupBy(F.trim("brand").alias("brand")).agg(
        F.count("asin").alias("total_products"), *build_average_columns()
    )
    return StoredTable(silver.sparkSession, f"{lake}/gold_brand").replace(summary)


def publish_star_table(silver: DataFrame, lake: str, name: str) -> DataFrame:
    """Overwrite a fact or dimension table, including its schema, and return the published table."""
    return StoredTable(silver.sparkSession, f"{lake}/{name}").publish(
        silver.select(*STAR_COLUMNS[name]), name
    )


def rebuild_gold(silver: DataFrame, lake: str) -> DataFrame:
    """Overwrite the brand, fact and dimension tables from two-market silver, and return the fact-dimension join."""
    facts, dimension, _ = run_in_parallel(
        silver.sparkSession,
        lambda: publish_star_table(silver, lake, FACT_TABLE),
        lambda: publish_star_table(silver, lake, DIMENSION_TABLE),
        lambda: write_brand_summary(silver, lake),
    )
    return join_star(facts, dimension)


def rebuild_merged_gold(silver: DataFrame, lake: str) -> DataFrame:
    """Overwrite the brand, fact and dimension tables from merged silver, and return the brand table."""
    silver = materialize(silver)
    summary = silver.groupBy("brand").agg(
        F.count("*").alias("total_products"), *build_average_columns("price", "rating")
    )
    brand_table = StoredTable(silver.sparkSession, f"{lake}/gold_brand_merged")
    run_in_parallel(
        silver.sparkSession,
        lambda: brand_table.replace(summary),
        lambda: publish_star_table(silver, lake, MERGED_FACT_TABLE),
        lambda: publish_star_table(silver, lake, MERGED_DIMENSION_TABLE),
    )
    return brand_table.read()


def join_star(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join the facts to the product dimension to add ASIN, brand and seller."""
    return facts.join(
        dimension.select("product_title", "asin", "brand", "source"), "product_title"
    )


def build_dashboard_cube(
    products: DataFrame, dimensions: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Aggregate counts, prices and ratings for every combination of dimensions; ``ALL`` marks a rolled-up dimension.

    Products are pre-aggregated per seller, so the cube expands those aggregates instead of every product row.
    """
    price = F.col("product_price")
    rating = F.col("product_star_rating")
    rating_weight = F.when(
        rating.isNotNull() & (F.col("rating_count") > 0),
        F.col("rating_count").cast("double"),
    )
    seller_stats = products.groupBy(*dimensions, "source").agg(
        F.count("*").alias("products"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.sum(price).alias("price_total"),
        F.sum(rating * rating_weight).alias("stars"),
        F.sum(rating_weight).alias("votes"),
    )
    cube = seller_stats.cube(*dimensions).agg(
        F.sum("products").alias("products"),
        F.count_distinct("source").alias("sellers"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        (F.sum("price_total") / F.sum("products")).alias("avg_price"),
        (F.sum("stars") / F.sum("votes")).alias("weighted_rating"),
    )
    return cube.fillna("ALL", list(dimensions))


def gold_brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product count, average price and average rating per brand from merged silver."""
    lake = new_scratch_dir(spark, "lake")
    return rebuild_merged_gold(
        upsert_history(read_listings(spark, data_dir), lake), lake
    )


def gold_brand_summary_sar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marketplace product count, average SAR price and average rating per brand across both markets."""
    lake = new_scratch_dir(spark, "lake")
    return write_brand_summary(
        rebuild_silver(read_listings(spark, data_dir), lake), lake
    ).read()


def gold_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product dimension table."""
    lake = new_scratch_dir(spark, "lake")
    return publish_star_table(
        rebuild_silver(read_listings(spark, data_dir), lake), lake, DIMENSION_TABLE
    )


def gold_fact_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the price and rating fact table."""
    lake = new_scratch_dir(spark, "lake")
    return publish_star_table(
        rebuild_silver(read_listings(spark, data_dir), lake), lake, FACT_TABLE
    )


def star_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard metrics for every combination of market, category and brand.

    The fact and dimension tables are projections of silver with the same key, so using silver avoids a redundant join.
    """
    return build_dashboard_cube(build_silver(read_listings(spark, data_dir)))
