"""Cluster listings of the same product by transitively linking similar or identical titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.titles import tokenize
from shelfgap.operators.columns import all_not_null
from shelfgap.operators.components import connected_components
from shelfgap.operators.joins import join_lookup
from shelfgap.operators.similarity import similarity_clusters
from shelfgap.plans.lake.listings import read_listings
from shelfgap.plans.matching.catalogs import read_products
from shelfgap.workspace import materialize

NEAR_DUPLICATE_THRESHOLD = 0.7

# Titles with fewer tokens are too generic to identify two ids as the same product.
MIN_TITLE_TOKENS = 3


def cluster_products(
    products: DataFrame, threshold: float = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Cluster near-duplicate titles and return each row with its cluster's minimum id, size and market count."""
    members = materialize(
        similarity_clusters(products, threshold).select("id", "market", "cluster")
    )
    cluster_stats = members.groupBy("cluster").agg(
        F.min("id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.count_distinct("market").cast("int").alias("markets"),
    )
    assignments = members.select(F.col("id").alias("row_id"), "cluster")
    return join_lookup(assignments, cluster_stats, ["cluster"]).drop("cluster")


def group_asins(listings: DataFrame) -> DataFrame:
    """Group ASINs connected by shared titles and return each with its group's minimum ASIN, size and title count.

    Each ASIN gets an edge only to the minimum ASIN of each of its titles, which connects a title's ASINs
    without generating all pairs.
    """
    title = F.col("title")
    asin_titles = (
        listings.where(all_not_null("asin")).select("asin", "title").distinct()
    )
    asin_titles = materialize(
        asin_titles.withColumn(
            "title", F.when(F.size(tokenize(title)) >= MIN_TITLE_TOKENS, title)
        )
    )
    hubs = (
        asin_titles.where(all_not_null("title"))
        .groupBy("title")
        .agg(F.min("asin").alias("hub"))
    )
    edges = (
        join_lookup(asin_titles, hubs, ["title"])
        .where(F.col("asin") != F.col("hub"))
        .select("asin", "hub")
    )

    members = join_lookup(
        asin_titles,
        connected_components(edges).toDF("asin", "component"),
        ["asin"],
        "left",
    )
    members = materialize(
        members.withColumn("component", F.coalesce("component", "asin"))
    )
    group_stats = members.groupBy("component").agg(
        F.min("asin").alias("group_asin"),
        F.count_distinct("asin").alias("group_size"),
        F.count_distinct("title").alias("group_titles"),
    )
    return join_lookup(
        members.select("asin", "component").distinct(), group_stats, ["component"]
    ).drop("component")


def duplicate_title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the catalogue rows of both markets by near-duplicate titles."""
    return cluster_products(read_products(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve product identity across title changes and relistings."""
    return group_asins(read_listings(spark, data_dir))
