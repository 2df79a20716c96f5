"""Title tokens used for matching, and candidates for the translation and stop-word lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.titles import (
    arabic_terms,
    normalize_title,
    tokenize,
    tokenize_normalized,
)
from shelfgap.plans.lake.listings import read_listings
from shelfgap.plans.matching.catalogs import read_markets, read_products

# Titles with fewer tokens than this are rarely matched correctly.
WEAK_TITLE_TOKEN_THRESHOLD = 3

FREQUENT_TOKEN_MIN_PERCENT = 1


def find_missing_translations(products: DataFrame) -> DataFrame:
    """Return each Arabic term left after normalization, with its total and low-token row counts."""
    normalized = F.col("normalized")
    terms = (
        products.select("id", normalize_title(F.col("title")).alias("normalized"))
        .withColumn(
            "is_weak",
            F.size(tokenize_normalized(normalized)) < WEAK_TITLE_TOKEN_THRESHOLD,
        )
        .withColumn("term", F.explode(arabic_terms(normalized)))
    )
    return terms.groupBy("term").agg(
        F.count("*").alias("row_count"),
        F.count_if("is_weak").alias("weak_rows"),
        F.min("id").alias("first_row_id"),
    )


def find_frequent_tokens(
    listings: DataFrame, min_percent: float = FREQUENT_TOKEN_MIN_PERCENT
) -> DataFrame:
    """Return the title tokens that appear in at least ``min_percent`` percent of all rows.

    Tokenization is expensive and titles repeat across the history, so each distinct title is tokenized
    once and weighted by its row count. This avoids the need for a sketch and gives exact counts.
    """
    titles = listings.groupBy("title").agg(F.count("*").alias("rows"))
    terms = titles.select("rows", F.explode(tokenize(F.col("title"))).alias("token"))
    counts = terms.groupBy("token").agg(F.sum("rows").alias("row_estimate"))
    return counts.where(
        F.col("row_estimate") * 100
        >= listings.select(F.count("*")).scalar() * min_percent
    )


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized title and matching tokens for each catalog row."""
    titles = read_products(spark, data_dir).select(
        F.col("id").alias("row_id"),
        normalize_title(F.col("title")).alias("normalized_title"),
    )
    tokens = tokenize_normalized(F.col("normalized_title"))
    return titles.withColumns(
        {"tokens": F.array_join(tokens, " "), "token_count": F.size(tokens)}
    )


def untranslated_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Arabic terms in Saudi titles that are missing from the translation list."""
    ksa, _ = read_markets(spark, data_dir)
    return find_missing_translations(ksa)


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tokens in the listing history as stop-word candidates."""
    return find_frequent_tokens(read_listings(spark, data_dir))
