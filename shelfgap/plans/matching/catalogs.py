"""Read the Saudi and US catalogues and prepare them for matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.prices import parse_price_from_digits
from shelfgap.functions.titles import tokenize
from shelfgap.sources.tables import read_table

KSA = "KSA"
US = "US"

# Minimum similarity score for two titles to count as a match.
MATCH_THRESHOLD = 0.15

# Minimum similarity score to accept a match without review.
STRONG_MATCH_THRESHOLD = 0.5


def prepare_products(catalog: DataFrame) -> DataFrame:
    """Convert catalogue rows to the matcher's input schema: ``(id, market, title, price, tokens)``."""
    return catalog.select(
        F.col("row_id").alias("id"),
        "market",
        F.col("product_title").alias("title"),
        parse_price_from_digits(F.col("product_price")).alias("price"),
        tokenize(F.col("product_title")).alias("tokens"),
    )


def split_markets(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split products into Saudi and US DataFrames."""
    return products.where(F.col("market") == KSA), products.where(F.col("market") == US)


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the standard catalogue for both markets, prepared for matching."""
    return prepare_products(read_table(spark, data_dir, "market_catalog"))


def read_markets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the standard catalogue as separate Saudi and US DataFrames."""
    return split_markets(read_products(spark, data_dir))


def rename_pair_columns(pairs: DataFrame) -> DataFrame:
    """Rename the matcher's id and score columns to the names used in reports."""
    return pairs.withColumnsRenamed(
        {"id": "ksa_row_id", "partner_id": "us_row_id", "score": "match_score"}
    )
