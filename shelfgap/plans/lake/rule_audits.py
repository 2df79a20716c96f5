"""Audit the price parsers and brand rules against the listing history.

Prices and titles are heavily duplicated, so each report pre-aggregates them and runs the rules once per distinct value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.labels import (
    is_substring_only_match,
    dashboard_brand,
    rule_based_brand,
)
from shelfgap.functions.prices import (
    extract_first_number,
    parse_price_from_digits,
    parse_price_without_currency,
    price_format_pattern,
)
from shelfgap.operators.columns import compute_once
from shelfgap.plans.lake.listings import read_listings


def audit_parsers_by_format(listings: DataFrame) -> DataFrame:
    """Count, per price format, the rows each parser can parse and the rows the digits parser gets wrong."""
    raw_price = F.col("price")
    price_counts = (
        listings.where(raw_price.isNotNull())
        .groupBy("price")
        .agg(F.count("*").alias("copies"))
    )
    parsed_prices = price_counts.select(
        "copies",
        price_format_pattern(raw_price).alias("price_shape"),
        parse_price_without_currency(raw_price).alias("marks"),
        parse_price_from_digits(raw_price).alias("digits"),
        extract_first_number(raw_price).alias("number"),
    )
    return parsed_prices.groupBy("price_shape").agg(
        F.sum("copies").alias("row_count"),
        _count_rows_where(F.col("marks").isNotNull()).alias("token_parsed"),
        _count_rows_where(F.col("digits").isNotNull()).alias("digits_parsed"),
        _count_rows_where(F.col("number").isNotNull()).alias("number_parsed"),
        _count_rows_where(F.col("digits") != F.col("number")).alias("misread_rows"),
    )


def build_brand_crosstab(listings: DataFrame) -> DataFrame:
    """Cross-tabulate the two brand classifiers, counting rows, distinct titles and substring-only matches."""
    title = F.col("title")
    title_counts = listings.groupBy("title").agg(F.count("*").alias("copies"))
    labelled = compute_once(
        title_counts,
        rule_brand=rule_based_brand(title),
        list_brand=dashboard_brand(title),
    )
    return labelled.groupBy("rule_brand", "list_brand").agg(
        F.sum("copies").alias("row_count"),
        F.count(title).alias("titles"),
        F.count_if(is_substring_only_match(title, F.col("rule_brand"))).alias(
            "inside_word_titles"
        ),
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("copies")).otherwise(0))


def price_parser_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three price parsers on each price format in bronze."""
    return audit_parsers_by_format(read_listings(spark, data_dir))


def brand_rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the two brand classifiers agree and disagree on bronze listings."""
    return build_brand_crosstab(read_listings(spark, data_dir))
