"""Aggregate and rank price gaps between the Saudi and US markets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.labels import rule_based_brand, rule_based_category
from shelfgap.functions.prices import price_gap_columns, price_ratio
from shelfgap.functions.titles import jaccard, tokenize
from shelfgap.operators.columns import all_not_null
from shelfgap.operators.dedupe import top_per_key
from shelfgap.operators.median import exact_median
from shelfgap.plans.cleaning.catalog import merge_sources
from shelfgap.plans.cleaning.standardize import read_sources
from shelfgap.plans.matching.catalogs import (
    KSA,
    STRONG_MATCH_THRESHOLD,
    US,
    read_markets,
)
from shelfgap.plans.pricing.comparison import compare_prices
from shelfgap.workspace import materialize

TOP_GAP_COUNT = 10


def _filter_positive_prices(comparison: DataFrame) -> DataFrame:
    return comparison.where((F.col("price_ksa_sar") > 0) & (F.col("price_us_usd") > 0))


def _with_segment(df: DataFrame, title_column: str) -> DataFrame:
    return df.withColumns(
        {
            "brand": rule_based_brand(F.col(title_column)),
            "category": rule_based_category(F.col(title_column)),
        }
    )


def aggregate_gaps_by_segment(
    comparison: DataFrame, labelled: bool = False
) -> DataFrame:
    """Count pairs priced higher or lower in KSA and compute median and basket price ratios per brand and category.

    Set ``labelled`` if the comparison already has ``brand`` and ``category``, so titles can be pruned from its joins.
    """
    segment_columns = ["brand", "category"]
    if not labelled:
        comparison = _with_segment(comparison, "product_title_ksa")
    ksa_price = F.col("price_ksa_sar")
    us_price = F.col("price_us_usd")
    gap = F.col("price_diff_sar")
    pairs = materialize(
        _filter_positive_prices(comparison).select(
            *segment_columns, ksa_price, us_price, gap
        )
    )
    totals = pairs.groupBy(*segment_columns).agg(
        F.count("*").alias("pairs"),
        F.count_if(gap > 0).alias("dearer_in_ksa"),
        F.count_if(gap < 0).alias("cheaper_in_ksa"),
        price_ratio(F.sum(ksa_price), F.sum(us_price)).alias("basket_ratio"),
    )
    medians = exact_median(
        pairs.withColumn("ratio", price_ratio(ksa_price, us_price)),
        segment_columns,
        "ratio",
    )
    return totals.join(medians, segment_columns).select(
        *segment_columns,
        "pairs",
        "dearer_in_ksa",
        "cheaper_in_ksa",
        F.col("median").alias("median_ratio"),
        "basket_ratio",
    )


def get_largest_gaps(comparison: DataFrame, top_n: int = TOP_GAP_COUNT) -> DataFrame:
    """Return the ``top_n`` pairs by absolute SAR price gap for each category and direction."""
    gap = F.col("price_diff_sar")
    group_columns = {
        "category": rule_based_category(F.col("product_title_ksa")),
        "direction": F.when(gap > 0, "dearer_in_ksa").otherwise("cheaper_in_ksa"),
    }
    pairs = (
        _filter_positive_prices(comparison).where(gap != 0).withColumns(group_columns)
    )
    ranked = top_per_key(
        pairs, list(group_columns), [F.abs(gap).desc(), "ksa_row_id"], top_n, "gap_rank"
    )
    return ranked.select(
        *group_columns,
        "gap_rank",
        "ksa_row_id",
        "us_row_id",
        "price_diff_sar",
        "price_diff_percent",
    )


def compute_gaps_by_asin(catalog: DataFrame) -> DataFrame:
    """Compute the price gap and title similarity for each ASIN with a positive price in both markets."""
    offer = F.struct(
        F.col("product_price").alias("price"), F.col("product_title").alias("title")
    )
    offers = (
        catalog.where(F.col("product_price") > 0)
        .groupBy("asin")
        .pivot("market", [KSA, US])
        .agg(F.max(offer))
    )
    ksa, us = F.col(KSA), F.col(US)
    gap_columns = price_gap_columns(ksa["price"], us["price"])
    return offers.where(all_not_null(KSA, US)).select(
        "asin",
        ksa["price"].alias("price_ksa_sar"),
        us["price"].alias("price_us_usd"),
        *(
            gap_columns[name].alias(name)
            for name in ("price_diff_sar", "price_diff_percent")
        ),
        jaccard(tokenize(ksa["title"]), tokenize(us["title"])).alias("title_score"),
    )


def price_gap_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize Saudi/US price gaps by brand and category."""
    ksa, us = read_markets(spark, data_dir)
    return aggregate_gaps_by_segment(
        compare_prices(_with_segment(ksa, "title"), us), labelled=True
    )


def top_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten strong matches with the largest price gaps for each category and direction."""
    return get_largest_gaps(
        compare_prices(*read_markets(spark, data_dir), threshold=STRONG_MATCH_THRESHOLD)
    )


def same_asin_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price gaps for products with the same ASIN in both markets."""
    return compute_gaps_by_asin(merge_sources(read_sources(spark, data_dir)))
