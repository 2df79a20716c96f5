"""Match each Saudi product to its most similar US product and compute the price gap in SAR."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.lexicon import SAR_PER_USD
from shelfgap.functions.numbers import round_cents
from shelfgap.functions.prices import price_gap_columns
from shelfgap.operators.columns import all_not_null
from shelfgap.plans.matching.best import match_products, filter_matched, with_partner
from shelfgap.plans.matching.catalogs import (
    MATCH_THRESHOLD,
    prepare_products,
    split_markets,
)
from shelfgap.reporting import write_report
from shelfgap.sources.exports import export
from shelfgap.sources.stored import CSV, StoredTable
from shelfgap.sources.tables import read_parquet, table_location
from shelfgap.workspace import new_scratch_dir, run_in_parallel, materialize

# Columns of the exported comparison that follow the two product ID columns.
COMPARISON_COLUMNS = (
    "product_title_ksa",
    "product_title_us",
    "price_ksa_sar",
    "price_us_usd",
    "price_us_in_sar",
    "price_diff_sar",
    "price_diff_percent",
    "match_score",
)

REPORT_COLUMN_MAPPING = {
    "id": "ksa_row_id",
    "partner_id": "us_row_id",
    "title": "product_title_ksa",
    "partner_title": "product_title_us",
    "price": "price_ksa_sar",
    "partner_price": "price_us_usd",
}


def compare_prices(
    ksa: DataFrame,
    us: DataFrame,
    *partner_columns: str,
    threshold: float = MATCH_THRESHOLD,
    rate: float = SAR_PER_USD,
) -> DataFrame:
    """Return the best matches where both prices are non-null, with the price gap and unrounded ``score``.

    US products with a null price remain match candidates: if one is the best match, the pair is dropped rather
    than falling back to the second-best match, which is probably a different product.
    """
    matches = filter_matched(
        match_products(ksa.where(all_not_null("price")), us, threshold)
    )
    pairs = with_partner(matches, us, "title", "price", *partner_columns)
    gap_columns = price_gap_columns(F.col("price"), F.col("partner_price"), rate)
    comparison = pairs.where(all_not_null("partner_price")).withColumns(
        {**gap_columns, "match_score": round_cents(F.col("score"))}
    )
    return comparison.withColumnsRenamed(REPORT_COLUMN_MAPPING)


def export_comparison(comparison: DataFrame, ksa: DataFrame, out: str) -> DataFrame:
    """Export a comparison as CSV, sorted by descending match score, and report its coverage of Saudi products.

    The first column is the tiebreaker. It also reduces sort skew by spreading rows with equal scores across tasks.
    """
    comparison = materialize(comparison)
    sorted_comparison = comparison.orderBy(F.desc("match_score"), comparison.columns[0])
    coverage_flags = ksa.select(F.lit(False).alias("compared")).union(
        comparison.select(F.lit(True))
    )
    coverage = coverage_flags.agg(
        F.count_if("compared").alias("compared_rows"),
        F.count_if(~F.col("compared")).alias("ksa_rows"),
    )
    run_in_parallel(
        ksa.sparkSession,
        lambda: export(sorted_comparison, _export_location(out)),
        lambda: write_report("Comparison", coverage, f"{out}/comparison_coverage"),
    )
    return comparison


def read_exported_comparison(spark: SparkSession, out: str) -> DataFrame:
    """Read the exported comparison with all columns as strings."""
    return StoredTable(spark, _export_location(out), CSV).read()


def _export_location(out: str) -> str:
    return f"{out}/price_comparison"


def compare_catalogs(
    spark: SparkSession, catalog: str, out: str, rate: float = SAR_PER_USD
) -> DataFrame:
    """Compare the two markets in the Parquet catalog at path ``catalog`` and export the result under ``out``."""
    ksa, us = split_markets(prepare_products(read_parquet(spark, catalog)))
    comparison = compare_prices(ksa, us, rate=rate).select(
        "ksa_row_id", "us_row_id", *COMPARISON_COLUMNS
    )
    return export_comparison(comparison, ksa, out)


def price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the price comparison on the standard catalog."""
    return compare_catalogs(
        spark,
        table_location(data_dir, "market_catalog"),
        new_scratch_dir(spark, "comparison"),
    )
