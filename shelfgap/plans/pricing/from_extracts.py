"""End-to-end file pipeline: clean both sources, merge per market, match, compare prices and validate the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.titles import tokenize
from shelfgap.operators.ordered import composite_sort_key
from shelfgap.plans.cleaning.catalog import catalog_order, merge_sources
from shelfgap.plans.cleaning.extract_files import (
    standardize_records,
    set_aside,
    parse_files,
)
from shelfgap.plans.cleaning.standardize import union_sources
from shelfgap.plans.collection.dumps import (
    flatten_dumps,
    standardize_items,
    report_skipped,
)
from shelfgap.plans.matching.catalogs import split_markets
from shelfgap.plans.pricing.checks import check_export
from shelfgap.plans.pricing.comparison import (
    COMPARISON_COLUMNS,
    compare_prices,
    export_comparison,
)
from shelfgap.sources.exports import export
from shelfgap.sources.raw_files import read_dumps, read_extracts
from shelfgap.sources.tables import read_parquet, table_location
from shelfgap.workspace import new_scratch_dir, run_in_parallel, materialize


def compare_extracts(
    spark: SparkSession, marketplace: str, search: str, out: str
) -> DataFrame:
    """Clean, merge and compare the marketplace and search Parquet extracts."""
    return compare_sources(
        union_sources(read_parquet(spark, marketplace), read_parquet(spark, search)),
        out,
    )


def compare_extract_files(spark: SparkSession, extracts: str, out: str) -> DataFrame:
    """Clean, merge and compare a directory or bundle of CSV extracts, quarantining unreadable input."""
    parsed_files = materialize(parse_files(read_extracts(spark, extracts)))
    comparison, _ = run_in_parallel(
        spark,
        lambda: compare_sources(standardize_records(parsed_files), out),
        lambda: set_aside(parsed_files, out),
    )
    return comparison


def compare_dumps(spark: SparkSession, dumps: str, out: str) -> DataFrame:
    """Clean, merge and compare a directory or bundle of JSON dumps, without intermediate CSV files."""
    documents = flatten_dumps(read_dumps(spark, dumps))
    comparison, _ = run_in_parallel(
        spark,
        lambda: compare_sources(standardize_items(documents), out),
        lambda: report_skipped(documents, out),
    )
    return comparison


def compare_sources(sources: DataFrame, out: str) -> DataFrame:
    """Build the catalogs, comparison and validation report under ``out`` from standardized source rows.

    Each output is fully overwritten, so an interrupted job can safely be rerun.
    """
    spark = sources.sparkSession
    catalog = materialize(merge_sources(sources))
    comparison, _ = run_in_parallel(
        spark,
        lambda: _compare_and_export(catalog, out),
        lambda: export(catalog, f"{out}/final_catalog", per=["market"]),
    )
    check_export(spark, out)
    return comparison


def _compare_and_export(catalog: DataFrame, out: str) -> DataFrame:
    # Ties are broken by lowest ID, so IDs must follow the catalog's precedence order.
    products = catalog.select(
        composite_sort_key(*catalog_order(), minor_digits=32).alias("id"),
        "market",
        "asin",
        F.col("product_title").alias("title"),
        F.abs("product_price").alias("price"),
        tokenize(F.col("product_title")).alias("tokens"),
    )
    ksa, us = split_markets(products)
    comparison = compare_prices(ksa, us, "asin").select(
        F.col("asin").alias("ksa_asin"),
        F.col("partner_asin").alias("us_asin"),
        *COMPARISON_COLUMNS,
    )
    return export_comparison(comparison, ksa, out)


def extracts_to_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the standard extracts."""
    marketplace_path = table_location(data_dir, "extra_products")
    search_path = table_location(data_dir, "device_products")
    return compare_extracts(
        spark, marketplace_path, search_path, new_scratch_dir(spark, "comparison")
    )


def extract_files_to_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the raw CSV extracts."""
    return compare_extract_files(
        spark,
        table_location(data_dir, "csv_extracts"),
        new_scratch_dir(spark, "comparison"),
    )


def dumps_to_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the collected JSON dumps."""
    return compare_dumps(
        spark,
        table_location(data_dir, "product_dumps"),
        new_scratch_dir(spark, "comparison"),
    )
