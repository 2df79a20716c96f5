"""Merge the standardized sources into one catalog per market, and report row counts and rejected rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.operators.dedupe import first_per_key
from shelfgap.operators.joins import join_lookup
from shelfgap.plans.cleaning.rules import (
    clean_products,
    flag_prices,
    is_device,
    is_product,
)
from shelfgap.plans.cleaning.standardize import MARKETPLACE, SEARCH, read_sources
from shelfgap.reporting import write_report
from shelfgap.sources.exports import export
from shelfgap.sources.stored import StoredTable
from shelfgap.workspace import new_scratch_dir, run_in_parallel, materialize

PRODUCT_KEY = ("market", "asin")


def catalog_order() -> list[Column]:
    """Return the sort order for deduplication: marketplace rows before search rows, then file order."""
    return [F.col("origin") != MARKETPLACE, F.col("row_id")]


def clean_each_source(sources: DataFrame) -> DataFrame:
    """Clean the sources and deduplicate by market, origin and ASIN."""
    return clean_products(sources, ["market", "origin"], ["row_id"])


def merge_sources(sources: DataFrame) -> DataFrame:
    """Clean and deduplicate by market and ASIN in a single shuffle. Marketplace rows take precedence."""
    return clean_products(sources, ["market"], catalog_order())


def count_rows_by_stage(sources: DataFrame) -> DataFrame:
    """Count the rows left after each cleaning stage, plus missing prices and discounts, per market and origin."""
    flagged = flag_prices(sources).select(
        *PRODUCT_KEY,
        "origin",
        "price_missing",
        "has_discount",
        is_device().alias("is_device"),
        F.when(is_product(), F.col("row_id")).alias("place"),
    )
    product_stats = flagged.groupBy(*PRODUCT_KEY).agg(
        *(
            _aggregate_origin_stats(origin).alias(origin)
            for origin in (MARKETPLACE, SEARCH)
        )
    )
    origin_stats = product_stats.select(
        "market",
        F.col(MARKETPLACE)["cleaned"].alias("in_marketplace"),
        F.inline(F.array(MARKETPLACE, SEARCH)),
    )
    takes_precedence = (F.col("origin") == MARKETPLACE) | ~F.col("in_marketplace")
    return (
        origin_stats.where(F.col("rows_read") > 0)
        .groupBy("market", "origin")
        .agg(
            F.sum("rows_read").alias("rows_read"),
            F.sum("device_rows").alias("device_rows"),
            F.count_if("cleaned").alias("cleaned_rows"),
            F.count_if("price_missing").alias("missing_price"),
            F.count_if("has_discount").alias("discounted"),
            F.count_if(F.col("cleaned") & takes_precedence).alias("final_rows"),
        )
    )


def _aggregate_origin_stats(origin: str) -> Column:
    """Aggregate a product's rows from one origin into a struct of row counts and the retained row's price flags."""
    matches_origin = F.col("origin") == origin
    origin_row_id = F.when(matches_origin, F.col("place"))
    return F.struct(
        F.lit(origin).alias("origin"),
        F.count_if(matches_origin).alias("rows_read"),
        F.count_if(matches_origin & F.col("is_device")).alias("device_rows"),
        (F.count(origin_row_id) > 0).alias("cleaned"),
        F.min_by("price_missing", origin_row_id).alias("price_missing"),
        F.min_by("has_discount", origin_row_id).alias("has_discount"),
    )


def find_rejected_rows(sources: DataFrame) -> DataFrame:
    """Return the rows excluded from the catalog, with the rejection reason and, for duplicates, the retained row."""
    row_id = F.col("row_id")
    from_marketplace = F.col("origin") == MARKETPLACE
    first_row_ids = (
        sources.where(is_product())
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.min(F.when(from_marketplace, row_id)).alias("marketplace_row"),
            F.min(F.when(~from_marketplace, row_id)).alias("search_row"),
        )
    )
    marketplace_row = F.col("marketplace_row")
    search_row = F.col("search_row")
    retained_origin = F.when(marketplace_row.isNotNull(), MARKETPLACE).otherwise(SEARCH)
    reason = (
        F.when(~is_device(), "non_device")
        .when(F.isnull("asin"), "no_asin")
        .when(
            row_id > F.when(from_marketplace, marketplace_row).otherwise(search_row),
            "duplicate_in_source",
        )
        .when(F.col("origin") != retained_origin, "duplicate_across_sources")
    )
    classified = join_lookup(sources, first_row_ids, PRODUCT_KEY, "left").select(
        "origin",
        "row_id",
        *PRODUCT_KEY,
        reason.alias("reason"),
        F.when(is_product(), retained_origin).alias("kept_origin"),
        F.when(is_product(), F.coalesce(marketplace_row, search_row)).alias(
            "kept_row_id"
        ),
    )
    return classified.where(F.col("reason").isNotNull())


def clean_with_report(sources: DataFrame, out: str) -> DataFrame:
    """Clean each source, report row counts per stage, and return the cleaned rows materialized for reuse."""
    cleaned, _ = run_in_parallel(
        sources.sparkSession,
        lambda: materialize(clean_each_source(sources)),
        lambda: write_report(
            "Cleaning", count_rows_by_stage(sources), f"{out}/cleaning_report"
        ),
    )
    return cleaned


def build_catalog(sources: DataFrame, out: str) -> DataFrame:
    """Export the cleaned rows per market and source and the merged catalog per market, and return the catalog."""
    cleaned = clean_with_report(sources, out)
    catalog = first_per_key(cleaned, PRODUCT_KEY, catalog_order())
    run_in_parallel(
        sources.sparkSession,
        lambda: export(cleaned, f"{out}/cleaned", per=["market", "origin"]),
        lambda: export(catalog, f"{out}/final_catalog", per=["market"]),
    )
    return catalog


def build_tagged_markets(sources: DataFrame, out: str) -> DataFrame:
    """Export each market's cleaned rows without deduplicating across sources, flagging missing prices or titles."""
    has_issue = F.isnull("product_price") | F.isnull("product_title")
    tagged = materialize(clean_each_source(sources).withColumn("has_issue", has_issue))
    counts = tagged.groupBy("market").agg(
        F.count("*").alias("rows"), F.count_if("has_issue").alias("issues")
    )
    run_in_parallel(
        sources.sparkSession,
        lambda: export(tagged, f"{out}/tagged_markets", per=["market"]),
        lambda: write_report("Tagged", counts, f"{out}/tagging_report"),
    )
    return tagged


def final_market_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one cleaned catalog per market from both sources."""
    return build_catalog(
        read_sources(spark, data_dir), new_scratch_dir(spark, "catalog")
    ).select(
        *PRODUCT_KEY,
        "origin",
        "row_id",
        "product_title",
        "product_price",
        "product_original_price",
        "product_star_rating",
        "source",
        "device_category",
        "price_missing",
        "has_discount",
    )


def merge_tagged_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows of both sources, with incomplete rows flagged."""
    return build_tagged_markets(
        read_sources(spark, data_dir), new_scratch_dir(spark, "catalog")
    ).select(
        "market",
        "origin",
        "asin",
        "row_id",
        "product_title",
        "product_price",
        "device_category",
        "has_discount",
        "has_issue",
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's row counts after each cleaning stage."""
    return count_rows_by_stage(read_sources(spark, data_dir))


def rejected_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the rows rejected during cleaning."""
    table = StoredTable(spark, new_scratch_dir(spark, "rejected-products"))
    return table.replace(find_rejected_rows(read_sources(spark, data_dir))).read()
