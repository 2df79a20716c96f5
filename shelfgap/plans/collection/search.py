"""Combine paginated search responses into device lists, tagged with their search category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgap.functions.labels import rule_based_category
from shelfgap.operators.joins import join_lookup
from shelfgap.operators.totals import ensure_grand_total
from shelfgap.reporting import write_report
from shelfgap.sources.exports import export
from shelfgap.sources.stored import JSON
from shelfgap.sources.tables import read_table
from shelfgap.workspace import new_scratch_dir, run_in_parallel, materialize

# Composite key shared by all pages of one search.
SEARCH_KEY = ("run_id", "market", "keyword")


def with_outcome(pages: DataFrame) -> DataFrame:
    """Add each request's ``outcome``: ``failed``, ``empty``, ``used``, or ``beyond_end``.

    A search ends at its first failed or empty page, so results from later pages are ignored.
    """
    is_success = F.col("status_code").eqNullSafe(200)
    has_items = F.coalesce(F.size("shopping") > 0, F.lit(False))
    last_pages = (
        pages.where(~(is_success & has_items))
        .groupBy(*SEARCH_KEY)
        .agg(F.min("page_no").alias("last_page"))
    )
    outcome = (
        F.when(~is_success, "failed")
        .when(~has_items, "empty")
        .when(F.col("page_no") > F.col("last_page"), "beyond_end")
        .otherwise("used")
    )
    return (
        join_lookup(pages, last_pages, SEARCH_KEY, "left")
        .withColumn("outcome", outcome)
        .drop("last_page")
    )


def extract_tagged_items(pages: DataFrame, keywords: DataFrame) -> DataFrame:
    """Explode the ``used`` pages into one row per item, tagged with the search keyword's category."""
    return (
        with_outcome(pages)
        .where(F.col("outcome") == "used")
        .join(keywords, ["market", "keyword"], "left")
        .select("*", F.posexplode("shopping").alias("place", "item"))
        .where(F.col("item").isNotNull())
        .select(
            "request_id",
            (F.col("place") + 1).alias("item_no"),
            "market",
            "device_category",
            "item.*",
        )
    )


def summarize_pagination(pages: DataFrame) -> DataFrame:
    """Count requests by outcome, items kept and items lost to early termination, per market and keyword."""
    outcome = F.col("outcome")
    item_count = F.size(F.array_compact("shopping"))
    aliases = {"used": "items_kept", "beyond_end": "items_lost"}
    return (
        with_outcome(pages)
        .groupBy("market", "keyword")
        .agg(
            F.count("*").alias("requests"),
            *(
                F.count_if(outcome == name).alias(f"{name}_pages")
                for name in ("used", "failed", "empty", "beyond_end")
            ),
            *(
                F.sum(F.when(outcome == name, item_count).otherwise(0)).alias(
                    aliases[name]
                )
                for name in aliases
            ),
        )
    )


def collect_devices(pages: DataFrame, keywords: DataFrame, out: str) -> DataFrame:
    """Overwrite each market's JSON device list, report its item count, and return the items."""
    items = materialize(extract_tagged_items(pages, keywords))
    totals = items.groupBy("market").agg(F.count("*").alias("items"))
    run_in_parallel(
        items.sparkSession,
        lambda: export(items, f"{out}/devices", JSON, per=["market"]),
        lambda: write_report("Collected", totals, f"{out}/device_totals"),
    )
    return items


def compute_category_totals(items: DataFrame) -> DataFrame:
    """Count items, pages and distinct products per market and category, with market subtotals and a grand total."""
    group_keys = ["market", "device_category"]
    counts = (
        items.fillna({"device_category": "untagged"})
        .rollup(*group_keys)
        .agg(
            F.count("*").alias("item_count"),
            F.count_distinct("request_id").alias("pages"),
            F.count_distinct("product_id").alias("distinct_products"),
        )
    )
    grain = (
        F.when(F.isnull("market"), "total")
        .when(F.isnull("device_category"), "market")
        .otherwise("category")
    )
    return (
        ensure_grand_total(counts, group_keys)
        .select(grain.alias("grain"), "*")
        .fillna("ALL", group_keys)
    )


def compute_rule_agreement(devices: DataFrame, keywords: DataFrame) -> DataFrame:
    """Compute the distribution of title-based categories within each market and search category."""
    group_keys = ["market", "device_category"]
    counts = devices.groupBy(
        *group_keys, rule_based_category(F.col("title")).alias("rule_category")
    ).agg(F.count("*").alias("row_count"))
    # Each window partition has at most one row per rule category.
    share = F.col("row_count") / F.sum("row_count").over(
        Window.partitionBy(*group_keys)
    )
    keyword_lookup = keywords.groupBy(*group_keys).agg(
        F.min("keyword").alias("keyword")
    )
    return counts.join(keyword_lookup, group_keys, "left").select(
        *group_keys, "rule_category", "keyword", "row_count", share.alias("row_share")
    )


def _read_search(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "search_pages"), read_table(
        spark, data_dir, "search_keywords"
    )


def collect_market_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one category-tagged device list per market, and return the items."""
    return collect_devices(
        *_read_search(spark, data_dir), new_scratch_dir(spark, "collected")
    )


def device_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count search results per market and category, with totals."""
    return compute_category_totals(extract_tagged_items(*_read_search(spark, data_dir)))


def search_paging_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each keyword's failed and empty pages, and the items lost as a result."""
    return summarize_pagination(read_table(spark, data_dir, "search_pages"))


def category_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the items' title-based categories with their search categories."""
    devices = read_table(spark, data_dir, "device_products")
    return compute_rule_agreement(
        devices, read_table(spark, data_dir, "search_keywords")
    )
