"""Silver tables holding the latest listing per title, built by full refresh from bronze or by incremental upsert."""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.labels import rule_based_brand, rule_based_category
from shelfgap.functions.lexicon import DASHBOARD_DEFAULTS
from shelfgap.functions.times import utc_timestamp
from shelfgap.operators.dedupe import last_per_key
from shelfgap.plans.lake.listings import (
    FRESHNESS_ORDER,
    LOAD_ORDER,
    read_listings,
    with_prices,
)
from shelfgap.sources.stored import MergedTable, StoredTable
from shelfgap.workspace import new_scratch_dir

# Cutoff dates that the built-in queries use to split the history into batches.
TITLE_MERGE_CUTOFFS = ("2026-04-01",)
MARKET_MERGE_CUTOFFS = ("2026-03-23", "2026-04-13")

# Value columns stored per title in the merged silver table. The price stays in the listing's original currency.
MERGE_VALUE_COLUMNS = ("asin", "price", "rating", "source", "rating_count")


def filter_valid_listings(listings: DataFrame) -> DataFrame:
    """Keep rows with a non-null title and a parseable price. A price of zero is valid."""
    return with_prices(listings.where(F.col("title").isNotNull())).where(
        F.col("price_value").isNotNull()
    )


def build_silver_candidates(
    listings: DataFrame, order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Map valid listings to silver column names, with prices in SAR and the ``order`` columns for deduplication."""
    return filter_valid_listings(listings).select(
        F.col("title").alias("product_title"),
        "asin",
        F.col("price_sar").alias("product_price"),
        F.col("rating").alias("product_star_rating"),
        "source",
        "rating_count",
        "market",
        *order,
    )


def get_latest_per_title(
    candidates: DataFrame, order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return the latest candidate for each title, across both markets."""
    return last_per_key(candidates, ["product_title"], order)


def with_labels(products: DataFrame) -> DataFrame:
    """Add category, brand and the dashboard's constant columns."""
    title = F.col("product_title")
    defaults = {name: F.lit(value) for name, value in DASHBOARD_DEFAULTS.items()}
    return products.withColumns(
        {
            "category": rule_based_category(title),
            **defaults,
            "brand": rule_based_brand(title),
        }
    )


def build_silver(listings: DataFrame, order: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """Build the silver rows for both markets. Deduplication runs first, so each title is labelled only once."""
    return with_labels(
        get_latest_per_title(build_silver_candidates(listings, order), order).drop(
            *order
        )
    )


def rebuild_silver(
    listings: DataFrame, lake_path: str, order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Overwrite the silver table with a full refresh from bronze and return the stored table."""
    return (
        StoredTable(listings.sparkSession, f"{lake_path}/silver")
        .replace(build_silver(listings, order))
        .read()
    )


def clean_batch(listings: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return a batch's latest valid row per title. Pass batch key columns as ``per`` to deduplicate within each batch."""
    keys = [*per, "title"]
    valid_df = filter_valid_listings(listings).withColumn("price", F.col("price_value"))
    return last_per_key(
        valid_df.select(*keys, *MERGE_VALUE_COLUMNS, *LOAD_ORDER), keys, LOAD_ORDER
    ).drop(*LOAD_ORDER)


def get_merged_silver_table(spark: SparkSession, lake_path: str) -> MergedTable:
    """Return the silver table that is upserted by title. Each row tracks its title's first and last load number."""
    deduplicate = partial(
        last_per_key,
        keys=["title"],
        order=["last_load"],
        first_load=F.min("first_load"),
    )
    return MergedTable(spark, f"{lake_path}/silver_merged", deduplicate)


def upsert_rows(
    table: MergedTable, updates: DataFrame, load_number: int, label: str
) -> None:
    """Upsert rows that are unique by title, fully replacing those of lower-numbered loads. Only the updates are written."""
    added_columns = {
        "brand": rule_based_brand(F.col("title")),
        "first_load": F.lit(load_number),
        "last_load": F.lit(load_number),
    }
    table.append(updates.withColumns(added_columns), label).compact()


def upsert_batch(table: MergedTable, listings: DataFrame, load_number: int) -> None:
    """Upsert a batch of listings, creating the table if it doesn't exist. The operation is idempotent."""
    upsert_rows(table, clean_batch(listings), load_number, f"load{load_number}")


def upsert_history(
    listings: DataFrame, lake_path: str, cutoffs: Sequence[str] = TITLE_MERGE_CUTOFFS
) -> DataFrame:
    """Upsert the history in batches and return the stored table with each title's ``merge_action`` in the last batch."""
    table = get_merged_silver_table(listings.sparkSession, lake_path)
    batches = split_into_batches(listings, cutoffs)
    for load_number, batch in enumerate(batches, start=1):
        upsert_batch(table, batch, load_number)
    merge_action = (
        F.when(F.col("last_load") < len(batches), "kept")
        .when(F.col("first_load") == len(batches), "inserted")
        .otherwise("updated")
    )
    return table.read().select(
        "title", *MERGE_VALUE_COLUMNS, "brand", merge_action.alias("merge_action")
    )


def upsert_by_market(listings: DataFrame, lake_path: str) -> MergedTable:
    """Upsert by market and title, keeping the freshest row so that late, replayed or out-of-order batches are safe."""
    keys = ["market", "title"]
    deduplicate = partial(last_per_key, keys=keys, order=FRESHNESS_ORDER)
    table = MergedTable(
        listings.sparkSession, f"{lake_path}/silver_by_market", deduplicate
    )
    return table.upsert(
        filter_valid_listings(listings).select(
            *keys, "asin", "source", "price_sar", *FRESHNESS_ORDER
        )
    )


def split_into_batches(listings: DataFrame, cutoffs: Sequence[str]) -> list[DataFrame]:
    """The listings before, between and after the cuts, by ``ingestion_timestamp``."""
    ingested_at = F.col("ingestion_timestamp")
    before_cutoffs = [
        F.lit(False),
        *(ingested_at < utc_timestamp(cutoff) for cutoff in cutoffs),
        F.lit(True),
    ]
    return [
        listings.where(~before_start & before_end)
        for before_start, before_end in pairwise(before_cutoffs)
    ]


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest listing per title, priced in SAR, with market, category and brand."""
    return rebuild_silver(
        read_listings(spark, data_dir), new_scratch_dir(spark, "lake")
    )


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest listing per title after an initial load and one upsert."""
    return upsert_history(
        read_listings(spark, data_dir), new_scratch_dir(spark, "lake")
    )


def silver_merge_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently fetched listing per market and title after three upserts."""
    lake_path = new_scratch_dir(spark, "lake")
    for batch in split_into_batches(
        read_listings(spark, data_dir), MARKET_MERGE_CUTOFFS
    ):
        table = upsert_by_market(batch, lake_path)
    return table.read().select(
        "market", "title", "listing_id", "asin", "source", "price_sar", "fetched_at"
    )
