"""Incremental lake job: append new files to wide bronze, upsert their items into merged silver, and rebuild gold.

Each stage derives its pending work from the lake's state, so it can run independently, be rerun, or resume after an
interruption.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.prices import PRICE_PARSERS
from shelfgap.functions.times import utc_timestamp
from shelfgap.operators.columns import compute_once, all_not_null
from shelfgap.operators.dedupe import last_per_key
from shelfgap.operators.joins import join_lookup
from shelfgap.plans.lake.bronze import ITEM_KEYS, read_landed_files, build_typed_columns
from shelfgap.plans.lake.gold import rebuild_merged_gold
from shelfgap.plans.lake.listings import read_listings
from shelfgap.plans.lake.silver import (
    MERGE_VALUE_COLUMNS,
    upsert_history,
    upsert_rows,
    get_merged_silver_table,
)
from shelfgap.plans.lake.wide_bronze import (
    ITEM_POSITION_COLUMNS,
    WideBronzeTable,
    bronze_to_items,
    get_non_null_keys,
)
from shelfgap.session import rebind_to_session
from shelfgap.sources.filesystem import require_exists
from shelfgap.sources.raw_files import read_landing
from shelfgap.workspace import new_scratch_dir

# Cutoff dates that ``lake_incremental_load`` uses to split the landed files into runs.
RUN_CUTOFFS = ("2026-05-01", "2026-05-08")


def load_lake(
    spark: SparkSession, landing: str, lake: str, prices: str = "digits"
) -> DataFrame:
    """Append new files to bronze, upsert their items into silver, refresh gold, and return the brand table.

    Args:
        spark: The Spark session.
        landing: A directory or bundle of JSON responses.
        lake: The root directory of the lake's tables.
        prices: The price parser to use: token, digits or number.
    """
    return _load_files(read_landing(spark, landing), lake, prices)


def load_bronze(spark: SparkSession, landing: str, lake: str) -> None:
    """Append the items of new files to bronze with all their fields; record new files without items as rejected."""
    WideBronzeTable(spark, lake).load_new(read_landing(spark, landing))


def load_silver(spark: SparkSession, lake: str, prices: str = "digits") -> None:
    """Upsert unprocessed bronze batches into silver, keeping the most recently landed priced item per title."""
    parse_price = PRICE_PARSERS[prices]
    bronze = WideBronzeTable(spark, lake).items
    silver = get_merged_silver_table(spark, lake)
    require_exists(spark, bronze.location)
    for batch_dir in bronze.folders():
        label = f"bronze{batch_dir.rpartition('/')[2]}"
        if silver.holds(label):
            continue
        items = bronze_to_items(
            bronze.spark.read.parquet(batch_dir), ITEM_KEYS
        ).withColumns(build_typed_columns())
        priced = compute_once(items, amount=parse_price(F.col("price"))).withColumn(
            "price", F.col("amount")
        )
        valid_items = priced.where(all_not_null("title", "price")).select(
            "title", *MERGE_VALUE_COLUMNS, *ITEM_POSITION_COLUMNS
        )
        upsert_rows(
            silver,
            last_per_key(valid_items, ["title"], ITEM_POSITION_COLUMNS),
            silver.next_number(),
            label,
        )


def load_gold(spark: SparkSession, lake: str) -> DataFrame:
    """Overwrite the brand, dimension and fact tables from stored silver, and return the brand table."""
    return rebuild_merged_gold(get_merged_silver_table(spark, lake).read(), lake)


def _load_files(files: DataFrame, lake: str, prices: str = "digits") -> DataFrame:
    spark = files.sparkSession
    WideBronzeTable(spark, lake).load_new(files)
    load_silver(spark, lake, prices)
    return load_gold(spark, lake)


def lake_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history, run three incremental loads, and return silver with each row's non-null bronze fields."""
    lake = new_scratch_dir(spark, "lake")
    files = read_landed_files(spark, data_dir)
    upsert_history(read_listings(spark, data_dir), lake)
    for run_files in (
        *(
            files.where(F.col("landed_at") < utc_timestamp(cutoff))
            for cutoff in RUN_CUTOFFS
        ),
        files,
    ):
        _load_files(run_files, lake)

    non_null_keys = rebind_to_session(
        spark, get_non_null_keys(WideBronzeTable(spark, lake).items.read())
    )
    return join_lookup(
        get_merged_silver_table(spark, lake).read(),
        non_null_keys,
        ["file_name", "item_no"],
        "left",
    ).select(
        "title",
        *MERGE_VALUE_COLUMNS,
        "brand",
        "file_name",
        "item_no",
        F.array_join("keys", ",").alias("bronze_fields"),
    )
