"""End-to-end lake job: load landed files into bronze, then rebuild silver and gold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.operators.columns import union_by_name
from shelfgap.plans.lake.bronze import BronzeTable
from shelfgap.plans.lake.gold import (
    SEGMENT_COLUMNS,
    build_average_columns,
    rebuild_gold,
)
from shelfgap.plans.lake.listings import LOAD_ORDER
from shelfgap.plans.lake.silver import rebuild_silver
from shelfgap.sources.raw_files import read_landing
from shelfgap.sources.tables import read_parquet, table_location
from shelfgap.workspace import new_scratch_dir

# These columns are null in historical rows and nulls sort first, so landed items always take precedence.
LANDING_ORDER = ("landed_at", "file_name", "item_no")


def refresh_lake(
    spark: SparkSession, landing: str, lake: str, history: str | None = None
) -> DataFrame:
    """Append new files to bronze, rebuild silver and gold, and summarize products per market, category and brand.

    Every stage is atomic, so an interrupted job can safely be rerun.

    Args:
        spark: The Spark session.
        landing: A directory or bundle of JSON responses.
        lake: The root directory of the lake's tables.
        history: Path to Parquet listings that predate this lake. They are read in place and treated as bronze.
    """
    files = read_landing(spark, landing)
    historical_listings = read_parquet(spark, history) if history else None

    bronze = BronzeTable(spark, lake).load_new(files).items.read()
    order_by = LANDING_ORDER
    if historical_listings is not None:
        bronze = union_by_name([historical_listings, bronze])
        order_by = (*LANDING_ORDER, *LOAD_ORDER)
    products = rebuild_gold(rebuild_silver(bronze, lake, order_by), lake)
    return products.groupBy(*SEGMENT_COLUMNS).agg(
        F.count("*").alias("products"),
        F.count("asin").alias("with_asin"),
        *build_average_columns()
    )


def lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new lake from the listing history and the landed files."""
    landing = table_location(data_dir, "landed_files")
    history = table_location(data_dir, "bronze_listings")
    return refresh_lake(spark, landing, new_scratch_dir(spark, "lake"), history)
