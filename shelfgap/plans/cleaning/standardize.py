"""Standardize the marketplace extract (origin ``extra``) and the search extract (``devices``) to a common schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.text import null_if_marker
from shelfgap.operators.columns import normalize_column_names, union_by_name
from shelfgap.plans.cleaning.rules import (
    NON_DEVICE_COLUMNS,
    PRICE_COLUMNS,
    SEARCH_COLUMNS,
)
from shelfgap.reporting import log
from shelfgap.sources.tables import read_table

MARKETPLACE = "extra"
SEARCH = "devices"


def validate_layout(layout: str) -> str:
    """Return ``layout`` if it is a supported source layout, otherwise raise ``ValueError``."""
    if layout not in (MARKETPLACE, SEARCH):
        raise ValueError(f"The layout must be {MARKETPLACE} or {SEARCH}, not {layout}.")
    return layout


def standardize(df: DataFrame, origin: str) -> DataFrame:
    """Tag rows with their origin, rename columns to the marketplace schema, and convert null markers to nulls.

    Columns required for cleaning but missing from the source are added as nulls.
    """
    df = normalize_column_names(df).withColumnsRenamed(
        SEARCH_COLUMNS if origin == SEARCH else {}
    )
    missing_columns = [
        name
        for name in ("product_title", *PRICE_COLUMNS, *NON_DEVICE_COLUMNS)
        if name not in df.columns
    ]
    for name in ("product_title", "product_price"):
        if name in missing_columns:
            log.warning("The %s source has no %s column", origin, name)
    string_columns = [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and name != "market"
    ]
    return df.withColumns(
        {
            **{name: null_if_marker(name) for name in string_columns},
            **dict.fromkeys(missing_columns, F.lit(None).cast("string")),
            "origin": F.lit(origin),
            "lists_original_price": F.lit(
                "product_original_price" not in missing_columns
            ),
        }
    )


def union_sources(marketplace_df: DataFrame, search_df: DataFrame) -> DataFrame:
    """Standardize both extracts and union them by column name."""
    return union_by_name(
        [standardize(marketplace_df, MARKETPLACE), standardize(search_df, SEARCH)]
    )


def read_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, standardize and union the marketplace and search extracts."""
    return union_sources(
        read_table(spark, data_dir, "extra_products"),
        read_table(spark, data_dir, "device_products"),
    )


def standardize_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both extracts in a common schema, without filtering rows or parsing values."""
    return read_sources(spark, data_dir).select(
        "origin",
        "row_id",
        "market",
        "asin",
        "product_title",
        "product_price",
        "product_original_price",
        "product_star_rating",
        "product_num_ratings",
        "product_url",
        "product_photo",
        "source",
        "device_category",
    )
