"""Product cleaning rules shared by all sources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.prices import parse_price_without_currency
from shelfgap.operators.dedupe import first_per_key

# The current price, the price before any discount, and the lowest offer.
PRICE_COLUMNS = (
    "product_price",
    "product_original_price",
    "product_minimum_offer_price",
)

# These columns are only populated for books and bulk accessories.
NON_DEVICE_COLUMNS = (
    "book_format",
    "book_formats",
    "unit_price",
    "unit_count",
    "product_byline",
)

MARKETPLACE_COLUMNS = (
    "asin",
    "product_title",
    *PRICE_COLUMNS,
    "product_star_rating",
    "product_num_ratings",
    "product_url",
    "product_photo",
    "product_availability",
    "delivery",
    *NON_DEVICE_COLUMNS,
)

# Maps shopping search column names to their marketplace equivalents.
SEARCH_COLUMNS = {
    "title": "product_title",
    "price": "product_price",
    "product_id": "asin",
    "rating": "product_star_rating",
    "rating_count": "product_num_ratings",
    "link": "product_url",
    "image_url": "product_photo",
}

SEARCH_ONLY_COLUMNS = ("source", "device_category")

# Maps search column names to their field names in the raw JSON and CSV files, where they differ.
SEARCH_KEYS = {
    "product_id": "productId",
    "rating_count": "ratingCount",
    "image_url": "imageUrl",
}


def is_device() -> Column:
    """Return a predicate matching rows that are neither books nor bulk accessories."""
    return F.coalesce(*NON_DEVICE_COLUMNS).isNull()


def is_product() -> Column:
    """Return a predicate matching device rows with a non-null ASIN."""
    return is_device() & F.col("asin").isNotNull()


def parse_prices(df: DataFrame) -> DataFrame:
    """Parse the three price columns from strings to numbers."""
    return df.withColumns(
        {name: parse_price_without_currency(F.col(name)) for name in PRICE_COLUMNS}
    )


def flag_prices(df: DataFrame) -> DataFrame:
    """Parse the prices and add ``price_missing`` and ``has_discount``.

    Any non-null original price counts as a discount, even if it isn't higher than the current price. If the source has
    an original price column (``lists_original_price``), a null original price is then filled with the current price.
    """
    price = F.col("product_price")
    original_price = F.col("product_original_price")
    derived_columns = {
        "price_missing": price.isNull(),
        "has_discount": original_price.isNotNull(),
        "product_original_price": F.coalesce(
            original_price, F.when(F.col("lists_original_price"), price)
        ),
    }
    return parse_prices(df).withColumns(derived_columns).drop("lists_original_price")


def clean_products(
    df: DataFrame, partition_by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first device row per ``partition_by`` and ASIN, then parse and flag prices on those rows only."""
    return flag_prices(
        first_per_key(df.where(is_product()), [*partition_by, "asin"], order)
    )
