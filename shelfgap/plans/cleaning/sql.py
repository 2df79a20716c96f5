"""Reference DuckDB SQL for the cleaning queries. The tests compare the Spark results against these."""

from shelfgap.functions import sql
from shelfgap.plans.cleaning.rules import (
    NON_DEVICE_COLUMNS,
    PRICE_COLUMNS,
    SEARCH_COLUMNS,
)

MARKETPLACE_CELLS = ", ".join(
    f"{sql.null_if_marker(name)} AS {name}"
    for name in dict.fromkeys([*SEARCH_COLUMNS.values(), *PRICE_COLUMNS])
)

SEARCH_CELLS = ", ".join(
    f"{sql.null_if_marker(name)} AS {SEARCH_COLUMNS.get(name, name)}"
    for name in [*SEARCH_COLUMNS, "source", "device_category"]
)

PARSED_PRICES = ", ".join(
    f"{sql.parse_price_without_currency(name)} AS {name}" for name in PRICE_COLUMNS
)

STACKED_SOURCES = f"""
SELECT 'extra' AS origin, row_id, market, {MARKETPLACE_CELLS},
       coalesce({", ".join(map(sql.null_if_marker, NON_DEVICE_COLUMNS))}) IS NULL AS is_device
FROM extra_products
UNION ALL BY NAME
SELECT 'devices' AS origin, row_id, market, {SEARCH_CELLS}, true AS is_device FROM device_products
"""

STANDARDIZE_SOURCES = f"""
SELECT origin, row_id, market, asin, product_title, product_price, product_original_price, product_star_rating,
       product_num_ratings, product_url, product_photo, source, device_category
FROM ({STACKED_SOURCES})
"""

CLEANED_SOURCES = f"""
WITH firsts AS (
    SELECT * REPLACE ({PARSED_PRICES}) FROM ({STACKED_SOURCES})
    WHERE is_device AND asin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY origin, market, asin ORDER BY row_id) = 1
)
SELECT * REPLACE (CASE origin WHEN 'extra' THEN coalesce(product_original_price, product_price) END
                      AS product_original_price),
       product_price IS NULL AS price_missing, firsts.product_original_price IS NOT NULL AS has_discount
FROM firsts
"""

CLEAN_EXTRA_PRODUCTS = f"""
SELECT market, asin, row_id, product_title, {", ".join(PRICE_COLUMNS)}, price_missing, has_discount
FROM ({CLEANED_SOURCES}) WHERE origin = 'extra'
"""

FINAL_MARKET_CATALOG = f"""
SELECT market, asin, origin, row_id, product_title, product_price, product_original_price, product_star_rating,
       source, device_category, price_missing, has_discount
FROM ({CLEANED_SOURCES})
QUALIFY row_number() OVER (PARTITION BY market, asin ORDER BY origin = 'devices') = 1
"""

MERGE_TAGGED_MARKETS = f"""
SELECT market, origin, asin, row_id, product_title, product_price, device_category, has_discount,
       product_price IS NULL OR product_title IS NULL AS has_issue
FROM ({CLEANED_SOURCES})
"""

CLEANING_REPORT = f"""
SELECT s.market, origin, count(*) AS rows_read, count(*) FILTER (s.is_device) AS device_rows,
       count(c.asin) AS cleaned_rows, count(*) FILTER (c.price_missing) AS missing_price,
       count(*) FILTER (c.has_discount) AS discounted, count(f.asin) AS final_rows
FROM ({STACKED_SOURCES}) AS s
LEFT JOIN ({CLEANED_SOURCES}) AS c USING (origin, row_id)
LEFT JOIN ({FINAL_MARKET_CATALOG}) AS f USING (origin, row_id)
GROUP BY ALL
"""

REJECTED_PRODUCTS = f"""
WITH catalog AS ({FINAL_MARKET_CATALOG}),
rejected AS (SELECT * FROM ({STACKED_SOURCES}) ANTI JOIN catalog USING (origin, row_id))
SELECT r.origin, r.row_id, r.market, r.asin,
       CASE WHEN NOT r.is_device THEN 'non_device' WHEN r.asin IS NULL THEN 'no_asin'
            WHEN c.asin IS NULL THEN 'duplicate_in_source' ELSE 'duplicate_across_sources' END AS reason,
       kept.origin AS kept_origin, kept.row_id AS kept_row_id
FROM rejected AS r
LEFT JOIN ({CLEANED_SOURCES}) AS c ON c.origin = r.origin AND c.row_id = r.row_id
LEFT JOIN catalog AS kept ON r.is_device AND kept.market = r.market AND kept.asin = r.asin
"""

DISCOUNT_SUMMARY = f"""
WITH depths AS (
    SELECT *, CASE WHEN has_discount AND product_price > 0 AND product_original_price > product_price
                   THEN 100 * (1 - product_price / product_original_price) END AS depth
    FROM ({CLEAN_EXTRA_PRODUCTS})
)
SELECT market, {sql.brand("product_title")} AS brand, count(*) AS products, count(*) FILTER (has_discount) AS flagged,
       count(depth) AS real_discounts, avg(depth) AS avg_depth_percent, max(depth) AS max_depth_percent
FROM depths GROUP BY ALL
"""

FILL_PRODUCT_DEFAULTS = rf"""
WITH cells AS (
    SELECT row_id, {sql.null_if_marker("product_availability")} AS availability,
           CASE WHEN regexp_full_match(product_star_rating, '[0-9]+(\.[0-9]+)?')
                THEN try_cast(product_star_rating AS DOUBLE) END AS rating
    FROM extra_products
)
SELECT row_id, coalesce(rating, 0) AS product_star_rating, coalesce(availability, 'In Stock') AS product_availability,
       rating IS NULL AS rating_defaulted, availability IS NULL AS availability_defaulted
FROM cells
"""

PRICE_BY_TOKENS = f"SELECT row_id, {PARSED_PRICES} FROM extra_products"

BRAND_BY_LIST = f"SELECT row_id, {sql.dashboard_brand('product_title')} AS brand FROM extra_products"
