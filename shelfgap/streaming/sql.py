"""DuckDB reference queries for the final output of each streaming job, used as expected results in the tests."""

from shelfgap.functions import sql
from shelfgap.plans.lake.sql import (
    AVERAGES,
    BRONZE_INGEST,
    CURRENT_PRODUCTS,
    LANDED_FILE_AUDIT,
    PRICED_LISTINGS,
)
from shelfgap.plans.matching.sql import PARTNER_RANK, US_PRODUCTS, pair_scores_sql

STREAM_BRONZE_INGEST = f"""
SELECT file_name, item_no, platform, search_category, fetched_at, asin, title, price, rating, rating_count
FROM ({BRONZE_INGEST}) JOIN ({LANDED_FILE_AUDIT}) USING (file_name)
"""

STREAM_SILVER_UPSERT = f"SELECT * EXCLUDE (product_availability, delivery, product_photo) FROM ({CURRENT_PRODUCTS})"

STREAM_GOLD_BRAND = f"""
SELECT brand, count(*) AS titles, count(asin) AS total_products, {AVERAGES} FROM ({CURRENT_PRODUCTS}) GROUP BY brand
"""

STREAM_QUALITY_GATE = f"""
SELECT ingestion_timestamp, count(*) AS row_count, count(*) - count(title) AS missing_title,
       count(title) FILTER (price IS NULL) AS missing_price,
       count(title) FILTER (price IS NOT NULL AND price_value IS NULL) AS unparsable_price,
       count(title) FILTER (price_value = 0) AS zero_price, count(title) FILTER (price_value > 0) AS accepted
FROM ({PRICED_LISTINGS}) GROUP BY ingestion_timestamp
"""

ON_TIME_LISTINGS = f"""
SELECT *, fetched_at::DATE AS fetch_date FROM ({PRICED_LISTINGS})
WHERE price_sar > 0 AND ingestion_timestamp <= fetched_at + INTERVAL 48 HOUR
"""

STREAM_DAILY_PRICES = f"""
SELECT fetch_date, market, {sql.category("title")} AS category, count(*) AS listings, min(price_sar) AS min_price,
       max(price_sar) AS max_price, avg(price_sar) AS avg_price
FROM (SELECT DISTINCT listing_id, fetched_at, title, price, fetch_date, market, price_sar FROM ({ON_TIME_LISTINGS}))
GROUP BY ALL
"""

STREAM_MARKET_GAP = f"""
SELECT asin, fetch_date, min(price_sar) FILTER (market = 'SA') AS sa_price_sar,
       min(price_sar) FILTER (market = 'US') AS us_price_sar, sa_price_sar / us_price_sar AS price_ratio
FROM ({ON_TIME_LISTINGS}) WHERE asin IS NOT NULL
GROUP BY asin, fetch_date HAVING count(DISTINCT market) = 2
"""

STREAM_PRICE_DROPS = f"""
WITH accepted AS (
    SELECT * FROM ({PRICED_LISTINGS}) WHERE title IS NOT NULL AND source IS NOT NULL AND price_sar > 0
    QUALIFY coalesce(fetched_at > max(fetched_at) OVER (
        PARTITION BY title, market, source ORDER BY ingestion_timestamp, listing_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
), steps AS (
    SELECT title, market, source, fetched_at, listing_id,
           lag(price_sar) OVER (PARTITION BY title, market, source ORDER BY fetched_at) AS old_price_sar, price_sar
    FROM accepted
)
SELECT *, 100 * (1 - price_sar / old_price_sar) AS drop_percent FROM steps WHERE round(drop_percent, 6) >= 10
"""

ARRIVING_PRODUCTS = f"""
SELECT row_id AS id, {sql.parse_price_from_digits("price")} AS price, {sql.tokens("title")} AS tokens
FROM device_products WHERE market = 'KSA'
"""

STREAM_MATCH_LISTINGS = f"""
WITH best AS (
    SELECT * FROM ({pair_scores_sql(ARRIVING_PRODUCTS, US_PRODUCTS)}) WHERE match_score >= 0.15 QUALIFY {PARTNER_RANK} = 1
)
SELECT k.id AS row_id, us_row_id, match_score,
       CASE WHEN k.price > 0 AND u.price > 0 THEN k.price / (3.75 * u.price) END AS price_ratio
FROM ({ARRIVING_PRODUCTS}) AS k LEFT JOIN best ON ksa_row_id = k.id LEFT JOIN ({US_PRODUCTS}) AS u ON u.id = us_row_id
"""
