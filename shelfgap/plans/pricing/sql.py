"""DuckDB reference queries for the pricing jobs. Tests compare the Spark output against these."""

from shelfgap.functions import sql
from shelfgap.plans.cleaning.sql import FINAL_MARKET_CATALOG
from shelfgap.plans.collection.sql import DUMP_ITEMS
from shelfgap.plans.lake.sql import PRICED_LISTINGS, SILVER_REBUILD
from shelfgap.plans.matching.sql import PARTNER_RANK, PRODUCTS, pair_scores_sql

GAP_COLUMNS = f"""
{sql.round_cents("k.price - 3.75 * u.price")} AS price_diff_sar,
{sql.round_cents("(k.price - 3.75 * u.price) / nullif(3.75 * u.price, 0) * 100")} AS price_diff_percent
"""

COMPARISON_COLUMNS = f"""
k.title AS product_title_ksa, u.title AS product_title_us, k.price AS price_ksa_sar, u.price AS price_us_usd,
{sql.round_cents("3.75 * u.price")} AS price_us_in_sar, {GAP_COLUMNS}, {sql.round_cents("best.match_score")} AS match_score
"""


def _comparison_sql(products: str, leading_columns: str) -> str:
    scores = pair_scores_sql(
        "FROM products WHERE market = 'KSA'", "FROM products WHERE market = 'US'"
    )
    return f"""
    WITH products AS ({products}),
    best AS (SELECT * FROM ({scores}) WHERE match_score >= 0.15 QUALIFY {PARTNER_RANK} = 1)
    SELECT {leading_columns}, {COMPARISON_COLUMNS}
    FROM best JOIN products AS k ON k.id = ksa_row_id JOIN products AS u ON u.id = us_row_id
    WHERE k.price IS NOT NULL AND u.price IS NOT NULL
    """


PRICE_COMPARISON = _comparison_sql(PRODUCTS, "ksa_row_id, us_row_id")

LABELLED_COMPARISON = _comparison_sql(
    PRODUCTS, "ksa_row_id, us_row_id, k.brand, k.category, best.match_score AS score"
)

CATALOG_PRODUCTS = f"""
SELECT row_number() OVER (ORDER BY origin = 'devices', row_id) AS id, market, asin, product_title AS title,
       abs(product_price) AS price, product_price AS signed_price, {sql.tokens("product_title")} AS tokens
FROM ({FINAL_MARKET_CATALOG})
"""

EXTRACTS_TO_COMPARISON = _comparison_sql(
    CATALOG_PRODUCTS, "k.asin AS ksa_asin, u.asin AS us_asin"
)

DUMPS_TO_COMPARISON = f"""
WITH items AS MATERIALIZED ({DUMP_ITEMS}),
extra_products AS (SELECT * FROM items WHERE NOT is_search), device_products AS (SELECT * FROM items WHERE is_search)
SELECT * FROM ({EXTRACTS_TO_COMPARISON})
"""

COMPARISON_CHECKS = f"""
WITH comparison AS MATERIALIZED ({PRICE_COMPARISON}),
checks (check_name, subject, failed_rows) AS (
    SELECT 'not_empty', 'table', (count(*) = 0)::BIGINT FROM comparison
    UNION ALL SELECT 'not_null', 'product_title_ksa', count(*) FROM comparison WHERE product_title_ksa IS NULL
    UNION ALL SELECT 'not_null', 'product_title_us', count(*) FROM comparison WHERE product_title_us IS NULL
    UNION ALL SELECT 'not_null', 'price_diff_sar', count(*) FROM comparison WHERE price_diff_sar IS NULL
    UNION ALL SELECT 'not_null', 'price_diff_percent', count(*) FROM comparison WHERE price_diff_percent IS NULL
    UNION ALL SELECT 'positive', 'price_ksa_sar', count(*) FROM comparison WHERE price_ksa_sar <= 0
    UNION ALL SELECT 'positive', 'price_us_usd', count(*) FROM comparison WHERE price_us_usd <= 0
    UNION ALL SELECT 'positive', 'price_us_in_sar', count(*) FROM comparison WHERE price_us_in_sar <= 0
    UNION ALL SELECT 'percent_formula', 'price_diff_percent', count(*) FROM comparison
    WHERE abs({sql.round_cents("100 * price_diff_sar / nullif(price_us_in_sar, 0)")} - price_diff_percent) > 0.015
)
SELECT *, failed_rows = 0 AS passed FROM checks
"""

PRICE_GAP_BY_BRAND = f"""
SELECT brand, category, count(*) AS pairs, count(*) FILTER (price_diff_sar > 0) AS dearer_in_ksa,
       count(*) FILTER (price_diff_sar < 0) AS cheaper_in_ksa,
       median(price_ksa_sar / (3.75 * price_us_usd)) AS median_ratio,
       sum(price_ksa_sar) / sum(3.75 * price_us_usd) AS basket_ratio
FROM ({LABELLED_COMPARISON}) WHERE price_ksa_sar > 0 AND price_us_usd > 0 GROUP BY ALL
"""

TOP_PRICE_GAPS = f"""
SELECT category, CASE WHEN price_diff_sar > 0 THEN 'dearer_in_ksa' ELSE 'cheaper_in_ksa' END AS direction,
       row_number() OVER (PARTITION BY category, direction ORDER BY abs(price_diff_sar) DESC, ksa_row_id)::INT
           AS gap_rank,
       ksa_row_id, us_row_id, price_diff_sar, price_diff_percent
FROM ({LABELLED_COMPARISON})
WHERE score >= 0.5 AND price_ksa_sar > 0 AND price_us_usd > 0 AND price_diff_sar <> 0
QUALIFY gap_rank <= 10
"""

SAME_ASIN_PRICE_GAP = f"""
WITH products AS (SELECT * FROM ({CATALOG_PRODUCTS}) WHERE signed_price > 0)
SELECT asin, k.price AS price_ksa_sar, u.price AS price_us_usd, {GAP_COLUMNS},
       {sql.jaccard("k.tokens", "u.tokens")} AS title_score
FROM products AS k JOIN products AS u USING (asin) WHERE k.market = 'KSA' AND u.market = 'US'
"""

PRICE_OBSERVATIONS = f"""
SELECT * FROM (
    SELECT * FROM ({PRICED_LISTINGS})
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY ingestion_timestamp) = 1
) WHERE price_sar > 0
"""

PRICE_HISTORY = f"""
WITH marked AS (
    SELECT *, price_sar IS DISTINCT FROM lag(price_sar) OVER timeline AS starts, row_number() OVER timeline AS place,
           count(*) OVER (PARTITION BY title, market, source) AS total
    FROM ({PRICE_OBSERVATIONS}) WHERE title IS NOT NULL AND source IS NOT NULL
    WINDOW timeline AS (PARTITION BY title, market, source ORDER BY fetched_at, listing_id)
)
SELECT title, market, source, (row_number() OVER versions)::INT AS version_no, price_sar, fetched_at AS valid_from,
       lead(fetched_at) OVER versions AS valid_to, coalesce(lead(place) OVER versions, total + 1) - place AS sightings
FROM marked WHERE starts
WINDOW versions AS (PARTITION BY title, market, source ORDER BY place)
"""

SILVER_CHANGE_FEED = f"""
WITH daily AS (
    SELECT ingestion_timestamp::DATE AS load_date, title, price_value,
           (asin, price_value, rating, source, rating_count) AS content
    FROM ({PRICED_LISTINGS}) WHERE title IS NOT NULL AND price_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_date, title ORDER BY ingestion_timestamp DESC, listing_id DESC) = 1
)
SELECT load_date, title, CASE WHEN lag(load_date) OVER loads IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       lag(price_value) OVER loads AS old_price, price_value AS new_price
FROM daily
WINDOW loads AS (PARTITION BY title ORDER BY load_date)
QUALIFY content IS DISTINCT FROM lag(content) OVER loads
"""

ASOF_MARKET_GAP = f"""
WITH sightings AS (SELECT * FROM ({PRICE_OBSERVATIONS}) WHERE asin IS NOT NULL)
SELECT s.listing_id, s.asin, s.fetched_at, s.price_sar, u.listing_id AS us_listing_id, u.price_sar AS us_price_sar,
       s.price_sar / u.price_sar AS price_ratio
FROM sightings AS s
LEFT JOIN sightings AS u ON u.market = 'US' AND u.asin = s.asin
    AND u.fetched_at BETWEEN s.fetched_at - INTERVAL 168 HOUR AND s.fetched_at
WHERE s.market = 'SA'
QUALIFY row_number() OVER (PARTITION BY s.listing_id ORDER BY u.fetched_at DESC, u.listing_id DESC) = 1
"""

CHEAPEST_SELLER = f"""
WITH offers AS (
    SELECT * FROM ({PRICED_LISTINGS}) WHERE title IS NOT NULL AND source IS NOT NULL AND price_sar > 0
    QUALIFY row_number() OVER (
        PARTITION BY title, market, source ORDER BY fetched_at DESC, listing_id DESC, ingestion_timestamp DESC) = 1
)
SELECT title, market, count(*) AS sellers, first(source ORDER BY price_sar, source) AS cheapest_source,
       min(price_sar) AS lowest_price_sar, max(price_sar) AS highest_price_sar
FROM offers GROUP BY ALL
"""

PRICE_OUTLIERS = f"""
WITH silver AS ({SILVER_REBUILD}),
medians AS (
    SELECT market, category, brand, median(product_price) AS median_price
    FROM silver WHERE product_price > 0 GROUP BY ALL HAVING count(*) >= 5
)
SELECT product_title, market, category, brand, product_price, median_price,
       CASE WHEN product_price < median_price THEN 'low' ELSE 'high' END AS direction
FROM silver JOIN medians USING (market, category, brand)
WHERE round(product_price / median_price, 6) NOT BETWEEN 0.1 AND 10
"""

WEEKLY_MARKET_TRENDS = f"""
WITH weekly AS (
    SELECT market, {sql.category("title")} AS category, title, date_trunc('week', fetched_at)::DATE AS week_start,
           price_value
    FROM ({PRICED_LISTINGS}) WHERE title IS NOT NULL AND price_value > 0
    QUALIFY row_number() OVER (
        PARTITION BY market, title, week_start ORDER BY fetched_at DESC, listing_id DESC, ingestion_timestamp DESC) = 1
), paired AS (
    SELECT *, week_start = min(week_start) OVER (PARTITION BY market, title) AS is_new,
           CASE WHEN price_value / old_price BETWEEN 0.5 AND 2 THEN price_value / old_price END AS ratio
    FROM weekly
    FULL JOIN (SELECT market, category, title, week_start + 7 AS week_start, price_value AS old_price FROM weekly)
        USING (market, category, title, week_start)
)
SELECT market, category, week_start, count(price_value) AS titles, count(*) FILTER (is_new) AS new_titles,
       count(*) - count(price_value) AS dropped_titles, count(ratio) AS compared_titles,
       exp(avg(ln(ratio))) AS price_index
FROM paired GROUP BY ALL HAVING count(price_value) > 0
"""

EXACT_ROLLING_ASSORTMENT = f"""
WITH seen AS (
    SELECT DISTINCT market, title, fetched_at::DATE AS seen_on FROM ({PRICED_LISTINGS})
    WHERE title IS NOT NULL AND price IS NOT NULL
)
SELECT market, fetch_date, count(DISTINCT title) FILTER (seen_on = fetch_date) AS titles_1d,
       count(DISTINCT title) FILTER (seen_on > fetch_date - 7) AS titles_7d, count(DISTINCT title) AS titles_28d
FROM (SELECT DISTINCT market, seen_on AS fetch_date FROM seen) JOIN seen USING (market)
WHERE seen_on BETWEEN fetch_date - 27 AND fetch_date GROUP BY ALL
"""

PRICES_PER_CATEGORY = f"""
SELECT market, {sql.category("title")} AS category, list(price_sar ORDER BY price_sar) AS prices
FROM ({PRICED_LISTINGS}) WHERE price_sar > 0 GROUP BY ALL
"""
