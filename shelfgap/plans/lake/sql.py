"""Reference implementations of the lake queries in DuckDB SQL. The tests compare the Spark jobs against these."""

from shelfgap.functions import sql
from shelfgap.functions.lexicon import BRAND_KEYWORDS

BRONZE_TYPES = {
    "listing_id": "bigint",
    "asin": "string",
    "title": "string",
    "price": "string",
    "rating": "double",
    "rating_count": "bigint",
    "source": "string",
    "delivery": "string",
    "fetched_at": "timestamp_ntz",
    "ingestion_timestamp": "timestamp_ntz",
}


def _build_priced_listings_sql(relation: str) -> str:
    return f"""
    SELECT *, {sql.market("price")} AS market, {sql.parse_price_from_digits("price")} AS price_value,
           price_value * CASE market WHEN 'US' THEN 3.75 ELSE 1 END AS price_sar
    FROM {relation}
    """


def _build_silver_sql(relation: str, order: str) -> str:
    return f"""
    SELECT title AS product_title, listing_id, asin, price_sar AS product_price, rating AS product_star_rating,
           source, rating_count, market, {sql.category("title")} AS category, 'In Stock' AS product_availability,
           'Free Shipping' AS delivery, 'No Image' AS product_photo, {sql.brand("title")} AS brand
    FROM ({_build_priced_listings_sql(relation)})
    WHERE title IS NOT NULL AND price_sar IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY {order}) = 1
    """


def _item_value(key: str, *json_types: str) -> str:
    return f"CASE WHEN json_type(item, '{key}') IN ({sql.to_literal_list(json_types)}) THEN item ->> '{key}' END"


def _item_text(key: str) -> str:
    return _item_value(key, "VARCHAR", "BIGINT", "UBIGINT", "DOUBLE")


PRICED_LISTINGS = _build_priced_listings_sql("bronze_listings")

PRICE_IN_SAR = (
    f"SELECT listing_id, price, market, price_value, price_sar FROM ({PRICED_LISTINGS})"
)

BRAND_BY_RULES = (
    f"SELECT listing_id, title, {sql.brand('title')} AS brand FROM bronze_listings"
)

CATEGORY_BY_RULES = f"SELECT listing_id, title, {sql.category('title')} AS category FROM bronze_listings"

LANDED_ELEMENTS = """
SELECT file_name, landed_at, CASE WHEN json_valid(body) THEN body::JSON END AS document,
       CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
            WHEN json_type(document, '$.shopping') = 'ARRAY' THEN json_extract(document, '$.shopping[*]')
       END AS elements
FROM landed_files
"""

LANDED_FILE_AUDIT = rf"""
WITH named AS (
    SELECT *, regexp_extract(file_name, '^raw_([a-z_]+)_([a-z]+)_([0-9]{{1,10}})\.json$', ['a', 'b', 'c']) AS parts
    FROM ({LANDED_ELEMENTS})
), counted AS (
    SELECT *, coalesce(len(list_filter(elements, lambda e: json_type(e) = 'OBJECT')), 0) AS item_count FROM named
)
SELECT file_name, nullif(parts.a, '') AS platform, nullif(parts.b, '') AS search_category,
       CASE WHEN suffix(platform, '_us') THEN 'US' WHEN platform IS NOT NULL THEN 'SA' END AS market,
       make_timestamp(try_cast(parts.c AS BIGINT) * 1000000) AS fetched_at,
       CASE WHEN document IS NULL THEN 'invalid' WHEN elements IS NULL THEN 'no_list'
            WHEN item_count = 0 THEN 'empty' ELSE 'ok' END AS file_status,
       item_count, coalesce(len(elements), 0) - item_count AS skipped_elements
FROM counted
"""

LANDED_ITEMS = f"""
SELECT * FROM (
    SELECT file_name, landed_at, generate_subscripts(elements, 1)::INT AS item_no, unnest(elements) AS item
    FROM ({LANDED_ELEMENTS})
) WHERE json_type(item) = 'OBJECT'
"""

BRONZE_INGEST = f"""
SELECT file_name, item_no, {_item_text("asin")} AS asin, {_item_text("productId")} AS product_id,
       {_item_text("title")} AS title, {_item_text("price")} AS price, {_item_text("source")} AS source,
       {_item_text("delivery")} AS delivery,
       ({_item_value("rating", "BIGINT", "UBIGINT", "DOUBLE")})::DOUBLE AS rating,
       try_cast({_item_value("ratingCount", "BIGINT", "UBIGINT")} AS BIGINT) AS rating_count
FROM ({LANDED_ITEMS})
"""

BRONZE_SCHEMA_EVOLUTION = f"""
WITH items AS ({LANDED_ITEMS})
SELECT column_name, min(CASE WHEN landed_at < TIMESTAMP '2026-05-01' THEN 1 ELSE 2 END) AS first_load,
       count(*) FILTER (json_type(item, column_name) <> 'NULL') AS filled_rows,
       (SELECT count(*) FROM items) - filled_rows AS null_rows
FROM (SELECT *, unnest(json_keys(item)) AS column_name FROM items)
GROUP BY column_name
"""

CURRENT_PRODUCTS = _build_silver_sql(
    "bronze_listings", "ingestion_timestamp DESC, listing_id DESC"
)

SILVER_REBUILD = f"SELECT * EXCLUDE (listing_id) FROM ({CURRENT_PRODUCTS})"

SILVER_MERGE = f"""
SELECT title, asin, price_value AS price, rating, source, rating_count, {sql.brand("title")} AS brand,
       CASE WHEN ingestion_timestamp < TIMESTAMP '2026-04-01' THEN 'kept'
            WHEN min(ingestion_timestamp) OVER (PARTITION BY title) < TIMESTAMP '2026-04-01' THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM ({PRICED_LISTINGS})
WHERE title IS NOT NULL AND price_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title ORDER BY ingestion_timestamp DESC, listing_id DESC) = 1
"""

SILVER_MERGE_BY_MARKET = f"""
SELECT market, title, listing_id, asin, source, price_sar, fetched_at
FROM ({PRICED_LISTINGS})
WHERE title IS NOT NULL AND price_sar IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY market, title ORDER BY fetched_at DESC, listing_id DESC, ingestion_timestamp DESC) = 1
"""

AVERAGES = f"{sql.round_cents('avg(product_price)')} AS avg_price, {sql.round_cents('avg(product_star_rating)')} AS avg_rating"

GOLD_BRAND_SUMMARY = f"""
SELECT brand, count(*) AS total_products, {sql.round_cents("avg(price)")} AS avg_price,
       {sql.round_cents("avg(rating)")} AS avg_rating
FROM ({SILVER_MERGE}) GROUP BY brand
"""

GOLD_BRAND_SUMMARY_SAR = f"""
SELECT brand, count(asin) AS total_products, {AVERAGES} FROM ({SILVER_REBUILD}) GROUP BY brand
"""

GOLD_DIM_PRODUCT = f"""
SELECT product_title, asin, brand, category, source, product_availability, delivery, product_photo, market
FROM ({SILVER_REBUILD})
"""

GOLD_FACT_PRODUCTS = f"""
SELECT product_title, product_price, product_star_rating, rating_count, product_availability, delivery,
       product_photo, market, category
FROM ({SILVER_REBUILD})
"""

STAR_DASHBOARD_CUBE = f"""
SELECT coalesce(market, 'ALL') AS market, coalesce(category, 'ALL') AS category, coalesce(brand, 'ALL') AS brand,
       count(*) AS products, count(DISTINCT source) AS sellers, min(product_price) AS min_price,
       max(product_price) AS max_price, avg(product_price) AS avg_price,
       sum(product_star_rating * rating_count) FILTER (rating_count > 0)
           / sum(rating_count) FILTER (rating_count > 0 AND product_star_rating IS NOT NULL) AS weighted_rating
FROM ({SILVER_REBUILD}) AS s
GROUP BY CUBE (s.market, s.category, s.brand) HAVING count(*) > 0
"""

HISTORY_AND_LANDED = f"""
(SELECT * FROM bronze_listings
 UNION ALL BY NAME
 SELECT items.*, landed_at FROM ({BRONZE_INGEST}) AS items JOIN landed_files USING (file_name))
"""

LATEST_LANDED_ORDER = "landed_at DESC NULLS LAST, file_name DESC, item_no DESC, ingestion_timestamp DESC, listing_id DESC"

LAKE_REFRESH = f"""
SELECT market, category, brand, count(*) AS products, count(asin) AS with_asin, {AVERAGES}
FROM ({_build_silver_sql(HISTORY_AND_LANDED, LATEST_LANDED_ORDER)}) GROUP BY ALL
"""

BRONZE_COMPACTION = """
SELECT listing_id, title, price, fetched_at, ingestion_timestamp,
       max(ingestion_timestamp) OVER (PARTITION BY listing_id) AS last_ingested_at,
       count(*) OVER (PARTITION BY listing_id) AS copies
FROM bronze_listings
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY ingestion_timestamp) = 1
"""

BRONZE_DUPLICATE_REPORT = """
WITH distinct_rows AS (SELECT *, count(*) AS copies FROM bronze_listings GROUP BY ALL),
marked AS (
    SELECT *, ingestion_timestamp = min(ingestion_timestamp) OVER (PARTITION BY listing_id) AS is_new
    FROM distinct_rows
)
SELECT ingestion_timestamp::DATE AS load_date, sum(copies)::BIGINT AS row_count,
       sum(copies - 1)::BIGINT AS duplicate_rows, count(*) FILTER (NOT is_new) AS reappended_rows,
       count(*) FILTER (is_new) AS new_rows
FROM marked GROUP BY ALL
"""

CURRENT_LISTING_PER_ASIN = """
SELECT asin, listing_id, title, price, source, ingestion_timestamp, count(*) OVER (PARTITION BY asin) AS row_count
FROM bronze_listings
QUALIFY row_number() OVER (PARTITION BY asin ORDER BY ingestion_timestamp DESC, listing_id DESC) = 1
"""

BRONZE_PROFILE = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) - count({name}) AS null_count,
           {sql.round_cents("100 * null_count / nullif(count(*), 0)")} AS percent_null,
           count(DISTINCT {name}) + (null_count > 0)::INT AS unique_count, null_count > 0 AS has_nulls,
           any_value({name} ORDER BY ingestion_timestamp, listing_id)::VARCHAR AS sample_value
    FROM bronze_listings
    """ for name, data_type in BRONZE_TYPES.items())

EXACT_WEEKLY_PROFILE = "UNION ALL".join(f"""
    SELECT date_trunc('week', ingestion_timestamp)::DATE AS week_start, '{name}' AS column_name,
           count(*) AS row_count, count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_values
    FROM bronze_listings GROUP BY week_start
    """ for name in BRONZE_TYPES)

PRICE_PARSER_AUDIT = rf"""
WITH readings AS (
    SELECT regexp_replace(price, '[0-9\x{{660}}-\x{{669}}]+', '9', 'g') AS price_shape,
           {sql.parse_price_without_currency("price")} AS marks, {sql.parse_price_from_digits("price")} AS digits,
           try_cast(replace(regexp_extract(price, '[0-9][0-9,]*(\.[0-9]+)?'), ',', '') AS DOUBLE) AS number
    FROM bronze_listings WHERE price IS NOT NULL
)
SELECT price_shape, count(*) AS row_count, count(marks) AS token_parsed, count(digits) AS digits_parsed,
       count(number) AS number_parsed, count(*) FILTER (digits <> number) AS misread_rows
FROM readings GROUP BY ALL
"""

WHOLE_WORD_CASES = " ".join(
    rf"WHEN '{brand}' THEN regexp_matches(lower(title), '(^|\PL)({'|'.join(keywords)})(\PL|$)')"
    for brand, keywords in BRAND_KEYWORDS.items()
)

BRAND_RULE_CONFLICTS = f"""
WITH labelled AS (
    SELECT title, {sql.brand("title")} AS rule_brand, {sql.dashboard_brand("title")} AS list_brand FROM bronze_listings
)
SELECT rule_brand, list_brand, count(*) AS row_count, count(DISTINCT title) AS titles,
       count(DISTINCT title) FILTER (NOT CASE rule_brand {WHOLE_WORD_CASES} END) AS inside_word_titles
FROM labelled GROUP BY ALL
"""
