"""DuckDB reference SQL for the collection queries. The tests compare the Spark jobs' results against these."""

from shelfgap.functions import sql
from shelfgap.plans.cleaning.rules import (
    MARKETPLACE_COLUMNS,
    SEARCH_COLUMNS,
    SEARCH_KEYS,
    SEARCH_ONLY_COLUMNS,
)

PAGES_WITH_OUTCOME = """
WITH pages AS (SELECT *, coalesce(status_code = 200 AND len(shopping) > 0, false) AS good FROM search_pages)
SELECT *, good AND NOT EXISTS (
    SELECT 1 FROM pages AS bad
    WHERE NOT bad.good AND bad.run_id = p.run_id AND bad.market = p.market AND bad.keyword = p.keyword
      AND bad.page_no < p.page_no) AS used
FROM pages AS p
"""

COLLECT_MARKET_DEVICES = f"""
WITH items AS (
    SELECT request_id, generate_subscripts(shopping, 1)::INT AS item_no, market, keyword, unnest(shopping) AS item
    FROM ({PAGES_WITH_OUTCOME}) WHERE used
)
SELECT request_id, item_no, market, device_category, item.*
FROM items LEFT JOIN search_keywords USING (market, keyword)
WHERE item IS NOT NULL
"""

SEARCH_PAGING_REPORT = f"""
SELECT market, keyword, count(*) AS requests, count(*) FILTER (used) AS used_pages,
       count(*) FILTER (status_code IS DISTINCT FROM 200) AS failed_pages,
       count(*) FILTER (status_code = 200 AND NOT good) AS empty_pages,
       count(*) FILTER (good AND NOT used) AS beyond_end_pages,
       coalesce(sum(list_count(shopping)) FILTER (used), 0)::BIGINT AS items_kept,
       coalesce(sum(list_count(shopping)) FILTER (good AND NOT used), 0)::BIGINT AS items_lost
FROM ({PAGES_WITH_OUTCOME}) GROUP BY ALL
"""

DEVICE_CATEGORY_COUNTS = f"""
WITH items AS (SELECT *, coalesce(device_category, 'untagged') AS tag FROM ({COLLECT_MARKET_DEVICES}))
SELECT CASE grouping(items.market, tag) WHEN 0 THEN 'category' WHEN 1 THEN 'market' ELSE 'total' END AS grain,
       coalesce(items.market, 'ALL') AS market, coalesce(tag, 'ALL') AS device_category, count(*) AS item_count,
       count(DISTINCT request_id) AS pages, count(DISTINCT product_id) AS distinct_products
FROM items GROUP BY ROLLUP (items.market, tag)
"""

CATEGORY_RULE_AGREEMENT = f"""
WITH counts AS (
    SELECT market, device_category, {sql.category("title")} AS rule_category, count(*) AS row_count
    FROM device_products GROUP BY ALL
), keywords AS (SELECT market, device_category, min(keyword) AS keyword FROM search_keywords GROUP BY ALL)
SELECT market, device_category, rule_category, keyword, row_count,
       row_count / sum(row_count) OVER (PARTITION BY market, device_category) AS row_share
FROM counts LEFT JOIN keywords USING (market, device_category)
"""

DUMP_ELEMENTS = """
SELECT dump_id, dataset, CASE WHEN json_valid(body) THEN body::JSON END AS document,
       CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS elements,
       len(list_filter(elements, lambda e: json_type(e) = 'OBJECT')) AS items
FROM product_dumps
"""

DUMP_CELLS = f"""
WITH RECURSIVE elements AS (
    SELECT dump_id, dataset, generate_subscripts(elements, 1)::INT AS item_no, unnest(elements) AS node
    FROM ({DUMP_ELEMENTS})
), tree AS (
    SELECT *, NULL::VARCHAR AS column_name FROM elements WHERE json_type(node) = 'OBJECT'
    UNION ALL
    SELECT dump_id, dataset, item_no, json_extract(node, '/' || name), concat_ws('.', column_name, name)
    FROM (SELECT *, unnest(json_keys(node)) AS name FROM tree WHERE json_type(node) = 'OBJECT')
)
SELECT dump_id, item_no, column_name, dataset, node ->> '$' AS cell_value,
       CASE json_type(node) WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'list' ELSE 'number' END AS kind
FROM tree WHERE json_type(node) <> 'OBJECT'
"""

DUMP_FLATTEN_EXPORT = (
    f"SELECT * EXCLUDE (kind) FROM ({DUMP_CELLS}) WHERE kind IS NOT NULL"
)

ITEM_COLUMNS = ", ".join(
    f"max(cell_value) FILTER (column_name = '{SEARCH_KEYS.get(name, name)}') AS {name}"
    for name in (*MARKETPLACE_COLUMNS, *SEARCH_COLUMNS, *SEARCH_ONLY_COLUMNS)
)

DUMP_ITEMS = f"""
SELECT row_number() OVER (ORDER BY dump_id, item_no) AS row_id, upper(split_part(dataset, '_', 1)) AS market,
       suffix(dataset, '_devices') AS is_search, {ITEM_COLUMNS}
FROM ({DUMP_CELLS}) GROUP BY dump_id, item_no, dataset
"""

DUMP_FILE_COUNTS = f"""
SELECT dataset, count(*) AS files, count(*) FILTER (elements IS NULL) AS unreadable_files,
       count(*) FILTER (items = 0) AS empty_files, coalesce(sum(items), 0)::BIGINT AS item_count
FROM ({DUMP_ELEMENTS}) GROUP BY dataset
"""

DUMP_PROFILE = f"""
SELECT dataset, column_name, CASE WHEN count(DISTINCT kind) > 1 THEN 'mixed' ELSE min(kind) END AS value_type,
       item_count - count(kind) AS null_count, {sql.round_cents("100 * null_count / item_count")} AS percent_null,
       count(DISTINCT cell_value) + (null_count > 0)::INT AS unique_count,
       any_value(cell_value ORDER BY dump_id, item_no) AS sample_value
FROM ({DUMP_CELLS}) JOIN ({DUMP_FILE_COUNTS}) USING (dataset)
GROUP BY dataset, column_name, item_count
"""

DUMP_ISSUES = f"""
WITH contents AS (
    SELECT dataset, list((column_name, cell_value) ORDER BY column_name) AS content
    FROM ({DUMP_FLATTEN_EXPORT}) GROUP BY dataset, dump_id, item_no
), items AS (SELECT dataset, count(*) AS filled, count(DISTINCT content) AS different FROM contents GROUP BY dataset),
gaps AS (
    SELECT dataset, string_agg(column_name, ',' ORDER BY column_name) AS names
    FROM ({DUMP_PROFILE}) WHERE null_count > 0 GROUP BY dataset
)
SELECT counts.*, item_count - coalesce(different, 0) - (item_count > coalesce(filled, 0))::INT AS duplicate_rows,
       coalesce(names, '') AS columns_with_nulls
FROM ({DUMP_FILE_COUNTS}) AS counts LEFT JOIN items USING (dataset) LEFT JOIN gaps USING (dataset)
"""
