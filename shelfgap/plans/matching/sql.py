"""What the matching queries return, stated by brute force in DuckDB's SQL. The tests compare the jobs with these."""

from shelfgap.functions import sql


def pair_scores_sql(left: str, right: str) -> str:
    """The score of every pair with a shared token, between two statements that give ``(id, tokens)``."""
    return f"""
    WITH a AS (SELECT id, len(tokens) AS size, unnest(tokens) AS token FROM ({left})),
    b AS (SELECT id, len(tokens) AS size, unnest(tokens) AS token FROM ({right}))
    SELECT a.id AS ksa_row_id, b.id AS us_row_id, count(*)::INT AS shared_tokens,
           count(*) / (a.size + b.size - count(*)) AS match_score
    FROM a JOIN b USING (token) GROUP BY a.id, b.id, a.size, b.size
    """


PRODUCTS = f"""
SELECT row_id AS id, market, product_title AS title, {sql.parse_price_from_digits("product_price")} AS price,
       {sql.tokens("product_title")} AS tokens, {sql.brand("product_title")} AS brand,
       {sql.category("product_title")} AS category
FROM market_catalog
"""

KSA_PRODUCTS = f"SELECT * FROM ({PRODUCTS}) WHERE market = 'KSA'"

US_PRODUCTS = f"SELECT * FROM ({PRODUCTS}) WHERE market = 'US'"

CROSS_MARKET_SCORES = pair_scores_sql(KSA_PRODUCTS, US_PRODUCTS)

PARTNER_RANK = (
    "row_number() OVER (PARTITION BY ksa_row_id ORDER BY match_score DESC, us_row_id)"
)

TITLE_TOKENS = f"""
SELECT id AS row_id, {sql.normalize_title("title")} AS normalized_title,
       coalesce(array_to_string(p.tokens, ' '), '') AS tokens, len(p.tokens)::INT AS token_count
FROM ({PRODUCTS}) AS p
"""

BEST_MATCH = f"SELECT * FROM ({CROSS_MARKET_SCORES}) WHERE match_score >= 0.15 QUALIFY {PARTNER_RANK} = 1"

TOP_MATCH_CANDIDATES = f"""
SELECT ksa_row_id, {PARTNER_RANK}::INT AS candidate_rank, us_row_id, match_score
FROM ({CROSS_MARKET_SCORES}) WHERE match_score >= 0.15 QUALIFY candidate_rank <= 3
"""

MUTUAL_BEST_MATCHES = f"""
SELECT ksa_row_id, us_row_id, match_score FROM ({CROSS_MARKET_SCORES}) WHERE match_score >= 0.15
QUALIFY {PARTNER_RANK} = 1 AND row_number() OVER (PARTITION BY us_row_id ORDER BY match_score DESC, ksa_row_id) = 1
"""

LIKE_FOR_LIKE_MATCH = f"""
WITH priced AS (SELECT * FROM ({PRODUCTS}) WHERE price > 0)
SELECT ksa_row_id, us_row_id, k.brand, k.category, match_score, k.price / (3.75 * u.price) AS price_ratio
FROM ({CROSS_MARKET_SCORES}) JOIN priced AS k ON k.id = ksa_row_id JOIN priced AS u ON u.id = us_row_id
WHERE match_score >= 0.15 AND k.brand = u.brand AND k.category = u.category
QUALIFY {PARTNER_RANK} = 1
"""

WEIGHTED_BEST_MATCH = f"""
WITH products AS (SELECT * FROM ({PRODUCTS}) WHERE market IN ('KSA', 'US')),
counted AS (
    SELECT *, (SELECT count(*) FROM products) AS total, count(*) OVER (PARTITION BY token) AS frequency
    FROM (SELECT id, market, unnest(tokens) AS token FROM products)
), terms AS (
    SELECT *, sum(weight) OVER (PARTITION BY id) AS size
    FROM (SELECT *, 1 + floor(log2(total // frequency))::INT AS weight FROM counted)
), scores AS (
    SELECT k.id AS ksa_row_id, u.id AS us_row_id, sum(k.weight)::BIGINT AS shared_weight,
           shared_weight / (k.size + u.size - shared_weight) AS match_score
    FROM terms AS k JOIN terms AS u USING (token)
    WHERE k.market = 'KSA' AND u.market = 'US' GROUP BY k.id, u.id, k.size, u.size
)
SELECT * FROM scores WHERE match_score >= 0.15 QUALIFY {PARTNER_RANK} = 1
"""

UNMATCHED_PRODUCTS = f"""
SELECT id AS ksa_row_id, title AS product_title, coalesce(max(match_score), 0) AS best_score,
       CASE WHEN len(tokens) = 0 THEN 'no_tokens' WHEN best_score = 0 THEN 'no_shared_token'
            ELSE 'below_threshold' END AS reason
FROM ({KSA_PRODUCTS}) LEFT JOIN ({CROSS_MARKET_SCORES}) AS s ON s.ksa_row_id = id
GROUP BY id, title, tokens HAVING best_score < 0.15
"""

MATCH_RATE = f"""
SELECT coalesce(k.category, 'ALL') AS category, count(*) AS ksa_rows, count(us_row_id) AS matched_rows,
       count(k.price + u.price) AS compared_rows, compared_rows / nullif(ksa_rows, 0) AS compared_share
FROM ({KSA_PRODUCTS}) AS k
LEFT JOIN ({BEST_MATCH}) ON ksa_row_id = k.id LEFT JOIN ({US_PRODUCTS}) AS u ON u.id = us_row_id
GROUP BY ROLLUP (k.category)
"""

US_ASSORTMENT_COVERAGE = f"""
SELECT u.id AS us_row_id, count(k.id) AS ksa_matches, count(DISTINCT k.title) AS ksa_titles,
       max(match_score) AS top_score, min(match_score) AS low_score
FROM ({US_PRODUCTS}) AS u
LEFT JOIN ({BEST_MATCH}) AS m ON m.us_row_id = u.id LEFT JOIN ({KSA_PRODUCTS}) AS k ON k.id = ksa_row_id
GROUP BY u.id
"""

TITLE_SCORES = f"""
WITH titles AS (SELECT min(row_id) AS id, count(*) AS copies FROM market_catalog GROUP BY market, product_title)
SELECT ksa_row_id, us_row_id, match_score, k.copies AS ksa_rows, u.copies AS us_rows
FROM ({CROSS_MARKET_SCORES}) JOIN titles AS k ON k.id = ksa_row_id JOIN titles AS u ON u.id = us_row_id
"""

SIMILAR_TITLE_PAIRS = f"SELECT * FROM ({TITLE_SCORES}) WHERE match_score >= 0.6"

DUPLICATE_TITLE_CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT ksa_row_id AS one, us_row_id AS other FROM ({pair_scores_sql(PRODUCTS, PRODUCTS)}) WHERE match_score >= 0.7
), reach (row_id, member) AS (
    SELECT row_id, row_id FROM market_catalog
    UNION
    SELECT row_id, other FROM reach JOIN links ON one = member
), labelled AS (SELECT row_id, min(member) AS cluster_id FROM reach GROUP BY row_id)
SELECT row_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       count(DISTINCT market) OVER (PARTITION BY cluster_id)::INT AS markets
FROM labelled JOIN market_catalog USING (row_id)
"""

PRODUCT_IDENTITY_GROUPS = f"""
WITH RECURSIVE named AS MATERIALIZED (
    SELECT DISTINCT asin, title FROM bronze_listings WHERE asin IS NOT NULL AND len({sql.tokens("title")}) >= 3
), reach (asin, member) AS (
    SELECT asin, asin FROM bronze_listings WHERE asin IS NOT NULL
    UNION
    SELECT reach.asin, b.asin FROM reach JOIN named AS a ON a.asin = member JOIN named AS b USING (title)
)
SELECT reach.asin, min(member) AS group_asin, count(DISTINCT member) AS group_size,
       count(DISTINCT title) AS group_titles
FROM reach LEFT JOIN named ON named.asin = member GROUP BY reach.asin
"""

PAIR_SIMILARITY = f"""
SELECT review_id, len(list_intersect(a, b))::INT AS shared_tokens, len(list_distinct(a || b))::INT AS all_tokens,
       {sql.jaccard("a", "b")} AS score, coalesce(array_to_string(list_sort(list_intersect(a, b)), ' '), '') AS common
FROM (SELECT review_id, {sql.tokens("ksa_title")} AS a, {sql.tokens("us_title")} AS b FROM match_reviews)
"""

MATCH_THRESHOLD_SWEEP = f"""
WITH scored AS (SELECT * FROM ({PAIR_SIMILARITY}) JOIN match_reviews USING (review_id)),
outcomes AS (
    SELECT threshold_percent, same_product,
           100 * shared_tokens >= threshold_percent * greatest(all_tokens, 1) AS accepted
    FROM (SELECT range::INT AS threshold_percent FROM range(5, 101, 5)) LEFT JOIN scored ON true
)
SELECT threshold_percent, count(*) FILTER (accepted AND same_product) AS true_accepts,
       count(*) FILTER (accepted AND NOT same_product) AS false_accepts,
       count(*) FILTER (NOT accepted AND same_product) AS missed,
       true_accepts / nullif(true_accepts + false_accepts, 0) AS match_precision,
       true_accepts / nullif(true_accepts + missed, 0) AS match_recall
FROM outcomes GROUP BY threshold_percent
"""

UNTRANSLATED_TERMS = rf"""
SELECT term, count(*) AS row_count, count(*) FILTER (len(tokens) < 3) AS weak_rows, min(id) AS first_row_id
FROM (
    SELECT id, tokens,
           unnest(list_distinct(regexp_extract_all({sql.normalize_title("title")}, '[\x{{621}}-\x{{64A}}]{{2,}}'))) AS term
    FROM ({KSA_PRODUCTS})
) GROUP BY term
"""

APPROX_FREQUENT_TOKENS = f"""
SELECT token, count(*) AS row_estimate FROM (SELECT unnest({sql.tokens("title")}) AS token FROM bronze_listings)
GROUP BY token HAVING 100 * count(*) >= (SELECT count(*) FROM bronze_listings)
"""
