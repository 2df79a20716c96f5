"""Test the built-in queries on small synthetic datasets against hand-computed results."""

import itertools
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfgap.plans.cleaning import catalog, marketplace
from shelfgap.plans.collection import search
from shelfgap.plans.lake import gold, upkeep
from shelfgap.plans.matching import best, clusters, specs
from shelfgap.plans.pricing import from_extracts, gaps, history, spread, trends
from tests.builders import BASE_TIME, make_listing
from tests.compare import assert_same_rows

DAY, WEEK = 24, 168


@pytest.fixture
def check(spark, small_dir, tmp_path):
    """Return a helper that runs a query on the given rows (omitted fields are null) and checks the selected columns."""

    def assert_query_result(
        query, columns: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        for name, rows in tables.items():
            schema = pq.read_schema(f"{small_dir}/{name}.parquet")
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        assert_same_rows(
            query(spark, str(tmp_path)).select(columns.split()).collect(), expected
        )

    return assert_query_result


def timestamp_at_hour(hour: int):
    return BASE_TIME + timedelta(hours=hour)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Build records from space-separated column names and row tuples, adding a 1-based ``row_id``."""
    return [
        {"row_id": row_id, **dict(zip(columns.split(), row))}
        for row_id, row in enumerate(rows, 1)
    ]


def market_catalog(*rows: tuple) -> list[dict]:
    return make_records(
        "asin market product_title product_price", *(("A", *row) for row in rows)
    )


def test_price_history(check):
    rows = [
        make_listing(1, "TV", "10", 1),
        make_listing(2, "TV", "10", 2),
        make_listing(3, "TV", "10", 5),
        make_listing(5, "TV", "0", 6),
    ]
    rows += [
        make_listing(4, "TV", "8", loaded=9, fetched=3),
        make_listing(1, "TV", "10", loaded=7, fetched=1),
    ]
    expected = [
        (1, 10.0, timestamp_at_hour(1), timestamp_at_hour(3), 2),
        (2, 8.0, timestamp_at_hour(3), timestamp_at_hour(5), 1),
        (3, 10.0, timestamp_at_hour(5), None, 1),
    ]
    check(
        history.price_history,
        "version_no price_sar valid_from valid_to sightings",
        expected,
        bronze_listings=rows,
    )


def test_silver_change_feed(check):
    rows = [
        make_listing(1, "TV", "9", 1),
        make_listing(2, "TV", "10", 2),
        make_listing(3, "TV", "$10", DAY),
    ]
    rows += [
        make_listing(4, "TV", "10", 3 * DAY, rating=4.0),
        make_listing(5, "TV", "ask", 4 * DAY),
    ]
    expected = [
        (date(2026, 3, 2), "insert", None, 10.0),
        (date(2026, 3, 5), "update", 10.0, 10.0),
    ]
    check(
        history.silver_change_feed,
        "load_date change_type old_price new_price",
        expected,
        bronze_listings=rows,
    )


def test_weekly_market_trends(check):
    weekly_prices = [
        {"a": 10, "b": 10, "c": 10, "d": 10},
        {"a": 20, "b": 10, "c": 21, "e": 5},
        {},
        {"d": 10},
    ]
    rows = [
        make_listing(1, title, str(price), week * WEEK)
        for week, prices in enumerate(weekly_prices)
        for title, price in prices.items()
    ]
    check(
        trends.weekly_market_trends,
        "week_start titles new_titles dropped_titles compared_titles price_index",
        [
            (date(2026, 3, 2), 4, 4, 0, 0, None),
            (date(2026, 3, 9), 4, 1, 1, 2, 2**0.5),
            (date(2026, 3, 23), 1, 0, 0, 0, None),
        ],
        bronze_listings=rows,
    )


def test_cheapest_seller(check):
    rows = [
        make_listing(1, "TV", "$4", 5, source="b"),
        make_listing(2, "TV", "$4", 5, source="C"),
        make_listing(3, "TV", "$8", 5),
    ]
    rows += [
        make_listing(4, "TV", "$1", loaded=9, fetched=1),
        make_listing(5, "TV", "7", 5),
    ]
    rows += [make_listing(6, "TV", "1", 5, source=None)]
    expected = [("US", 3, "C", 15.0, 30.0), ("SA", 1, "Shop", 7.0, 7.0)]
    columns = "market sellers cheapest_source lowest_price_sar highest_price_sar"
    check(spread.cheapest_seller, columns, expected, bronze_listings=rows)


def test_price_outliers(check):
    rows = [
        make_listing(price, f"Dell {price}", str(price), 1)
        for price in (0, 9, 10, 90, 110, 1000, 1001)
    ]
    rows += [
        make_listing(price, f"Asus {price}", str(price), 2)
        for price in (1, 100, 101, 102)
    ]
    expected = [
        ("Dell 0", 100.0, "low"),
        ("Dell 9", 100.0, "low"),
        ("Dell 1001", 100.0, "high"),
    ]
    check(
        spread.price_outliers,
        "product_title median_price direction",
        expected,
        bronze_listings=rows,
    )


def test_star_dashboard_cube(check):
    rows = [
        make_listing(1, "Dell TV", "10", 1, rating=5.0, rating_count=3),
        make_listing(2, "Dell TV 2", "0", 1, source=None),
    ]
    rows += [make_listing(3, "Dell TV 3", "$4", 1, rating=1.0, rating_count=1)]
    metrics = {"SA": (2, 1, 0.0, 10.0, 5.0, 5.0), "US": (1, 1, 15.0, 15.0, 15.0, 1.0)}
    metrics["ALL"] = (3, 1, 0.0, 15.0, 25 / 3, 4.0)
    expected = [
        (*group, *metrics[group[0]])
        for group in itertools.product(metrics, ("TV", "ALL"), ("Dell", "ALL"))
    ]
    check(gold.star_dashboard_cube, "*", expected, bronze_listings=rows)


def test_bronze_duplicate_report(check):
    rows = [
        make_listing(listing_id, "TV", "1", load_hour)
        for listing_id, load_hour in [(1, 1), (1, 1), (1, 2), (1, DAY), (2, DAY)]
    ]
    expected = [(date(2026, 3, 2), 3, 1, 1, 1), (date(2026, 3, 3), 2, 0, 1, 1)]
    columns = "load_date row_count duplicate_rows reappended_rows new_rows"
    check(upkeep.bronze_duplicate_report, columns, expected, bronze_listings=rows)


def test_product_identity_groups(check):
    asin_titles = [
        ("b", "big red lamp"),
        ("C", "big red lamp"),
        ("C", "new red lamp"),
        ("d", "new red lamp"),
    ]
    rows = [
        make_listing(1, title, "1", 1, asin=asin)
        for asin, title in [*asin_titles, ("d", "red lamp"), ("e", "red lamp")]
    ]
    expected = [("b", "C", 3, 2), ("C", "C", 3, 2), ("d", "C", 3, 2), ("e", "e", 1, 0)]
    check(
        clusters.product_identity_groups,
        "asin group_asin group_size group_titles",
        expected,
        bronze_listings=rows,
    )


SOURCES = {
    "extra_products": make_records(
        "market asin product_title product_price product_original_price book_format",
        ("US", "A", "Dell book", "$1", None, "Paperback"),
        ("US", "A", "Dell lamp", "$80", "$100"),
        ("US", "A", "Dell lamp", "$70"),
        ("US", "B", "Dell desk", "$1,000", "$900"),
        ("US", "N/A", "Dell fan", "$5"),
    ),
    "device_products": make_records(
        "device_category market product_id title price",
        ("tvs", "US", "A", "Lamp", "$60"),
        ("tvs", "US", "C", "Kettle", "$9"),
        ("tvs", "KSA", "A", "Lamp", "330 ريال"),
        ("tvs", "KSA", "B", "Desk", "100"),
    ),
}


def test_discount_summary(check):
    check(
        marketplace.discount_summary,
        "*",
        [("US", "Dell", 2, 2, 1, 20.0, 20.0)],
        **SOURCES,
    )


def test_rejected_products(check):
    expected = [
        ("extra", 1, "non_device", None, None),
        ("extra", 3, "duplicate_in_source", "extra", 2),
    ]
    expected += [
        ("extra", 5, "no_asin", None, None),
        ("devices", 1, "duplicate_across_sources", "extra", 2),
    ]
    check(
        catalog.rejected_products,
        "origin row_id reason kept_origin kept_row_id",
        expected,
        **SOURCES,
    )


def test_cleaning_report(check):
    expected = [("US", "extra", 5, 4, 2, 1, 2, 2), ("US", "devices", 2, 2, 2, 0, 0, 1)]
    expected += [("KSA", "devices", 2, 2, 2, 0, 0, 2)]
    check(catalog.cleaning_report, "*", expected, **SOURCES)


def test_same_asin_price_gap(check):
    columns = (
        "asin price_ksa_sar price_us_usd price_diff_sar price_diff_percent title_score"
    )
    check(
        gaps.same_asin_price_gap,
        columns,
        [("A", 330.0, 80.0, 30.0, 10.0, 0.5)],
        **SOURCES,
    )


def make_search_page(
    request_id: int,
    keyword: str,
    page_no: int,
    status_code: int,
    *product_ids: str | None,
) -> dict:
    request = {
        "request_id": request_id,
        "run_id": 1,
        "market": "US",
        "keyword": keyword,
        "fetched_at": BASE_TIME,
    }
    shopping = [product_id and {"product_id": product_id} for product_id in product_ids]
    return request | {
        "page_no": page_no,
        "status_code": status_code,
        "shopping": shopping,
    }


SEARCHES = {
    "search_pages": [
        make_search_page(1, "tv", 1, 200, None, "p", "p"),
        make_search_page(2, "tv", 2, 500),
        make_search_page(3, "tv", 3, 200, "lost", None),
        make_search_page(4, "fan", 1, 200, "p", "q"),
        make_search_page(5, "fan", 2, 200),
    ],
    "search_keywords": [{"market": "US", "keyword": "tv", "device_category": "tvs"}],
}


def test_search_paging_report(check):
    expected = [("US", "tv", 3, 1, 1, 0, 1, 2, 1), ("US", "fan", 2, 1, 0, 1, 0, 2, 0)]
    check(search.search_paging_report, "*", expected, **SEARCHES)


def test_device_category_counts(check):
    expected = [
        ("US", "tvs", 2, 1, 1),
        ("US", "untagged", 2, 1, 2),
        ("US", "ALL", 4, 2, 2),
        ("ALL", "ALL", 4, 2, 2),
    ]
    columns = "market device_category item_count pages distinct_products"
    check(search.device_category_counts, columns, expected, **SEARCHES)


CATALOG = market_catalog(
    ("KSA", "Dell red lamp", "75"),
    ("KSA", "Dell red lamp", "30"),
    ("KSA", "Dell lamp shade of silk", "150"),
    ("KSA", "steel kettle", "15"),
    ("US", "Dell red lamp", "10"),
    ("US", "Asus steel kettle", "4"),
    ("US", "old big kettle", "2"),
)


def test_like_for_like_match(check):
    expected = [
        (1, 5, 1.0, 2.0),
        (2, 5, 1.0, 0.8),
        (3, 5, 1 / 3, 4.0),
        (4, 7, 0.25, 2.0),
    ]
    check(
        best.like_for_like_match,
        "ksa_row_id us_row_id match_score price_ratio",
        expected,
        market_catalog=CATALOG,
    )


def test_mutual_best_matches(check):
    check(
        best.mutual_best_matches,
        "*",
        [(1, 5, 1.0), (4, 6, 2 / 3)],
        market_catalog=CATALOG,
    )


def test_top_price_gaps(check):
    expected = [
        ("dearer_in_ksa", 1, 1, 37.5, 100.0),
        ("cheaper_in_ksa", 1, 2, -7.5, -20.0),
    ]
    columns = "direction gap_rank ksa_row_id price_diff_sar price_diff_percent"
    check(gaps.top_price_gaps, columns, expected, market_catalog=CATALOG)


def test_price_gap_by_brand(check):
    expected = [("Dell", 3, 2, 1, 2.0, 255 / 112.5), ("Other", 1, 0, 0, 1.0, 1.0)]
    columns = "brand pairs dearer_in_ksa cheaper_in_ksa median_ratio basket_ratio"
    check(gaps.price_gap_by_brand, columns, expected, market_catalog=CATALOG)


def test_match_spec_conflicts(check):
    rows = market_catalog(
        ("KSA", "aa bb ١ تيرابايت 8جيجا ١٥.٦ بوصة"),
        ("US", 'aa bb 1024-GB 15.6"x'),
        ("KSA", "cc dd 64 GB 6 inches"),
        ("US", "cc dd .5tb 6inch"),
        ("KSA", "ee ff 1.2.3gb 10gbps 7  inch"),
        ("US", "ee ff 32.gb"),
    )
    expected = [
        (1, 2, 1024.0, 1024.0, 15.6, 15.6, "agree"),
        (3, 4, 64.0, 512.0, 6.0, 6.0, "conflict"),
    ]
    check(
        specs.match_spec_conflicts,
        "*",
        [*expected, (5, 6, None, 32.0, None, None, "unknown")],
        market_catalog=rows,
    )


def test_dumps_to_comparison(check):
    dumps = {
        "us_devices": '[{"productId": 7, "title": "Lamp", "price": "$1"}]',
        "us_extra": '[{"asin": "U", "product_title": "lamp", "product_price": -20}, {"asin": "U", "product_price": 1}]',
        "ksa_extra": '[404, {"asin": "K", "product_title": "red lamp", "product_price": "90 ريال"}]',
        "ksa_devices": '[{"productId": "cut',
    }
    rows = [
        {"dump_id": dump_id, "dataset": name, "body": body}
        for dump_id, (name, body) in enumerate(dumps.items())
    ]
    expected = [("K", "U", "red lamp", "lamp", 90.0, 20.0, 75.0, 15.0, 20.0, 0.5)]
    check(from_extracts.dumps_to_comparison, "*", expected, product_dumps=rows)
