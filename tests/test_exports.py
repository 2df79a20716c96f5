"""Test the exports and logs of the collection and cleaning jobs. The malformed dumps are synthetic."""

import json
import logging

import pytest

from shelfgap.plans.cleaning import catalog, sql
from shelfgap.plans.cleaning.standardize import read_sources, union_sources
from shelfgap.plans.collection import dumps, search
from shelfgap.sources.filesystem import SourceNotFoundError
from shelfgap.sources.stored import StoredTable
from shelfgap.sources.tables import read_table
from tests.builders import list_exported_files, read_exported_rows, make_df, write_files
from tests.compare import run_sql


def test_device_export_overwrites_and_leaves_arabic_unescaped(
    spark, small_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "shelfgap")
    pages_df, keywords_df = (
        read_table(spark, small_dir, name)
        for name in ("search_pages", "search_keywords")
    )
    for _ in range(2):
        items_df = search.collect_devices(pages_df, keywords_df, str(tmp_path))
    ksa_count = items_df.where("market = 'KSA'").count()
    text = "".join(
        path.read_text()
        for path in list_exported_files(
            spark, tmp_path / "devices", "by_market=KSA/*.json"
        )
    )
    assert len([json.loads(line) for line in text.split("\n") if line]) == ksa_count
    assert "ريال" in text
    assert f"market=KSA, items={ksa_count}" in caplog.text


def test_explore_dumps_writes_one_table_per_dataset(spark, tmp_path):
    item = {
        "title": 'a, "b"\nc',
        "Title": 1.5,
        "ship": {"from": {"town": "جدة"}},
        "tags": ["x y"],
    }
    input_dir = write_files(
        tmp_path / "in",
        [
            (
                "KSA_Shop_1.json",
                json.dumps(
                    [item, 404, dict(reversed(item.items())) | {"gone": None}], indent=4
                ),
            ),
            ("KSA_Shop_2.json", '[{"title": "cut'),
            ("us_shop.json", "[{}, {}]"),
        ],
    )
    issues_df = dumps.explore_dumps(spark, input_dir, str(tmp_path))

    expected_row = {
        "Title": "1.5",
        "gone": "",
        "ship.from.town": "جدة",
        "tags": '["x y"]',
        "title": 'a, "b"\nc',
    }
    assert read_exported_rows(
        spark, dumps.get_dataset_location(str(tmp_path), "ksa_shop")
    ) == [expected_row, expected_row]
    assert StoredTable(spark, f"{tmp_path}/skipped_dumps").read().drop(
        "dump_id"
    ).collect() == [("ksa_shop", "invalid")]
    assert sorted(issues_df.collect()) == [
        ("ksa_shop", 2, 1, 0, 2, 1, "gone"),
        ("us_shop", 1, 0, 0, 2, 1, ""),
    ]


def test_catalog_exports_include_columns_from_both_sources(
    spark, small_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "shelfgap")
    catalog.build_catalog(read_sources(spark, small_dir), str(tmp_path))

    final_rows = read_exported_rows(
        spark, tmp_path / "final_catalog", "by_market=US/*.csv"
    )
    expected = run_sql(
        small_dir, f"SELECT asin FROM ({sql.FINAL_MARKET_CATALOG}) WHERE market = 'US'"
    )
    assert sorted((row["asin"],) for row in final_rows) == sorted(expected)
    assert {
        "market",
        "product_availability",
        "device_category",
        "has_discount",
    } <= final_rows[0].keys()
    assert read_exported_rows(
        spark, tmp_path / "cleaned", "by_market=KSA/by_origin=devices/*.csv"
    )
    assert "final_rows=" in caplog.text


def test_tagging_normalizes_column_names_and_warns_on_missing_columns(
    spark, tmp_path, caplog
):
    key_schema = "row_id bigint, market string"
    marketplace_df = make_df(
        spark,
        [(1, "US", "A", "$5")],
        f"{key_schema}, ASIN string, ` Product_Price` string",
    )
    devices_df = make_df(
        spark,
        [(1, "US", "A", " ", "0")],
        f"{key_schema}, product_id string, title string, price string",
    )
    catalog.build_tagged_markets(
        union_sources(marketplace_df, devices_df), str(tmp_path)
    )

    rows = read_exported_rows(spark, tmp_path / "tagged_markets")
    assert sorted(
        (row["market"], row["origin"], row["product_price"], row["has_issue"])
        for row in rows
    ) == [
        ("US", "devices", "0.0", "false"),
        ("US", "extra", "5.0", "true"),
    ]
    assert "no product_title column" in caplog.text


def test_missing_source_error_includes_source_name(spark, tmp_path):
    with pytest.raises(SourceNotFoundError, match="extra_products"):
        catalog.merge_tagged_markets(spark, str(tmp_path))
