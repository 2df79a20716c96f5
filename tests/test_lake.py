"""Test the lake jobs on real directories, including failures and reruns. The malformed responses are synthetic."""

import json
import os
import re
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfgap.plans.lake import gold, incremental, silver, sql, upkeep, wide_bronze
from shelfgap.plans.lake.bronze import BronzeTable, audit_files
from shelfgap.plans.lake.refresh import refresh_lake
from shelfgap.plans.matching.refresh import LakeMatches
from shelfgap.sources.filesystem import SourceNotFoundError
from shelfgap.sources.raw_files import read_landing
from tests.builders import (
    BASE_TIME,
    make_df,
    make_listing,
    make_listings_df,
    fail_next_write,
    write_files,
)
from tests.compare import assert_matches_sql, assert_same_rows, run_sql

LANDED_SCHEMA = "file_name string, landed_at timestamp_ntz, body string"


def test_landing_files_are_ingested_exactly_once(spark, tmp_path):
    mistyped = {
        "title": 12,
        "price": {"amount": 5},
        "rating": "4.5",
        "ratingCount": 7.0,
        "asin": "A",
        "Source": "x",
    }
    landing = write_files(
        tmp_path / "landing",
        [
            (
                "list (1).json",
                '[null, {"title": "جوال", "price": 10.50, "rating": 4, "ratingCount": 9}]',
            ),
            ("envelope.json", json.dumps({"shopping": [mistyped]}, indent=2)),
            ("cut.json", '[{"title": "Pho'),
            ("nothing.json", ""),
            *(
                (name, '[{"title": "odd"}]')
                for name in ("B.JSON", "_c.json", "d.json.1", "may/e.json")
            ),
        ],
    )
    for _ in range(2):
        BronzeTable(spark, str(tmp_path)).load_new(read_landing(spark, landing))
    write_files(tmp_path / "landing", [("later.json", '[{"title": "TV"}]')])
    bronze = BronzeTable(spark, str(tmp_path)).load_new(read_landing(spark, landing))

    items_df = bronze.items.read()
    assert_same_rows(
        items_df.select(
            "file_name",
            "item_no",
            "asin",
            "title",
            "price",
            "source",
            "rating",
            "rating_count",
        ).collect(),
        [
            ("list (1).json", 2, None, "جوال", "10.50", None, 4.0, 9),
            ("envelope.json", 1, "A", "12", None, None, None, None),
            ("later.json", 1, None, "TV", None, None, None, None),
            *(
                (name, 1, None, "odd", None, None, None, None)
                for name in ("B.JSON", "d.json.1", "may/e.json")
            ),
        ],
    )
    assert items_df.select("ingestion_timestamp").distinct().count() == 2
    assert_same_rows(
        bronze.set_aside.read().select("file_name", "file_status").collect(),
        [("cut.json", "invalid"), ("nothing.json", "invalid"), ("_c.json", "unread")],
    )


def test_bronze_load_does_not_scan_items_from_older_batches(spark, tmp_path):
    def load_files(*names):
        files_df = make_df(
            spark,
            [(name, BASE_TIME, '[{"title": "TV"}]') for name in names],
            LANDED_SCHEMA,
        )
        return BronzeTable(spark, str(tmp_path)).load_new(files_df).items.folders()

    load_files("a")
    oldest_batch_dir, _ = load_files("a", "b")
    # Corrupt the oldest batch so that any scan of it would fail.
    for file in Path(oldest_batch_dir).glob("*.parquet"):
        file.write_bytes(b"unreadable")
    assert spark.read.parquet(load_files("a", "b", "c")[-1]).select(
        "file_name"
    ).collect() == [("c",)]


def test_file_name_parsing_requires_full_pattern_match(spark):
    valid = {
        "raw_web_shop_us_tv_60.json": ("web_shop_us", "tv", "US"),
        "raw_us_tv_60.json": ("us", "tv", "SA"),
    }
    invalid = [
        "raw_tv_60.json",
        "raw_a_tv_12345678901.json",
        "raw_a_TV_60.json",
        "raw_a_tv_60.json\n",
    ]
    audit_df = audit_files(
        make_df(
            spark,
            [(name, "[]") for name in [*valid, *invalid]],
            "file_name string, body string",
        )
    )
    assert_same_rows(
        audit_df.select(
            "file_name", "platform", "search_category", "market", "fetched_at"
        ).collect(),
        [(name, *parts, datetime(1970, 1, 1, 0, 1)) for name, parts in valid.items()]
        + [(name, None, None, None, None) for name in invalid],
    )


def test_wide_bronze_accepts_arbitrary_json_keys(spark, tmp_path):
    payloads = [
        '[{"title": "a", "later": null}]',
        '[{"Title": 1, "later": [], "a.b `c`": "", "_item_no": 5}, {}]',
    ]
    for num_files in (1, 2, 2):
        files_df = make_df(
            spark,
            [(body, BASE_TIME, body) for body in payloads[:num_files]],
            LANDED_SCHEMA,
        )
        wide_bronze.WideBronzeTable(spark, str(tmp_path)).load_new(files_df)
    bronze_df = wide_bronze.WideBronzeTable(spark, str(tmp_path)).items.read()
    assert {"title", "Title", "a.b `c`"} < set(bronze_df.columns)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
    assert_same_rows(
        wide_bronze.compute_column_completeness(bronze_df).collect(),
        [
            ("title", 1, 1, 2),
            ("later", 1, 1, 2),
            ("Title", 2, 1, 2),
            ("a.b `c`", 2, 1, 2),
            ("_item_no", 2, 1, 2),
        ],
    )


def test_upsert_replaces_entire_rows_and_is_idempotent(spark, tmp_path):
    table = silver.get_merged_silver_table(spark, str(tmp_path))
    silver.upsert_batch(
        table,
        make_listings_df(
            spark,
            make_listing(1, "TV", "$5", 1, rating=4.0),
            make_listing(2, "", "0", 1),
        ),
        1,
    )
    updates_df = make_listings_df(
        spark,
        make_listing(3, "TV", "7", 2),
        make_listing(4, "", "ask", 2),
        make_listing(5, "tv", "9", 2),
    )
    for _ in range(2):
        silver.upsert_batch(table, updates_df, 2)
        assert_same_rows(
            table.read()
            .select("title", "price", "rating", "first_load", "last_load")
            .collect(),
            [("TV", 7.0, None, 1, 2), ("", 0.0, None, 1, 1), ("tv", 9.0, None, 2, 2)],
        )
    assert [spark.read.parquet(folder).count() for folder in table.folders()] == [
        2,
        2,
    ], "only the loads are written"


def test_late_arriving_row_does_not_overwrite_newer_price(spark, tmp_path):
    silver.upsert_by_market(
        make_listings_df(spark, make_listing(1, "TV", "100", loaded=10)), str(tmp_path)
    )
    late_df = make_listings_df(
        spark,
        make_listing(2, "TV", "90", loaded=20, fetched=5),
        make_listing(3, "TV", "$20", loaded=20, fetched=5),
    )
    table = silver.upsert_by_market(late_df, str(tmp_path))
    assert_same_rows(
        table.read().select("market", "price_sar").collect(),
        [("SA", 100.0), ("US", 75.0)],
    )


def test_merged_gold_publishes_star_schema_tables(spark, small_dir):
    gold.gold_brand_summary(spark, small_dir)
    for table_name in (gold.MERGED_DIMENSION_TABLE, gold.MERGED_FACT_TABLE):
        query = f"SELECT {', '.join(gold.STAR_COLUMNS[table_name])} FROM ({sql.SILVER_MERGE})"
        assert_matches_sql(spark.table(table_name), small_dir, query)


def test_compaction_is_idempotent(spark, tmp_path):
    history_df = make_listings_df(
        spark,
        *(make_listing(1, "TV", str(hour), hour) for hour in (2, 1, 1)),
        make_listing(2, "TV", "1", 1),
    )
    compacted_df = upkeep.compact(history_df, str(tmp_path)).read()
    assert_same_rows(
        compacted_df.select("listing_id", "price", "copies").collect(),
        [(1, "1", 3), (2, "1", 1)],
    )
    assert_same_rows(
        upkeep.compact(compacted_df, str(tmp_path)).read().collect(),
        compacted_df.collect(),
    )


@pytest.mark.parametrize(
    "stopped_at", ["bronze", "bronze_set_aside", "silver", gold.FACT_TABLE]
)
def test_interrupted_refresh_completes_on_rerun(
    spark, small_dir, tmp_path, monkeypatch, stopped_at
):
    files = pq.read_table(f"{small_dir}/landed_files.parquet").to_pylist()
    landing = write_files(
        tmp_path / "landing", [(file["file_name"], file["body"]) for file in files]
    )
    for file in files:
        os.utime(
            f"{landing}/{file['file_name']}",
            (0, file["landed_at"].replace(tzinfo=UTC).timestamp()),
        )
    locations = (landing, f"{tmp_path}/lake", f"{small_dir}/bronze_listings.parquet")

    fail_next_write(monkeypatch, stopped_at)
    with pytest.raises(InterruptedError):
        refresh_lake(spark, *locations)
    assert_matches_sql(refresh_lake(spark, *locations), small_dir, sql.LAKE_REFRESH)
    assert BronzeTable(spark, f"{tmp_path}/lake").items.read().count() == len(
        run_sql(small_dir, sql.BRONZE_INGEST)
    )


def test_refresh_with_missing_source_writes_nothing(spark, small_dir, tmp_path):
    with pytest.raises(SourceNotFoundError, match="no-history"):
        refresh_lake(
            spark,
            f"{small_dir}/landed_files.parquet",
            f"{tmp_path}/lake",
            f"{tmp_path}/no-history",
        )
    assert not list(tmp_path.iterdir())


def test_incremental_stages_recover_and_run_standalone_with_another_price_parser(
    spark, tmp_path, monkeypatch
):
    items = [
        {"title": "Dell A", "price": "2 for $30", "rating": "5", "Title": "x"},
        {"title": "B", "price": "ask"},
    ]
    landing = write_files(tmp_path / "landing", [("a.json", json.dumps(items))])
    lake = f"{tmp_path}/lake"
    fail_next_write(monkeypatch, "silver_merged")
    with pytest.raises(InterruptedError):
        incremental.load_lake(spark, landing, lake)
    assert incremental.load_lake(spark, landing, lake).collect() == [
        ("Dell", 1, 230.0, None)
    ]

    write_files(
        tmp_path / "landing", [("b.json", json.dumps([items[0] | {"rating": 4.5}]))]
    )
    for _ in range(2):
        incremental.load_bronze(spark, landing, lake)
        incremental.load_silver(spark, lake, prices="number")
    assert incremental.load_gold(spark, lake).collect() == [("Dell", 1, 2.0, 4.5)]
    assert len(silver.get_merged_silver_table(spark, lake).folders()) == 2


def test_incremental_load_matches_sequential_upserts(spark, small_dir):
    expected = {
        row[0]: (*row[:6], None, None, None)
        for row in run_sql(small_dir, sql.SILVER_MERGE)
    }
    files = {
        file["file_name"]: file
        for file in pq.read_table(f"{small_dir}/landed_files.parquet").to_pylist()
    }
    items = sorted(
        run_sql(small_dir, sql.BRONZE_INGEST),
        key=lambda item: (files[item[0]]["landed_at"], *item[:2]),
    )
    for name, item_no, asin, _, title, price, source, _, rating, rating_count in items:
        price_match = re.fullmatch(
            r"[0-9]+\.?[0-9]*|\.[0-9]+", re.sub("[^0-9.]", "", price or "")
        )
        if title is not None and price_match:
            body = json.loads(files[name]["body"])
            item = (body["shopping"] if isinstance(body, dict) else body)[item_no - 1]
            fields = ",".join(
                sorted(key for key, value in item.items() if value is not None)
            )
            expected[title] = (
                title,
                asin,
                float(price_match[0]),
                rating,
                source,
                rating_count,
                name,
                item_no,
                fields,
            )
    assert_same_rows(
        incremental.lake_incremental_load(spark, small_dir).drop("brand").collect(),
        expected.values(),
    )


def test_match_refresh_tracks_title_changes_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def make_product(hour, asin, title, price):
        return make_listing(hour, title, price, hour, asin=asin)

    first_batch = [
        make_product(1, "S1", "red lamp", "75"),
        make_product(2, "S2", "kettle", "5"),
        make_product(3, "S3", "desk", "5"),
    ]
    first_batch += [
        make_product(4, "b", "red lamp", "$10"),
        make_product(5, "C", "red lamp", "$20"),
    ]
    second_batch = [
        make_product(6, "C", "steel kettle", "$4"),
        make_product(7, "S4", "lamp", "150"),
        make_product(8, "b", "x", "$0"),
    ]
    matches = LakeMatches(spark, str(tmp_path))
    matches.refresh(make_listings_df(spark, *first_batch), 1)
    fail_next_write(monkeypatch, "matches")
    with pytest.raises(InterruptedError):
        matches.refresh(make_listings_df(spark, *second_batch), 2)
    for _ in range(2):
        matches.refresh(make_listings_df(spark, *second_batch), 2)
    assert_same_rows(
        matches.history.read().collect(),
        [
            (1, "S1", "C", 1.0, 1.0, "new"),
            (1, "S2", None, None, None, "new"),
            (1, "S3", None, None, None, "new"),
            (2, "S1", "b", 1.0, 2.0, "changed"),
            (2, "S2", "C", 0.5, 1 / 3, "changed"),
            (2, "S3", None, None, None, "same"),
            (2, "S4", "b", 0.5, 4.0, "new"),
        ],
    )
    assert matches.current.read().count() == 4
