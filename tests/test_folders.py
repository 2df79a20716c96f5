"""Test parity between directory and table inputs, and the staged file pipeline. All items are synthetic."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfgap import cli
from shelfgap.functions.lexicon import NULL_MARKERS
from shelfgap.plans.cleaning import staged
from shelfgap.plans.cleaning.extract_files import parse_files
from shelfgap.plans.cleaning.rules import NON_DEVICE_COLUMNS, PRICE_COLUMNS
from shelfgap.plans.collection.dumps import flatten_dumps, list_issues
from shelfgap.plans.collection.sql import DUMP_FLATTEN_EXPORT
from shelfgap.plans.lake.bronze import BronzeTable
from shelfgap.sources.filesystem import SourceNotFoundError
from shelfgap.sources.raw_files import read_dumps, read_extracts, read_landing
from tests.builders import read_exported_rows, write_files
from tests.compare import assert_same_rows, run_sql
from tests.test_extract_files import SEARCH_COLUMN_MAPPING, parse_price


def prepare_table_and_folder(data_dir, tmp_path, table_name, get_file_name):
    table_path = f"{data_dir}/{table_name}.parquet"
    files = [
        (get_file_name(file), file["body"])
        for file in pq.read_table(table_path).to_pylist()
    ]
    return table_path, write_files(tmp_path / table_name, files)


def test_landed_files_load_identically_from_table_and_folder(spark, data_dir, tmp_path):
    locations = prepare_table_and_folder(
        data_dir, tmp_path, "landed_files", lambda file: file["file_name"]
    )
    bronze_tables = [
        BronzeTable(spark, f"{tmp_path}/{i}").load_new(read_landing(spark, location))
        for i, location in enumerate(locations)
    ]
    assert_same_rows(
        *(
            bronze.items.read().drop("landed_at", "ingestion_timestamp").collect()
            for bronze in bronze_tables
        )
    )
    assert_same_rows(
        *(
            bronze.set_aside.read().drop("landed_at").collect()
            for bronze in bronze_tables
        )
    )


def test_dumps_read_identically_from_table_and_folder(spark, data_dir, tmp_path):
    locations = prepare_table_and_folder(
        data_dir, tmp_path, "product_dumps", "{dataset}_{dump_id}.json".format_map
    )
    assert_same_rows(
        *(
            list_issues(flatten_dumps(read_dumps(spark, location))).collect()
            for location in locations
        )
    )


def test_extracts_read_identically_from_table_and_folder(spark, data_dir, tmp_path):
    def get_file_name(file):
        subdir = "Search_Devices" if "_Devices" in file["file_path"] else "shop"
        return f"{subdir}/{file['market']}_{file['file_id']}.csv"

    locations = prepare_table_and_folder(
        data_dir, tmp_path, "csv_extracts", get_file_name
    )
    parsed_dfs = (parse_files(read_extracts(spark, location)) for location in locations)
    assert_same_rows(
        *(
            df.select("market", "origin", "file_status", F.hash("records")).collect()
            for df in parsed_dfs
        )
    )


def test_each_stage_reads_previous_stage_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    lamp = {
        "asin": "A",
        "product_title": "red lamp",
        "product_price": "80 ريال",
        "ship": {"to": 'a,\r\n"b"'},
    }
    items = {
        "ksa_extra_1": [
            lamp | {"Asin": " 007", "market": "souq", "row": 1},
            {"asin": "B", "book_format": "Paperback"},
        ],
        "ksa_extra_2": [lamp | {"product_price": "1"}],
        "ksa_devices": [
            {"productId": "A", "price": "2"},
            {"productId": "C", "price": "N/A", "has_discount": "yes"},
        ],
        "us_devices": [
            {
                "productId": 9,
                "asin": "replaced",
                "title": "Lamp",
                "price": "$1e7",
                "badges": ["new"],
            }
        ],
    }
    dumps_dir = write_files(
        tmp_path / "in",
        [(f"{name}.json", json.dumps(body)) for name, body in items.items()],
    )

    def run_cli(command, **options):
        args = (
            arg
            for name, value in options.items()
            for arg in (f"--{name}", *str(value).split())
        )
        assert cli.main([command, *args]) == 0

    run_cli("flatten-to-csv", dumps=dumps_dir, out=tmp_path)
    sources = []
    for market, layout in (("ksa", "extra"), ("ksa", "devices"), ("us", "devices")):
        run_cli(
            "clean-csv",
            source=tmp_path / f"flat_{market}_{layout}",
            layout=layout,
            out=tmp_path / market / layout,
        )
        sources.append(f"{market.upper()}:{layout}:{tmp_path / market / layout}")
    run_cli("merge-csv", sources=" ".join(sources), out=tmp_path)
    run_cli("tag-csv", sources=" ".join(sources[1:]), out=tmp_path)
    run_cli(
        "compare-csv",
        ksa=tmp_path / "final_KSA",
        us=tmp_path / "final_US",
        out=tmp_path,
        rate=4,
    )
    run_cli("check-comparison", out=tmp_path)

    def read_non_empty_cells(path):
        rows = read_exported_rows(spark, path)
        return {
            row.pop("asin"): {
                key: cell for key, cell in row.items() if cell and key[0] != "_"
            }
            for row in rows
        }

    flags = {"price_missing": "false", "has_discount": "false"}
    passthrough_cells = {
        "Asin": " 007",
        "market": "souq",
        "row": "1",
        "ship.to": lamp["ship"]["to"],
    }
    assert read_non_empty_cells(tmp_path / "final_KSA") == {
        "A": {
            "product_title": "red lamp",
            "product_price": "80.0",
            **passthrough_cells,
            **flags,
        },
        "C": flags | {"price_missing": "true"},
    }
    assert read_non_empty_cells(tmp_path / "final_US")["9"]["badges"] == '["new"]'
    assert [
        row["has_issue"] for row in read_exported_rows(spark, tmp_path / "tagged_KSA")
    ] == ["true", "true"]
    [pair] = read_exported_rows(spark, tmp_path / "price_comparison")
    assert (float(pair["price_us_in_sar"]), pair["match_score"]) == (4e7, "0.5")


def test_large_file_is_streamed_and_deduplicated_keeping_first_row(
    spark, tmp_path, configure
):
    configure("spark.sql.sources.binaryFile.maxLength", "1000")
    records = "".join(f"P{i % 3},{i}\r\n" for i in range(200_000))
    input_dir = write_files(
        tmp_path / "in", [("large.csv", f"\ufeffasin,product_price\r\n{records}")]
    )
    cleaned_df = staged.clean_csv(
        spark, f"{input_dir}/large.csv", "extra", f"{tmp_path}/out"
    )
    assert dict(cleaned_df.select("asin", "product_price").collect()) == {
        "P0": "0.0",
        "P1": "1.0",
        "P2": "2.0",
    }


def test_missing_input_is_reported_before_writing_output(spark, tmp_path):
    with pytest.raises(SourceNotFoundError, match="nowhere"):
        staged.merge_csv(
            spark, [staged.Source("US", "extra", f"{tmp_path}/nowhere")], str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_staged_catalogs_match_row_by_row_reference(spark, data_dir):
    items, catalogs = {}, {}
    for dump_id, item_no, name, dataset, text in run_sql(data_dir, DUMP_FLATTEN_EXPORT):
        is_search = dataset.endswith("devices")
        item = items.setdefault(
            (is_search, dump_id, item_no, dataset.partition("_")[0].upper()), {}
        )
        if text not in NULL_MARKERS:
            item[
                SEARCH_COLUMN_MAPPING.get(name.lower(), name) if is_search else name
            ] = text
    for (is_search, *_, market), item in sorted(items.items()):
        if "asin" in item and not item.keys() & set(NON_DEVICE_COLUMNS):
            price, original_price, offer_price = (
                parse_price(item.get(name, "")) for name in PRICE_COLUMNS
            )
            item |= {
                "price_missing": str(price is None).lower(),
                "has_discount": str(original_price is not None).lower(),
            }
            item |= zip(
                PRICE_COLUMNS,
                (
                    price,
                    (
                        price
                        if original_price is None and not is_search
                        else original_price
                    ),
                    offer_price,
                ),
            )
            catalogs.setdefault((market, item["asin"]), item)
    expected = [
        (*product_key, name, *((None, cell) if name in PRICE_COLUMNS else (cell, None)))
        for product_key, item in catalogs.items()
        for name, cell in item.items()
        if cell is not None
    ]
    assert_same_rows(staged.staged_catalog_export(spark, data_dir).collect(), expected)
