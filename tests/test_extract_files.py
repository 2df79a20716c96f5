"""Test the CSV jobs against a character-by-character reference parser. The malformed files are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfgap.functions.lexicon import CURRENCY_MARKS, NULL_MARKERS
from shelfgap.plans.cleaning import extract_files
from shelfgap.plans.cleaning.extract_files import RECORD_COLUMNS
from shelfgap.plans.cleaning.rules import (
    NON_DEVICE_COLUMNS,
    PRICE_COLUMNS,
    SEARCH_COLUMNS,
)
from shelfgap.plans.pricing.from_extracts import extract_files_to_comparison
from shelfgap.plans.pricing.sql import EXTRACTS_TO_COMPARISON
from shelfgap.sources.csv_pieces import CHUNK_BYTES, split_into_chunks
from shelfgap.sources.raw_files import read_extracts
from shelfgap.sources.stored import StoredTable
from tests.builders import read_exported_rows, write_files
from tests.compare import assert_matches_sql, assert_same_rows

SEARCH_COLUMN_MAPPING = {
    "title": "product_title",
    "price": "product_price",
    "productid": "asin",
    "rating": "product_star_rating",
    "ratingcount": "product_num_ratings",
    "link": "product_url",
    "imageurl": "product_photo",
}

EDGE_CASE_BODIES = [
    "",
    "\ufeff",
    "\ufeff\r\n\n",
    '""',
    "asin,product_price",
    "asin,ASIN ,product_price\n1,2,3",
    "title,product_title,productId,price\n1,2,3,4",
    "\n\ufeffasin,product_price\nA,1\n",
    '\ufeff"Asin",\u00a0PRODUCT_PRICE\t,product_title\r\n\r\nA,$5,"say ""hi"",\r\nthere"\r\nB,"N/A",15" wide\\\r\n',
    'asin,product_price\nA\n,\n \nB,1,2\nC,"never closed\nD,4\n',
    'asin,product_price,product_title\nA,1,"' + 'long "" ' * 20_000 + '"\n',
]


def read_csv(body: str) -> list[list[str]]:
    text, pos = body.removeprefix("\ufeff"), 0
    records, cells, state = [], [""], "record start"
    while pos < len(text):
        step = 2 if text.startswith('""' if state == "quoted" else "\r\n", pos) else 1
        char = text[pos + step - 1]
        pos += step
        if state == "quoted" and (char, step) == ('"', 1):
            state = "plain"
        elif state == "quoted":
            cells[-1] += char
        elif char == "\n":
            records += [] if state == "record start" else [cells]
            cells, state = [""], "record start"
        elif char == ",":
            cells, state = [*cells, ""], "cell start"
        elif char == '"' and state != "plain":
            state = "quoted"
        else:
            cells[-1], state = cells[-1] + char, "plain"
    return records if state == "record start" else [*records, cells]


def read_file(file: dict) -> tuple[str, list[str], list[list[str]]]:
    header, *records = read_csv(file["body"]) or [[]]
    column_mapping = SEARCH_COLUMN_MAPPING if "_Devices" in file["file_path"] else {}
    columns = [
        column_mapping.get(name.strip().lower(), name.strip().lower())
        for name in header
    ]
    header_errors = {
        "empty": not columns,
        "name_clash": len(set(columns)) < len(columns),
        "missing_columns": not {"asin", "product_price"} <= set(columns),
    }
    return (
        next((status for status, failed in header_errors.items() if failed), "ok"),
        columns,
        records,
    )


def read_records_as_dicts(file: dict) -> list[tuple[int, dict]]:
    status, columns, records = read_file(file)
    return [
        (
            record_no,
            {
                name: cell
                for name, cell in zip(columns, cells)
                if cell not in NULL_MARKERS
            },
        )
        for record_no, cells in enumerate(records, 1)
        if status == "ok" and len(cells) <= len(columns)
    ]


def parse_price(text: str) -> float | None:
    for symbol in CURRENCY_MARKS:
        text = text.replace(symbol, "")
    return (
        float(text)
        if re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip()
        )
        else None
    )


def expected_cleaned_rows(file: dict) -> list[tuple]:
    rows_by_asin = {}
    has_original_price_column = "product_original_price" in read_file(file)[1]
    for record_no, record in read_records_as_dicts(file):
        if "asin" in record and not record.keys() & set(NON_DEVICE_COLUMNS):
            price, original_price, offer_price = (
                parse_price(record.get(name, "")) for name in PRICE_COLUMNS
            )
            filled_original_price = (
                price
                if original_price is None and has_original_price_column
                else original_price
            )
            row = (
                file["file_id"],
                record["asin"],
                record_no,
                file["market"],
                record.get("product_title"),
            )
            rows_by_asin.setdefault(
                record["asin"],
                (
                    *row,
                    price,
                    filled_original_price,
                    offer_price,
                    price is None,
                    original_price is not None,
                ),
            )
    return list(rows_by_asin.values())


@pytest.fixture(scope="module")
def files(data_dir) -> list[dict]:
    rng = random.Random(3)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "a",
        "7",
        " ",
        "\\",
        "NA",
        "ع",
    ]
    fuzzed_bodies = [
        "asin,product_price,product_title\n" + "".join(rng.choices(tokens, k=30))
        for _ in range(300)
    ]
    synthetic_files = [
        (path, body)
        for body in [*EDGE_CASE_BODIES, *fuzzed_bodies]
        for path in ("x_Devices.csv", "x_devices.csv")
    ]
    return [
        *pq.read_table(f"{data_dir}/csv_extracts.parquet").to_pylist(),
        {"file_id": 0, "file_path": "only.csv", "market": "no rows", "body": ""},
        *(
            {"file_id": -i, "file_path": path, "market": "UK", "body": body}
            for i, (path, body) in enumerate(synthetic_files, 1)
        ),
    ]


@pytest.fixture(scope="module")
def files_dir(files, tmp_path_factory) -> str:
    extracts_dir = tmp_path_factory.mktemp("extracts")
    pq.write_table(pa.Table.from_pylist(files), extracts_dir / "csv_extracts.parquet")
    return str(extracts_dir)


def test_header_audit(spark, files, files_dir):
    expected = []
    for file in files:
        status, columns, records = read_file(file)
        short_count = sum(len(cells) < len(columns) for cells in records)
        long_count = sum(len(cells) > len(columns) for cells in records)
        expected.append(
            (
                file["file_id"],
                status,
                ",".join(columns),
                len(records),
                short_count,
                long_count,
            )
        )
    assert_same_rows(
        extract_files.csv_header_audit(spark, files_dir).collect(), expected
    )


def test_records_are_read_by_column_name(spark, files, files_dir):
    expected = [
        (file["file_id"], record_no, file["market"], *map(record.get, RECORD_COLUMNS))
        for file in files
        for record_no, record in read_records_as_dicts(file)
    ]
    assert_same_rows(
        extract_files.csv_extract_read(spark, files_dir).collect(), expected
    )


def test_each_file_is_cleaned_independently(spark, files, files_dir):
    expected = [row for file in files for row in expected_cleaned_rows(file)]
    assert_same_rows(
        extract_files.clean_extract_files(spark, files_dir).collect(), expected
    )


def test_missing_values_are_counted_per_market(spark, files, files_dir, caplog):
    counts = {file["market"]: Counter() for file in files}
    for file in files:
        counts[file["market"]].update(unusable=int(read_file(file)[0] != "ok"))
        for _, _, _, market, title, price, *_ in expected_cleaned_rows(file):
            counts[market].update(
                rows=1,
                price=price is None,
                title=title is None,
                either=None in (title, price),
            )
    metrics = ("rows", "price", "title", "either", "unusable")
    expected = [
        (market, *(counter[name] for name in metrics))
        for market, counter in counts.items()
    ]
    assert_same_rows(
        extract_files.market_missing_issues(spark, files_dir).collect(), expected
    )
    assert "without a price or title column" in caplog.text


def test_comparison_from_files_matches_sql_over_parsed_records(
    spark, files, files_dir, data_dir, tmp_path
):
    tables = {"extra_products": [], "device_products": []}
    for file in sorted(files, key=lambda file: file["file_id"]):
        rows = tables[
            "device_products" if "_Devices" in file["file_path"] else "extra_products"
        ]
        for _, record in read_records_as_dicts(file):
            search_cells = {
                source_col: record.get(target_col)
                for source_col, target_col in SEARCH_COLUMNS.items()
            }
            rows.append(
                {
                    "row_id": len(rows),
                    "market": file["market"],
                    **record,
                    **search_cells,
                }
            )
    for name, rows in tables.items():
        schema = pq.read_schema(f"{data_dir}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")
    assert_matches_sql(
        extract_files_to_comparison(spark, files_dir),
        str(tmp_path),
        EXTRACTS_TO_COMPARISON,
    )


def test_clean_files_exports_valid_rows_and_quarantines_rejects(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        [
            (
                "KSA_Products.csv",
                '\ufeffasin,product_price,product_title\r\nA,10 ريال,"جوال, ""جديد"""\r\nB,1,2,3\r\n',
            ),
            (
                "Search_Devices/US_1.CSV",
                "price,productId,link\n$7,00123,https://shop.example/7\n",
            ),
            ("US_Broken.csv", "name\nx\n"),
            ("US_Nothing.csv", ""),
            ("_US_Hidden.csv", "asin,product_price\nA,1\n"),
        ],
    )
    extract_files.clean_files(spark, input_dir, str(tmp_path))

    columns = (
        "file_path",
        "market",
        "asin",
        "product_title",
        "product_price",
        "product_url",
    )
    assert [
        tuple(map(row.get, columns))
        for row in read_exported_rows(spark, tmp_path / "cleaned_extracts")
    ] == [
        (f"file:{input_dir}/KSA_Products.csv", "KSA", "A", 'جوال, "جديد"', "10.0", ""),
        (
            f"file:{input_dir}/Search_Devices/US_1.CSV",
            "US",
            "00123",
            "",
            "7.0",
            "https://shop.example/7",
        ),
    ]
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/set_aside").read().drop("file_id").collect(),
        [
            (f"file:{input_dir}/US_Broken.csv", "missing_columns", None, None),
            (f"file:{input_dir}/US_Nothing.csv", "empty", None, None),
            (f"file:{input_dir}/_US_Hidden.csv", "unread", None, None),
            (f"file:{input_dir}/KSA_Products.csv", "too_many_cells", 2, "B,1,2,3"),
        ],
    )


def test_cleaning_preserves_unknown_columns(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(extract_files, "OWN_COLUMNS", 4)
    files = [
        (
            "US_1.csv",
            'asin,product_price, Colour ,size.cm,market,by_market\nA,1,"red, dark",N/A,EU,x\nA,2,blue,3\n',
        ),
        ("US_2.csv", "size.cm,asin,product_price,,weight\n12,B,3,nameless,7\n"),
    ]
    extract_files.clean_files(spark, write_files(tmp_path / "in", files), str(tmp_path))
    columns = ("asin", "market", "colour", "size.cm", "by_market", "other_cells")
    assert sorted(
        tuple(map(row.get, columns))
        for row in read_exported_rows(spark, tmp_path / "cleaned_extracts")
    ) == [
        ("A", "US", "red, dark", "", "x", '{"market":"EU"}'),
        ("B", "US", "", "12", "", '{"":"nameless","weight":"7"}'),
    ]


def test_clean_files_accepts_explicit_market_and_layout(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", [("part-0.csv", "price,productId\n$7,1\n")]
    )
    cleaned_df = extract_files.clean_files(
        spark, input_dir, str(tmp_path), market="US", layout="devices"
    )
    assert cleaned_df.select("market", "asin", "product_price").collect() == [
        ("US", "1", 7.0)
    ]


def test_chunking_preserves_all_records(files):
    for file in files:
        content, records = file["body"].encode(), []
        lines = (
            file["body"].removeprefix("\ufeff").removesuffix("\n").encode().split(b"\n")
        )
        for record_offset, body in split_into_chunks(
            lines, len(content), piece_bytes=8
        ):
            header, *chunk_records = read_csv(body.decode()) or [None]
            assert record_offset == len(records)
            records += chunk_records
        assert [header, *records] == (read_csv(file["body"]) or [None])


def test_large_extract_is_read_in_chunks(spark, tmp_path):
    records = "".join(f'P{i},{i},"two\nlines"\r\n' for i in range(1, 150_001))
    input_dir = write_files(
        tmp_path / "in",
        [("US_a b+c.csv", f"asin,product_price,product_title\r\n{records}")],
    )
    chunks_df = read_extracts(spark, input_dir)
    [(path, max_chunk_length)] = (
        chunks_df.groupBy("file_path").agg(F.max(F.length("body"))).collect()
    )
    assert path.endswith("/US_a b+c.csv") and max_chunk_length < 2 * CHUNK_BYTES < len(
        records
    )
    records_df = extract_files.read_records(extract_files.parse_files(chunks_df))
    assert (
        records_df.where(
            "record_no = product_price AND product_title = 'two\nlines'"
        ).count()
        == 150_000
    )
