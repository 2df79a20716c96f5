"""Builders for small test inputs. All products, sellers and prices in the tests are synthetic."""

import csv
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfgap.plans.matching.catalogs import prepare_products, split_markets
from shelfgap.sources.stored import StoredTable

BASE_TIME = datetime(2026, 3, 2)

LISTING_SCHEMA = """listing_id bigint, asin string, title string, price string, rating double, rating_count bigint,
source string, delivery string, fetched_at timestamp_ntz, ingestion_timestamp timestamp_ntz"""

CATALOG_SCHEMA = (
    "row_id bigint, market string, product_title string, product_price string"
)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Uses Arrow so that downstream jobs don't need a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, texts: Sequence[str | None]
) -> list:
    """Evaluate the expression for each input string, supplied in the ``text`` column."""
    return [
        row[0]
        for row in make_df(spark, zip(texts), "text string")
        .select(expression)
        .collect()
    ]


def make_listing(
    listing_id: int,
    title: str | None,
    price: str | None,
    loaded: float,
    fetched=None,
    **overrides,
) -> dict:
    """Build a bronze row. ``loaded`` and ``fetched`` are offsets in hours from ``BASE_TIME``."""
    return {
        "listing_id": listing_id,
        "asin": "A1",
        "title": title,
        "price": price,
        "source": "Shop",
        "fetched_at": BASE_TIME
        + timedelta(hours=loaded if fetched is None else fetched),
        "ingestion_timestamp": BASE_TIME + timedelta(hours=loaded),
        **overrides,
    }


def make_listings_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of bronze listings."""
    return make_df(spark, rows, LISTING_SCHEMA)


def make_market_dfs(
    spark: SparkSession, ksa: Sequence[tuple], us: Sequence[tuple]
) -> tuple[DataFrame, DataFrame]:
    """Build both catalogues from ``(title, price)`` tuples. Saudi IDs start at 1 and US IDs at 101."""
    rows = [(row_id, "KSA", *row) for row_id, row in enumerate(ksa, 1)]
    rows += [(row_id, "US", *row) for row_id, row in enumerate(us, 101)]
    return split_markets(prepare_products(make_df(spark, rows, CATALOG_SCHEMA)))


def write_files(folder: Path, files: Iterable[tuple[str, str]]) -> str:
    """Write each ``(name, text)`` pair as a file in ``folder`` and return the folder's path."""
    folder.mkdir(exist_ok=True)
    for name, text in files:
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def list_exported_files(
    spark: SparkSession, location: Path | str, pattern: str
) -> list[Path]:
    """Return the matching files in an export's current version, sorted by path."""
    [version_dir] = StoredTable(spark, str(location)).folders()
    return sorted(Path(version_dir).glob(pattern))


def read_exported_rows(
    spark: SparkSession, location: Path | str, pattern: str = "**/*.csv"
) -> list[dict]:
    """Read a CSV export with the ``csv`` module, as an external consumer would."""
    rows = []
    for path in list_exported_files(spark, location, pattern):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def fail_next_write(monkeypatch, table_name: str) -> None:
    """Make the next write to a table fail, simulating an interrupted job."""
    original_write = StoredTable._write
    pending_failure = [True]

    def write_or_fail(table, *args):
        if table.location.endswith(f"/{table_name}") and pending_failure:
            pending_failure.clear()
            raise InterruptedError("stopped on purpose")
        return original_write(table, *args)

    monkeypatch.setattr(StoredTable, "_write", write_or_fail)
