"""Inject dirty data and skew into the standard tables, keeping keys unique and required columns non-null.

All corruption is synthetic and exists only for the tests.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

UNCHANGED_TABLES = ("landed_files", "search_keywords", "product_dumps", "csv_extracts")

# Columns in each table that are injected with extra nulls and skewed towards one hot value.
NULLABLE_COLUMNS = {
    "bronze_listings": ("asin", "title", "price", "rating", "rating_count", "source"),
    "search_pages": ("status_code", "shopping"),
    "extra_products": (
        "asin",
        "product_title",
        "product_price",
        "product_original_price",
    ),
    "device_products": ("product_id", "title", "price", "source"),
    "market_catalog": ("product_title", "product_price"),
    "match_reviews": ("ksa_title", "us_title", "ksa_price", "same_product"),
}


def write_corrupted_tables(source_dir: str, target_dir: Path) -> None:
    """Write a corrupted copy of the tables in ``source_dir`` to ``target_dir``."""
    rng = random.Random(7)
    for name in (*UNCHANGED_TABLES, *NULLABLE_COLUMNS):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        for column in NULLABLE_COLUMNS.get(name, ()):
            hot_value = next(row[column] for row in rows if row[column] is not None)
            for row in rows:
                row[column] = rng.choices([row[column], hot_value, None], [80, 15, 5])[
                    0
                ]
        if name in ("market_catalog", "extra_products"):
            for row in rng.sample(rows, 20):
                row["market"] = rng.choice(["ksa", "UK", ""])
        if name == "search_pages":
            for row in rng.sample(rows, 30):
                row["shopping"] = [None, *(row["shopping"] or [])]
                row["page_no"] = rng.randint(1, 3)
        if name == "bronze_listings":
            rows = _perturb_history(rows, rng)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _perturb_history(rows: list[dict], rng: random.Random) -> list[dict]:
    delays = [
        timedelta(hours=48),
        timedelta(hours=48, microseconds=1),
        timedelta(days=-20),
        timedelta(0),
    ]
    for row in rng.sample(rows, 200):
        row["fetched_at"] = row["ingestion_timestamp"] - rng.choice(delays)
    for row in rng.sample(rows, 300):
        row["listing_id"] = rng.randint(-2, 2)
    # Rows with the same listing_id and ingestion_timestamp must remain exact duplicates.
    rows_by_key = {(row["listing_id"], row["ingestion_timestamp"]): row for row in rows}
    rows = [*rows_by_key.values(), *rng.choices(list(rows_by_key.values()), k=800)]
    rng.shuffle(rows)
    return rows
