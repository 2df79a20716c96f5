"""Load landed JSON responses into the append-only bronze table."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.times import from_epoch_seconds, utc_timestamp, utc_now
from shelfgap.operators.columns import union_by_name
from shelfgap.operators.joins import filter_by_keys
from shelfgap.session import rebind_to_session
from shelfgap.sources.json_items import cell_text, explode_items, parse_documents
from shelfgap.sources.raw_files import read_landing
from shelfgap.sources.stored import GrowingTable, StoredTable
from shelfgap.sources.tables import table_location
from shelfgap.workspace import new_scratch_dir, run_in_parallel, materialize

# Search responses wrap their items in an object, under this key; marketplace responses are top-level arrays.
ENVELOPE_KEY = "shopping"

FILE_NAME_PATTERN = r"\Araw_([a-z_]+)_([a-z]+)_([0-9]{1,10})\.json\z"

# Map JSON item keys to bronze columns. Text columns accept strings and numbers; numeric columns accept only numbers.
TEXT_COLUMNS = {
    "asin": "asin",
    "productId": "product_id",
    "title": "title",
    "price": "price",
    "source": "source",
    "delivery": "delivery",
}
NUMBER_COLUMNS = {
    "rating": ("rating", "double"),
    "ratingCount": ("rating_count", "bigint"),
}
ITEM_KEYS = (*TEXT_COLUMNS, *NUMBER_COLUMNS)


def parse_file_name() -> dict[str, Column]:
    """Extract metadata columns from a name like ``raw_web_shopping_us_tv_1777261900.json``; all null if no match."""
    name = F.col("file_name")
    platform, category, epoch = (
        F.nullif(F.regexp_extract(name, FILE_NAME_PATTERN, group), F.lit(""))
        for group in (1, 2, 3)
    )
    return {
        "platform": platform,
        "search_category": category,
        "market": F.when(platform.endswith("_us"), "US").when(
            platform.isNotNull(), "SA"
        ),
        "fetched_at": from_epoch_seconds(epoch.cast("bigint")),
    }


def build_typed_columns() -> dict[str, Column]:
    """Build typed listing columns from an item's cells. A missing or mistyped value nulls only its own column."""
    text_columns = {
        name: cell_text(key, "string", "number") for key, name in TEXT_COLUMNS.items()
    }
    return text_columns | {
        name: cell_text(key, "number").try_cast(dtype)
        for key, (name, dtype) in NUMBER_COLUMNS.items()
    }


def extract_typed_items(documents: DataFrame) -> DataFrame:
    """Return one row per item, with the listing history columns."""
    items = explode_items(documents.withColumns(parse_file_name()).drop("market"))
    return items.withColumns(
        {"listing_id": F.xxhash64("file_name", "item_no"), **build_typed_columns()}
    ).drop("cells")


class BronzeTable:
    """A lake's bronze table, plus a table of rejected files that produced no items.

    Together they track every processed file, so an interrupted load can be completed by rerunning it.
    To avoid a full scan of the items on each load, their file names are kept in a separate manifest. The manifest is
    updated from the stored items just before use, so it can't get out of sync with them.
    """

    name = "bronze"
    file_column = "file_name"
    item_table: type[StoredTable] = GrowingTable

    def __init__(self, spark: SparkSession, lake: str):
        self.items = self.item_table(spark, f"{lake}/{self.name}")
        self.set_aside = GrowingTable(spark, f"{lake}/{self.name}_set_aside")
        self._item_files = GrowingTable(spark, f"{self.items.location}/file_names")

    def load_new(self, files: DataFrame, label: str | None = None) -> Self:
        """Append the files that haven't been processed yet."""
        files = rebind_to_session(self.items.spark, files)
        self._list_item_files()
        processed = [
            table.read().select("file_name")
            for table in (self._item_files, self.set_aside)
            if table.exists()
        ]
        if not processed:
            return self.append(files, label)
        # Detect new files by name only, to avoid reading the bodies of files that landed before them.
        new_files = materialize(
            files.drop("body").join(
                union_by_name(processed).distinct(), "file_name", "left_anti"
            )
        )
        min_landed_at = new_files.agg(F.min("landed_at").cast("string")).first()[0]
        if min_landed_at is None and self.items.exists():
            return self
        recent_files = files.where(F.col("landed_at") >= utc_timestamp(min_landed_at))
        return self.append(
            filter_by_keys(recent_files, new_files.select("file_name")), label
        )

    def append(self, files: DataFrame, label: str | None = None) -> Self:
        """Append the files' items with an ingestion timestamp, and record files without items as rejected."""
        documents = materialize(parse_documents(files, ENVELOPE_KEY, keys=ITEM_KEYS))
        return self._store(
            extract_typed_items(documents).withColumn("ingestion_timestamp", utc_now()),
            documents,
            label,
        )

    def set_aside_new(self, files: DataFrame) -> None:
        """Record files that have no text content as rejected, skipping those already recorded."""
        if self.set_aside.exists():
            files = files.join(self.set_aside.read(), "file_name", "left_anti")
        if not files.isEmpty():
            self.set_aside.append(_get_rejected_files(parse_documents(files)))

    def _list_item_files(self) -> None:
        for batch_dir in self.items.folders():
            label = batch_dir.rpartition("/")[2]
            if not self._item_files.holds(label):
                file_names = (
                    self.items.spark.read.parquet(batch_dir)
                    .select(self.file_column)
                    .toDF("file_name")
                )
                self._item_files.append(file_names.distinct(), label)

    def _store(self, items: DataFrame, documents: DataFrame, label: str | None) -> Self:
        run_in_parallel(
            items.sparkSession,
            lambda: self.items.append(items, label),
            lambda: self.set_aside.append(_get_rejected_files(documents), label),
        )
        return self


def _get_rejected_files(documents: DataFrame) -> DataFrame:
    return documents.where(F.col("file_status") != "ok").select(
        "file_name", "landed_at", "file_status"
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's name metadata, parse status, and counts of items and skipped elements."""
    return parse_documents(
        files.select("file_name", "body"), ENVELOPE_KEY, keys=[]
    ).select(
        "file_name",
        *(value.alias(name) for name, value in parse_file_name().items()),
        "file_status",
        F.size("items").cast("bigint").alias("item_count"),
        "skipped_elements",
    )


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw responses awaiting ingestion into bronze."""
    return read_landing(spark, table_location(data_dir, "landed_files"))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed responses into a new bronze table, and return it."""
    bronze = BronzeTable(spark, new_scratch_dir(spark, "lake")).load_new(
        read_landed_files(spark, data_dir)
    )
    return bronze.items.read().select(
        "file_name", "item_no", *TEXT_COLUMNS.values(), "rating", "rating_count"
    )


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parse status of each landed file."""
    return audit_files(read_landed_files(spark, data_dir))
