"""A bronze table with one column per item key, whose schema evolves as sources add fields.

Values are stored as raw strings, so a key can safely change type between loads; ``_kinds`` records their JSON types.
Column names preserve the case of their keys, so reading the table requires a case-sensitive session. Each item
column's metadata records its source key and the load in which it first appeared.
"""

from collections.abc import Collection
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from shelfgap.functions.times import utc_timestamp, utc_now
from shelfgap.operators.columns import column, resolve_name_collisions
from shelfgap.plans.lake.bronze import ENVELOPE_KEY, BronzeTable, read_landed_files
from shelfgap.session import case_sensitive_session, rebind_to_session
from shelfgap.sources.json_items import (
    cell_text,
    explode_items,
    enforce_column_limit,
    parse_documents,
)
from shelfgap.sources.stored import StoredTable
from shelfgap.workspace import new_scratch_dir, materialize

SECOND_LOAD_CUTOFF = "2026-05-01"

COLUMN_COMPLETENESS_SCHEMA = "array<struct<column_name: string, first_load: int, filled_rows: bigint, null_rows: bigint>>"

# Stored with a leading underscore to avoid name collisions with item keys.
ITEM_POSITION_COLUMNS = ("landed_at", "file_name", "item_no")


class WideBronzeTable(BronzeTable):
    """A bronze table that stores every item field as a column."""

    name = "bronze_wide"
    file_column = "_file_name"
    # Silver processes loads incrementally, so each load stays in its own directory.
    item_table = StoredTable

    def __init__(self, spark: SparkSession, lake_path: str):
        super().__init__(case_sensitive_session(spark), lake_path)

    def append(self, files: DataFrame, label: str | None = None) -> Self:
        documents = materialize(
            parse_documents(rebind_to_session(self.items.spark, files), ENVELOPE_KEY)
        )
        documents, keys = enforce_column_limit(documents, "file_name")
        items = explode_items(documents)

        non_null_cells = F.map_filter("cells", lambda _, cell: cell.isNotNull())
        json_types = F.transform_values(non_null_cells, lambda _, cell: cell["kind"])
        metadata_columns = {f"_{name}": F.col(name) for name in ITEM_POSITION_COLUMNS}
        metadata_columns |= {"_kinds": json_types, "ingestion_timestamp": utc_now()}
        load_dirs = self.items.folders()
        # Every load is written with all earlier columns, so the latest load has the full schema.
        fields = (
            _get_item_fields(self.items.spark.read.parquet(load_dirs[-1]))
            if load_dirs
            else {}
        )
        new_keys = [row.key for row in keys if row.key not in fields]
        for key, name in resolve_name_collisions(
            new_keys, [*metadata_columns, *(field.name for field in fields.values())]
        ).items():
            fields[key] = StructField(
                name,
                StringType(),
                metadata={"key": key, "first_load": len(load_dirs) + 1},
            )
        wide_df = items.select(
            *(value.alias(name) for name, value in metadata_columns.items()),
            *(
                cell_text(key).alias(field.name, metadata=field.metadata)
                for key, field in fields.items()
            ),
        )
        return self._store(wide_df, documents, label)


def bronze_to_items(bronze: DataFrame, keys: Collection[str]) -> DataFrame:
    """Convert bronze rows back to parsed items: ``ITEM_POSITION_COLUMNS`` and a ``cells`` map for the given keys."""
    column_names = {key: field.name for key, field in _get_item_fields(bronze).items()}
    text_columns = (
        column(column_names[key]) if key in column_names else F.lit(None).cast("string")
        for key in keys
    )
    cells = (
        F.struct(F.col("_kinds")[key].alias("kind"), text.alias("text"))
        for key, text in zip(keys, text_columns)
    )
    return bronze.select(
        *(F.col(f"_{name}").alias(name) for name in ITEM_POSITION_COLUMNS),
        F.map_from_arrays(F.lit(list(keys)), F.array(*cells)).alias("cells"),
    )


def get_non_null_keys(bronze: DataFrame) -> DataFrame:
    """Return each item's ``file_name``, ``item_no`` and the sorted ``keys`` that have non-null values."""
    return bronze.select(
        "_file_name", "_item_no", F.sort_array(F.map_keys("_kinds"))
    ).toDF(*ITEM_POSITION_COLUMNS[1:], "keys")


def compute_column_completeness(bronze: DataFrame) -> DataFrame:
    """Return the first load number and the non-null and null row counts for each item key."""
    column_stats = [
        F.struct(
            F.lit(key),
            F.lit(field.metadata["first_load"]),
            F.count(column(field.name)),
            F.count_if(column(field.name).isNull()),
        )
        for key, field in _get_item_fields(bronze).items()
    ]
    return bronze.agg(
        F.array(*column_stats).cast(COLUMN_COMPLETENESS_SCHEMA).alias("figures")
    ).select(F.inline("figures"))


def _get_item_fields(bronze: DataFrame) -> dict[str, StructField]:
    return {
        field.metadata["key"]: field
        for field in bronze.schema
        if "key" in field.metadata
    }


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed files in two loads and report the stored table's column completeness."""
    files = read_landed_files(spark, data_dir)
    is_first_load = F.col("landed_at") < utc_timestamp(SECOND_LOAD_CUTOFF)
    bronze = WideBronzeTable(spark, new_scratch_dir(spark, "lake"))
    return compute_column_completeness(
        bronze.append(files.where(is_first_load))
        .append(files.where(~is_first_load))
        .items.read()
    )
