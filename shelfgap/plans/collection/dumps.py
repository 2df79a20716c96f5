"""Explore JSON product dumps with unknown schemas: flatten, export, profile and report data quality issues."""

import logging
from collections.abc import Iterable
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.numbers import percent
from shelfgap.operators.columns import resolve_name_collisions
from shelfgap.operators.joins import join_lookup
from shelfgap.operators.ordered import composite_sort_key
from shelfgap.plans.cleaning.rules import (
    MARKETPLACE_COLUMNS,
    SEARCH_COLUMNS,
    SEARCH_KEYS,
    SEARCH_ONLY_COLUMNS,
)
from shelfgap.plans.cleaning.standardize import SEARCH, union_sources
from shelfgap.reporting import log_rows
from shelfgap.session import case_sensitive_session, rebind_to_session
from shelfgap.sources.exports import export
from shelfgap.sources.json_items import (
    cell_text,
    explode_items,
    enforce_column_limit,
    parse_documents,
)
from shelfgap.sources.raw_files import read_dumps
from shelfgap.sources.stored import StoredTable
from shelfgap.sources.tables import table_location
from shelfgap.workspace import new_scratch_dir, run_in_parallel, materialize


def flatten_dumps(dumps: DataFrame) -> DataFrame:
    """Parse and materialize the dumps, flattening nested objects into dotted column names.

    The result is the ``documents`` input of the other functions in this module.
    """
    return materialize(parse_documents(dumps, flatten=True))


def explode_cells(documents: DataFrame) -> DataFrame:
    """Return one row per field of each item; ``kind`` and ``cell_value`` are null for a JSON null."""
    cells = explode_items(documents).select(
        "*", F.explode("cells").alias("column_name", "cell")
    )
    return cells.select(
        "dump_id",
        "item_no",
        "column_name",
        "dataset",
        F.col("cell.text").alias("cell_value"),
        "cell.kind",
    )


def report_skipped(documents: DataFrame, out: str) -> None:
    """Record the dumps that produced no items and log a warning with their counts by status."""
    skipped = documents.where(F.col("file_status") != "ok").select(
        "dump_id", "dataset", "file_status"
    )
    stored = (
        StoredTable(documents.sparkSession, f"{out}/skipped_dumps")
        .replace(skipped)
        .read()
    )
    log_rows("Skipped dumps", stored.groupBy("file_status").count(), logging.WARNING)


def export_datasets(documents: DataFrame, out: str) -> list[str]:
    """Write each dataset's items, in order, as CSV with one column per flattened key, and report skipped files.

    Returns the names of the exported datasets.
    """
    documents, keys = enforce_column_limit(documents, "dump_id", per=["dataset"])
    columns: dict[str, list[str]] = {}
    for dataset, key in keys:
        columns.setdefault(dataset, []).append(key)
    case_sensitive_docs = rebind_to_session(
        case_sensitive_session(documents.sparkSession), documents
    )
    run_in_parallel(
        documents.sparkSession,
        lambda: report_skipped(documents, out),
        *(
            partial(_export_dataset, case_sensitive_docs, dataset, keys, out)
            for dataset, keys in columns.items()
        ),
    )
    return list(columns)


def get_dataset_location(out: str, dataset: str, stage: str = "flat") -> str:
    """Return a dataset's export path. The name is URL-encoded to prevent path traversal outside ``out``."""
    return f"{out}/{stage}_{quote(dataset, safe='')}"


def _export_dataset(
    documents: DataFrame, dataset: str, keys: list[str], out: str
) -> None:
    items = explode_items(
        documents.where(F.col("dataset") == dataset).orderBy("dump_id")
    )
    table = items.select(
        *(
            cell_text(key).alias(name)
            for key, name in resolve_name_collisions(keys).items()
        )
    )
    export(table, get_dataset_location(out, dataset))


def profile_columns(documents: DataFrame) -> DataFrame:
    """Profile each dataset's columns: JSON type, null count, distinct count (including null) and first value."""
    value = F.col("cell_value")
    column_stats = (
        explode_cells(documents)
        .groupBy("dataset", "column_name")
        .agg(
            F.when(F.min("kind") != F.max("kind"), "mixed")
            .otherwise(F.min("kind"))
            .alias("value_type"),
            F.count(value).alias("filled"),
            F.count_distinct(value).alias("distinct"),
            F.min_by(
                value, F.when(value.isNotNull(), F.struct("dump_id", "item_no"))
            ).alias("sample_value"),
        )
    )
    null_count = F.col("item_count") - F.col("filled")
    return join_lookup(column_stats, _count_files(documents), ["dataset"]).select(
        "dataset",
        "column_name",
        "value_type",
        null_count.alias("null_count"),
        percent(null_count, F.col("item_count")).alias("percent_null"),
        (F.col("distinct") + (null_count > 0).cast("bigint")).alias("unique_count"),
        "sample_value",
    )


def list_issues(documents: DataFrame) -> DataFrame:
    """Summarize each dataset's unreadable and empty files, duplicate items, and columns with nulls."""
    file_counts = _count_files(documents)

    values = F.map_filter(
        F.transform_values("cells", lambda _, cell: cell["text"]),
        lambda _, text: text.isNotNull(),
    )
    row_hash = F.unhex(F.sha2(F.to_json(F.sort_array(F.map_entries(values))), 256))
    item_counts = (
        explode_items(documents)
        .groupBy("dataset")
        .agg(F.count_distinct(row_hash).alias("distinct_items"))
    )

    non_null_counts = (
        explode_cells(documents)
        .groupBy("dataset", "column_name")
        .agg(F.count("cell_value").alias("filled"))
    )
    columns_with_nulls = (
        join_lookup(non_null_counts, file_counts, ["dataset"])
        .where(F.col("filled") < F.col("item_count"))
        .groupBy("dataset")
        .agg(F.sort_array(F.collect_list("column_name")).alias("gappy_columns"))
    )
    return (
        file_counts.join(item_counts, "dataset", "left")
        .join(columns_with_nulls, "dataset", "left")
        .select(
            *file_counts.columns,
            (F.col("item_count") - F.zeroifnull("distinct_items")).alias(
                "duplicate_rows"
            ),
            F.concat_ws(",", "gappy_columns").alias("columns_with_nulls"),
        )
    )


def _count_files(documents: DataFrame) -> DataFrame:
    status = F.col("file_status")
    return documents.groupBy("dataset").agg(
        F.count("*").alias("files"),
        F.count_if(status.isin("invalid", "no_list")).alias("unreadable_files"),
        F.count_if(status == "empty").alias("empty_files"),
        F.sum(F.size("items")).alias("item_count"),
    )


def standardize_items(documents: DataFrame) -> DataFrame:
    """Convert items to the catalogue's standard source schema, with row IDs in dump and item order.

    Dataset names encode the market and source, e.g. ``ksa_extra`` and ``us_devices``.
    """
    market = F.upper(F.substring_index("dataset", "_", 1))
    row_id = composite_sort_key(F.col("dump_id"), F.col("item_no"), minor_digits=11)
    items = explode_items(documents).withColumns({"row_id": row_id, "market": market})
    is_search = F.col("dataset").endswith(f"_{SEARCH}")

    def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
        return df.select(
            "row_id",
            "market",
            *(cell_text(SEARCH_KEYS.get(name, name)).alias(name) for name in names),
        )

    return union_sources(
        select_columns(items.where(~is_search), MARKETPLACE_COLUMNS),
        select_columns(items.where(is_search), [*SEARCH_COLUMNS, *SEARCH_ONLY_COLUMNS]),
    )


def explore_dumps(spark: SparkSession, dumps: str, out: str) -> DataFrame:
    """Export a directory or bundle of dumps as flat CSV, along with a column profile and a data quality report."""
    documents = flatten_dumps(read_dumps(spark, dumps))
    issues = materialize(list_issues(documents))
    run_in_parallel(
        spark,
        lambda: export_datasets(documents, out),
        lambda: export(profile_columns(documents), f"{out}/profile"),
        lambda: export(issues, f"{out}/issues"),
    )
    return issues


def _read_flattened(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_dumps(read_dumps(spark, table_location(data_dir, "product_dumps")))


def dump_flatten_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dumps as one CSV table per dataset, and return all non-null cells."""
    documents = _read_flattened(spark, data_dir)
    export_datasets(documents, new_scratch_dir(spark, "flattened"))
    return explode_cells(documents).where(F.col("cell_value").isNotNull()).drop("kind")


def dump_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each collected dataset."""
    return profile_columns(_read_flattened(spark, data_dir))


def dump_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data quality issues in each collected dataset."""
    return list_issues(_read_flattened(spark, data_dir))
