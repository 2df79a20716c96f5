"""Audit, read and clean CSV extracts whose headers vary from file to file."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.lexicon import NULL_MARKERS
from shelfgap.functions.text import null_if_marker, quote_identifier, strip_whitespace
from shelfgap.operators.columns import compute_once, union_by_name
from shelfgap.operators.ordered import composite_sort_key
from shelfgap.plans.cleaning import rules
from shelfgap.plans.cleaning.standardize import MARKETPLACE, SEARCH, validate_layout
from shelfgap.reporting import log_rows
from shelfgap.sources.csv_text import first_record, split_cells, split_records, unquote
from shelfgap.sources.exports import export
from shelfgap.sources.raw_files import read_extracts
from shelfgap.sources.stored import StoredTable
from shelfgap.sources.tables import table_location
from shelfgap.workspace import new_scratch_dir, run_in_parallel, materialize

# Files whose path contains this marker come from the shopping search and use its column names.
SEARCH_PATH_MARKER = "_Devices"

RECORD_COLUMNS = (
    "asin",
    "product_title",
    *rules.PRICE_COLUMNS,
    "product_star_rating",
    *rules.SEARCH_ONLY_COLUMNS,
    *rules.NON_DEVICE_COLUMNS,
)

# Exports also pass through the columns that cleaning doesn't use.
EXPORT_COLUMNS = (*rules.MARKETPLACE_COLUMNS, *rules.SEARCH_ONLY_COLUMNS)
# Maximum number of unknown header names promoted to top-level columns. The rest share one column as a JSON object.
OWN_COLUMNS = 500
OTHER_CELLS_COLUMN = "other_cells"


def parse_files(files: DataFrame, layout: str | None = None) -> DataFrame:
    """Replace each file's ``body`` with its normalized ``header``, ``file_status`` and ``records`` (arrays of cells).

    The status is ``unread`` (null body), ``empty``, ``name_clash`` (duplicate column names), ``missing_columns`` (no
    ASIN or no price column) or ``ok``. A file's ``origin`` is ``layout`` if given, and is otherwise inferred from its
    path. The other functions in this module take the result as their input.
    """
    inferred_origin = F.when(
        F.col("file_path").contains(SEARCH_PATH_MARKER), SEARCH
    ).otherwise(MARKETPLACE)
    files = files.withColumn(
        "origin", F.lit(validate_layout(layout)) if layout else inferred_origin
    )
    body, header = F.col("body"), F.col("header")
    column_names = F.transform(
        split_cells(F.nullif(first_record(body), F.lit(""))), _normalize_name
    )
    records = F.transform(
        F.slice(split_records(body), 2, F.octet_length(body)), split_cells
    )
    status = (
        F.when(body.isNull(), "unread")
        .when(header.isNull(), "empty")
        .when(F.size(F.array_distinct(header)) < F.size(header), "name_clash")
        .when(_has_column("asin") & _has_column("product_price"), "ok")
        .otherwise("missing_columns")
    )
    return (
        compute_once(files, header=column_names, records=records)
        .withColumn("file_status", status)
        .drop("body")
    )


def _normalize_name(cell: Column) -> Column:
    name = F.lower(strip_whitespace(unquote(cell)))
    column_mapping = {
        rules.SEARCH_KEYS.get(old, old).lower(): new
        for old, new in rules.SEARCH_COLUMNS.items()
    }
    rename_exprs = [F.when(name == old, new) for old, new in column_mapping.items()]
    return F.when(F.col("origin") == SEARCH, F.coalesce(*rename_exprs, name)).otherwise(
        name
    )


def _has_column(name: str) -> Column:
    return F.coalesce(F.array_contains("header", name), F.lit(False))


def audit_layout(files: DataFrame) -> DataFrame:
    """Return each file's status, column names, record count, and counts of records with too few or too many cells."""
    num_columns = F.size("header")
    return files.groupBy(
        "file_id", "file_status", F.concat_ws(",", "header").alias("column_names")
    ).agg(
        F.sum(F.size("records")).alias("record_count"),
        F.sum(
            F.size(F.filter("records", lambda cells: F.size(cells) < num_columns))
        ).alias("short_records"),
        F.sum(
            F.size(F.filter("records", lambda cells: F.size(cells) > num_columns))
        ).alias("long_records"),
    )


def _filter_first_chunks(files: DataFrame) -> DataFrame:
    return files.where(F.col("records_before") == 0)


def _explode_valid_records(files: DataFrame) -> DataFrame:
    records = files.where(F.col("file_status") == "ok").select(
        "*", F.posexplode("records").alias("place", "cells")
    )
    record_no = F.col("records_before") + F.col("place") + 1
    return records.withColumns(
        {"record_no": record_no, "too_long": F.size("cells") > F.size("header")}
    )


def read_records(
    files: DataFrame, columns: Sequence[str] = RECORD_COLUMNS, keep_others: bool = False
) -> DataFrame:
    """Return the records of valid files, resolving ``columns`` by header name. Missing columns and cells are null.

    ``keep_others`` adds ``OTHER_CELLS_COLUMN``, a map of the non-null values in all remaining columns.
    """
    column_indices = F.transform(
        F.lit(list(columns)),
        lambda name: (F.array_position("header", name) - 1).cast("int"),
    )
    indexed_header = F.transform(
        "header", lambda name, index: F.struct(name.alias("name"), index.alias("place"))
    )
    other_indices = F.map_from_entries(
        F.filter(indexed_header, lambda entry: ~entry["name"].isin(*columns))
    )
    files = files.withColumns({"places": column_indices, "other_places": other_indices})

    values = F.transform("places", lambda index: unquote(F.get("cells", index)))
    other_cells = F.transform_values(
        "other_places", lambda _, index: unquote(F.get("cells", index))
    )
    other_cells = F.map_filter(other_cells, lambda _, value: ~value.isin(*NULL_MARKERS))
    records = (
        _explode_valid_records(files)
        .where(~F.col("too_long"))
        .withColumns({"texts": values, OTHER_CELLS_COLUMN: other_cells})
    )
    projected = records.selectExpr(
        "file_id",
        "file_path",
        "record_no",
        "market",
        "origin",
        *(
            f"texts[{index}] AS {quote_identifier(name)}"
            for index, name in enumerate(columns)
        ),
        "array_contains(header, 'product_original_price') AS lists_original_price",
        *([OTHER_CELLS_COLUMN] if keep_others else []),
    )
    return projected.withColumns({name: null_if_marker(name) for name in columns})


def set_aside(files: DataFrame, out: str) -> StoredTable:
    """Quarantine invalid files and records with too many cells, each with its rejection reason."""
    invalid_files = (
        _filter_first_chunks(files)
        .where(F.col("file_status") != "ok")
        .withColumn("reason", F.col("file_status"))
    )
    long_records = (
        _explode_valid_records(files)
        .where("too_long")
        .withColumn("reason", F.lit("too_many_cells"))
    )
    rejects = union_by_name(
        [
            invalid_files.select("file_id", "file_path", "reason"),
            long_records.select(
                "file_id",
                "file_path",
                "reason",
                "record_no",
                F.array_join("cells", ",").alias("record"),
            ),
        ]
    )
    return StoredTable(files.sparkSession, f"{out}/set_aside").replace(rejects)


def clean_records(
    files: DataFrame, columns: Sequence[str] = RECORD_COLUMNS, keep_others: bool = False
) -> DataFrame:
    """Return the first device record per ASIN within each file, with parsed prices and price flags."""
    return rules.clean_products(
        read_records(files, columns, keep_others), ["file_id"], ["record_no"]
    )


def standardize_records(files: DataFrame) -> DataFrame:
    """Convert records to standardized source rows for the catalog, with ``row_id`` in file and record order."""
    row_id = composite_sort_key(F.col("file_id"), F.col("record_no"), minor_digits=11)
    return read_records(files, EXPORT_COLUMNS).withColumn("row_id", row_id)


def clean_files(
    spark: SparkSession,
    extracts: str,
    out: str,
    market: str | None = None,
    layout: str | None = None,
) -> DataFrame:
    """Clean a directory or bundle of extracts, export the result, and quarantine invalid files and records.

    Each file's market and layout (``extra`` or ``devices``) are inferred from its path unless specified. Unknown
    columns are passed through under their normalized names.
    """
    files = read_extracts(spark, extracts)
    files = materialize(
        parse_files(
            files.withColumn("market", F.lit(market)) if market else files, layout
        )
    )
    cleaned, other_columns, _ = run_in_parallel(
        spark,
        lambda: materialize(clean_records(files, EXPORT_COLUMNS, keep_others=True)),
        lambda: _get_top_other_columns(files),
        lambda: set_aside(files, out),
    )
    cleaned = _promote_other_cells(
        cleaned, [name for name in other_columns if name not in cleaned.columns]
    )
    export(cleaned, f"{out}/cleaned_extracts", per=["market"])
    return cleaned


def _get_top_other_columns(files: DataFrame) -> list[str]:
    header_names = (
        _filter_first_chunks(files)
        .where(F.col("file_status") == "ok")
        .select(F.explode("header").alias("name"))
    )
    counts = (
        header_names.where(~F.col("name").isin("", *EXPORT_COLUMNS))
        .groupBy("name")
        .count()
    )
    return sorted(
        row.name for row in counts.orderBy(F.desc("count"), "name").take(OWN_COLUMNS)
    )


def _promote_other_cells(rows: DataFrame, column_names: Sequence[str]) -> DataFrame:
    other_cells = F.col(OTHER_CELLS_COLUMN)
    remaining_cells = F.map_filter(
        other_cells, lambda name, _: ~name.isin(*column_names)
    )
    remaining_json = F.when(
        F.size(remaining_cells) > 0, F.to_json(remaining_cells)
    ).alias(OTHER_CELLS_COLUMN)
    return rows.select(
        *rows.drop(OTHER_CELLS_COLUMN).columns,
        *(other_cells[name].alias(name) for name in column_names),
        remaining_json,
    )


def count_missing_by_market(files: DataFrame) -> DataFrame:
    """Count cleaned rows missing a price or title per market, and warn about files that lack either column."""
    incomplete_files = _filter_first_chunks(files).where(
        ~(_has_column("product_price") & _has_column("product_title"))
    )
    log_rows(
        "Files without a price or title column",
        _summarize_files_by_market(incomplete_files),
        logging.WARNING,
    )

    price_missing = F.col("price_missing")
    title_missing = F.col("title_missing")
    missing_flags = clean_records(files).select(
        "market", "price_missing", F.isnull("product_title").alias("title_missing")
    )
    return (
        union_by_name(
            [missing_flags, _filter_first_chunks(files).select("market", "file_status")]
        )
        .groupBy("market")
        .agg(
            F.count(price_missing).alias("row_count"),
            F.count_if(price_missing).alias("missing_price"),
            F.count_if(title_missing).alias("missing_title"),
            F.count_if(price_missing | title_missing).alias("issues"),
            F.count_if(F.col("file_status") != "ok").alias("unusable_files"),
        )
    )


def _summarize_files_by_market(files: DataFrame) -> DataFrame:
    return files.groupBy("market").agg(
        F.count("*").alias("files"), F.min("file_path").alias("such_as")
    )


def _read_parsed_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_files(read_extracts(spark, table_location(data_dir, "csv_extracts")))


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the layout of each extract before loading it."""
    return audit_layout(_read_parsed_extracts(spark, data_dir))


def csv_extract_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all extracts into one DataFrame, keeping cell values as strings."""
    files = materialize(_read_parsed_extracts(spark, data_dir))
    set_aside(files, new_scratch_dir(spark, "extracts"))
    return read_records(files).select("file_id", "record_no", "market", *RECORD_COLUMNS)


def clean_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned products of each extract."""
    cleaned = clean_files(
        spark,
        table_location(data_dir, "csv_extracts"),
        new_scratch_dir(spark, "extracts"),
    )
    return cleaned.select(
        "file_id",
        "asin",
        "record_no",
        "market",
        "product_title",
        *rules.PRICE_COLUMNS,
        "price_missing",
        "has_discount",
    )


def market_missing_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned rows missing a price or title in each market's extracts."""
    return count_missing_by_market(materialize(_read_parsed_extracts(spark, data_dir)))
