"""Read raw JSON and CSV files as one row per file, with the file's text in ``body``.

A location is either a folder of such files or, if it ends in ``.parquet``, a bundle: a table that
already has one row per file, which is the preferred way to store millions of small files.

Every file in a folder and its subfolders produces a row, regardless of name or size, so files should be moved there
only once they are complete. Spark ignores names that start with a dot or an underscore. Such a file has a null
``body``, and jobs quarantine it as ``unread``.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.times import from_epoch_seconds
from shelfgap.operators.joins import join_lookup
from shelfgap.operators.ordered import add_ordered_id
from shelfgap.sources.csv_pieces import read_chunks
from shelfgap.sources.filesystem import (
    iter_skipped_files,
    qualify_location,
    require_exists,
)
from shelfgap.sources.tables import read_parquet
from shelfgap.workspace import default_task_count

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_landing(spark: SparkSession, location: str) -> DataFrame:
    """Read landed responses as ``(file_name, landed_at, body)``. ``file_name`` includes any subfolder."""
    if _is_bundle(location):
        return read_parquet(spark, location)
    return _to_landing_schema(_read_all_files(spark, location), location)


def stream_landing(
    spark: SparkSession, folder: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream the responses in a landing folder, excluding those returned by ``read_skipped_landing``."""
    reader = spark.readStream.schema(BINARY_FILE_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The default maxFileAge would skip files more than a week older than the newest one.
    return _to_landing_schema(
        _load_readable_files(
            reader.option("maxFileAge", "36500d"), require_exists(spark, folder)
        ),
        folder,
    )


def read_skipped_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the empty and hidden files in a landing folder, which the streaming source skips."""
    return _to_landing_schema(_list_skipped_files(spark, folder), folder)


def read_dumps(spark: SparkSession, location: str) -> DataFrame:
    """Read product dumps as ``(dump_id, dataset, body)``.

    In a folder, ``ksa_extra.json`` and ``ksa_extra_17.json`` both belong to the dataset ``ksa_extra``.
    """
    if _is_bundle(location):
        return read_parquet(spark, location)
    files = add_ordered_id(_read_all_files(spark, location), ["path"], "dump_id")
    dataset = F.regexp_replace(F.lower(_file_name()), r"(_[0-9]+)?\.json(\..*)?\z", "")
    return files.select("dump_id", dataset.alias("dataset"), "body")


def read_extracts(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV extracts as ``(file_id, file_path, market, body, records_before)``.

    In a folder, the market is the file name's prefix before the first underscore. A large file is split into
    chunks, one per row, each containing the header and the records starting at offset ``records_before``.
    """
    if _is_bundle(location):
        return read_parquet(spark, location).withColumn("records_before", F.lit(0))
    skipped = _list_skipped_files(spark, require_exists(spark, location)).select(
        "path", F.lit(0).alias("records_before"), "body"
    )
    chunks = read_chunks(spark, location).unionByName(skipped)
    file_ids = add_ordered_id(
        chunks.where(F.col("records_before") == 0).select("path"), ["path"], "file_id"
    )
    files = join_lookup(chunks, file_ids, ["path"]).withColumn(
        "market", F.substring_index(_file_name(), "_", 1)
    )
    files = files.select(
        "file_id", F.col("path").alias("file_path"), "market", "body", "records_before"
    )
    return files.repartition(default_task_count(spark), "file_id", "records_before")


def _is_bundle(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _read_all_files(spark: SparkSession, folder: str) -> DataFrame:
    return _load_readable_files(spark.read, require_exists(spark, folder)).unionByName(
        _list_skipped_files(spark, folder)
    )


def _load_readable_files(reader, folder: str) -> DataFrame:
    files = reader.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    body = F.make_valid_utf8(F.col("content").cast("string"))
    # Use the metadata column so that filters on it can prune entire files.
    return files.select(
        "path",
        F.col("_metadata.file_modification_time").alias("modified"),
        body.alias("body"),
    )


def _list_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    schema = pa.schema(
        {"path": pa.string(), "modified": pa.timestamp("ms", "UTC"), "size": pa.int64()}
    )
    skipped = pa.Table.from_pylist(
        [file._asdict() for file in iter_skipped_files(spark, folder)], schema
    )
    return spark.createDataFrame(skipped).select(
        "path", "modified", F.when(F.col("size") == 0, "").alias("body")
    )


def _file_name() -> Column:
    return F.substring_index("path", "/", -1)


def _to_landing_schema(files: DataFrame, folder: str) -> DataFrame:
    relative_path = F.substr(
        "path", F.lit(len(qualify_location(files.sparkSession, folder).rstrip("/")) + 2)
    )
    name = F.coalesce(F.nullif(relative_path, F.lit("")), _file_name())
    landed_at = from_epoch_seconds(F.unix_millis("modified") / 1000)
    return files.select(name.alias("file_name"), landed_at.alias("landed_at"), "body")
