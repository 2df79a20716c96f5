"""CSV and JSON exports for users and downstream tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfgap.operators.columns import resolve_name_collisions
from shelfgap.reporting import log
from shelfgap.sources.filesystem import require_exists
from shelfgap.sources.stored import CSV, FileFormat, StoredTable

# With lineSep unset, the reader accepts both LF and CRLF.
PLAIN_CSV_OPTIONS = {
    name: value for name, value in CSV.options.items() if name != "lineSep"
}


def export(
    df: DataFrame, location: str, file_format: FileFormat = CSV, per: Sequence[str] = ()
) -> StoredTable:
    """Overwrite the UTF-8 export at ``location``.

    The output is partitioned by the ``per`` columns into folders such as ``by_market=US``, and those columns
    are also kept in the files. Partitioning doesn't shuffle, so a large market is written by many tasks.
    """
    partition_names = resolve_name_collisions(
        [f"by_{name}" for name in per], df.columns
    ).values()
    partition_cols = {
        partition_name: df[name] for partition_name, name in zip(partition_names, per)
    }
    table = StoredTable(df.sparkSession, location, file_format)
    table.replace(df.withColumns(partition_cols), partition_by=list(partition_cols))
    log.info("Exported %s", *table.folders())
    return table


def read_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read an export, a plain CSV file or a folder of CSV files with the same header. All cells are read as strings."""
    table = StoredTable(spark, require_exists(spark, location), CSV)
    is_export = table.next_number() > 1
    return (
        table.read()
        if is_export
        else spark.read.csv(location, enforceSchema=False, **PLAIN_CSV_OPTIONS)
    )
