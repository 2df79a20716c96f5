"""Read input tables, failing fast with a clear error if one is missing."""

from pyspark.sql import DataFrame, SparkSession

from shelfgap.sources.filesystem import require_exists

# The typical Parquet row group size, and the minimum on-disk size that justifies a separate task.
ROW_GROUP_BYTES = 128 << 20
TASK_BYTES = 512 << 10


def table_location(data_dir: str, name: str) -> str:
    """Return the path of a standard table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, location: str) -> DataFrame:
    """Read the Parquet file or folder at ``location``."""
    return spark.read.parquet(require_exists(spark, location))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table from ``data_dir``."""
    return read_parquet(spark, table_location(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Repartition data from a few small files to increase parallelism before expensive per-row work.

    Each row group is read by one task, so such files leave most cores idle. Other inputs are returned unshuffled.
    """
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // TASK_BYTES
    )
    return (
        df.repartition(num_tasks)
        if size_bytes <= ROW_GROUP_BYTES and 2 * len(df.inputFiles()) < num_tasks
        else df
    )
