"""Persist model parameter arrays, whose size is independent of the corpus, to any Spark-writable location."""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from shelfgap.sources.tables import read_parquet


def write_arrays(spark: SparkSession, location: str, **arrays: np.ndarray) -> None:
    """Write a Parquet table with one row per array. Fails if ``location`` already exists."""
    rows = [
        {
            "name": name,
            "dtype": array.dtype.str,
            "shape": array.shape,
            "content": array.tobytes(),
        }
        for name, array in arrays.items()
    ]
    spark.createDataFrame(pa.Table.from_pylist(rows)).write.parquet(location)


def read_arrays(spark: SparkSession, location: str) -> dict[str, np.ndarray]:
    """Read the arrays written by ``write_arrays``. The round trip is lossless."""
    rows = read_parquet(spark, location).collect()
    return {
        row.name: np.frombuffer(row.content, row.dtype).reshape(row.shape)
        for row in rows
    }
