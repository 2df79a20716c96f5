"""Checkpoint and scratch storage that survives executor loss, and helpers for running Spark actions."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfgap.sources.filesystem import qualify_location, write_bytes

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_contexts_with_library = WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfgap-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_stats(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but for iterative algorithms: downstream plans get size statistics from the stored data.

    A checkpoint inherits its plan's size estimate, which for a join is the product of both sides' estimates. In
    iterative joins, its digit count multiplies with each iteration until computing it dominates driver time.
    """
    location = new_scratch_dir(rows.sparkSession, "pass")
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def default_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage whose cost can't be estimated from its input size.

    This is the number of shuffle partitions, with a minimum of one per core. Spark's default is unsuitable for a
    single machine, so a local session without an explicit setting gets one task per core.
    """
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None:
        return cores
    return max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)))


def task_count_for_rows(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return a task count that bounds the rows per task and is a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * (rows // (rows_per_task * cores) + 1)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(with_job_properties(action)) for action in actions]
        return [future.result() for future in futures]


def distribute_library(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, including on executors added later.

    Does nothing if the package was submitted as an archive, since the executors already have it.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    location = f"{new_scratch_dir(spark, package_dir.name)}.zip"
    write_bytes(spark, location, buffer.getvalue())
    sc.addPyFile(qualify_location(spark, location))
    _contexts_with_library.add(sc)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
