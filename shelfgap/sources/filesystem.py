"""Access files and folders on any Hadoop-compatible file system that Spark is configured for."""

import re
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession

HIDDEN_NAME_RE = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)


class SourceNotFoundError(FileNotFoundError):
    """Raised when a required input does not exist."""


class ListedFile(NamedTuple):
    """A file's URI, modification time in epoch milliseconds, and size in bytes."""

    path: str
    modified: int
    size: int


def _get_filesystem_and_path(spark: SparkSession, location: str):
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def require_exists(spark: SparkSession, location: str) -> str:
    """Return ``location``, or raise ``SourceNotFoundError`` if it does not exist."""
    if not exists(spark, location):
        raise SourceNotFoundError(f"Source not found: {location}")
    return location


def iter_names_descending(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """Iterate in descending order over the names in a folder that match a glob, fetching each lazily from the JVM."""
    file_system, path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    matches = file_system.globStatus(path) or []
    return (status.getPath().getName() for status in reversed(matches))


def iter_skipped_files(spark: SparkSession, folder: str) -> Iterator[ListedFile]:
    """Recursively yield a folder's empty and hidden files, which Spark's readers silently skip."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    stack = [(path, False)]
    while stack:
        parent, is_parent_hidden = stack.pop()
        for status in file_system.listStatus(parent):
            uri = status.getPath().toString()
            name = uri.rpartition("/")[2]
            is_hidden = is_parent_hidden or bool(HIDDEN_NAME_RE.fullmatch(name))
            if status.isDirectory():
                stack.append((status.getPath(), is_hidden))
            elif name != "_SUCCESS" and (is_hidden or not status.getLen()):
                yield ListedFile(uri, status.getModificationTime(), status.getLen())


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)
