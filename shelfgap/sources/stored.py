"""Tables and exports with atomic writes.

Plain Parquet or CSV can't be safely overwritten in place: an interrupted write loses the table. Instead, every
write goes to a new numbered folder under the table's location and is committed only once Spark has written
its ``_SUCCESS`` marker. The table consists of the latest ``full`` folder plus the ``part`` folders after it::

    silver/00000001-full/
    silver/00000002-part-load7/

A compacted folder such as ``00000019-since00000003`` covers writes 3 through 19.

Nothing is deleted: readers may still be using a superseded folder, and ``superseded_folders`` lists
what a retention job can remove. A table supports only one writer at a time.
"""

import math
import re
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfgap.operators.joins import filter_by_keys
from shelfgap.sources import filesystem

FOLDER_NAME_RE = re.compile(
    r"(?P<number>[0-9]{8})-(?P<kind>full|part|since(?P<first>[0-9]{8}))(?:-(?P<label>.+))?"
)

CombineFn = Callable[[DataFrame], DataFrame]

KEY_HASH_COLUMN = "_key_hash"
# Maximum number of lookup keys to push down to the scan. Larger lookups join against the full table.
MAX_PUSHDOWN_KEYS = 256

# Jobs on different threads of one session may publish under the same name.
_CATALOG_LOCK = threading.Lock()


class FileFormat(NamedTuple):
    """A Spark data source and the options for both writing and reading it."""

    name: str
    options: Mapping[str, str | bool]


PARQUET = FileFormat("parquet", {})
JSON = FileFormat("json", {"ignoreNullFields": False})
CSV = FileFormat(
    "csv",
    {
        "header": True,
        "multiLine": True,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
)


class StoredTable:
    """A table or export stored as versioned folders under one location.

    A write may have a ``label``, such as the name of a load. It is skipped if a write with that label
    has already succeeded, which makes labeled writes idempotent.
    """

    def __init__(
        self, spark: SparkSession, location: str, file_format: FileFormat = PARQUET
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.file_format = file_format
        self._parquet_schemas: dict[str, StructType] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(map(self._succeeded, self._newest_first()))

    def holds(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(
            write["label"] == label and self._succeeded(write)
            for write in self._newest_first(f"*-{label}")
        )

    def folders(self) -> list[str]:
        """Return the folders in the current snapshot, oldest first."""
        return [self._folder(write) for write in self._live_writes()]

    def superseded_folders(self) -> list[str]:
        """Return the folders replaced or abandoned before the latest commit. New readers never use them."""
        live = self.folders()
        inactive = set(map(self._folder, self._newest_first())).difference(live)
        return sorted(folder for folder in inactive if live and folder < live[-1])

    def next_number(self) -> int:
        """Return the next write's sequence number, which is greater than all earlier ones."""
        return next((int(write["number"]) for write in self._newest_first()), 0) + 1

    def read(self) -> DataFrame:
        """Read the current snapshot of the table; later writes don't affect the result."""
        return self._load(self.folders())

    def replace(
        self, df: DataFrame, label: str | None = None, partition_by: Sequence[str] = ()
    ) -> "StoredTable":
        """Overwrite the table's data and schema with ``df``."""
        return self._write(df, "full", label, partition_by)

    def append(self, df: DataFrame, label: str | None = None) -> "StoredTable":
        """Append rows. New columns are added to the schema and are null in existing rows."""
        return self._write(df, "part", label)

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite the table, register it in the catalog as ``name``, and return the catalog table.

        The catalog location is updated atomically. The entry is dropped and recreated only if its definition changes.
        """
        [folder] = self.replace(df).folders()
        catalog = self.spark.catalog
        uri = filesystem.qualify_location(self.spark, folder)
        with _CATALOG_LOCK:
            if (
                catalog.tableExists(name)
                and catalog.getTable(name).tableType == "MANAGED"
            ):
                # Dropping a managed table would delete files that someone else wrote.
                self.spark.sql(
                    f"ALTER TABLE {name} RENAME TO {name}_replaced_{uuid.uuid4().hex[:8]}"
                )
            if catalog.tableExists(name) and self._is_like(name, df):
                escaped_uri = uri.replace("\\", "\\\\").replace("'", "\\'")
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{escaped_uri}'")
                catalog.refreshTable(name)
            else:
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")
                catalog.createTable(name, uri, self.file_format.name, df.schema)
            return self.spark.table(name)

    def _is_like(self, name: str, df: DataFrame) -> bool:
        details = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        layout_matches = (
            details.get("Provider") == self.file_format.name
            and "# Partition Information" not in details
        )
        return layout_matches and self.spark.table(name).dtypes == df.dtypes

    def _load(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            raise filesystem.SourceNotFoundError(
                f"No table has been written at {self.location}"
            )
        # Schema merging opens every file, so skip it if this instance wrote all folders with the same schema.
        schemas = [self._parquet_schemas.get(folder) for folder in folders]
        schema = schemas[0] if schemas.count(schemas[0]) == len(schemas) else None
        reader = self.spark.read.option("mergeSchema", len(folders) > 1)
        return reader.load(
            list(folders), self.file_format.name, schema, **self.file_format.options
        )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str | None,
        partition_by: Sequence[str] = (),
    ) -> "StoredTable":
        if label is None or not self.holds(label):
            folder = "-".join(
                filter(None, [f"{self.location}/{self.next_number():08d}", kind, label])
            )
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.save(
                folder,
                self.file_format.name,
                partitionBy=list(partition_by),
                **self.file_format.options,
            )
            if self.file_format == PARQUET:
                self._parquet_schemas[folder] = df.schema
        return self

    def _live_writes(self) -> list[re.Match]:
        live = []
        for write in self._newest_first():
            if (
                not live or int(write["number"]) < _first_write_number(live[-1])
            ) and self._succeeded(write):
                live.append(write)
                if _first_write_number(write) == 1:
                    break
        return live[::-1]

    def _newest_first(self, pattern: str = "*") -> Iterator[re.Match]:
        names = filesystem.iter_names_descending(self.spark, self.location, pattern)
        return filter(None, map(FOLDER_NAME_RE.fullmatch, names))

    def _folder(self, write: re.Match) -> str:
        return f"{self.location}/{write.string}"

    def _succeeded(self, write: re.Match) -> bool:
        return filesystem.exists(self.spark, f"{self._folder(write)}/_SUCCESS")


def _first_write_number(write: re.Match) -> int:
    """Return the sequence number of the earliest write that a folder covers."""
    return 1 if write["kind"] == "full" else int(write["first"] or write["number"])


class GrowingTable(StoredTable):
    """An append-only table that uses tiered compaction to keep its folder count low.

    Whenever the latest ``fan_in`` folders each cover a similar number of writes, they are compacted into one. Both
    the folder count and write amplification therefore grow only logarithmically with the number of appends.
    A label's prefix before the first dash identifies its writer. Compacting one writer's folders keeps that prefix.
    """

    def __init__(self, spark: SparkSession, location: str, fan_in: int = 16):
        if fan_in < 2:
            raise ValueError("At least two folders must be merged at a time.")
        super().__init__(spark, location)
        self.fan_in = fan_in

    def append(self, df: DataFrame, label: str | None = None) -> "GrowingTable":
        super().append(df, label)
        while to_compact := self._due_for_merging():
            writer, *other_writers = {
                (write["label"] or "").partition("-")[0] for write in to_compact
            }
            merged_label = (
                f"{writer}-merge{to_compact[-1]['number']}"
                if writer and not other_writers
                else None
            )
            merged_df = self._load([self._folder(write) for write in to_compact])
            self._write(
                merged_df,
                f"since{_first_write_number(to_compact[0]):08d}",
                merged_label,
            )
        return self

    def _due_for_merging(self) -> list[re.Match]:
        candidates = self._live_writes()[-self.fan_in :]
        tiers = [
            int(
                math.log(
                    int(write["number"]) - _first_write_number(write) + 1, self.fan_in
                )
            )
            for write in candidates
        ]
        return (
            candidates
            if len(candidates) == self.fan_in and tiers[0] <= tiers[-1]
            else []
        )


class MergedTable(StoredTable):
    """A merge-on-read table with one row per key, where upsert cost scales with batch size rather than table size.

    ``combine`` reduces rows to one per key, for example by keeping the latest or summing, and must give the
    same result on partially combined input. An upsert appends the combined batch, reads combine the parts,
    and the parts are compacted into one every ``max_parts`` upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        combine: CombineFn,
        max_parts: int = 16,
    ):
        super().__init__(spark, location)
        self.combine = combine
        self.max_parts = max_parts

    def read(self) -> DataFrame:
        folders = self.folders()
        df = self._load(folders)
        return df if len(folders) == 1 else self.combine(df)

    def upsert(self, df: DataFrame, label: str | None = None) -> "MergedTable":
        """Merge rows into the table, creating it if it does not exist."""
        return self.append(self.combine(df), label).compact()

    def compact(self) -> "MergedTable":
        """Compact the parts into one if there are more than ``max_parts``."""
        if len(self.folders()) > self.max_parts:
            self.replace(self.read())
        return self


class KeyedTable(MergedTable):
    """A ``MergedTable`` that supports point lookups without a full scan.

    Files are sorted by a hash of ``keys``, so Parquet statistics can prune all but one page per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        combine: CombineFn,
        keys: Sequence[str],
        max_parts: int = 16,
    ):
        super().__init__(spark, location, combine, max_parts)
        self._key_hash = F.xxhash64(*keys)

    def read(self) -> DataFrame:
        return super().read().drop(KEY_HASH_COLUMN)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows for the given distinct string keys, filtering before the parts are combined."""
        df = self._load(self.folders())
        hashes = keys.select(self._key_hash).take(MAX_PUSHDOWN_KEYS + 1)
        if KEY_HASH_COLUMN in df.columns and len(hashes) <= MAX_PUSHDOWN_KEYS:
            # Parquet prunes an IN list only by its min and max. Parts written by a plain MergedTable have no hash.
            predicates = [
                f"{KEY_HASH_COLUMN} IS NULL",
                *(f"{KEY_HASH_COLUMN} = {row[0]}L" for row in hashes),
            ]
            df = df.where(" OR ".join(predicates))
        return self.combine(filter_by_keys(df.drop(KEY_HASH_COLUMN), keys))

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str | None,
        partition_by: Sequence[str] = (),
    ) -> "KeyedTable":
        hashed = df.withColumn(KEY_HASH_COLUMN, self._key_hash)
        sorted_df = (
            hashed.orderBy(KEY_HASH_COLUMN)
            if kind == "full"
            else hashed.sortWithinPartitions(KEY_HASH_COLUMN)
        )
        return super()._write(sorted_df, kind, label, partition_by)
