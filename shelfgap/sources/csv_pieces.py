"""Split CSV files of any size into chunks of complete records, each starting with the file's header.

Record boundaries depend on the preceding quotes, so each file is scanned sequentially by a single task. That task
only finds the boundaries; the chunks can then be parsed in parallel.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.session import rebind_to_session, with_settings
from shelfgap.sources.csv_text import NEXT_RECORD_PATTERN
from shelfgap.workspace import materialize, distribute_library

CHUNK_BYTES = 1 << 20

# Prevent file splitting and assign at most 16 files to each task.
_WHOLE_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionBytes": "16t",
}
_NEXT_RECORD_RE = re.compile(NEXT_RECORD_PATTERN.encode())


def read_chunks(
    spark: SparkSession, folder: str, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Recursively read a folder's files as ``(path, records_before, body)``, one row per chunk."""

    def chunk_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (path, size), lines in groupby(rows, lambda row: row[:2]):
            for record_offset, body in split_into_chunks(
                (row[2] for row in lines), size, piece_bytes
            ):
                yield pa.record_batch(
                    {"path": [path], "records_before": [record_offset], "body": [body]}
                )

    distribute_library(spark)
    lines = with_settings(spark, _WHOLE_FILE_SETTINGS).read.text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    lines = lines.select(
        "_metadata.file_path", "_metadata.file_size", F.col("value").cast("binary")
    )
    chunks = materialize(
        lines.mapInArrow(chunk_files, "path string, records_before long, body binary")
    )
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    return rebind_to_session(spark, chunks).withColumns(
        {"path": path, "body": F.make_valid_utf8(F.col("body").cast("string"))}
    )


def split_into_chunks(
    lines: Iterable[bytes], file_size: int, piece_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(record_offset, chunk)`` pairs for one file, given its lines without trailing line feeds."""
    buffer, record_offset, bytes_read, flush_threshold = bytearray(), 0, 0, piece_bytes
    for line in lines:
        if len(buffer) >= flush_threshold:
            # A record that reaches the end of the buffer has an unclosed quote, so it is incomplete.
            records = _NEXT_RECORD_RE.finditer(bytes(buffer))
            complete_records = [
                record for record in records if record[1] and record.end() < len(buffer)
            ]
            if len(complete_records) > 1:
                header = complete_records[0][1] + b"\r\n"
                end = complete_records[-1].end()
                yield record_offset, bytes(buffer[:end])
                buffer, record_offset = (
                    bytearray(header + buffer[end:]),
                    record_offset + len(complete_records) - 1,
                )
            flush_threshold = max(piece_bytes, 2 * len(buffer))
        buffer += line + b"\n"
        bytes_read += len(line) + 1
    # The reader strips the 3-byte BOM and doesn't report a trailing line feed, so infer it from the file size.
    yield record_offset, bytes(
        buffer[:-1] if file_size - bytes_read in (-1, 2) else buffer
    )
