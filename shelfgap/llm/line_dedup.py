"""Deduplicate lines repeated across many documents, such as menus and licence notices. Uses Spark expressions only.

Lines are compared by 128-bit hash only. They are range-partitioned and sorted by hash, document and position,
so a single pass over each partition sees the first occurrences of a line before its duplicates. The result is
a run-length encoded bitmap per document, which ``apply_bitmaps`` uses to rebuild the text.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.llm.corpus import (
    TEXT_KEY,
    select_keyed_texts,
    restore_schema,
    to_working_schema,
    join_findings,
    replace_text,
)
from shelfgap.llm.spans import let, span
from shelfgap.workspace import materialize, default_task_count

WHITE_SPACE = " \t\n\v\f\r"
LINE_HASH = ["hash_high", "hash_low"]

# A line is a hot key if it fills about an eighth of a partition, detected as HOT_SAMPLE_HITS hits in a sample.
HOT_LINES_PER_PARTITION = 8
HOT_SAMPLE_HITS = 16


def split_lines(text: Column) -> Column:
    """Split text on line feeds. An empty string yields one empty line."""
    return F.split(text, "\n")


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return ``doc_id, text_hash, keep`` for every document that has lines to remove.

    ``keep`` is a bitmap of the lines to retain, encoded as spans of set bits. The deduplication key is the line
    trimmed of ASCII whitespace, with A-Z lowercased. If a key has at least ``min_length`` code points and occurs in
    at least ``min_documents`` documents, its lines are retained only in the document with the largest ``doc_id``.
    Rows that share a ``doc_id`` count as one document, with a bitmap for each distinct text.
    """
    occurrences = materialize(_line_occurrences(docs, min_length))
    n_partitions = default_task_count(docs.sparkSession)
    # Salt hot lines with the document id so that range partitioning can spread them across partitions.
    partitioned_df = (
        occurrences.join(
            F.broadcast(_find_hot_lines(occurrences, n_partitions)), LINE_HASH, "left"
        )
        .withColumn("cut", F.when(F.isnotnull("keeper"), F.col("doc_id")))
        .repartitionByRange(n_partitions, *LINE_HASH, "cut")
    )
    line_window = Window.partitionBy(*LINE_HASH, "cut").orderBy(
        F.desc("doc_id"), "position"
    )
    unbounded_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = partitioned_df.withColumn(
        "holder_no", F.dense_rank().over(line_window.orderBy(F.desc("doc_id")))
    ).withColumns(
        {
            "keeper": F.coalesce("keeper", F.first("doc_id").over(unbounded_window)),
            "holders": F.coalesce(
                "holders", F.last("holder_no").over(unbounded_window)
            ),
        }
    )
    return (
        ranked_df.where(
            (F.col("doc_id") != F.col("keeper")) & (F.col("holders") >= min_documents)
        )
        .groupBy(*TEXT_KEY)
        .agg(
            F.sort_array(F.collect_set("position")).alias("dropped"),
            F.max("n_lines").alias("n_lines"),
        )
        .select(
            *TEXT_KEY, _kept_line_runs(F.col("dropped"), F.col("n_lines")).alias("keep")
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines by its bitmap. Documents without a bitmap are unchanged."""
    joined_df = join_findings(to_working_schema(docs), bitmaps)
    return restore_schema(
        replace_text(
            joined_df, F.isnotnull("keep"), kept_text(F.col("text"), F.col("keep"))
        ),
        docs,
    )


def kept_text(text: Column, bitmap: Column) -> Column:
    """Rebuild the text from the lines selected by the bitmap. Return null if the bitmap is null."""

    def select_lines(lines: Column) -> Column:
        return F.flatten(
            F.transform(
                bitmap,
                lambda run: F.slice(lines, run["start"] + 1, run["end"] - run["start"]),
            )
        )

    return F.when(
        F.isnotnull(bitmap), F.array_join(let(split_lines(text), select_lines), "\n")
    )


def kept_count(bitmap: Column) -> Column:
    """Count the set bits in a bitmap."""
    return F.aggregate(
        bitmap, F.lit(0), lambda acc, run: acc + run["end"] - run["start"]
    )


def remove_repeated_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Remove the duplicate lines identified by ``build_keep_bitmaps``.

    Null text stays null. A document whose lines are all removed is retained with empty text.
    """
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_length, min_documents))


def _line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    split_df = select_keyed_texts(docs).select(
        *TEXT_KEY, split_lines(F.col("text")).alias("lines")
    )
    lines = split_df.withColumn("n_lines", F.size("lines")).select(
        *TEXT_KEY, "n_lines", F.posexplode("lines").alias("position", "line")
    )
    # Emit the hash through a generator so it is computed once, and only for lines that meet the minimum length.
    line_hash = let(
        F.btrim("line", F.lit(WHITE_SPACE)),
        lambda line: F.when(F.length(line) >= min_length, _hash_line(line)),
    )
    return lines.select(*TEXT_KEY, "n_lines", "position", F.inline(line_hash))


def _hash_line(line: Column) -> Column:
    # For ASCII input, lower() is equivalent to translate() and many times faster.
    is_ascii = F.length(line) == F.octet_length(line)
    normalized = F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.transform(
        F.array(normalized),
        lambda key: F.struct(
            *(F.xxhash64(F.lit(name), key).alias(name) for name in LINE_HASH)
        ),
    )


def _find_hot_lines(occurrences: DataFrame, n_partitions: int) -> DataFrame:
    """Compute the exact max ``doc_id`` (``keeper``) and document count (``holders``) of lines too frequent for one task.

    The result size is bounded by the partition count. The choice of lines affects only load balancing.
    """
    max_hot_lines = HOT_LINES_PER_PARTITION * n_partitions
    sampled_df = occurrences.sample(
        min(1.0, max_hot_lines * HOT_SAMPLE_HITS / max(occurrences.count(), 1)), seed=0
    )
    hot_keys = (
        sampled_df.groupBy(*LINE_HASH)
        .count()
        .where(F.col("count") >= HOT_SAMPLE_HITS)
        .limit(max_hot_lines)
    )
    return materialize(
        occurrences.join(F.broadcast(hot_keys), LINE_HASH, "left_semi")
        .groupBy(*LINE_HASH)
        .agg(
            F.max("doc_id").alias("keeper"), F.count_distinct("doc_id").alias("holders")
        )
    )


def _kept_line_runs(dropped_positions: Column, n_lines: Column) -> Column:
    runs = F.zip_with(
        F.array_prepend(dropped_positions, -1),
        F.array_append(dropped_positions, n_lines),
        lambda prev_pos, next_pos: span(prev_pos + 1, next_pos),
    )
    return F.filter(runs, lambda run: run["start"] < run["end"])
