"""Count the tokens of each document and attribute them to its sections or fields.

Tokenizing sections separately produces different tokens from those a model will see. Instead, each full text is
encoded once, token character spans are joined with section spans, and an allocation rule assigns every token that
crosses a boundary. The join runs inside the task that reads the document, so no shuffle is needed.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.corpus import select_exact_columns, text_or_empty, select_texts
from shelfgap.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from shelfgap.llm.spans import spans_from_lengths, string_lengths, let, span
from shelfgap.llm.tasks import map_texts
from shelfgap.llm.tokenizing import (
    ChunkEncoder,
    split_chunks,
    load_tokenizer,
    per_chunk_encoder,
    broadcast_tokenizer,
    get_worker_encoder,
)

AllocationRule = Literal["largest_overlap", "first", "last"]

# Sort key that each rule uses to rank the sections a token overlaps. The token goes to the section with the lowest key.
ALLOCATION_RULES = {
    "largest_overlap": lambda section, overlap: -overlap,
    "first": lambda section, overlap: section,
    "last": lambda section, overlap: -section,
}

COUNTS_SCHEMA = "doc_id long, n_tokens long, n_crossing long, n_outside long, section_tokens array<long>"


class Spans(NamedTuple):
    """Character spans within the concatenated texts of a batch."""

    starts: np.ndarray
    ends: np.ndarray


def line_sections(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text, sections`` with one section per line, excluding the line feeds."""
    return select_texts(docs).withColumn(
        "sections", _section_spans(F.split("text", "\n"), gap=1)
    )


def field_sections(
    df: DataFrame, fields: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Concatenate ``fields`` and return ``doc_id, text, sections`` with one section per field. Nulls count as empty."""
    values = F.array(
        *(
            F.coalesce(F.col(f"field_{i}").cast("string"), F.lit(""))
            for i in range(len(fields))
        )
    )
    renamed = select_exact_columns(df, "doc_id", *fields).toDF(
        "doc_id", *(f"field_{i}" for i in range(len(fields)))
    )
    sections = _section_spans(values, gap=len(separator))
    return renamed.select(
        "doc_id",
        F.array_join(values, separator).alias("text"),
        sections.alias("sections"),
    )


def count_tokens(
    docs: DataFrame, tokenizer_file: str, rule: AllocationRule = "largest_overlap"
) -> DataFrame:
    """Count tokens for each ``doc_id, text, sections`` row, where ``sections`` is an array of ``start, end`` structs.

    ``section_tokens`` has one count per section, in input order. A token that crosses a section boundary is counted
    once: in the ``first`` or ``last`` section it overlaps, or in the one with the ``largest_overlap`` (ties go to the
    earlier section). ``n_crossing`` counts these tokens. ``n_outside`` counts tokens that overlap no section;
    adding the sum of ``section_tokens`` to it gives ``n_tokens``.

    Sections are clipped to the text. Where sections overlap, the characters belong to the one that starts first.
    A null section or bound is treated as an empty section, and a null array as no sections.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ALLOCATION_RULES)}.")
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def count_batch_tokens(batch: pa.RecordBatch) -> dict:
        tokens, token_offsets, text_offsets = _token_spans(
            batch["text"], definition.value
        )
        sections, order = _disjoint_sections(batch["sections"], text_offsets)
        n_inside, n_crossing = _allocate_tokens(tokens, sections, rule)
        counts = np.empty_like(n_inside)
        counts[order.values] = n_inside + n_crossing
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(token_offsets),
            "n_crossing": order.sums(n_crossing),
            "n_outside": np.diff(token_offsets) - order.sums(counts),
            "section_tokens": Ragged(counts, order.offsets).to_list_array(),
        }

    def normalize_bounds(section: Column) -> Column:
        start = section["start"].cast("long")
        end = section["end"].cast("long")
        return span(F.zeroifnull(start), F.when(start < end, end).otherwise(0))

    df = select_exact_columns(docs, "doc_id", "text", "sections").dropna(
        subset="doc_id"
    )
    sections = F.coalesce(F.transform("sections", normalize_bounds), F.array())
    df = df.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        sections.alias("sections"),
    )
    return map_texts(df, count_batch_tokens, COUNTS_SCHEMA)


def _section_spans(section_texts: Column, gap: int) -> Column:
    def build_spans(sizes: Column) -> Column:
        return spans_from_lengths(
            sizes, F.array_prepend(F.array_repeat(F.lit(gap), F.size(sizes) - 1), 0)
        )

    return let(string_lengths(section_texts), build_spans)


def _library_offset_encoder(definition: str) -> ChunkEncoder:
    tokenizer = load_tokenizer(definition)

    def encode_offsets(chunk: str) -> list[int]:
        return [
            offset
            for pair in tokenizer.encode(chunk, add_special_tokens=False).offsets
            for offset in pair
        ]

    return per_chunk_encoder(encode_offsets)


def _token_spans(
    batch_texts: pa.Array, definition: str
) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return all token spans, and each text's start offset in tokens and in characters."""
    chunks = split_chunks(batch_texts)
    bounds = get_worker_encoder(_library_offset_encoder, definition).each(
        chunks.distinct
    )
    chunk_spans = Ragged(bounds.values.reshape(-1, 2), bounds.offsets // 2).take(
        chunks.codes.values
    )
    chunk_offsets = lengths_to_offsets(
        pc.utf8_length(chunks.distinct).to_numpy()[chunks.codes.values]
    )
    shift = np.repeat(chunk_offsets[:-1], chunk_spans.lengths)
    tokens = Spans(chunk_spans.values[:, 0] + shift, chunk_spans.values[:, 1] + shift)
    return (
        tokens,
        chunk_spans.offsets[chunks.codes.offsets],
        chunk_offsets[chunks.codes.offsets],
    )


def _disjoint_sections(
    section_lists: pa.ListArray, text_offsets: np.ndarray
) -> tuple[Spans, Ragged]:
    """Return non-overlapping sections sorted by start, and their original indices grouped by text."""
    sections = Ragged.of_lengths(
        section_lists.flatten(), section_lists.value_lengths().to_numpy()
    )
    text_start = text_offsets[sections.owners]
    text_length = np.diff(text_offsets)[sections.owners]
    starts, ends = (
        text_start + sections.values.field(name).to_numpy().clip(0, text_length)
        for name in ("start", "end")
    )
    order = np.argsort(starts, kind="stable")
    running_max_end = np.maximum.accumulate(np.concatenate(([0], ends[order])))
    starts = np.maximum(starts[order], running_max_end[:-1])
    return Spans(starts, np.maximum(starts, ends[order])), Ragged(
        order, sections.offsets
    )


def _allocate_tokens(
    tokens: Spans, sections: Spans, rule: AllocationRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-section counts of fully contained tokens and of allocated boundary-crossing tokens.

    Both inputs are sorted, so each section joins to a contiguous token range. Only its boundary tokens are enumerated.
    """
    first = np.searchsorted(tokens.ends, sections.starts, "right")
    stop = np.where(
        sections.starts < sections.ends,
        np.searchsorted(tokens.starts, sections.ends),
        first,
    )
    inner_first = np.searchsorted(tokens.starts, sections.starts).clip(first, stop)
    inner_stop = np.searchsorted(tokens.ends, sections.ends, "right").clip(
        inner_first, stop
    )

    boundary_counts = np.concatenate((inner_first - first, stop - inner_stop))
    token_idx = concat_ranges(np.concatenate((first, inner_stop)), boundary_counts)
    section_idx = np.repeat(np.tile(np.arange(len(first)), 2), boundary_counts)
    overlap_start = np.maximum(tokens.starts[token_idx], sections.starts[section_idx])
    overlap = (
        np.minimum(tokens.ends[token_idx], sections.ends[section_idx]) - overlap_start
    )
    order = np.lexsort(
        (section_idx, ALLOCATION_RULES[rule](section_idx, overlap), token_idx)
    )
    assigned_sections = section_idx[order][run_start_mask(token_idx[order])]
    return inner_stop - inner_first, np.bincount(
        assigned_sections, minlength=len(first)
    )
