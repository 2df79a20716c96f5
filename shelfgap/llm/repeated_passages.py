"""Exact substring deduplication using suffix arrays.

1. Anchor all windows of the given length in one pass (see ``anchors``). Keep only runs whose n-gram is repeated.
2. Extract the bytes of those runs and shuffle by n-gram. Sort the suffixes after the anchors and the reversed prefixes
   before them (see ``suffix_sort``). Two windows are equal if their common prefixes in both suffix arrays are long enough.
3. Salt any n-gram with too many runs for one task into several partitions. Each partition emits its distinct windows,
   keyed by a longer n-gram. Repeat until no key is skewed.
4. Join the duplicate spans back to their documents and remove them.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.anchors import find_anchor_runs, hash_grams, gram_length
from shelfgap.llm.corpus import TEXT_KEY, select_keyed_texts, join_findings
from shelfgap.llm.ragged import Ragged, run_start_mask
from shelfgap.llm.suffix_sort import sort_suffixes, suffix_symbols
from shelfgap.llm.tasks import Batches, map_partitions, map_texts, rebatch_by_key
from shelfgap.operators.columns import union_by_name
from shelfgap.operators.joins import join_lookup
from shelfgap.workspace import materialize

PASSAGE_BYTES = 400
# Number of runs of one n-gram to sort together. Each run uses about 12 bytes of memory per window byte.
RUNS_PER_SORT = 16_384

_KEY_SCHEMA = "doc_id long, text_hash long"
_CONTEXT_SCHEMA = (
    f"{_KEY_SCHEMA}, gram long, start long, lead long, context binary, end long"
)


def remove_repeated_passages(
    docs: DataFrame, length: int = PASSAGE_BYTES, sorted_runs: int = RUNS_PER_SORT
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes of each row's UTF-8 text.

    A byte is removed if it is part of a ``length``-byte substring that occurs elsewhere in the input, including in
    the same text. All occurrences are removed. Substrings don't cross rows, and duplicate rows count as repeats.
    Spans are maximal, end-exclusive byte ranges. They may split a character, so ``kept`` is binary.
    """
    if length < 2 or sorted_runs < 2:
        raise ValueError("The length and the number of sorted runs must be at least 2.")
    texts = select_keyed_texts(docs)
    spans = _find_repeated_spans(texts, length, sorted_runs)
    spans_by_text = spans.groupBy(*TEXT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_texts(join_findings(texts, spans_by_text), _remove_spans, schema)


def _find_repeated_spans(texts: DataFrame, length: int, sorted_runs: int) -> DataFrame:
    """Return possibly overlapping ``TEXT_KEY, start, end`` spans that cover exactly the repeated windows."""
    schema = f"{_KEY_SCHEMA}, runs array<struct<gram: long, start: int, windows: int, lead: int, echo: int>>"
    runs = materialize(
        map_texts(texts, partial(_compute_anchor_runs, length=length), schema)
    ).select(*TEXT_KEY, F.inline("runs"))
    repeat_end = F.col("start") + F.col("windows") + F.col("echo") + length - 1
    span_dfs = [
        runs.where(F.col("echo") > 0).select(
            *TEXT_KEY, "start", repeat_end.alias("end")
        )
    ]

    runs = _with_partition_counts(runs.drop("echo"), sorted_runs)
    runs_by_text = runs.groupBy(*TEXT_KEY).agg(
        F.collect_set(F.struct(*runs.drop(*TEXT_KEY).columns)).alias("runs")
    )
    candidate_texts = join_findings(texts, runs_by_text, "inner")
    contexts = map_texts(
        candidate_texts,
        partial(_extract_run_contexts, length=length),
        f"{_CONTEXT_SCHEMA}, parts long",
    )
    gram_size = gram_length(length)
    while not runs.where(F.col("parts") > 1).isEmpty():
        compared = materialize(_compare_contexts(contexts, length, gram_size))
        span_dfs.append(compared.where(F.isnotnull("end")))
        runs = contexts = _with_partition_counts(
            compared.where(F.isnull("end")), sorted_runs
        )
        gram_size += _min_context_length(length, gram_size)
    span_dfs.append(_compare_contexts(contexts, length, gram_size))
    return union_by_name(spans.select(*TEXT_KEY, "start", "end") for spans in span_dfs)


def _with_partition_counts(runs: DataFrame, sorted_runs: int) -> DataFrame:
    """Keep runs whose n-gram occurs more than once and add ``parts``, the number of partitions that n-gram needs."""
    repeated_grams = runs.groupBy("gram").count().where(F.col("count") > 1)
    partition_counts = repeated_grams.select(
        "gram", F.ceil(F.col("count") / sorted_runs).alias("parts")
    )
    return materialize(join_lookup(runs, partition_counts, ["gram"]))


def _min_context_length(length: int, gram_size: int) -> int:
    """Return the number of bytes every window is guaranteed to have on at least one side of its n-gram."""
    return math.ceil((length - gram_size) / 2)


def _compute_anchor_runs(batch: pa.RecordBatch, length: int) -> dict:
    texts = Ragged.of_bytes(batch["text"])
    runs = find_anchor_runs(texts, length)
    gram_hashes = hash_grams(texts.values, runs.start + runs.lead, gram_length(length))
    grams = Ragged(gram_hashes, runs.start.searchsorted(texts.offsets))
    runs = runs._replace(start=runs.start - texts.offsets[grams.owners])
    run_structs = pa.StructArray.from_arrays(
        [grams.values, *np.array(runs, np.int32)], ["gram", *runs._fields]
    )
    return {
        **{name: batch[name] for name in TEXT_KEY},
        "runs": Ragged(run_structs, grams.offsets).to_list_array(),
    }


def _extract_run_contexts(batch: pa.RecordBatch, length: int) -> dict:
    """Return one row per run, with the bytes of all its windows as ``context``.

    Runs with identical bytes are already known duplicates, so their ``end`` is set and only one keeps its ``context``.
    """
    texts = Ragged.of_bytes(batch["text"])
    runs = batch["runs"].flatten()
    text_indices = _parent_indices(batch["runs"])
    start, windows, lead = (
        runs.field(name).to_numpy().astype(np.int64)
        for name in ("start", "windows", "lead")
    )
    sizes = windows + length - 1
    contexts = _slice_bytes(texts.values, texts.offsets[text_indices] + start, sizes)
    context_ids = contexts.dictionary_encode().indices.to_numpy()
    return {
        **{name: batch[name].take(text_indices) for name in TEXT_KEY},
        "gram": runs.field("gram"),
        "start": start,
        "lead": lead,
        "context": pc.if_else(
            run_start_mask(np.maximum.accumulate(context_ids)), contexts, None
        ),
        "end": pa.array(start + sizes, mask=np.bincount(context_ids)[context_ids] == 1),
        "parts": runs.field("parts"),
    }


def _compare_contexts(contexts: DataFrame, length: int, gram_size: int) -> DataFrame:
    """Return repeated spans (``end`` is set) and runs of salted n-grams for the next round (``context`` is set)."""

    def compare_buckets(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "cell"):
            resolved = batch.filter(batch["end"].is_valid())
            yield _build_result_batch(
                resolved, np.arange(len(resolved)), 0, end=resolved["end"]
            )
            if not len(batch := batch.filter(batch["context"].is_valid())):
                continue
            contexts = Ragged.of_bytes(batch["context"])
            lead = batch["lead"].to_numpy()
            is_repeated, is_representative = _find_duplicate_windows(
                contexts, lead, batch["cell"].to_numpy(), length
            )
            rows, first, count = _marked_window_ranges(is_repeated, lead)
            yield _build_result_batch(
                batch,
                rows,
                first,
                end=batch["start"].to_numpy()[rows] + first + count + length - 1,
            )

            extension = _min_context_length(length, gram_size)
            is_representative &= batch["parts"].to_numpy() > 1
            extends_left = (np.arange(len(is_representative)) >= extension)[:, None]
            for mask, shift in (
                (is_representative & extends_left, extension),
                (is_representative & ~extends_left, 0),
            ):
                rows, first, count = _marked_window_ranges(mask, lead)
                offsets = contexts.offsets[rows]
                grams = hash_grams(
                    contexts.values, offsets + lead[rows] - shift, gram_size + extension
                )
                trimmed = _slice_bytes(
                    contexts.values, offsets + first, count + length - 1
                )
                yield _build_result_batch(
                    batch,
                    rows,
                    first,
                    gram=grams,
                    lead=lead[rows] - shift - first,
                    context=trimmed,
                )

    salt = F.pmod(F.xxhash64(*TEXT_KEY, "start", "parts"), "parts")
    bucket_key = F.when(F.isnull("context"), F.xxhash64(*TEXT_KEY)).otherwise(
        F.xxhash64("gram", salt)
    )
    partitioned = (
        contexts.withColumn("cell", bucket_key)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return map_partitions(partitioned, compare_buckets, _CONTEXT_SCHEMA)


def _find_duplicate_windows(
    contexts: Ragged, lead: np.ndarray, bucket_keys: np.ndarray, length: int
) -> np.ndarray:
    """Return two masks: windows with a duplicate in their bucket, and the first occurrence of each distinct window.

    In both masks, the row index is the number of bytes a window has before its anchor and the column index is the run.
    """
    anchors = contexts.offsets[:-1] + lead
    suffix_lengths = contexts.lengths - lead
    forward = sort_suffixes(
        suffix_symbols(contexts.values, anchors, suffix_lengths), bucket_keys
    )
    backward = sort_suffixes(
        suffix_symbols(contexts.values[::-1], len(contexts.values) - anchors, lead),
        bucket_keys,
    )
    masks = is_repeated, is_representative = np.zeros(
        (2, lead.max() + 1, len(lead)), bool
    )
    for prefix_length in range(length - suffix_lengths.max(), lead.max() + 1):
        rows = np.flatnonzero(
            (prefix_length <= lead) & (length - prefix_length <= suffix_lengths)
        )
        class_ids = (
            forward.classes(length - prefix_length)[rows] * len(lead)
            + backward.classes(prefix_length)[rows]
        )
        order = np.argsort(class_ids, kind="stable")
        is_first = run_start_mask(class_ids[order])
        is_representative[prefix_length, rows[order]] = is_first
        is_repeated[prefix_length, rows[order]] = ~(is_first & np.roll(is_first, -1))
    return masks


def _marked_window_ranges(
    mask: np.ndarray, lead: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the runs with a marked window, each run's first marked window, and the window count through its last."""
    rows = np.flatnonzero(mask.any(axis=0))
    min_prefix = mask[:, rows].argmax(axis=0)
    max_prefix = len(mask) - 1 - mask[::-1, rows].argmax(axis=0)
    return rows, lead[rows] - max_prefix, max_prefix - min_prefix + 1


def _build_result_batch(
    batch: pa.RecordBatch, rows: np.ndarray, start_offset: np.ndarray | int, **overrides
) -> pa.RecordBatch:
    nulls = pa.nulls(len(rows), pa.int64())
    columns = {
        **{name: batch[name].take(rows) for name in TEXT_KEY},
        "gram": nulls,
        "start": batch["start"].to_numpy()[rows] + start_offset,
        "lead": nulls,
        "context": pa.nulls(len(rows), pa.binary()),
        "end": nulls,
    }
    return pa.record_batch(columns | overrides)


def _remove_spans(batch: pa.RecordBatch) -> dict:
    texts = Ragged.of_bytes(batch["text"])
    spans = batch["spans"].flatten()
    # Leave a one-byte gap between texts so that spans from adjacent texts don't merge.
    offsets = texts.offsets + np.arange(len(texts.offsets))
    starts, ends = (
        np.sort(offsets[_parent_indices(batch["spans"])] + spans.field(name).to_numpy())
        for name in ("start", "end")
    )
    is_new_span = starts > np.concatenate(([-1], ends))[:-1]
    merged = Ragged(starts[is_new_span], starts[is_new_span].searchsorted(offsets))
    starts, ends = (
        merged.values - merged.owners,
        ends[np.roll(is_new_span, -1)] - merged.owners,
    )

    segment_lengths = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=len(texts.values)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    removed = pa.StructArray.from_arrays(
        [pos - texts.offsets[merged.owners] for pos in (starts, ends)], ["start", "end"]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": texts.lengths,
        "removed": Ragged(removed, merged.offsets).to_list_array(),
        "kept": texts.where(keep_mask).to_binary_array(),
    }


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    content = data.tobytes()
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    return pa.array([content[start:end] for start, end in bounds], pa.binary())
