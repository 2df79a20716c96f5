import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfgap.llm import queries, suffix_sort
from shelfgap.llm.anchors import find_anchor_runs
from shelfgap.llm.ragged import Ragged
from shelfgap.llm.repeated_passages import remove_repeated_passages
from shelfgap.llm.tasks import rebatch_by_key
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    normalize_rows,
    generate_prose,
    sha256,
)


def brute_force_repeated_passages(rows, length):
    encoded_texts = [text.encode() for _, text in rows]
    window_counts = Counter(
        hash(data[pos : pos + length])
        for data in encoded_texts
        for pos in range(len(data) - length + 1)
    )
    for (doc_id, _), data in zip(rows, encoded_texts):
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if window_counts[hash(data[pos : pos + length])] > 1:
                duplicate_mask[pos : pos + length] = b"x" * length
        retained_bytes = b"".join(
            data[slice(*gap.span())] for gap in re.finditer(b"\0+", duplicate_mask)
        )
        yield doc_id, len(data), [
            run.span() for run in re.finditer(b"x+", duplicate_mask)
        ], retained_bytes


def assert_equals_brute_force(spark, rows, length, **options):
    result = remove_repeated_passages(
        make_documents_df(spark, rows), length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    ]
    assert_same_rows(
        actual, brute_force_repeated_passages(normalize_rows(rows), length)
    )


def test_suffix_sort_handles_hash_collisions(monkeypatch):
    rng = np.random.default_rng(17)
    sort_calls = []
    merge_sort = suffix_sort._merge_sort
    monkeypatch.setattr(
        suffix_sort,
        "_merge_sort",
        lambda *args: sort_calls.append(1) or merge_sort(*args),
    )
    for _ in range(30):
        data, starts, groups = (
            rng.integers(0, 3, 60).astype(np.uint8),
            np.arange(60),
            np.repeat([5, 1, 9], [1, 39, 20]),
        )
        result = suffix_sort.sort_suffixes(
            suffix_sort.suffix_symbols(data, starts, 60 - starts), groups, modulus=251
        )
        assert result.order.tolist() == sorted(
            starts, key=lambda pos: ((pos > 0) + (pos >= 40) * 2, bytes(data[pos:]))
        )
    assert len(sort_calls) > 30


def test_anchors_are_sparse_in_prose_and_in_periodic_text():
    for text in (
        generate_prose(random.Random(18), 30_000),
        "a" * 200_000,
        "to and fro " * 20_000,
    ):
        runs = find_anchor_runs(Ragged.of_bytes(pa.array([text])), 400)
        assert (runs.windows + runs.echo).sum() == len(text.encode()) - 399
        assert len(runs.start) < len(text) / 100


def test_rebatch_splits_on_key_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [1], [], [2], [2, 3, 4], [5])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1, 1],
        [2, 2, 3],
        [4],
        [5],
    ]


def test_handles_boundary_lengths_periodic_and_long_texts_and_edge_cases(spark):
    rng = random.Random(19)
    long_text, below_min, at_min = generate_prose(rng, 40_000), *(
        "".join(rng.choices("abcdefgh", k=size)) for size in (399, 400)
    )
    texts = [
        f"1{below_min}2",
        f"3{below_min}4",
        f"5{at_min}6",
        at_min,
        at_min[:200],
        at_min[200:],
        "é" * 200,
        "ö" * 201,
    ]
    texts += [
        long_text,
        long_text[65_000:66_000] + "|" + long_text[100:700],
        "start " + "ab " * 100_000 + "end",
        "z" * 400,
    ]
    duplicate_row = (50, generate_prose(rng, 100))
    assert_equals_brute_force(
        spark, [*enumerate(texts), duplicate_row, duplicate_row, *EDGE_CASE_ROWS], 400
    )


@pytest.mark.parametrize("length, sorted_runs", [(12, 1000), (9, 12)])
def test_dense_repeats_and_split_ngram_groups_match_brute_force(
    spark, length, sorted_runs
):
    rng = random.Random(length)
    fragments = ["a", "b", "c", "ab" * 9, "shared passage"]
    rows = [
        (
            doc_id,
            "".join(rng.choices(fragments, [20, 20, 20, 1, 2], k=rng.randint(0, 50))),
        )
        for doc_id in range(120)
    ]
    assert_equals_brute_force(spark, rows, length, sorted_runs=sorted_runs)


def test_empty_input_returns_no_rows(no_documents):
    assert remove_repeated_passages(no_documents).count() == 0


def test_repeated_passage_report_matches_brute_force(spark, data_dir, standard_texts):
    expected = [
        (doc_id, size, size - len(retained_bytes), len(spans), sha256(retained_bytes))
        for doc_id, size, spans, retained_bytes in brute_force_repeated_passages(
            list(standard_texts.items()), 400
        )
    ]
    assert_same_rows(
        queries.repeated_passage_report(spark, data_dir).collect(), expected
    )
