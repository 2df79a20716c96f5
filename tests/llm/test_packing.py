import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfgap.llm import queries
from shelfgap.llm.linear_grouping import (
    assign_bins,
    round_up_by_group,
    solve_configurations,
)
from shelfgap.llm.packing import build_sequences, split_into_pieces, pack_pieces
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    normalize_rows,
    generate_prose,
)


def expected_chunks(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        ends = sorted(range(len(ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def validate_and_count_sequences(packed_rows, capacity):
    """Assert that every sequence is contiguous and within capacity, then return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_lengths_are_rounded_up_within_equal_sized_groups():
    sizes, demands = round_up_by_group(np.array([9, 1, 8, 2, 7, 3, 6, 4]), groups=3)
    assert (sizes.tolist(), demands.tolist()) == ([2, 6, 9], [2, 3, 3])


def test_configuration_solver_finds_optimum_that_best_fit_misses():
    lengths = np.repeat([51, 27, 26, 23], [60, 60, 60, 120])
    configurations, bin_counts = solve_configurations(
        *round_up_by_group(lengths, 5), capacity=100
    )
    assert bin_counts.sum() == pytest.approx(
        90
    ) and bin_counts @ configurations == pytest.approx([120, 60, 60, 60])
    assert assign_bins(lengths, 100, groups=5, small_share=0.1).max() + 1 == 90
    assert assign_bins(lengths, 100, groups=5, small_share=1).max() + 1 == 110


def test_bins_are_nonempty_and_within_capacity_for_random_lengths():
    rng = np.random.default_rng(7)
    for _ in range(200):
        capacity = int(rng.integers(1, 200))
        lengths = rng.integers(
            rng.integers(1, capacity + 1), capacity + 1, rng.integers(1, 300)
        )
        loads = np.bincount(
            assign_bins(lengths, capacity, int(rng.integers(1, 20)), rng.random() / 2),
            lengths,
        )
        assert 0 < loads.min() and loads.max() <= capacity


def test_splitting_matches_brute_force_on_edge_cases_and_long_texts(
    spark, byte_tokenizer
):
    rows = [(count, " a" * count) for count in (62, 63, 64, 127, 128)] + [
        (1, generate_prose(random.Random(8), 50_000))
    ]
    pieces_df = split_into_pieces(
        make_documents_df(spark, rows + EDGE_CASE_ROWS), byte_tokenizer, capacity=64
    )
    assert_same_rows(
        pieces_df.collect(),
        expected_chunks(normalize_rows(rows + EDGE_CASE_ROWS), byte_tokenizer, 64),
    )


def test_sharded_packing_is_efficient_and_independent_of_partitioning(spark):
    length = F.pmod(F.xxhash64("id"), F.lit(400)) + 1
    pieces_df = spark.range(6000).withColumns(
        {"id": F.col("id") % 2, "length": length, "offset": F.lit("x")}
    )
    packed_rows, repartitioned_rows = (
        pack_pieces(df, 512, shard_pieces=2000).collect()
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert sorted(packed_rows) == sorted(repartitioned_rows)
    assert_same_rows(
        [row[:2] for row in packed_rows], pieces_df.drop("offset").collect()
    )
    assert (
        validate_and_count_sequences(packed_rows, 512)
        <= 1.02 * sum(row.length for row in packed_rows) / 512
    )


def test_sequences_contain_every_piece_exactly_once(
    spark, byte_tokenizer, no_documents
):
    rng = random.Random(9)
    rows = [
        (doc_id, generate_prose(rng, rng.randint(1, 60))) for doc_id in range(60)
    ] + EDGE_CASE_ROWS
    actual = [
        (
            entry.doc_id,
            entry.piece,
            bytes(sequence.ids[4 * entry.offset : 4 * (entry.offset + entry.length)]),
        )
        for sequence in build_sequences(
            make_documents_df(spark, rows), byte_tokenizer, capacity=128
        ).collect()
        for entry in sequence.pieces
    ]
    assert_same_rows(
        actual,
        [
            (*piece[:2], piece[4])
            for piece in expected_chunks(normalize_rows(rows), byte_tokenizer, 128)
        ],
    )
    assert build_sequences(no_documents, byte_tokenizer).count() == 0


def test_packed_pieces_is_correct_and_near_optimal(
    spark, data_dir, standard_texts, byte_tokenizer
):
    packed_rows = queries.packed_pieces(spark, data_dir).collect()
    expected = expected_chunks(standard_texts.items(), byte_tokenizer, 2048)
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert (
        validate_and_count_sequences(packed_rows, 2048)
        <= math.ceil(sum(row.length for row in packed_rows) / 2048) + 1
    )
