import random

import pytest
from tokenizers import Tokenizer

from shelfgap.llm import queries
from shelfgap.llm.token_counts import (
    ALLOCATION_RULES,
    count_tokens,
    field_sections,
    line_sections,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    normalize_rows,
    generate_prose,
)

SECTIONED_SCHEMA = (
    "doc_id long, text string, sections array<struct<start: int, end: int>>"
)


def brute_force_token_counts(tokenizer, text, sections, rule):
    counts = [0] * len(sections)
    num_crossing = 0
    spans = tokenizer.encode(text, add_special_tokens=False).offsets
    for start, end in spans:
        overlaps = {
            i: min(end, section_end) - max(start, section_start)
            for i, (section_start, section_end) in enumerate(sections)
        }
        candidates = sorted(
            (i for i in overlaps if overlaps[i] > 0), key=sections.__getitem__
        )
        if candidates:
            section_index = {
                "first": candidates[0],
                "last": candidates[-1],
                "largest_overlap": max(candidates, key=overlaps.get),
            }[rule]
            counts[section_index] += 1
            num_crossing += overlaps[section_index] < end - start
    return len(spans), num_crossing, len(spans) - sum(counts), counts


def lines_as_sections(text):
    boundaries = [
        -1,
        *(pos for pos, char in enumerate(text) if char == "\n"),
        len(text),
    ]
    return [(left + 1, right) for left, right in zip(boundaries, boundaries[1:])]


@pytest.mark.parametrize(
    "rule, counts", [("first", [2, 1]), ("last", [1, 2]), ("largest_overlap", [1, 2])]
)
def test_token_crossing_section_boundary_follows_allocation_rule(
    spark, byte_tokenizer, rule, counts
):
    docs_df = spark.createDataFrame(
        [(1, "Hello w", None, "orld again")],
        "doc_id long, a string, b string, text string",
    )
    counts_df = count_tokens(
        field_sections(docs_df, ["a", "b", "text"], separator=""), byte_tokenizer, rule
    )
    assert tuple(counts_df.first()) == (1, 3, 1, 0, [counts[0], 0, counts[1]])


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_counts_match_brute_force_on_random_sections(spark, byte_tokenizer, rule):
    rng = random.Random(6)
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    rows = []
    for doc_id in range(200):
        text = (
            generate_prose(rng, 20)
            .replace("ka", "😀")
            .replace("lo", "漢字")
            .replace("fi", "  ")
        )
        boundaries = sorted(rng.choices(range(len(text) + 1), k=30))
        rows.append(
            (
                doc_id,
                text,
                rng.sample(list(zip(boundaries, boundaries[1:])), rng.randint(0, 25)),
            )
        )
    expected = [
        (doc_id, *brute_force_token_counts(tokenizer, text, sections, rule))
        for doc_id, text, sections in rows
    ]
    assert_same_rows(
        count_tokens(
            spark.createDataFrame(rows, SECTIONED_SCHEMA), byte_tokenizer, rule
        ).collect(),
        expected,
    )


def test_handles_null_and_malformed_sections(spark, byte_tokenizer):
    text = "one two three four"
    rows = [
        (1, text, None),
        (2, text, [None, (None, 9), (7, 3), (3, 99), (-5, 7)]),
        (3, None, [(0, 4)]),
    ]
    expected = [(1, 4, 0, 4, []), (2, 4, 0, 0, [0, 0, 0, 2, 2]), (3, 0, 0, 0, [0])]
    sectioned_df = spark.createDataFrame(rows, SECTIONED_SCHEMA).coalesce(1)
    assert_same_rows(count_tokens(sectioned_df, byte_tokenizer).collect(), expected)


def test_counts_tokens_per_line_for_edge_cases_and_long_texts(
    spark, byte_tokenizer, no_documents
):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    expected = [
        (
            doc_id,
            *brute_force_token_counts(
                tokenizer, text, lines_as_sections(text), "first"
            ),
        )
        for doc_id, text in normalize_rows(EDGE_CASE_ROWS)
    ]
    expected.append((1, 300_000, 0, 100_000, [2] * 100_000 + [0]))
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "one two\n" * 100_000)])
    assert_same_rows(
        count_tokens(line_sections(docs_df), byte_tokenizer, "first").collect(),
        expected,
    )
    assert count_tokens(line_sections(no_documents), byte_tokenizer).count() == 0


def test_line_token_counts_matches_brute_force(spark, small_dir, byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            *brute_force_token_counts(
                tokenizer, text, lines_as_sections(text), "largest_overlap"
            ),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(queries.line_token_counts(spark, small_dir).collect(), expected)
