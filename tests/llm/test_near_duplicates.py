import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa

from shelfgap.llm import queries
from shelfgap.llm.bottom_k import SimilarityConfig, find_spanning_edges
from shelfgap.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_documents,
    make_documents_df,
    normalize_rows,
    words,
)


def brute_force_near_duplicates(rows):
    tokenized = [text.encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left, right), overlap in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        if 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = groups[rows[left][0]] | groups[rows[right][0]]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for pos in rng.sample(range(len(edited)), num_edits):
        edited[pos] = rng.choice(["changed", "altered"])
    return " ".join(edited)


def test_large_cluster_yields_spanning_edges_instead_of_all_pairs():
    rng = random.Random(15)
    original = words(rng, 200)
    texts = pa.array([apply_random_edits(rng, original, 1) for _ in range(300)])
    assert (
        len(
            find_spanning_edges(
                texts, np.arange(300), np.zeros(300), SimilarityConfig()
            )
        )
        == 299
    )


def test_pairs_match_at_similarity_threshold_but_not_below():
    for start in range(0, 200_000, 1000):
        texts = pa.array(
            [
                make_numbered_words(start + shift, start + shift + 354)
                for shift in (0, 50, -51)
            ]
        )
        assert find_spanning_edges(
            texts, np.arange(3), np.zeros(3), SimilarityConfig()
        ) == [(0, 1)]


def test_groups_match_brute_force_on_split_blocks_transitive_chains_and_edge_cases(
    spark,
):
    rng = random.Random(16)
    original = words(rng, 60)
    passage = " ".join(words(rng, 50))
    texts = [apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(150)]
    texts += [
        f"{passage} {' '.join(words(rng, rng.randint(4, 40)))}" for _ in range(100)
    ]
    texts += [make_numbered_words(start, start + 104) for start in range(0, 300, 10)]
    texts += [
        "Two words",
        "two\tWORDS ",
        "two words more",
        "É",
        "é",
        make_numbered_words(1000, 200_000),
        make_numbered_words(2000, 200_000),
    ]
    rows = [
        *enumerate(rng.sample(texts, len(texts))),
        *((doc_id, "many copies") for doc_id in range(500, 700)),
        *EDGE_CASE_ROWS,
    ]
    groups_df = near_duplicate_groups(make_documents_df(spark, rows), block_documents=8)
    assert_same_rows(
        groups_df.collect(), brute_force_near_duplicates(normalize_rows(rows))
    )


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (3, make_numbered_words(0, 100)),
        (2, make_numbered_words(1, 100)),
        (4, make_numbered_words(50, 150)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = make_documents_df(spark, rows)
    rows_by_text_desc = sorted(rows[1:], key=lambda row: row[1] or "", reverse=True)
    expected = {
        doc_id: text for doc_id, text in rows_by_text_desc if doc_id is not None
    }
    assert_documents(drop_near_duplicates(docs_df), docs_df, expected.items())


def test_near_duplicate_report_matches_brute_force(spark, data_dir, standard_texts):
    expected = brute_force_near_duplicates(list(standard_texts.items()))
    assert_same_rows(queries.near_duplicate_report(spark, data_dir).collect(), expected)
