import math
import random
from collections import Counter

import numpy as np
import pytest
import regex

from shelfgap.llm import bm25, queries
from shelfgap.llm.ragged import Ragged
from shelfgap.llm.wand import ShardSearcher
from shelfgap.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    normalize_rows,
    generate_prose,
)


def extract_terms(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())


def brute_force_bm25(rows, query_rows, k):
    term_freqs = [Counter(extract_terms(text)) for _, text in rows]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    mean_length = sum(tf.total() for tf in term_freqs) / len(rows)
    idf = {
        term: math.log1p((len(rows) - count + 0.5) / (count + 0.5))
        for term, count in doc_freqs.items()
    }

    def score(terms, tf):
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        return math.fsum(
            idf[term] * 2.2 * tf[term] / (tf[term] + length_norm)
            for term in terms & tf.keys()
        )

    for query_id in sorted(dict(query_rows)):
        terms = {
            term
            for row_id, text in query_rows
            if row_id == query_id
            for term in extract_terms(text)
        }
        ranking = sorted(
            (-score(terms, tf), doc_id) for (doc_id, _), tf in zip(rows, term_freqs)
        )
        yield from (
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranking[:k], 1)
            if neg_score
        )


def assert_same_ranking(result_df, expected):
    actual, expected = sorted(result_df.collect()), list(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-7
    )


def test_pruning_skips_most_documents_without_changing_results():
    rng = np.random.default_rng(20)
    term_probs = np.minimum(0.9, 4 / np.arange(1, 201))[:, None]
    impacts = np.ceil(rng.integers(1, 4, (200, 20_000)) * -np.log(term_probs)) * (
        rng.random((200, 20_000)) < term_probs
    )
    postings = Ragged.of_lengths(impacts.nonzero()[1], (impacts > 0).sum(axis=1))
    ids = rng.permutation(20_000)
    searcher = ShardSearcher(postings, impacts[impacts > 0], ids)
    num_matches = 0
    for size in (0, 1, 2, 5, 30, 120) * 5:
        terms = rng.choice(200, size, replace=False)
        scores = impacts[terms].sum(axis=0)
        top_k = [doc for doc in np.lexsort((ids, -scores))[:10] if scores[doc]]
        assert np.array_equal(searcher.search(terms, 10), (ids[top_k], scores[top_k]))
        num_matches += np.count_nonzero(scores)
    assert searcher.fully_scored < num_matches / 5


def test_search_matches_brute_force_across_shards_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(bm25, "MERGE_FAN_IN", 4)
    rng = random.Random(21)
    rows = [
        (
            doc_id,
            (
                generate_prose(rng, rng.randint(5, 80))
                if doc_id % 3
                else "Tied copies: ka, lo"
            ),
        )
        for doc_id in range(300)
    ]
    rows += [(300, generate_prose(rng, 200_000) + " needle"), *EDGE_CASE_ROWS]
    query_rows = [
        *rows[::40],
        (1001, "NEEDLE!"),
        (1002, "unheard of"),
        (1003, "漢字"),
        *EDGE_CASE_ROWS[:-1],
    ]
    index = materialize(
        bm25.build_index(make_documents_df(spark, rows), shard_bytes=10_000)
    )
    assert index.count() > 10
    result_df = bm25.search(
        index, make_documents_df(spark, query_rows), k=5, block_terms=100
    )
    assert_same_ranking(
        result_df, brute_force_bm25(normalize_rows(rows), normalize_rows(query_rows), 5)
    )


def test_empty_index_or_queries_return_no_results(spark, no_documents):
    single_doc_df = make_documents_df(spark, [(1, "word")])
    assert bm25.search(bm25.build_index(no_documents), single_doc_df).count() == 0
    assert bm25.search(bm25.build_index(single_doc_df), no_documents).count() == 0


def test_similar_documents_matches_brute_force(spark, data_dir, standard_texts):
    rows = list(standard_texts.items())
    expected = brute_force_bm25(rows, [row for row in rows if row[0] % 100 == 0], 10)
    assert_same_ranking(queries.similar_documents(spark, data_dir), expected)
