"""Test the similarity operators against brute-force results, using tunings that exercise each execution strategy."""

import random

import pytest

from shelfgap.operators import joins
from shelfgap.operators.similarity import (
    SetIndex,
    Tuning,
    similar_groups,
    similar_pairs,
    similarity_clusters,
    tiles,
)
from shelfgap.plans.matching.best import find_mutual_matches
from shelfgap.plans.matching.catalogs import prepare_products, split_markets
from tests import brute_force
from tests.builders import CATALOG_SCHEMA, make_df
from tests.compare import assert_same_rows

WORDS = [f"w{i}" for i in range(150)]

MIXED_TUNING = Tuning(rare_holders=4, direct_rows=16)

TUNINGS = {
    "default": Tuning(),
    "mixed": MIXED_TUNING,
    "all rare": Tuning(rare_holders=1000),
    "short paths": Tuning(rare_holders=1),
    "long paths": Tuning(rare_holders=1, direct_rows=5),
}

parametrize_tunings = pytest.mark.parametrize("tuning", TUNINGS.values(), ids=TUNINGS)


def generate_token_sets(seed: int, first_id: int) -> dict[int, frozenset[str]]:
    """Generate small sets of Zipf-distributed tokens, plus duplicates, near-duplicates, large sets and empty sets."""
    rng = random.Random(seed)
    frequencies = [1 / rank for rank in range(1, len(WORDS) + 1)]
    token_sets = [
        rng.choices(WORDS, frequencies, k=rng.randint(1, 11)) for _ in range(220)
    ]
    token_sets += [
        [*WORDS[:6], rng.choice(WORDS), f"code{seed}x{i}"] for i in range(30)
    ]
    token_sets += (
        [rng.sample(WORDS, 100) for _ in range(3)]
        + [[], [], [f"alone{seed}"]]
        + rng.choices(token_sets[:10], k=30)
    )
    rng.shuffle(token_sets)
    return dict(enumerate(map(frozenset, token_sets), first_id))


QUERIES = generate_token_sets(1, -100)
CATALOG = generate_token_sets(2, 50)


def make_token_sets_df(spark, token_sets):
    return make_df(
        spark,
        [(set_id, sorted(tokens)) for set_id, tokens in token_sets.items()],
        "id bigint, tokens array<string>",
    )


def collect_partners(index, queries_df, **options):
    matches = (
        index.nearest(queries_df, **options)
        .select("id", "partner_id", "shared", "score", "rank")
        .collect()
    )
    assert {row.id for row in matches} == {row.id for row in queries_df.collect()}
    return [tuple(row) for row in matches if row.partner_id is not None]


@parametrize_tunings
def test_nearest_matches_brute_force(spark, tuning):
    index = SetIndex(make_token_sets_df(spark, CATALOG), 0.15, tuning=tuning)
    expected = brute_force.rank_best_partners(
        brute_force.score_pairs(QUERIES, CATALOG, 0.15), 1
    )
    assert_same_rows(
        collect_partners(index, make_token_sets_df(spark, QUERIES)), expected
    )


@pytest.mark.parametrize("threshold, keep", [(0.15, 3), (0.0, 1), (0.5, 2)])
def test_nearest_respects_threshold_and_top_k(spark, threshold, keep):
    index = SetIndex(
        make_token_sets_df(spark, CATALOG), threshold, keep, tuning=MIXED_TUNING
    )
    expected = brute_force.rank_best_partners(
        brute_force.score_pairs(QUERIES, CATALOG, threshold), keep
    )
    assert_same_rows(
        collect_partners(index, make_token_sets_df(spark, QUERIES)), expected
    )


@pytest.mark.parametrize(
    "tuning, keep", [(Tuning(), 1), (MIXED_TUNING, 1), (TUNINGS["short paths"], 2)]
)
def test_mutual_nearest_matches_brute_force(spark, tuning, keep):
    index = SetIndex(make_token_sets_df(spark, CATALOG), 0.15, keep, tuning=tuning)
    forward, backward = (
        brute_force.rank_best_partners(brute_force.score_pairs(*sides, 0.15), keep)
        for sides in ((QUERIES, CATALOG), (CATALOG, QUERIES))
    )
    reverse_pairs = {(query_id, catalog_id) for catalog_id, query_id, *_ in backward}
    expected = [pair for pair in forward if pair[:2] in reverse_pairs]
    assert_same_rows(
        collect_partners(index, make_token_sets_df(spark, QUERIES), mutual=True),
        expected,
    )


@pytest.mark.parametrize("heaviest", [9, 200])
def test_weighted_nearest_matches_brute_force(spark, heaviest):
    rng = random.Random(3)
    weights = {word: rng.randint(1, heaviest) for word in WORDS[1:]}
    weights_df = make_df(spark, weights.items(), "token string, weight int")
    index = SetIndex(
        make_token_sets_df(spark, CATALOG),
        0.15,
        weights=weights_df,
        tuning=MIXED_TUNING,
    )
    expected = brute_force.rank_best_partners(
        brute_force.score_pairs(QUERIES, CATALOG, 0.15, weights), 1
    )
    assert_same_rows(
        collect_partners(index, make_token_sets_df(spark, QUERIES)), expected
    )


def test_tiling_large_paths_preserves_nearest_matches(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 16)
    monkeypatch.setattr(tiles, "SHARED_TILE_ROWS", 16)
    index = SetIndex(
        make_token_sets_df(spark, CATALOG), 0.15, keep=3, tuning=Tuning(rare_holders=1)
    )
    expected = brute_force.rank_best_partners(
        brute_force.score_pairs(QUERIES, CATALOG, 0.15), 3
    )
    assert_same_rows(
        collect_partners(index, make_token_sets_df(spark, QUERIES)), expected
    )


def test_approximate_search_preserves_strong_matches_and_exact_scores(spark):
    matches = collect_partners(
        SetIndex(
            make_token_sets_df(spark, CATALOG),
            0.15,
            exact_from=0.5,
            tuning=MIXED_TUNING,
        ),
        make_token_sets_df(spark, QUERIES),
    )
    pairs = brute_force.score_pairs(QUERIES, CATALOG, 0.15)
    assert {pair[:4] for pair in matches} <= set(pairs)
    assert {
        pair for pair in brute_force.rank_best_partners(pairs, 1) if pair[3] >= 0.5
    } <= set(matches)


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_materialized_index_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    index = SetIndex(
        make_token_sets_df(spark, CATALOG), 0.15, tuning=MIXED_TUNING
    ).materialized()
    expected = brute_force.rank_best_partners(
        brute_force.score_pairs(QUERIES, CATALOG, 0.15), 1
    )
    assert_same_rows(
        collect_partners(index, make_token_sets_df(spark, QUERIES)), expected
    )


def test_very_large_sets_are_not_truncated(spark):
    codes = [f"code{i}" for i in range(90_000)]
    index = SetIndex(
        make_token_sets_df(spark, {**CATALOG, 0: {*WORDS, *codes[:60_000]}}), 0.15
    )
    [(_, partner_id, overlap, *_)] = collect_partners(
        index, make_token_sets_df(spark, {1: {*WORDS, *codes[30_000:]}})
    )
    assert (partner_id, overlap) == (0, len(WORDS) + 30_000)


def test_empty_catalog_returns_no_matches(spark):
    assert (
        collect_partners(
            SetIndex(make_token_sets_df(spark, {}), 0.15),
            make_token_sets_df(spark, QUERIES),
        )
        == []
    )


def test_nearest_handles_edge_case_tokens_and_ids(spark):
    # Synthetic data: tokens that naive string serialization would split, merge or drop.
    catalog = [
        ("u1", ["a b"]),
        ("u2", ["a", "b"]),
        ("u3", ['a","b']),
        ("u4", [""]),
        ("u5", ["\\\n", "جوال"]),
    ]
    catalog += [("u2", ["a", "b"]), ("u6", None), ("u7", []), ("u8", ["x", "y", "z"])]
    cases = [
        ("space", ["a b"], "u1"),
        ("twice", ["a", "b"], "u2"),
        ("twice", ["a", "b"], "u2"),
        (None, ["a", "b"], "u2"),
        ("quotes", ['a","b'], "u3"),
        ("blank", [""], "u4"),
        ("escapes", ["\\\n", "جوال"], "u5"),
        ("null", None, None),
        ("empty", [], None),
        (None, ["z"], None),
        ("clash", ["x"], None),
        ("clash", ["y"], None),
    ]
    index = SetIndex(make_df(spark, catalog, "id string, tokens array<string>"), 0.15)
    matches_df = index.nearest(
        make_df(spark, [case[:2] for case in cases], "id string, tokens array<string>")
    )
    assert matches_df.columns == [
        "id",
        "tokens",
        "partner_id",
        "shared",
        "score",
        "rank",
    ]
    assert sorted((row[:3] for row in matches_df.collect()), key=repr) == sorted(
        cases, key=repr
    )


@pytest.mark.parametrize(
    "odd_rows, expected",
    [
        (
            [
                (3, "KSA", "kettle"),
                (11, "US", "red lamp"),
                (5, "KSA", None),
                (13, "US", ""),
            ],
            [(1, 11), (3, 12), (3, 12)],
        ),
        ([(None, "KSA", "steel kettle"), (None, "US", "lamp red")], [(1, 11)]),
        ([(4, "KSA", "steel kettle"), (4, "KSA", "kettle lid")], [(1, 11)]),
    ],
    ids=["repeated and empty rows", "null ids", "two titles under one id"],
)
def test_mutual_matches_handle_edge_case_rows(spark, odd_rows, expected):
    rows = [(1, "KSA", "red lamp"), (2, "KSA", "Lamp, red"), (3, "KSA", "kettle")]
    rows += [(11, "US", "red lamp"), (12, "US", "steel kettle"), *odd_rows]
    pairs_df = find_mutual_matches(
        *split_markets(prepare_products(make_df(spark, rows, CATALOG_SCHEMA)))
    )
    assert sorted(pairs_df.select("id", "partner_id").collect()) == expected


@parametrize_tunings
def test_similar_pairs_match_brute_force(spark, tuning):
    pairs_df = similar_pairs(
        make_token_sets_df(spark, QUERIES),
        make_token_sets_df(spark, CATALOG),
        0.6,
        tuning,
    )
    expected = [
        (query_id, partner_id, score)
        for query_id, partner_id, _, score in brute_force.score_pairs(
            QUERIES, CATALOG, 0.6
        )
    ]
    assert any(score == 0.6 for *_, score in expected)
    assert_same_rows(pairs_df.select("id", "partner_id", "score").collect(), expected)


def test_tiling_large_paths_preserves_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 16)
    monkeypatch.setattr(tiles, "SHARED_TILE_ROWS", 16)
    pairs_df = similar_pairs(
        make_token_sets_df(spark, QUERIES),
        make_token_sets_df(spark, CATALOG),
        0.5,
        Tuning(rare_holders=1),
    )
    expected = [
        (query_id, partner_id, score)
        for query_id, partner_id, _, score in brute_force.score_pairs(
            QUERIES, CATALOG, 0.5
        )
    ]
    assert_same_rows(pairs_df.select("id", "partner_id", "score").collect(), expected)


def test_similar_groups_expand_to_exactly_the_similar_pairs(spark):
    catalog = generate_token_sets(2, 1000)
    group_pairs_df, members_df = similar_groups(
        make_token_sets_df(spark, QUERIES),
        make_token_sets_df(spark, catalog),
        0.5,
        rare_holders=8,
    )
    expanded_df = group_pairs_df.join(members_df, "group").join(
        members_df.toDF("partner_id", "partner_group"), "partner_group"
    )
    expected = [
        (query_id, partner_id, score)
        for query_id, partner_id, _, score in brute_force.score_pairs(
            QUERIES, catalog, 0.5
        )
    ]
    assert_same_rows(
        expanded_df.groupBy("id", "partner_id").max("score").collect(), expected
    )


@parametrize_tunings
def test_clusters_match_connected_components(spark, tuning):
    ids_by_cluster = {}
    for row in similarity_clusters(
        make_token_sets_df(spark, CATALOG), 0.7, tuning
    ).collect():
        ids_by_cluster.setdefault(row.cluster, []).append(row.id)
    edges = [
        *brute_force.score_pairs(CATALOG, CATALOG, 0.7),
        *((set_id, set_id) for set_id in CATALOG),
    ]
    assert sorted(map(sorted, ids_by_cluster.values())) == brute_force.components(edges)
