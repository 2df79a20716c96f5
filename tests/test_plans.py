"""Test the physical plan properties that keep the jobs efficient at scale."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shelfgap.operators.similarity import (
    SetIndex,
    Tuning,
    candidates,
    encoding,
    similar_pairs,
)
from shelfgap.plans.lake.gold import star_dashboard_cube
from shelfgap.plans.lake.listings import read_listings
from shelfgap.plans.lake.silver import build_silver, split_into_batches
from shelfgap.plans.lake.upkeep import bronze_duplicate_report
from shelfgap.plans.matching import title_pairs
from shelfgap.plans.matching.best import find_mutual_matches
from shelfgap.plans.matching.catalogs import read_markets
from shelfgap.plans.matching.refresh import LakeMatches
from shelfgap.plans.pricing.comparison import compare_prices
from shelfgap.plans.pricing.from_extracts import (
    extract_files_to_comparison,
    extracts_to_comparison,
)
from shelfgap.plans.pricing.gaps import (
    aggregate_gaps_by_segment,
    price_gap_by_brand,
    same_asin_price_gap,
)
from shelfgap.plans.pricing.spread import cheapest_seller
from tests.builders import (
    CATALOG_SCHEMA,
    make_df,
    make_listing,
    make_listings_df,
    make_market_dfs,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_schemas(plan) -> list[dict[str, str]]:
    """Return the column names and types of each shuffle in a physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_schemas(plan.initialPlan())
    schemas = [
        schema
        for i in range(plan.children().size())
        for schema in get_shuffle_schemas(plan.children().apply(i))
    ]
    if plan.nodeName() == "Exchange":
        schemas.append(
            {
                field.name(): field.dataType().simpleString()
                for field in plan.schema().fields()
            }
        )
    return schemas


@pytest.fixture
def shuffles_of(spark, configure, monkeypatch):
    """Disable auto-broadcast joins and return a helper listing the shuffle schemas of a result and all checkpoints."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )

    def collect_shuffle_schemas(result_df) -> list[dict[str, str]]:
        return [
            schema
            for df in (*checkpointed_dfs, result_df)
            for schema in get_shuffle_schemas(df._jdf.queryExecution().executedPlan())
        ]

    return collect_shuffle_schemas


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_scans_prune_unused_columns(spark, small_dir, plan_of):
    assert get_scanned_columns(plan_of(bronze_duplicate_report(spark, small_dir))) == {
        "listing_id",
        "ingestion_timestamp",
    }
    assert not get_scanned_columns(plan_of(cheapest_seller(spark, small_dir))) & {
        "asin",
        "rating",
        "delivery",
    }
    assert not get_scanned_columns(plan_of(same_asin_price_gap(spark, small_dir))) & {
        "product_url",
        "link",
        "source",
    }


def test_silver_load_pushes_down_filters_parses_once_and_shuffles_once(
    spark, small_dir, plan_of
):
    first_batch_df, _ = split_into_batches(
        read_listings(spark, small_dir), ["2026-04-01"]
    )
    plan = plan_of(build_silver(first_batch_df))
    [pushed_filters] = re.findall(r"PushedFilters: .*", plan)
    assert (
        "LessThan(ingestion_timestamp" in pushed_filters
        and "IsNotNull(title)" in pushed_filters
    )
    assert len([line for line in plan.splitlines() if "regexp_replace" in line]) == 1
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_search_avoids_pairwise_comparison_of_near_duplicates(spark, monkeypatch):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]

    def make_catalog_df(market: str):
        near_duplicates = [[*words[:12], f"{market}{i}"] for i in range(1500)]
        random_sets = [rng.sample(words, 8) for _ in range(3000)]
        return make_df(
            spark,
            enumerate(map(sorted, near_duplicates + random_sets)),
            "id bigint, tokens array<string>",
        )

    candidate_dfs = []
    original_scored = candidates.scored
    monkeypatch.setattr(
        candidates, "scored", lambda df: candidate_dfs.append(df) or original_scored(df)
    )
    matches_df = SetIndex(make_catalog_df("us"), 0.15).nearest(make_catalog_df("ksa"))

    is_near_duplicate = F.col("id") < 1500
    assert matches_df.where(is_near_duplicate).select(
        "partner_id", "score"
    ).distinct().collect() == [(0, 12 / 14)]
    assert sum(df.where(is_near_duplicate).count() for df in candidate_dfs) < 1500 * 20


def make_token_sets_df(spark, token_sets):
    return make_df(
        spark, enumerate(map(sorted, token_sets)), "id bigint, tokens array<string>"
    )


def test_comparison_count_grows_subquadratically_for_long_titles(spark, monkeypatch):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(600)]
    comparison_counts = []
    original_pairs = candidates.Paths.pairs

    def count_comparisons(paths, *args):
        count_dfs = (df.groupBy("path").count() for df in (paths.probes, paths.holders))
        path_counts_df = (
            next(count_dfs).toDF("path", "probes").join(next(count_dfs), "path")
        )
        comparison_counts[-1] += path_counts_df.agg(
            F.zeroifnull(F.sum(F.col("probes") * F.col("count")))
        ).first()[0]
        return original_pairs(paths, *args)

    monkeypatch.setattr(candidates.Paths, "pairs", count_comparisons)
    for num_titles in (1000, 4000):
        comparison_counts.append(0)
        us_df, ksa_df = (
            make_token_sets_df(
                spark, [rng.sample(words, 20) for _ in range(num_titles)]
            )
            for _ in range(2)
        )
        SetIndex(us_df, 0.15, tuning=Tuning(rare_holders=4, direct_rows=32)).nearest(
            ksa_df
        )
    assert (
        comparison_counts[1] < 4**1.5 * comparison_counts[0]
        and comparison_counts[1] < 4000 * 1000
    )


def test_search_emits_only_top_ranked_candidates_on_ties(spark, monkeypatch):
    candidate_dfs = []
    original_scored = candidates.scored
    monkeypatch.setattr(
        candidates, "scored", lambda df: candidate_dfs.append(df) or original_scored(df)
    )
    us_df = make_token_sets_df(
        spark,
        [
            ["smart", "tv", f"a{i % 10}", f"b{i // 10 % 10}", f"c{i // 100}"]
            for i in range(1000)
        ],
    )
    ksa_df = make_token_sets_df(
        spark, [["smart", "tv", f"code{i}"] for i in range(200)]
    )
    matches_df = SetIndex(us_df, 0.15, keep=3).nearest(ksa_df)
    assert sorted(matches_df.groupBy("rank", "partner_id").count().collect()) == [
        (1, 0, 200),
        (2, 1, 200),
        (3, 2, 200),
    ]
    assert sum(df.count() for df in candidate_dfs) <= 200 * 10


def test_match_refresh_shuffles_numeric_set_ids_instead_of_token_arrays(
    spark, tmp_path, shuffles_of
):
    matches = LakeMatches(spark, str(tmp_path))
    matches.refresh(
        make_listings_df(
            spark,
            make_listing(1, "red lamp", "75", 1),
            make_listing(2, "red desk lamp", "$10", 1),
        ),
        1,
    )
    shuffle_schemas = shuffles_of(matches.current.read())
    assert not any("array<string>" in schema.values() for schema in shuffle_schemas)
    assert [
        schema["id"] for schema in shuffle_schemas if "common_weight" in schema
    ] == ["bigint"]


def test_search_groups_each_input_by_tokens_once(spark, plan_of, monkeypatch):
    token_set_dfs = []
    original_set_tasks = encoding.set_tasks
    monkeypatch.setattr(
        encoding,
        "set_tasks",
        lambda df: token_set_dfs.append(df) or original_set_tasks(df),
    )
    SetIndex(make_token_sets_df(spark, [["red", "lamp"]]), 0.15).nearest(
        make_token_sets_df(spark, [["lamp"]])
    )
    assert len(token_set_dfs) == 2 and not any(
        "Exchange" in plan_of(df) for df in token_set_dfs
    )


def test_posting_list_truncation_ranks_only_common_token_postings(spark, monkeypatch):
    ranked_dfs = []
    original_top_per_key = candidates.top_per_key
    monkeypatch.setattr(
        candidates,
        "top_per_key",
        lambda df, *args: ranked_dfs.append(df) or original_top_per_key(df, *args),
    )
    token_sets_df = make_token_sets_df(spark, [["lamp", f"code{i}"] for i in range(5)])
    vocabulary = encoding.Vocabulary(token_sets_df, Tuning(rare_holders=4))
    postings_df = candidates.truncated_posting_lists(
        candidates.with_min_score(vocabulary.encode(token_sets_df), 0.15),
        vocabulary,
        seeds=2,
    )
    expected = [*((f"code{i}", i) for i in range(5)), ("lamp", 0), ("lamp", 1)]
    assert sorted(postings_df.select("token", "partner_id").collect()) == expected
    assert {row.token for df in ranked_dfs for row in df.collect()} == {"lamp"}


def test_each_similar_pair_is_generated_once(spark, monkeypatch):
    shared_tokens = [f"w{i}" for i in range(12)]
    candidate_dfs = []
    original_scored = candidates.scored
    monkeypatch.setattr(
        candidates, "scored", lambda df: candidate_dfs.append(df) or original_scored(df)
    )
    left_df, right_df = (
        make_token_sets_df(spark, [[*shared_tokens, f"{side}{i}"] for i in range(100)])
        for side in "ab"
    )
    assert (
        similar_pairs(left_df, right_df, 0.6).count()
        == sum(df.count() for df in candidate_dfs)
        == 10_000
    )


def test_one_to_one_matching_avoids_pair_explosion_on_common_tokens(spark, monkeypatch):
    candidate_dfs = []
    original_greedy_assignment = title_pairs.greedy_assignment
    monkeypatch.setattr(
        title_pairs,
        "greedy_assignment",
        lambda *dfs: candidate_dfs.append(dfs[0]) or original_greedy_assignment(*dfs),
    )
    rows = [
        (market, id_offset + i, ["black", "inch", f"model{i}", "smart", "tv"])
        for market, id_offset in (("KSA", 0), ("US", 1000))
        for i in range(400)
    ]
    matches_df = title_pairs.match_one_to_one(
        make_df(spark, rows, "market string, id bigint, tokens array<string>")
    )
    assert sorted(matches_df.collect()) == [(i, 1000 + i, 1.0) for i in range(400)]
    assert candidate_dfs[0].count() <= len(rows)


def test_brand_gaps_avoid_shuffling_titles_and_match_price_comparison_on_edge_cases(
    spark, tmp_path, shuffles_of
):
    ksa = [
        (1, "Samsung Galaxy phone", "750"),
        (1, "Samsung Galaxy phone", "750"),
        (2, "Samsung phone", "187.5"),
    ]
    ksa += [
        (3, "Samsung phone", "0"),
        (4, "Samsung phone", None),
        (5, None, "9"),
        (6, "", "9"),
        (7, "red lamp", "75"),
    ]
    us = [(11, "Samsung Galaxy phone", "$100"), (12, "lamp", "$10"), (13, None, "$1")]
    rows = [
        (row_id, market, *row)
        for market, products in (("KSA", ksa), ("US", us))
        for row_id, *row in products
    ]
    make_df(spark, rows, CATALOG_SCHEMA).write.parquet(
        str(tmp_path / "market_catalog.parquet")
    )

    gaps_df = price_gap_by_brand(spark, str(tmp_path))
    assert not any(
        "title" in name for schema in shuffles_of(gaps_df) for name in schema
    )
    actual = sorted(gaps_df.collect())
    assert [(row.brand, *row[2:]) for row in actual] == [
        ("Other", 1, 1, 0, 2.0, 2.0),
        ("Samsung", 3, 2, 1, 2.0, 1.5),
    ]
    assert (
        sorted(
            aggregate_gaps_by_segment(
                compare_prices(*read_markets(spark, str(tmp_path)))
            ).collect()
        )
        == actual
    )


def test_mutual_matches_encode_each_market_and_pair_rare_tokens_once(
    spark, shuffles_of
):
    pairs_df = find_mutual_matches(
        *make_market_dfs(spark, [("red lamp", "75")], [("red desk lamp", "$10")])
    )
    shuffle_schemas = shuffles_of(pairs_df.select("id", "partner_id", "score"))
    assert sum("tokens" in schema for schema in shuffle_schemas) == 4
    assert sum("common_weight" in schema for schema in shuffle_schemas) == 1


def test_dashboard_cube_plan_has_no_joins(spark, small_dir, plan_of):
    assert "Join" not in plan_of(star_dashboard_cube(spark, small_dir))


@pytest.mark.parametrize("job", [extracts_to_comparison, extract_files_to_comparison])
def test_no_global_sort_before_matching(spark, small_dir, plan_of, monkeypatch, job):
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    job(spark, small_dir)
    assert checkpointed_dfs and not any(
        "rangepartitioning" in plan_of(df) for df in checkpointed_dfs
    )
