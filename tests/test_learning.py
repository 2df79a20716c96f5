"""Evaluate the trained models on held-out rows against the baselines they replace."""

import math
import random
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfgap.plans.learning import (
    device_category,
    match_decision,
    price_estimate,
    price_tiers,
    segments,
    translations,
)
from shelfgap.plans.learning.cross_fit import cross_fit
from shelfgap.plans.matching.catalogs import read_products
from shelfgap.plans.matching.scoring import pair_similarity, read_reviews
from shelfgap.sources.stored import StoredTable
from shelfgap.sources.tables import read_table
from tests.builders import make_df, make_listing, make_listings_df


@dataclass
class MemorizingModel:
    titles: list[str]

    def predict(self, df):
        return df.withColumn("seen", F.col("title").isin(self.titles))

    def save(self, location):
        assert len(set(self.titles)) == 20


def test_cross_fit_does_not_leak_titles_across_folds(spark):
    df = make_df(spark, [(f"title {i % 20}",) for i in range(100)], "title string")
    predictions_df = cross_fit(
        df,
        lambda train_df: MemorizingModel([row.title for row in train_df.collect()]),
        ["title"],
        "unused",
    )
    assert [row.seen for row in predictions_df.collect()] == [False] * 100


def test_category_model_beats_majority_class_baseline(spark, data_dir, tmp_path):
    devices_df = read_table(spark, data_dir, "device_products")
    pdf = device_category.learn_categories(devices_df, str(tmp_path)).toPandas()
    baseline_accuracy = pdf.groupby(["market", "device_category"]).size().groupby(
        "market"
    ).max().sum() / len(pdf)
    assert len(pdf) == devices_df.dropna(subset="title").count()
    assert (
        pdf.predicted_category == pdf.device_category
    ).mean() >= baseline_accuracy + 0.3
    assert set(zip(pdf.market, pdf.predicted_category)) <= set(
        zip(pdf.market, pdf.device_category)
    )

    unseen_df = make_df(
        spark,
        [("US", "Acme OLED Smart TV"), ("KSA", "تلفزيون ذكي OLED")],
        "market string, title string",
    )
    predictions_df = device_category.CategoryModel.load(
        spark, f"{tmp_path}/model"
    ).predict(unseen_df)
    assert {row.market: row.predicted_category for row in predictions_df.collect()} == {
        "US": "tvs",
        "KSA": "smart_tvs",
    }


def test_single_row_is_assigned_a_category_from_its_market(spark, tmp_path):
    schema = "row_id bigint, market string, device_category string, title string"
    devices_df = make_df(spark, [(1, "UK", "radios", "")], schema)
    assert (
        device_category.learn_categories(devices_df, str(tmp_path))
        .first()
        .predicted_category
        == "radios"
    )


def test_category_model_stores_only_observed_words(spark):
    rows = [
        ("US", "tvs", "oled tv"),
        ("US", "phones", "oled phone"),
        ("KSA", "radios", "tv radio"),
    ]
    devices_df = make_df(
        spark, rows, "market string, device_category string, title string"
    )
    model = device_category.CategoryModel.train(
        devices_df, device_category.build_label_index(devices_df), features=2**31 - 1
    )
    assert model.words.count() == 5
    assert [row.prior for row in model.classes.collect()] == pytest.approx(
        [math.log(2.1)] * 3
    )
    assert sorted(
        model.predict(devices_df)
        .select("market", "predicted_category", "title")
        .collect()
    ) == sorted(rows)


def test_price_model_beats_market_median_baseline(spark, data_dir, tmp_path):
    pdf = price_estimate.learn_prices(
        read_products(spark, data_dir), str(tmp_path)
    ).toPandas()
    predictions = pdf.estimated_price, pdf.groupby("market").listed_price.transform(
        "median"
    )
    model_error, baseline_error = (
        np.log(predicted / pdf.listed_price).abs().median() for predicted in predictions
    )
    assert model_error <= 0.7 * baseline_error
    assert pdf.estimated_price.between(0, math.inf, inclusive="neither").all()

    products = [
        ("US", "Apple MacBook Pro Laptop 1TB"),
        ("US", "Charging Cable"),
        ("UK", None),
    ]
    unseen_df = make_df(spark, products, "market string, title string")
    laptop, cable, unknown = (
        price_estimate.PriceModel.load(f"{tmp_path}/model").predict(unseen_df).collect()
    )
    assert (
        laptop.estimated_price > 3 * cable.estimated_price
        and unknown.estimated_price > 0
    )


def test_price_model_learns_rare_words_and_is_robust_to_outliers(spark):
    rng = random.Random(3)
    common_words = [f"word{i}" for i in range(600)]
    rows = [
        (
            "US",
            " ".join(rng.sample(common_words, 8)),
            rng.lognormvariate(math.log(100), 0.1),
        )
        for _ in range(3000)
    ]
    rows += (
        [("US", "platinum", 2000.0)] * 8
        + [("US", "basic", 100.0)] * 7
        + [("US", "basic", 1e-9)]
    )
    products_df = make_df(
        spark, rows, "market string, title string, listed_price double"
    )
    model = price_estimate.PriceModel.train(products_df)
    estimates = dict(
        model.predict(products_df).select("title", "estimated_price").collect()
    )
    assert estimates["platinum"] > 500 and estimates["basic"] == pytest.approx(
        100, rel=0.1
    )


def test_words_outside_feature_vector_affect_price_estimates(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(price_estimate, "VECTOR_WORDS", 4)
    rng = random.Random(5)
    rows = [
        ("US", f"tv size{i % 2}", rng.lognormvariate(math.log(100), 0.1))
        for i in range(400)
    ]
    rows += (
        [("US", "platinum edition", 2000.0)] * 8
        + [("US", "basic", 100.0)] * 7
        + [("US", "basic", 1e-9)]
    )
    rows += [
        ("US", f"code{i}", rng.lognormvariate(math.log(100), 0.1)) for i in range(100)
    ]
    products_df = make_df(
        spark, rows, "market string, title string, listed_price double"
    )
    price_estimate.PriceModel.train(products_df).save(f"{tmp_path}/model")
    model = price_estimate.PriceModel.load(f"{tmp_path}/model")
    assert (model.stages.stages[-1].numFeatures, model.rare_words.count()) == (4, 103)
    estimates = dict(
        model.predict(products_df).select("title", "estimated_price").collect()
    )
    assert estimates["platinum edition"] > 1000 and estimates["basic"] == pytest.approx(
        100, rel=0.1
    )


def test_num_features_scales_with_vocabulary_size(spark):
    titles_df = spark.range(50_000).select(F.concat(F.lit("word"), "id").alias("title"))
    assert device_category.estimate_num_features(titles_df) > 50_000 * 10


def test_prices_are_estimated_without_any_listed_prices(spark, tmp_path):
    schema = "id bigint, market string, title string, price double"
    products_df = make_df(spark, [(1, "US", None, 0.0), (2, "US", "TV", None)], schema)
    estimates_df = price_estimate.learn_prices(products_df, str(tmp_path))
    assert [row.estimated_price for row in estimates_df.collect()] == [1, 1]


def test_match_model_beats_fixed_threshold_baseline(spark, data_dir, tmp_path):
    scored_df = match_decision.learn_decisions(
        read_reviews(spark, data_dir), str(tmp_path)
    )
    pdf = scored_df.join(pair_similarity(spark, data_dir), "review_id").toPandas()
    labelled_pdf = pdf.dropna(subset="same_product")
    predictions = labelled_pdf.predicted_same, labelled_pdf.score >= 0.15
    model_errors, baseline_errors = (
        (predicted != labelled_pdf.same_product).sum() for predicted in predictions
    )
    assert model_errors <= 0.75 * baseline_errors
    assert pdf.match_probability.between(0, 1).all()

    title = "Acme Zorbalux AB1234C Laptop 512GB"
    unseen_df = make_df(
        spark,
        [
            (title, title, "3750", "1000"),
            (title, "Other XY99Z Cable 2 Pack", "3750", "5"),
        ],
        "ksa_title string, us_title string, ksa_price string, us_price string",
    )
    decisions_df = match_decision.MatchModel.load(f"{tmp_path}/model").predict(
        match_decision.with_features(unseen_df)
    )
    assert [row.predicted_same for row in decisions_df.collect()] == [True, False]


def spread(*tiers: list[float]) -> float:
    return sum(np.log(prices).var() * len(prices) for prices in tiers)


def test_price_tiers_minimize_within_tier_variance(spark, tmp_path):
    rng = random.Random(1)
    prices_by_category = {
        "many": sorted(10 + round(rng.lognormvariate(6, 1.5)) for _ in range(90)),
        "outlier": [100, 101, 102, 500, 501, 1e12],
        "misread": [100, *[100.1] * 20, *[102] * 20, 1e12],
        "hidden": [100, *[100.1] * 30, *[102] * 30, 107, 1e12],
        "close": [100, 100.001, 100.001, 90_000],
        "two": [10, 10, 20],
        "one": [50, 50],
    }
    rows = [
        ("t", "US", category, float(price))
        for category, prices in prices_by_category.items()
        for price in [9.99, *prices]
    ]
    silver_df = make_df(
        spark,
        rows,
        "product_title string, market string, category string, product_price double",
    )
    tiered_pdf = (
        price_tiers.learn_tiers(silver_df, str(tmp_path))
        .toPandas()
        .sort_values("product_price")
    )

    for category, prices in prices_by_category.items():
        tiers = (
            tiered_pdf[tiered_pdf.category == category]
            .groupby("tier")
            .product_price.agg(list)
        )
        assert list(tiers.index) == [1, 2, 3][: len(set(prices))]
        assert tiers.sum() == prices
        split_points = combinations(range(1, len(prices)), 2)
        min_cost = min(
            (spread(prices[:a], prices[a:b], prices[b:]) for a, b in split_points),
            default=0,
        )
        assert spread(*tiers) == pytest.approx(min_cost, rel=1e-6)
    assert StoredTable(spark, str(tmp_path)).read().count() == len(prices_by_category)


def test_known_translations_are_recovered(spark, data_dir):
    expected = {
        "أسود": "black",
        "أبيض": "white",
        "أزرق": "blue",
        "ذهبي": "gold",
        "لينوفو": "lenovo",
        "ماكس": "max",
    }
    learned = {
        row.term: row.translation
        for row in translations.learned_term_translations(spark, data_dir).collect()
    }
    assert {term: learned.get(term) for term in expected} == expected
    assert "سامسونج" not in learned


def test_learned_translations_raise_match_scores_more_than_non_match_scores(
    spark, data_dir
):
    rows = {
        row.same_product: row
        for row in translations.learned_translation_gain(spark, data_dir).collect()
    }
    score_gain = {
        label: row.avg_score_after - row.avg_score_before for label, row in rows.items()
    }
    assert score_gain[True] > max(score_gain[False], 0)
    assert (
        sum(row.pairs for row in rows.values()) == read_reviews(spark, data_dir).count()
    )


def test_segmentation_separates_product_types_without_dropping_titles(spark):
    rng = random.Random(2)
    base_titles = ["watch strap gps", "monitor curved 144hz", "kettle steel cordless"]
    titles = [
        f"{base_title} {rng.choice(['red', 'blue', 'gray'])} m{i}"
        for i, base_title in enumerate(base_titles * 30)
    ]
    history_df = make_listings_df(
        spark,
        *(
            make_listing(1, title, "9", 0)
            for title in [*titles, "?", "Laptop red", None]
        ),
    )
    assignments_df = segments.assign_segments(
        segments.get_uncategorized_titles(history_df)
    )
    summaries = segments.describe_segments(assignments_df).collect()
    assert {(frozenset(row.keywords.split()[:3]), row.titles) for row in summaries} == {
        (frozenset(), 1),
        *((frozenset(base_title.split()), 30) for base_title in base_titles),
    }


def test_plan_size_estimates_do_not_compound_across_segmentation_iterations(
    spark, monkeypatch
):
    size_estimates = []
    original_nearest_segments = segments._nearest_segments

    def record_size_estimate(assignments_df, titles_df):
        size_estimates.append(
            int(
                str(
                    assignments_df._jdf.queryExecution()
                    .optimizedPlan()
                    .stats()
                    .sizeInBytes()
                )
            )
        )
        return original_nearest_segments(assignments_df, titles_df)

    monkeypatch.setattr(segments, "_nearest_segments", record_size_estimate)
    monkeypatch.setattr(segments, "SETTLED", -1)
    monkeypatch.setattr(segments, "MOST_PASSES", 2)
    titles = [(i, [f"kind{i % 3}", f"colour{i % 5}"]) for i in range(30)]
    segments.assign_segments(make_df(spark, titles, "id bigint, words array<string>"))
    assert len(size_estimates) == 2 and max(size_estimates) < 1 << 20


def test_segmentation_finds_small_clusters_and_groups_titles_across_languages(spark):
    rng = random.Random(4)
    fillers = [f"{i}filler" for i in range(288)]
    rows = [
        (None, f"monitor curved {' '.join(rng.sample(fillers, 2))}")
        for _ in range(2500)
    ]
    rows += [(None, f"kettle cordless whistling m{i}") for i in range(5)]
    rows += [
        (f"N{i}", f"{term} q{i}")
        for i in range(100, 130)
        for term in ("notebook", "حاسوب")
    ]
    rows += [(None, "حاسوب رفيع")]
    history_df = make_listings_df(
        spark, *(make_listing(1, title, "9", 0, asin=asin) for asin, title in rows)
    )
    summaries = segments.describe_segments(
        segments.assign_segments(segments.get_uncategorized_titles(history_df))
    ).collect()
    by_keyword = {row.keywords.split()[0]: row for row in summaries}
    assert (
        by_keyword["cordless"].keywords.split()[:3],
        by_keyword["cordless"].titles,
    ) == (
        ["cordless", "kettle", "whistling"],
        5,
    )
    assert by_keyword["notebook"].titles == 61
