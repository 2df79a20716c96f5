import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfgap.llm import quality, queries
from shelfgap.llm.text_statistics import text_statistics
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_documents,
    make_documents_df,
    normalize_rows,
    generate_prose,
    words,
)

LABELS = "doc_id long, quality int"


def generate_corrupted_text(rng):
    """Generate deliberately corrupted text to use as a low-quality example."""
    tokens = words(rng, rng.randint(40, 120))
    return rng.choice(
        [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            "### ".join(tokens),
            f"{tokens[0]} " * len(tokens),
        ]
    )


def generate_labelled_rows(seed, count):
    rng = random.Random(seed)
    return [
        (
            doc_id,
            (
                generate_prose(rng, rng.randint(40, 120))
                if doc_id % 4
                else generate_corrupted_text(rng)
            ),
        )
        for doc_id in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (3, 7),
        (5000, 0),
    ]
    stats_df = quality.document_statistics(
        make_documents_df(spark, generate_labelled_rows(10, 400))
    )
    return quality.fit_quality_model(stats_df, spark.createDataFrame(labels, LABELS))


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(11).normal(size=(20, 5))
    features = quality.FourierFeatures.draw(
        np.zeros(5), np.full(5, 2.0), 20_000, seed=0
    )(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert features @ features.T == pytest.approx(kernel, abs=0.04)


def test_isotonic_curve_pools_adjacent_violators():
    knots, positive_rates = quality.isotonic_curve(
        np.arange(4.0), np.array([1, 1, 3, 1]), np.array([0, 1, 1, 1])
    )
    assert (knots.tolist(), positive_rates.tolist()) == ([0, 1.75, 3], [0, 0.5, 1])


def test_distributed_fit_matches_local_ridge_regression(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 20)
    rows = generate_labelled_rows(12, 100)
    labels = [int(doc_id % 4 > 0) for doc_id in range(100)]
    stats_df = quality.document_statistics(make_documents_df(spark, rows))
    fitted_model = quality.fit_quality_model(
        stats_df, spark.createDataFrame(enumerate(labels), LABELS), 32, penalty=2
    )
    features = fitted_model.features(
        text_statistics(pa.array([text for _, text in rows]))
    )
    assert fitted_model.weights == pytest.approx(
        np.linalg.solve(features.T @ features + 2 * np.eye(33), features.T @ labels)
    )


def test_filter_drops_corrupted_text_and_keeps_prose_on_unseen_data(spark, model):
    rows = generate_labelled_rows(13, 200)
    docs_df = make_documents_df(spark, rows)
    assert_documents(
        quality.filter_by_quality(docs_df, model),
        docs_df,
        [row for row in rows if row[0] % 4],
    )


def test_reloaded_model_returns_same_scores(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded_model = quality.QualityModel.load(spark, f"{tmp_path}/model")
    stats_df = quality.document_statistics(
        make_documents_df(spark, generate_labelled_rows(27, 20))
    )
    before, after = zip(
        *stats_df.select(
            *(scorer.score(F.col("statistics")) for scorer in (model, loaded_model))
        ).collect()
    )
    assert len(set(before)) > 1 and after == before


def test_edge_cases_and_long_documents_are_scored_by_text_only(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_prose(random.Random(14), 500_000)),
        (2, "x" * 3_000_000),
    ]
    stats_df = quality.document_statistics(make_documents_df(spark, rows))
    scores = stats_df.select("doc_id", model.score(F.col("statistics"))).collect()
    assert sorted(doc_id for doc_id, _ in scores) == sorted(
        doc_id for doc_id, _ in normalize_rows(rows)
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[9001] == dict(scores)[9002]


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(9002, 0)], 0.0), ([(9002, 1), (9004, 1)], 1.0)]
)
def test_insufficient_labels_yield_constant_score(spark, labels, score):
    stats_df = quality.document_statistics(make_documents_df(spark, EDGE_CASE_ROWS))
    fitted_model = quality.fit_quality_model(
        stats_df, spark.createDataFrame(labels, LABELS)
    )
    assert {
        row[0]
        for row in stats_df.select(fitted_model.score(F.col("statistics"))).collect()
    } == {score}


def test_empty_input_returns_no_rows(no_documents, model):
    assert_documents(quality.filter_by_quality(no_documents, model), no_documents, [])


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels = dict(
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    scored_rows = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    held_out = {
        row.doc_id: row.predicted
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    }
    assert (
        np.mean([labels[doc_id] == predicted for doc_id, predicted in held_out.items()])
        >= 0.95
    )

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out)) for doc_id, label in labels.items()
    ]
    spark.createDataFrame(flipped_labels, LABELS).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    rescored_rows = queries.quality_scores(spark, str(tmp_path)).collect()
    assert [row.score for row in sorted(rescored_rows)] == pytest.approx(
        [row.score for row in sorted(scored_rows)], abs=1e-6
    )
