import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfgap.llm import neighbours, queries
from shelfgap.llm.dimension_scan import Rotation, Vectors, scan_top_k

SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(results, vectors, query_ids, k):
    """Validate ranks, ordering and scores, then return recall@k against a brute-force search."""
    hits = 0
    for query_id in query_ids:
        scores = {
            vec_id: math.fsum(np.multiply(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        ranking = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        rows = sorted(row for row in results if row.query_id == query_id)
        ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert ids == [vec_id for vec_id in ranking if vec_id in ids]
        assert [row.score for row in rows] == pytest.approx(
            [scores[vec_id] for vec_id in ids], rel=1e-12
        )
        hits += len(set(ids) & set(ranking[:k]))
    assert len(results) == k * len(query_ids)
    return hits / len(results)


def test_scan_prunes_most_pairs_and_maintains_recall():
    points = np.random.default_rng(22).normal(size=(5000, 64))
    rotation = Rotation.draw(64, 16, 0.002, seed=0)
    query_vectors, candidates = (
        Vectors(
            np.arange(len(subset)),
            subset,
            rotation.column_blocks(rotation.directions(subset)),
        )
        for subset in (points[:50], points)
    )
    hits, num_scored = scan_top_k(
        query_vectors, np.full(50, -np.inf), candidates, rotation.shares, 10
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(50)
        for vec_id in np.argsort(-points @ points[query_id])[1:11]
    }
    assert len(ground_truth & set(zip(hits.query, hits.ids))) >= 0.98 * len(
        ground_truth
    )
    assert num_scored < 0.05 * 50 * 5000


def test_recall_with_varying_norms_duplicate_vectors_and_small_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_VECTORS", 100)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 25)
    rng = np.random.default_rng(23)
    points = rng.normal(size=(12, 40))[rng.integers(12, size=1200)] + rng.normal(
        size=(1200, 40)
    )
    points *= rng.lognormal(0, 0.4, (1200, 1))
    points[::3] = 2 * points[0]
    vectors_df = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    index = neighbours.build_vector_index(vectors_df)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    result_df = neighbours.nearest_neighbours(index, queries_df, k=10)
    assert (
        validate_and_compute_recall(
            result_df.collect(), dict(enumerate(points)), range(0, 1200, 20), 10
        )
        >= 0.9
    )
    assert neighbours.measure_recall(index, queries_df, result_df, k=10) >= 0.9


def test_reloaded_index_returns_same_neighbours(spark, tmp_path):
    points = np.random.default_rng(26).normal(size=(200, 40))
    vectors_df = spark.createDataFrame(
        list(enumerate(points.tolist())), SCHEMA
    ).coalesce(2)
    original_index = neighbours.build_vector_index(vectors_df)
    original_index.save(f"{tmp_path}/index")
    before, after = (
        sorted(
            neighbours.nearest_neighbours(
                index, vectors_df.where("vec_id < 5"), k=3
            ).collect()
        )
        for index in (
            original_index,
            neighbours.VectorIndex.load(spark, f"{tmp_path}/index"),
        )
    )
    assert len(before) == 15 and after == before


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (2, [9.0, 9.0]),
        (4, [-1e-200, 0.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)], SCHEMA
    )
    vectors_df = vectors_df.select(
        "*",
        *(F.lit("x").alias(name) for name in ("score", "list_id", "rank", "VEC_ID")),
    )
    results = neighbours.nearest_neighbours(
        neighbours.build_vector_index(vectors_df), vectors_df
    ).collect()
    assert len(results) == 12
    assert sorted(map(tuple, results))[:3] == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1e-200),
    ]


def test_empty_input_returns_no_neighbours(spark):
    vectors_df = spark.createDataFrame([], SCHEMA)
    assert (
        neighbours.nearest_neighbours(
            neighbours.build_vector_index(vectors_df), vectors_df
        ).count()
        == 0
    )


def test_embedding_neighbours_meets_recall_target(spark, data_dir):
    vectors = dict(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    results = queries.embedding_neighbours(spark, data_dir).collect()
    assert (
        validate_and_compute_recall(
            results, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
        >= 0.9
    )
