"""A quality classifier: kernel ridge regression over text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. The normal equations are aggregated
per partition, so all labelled rows are used while only one fixed-size matrix is collected. Isotonic regression then
maps ridge scores to probabilities. It is fitted on leave-one-out scores, which behave like scores on unseen texts.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.llm.corpus import (
    select_exact_columns,
    restore_schema,
    to_working_schema,
    text_or_empty,
    select_texts,
)
from shelfgap.llm.parameters import read_arrays, write_arrays
from shelfgap.llm.ragged import matrix_to_list_array, lists_to_matrix
from shelfgap.llm.tasks import Batches, map_partitions, text_slices
from shelfgap.llm.text_statistics import text_statistics
from shelfgap.workspace import materialize, distribute_library

MIN_QUALITY_SCORE = 0.5
# Large enough that each task's partial matrix is smaller than its input rows.
ROWS_PER_TASK = 16_384
# The regression targets are 0 and 1. Scores are clipped to this range and rounded to fit the calibration curve.
RIDGE_RANGE = (-1.0, 2.0)
RIDGE_DECIMALS = 3
# Minimum standard deviation, so a statistic that is nearly constant in training doesn't make other texts outliers.
MIN_SPREAD = 0.02


@dataclass(frozen=True)
class FourierFeatures:
    """Random feature map whose inner products approximate a Gaussian kernel, plus an intercept feature."""

    center: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, center: np.ndarray, length_scales: np.ndarray, count: int, seed: int
    ) -> "FourierFeatures":
        """Sample ``count`` features for a Gaussian kernel with standard deviations ``length_scales``."""
        return cls(
            center,
            np.random.default_rng(seed).normal(size=(len(center), count // 2))
            / length_scales[:, None],
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.center) @ self.frequencies
        features = np.hstack((np.cos(angles), np.sin(angles))) / math.sqrt(
            angles.shape[1]
        )
        return np.hstack((features, np.ones((len(features), 1))))


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and a monotonic calibration curve defined by ``knots`` and ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model to a new location, so that other corpora can be scored consistently without labels."""
        calibration = {"knots": self.knots, "probabilities": self.probabilities}
        write_arrays(
            spark, location, **vars(self.features), weights=self.weights, **calibration
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "QualityModel":
        """Load a saved model from ``location``."""
        arrays = read_arrays(spark, location)
        return cls(
            FourierFeatures(arrays.pop("center"), arrays.pop("frequencies")), **arrays
        )

    def score(self, statistics: Column) -> Column:
        """Return the probability that a text with the given statistics is high quality."""

        @F.arrow_udf("double")
        def quality_score(batch: pa.Array) -> pa.Array:
            # Round off floating-point noise that depends on a row's position in its batch.
            ridge_scores = np.round(
                self.features(lists_to_matrix(batch)) @ self.weights, 9
            )
            return pa.array(np.interp(ridge_scores, self.knots, self.probabilities))

        return quality_score(statistics)


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``statistics`` of each document's full text, which are the model's only input."""
    distribute_library(docs.sparkSession)
    return select_texts(docs).select(
        "doc_id", _statistics_column(F.col("text")).alias("statistics")
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    num_features: int = 512,
    bandwidth: float = 1.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the output of ``document_statistics`` and ``labels`` (``doc_id``, and ``quality`` as 0 or 1).

    Null and non-binary labels are ignored, and multiple labels for one document are averaged. With no labelled
    examples, every text scores 0.5. ``bandwidth`` is the kernel width relative to the examples' standard deviation.
    """
    labels_df = select_exact_columns(labels, "doc_id", "quality").select(
        "doc_id", F.col("quality").cast("double").alias("label")
    )
    labels_df = (
        labels_df.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    examples = materialize(
        statistics.join(labels_df, "doc_id").select("statistics", "label")
    )

    num_examples, mean, stddev = _moments(examples)
    length_scales = np.maximum(stddev, MIN_SPREAD) * bandwidth * math.sqrt(len(mean))
    features = FourierFeatures.draw(mean, length_scales, num_features, seed)
    if not num_examples:
        return QualityModel(
            features,
            np.zeros(features(mean[None]).size),
            np.zeros(1),
            np.array([MIN_QUALITY_SCORE]),
        )

    examples = examples.coalesce(math.ceil(num_examples / ROWS_PER_TASK))
    equations = _normal_equations(examples, features)
    # Avoid linalg.inv: OpenBLAS's threaded LU can deadlock after a fork, and starting Spark forks the process.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = eigenvectors / (eigenvalues + penalty) @ eigenvectors.T
    weights = inverse @ equations[:, -1]
    return QualityModel(
        features,
        weights,
        *isotonic_curve(*_leave_one_out_scores(examples, features, inverse, weights)),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged. Null text is scored as an empty string."""
    distribute_library(docs.sparkSession)
    return restore_schema(
        to_working_schema(docs).where(
            model.score(_statistics_column(text_or_empty())) >= min_score
        ),
        docs,
    )


def isotonic_curve(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ascending scores and return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack((counts, positives, scores * counts)):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, positive_sums, score_sums = np.transpose(pools)
    return score_sums / sizes, positive_sums / sizes


def _statistics_column(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def statistics(batch: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            np.vstack(
                [text_statistics(batch[row_slice]) for row_slice in text_slices(batch)]
            )
        )

    return statistics(text)


def _moments(examples: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    columns = [
        F.col("statistics")[i] for i in range(text_statistics(pa.array([""])).size)
    ]
    mean_expr, stddev_expr = (
        F.array(*(F.zeroifnull(agg_fn(col)) for col in columns))
        for agg_fn in (F.avg, F.stddev_pop)
    )
    count, mean, stddev = examples.agg(F.count("*"), mean_expr, stddev_expr).first()
    return count, np.array(mean), np.array(stddev)


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute the feature Gram matrix ``X.T @ X``, with ``X.T @ y`` appended as the last column."""

    def sum_partition(batches: Batches) -> Batches:
        total = 0
        for batch in batches:
            design_matrix = features(lists_to_matrix(batch["statistics"]))
            total += np.column_stack(
                (
                    design_matrix.T @ design_matrix,
                    design_matrix.T @ batch["label"].to_numpy(),
                )
            )
        if np.ndim(total):
            yield pa.record_batch(
                {
                    "equation": np.arange(len(total)),
                    "terms": matrix_to_list_array(total),
                }
            )

    def merge_partial_sums(batches: Batches) -> Batches:
        totals = {}
        for batch in batches:
            for equation, terms in zip(
                batch["equation"].to_pylist(), lists_to_matrix(batch["terms"])
            ):
                totals[equation] = totals.get(equation, 0) + terms
        if totals:
            yield pa.record_batch(
                {
                    "equation": list(totals),
                    "terms": matrix_to_list_array(np.array(list(totals.values()))),
                }
            )

    schema = "equation long, terms array<double>"
    partial_sums = map_partitions(examples, sum_partition, schema).repartition(
        "equation"
    )
    merged_sums = (
        map_partitions(partial_sums, merge_partial_sums, schema)
        .toArrow()
        .sort_by("equation")
    )
    return lists_to_matrix(merged_sums["terms"])


def _leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return the distinct leave-one-out scores in ascending order, with the example count and label sum for each."""

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            design_matrix = features(lists_to_matrix(batch["statistics"]))
            labels = batch["label"].to_numpy()
            leverage = np.einsum("ij,ij->i", design_matrix @ inverse, design_matrix)
            loo_scores = (design_matrix @ weights - leverage * labels) / (1 - leverage)
            yield pa.record_batch(
                {
                    "ridge": loo_scores.clip(*RIDGE_RANGE).round(RIDGE_DECIMALS),
                    "label": labels,
                }
            )

    scored_df = map_partitions(examples, score_batches, "ridge double, label double")
    return np.transpose(
        sorted(scored_df.groupBy("ridge").agg(F.count("*"), F.sum("label")).collect())
    )
