"""Train a classifier on manually labelled pairs to predict whether a Saudi and a US listing are the same product."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.labels import OTHER, rule_based_brand, rule_based_category
from shelfgap.functions.prices import extract_first_number, price_ratio
from shelfgap.operators.columns import compute_once, all_not_null
from shelfgap.plans.learning.cross_fit import cross_fit
from shelfgap.plans.matching.scoring import read_reviews, score_pairs
from shelfgap.reporting import check_convergence, write_report
from shelfgap.workspace import new_scratch_dir, materialize, default_task_count

# Token types whose overlap is more informative than the overall similarity score.
TOKEN_PATTERNS = {
    "codes": r"\b([a-z]+[0-9]{2,}[a-z0-9]*)",
    "quantities": r"\b([0-9]+)",
    "long_words": r"\b([a-z]{6,})\b",
}

MOST_PASSES = 50

LABEL_RULES = {"brand": rule_based_brand, "category": rule_based_category}

# The price gap (absolute log ratio) is clipped at each cap to form one feature per cap. A gap of 0.1 separates a
# product from its larger variant, while a gap above the last cap indicates a parsing error, not a real difference.
PRICE_GAP_CAPS = (0.1, 0.25, 0.5, 1.0)


def with_features(pairs: DataFrame) -> DataFrame:
    """Add the ``features`` vector, computed from each pair's titles and prices."""
    derived_columns = {
        "price_gap": F.abs(
            F.log(
                price_ratio(
                    extract_first_number(F.col("ksa_price")),
                    extract_first_number(F.col("us_price")),
                )
            )
        )
    }
    for side in ("ksa", "us"):
        text, title = F.array_join(f"{side}_tokens", " "), F.col(f"{side}_title")
        derived_columns |= {
            f"{side}_{token_type}": F.regexp_extract_all(text, F.lit(pattern))
            for token_type, pattern in TOKEN_PATTERNS.items()
        }
        derived_columns |= {
            f"{side}_{name}": rule(title) for name, rule in LABEL_RULES.items()
        }
    features = F.array(
        *(
            F.coalesce(feature.cast("double"), F.lit(0.0))
            for feature in _build_feature_columns()
        )
    )
    enriched_pairs = compute_once(score_pairs(pairs), **derived_columns)
    return enriched_pairs.select(
        *pairs.columns, array_to_vector(features).alias("features")
    )


def _build_feature_columns() -> list[Column]:
    min_token_count = F.least(F.size("ksa_tokens"), F.size("us_tokens"))
    price_gap = F.col("price_gap")
    features = [
        F.col("score"),
        F.try_divide("shared_tokens", min_token_count),
        F.log1p("shared_tokens"),
        F.log1p(min_token_count),
        min_token_count == 0,
        price_gap.isNull(),
        *(F.least(price_gap, F.lit(cap)) for cap in PRICE_GAP_CAPS),
    ]
    for token_type in TOKEN_PATTERNS:
        ksa = F.col(f"ksa_{token_type}")
        us = F.col(f"us_{token_type}")
        has_conflict = (F.size(F.array_except(ksa, us)) > 0) & (
            F.size(F.array_except(us, ksa)) > 0
        )
        features += [F.arrays_overlap(ksa, us), has_conflict]
    for name in LABEL_RULES:
        ksa = F.col(f"ksa_{name}")
        us = F.col(f"us_{name}")
        features.append((ksa != us) & (ksa != OTHER) & (us != OTHER))
    return features


@dataclass(frozen=True)
class MatchModel:
    """A logistic regression over the output of ``with_features``."""

    regression: GeneralizedLinearRegressionModel

    @classmethod
    def train(cls, pairs: DataFrame) -> "MatchModel":
        """Train on the pairs that have a non-null ``same_product`` label."""
        examples = pairs.select(
            F.col("same_product").cast("long").alias("label"), "features"
        ).where(all_not_null("label"))
        # Add one all-zero example per class so the fit is defined even if a class is missing from the training data.
        zero_vector = array_to_vector(
            F.array_repeat(F.lit(0.0), len(_build_feature_columns()))
        )
        dummy_examples = pairs.sparkSession.range(0, 2, numPartitions=1).select(
            "id", zero_vector
        )
        # With so few features, iteratively reweighted least squares needs a quarter of a gradient method's iterations.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=0.001, maxIter=MOST_PASSES, tol=0.001
        )
        regression = estimator.fit(examples.union(dummy_examples))
        check_convergence("match model", regression.summary.numIterations, MOST_PASSES)
        return cls(regression)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``match_probability`` and ``predicted_same``."""
        probability = F.col("prediction")
        return self.regression.transform(rows).select(
            *rows.columns,
            probability.alias("match_probability"),
            (probability >= 0.5).alias("predicted_same"),
        )

    def save(self, location: str) -> None:
        """Save the model to ``location``, which must not already exist."""
        self.regression.save(location)

    @classmethod
    def load(cls, location: str) -> "MatchModel":
        """Load a saved model from ``location``."""
        return cls(GeneralizedLinearRegressionModel.load(location))


def learn_decisions(reviews: DataFrame, out: str) -> DataFrame:
    """Save a model under ``out`` and return out-of-fold predictions for all pairs. Folds are split by title pair."""
    pairs = materialize(
        with_features(reviews.repartition(default_task_count(reviews.sparkSession)))
    )
    predictions = cross_fit(
        pairs, MatchModel.train, ["ksa_title", "us_title"], f"{out}/model"
    )
    is_match = F.col("same_product")
    is_predicted_match = F.col("predicted_same")
    true_positives = F.count_if(is_match & is_predicted_match)
    metrics = predictions.where(all_not_null("same_product")).agg(
        F.try_divide(true_positives, F.count_if(is_predicted_match)).alias("precision"),
        F.try_divide(true_positives, F.count_if(is_match)).alias("recall"),
    )
    write_report("Held-out verdicts", metrics, f"{out}/held_out")
    return predictions.select(
        "review_id", "same_product", "match_probability", "predicted_same"
    )


def learned_match_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the match probability for each pair submitted for manual review."""
    return learn_decisions(
        read_reviews(spark, data_dir), new_scratch_dir(spark, "match-model")
    )
