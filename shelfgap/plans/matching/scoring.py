"""Score title pairs and evaluate the scores against manual review labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.titles import jaccard, tokenize
from shelfgap.operators.columns import compute_once, all_not_null
from shelfgap.operators.totals import build_summary_rows
from shelfgap.sources.tables import read_table

THRESHOLD_PERCENTS = range(5, 101, 5)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cross-market review pairs, most of which have a manual ``same_product`` label."""
    return read_table(spark, data_dir, "match_reviews")


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Tokenize ``ksa_title`` and ``us_title``, and add their token overlap and Jaccard similarity score."""
    tokenized = compute_once(
        pairs,
        ksa_tokens=tokenize(F.col("ksa_title")),
        us_tokens=tokenize(F.col("us_title")),
    )
    ksa_tokens = F.col("ksa_tokens")
    us_tokens = F.col("us_tokens")
    common_tokens = F.array_intersect(ksa_tokens, us_tokens)
    return tokenized.withColumns(
        {
            "shared_tokens": F.size(common_tokens),
            "all_tokens": F.size(ksa_tokens)
            + F.size(us_tokens)
            - F.size(common_tokens),
            "score": jaccard(ksa_tokens, us_tokens),
            "common": F.array_join(common_tokens, " "),
        }
    )


def sweep_thresholds(reviews: DataFrame) -> DataFrame:
    """Compute match precision and recall at every score threshold in a single pass."""
    scored = score_pairs(reviews.where(all_not_null("same_product")))
    is_same_product = F.col("same_product")
    threshold_metrics = []
    for percent in THRESHOLD_PERCENTS:
        is_accepted = F.col("score") >= percent / 100
        threshold_metrics.append(
            {
                "threshold_percent": percent,
                "true_accepts": F.count_if(is_accepted & is_same_product),
                "false_accepts": F.count_if(is_accepted & ~is_same_product),
                "missed": F.count_if(~is_accepted & is_same_product),
            }
        )
    true_positives = F.col("true_accepts")
    return (
        build_summary_rows(scored, threshold_metrics)
        .withColumn(
            "match_precision",
            F.try_divide(true_positives, true_positives + F.col("false_accepts")),
        )
        .withColumn(
            "match_recall",
            F.try_divide(true_positives, true_positives + F.col("missed")),
        )
    )


def pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similarity score and shared tokens of each pair submitted for review."""
    scored = score_pairs(read_reviews(spark, data_dir))
    return scored.select("review_id", "shared_tokens", "all_tokens", "score", "common")


def match_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision and recall metrics for tuning the match threshold."""
    return sweep_thresholds(read_reviews(spark, data_dir))
