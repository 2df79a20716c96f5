"""Match coverage metrics for the Saudi and US catalogues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.labels import rule_based_category
from shelfgap.operators.similarity import SetIndex
from shelfgap.operators.totals import ensure_grand_total
from shelfgap.plans.matching.best import match_products, filter_matched, with_partner
from shelfgap.plans.matching.catalogs import MATCH_THRESHOLD, read_markets


def find_unmatched(
    ksa: DataFrame, us: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return the Saudi products with no US match, with their exact best score and the reason."""
    score = F.coalesce("score", F.lit(0.0))
    reason = (
        F.when(F.size("tokens") == 0, "no_tokens")
        .when(score == 0, "no_shared_token")
        .otherwise("below_threshold")
    )
    best_candidates = SetIndex(us, threshold=0.0).nearest(ksa, good_enough=threshold)
    return best_candidates.where(score < threshold).select(
        F.col("id").alias("ksa_row_id"),
        F.col("title").alias("product_title"),
        score.alias("best_score"),
        reason.alias("reason"),
    )


def compute_match_rate_by_category(ksa: DataFrame, us: DataFrame) -> DataFrame:
    """Count Saudi rows, matched rows and matches with both prices, per category and as an ``ALL`` grand total."""
    matches = with_partner(match_products(ksa, us), us, "price").withColumn(
        "category", rule_based_category(F.col("title"))
    )
    counts = matches.rollup("category").agg(
        F.count("*").alias("ksa_rows"),
        F.count("partner_id").alias("matched_rows"),
        F.count_if(F.isnotnull("price") & F.isnotnull("partner_price")).alias(
            "compared_rows"
        ),
    )
    counts = ensure_grand_total(counts, ["category"]).fillna({"category": "ALL"})
    return counts.withColumn(
        "compared_share", F.try_divide("compared_rows", "ksa_rows")
    )


def count_matches_per_us_product(ksa: DataFrame, us: DataFrame) -> DataFrame:
    """Count the Saudi rows and distinct titles matched to each US product, with their min and max scores."""
    match_stats = (
        filter_matched(match_products(ksa, us))
        .groupBy(F.col("partner_id").alias("us_row_id"))
        .agg(
            F.count("*").alias("ksa_matches"),
            F.count_distinct("title").alias("ksa_titles"),
            F.max("score").alias("top_score"),
            F.min("score").alias("low_score"),
        )
    )
    us_ids = us.select(F.col("id").alias("us_row_id"))
    return us_ids.join(match_stats, "us_row_id", "left").fillna(
        0, ["ksa_matches", "ksa_titles"]
    )


def unmatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Saudi products with no US match at or above the threshold."""
    return find_unmatched(*read_markets(spark, data_dir))


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match and price comparison coverage for the Saudi catalogue."""
    return compute_match_rate_by_category(*read_markets(spark, data_dir))


def us_assortment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Saudi match counts per US product, to identify those with no matches or suspiciously many."""
    return count_matches_per_us_product(*read_markets(spark, data_dir))
