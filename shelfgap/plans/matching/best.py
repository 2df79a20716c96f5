"""Find the most similar US products for each Saudi product, using several matching strategies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.labels import rule_based_brand, rule_based_category
from shelfgap.functions.prices import price_ratio
from shelfgap.operators.columns import compute_once
from shelfgap.operators.joins import join_lookup
from shelfgap.operators.similarity import SetIndex
from shelfgap.plans.matching.catalogs import (
    MATCH_THRESHOLD,
    STRONG_MATCH_THRESHOLD,
    rename_pair_columns,
    read_markets,
)
from shelfgap.workspace import run_in_parallel

NUM_CANDIDATES = 3


def match_products(
    ksa: DataFrame,
    us: DataFrame,
    threshold: float = MATCH_THRESHOLD,
    mutual: bool = False,
) -> DataFrame:
    """Return every Saudi product with the ``partner_id`` and ``score`` of its best US match, or nulls if unmatched.

    With ``mutual``, a match is kept only if it is also the US product's best match.
    """
    return SetIndex(us, threshold).nearest(ksa, mutual=mutual)


def filter_matched(matches: DataFrame) -> DataFrame:
    """Keep only the products that have a match."""
    return matches.where(F.col("partner_id").isNotNull())


def with_partner(matches: DataFrame, us: DataFrame, *columns: str) -> DataFrame:
    """Add columns from the matched US product, prefixed with ``partner_``. The join is many-to-one."""
    partners = us.select(
        *(F.col(name).alias(f"partner_{name}") for name in ("id", *columns))
    )
    return join_lookup(matches, partners, ["partner_id"], "left")


def find_mutual_matches(ksa: DataFrame, us: DataFrame) -> DataFrame:
    """Return the pairs in which each product is the other's best match."""
    if not any(map(_has_ambiguous_ids, (ksa, us))):
        return filter_matched(match_products(ksa, us, mutual=True))
    # Titles that share an id are scored together, which makes scores asymmetric, so search each direction separately.
    forward, backward = run_in_parallel(
        ksa.sparkSession,
        lambda: match_products(ksa, us),
        lambda: match_products(us, ksa),
    )
    reverse_pairs = filter_matched(backward).select(
        F.col("partner_id").alias("id"), F.col("id").alias("partner_id")
    )
    return filter_matched(forward).join(
        reverse_pairs, ["id", "partner_id"], "left_semi"
    )


def _has_ambiguous_ids(products: DataFrame) -> bool:
    """Return whether any id has more than one distinct title."""
    title_hash = F.xxhash64("title")
    ids = products.groupBy("id").agg(
        (F.min(title_hash) != F.max(title_hash)).alias("is_ambiguous")
    )
    return not ids.where("is_ambiguous").isEmpty()


def match_like_for_like(ksa: DataFrame, us: DataFrame) -> DataFrame:
    """Return the best matches among priced products of the same brand and category, with their price ratio."""
    pairs = with_partner(
        filter_matched(
            match_products(_scope_tokens_to_segment(ksa), _scope_tokens_to_segment(us))
        ),
        us,
        "price",
    )
    return pairs.withColumn(
        "price_ratio", price_ratio(F.col("price"), F.col("partner_price"))
    )


def _scope_tokens_to_segment(products: DataFrame) -> DataFrame:
    """Keep priced products and prefix their tokens with brand and category to prevent cross-segment matches."""
    title = F.col("title")
    labelled = compute_once(
        products.where(F.col("price") > 0),
        brand=rule_based_brand(title),
        category=rule_based_category(title),
    )
    scoped_tokens = F.transform(
        "tokens", lambda token: F.concat_ws(":", "brand", "category", token)
    )
    return labelled.withColumn("tokens", scoped_tokens)


def compute_idf_weights(products: DataFrame) -> DataFrame:
    """Compute each token's integer IDF weight: ``1 + floor(log2(row count / document frequency))``."""
    doc_frequencies = (
        products.select(F.explode("tokens").alias("token")).groupBy("token").count()
    )
    inverse_frequency = F.call_function("div", F.lit(products.count()), F.col("count"))
    return doc_frequencies.select(
        "token", F.length(F.bin(inverse_frequency)).alias("weight")
    )


def best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact best US match for each Saudi product that has one."""
    pairs = rename_pair_columns(
        filter_matched(match_products(*read_markets(spark, data_dir)))
    )
    return pairs.select(
        "ksa_row_id",
        "us_row_id",
        F.col("shared").cast("int").alias("shared_tokens"),
        "match_score",
    )


def top_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three US matches for each Saudi product, for manual review."""
    ksa, us = read_markets(spark, data_dir)
    pairs = rename_pair_columns(
        filter_matched(SetIndex(us, MATCH_THRESHOLD, keep=NUM_CANDIDATES).nearest(ksa))
    )
    return pairs.select(
        "ksa_row_id", F.col("rank").alias("candidate_rank"), "us_row_id", "match_score"
    )


def mutual_best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-confidence matches, where the Saudi and US products are each other's best match."""
    return rename_pair_columns(
        find_mutual_matches(*read_markets(spark, data_dir))
    ).select("ksa_row_id", "us_row_id", "match_score")


def like_for_like_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each priced Saudi product against priced US products of the same brand and category."""
    pairs = rename_pair_columns(match_like_for_like(*read_markets(spark, data_dir)))
    return pairs.select(
        "ksa_row_id", "us_row_id", "brand", "category", "match_score", "price_ratio"
    )


def weighted_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact best matches with IDF weighting, so rare tokens such as model codes count more."""
    ksa, us = read_markets(spark, data_dir)
    index = SetIndex(
        us, MATCH_THRESHOLD, weights=compute_idf_weights(ksa.unionByName(us))
    )
    pairs = rename_pair_columns(filter_matched(index.nearest(ksa)))
    return pairs.select(
        "ksa_row_id", "us_row_id", F.col("shared").alias("shared_weight"), "match_score"
    )


def approx_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate best matches. All strong matches are found; weak ones may be missed or suboptimal.

    This skips verifying that a weak match is optimal, which accounts for much of the cost of an exact search.
    """
    ksa, us = read_markets(spark, data_dir)
    pairs = rename_pair_columns(
        filter_matched(
            SetIndex(us, MATCH_THRESHOLD, exact_from=STRONG_MATCH_THRESHOLD).nearest(
                ksa
            )
        )
    )
    return pairs.select("ksa_row_id", "us_row_id", "match_score")
