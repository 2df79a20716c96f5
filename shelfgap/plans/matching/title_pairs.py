"""Match distinct titles across markets, as either all similar pairs or a one-to-one assignment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.titles import tokenize
from shelfgap.operators.assignment import greedy_assignment
from shelfgap.operators.columns import all_not_null
from shelfgap.operators.similarity import similar_groups, similar_pairs
from shelfgap.plans.matching.catalogs import (
    STRONG_MATCH_THRESHOLD,
    rename_pair_columns,
    read_markets,
    split_markets,
)
from shelfgap.workspace import materialize

TITLE_SIMILARITY_THRESHOLD = 0.6


def get_distinct_titles(ksa: DataFrame, us: DataFrame) -> DataFrame:
    """Deduplicate titles per market, returning each title's lowest ``id``, row count (``rows``) and tokens."""
    titles = ksa.unionByName(us).where(all_not_null("title")).groupBy("market", "title")
    titles = titles.agg(F.min("id").alias("id"), F.count("*").alias("rows"))
    return materialize(
        titles.select("market", "id", "rows", tokenize(F.col("title")).alias("tokens"))
    )


def match_one_to_one(
    titles: DataFrame, threshold: float = STRONG_MATCH_THRESHOLD
) -> DataFrame:
    """Greedily match title pairs that meet the threshold, highest score first, using each title at most once."""
    return greedy_assignment(*similar_groups(*split_markets(titles), threshold))


def similar_title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all Saudi/US title pairs that meet the similarity threshold."""
    pairs = rename_pair_columns(
        similar_pairs(
            *split_markets(get_distinct_titles(*read_markets(spark, data_dir))),
            TITLE_SIMILARITY_THRESHOLD
        )
    )
    return pairs.select(
        "ksa_row_id",
        "us_row_id",
        "match_score",
        F.col("rows").alias("ksa_rows"),
        F.col("partner_rows").alias("us_rows"),
    )


def one_to_one_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return strong one-to-one title matches, assigned greedily by descending score."""
    return rename_pair_columns(
        match_one_to_one(get_distinct_titles(*read_markets(spark, data_dir)))
    )
