"""Weekly assortment and price trends for each market."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgap.functions.labels import rule_based_category
from shelfgap.functions.numbers import distinct_sketch
from shelfgap.functions.prices import infer_market
from shelfgap.functions.times import utc_date, utc_week_start
from shelfgap.operators.columns import all_not_null
from shelfgap.operators.dedupe import last_per_key
from shelfgap.plans.lake.listings import (
    FRESHNESS_ORDER,
    filter_priced_listings,
    read_listings,
)

# A week-over-week price ratio outside these bounds is treated as a parsing error, not a real price change.
COMPARABLE_RATIO_BOUNDS = (0.5, 2)

ROLLING_DAYS = (1, 7, 28)


def compute_weekly_trends(listings: DataFrame) -> DataFrame:
    """Compute total, new and dropped title counts and a like-for-like price index per market, category and week."""
    priced = filter_priced_listings(listings, "title").withColumn(
        "week", utc_week_start(F.col("fetched_at"))
    )
    weekly = last_per_key(priced, ["market", "title", "week"], FRESHNESS_ORDER)

    # Each window partition has at most one row per week.
    title_window = Window.partitionBy("market", "title").orderBy("week")
    prev_week = F.lag("week").over(title_window)
    next_week = F.date_add("week", 7)
    ratio = F.when(
        prev_week == F.date_sub("week", 7),
        F.col("price_value") / F.lag("price_value").over(title_window),
    )
    titles = weekly.select(
        "market",
        "week",
        rule_based_category(F.col("title")).alias("category"),
        prev_week.isNull().alias("is_new"),
        F.lead("week").over(title_window).eqNullSafe(next_week).alias("stays"),
        F.when(ratio.between(*COMPARABLE_RATIO_BOUNDS), ratio).alias("ratio"),
    )
    metrics = titles.groupBy("market", "category", "week").agg(
        F.count("*").alias("titles"),
        F.count_if("is_new").alias("new_titles"),
        F.count_if(~F.col("stays")).alias("leaving"),
        F.count("ratio").alias("compared_titles"),
        F.exp(F.avg(F.log("ratio"))).alias("price_index"),
    )

    prev_week_window = (
        Window.partitionBy("market", "category")
        .orderBy(F.unix_date("week"))
        .rangeBetween(-7, -7)
    )
    return metrics.select(
        "market",
        "category",
        F.col("week").alias("week_start"),
        "titles",
        "new_titles",
        F.zeroifnull(F.sum("leaving").over(prev_week_window)).alias("dropped_titles"),
        "compared_titles",
        "price_index",
    )


def estimate_rolling_assortment(listings: DataFrame) -> DataFrame:
    """Estimate distinct titles per market over trailing windows by merging daily HyperLogLog sketches."""
    daily_sketches = (
        listings.where(all_not_null("title", "price"))
        .groupBy(
            infer_market(F.col("price")).alias("market"),
            utc_date(F.col("fetched_at")).alias("fetch_date"),
        )
        .agg(distinct_sketch(F.col("title")).alias("sketch"))
    )
    window = Window.partitionBy("market").orderBy(F.unix_date("fetch_date"))
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(window.rangeBetween(1 - days, 0))
        ).alias(f"titles_{days}d")
        for days in ROLLING_DAYS
    )
    return daily_sketches.select("market", "fetch_date", *estimates)


def weekly_market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-over-week assortment churn and price changes."""
    return compute_weekly_trends(read_listings(spark, data_dir))


def approx_rolling_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct title counts per market for each day and the trailing 7 and 28 days."""
    return estimate_rolling_assortment(read_listings(spark, data_dir))
