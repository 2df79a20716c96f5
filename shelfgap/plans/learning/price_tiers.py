"""Learn budget, mid-range and premium price tiers for each market and category."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.operators.columns import union_by_name
from shelfgap.plans.lake.listings import read_listings
from shelfgap.plans.lake.silver import build_silver
from shelfgap.sources.stored import StoredTable
from shelfgap.workspace import new_scratch_dir, materialize, distribute_library

# The label rules bound the number of segments, so a table with one row per segment is safe to broadcast.
SEGMENT_KEY = ["market", "category"]

# Prices below this are placeholders or parsing errors.
MIN_PRICE_SAR = 10

# Number of histogram bins each price range is split into per iteration.
NUM_BINS = 512
# Keep refining the bin with the largest sum of squared errors (SSE) while it exceeds this fraction of the
# total within-tier SSE, since a coarse bin could contain a better split point.
SPREAD_TOLERANCE = 1e-3

_BINS_SCHEMA = (
    "market string, category string, lowest double, highest double, products long, mean double, spread double, "
    "tier int, is_open boolean"
)


def compute_tier_boundaries(products: DataFrame) -> DataFrame:
    """Compute ``mid_from`` and ``premium_from`` per segment; null if too few distinct prices leave a tier empty.

    The tiers minimize the within-tier SSE of the log prices. Each segment is aggregated into a histogram, and the
    two split points are found by exhaustive search. Later iterations refine high-SSE bins and the bins adjacent to
    the splits, until each split lies between two single-price bins.
    """
    distribute_library(products.sparkSession)
    price = F.col("product_price")
    min_price = F.col("lowest")
    max_price = F.col("highest")
    scaled_log_price = F.try_divide(
        F.log1p((price - min_price) / min_price),
        F.log1p((max_price - min_price) / min_price),
    )
    open_ranges = products.groupBy(*SEGMENT_KEY).agg(
        F.min(price).alias("lowest"), F.max(price).alias("highest")
    )
    closed_bins = []
    while True:
        refined_bins = (
            products.join(F.broadcast(open_ranges), SEGMENT_KEY)
            .where(price.between(min_price, max_price))
            .groupBy(
                *SEGMENT_KEY,
                min_price.alias("range"),
                F.floor(scaled_log_price * NUM_BINS).alias("bin")
            )
            .agg(
                F.min(price).alias("lowest"),
                F.max(price).alias("highest"),
                F.count("*").alias("products"),
                F.avg(F.log(price)).alias("mean"),
                (F.var_pop(F.log(price)) * F.count("*")).alias("spread"),
            )
        )
        bins = union_by_name([refined_bins.drop("range", "bin"), *closed_bins]).groupBy(
            *SEGMENT_KEY
        )
        bins = materialize(bins.applyInPandas(_assign_bin_tiers, _BINS_SCHEMA))
        open_ranges = bins.where("is_open").select(*SEGMENT_KEY, min_price, max_price)
        closed_bins = [bins.where("NOT is_open")]
        if open_ranges.isEmpty():
            boundary_tiers = {"mid_from": 2, "premium_from": 3}
            return bins.groupBy(*SEGMENT_KEY).agg(
                *(
                    F.min(F.when(F.col("tier") == tier, min_price)).alias(name)
                    for name, tier in boundary_tiers.items()
                )
            )


def _assign_bin_tiers(bins: pd.DataFrame) -> pd.DataFrame:
    """Assign a ``tier`` to each bin of a segment, and set ``is_open`` on bins that need further refinement."""
    bins, splits = bins.sort_values("lowest", ignore_index=True), np.array([1, 2])
    if len(bins) > 3:
        cum_count, cum_sum = (
            np.append(0, np.cumsum(values))
            for values in (bins.products, bins.products * bins["mean"])
        )

        def find_best_upper_split(lower: int) -> tuple[float, int, int]:
            upper = np.arange(lower + 1, len(bins))
            tier_ranges = ((0, lower), (lower, upper), (upper, len(bins)))
            scores = sum(
                (cum_sum[end] - cum_sum[start]) ** 2
                / (cum_count[end] - cum_count[start])
                for start, end in tier_ranges
            )
            return scores.max(), lower, upper[scores.argmax()]

        splits = np.array(max(map(find_best_upper_split, range(1, len(bins) - 1)))[1:])
    tier = np.searchsorted(splits, bins.index, "right")
    tier_means = np.bincount(tier, bins.products * bins["mean"]) / np.bincount(
        tier, bins.products
    )
    total_sse = (
        bins.spread + bins.products * (bins["mean"] - tier_means[tier]) ** 2
    ).sum()
    is_too_coarse = (bins.spread > SPREAD_TOLERANCE * total_sse) & (
        bins.index == bins.spread.idxmax()
    )
    needs_refinement = (is_too_coarse | bins.index.isin([*splits, *(splits - 1)])) & (
        bins.lowest < bins.highest
    )
    return bins.assign(tier=tier + 1, is_open=needs_refinement)


def with_tier(products: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add each product's ``tier``, from 1 for budget to 3 for premium."""
    price = F.col("product_price")
    tier = (
        F.when(price >= F.col("premium_from"), 3)
        .when(price >= F.col("mid_from"), 2)
        .otherwise(1)
    )
    return products.join(F.broadcast(boundaries), SEGMENT_KEY).select(
        *products.columns, tier.alias("tier")
    )


def learn_tiers(silver: DataFrame, location: str) -> DataFrame:
    """Compute the tier boundaries, write them to ``location``, and assign each product a tier."""
    priced = silver.where(F.col("product_price") >= MIN_PRICE_SAR)
    products = materialize(
        priced.select("product_title", *SEGMENT_KEY, "product_price")
    )
    return with_tier(
        products,
        StoredTable(silver.sparkSession, location)
        .replace(compute_tier_boundaries(products))
        .read(),
    )


def learned_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price tier of each silver product."""
    return learn_tiers(
        build_silver(read_listings(spark, data_dir)),
        new_scratch_dir(spark, "price-tiers"),
    )
