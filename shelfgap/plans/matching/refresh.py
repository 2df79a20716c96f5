"""Refresh a lake's cross-market matches as products are added or updated, and record the change history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.titles import tokenize
from shelfgap.operators.dedupe import last_per_key
from shelfgap.plans.lake.listings import (
    LOAD_ORDER,
    filter_priced_listings,
    read_listings,
)
from shelfgap.plans.lake.silver import split_into_batches
from shelfgap.plans.matching.best import match_products, with_partner
from shelfgap.sources.stored import MergedTable, StoredTable
from shelfgap.workspace import new_scratch_dir, materialize

# Cutoff dates that lake_match_refresh uses to split the listing history into batches.
REFRESH_CUTOFFS = ("2026-04-13", "2026-04-20")

PRODUCT_KEY = ("market", "asin")


class LakeMatches:
    """A lake's match tables: both markets' latest ``products``, ``current`` Saudi-to-US matches, and ``history``."""

    def __init__(self, spark: SparkSession, lake_dir: str):
        self.products = MergedTable(
            spark,
            f"{lake_dir}/products",
            partial(last_per_key, keys=PRODUCT_KEY, order=LOAD_ORDER),
        )
        self.current = StoredTable(spark, f"{lake_dir}/matches")
        self.history = StoredTable(spark, f"{lake_dir}/match_history")

    def refresh(self, listings: DataFrame, refresh_no: int) -> None:
        """Upsert new bronze rows and recompute matches. Idempotent: a retry completes a partial refresh."""
        batch_label = f"refresh{refresh_no}"
        if self.current.holds(batch_label):
            return
        priced = filter_priced_listings(listings, "asin", "title")
        self.products.upsert(
            priced.select(*PRODUCT_KEY, "title", "price_sar", *LOAD_ORDER), batch_label
        )

        matches = _find_best_matches(self.products.read())
        previous_matches = (
            self.current.read() if self.current.exists() else matches.limit(0)
        )
        previous_matches = previous_matches.select(
            "sa_asin", F.struct("us_asin").alias("before")
        )
        is_unchanged = F.col("us_asin").eqNullSafe(F.col("before.us_asin"))
        change_type = (
            F.when(F.isnull("before"), "new")
            .when(is_unchanged, "same")
            .otherwise("changed")
        )
        snapshot = matches.join(previous_matches, "sa_asin", "left").withColumn(
            "change_type", change_type
        )
        snapshot = materialize(
            snapshot.select(
                F.lit(refresh_no).alias("refresh_no"), *matches.columns, "change_type"
            )
        )
        # Append to the history first: once the current matches are overwritten, a retry would detect no changes.
        self.history.append(snapshot, batch_label)
        self.current.replace(snapshot, batch_label)


def _find_best_matches(products: DataFrame) -> DataFrame:
    tokens = tokenize(F.col("title")).alias("tokens")
    products = materialize(
        products.select("market", F.col("asin").alias("id"), "price_sar", tokens)
    )
    ksa, us = (products.where(F.col("market") == market) for market in ("SA", "US"))
    return with_partner(match_products(ksa, us), us, "price_sar").select(
        F.col("id").alias("sa_asin"),
        F.col("partner_id").alias("us_asin"),
        F.col("score").alias("match_score"),
        (F.col("price_sar") / F.col("partner_price_sar")).alias("price_ratio"),
    )


def lake_match_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three refreshes and return each Saudi product's best US match per refresh, marked new, same or changed."""
    matches = LakeMatches(spark, new_scratch_dir(spark, "lake"))
    for refresh_no, listings in enumerate(
        split_into_batches(read_listings(spark, data_dir), REFRESH_CUTOFFS), start=1
    ):
        matches.refresh(listings, refresh_no)
    return matches.history.read()
