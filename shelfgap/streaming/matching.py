"""Match incoming Saudi listings against the static US catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.prices import price_ratio
from shelfgap.operators.similarity import SetIndex
from shelfgap.plans.cleaning.rules import SEARCH_COLUMNS
from shelfgap.plans.matching.best import with_partner
from shelfgap.plans.matching.catalogs import (
    KSA,
    MATCH_THRESHOLD,
    prepare_products,
    read_markets,
)
from shelfgap.sources.stored import GrowingTable
from shelfgap.sources.tables import read_table
from shelfgap.streaming.job import StreamJob
from shelfgap.workspace import new_scratch_dir


class ListingMatchJob(StreamJob):
    """Find the exact best US match for each incoming search row. The US catalogue is indexed once, not per batch."""

    def __init__(self, spark: SparkSession, location: str, us: DataFrame):
        super().__init__(spark, location)
        self.matches = GrowingTable(spark, f"{location}/matches")
        self._us = us
        self._index = SetIndex(us, MATCH_THRESHOLD).materialized()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return prepare_products(stream.withColumnsRenamed(SEARCH_COLUMNS)).select(
            "id", "price", "tokens"
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        matches_df = with_partner(self._index.nearest(batch), self._us, "price").select(
            F.col("id").alias("row_id"),
            F.col("partner_id").alias("us_row_id"),
            F.col("score").alias("match_score"),
            price_ratio(F.col("price"), F.col("partner_price")).alias("price_ratio"),
        )
        self.matches.append(matches_df, label)

    def read(self) -> DataFrame:
        return self.matches.read()


def stream_match_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the Saudi search rows as a stream and return their matches."""
    _, us_df = read_markets(spark, data_dir)
    ksa_df = read_table(spark, data_dir, "device_products").where(
        F.col("market") == KSA
    )
    job = ListingMatchJob(spark, new_scratch_dir(spark, "match-stream"), us_df)
    return job.replay(ksa_df.select("row_id", "market", "title", "price"), "row_id")
