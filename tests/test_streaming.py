"""Test the streaming jobs, including recovery by a new job instance after a mid-batch failure."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from shelfgap.plans.lake.bronze import BronzeTable
from shelfgap.plans.lake.listings import read_listings
from shelfgap.sources.raw_files import read_landing, stream_landing
from shelfgap.streaming.daily import DailyPricesJob, MarketGapJob
from shelfgap.streaming.gates import QualityGateJob, TitleDedupJob, stream_title_dedup
from shelfgap.streaming.job import NUM_DELIVERIES
from shelfgap.streaming.lake import BronzeIngestJob, GoldBrandJob, SilverUpsertJob
from shelfgap.streaming.matching import ListingMatchJob
from shelfgap.streaming.sql import STREAM_QUALITY_GATE
from tests.builders import (
    LISTING_SCHEMA,
    make_df,
    make_listing,
    make_listings_df,
    make_market_dfs,
    fail_next_write,
    write_files,
)
from tests.compare import assert_matches_sql, assert_same_rows, run_sql


class StreamJobHarness:
    """Feeds listings to a streaming job, creating a new job instance for every run."""

    def __init__(self, spark, job_type, folder):
        self.spark = spark
        self.job_type = job_type
        self.folder = folder

    @property
    def job(self):
        return self.job_type(self.spark, str(self.folder))

    def deliver(self, *rows):
        make_listings_df(self.spark, *rows).coalesce(1).write.mode("append").parquet(
            f"{self.folder}/feed"
        )
        return self.resume()

    def resume(self):
        query = self.job.start(
            self.spark.readStream.schema(LISTING_SCHEMA).parquet(f"{self.folder}/feed")
        )
        query.awaitTermination()
        return query

    def deliver_with_stop(self, *rows):
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            self.deliver(*rows)
        self.resume()


def fail_before_next_commit(monkeypatch, job_type) -> None:
    """Inject a single failure after a micro-batch is written but before Spark commits it."""
    original_apply = job_type.apply

    def apply_then_fail(job, batch, label):
        original_apply(job, batch, label)
        monkeypatch.setattr(job_type, "apply", original_apply)
        raise InterruptedError("stopped on purpose")

    monkeypatch.setattr(job_type, "apply", apply_then_fail)


def count_state_rows(query) -> int:
    return max(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_landing_files_are_ingested_exactly_once(spark, tmp_path, monkeypatch):
    # The truncated response is synthetic test data.
    landing_dir = write_files(
        tmp_path / "landing", [("a.json", '[{"title": "A"}]'), ("cut.json", "[{")]
    )

    def run_ingest() -> BronzeIngestJob:
        job = BronzeIngestJob(spark, str(tmp_path))
        job.start(stream_landing(spark, landing_dir)).awaitTermination()
        return job

    fail_next_write(monkeypatch, "bronze_set_aside")
    with pytest.raises(StreamingQueryException):
        run_ingest()
    write_files(tmp_path / "landing", [("b.json", '{"shopping":\n[{"title": "B"}]}')])
    run_ingest()
    job = run_ingest()
    assert sorted(row.title for row in job.read().collect()) == ["A", "B"]
    assert [row.file_name for row in job.bronze.set_aside.read().collect()] == [
        "cut.json"
    ]


def test_new_stream_skips_batch_loaded_files(spark, tmp_path):
    landing_dir = write_files(tmp_path / "landing", [("a.json", '[{"title": "A"}]')])
    BronzeTable(spark, str(tmp_path)).load_new(read_landing(spark, landing_dir))
    write_files(tmp_path / "landing", [("b.json", '[{"title": "B"}]')])
    job = BronzeIngestJob(spark, str(tmp_path))
    job.start(stream_landing(spark, landing_dir)).awaitTermination()
    assert sorted(row.title for row in job.read().collect()) == ["A", "B"]


def test_resumed_stream_skips_files_batch_loaded_between_runs(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing", [("a.json", '[{"title": "A"}]'), ("nothing.json", "")]
    )
    job = BronzeIngestJob(spark, str(tmp_path))
    job.follow(landing_dir).awaitTermination()
    write_files(tmp_path / "landing", [("b.json", '[{"title": "B"}]')])
    BronzeTable(spark, str(tmp_path)).load_new(read_landing(spark, landing_dir))
    write_files(tmp_path / "landing", [("_c.json", '[{"title": "C"}]')])
    job.follow(landing_dir).awaitTermination()
    assert sorted(row.title for row in job.read().collect()) == ["A", "B"]
    assert sorted(row.file_name for row in job.bronze.set_aside.read().collect()) == [
        "_c.json",
        "nothing.json",
    ]


def test_listings_are_matched_exactly_once_after_failure(spark, tmp_path, monkeypatch):
    _, us_df = make_market_dfs(spark, [], [("red lamp", "10"), ("kettle", None)])
    rows = [
        (1, "KSA", "lamp", "75"),
        (2, "KSA", "kettle", "5"),
        (3, "KSA", "desk", "5"),
    ]
    incoming_df = make_df(
        spark, rows, "row_id bigint, market string, title string, price string"
    )
    fail_before_next_commit(monkeypatch, ListingMatchJob)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        ListingMatchJob(spark, str(tmp_path), us_df).replay(
            incoming_df, "row_id", deliveries=2
        )
    matches_df = ListingMatchJob(spark, str(tmp_path), us_df).replay(
        incoming_df, "row_id", deliveries=2
    )
    assert_same_rows(
        matches_df.collect(),
        [(1, 101, 0.5, 2.0), (2, 102, 1.0, None), (3, None, None, None)],
    )


def test_running_stream_processes_new_listings(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    job = SilverUpsertJob(spark, str(tmp_path))
    query = job.start(
        spark.readStream.schema(LISTING_SCHEMA).parquet(f"{tmp_path}/feed"),
        every="1 second",
    )
    try:
        for hour in (1, 2):
            make_listings_df(
                spark, make_listing(hour, "TV", f"${hour}", hour)
            ).write.mode("append").parquet(f"{tmp_path}/feed")
            query.processAllAvailable()
            assert job.read().select("product_price", "category").collect() == [
                (hour * 3.75, "TV")
            ]
    finally:
        query.stop()


def test_gold_brand_aggregates_latest_row_per_title(spark, tmp_path, monkeypatch):
    harness = StreamJobHarness(spark, GoldBrandJob, tmp_path)
    harness.deliver(
        make_listing(1, "Dell A", "100", 5, rating=5.0),
        make_listing(2, "Dell B", "$80", 5),
    )
    assert harness.job.read().collect() == [("Dell", 2, 2, 200.0, 5.0)]

    fail_next_write(monkeypatch, "gold_brand")
    harness.deliver_with_stop(
        make_listing(3, "Dell A", "50", 6, asin=None), make_listing(4, "Dell B", "1", 4)
    )
    harness.deliver()
    assert harness.job.read().collect() == [("Dell", 2, 1, 175.0, None)]

    fail_next_write(monkeypatch, "silver")
    harness.deliver_with_stop(make_listing(5, "Dell A", "8" * 40, 7))
    assert harness.job.read().first().avg_price == pytest.approx(float("4" * 40))
    harness.deliver(make_listing(6, "Dell A", "0.02", 8))
    assert harness.job.read().collect() == [("Dell", 2, 2, 150.01, None)]


def test_title_dedup_emits_once_per_day_and_evicts_expired_state(
    spark, tmp_path, monkeypatch
):
    harness = StreamJobHarness(spark, TitleDedupJob, tmp_path)
    fail_before_next_commit(monkeypatch, TitleDedupJob)
    harness.deliver_with_stop(
        make_listing(1, "TV", "1", 0),
        make_listing(2, "", None, 1),
        make_listing(3, None, "1", 1),
    )
    harness.deliver(make_listing(4, "TV", "2", 23.9), make_listing(5, "TV", "3", 24))
    query = harness.deliver(make_listing(6, "TV", "4", 25))
    assert sorted(row.listing_id for row in harness.job.read().collect()) == [1, 2, 5]
    assert count_state_rows(query) == 1


def test_title_dedup_keeps_one_source_row_per_title_and_day(spark, rough_dir):
    deduped_rows = list(map(tuple, stream_title_dedup(spark, rough_dir).collect()))
    source_sql = "SELECT title, ingestion_timestamp::DATE, listing_id, price FROM bronze_listings WHERE title IS NOT NULL"
    source_rows = set(run_sql(rough_dir, source_sql))
    assert set(deduped_rows) <= source_rows
    assert sorted(row[:2] for row in deduped_rows) == sorted(
        {row[:2] for row in source_rows}
    )


def test_invalid_listings_are_quarantined_exactly_once(spark, tmp_path, monkeypatch):
    harness = StreamJobHarness(spark, QualityGateJob, tmp_path)
    harness.deliver(make_listing(1, "", "5", 0), make_listing(2, None, None, 0))
    fail_next_write(monkeypatch, "quarantine")
    harness.deliver_with_stop(
        make_listing(3, "TV", "", 0),
        make_listing(4, "TV", "$0", 0),
        make_listing(5, "TV", "7", 0),
    )
    assert [row[1:] for row in harness.job.read().collect()] == [(5, 1, 0, 1, 1, 2)]
    assert sorted(row.listing_id for row in harness.job.accepted.read().collect()) == [
        1,
        5,
    ]
    assert_same_rows(
        harness.job.quarantine.read().select("listing_id", "outcome").collect(),
        [(2, "missing_title"), (3, "unparsable_price"), (4, "zero_price")],
    )


def test_interrupted_backfill_completes_on_rerun(
    spark, small_dir, tmp_path, monkeypatch
):
    def backfill():
        return QualityGateJob(spark, str(tmp_path)).replay(
            read_listings(spark, small_dir), "ingestion_timestamp"
        )

    fail_before_next_commit(monkeypatch, QualityGateJob)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        backfill()
    for _ in range(2):
        assert_matches_sql(backfill(), small_dir, STREAM_QUALITY_GATE)
    assert (
        len(QualityGateJob(spark, str(tmp_path)).accepted.folders()) == NUM_DELIVERIES
    )


def test_daily_prices_handle_late_duplicate_and_future_dated_rows(
    spark, tmp_path, monkeypatch
):
    harness = StreamJobHarness(spark, DailyPricesJob, tmp_path)
    harness.deliver(
        make_listing(1, "TV", "10", 1),
        make_listing(2, "TV", "99", loaded=2, fetched=24 * 30),
    )
    fail_before_next_commit(monkeypatch, DailyPricesJob)
    harness.deliver_with_stop(make_listing(1, "TV", "10", loaded=48, fetched=1))
    just_in_time = make_listing(3, "TV", "30", loaded=48, fetched=0)
    too_late = make_listing(4, "TV", "5", loaded=200, fetched=0)
    harness.deliver(just_in_time, too_late, make_listing(5, "TV", "7", 200))
    query = harness.deliver(make_listing(2, "TV", "99", loaded=201, fetched=24 * 30))

    assert_same_rows(
        harness.job.read()
        .select("fetch_date", "listings", "min_price", "avg_price")
        .collect(),
        [
            (date(2026, 3, 2), 2, 10.0, 20.0),
            (date(2026, 3, 10), 1, 7.0, 7.0),
            (date(2026, 4, 1), 1, 99.0, 99.0),
        ],
    )
    assert [row.listing_id for row in harness.job.too_late.read().collect()] == [4]
    assert (
        count_state_rows(query) == 2
    ), "the two listings of the closed first day must be forgotten"


def test_market_gap_requires_both_markets_and_evicts_expired_state(spark, tmp_path):
    harness = StreamJobHarness(spark, MarketGapJob, tmp_path)
    harness.deliver(make_listing(1, None, "$20", 1))
    assert harness.job.read().isEmpty()
    harness.deliver(make_listing(2, None, "300", 2))
    harness.deliver(
        make_listing(3, None, "150", loaded=40, fetched=3),
        make_listing(4, None, "1", 200),
    )
    query = harness.deliver(make_listing(5, None, "2", 201))
    assert harness.job.read().collect() == [("A1", date(2026, 3, 2), 150.0, 75.0, 2.0)]
    assert count_state_rows(query) == 1
