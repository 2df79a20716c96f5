"""Command-line interface. Each subcommand runs a job function, with options derived from its signature."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfgap.functions.prices import PRICE_PARSERS
from shelfgap.plans.cleaning import staged
from shelfgap.plans.cleaning.extract_files import clean_files
from shelfgap.plans.cleaning.standardize import MARKETPLACE, SEARCH
from shelfgap.plans.collection.dumps import explore_dumps
from shelfgap.plans.lake import incremental
from shelfgap.plans.lake.refresh import refresh_lake
from shelfgap.plans.pricing.checks import check_export, format_failed_checks
from shelfgap.plans.pricing.comparison import compare_catalogs
from shelfgap.plans.pricing.from_extracts import (
    compare_dumps,
    compare_extract_files,
    compare_extracts,
)
from shelfgap.reporting import log
from shelfgap.session import build_session
from shelfgap.sources.filesystem import SourceNotFoundError
from shelfgap.sources.stored import StoredTable
from shelfgap.sources.tables import read_parquet
from shelfgap.streaming.daily import DailyPricesJob, MarketGapJob
from shelfgap.streaming.gates import QualityGateJob, TitleDedupJob
from shelfgap.streaming.lake import BronzeIngestJob, GoldBrandJob, SilverUpsertJob
from shelfgap.streaming.price_drops import PriceDrops

LISTING_STREAMS = {
    "silver": SilverUpsertJob,
    "gold": GoldBrandJob,
    "title-dedup": TitleDedupJob,
    "quality-gate": QualityGateJob,
    "daily-prices": DailyPricesJob,
    "market-gap": MarketGapJob,
    "price-drops": PriceDrops,
}


class ComparisonCheckError(Exception):
    """Raised when the exported comparison fails validation."""


def ingest_stream(
    spark: SparkSession, landing: str, lake: str, every: str | None = None
) -> None:
    """Ingest new files from a landing directory into bronze, once or at a trigger interval such as "1 minute"."""
    BronzeIngestJob(spark, lake).follow(landing, every).awaitTermination()


def listing_stream(
    spark: SparkSession,
    job: str,
    listings: str,
    out: str,
    every: str | None = None,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Run a streaming job on new Parquet files in a listings directory, once or at a trigger interval."""
    reader = spark.readStream.schema(read_parquet(spark, listings).schema)
    stream_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(listings)
    streaming_job = LISTING_STREAMS[job](spark, out)
    streaming_job.start(stream_df, every).awaitTermination()
    return streaming_job.read()


def check_comparison(spark: SparkSession, out: str) -> None:
    """Validate the exported comparison and exit with status 1 if any check fails."""
    if failures := format_failed_checks(check_export(spark, out)):
        raise ComparisonCheckError(f"{len(failures)} checks failed")


def run_query(
    spark: SparkSession, name: str, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run a predefined query, such as plans.pricing.history.price_history, and optionally save the result."""
    result_df = pkgutil.resolve_name(f"shelfgap.{name}")(spark, data_dir)
    return StoredTable(spark, out).replace(result_df).read() if out else result_df


COMMANDS = {
    "refresh-lake": refresh_lake,
    "load-lake": incremental.load_lake,
    "load-bronze": incremental.load_bronze,
    "load-silver": incremental.load_silver,
    "load-gold": incremental.load_gold,
    "ingest-stream": ingest_stream,
    "listing-stream": listing_stream,
    "explore-dumps": explore_dumps,
    "clean-files": clean_files,
    "export-catalogs": staged.export_catalogs,
    "flatten-to-csv": staged.flatten_to_csv,
    "clean-csv": staged.clean_csv,
    "merge-csv": staged.merge_csv,
    "tag-csv": staged.tag_csv,
    "compare-csv": staged.compare_csv,
    "compare-dumps": compare_dumps,
    "compare-files": compare_extract_files,
    "compare-extracts": compare_extracts,
    "compare-catalogs": compare_catalogs,
    "check-comparison": check_comparison,
    "query": run_query,
}


def _parse_source(text: str) -> staged.Source:
    return staged.Source(*text.split(":", 2))


# Extra argparse settings for options that aren't free-form strings.
OPTIONS = {
    "job": {"choices": LISTING_STREAMS},
    "layout": {"choices": (MARKETPLACE, SEARCH)},
    "prices": {"choices": PRICE_PARSERS},
    "rate": {"type": float},
    "files_per_batch": {"type": int},
    "sources": {
        "type": _parse_source,
        "nargs": "+",
        "metavar": "MARKET:LAYOUT:LOCATION",
    },
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfgap")
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            option = "--" + parameter.name.replace("_", "-")
            required = parameter.default is parameter.empty
            option_kwargs = OPTIONS.get(parameter.name, {})
            subparser.add_argument(
                option, required=required, default=parameter.default, **option_kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, preview its result and return the exit status."""
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = COMMANDS[command](build_session(f"shelfgap {command}"), **options)
    except (SourceNotFoundError, ComparisonCheckError) as error:
        log.error("%s", error)
        return 1
    if isinstance(result, DataFrame):
        result.show(truncate=40)
    return 0
