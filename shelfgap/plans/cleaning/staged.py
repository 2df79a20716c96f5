"""Staged file pipeline. Each stage reads the previous stage's CSV export and passes all columns through.

Records are streamed by Spark's CSV reader, so files can be any size. All files of a source share the same header. Two
metadata columns are added: a row's position in its source and, once sources are unioned, that source's layout.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.lexicon import SAR_PER_USD
from shelfgap.functions.text import null_if_marker
from shelfgap.operators.columns import column, normalize_column_names, union_by_name
from shelfgap.operators.dedupe import first_per_key
from shelfgap.operators.ordered import add_ordered_id
from shelfgap.plans.cleaning import rules
from shelfgap.plans.cleaning.standardize import MARKETPLACE, SEARCH, validate_layout
from shelfgap.plans.collection.dumps import (
    get_dataset_location,
    export_datasets,
    flatten_dumps,
)
from shelfgap.plans.matching.catalogs import KSA, US, prepare_products
from shelfgap.plans.pricing.comparison import (
    COMPARISON_COLUMNS,
    compare_prices,
    export_comparison,
)
from shelfgap.reporting import log, write_report
from shelfgap.session import case_sensitive_session, rebind_to_session
from shelfgap.sources.exports import export, read_csv
from shelfgap.sources.raw_files import read_dumps
from shelfgap.sources.tables import table_location
from shelfgap.workspace import new_scratch_dir, run_in_parallel, materialize

PLACE, ORIGIN = "_place", "_origin"
CELLS_SCHEMA = "market string, asin string, column_name string, text_value string, number_value double"


class Source(NamedTuple):
    """A CSV file, directory or export, with the market and layout (``extra`` or ``devices``) of its rows."""

    market: str
    layout: str
    location: str


def flatten_to_csv(spark: SparkSession, dumps: str, out: str) -> dict[str, Source]:
    """Export a directory or bundle of JSON dumps as one flat CSV table per dataset, such as ``ksa_extra``."""

    def build_source(name: str) -> Source:
        layout = SEARCH if name.endswith(f"_{SEARCH}") else MARKETPLACE
        return Source(
            name.partition("_")[0].upper(), layout, get_dataset_location(out, name)
        )

    return {
        name: build_source(name)
        for name in export_datasets(flatten_dumps(read_dumps(spark, dumps)), out)
    }


def clean_csv(spark: SparkSession, source: str, layout: str, out: str) -> DataFrame:
    """Export the first device row per ASIN from a CSV table, with parsed prices, price flags and all source columns."""
    df = _read_csv_table(spark, source)
    if validate_layout(layout) == SEARCH:
        column_mapping = {
            rules.SEARCH_KEYS.get(old, old): new
            for old, new in rules.SEARCH_COLUMNS.items()
        }
        df = df.drop(
            *(column_mapping[name] for name in df.columns if name in column_mapping)
        ).withColumnsRenamed(column_mapping)
    # Expose only the columns the cleaning rules use, to avoid name collisions with other source columns.
    rule_columns = ("asin", *rules.PRICE_COLUMNS, *rules.NON_DEVICE_COLUMNS)
    rule_input = df.select(
        *(_column_or_null(df, name).alias(name) for name in rule_columns),
        F.lit("product_original_price" in df.columns).alias("lists_original_price"),
        F.struct("*").alias("row"),
    )
    cleaned = rules.clean_products(rule_input, [], [F.col("row")[PLACE]])
    flag_columns = ("price_missing", "has_discount")
    column_names = dict.fromkeys(["asin", *df.drop(*flag_columns).columns])
    output_columns = (
        name if name in rule_columns else F.col("row")[name].alias(name)
        for name in column_names
    )
    return export(cleaned.select(*output_columns, *flag_columns), out).read()


def merge_csv(spark: SparkSession, sources: Sequence[Source], out: str) -> None:
    """Export one deduplicated catalog per market from cleaned CSV tables. Marketplace rows take precedence."""

    def export_market_catalog(market: str, df: DataFrame) -> None:
        export(
            first_per_key(df, ["asin"], _precedence_order()),
            get_market_location(out, "final", market),
        )

    run_in_parallel(
        spark,
        *(
            partial(export_market_catalog, *market_and_df)
            for market_and_df in _union_sources_by_market(spark, sources).items()
        ),
    )


def tag_csv(spark: SparkSession, sources: Sequence[Source], out: str) -> None:
    """Export the union of each market's cleaned CSV tables without deduplicating, flagging missing prices or titles."""
    for market, df in _union_sources_by_market(spark, sources, normalize=True).items():
        for name in sorted({"product_price", "product_title"} - set(df.columns)):
            log.warning("The %s sources have no %s column", market, name)
        has_issue = (
            _column_or_null(df, "product_price").isNull()
            | _column_or_null(df, "product_title").isNull()
        )
        tagged = materialize(
            df.withColumns({"market": F.lit(market), "has_issue": has_issue})
        )
        export(tagged, get_market_location(out, "tagged", market))
        counts = tagged.groupBy("market").agg(
            F.count("*").alias("rows"), F.count_if("has_issue").alias("issues")
        )
        write_report(
            "Tagged", counts, get_market_location(out, "tagging_report", market)
        )


def compare_csv(
    spark: SparkSession, ksa: str, us: str, out: str, rate: float = SAR_PER_USD
) -> DataFrame:
    """Compare prices between the KSA and US CSV catalogs, and export the result under ``out``."""
    catalogs = {KSA: _read_csv_table(spark, ksa), US: _read_csv_table(spark, us)}
    ksa_products, us_products = (
        rebind_to_session(spark, _catalog_to_products(df, market))
        for market, df in catalogs.items()
    )
    comparison = compare_prices(ksa_products, us_products, rate=rate).select(
        "ksa_row_id", "us_row_id", *COMPARISON_COLUMNS
    )
    return export_comparison(comparison, ksa_products, out)


def export_catalogs(spark: SparkSession, dumps: str, out: str) -> DataFrame:
    """Flatten, clean and merge JSON dumps, exporting each stage as CSV, and return the unpivoted catalogs."""
    flat_sources = flatten_to_csv(spark, dumps, out)
    cleaned_sources = {
        name: source._replace(location=get_dataset_location(out, name, "cleaned"))
        for name, source in flat_sources.items()
    }
    run_in_parallel(
        spark,
        *(
            partial(
                clean_csv,
                spark,
                flat_sources[name].location,
                target.layout,
                target.location,
            )
            for name, target in cleaned_sources.items()
        ),
    )
    merge_csv(spark, list(cleaned_sources.values()), out)
    markets = sorted({source.market for source in flat_sources.values()} & {KSA, US})
    session = case_sensitive_session(spark)
    unpivoted_catalogs = (
        _unpivot_catalog(
            read_csv(session, get_market_location(out, "final", market)), market
        )
        for market in markets
    )
    return rebind_to_session(
        spark,
        union_by_name(
            [session.createDataFrame([], CELLS_SCHEMA).limit(0), *unpivoted_catalogs]
        ),
    )


def get_market_location(out: str, stage: str, market: str) -> str:
    """Return the export path for a stage and market, such as ``<out>/final_KSA``."""
    return f"{out}/{stage}_{quote(market, safe='')}"


def _read_csv_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a CSV table, convert null markers to nulls, and add the row position column ``PLACE`` if it is missing."""
    df = read_csv(case_sensitive_session(spark), location)
    normalized_columns = [null_if_marker(name).alias(name) for name in df.columns]
    if PLACE in df.columns:
        return df.select(*normalized_columns)
    # Each file is read sequentially by a single task, so the generated IDs increase in record order.
    position = F.format_string(
        "%s:%016x", F.col("_metadata.file_name"), F.monotonically_increasing_id()
    )
    return df.select(*normalized_columns, position.alias(PLACE))


def _union_sources_by_market(
    spark: SparkSession, sources: Sequence[Source], normalize: bool = False
) -> dict[str, DataFrame]:
    session = case_sensitive_session(spark)
    dfs_by_market = {}
    for source in sources:
        df = _read_csv_table(session, source.location).withColumn(
            ORIGIN, F.lit(validate_layout(source.layout))
        )
        dfs_by_market.setdefault(source.market, []).append(
            normalize_column_names(df) if normalize else df
        )
    return {market: union_by_name(dfs) for market, dfs in dfs_by_market.items()}


def _catalog_to_products(catalog: DataFrame, market: str) -> DataFrame:
    # Very large and small prices are exported in scientific notation; the exponent must not be parsed as price digits.
    raw_price = F.col("product_price")
    decimal_string = raw_price.try_cast("decimal(38, 12)").cast("string")
    price = F.when(
        raw_price.rlike(r"\A-?[0-9]\.[0-9]+E-?[0-9]+\z"), decimal_string
    ).otherwise(raw_price)
    df = catalog.select(
        _column_or_null(catalog, ORIGIN).alias(ORIGIN),
        PLACE,
        "product_title",
        price.alias("product_price"),
    )
    return prepare_products(
        add_ordered_id(df, _precedence_order(), "row_id").withColumn(
            "market", F.lit(market)
        )
    )


def _precedence_order() -> list[Column]:
    return [F.col(ORIGIN) != MARKETPLACE, F.col(PLACE)]


def _column_or_null(df: DataFrame, name: str) -> Column:
    return column(name) if name in df.columns else F.lit(None).cast("string")


def _unpivot_catalog(catalog: DataFrame, market: str) -> DataFrame:
    column_names = catalog.drop(PLACE, ORIGIN).columns
    values_by_column = F.map_from_arrays(
        F.lit(column_names), F.array(*map(column, column_names))
    )
    unpivoted = catalog.select(
        "asin", F.explode(values_by_column).alias("column_name", "text")
    ).where(F.isnotnull("text"))
    is_price = F.col("column_name").isin(*rules.PRICE_COLUMNS)
    return unpivoted.select(
        F.lit(market).alias("market"),
        "asin",
        "column_name",
        F.when(~is_price, F.col("text")).alias("text_value"),
        F.when(is_price, F.col("text").cast("double")).alias("number_value"),
    )


def staged_catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KSA and US catalogs from the collected dumps and return one row per non-null value."""
    return export_catalogs(
        spark,
        table_location(data_dir, "product_dumps"),
        new_scratch_dir(spark, "staged"),
    )
