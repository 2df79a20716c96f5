"""Data quality checks for an exported price comparison."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.numbers import percent
from shelfgap.operators.columns import column
from shelfgap.operators.totals import build_summary_rows
from shelfgap.plans.pricing.comparison import compare_catalogs, read_exported_comparison
from shelfgap.reporting import log
from shelfgap.sources.stored import StoredTable
from shelfgap.sources.tables import table_location
from shelfgap.workspace import new_scratch_dir

# Columns that must be present and non-null.
REQUIRED_COLUMNS = (
    "product_title_ksa",
    "product_title_us",
    "price_diff_sar",
    "price_diff_percent",
)

# Allowed difference, in percentage points, between the reported gap and the gap recomputed from rounded amounts.
PERCENT_TOLERANCE = 0.01


def check_comparison(comparison: DataFrame) -> DataFrame:
    """Run all checks in a single pass and return one row per check and subject with its failed row count."""
    column_names = comparison.columns
    failure_counts = {("not_empty", "table"): (F.count("*") == 0).cast("bigint")}
    for name in REQUIRED_COLUMNS:
        if name in column_names:
            failure_counts["not_null", name] = F.count_if(F.isnull(name))
        else:
            failure_counts["column_present", name] = F.greatest(F.count("*"), F.lit(1))
    for name in filter(_is_price_column, column_names):
        failure_counts["positive", name] = F.count_if(_try_cast_double(name) <= 0)
    if {"price_diff_sar", "price_us_in_sar", "price_diff_percent"} <= set(column_names):
        error = percent(
            _try_cast_double("price_diff_sar"), _try_cast_double("price_us_in_sar")
        ) - _try_cast_double("price_diff_percent")
        failure_counts["percent_formula", "price_diff_percent"] = F.count_if(
            F.round(F.abs(error), 4) > PERCENT_TOLERANCE
        )

    report_rows = (
        {"check_name": check, "subject": subject, "failed_rows": count}
        for (check, subject), count in failure_counts.items()
    )
    return build_summary_rows(comparison, report_rows).withColumn(
        "passed", F.col("failed_rows") == 0
    )


def _is_price_column(name: str) -> bool:
    name = name.lower()
    return "price" in name and "diff" not in name and "percent" not in name


def _try_cast_double(name: str) -> Column:
    return column(name).try_cast("double")


def format_failed_checks(report: DataFrame) -> list[str]:
    """Return one message for each failed check in the report."""
    failed_checks = report.where(~F.col("passed")).collect()
    return [
        f"{row.check_name} of {row.subject} ({row.failed_rows} rows)"
        for row in failed_checks
    ]


def check_export(spark: SparkSession, out: str) -> DataFrame:
    """Validate the comparison exported under ``out``, write the report alongside it, and log the result."""
    report = check_comparison(read_exported_comparison(spark, out))
    report = StoredTable(spark, f"{out}/comparison_checks").replace(report).read()
    if failures := format_failed_checks(report):
        log.warning("Comparison checks failed: %s", "; ".join(failures))
    else:
        log.info("All comparison checks passed")
    return report


def comparison_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the standard price comparison, read it back and validate it."""
    out = new_scratch_dir(spark, "comparison")
    compare_catalogs(spark, table_location(data_dir, "market_catalog"), out)
    return check_export(spark, out)
