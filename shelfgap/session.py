"""Build the CLI's Spark session and clone sessions for steps that need their own configuration."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfgap.workspace import materialize

CASE_SENSITIVE_SETTING = "spark.sql.caseSensitive"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Searches and streams reuse a few hundred generated classes; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes long rule chains slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "shelfgap", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to the deployment."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session and apply ``settings``. The original, which other threads may be using, is unchanged."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Return a session with case-sensitive column names, cloning ``spark`` if necessary."""
    return (
        spark
        if _is_case_sensitive(spark)
        else with_settings(spark, {CASE_SENSITIVE_SETTING: "true"})
    )


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame to another session in the same Spark application."""
    if df.sparkSession is spark:
        return df
    if _is_case_sensitive(df.sparkSession) and not _is_case_sensitive(spark):
        # A case-insensitive session can't plan a scan of a table whose column names differ only in case.
        df = materialize(df)
    view_name = f"moving_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _is_case_sensitive(spark: SparkSession) -> bool:
    return spark.conf.get(CASE_SENSITIVE_SETTING).lower() == "true"
