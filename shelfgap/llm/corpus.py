"""Helpers for safely selecting columns from document DataFrames and passing extra columns through."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.operators.joins import join_lookup

# Join key for attaching results to source rows. The hash distinguishes rows with the same id but different text.
TEXT_KEY = ["doc_id", "text_hash"]

_KNOWN_COLUMNS = ("doc_id", "text", "n_chars")


def select_exact_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the first exact match for each name, even if other columns duplicate it or differ only in case."""
    return df.toDF(*_working_column_names(df, names)).select(*names)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null text with an empty string."""
    return select_keyed_texts(docs).drop("text_hash")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``TEXT_KEY`` and ``text``, dropping null ids and replacing null text with an empty string."""
    return to_working_schema(docs).select(
        F.col("doc_id").cast("long"), "text_hash", text_or_empty().alias("text")
    )


def to_working_schema(docs: DataFrame) -> DataFrame:
    """Drop null ids, add ``text_hash`` and rename extra columns to avoid collisions until ``restore_schema``."""
    renamed_df = docs.toDF(*_working_column_names(docs, _KNOWN_COLUMNS))
    return renamed_df.where(F.isnotnull("doc_id")).withColumn(
        "text_hash", F.xxhash64(text_or_empty())
    )


def restore_schema(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Project a DataFrame derived from ``to_working_schema(docs)`` back to the original columns of ``docs``."""
    return df.select(*_working_column_names(docs, _KNOWN_COLUMNS)).toDF(*docs.columns)


def join_findings(
    df: DataFrame, findings_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join results on ``TEXT_KEY``, using a join that can split skewed keys across tasks."""
    return join_lookup(df, findings_df, TEXT_KEY, how)


def replace_text(df: DataFrame, condition: Column, new_text: Column) -> DataFrame:
    """Replace ``text`` in rows matching ``condition``, and update their ``n_chars`` if that column exists."""
    df = df.withColumn("text", F.when(condition, new_text).otherwise(F.col("text")))
    if "n_chars" not in df.columns:
        return df
    return df.withColumn(
        "n_chars", F.when(condition, F.length("text")).otherwise(F.col("n_chars"))
    )


def _working_column_names(df: DataFrame, known_columns: tuple[str, ...]) -> list[str]:
    names = df.columns
    return [
        name if name in known_columns and names.index(name) == i else f"_extra_{i}"
        for i, name in enumerate(names)
    ]
