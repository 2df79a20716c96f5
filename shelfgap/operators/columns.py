"""Helpers for column names and projections."""

import operator
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.text import quote_identifier


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def all_not_null(*names: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to Parquet scans."""
    return reduce(operator.and_, map(F.isnotnull, names), F.lit(True))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def normalize_column_names(rows: DataFrame) -> DataFrame:
    """Trim and lowercase column names, raising ``ValueError`` if this produces duplicates."""
    names = [name.strip().lower() for name in rows.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(
            f"Column names clash once trimmed and lower-cased: {', '.join(duplicates)}"
        )
    return rows.toDF(*names)


def resolve_name_collisions(
    requested: Sequence[str], taken: Iterable[str] = ()
) -> dict[str, str]:
    """Map each requested name to an available one, appending underscores if it is empty or in ``taken``."""
    reserved = {"", *taken}
    resolved = {name: name for name in requested}
    for name in sorted(reserved.intersection(requested)):
        used = reserved.union(resolved.values())
        while resolved[name] in used:
            resolved[name] += "_"
    return resolved


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters don't re-evaluate them.

    With ``withColumns``, Catalyst would inline the expression into every filter that references the
    column. A generator acts as an optimization barrier, so each expression is evaluated once per row.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(values)))
