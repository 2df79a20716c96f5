"""String matching and cleaning helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfgap.functions.lexicon import NULL_MARKERS


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings, ignoring word boundaries."""
    return reduce(operator.or_, (text.contains(substring) for substring in substrings))


def contains_word(text: Column, words: Iterable[str]) -> Column:
    """Check whether any of the words occurs with no letter directly before or after it."""
    alternation = "|".join(rf"\Q{word}\E" for word in words)
    return text.rlike(rf"(?:\A|\P{{L}})(?:{alternation})(?!\p{{L}})")


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave non-breaking spaces and tabs."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def null_if_marker(col_name: str) -> Column:
    """Replace empty strings and exact null markers in the column ``col_name`` with null.

    This is applied to every column of wide tables, and a single SQL expression is much faster to build than
    one literal per marker and column.
    """
    markers = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return F.expr(
        f"CASE WHEN {quote_identifier(col_name)} NOT IN ({markers}) THEN {quote_identifier(col_name)} END"
    )


def quote_identifier(col_name: str) -> str:
    """Quote a column name so that dots and backticks in it are treated literally."""
    return "`" + col_name.replace("`", "``") + "`"
