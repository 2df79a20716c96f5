"""Derive brand and category labels from title keywords."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfgap.functions.lexicon import BRAND_KEYWORDS, CATEGORY_KEYWORDS, LISTED_BRANDS
from shelfgap.functions.text import contains_any, contains_word

OTHER = "Other"
UNKNOWN = "Unknown"


def first_matching_label(
    title: Column, keywords: Mapping[str, Sequence[str]]
) -> Column:
    """Return the first label with a keyword anywhere in the lowercased title, or ``Other`` if none matches."""
    title_lower = F.lower(title)
    matches = [
        F.when(contains_any(title_lower, words), label)
        for label, words in keywords.items()
    ]
    return F.coalesce(*matches, F.lit(OTHER))


def rule_based_brand(title: Column) -> Column:
    """Classify the brand using ordered English and Arabic keyword rules."""
    return first_matching_label(title, BRAND_KEYWORDS)


def rule_based_category(title: Column) -> Column:
    """Classify the device category using ordered English and Arabic keyword rules."""
    return first_matching_label(title, CATEGORY_KEYWORDS)


def dashboard_brand(title: Column) -> Column:
    """Return the first matching dashboard brand, ``Other`` if none matches, or ``Unknown`` for a null title."""
    # Avoid conditional branches so that Spark lowercases the title once for all predicates.
    matches = F.array(
        title.isNull(),
        *(F.lower(title).contains(name.lower()) for name in LISTED_BRANDS)
    )
    return F.get(
        F.lit([OTHER, UNKNOWN, *LISTED_BRANDS]),
        F.array_position(matches, True).cast("int"),
    )


def is_substring_only_match(title: Column, brand: Column) -> Column:
    """Check whether the rule-based brand matches only inside a longer word, such as Acer in "Spacer"."""
    title_lower = F.lower(title)
    checks = [
        F.when(brand == name, ~contains_word(title_lower, words))
        for name, words in BRAND_KEYWORDS.items()
    ]
    return F.coalesce(*checks, F.lit(False))
