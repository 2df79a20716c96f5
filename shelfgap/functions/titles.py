"""Tokenize mixed Arabic and English titles and compute token set similarity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfgap.functions.lexicon import STOP_WORDS, TRANSLATIONS

TOKEN = "[a-z0-9]{2,}"
ARABIC_TERM = "[\u0621-\u064a]{2,}"
WORD = r"[\p{L}\p{N}]{2,}"


def normalize_title(title: Column) -> Column:
    """Lowercase the title and translate known Arabic words to English. Null becomes an empty string."""
    title_lower = translated = F.lower(F.coalesce(title, F.lit("")))
    for arabic, english in TRANSLATIONS:
        translated = F.replace(translated, F.lit(arabic), F.lit(english))
    is_ascii = F.octet_length(title) == F.length(title)
    return F.when(is_ascii, title_lower).otherwise(translated)


def tokenize_normalized(normalized_title: Column) -> Column:
    """Extract sorted, distinct ASCII tokens from a normalized title, excluding stop words and single characters."""
    tokens = F.regexp_extract_all(normalized_title, F.lit(TOKEN), 0)
    return F.sort_array(F.array_except(tokens, F.lit(list(STOP_WORDS))))


def tokenize(title: Column) -> Column:
    """Convert a raw title to the token set used for matching."""
    return tokenize_normalized(normalize_title(title))


def arabic_terms(normalized_title: Column) -> Column:
    """Extract the distinct Arabic words left untranslated by normalization."""
    return F.array_distinct(
        F.regexp_extract_all(normalized_title, F.lit(ARABIC_TERM), 0)
    )


def title_words(title: Column) -> Column:
    """Extract a title's distinct words in any script, untranslated, for use as model features."""
    title_lower = F.lower(F.coalesce(title, F.lit("")))
    return F.array_distinct(F.regexp_extract_all(title_lower, F.lit(WORD), 0))


def jaccard_from_sizes(
    intersection_size: Column, left_size: Column, right_size: Column
) -> Column:
    """Compute Jaccard similarity from the sizes of two sets and their intersection; 0 if both are empty."""
    return intersection_size / F.greatest(
        left_size + right_size - intersection_size, F.lit(1)
    )


def jaccard(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity (intersection over union) of two token sets."""
    return jaccard_from_sizes(
        F.size(F.array_intersect(left, right)), F.size(left), F.size(right)
    )
