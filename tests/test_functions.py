from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shelfgap.functions import labels, prices, times, titles
from shelfgap.functions.numbers import round_cents
from shelfgap.functions.text import null_if_marker, strip_whitespace
from tests.builders import evaluate_expression

PARSERS = (
    prices.parse_price_without_currency,
    prices.parse_price_from_digits,
    prices.extract_first_number,
)

# Synthetic price strings mapped to the expected result of each parser in PARSERS.
PRICE_PARSING_CASES = {
    "$1299.00": (1299, 1299, 1299),
    "$1,299.00": (None, 1299, 1299),
    "\u200f1299.50\u00a0ريال": (1299.5, 1299.5, 1299.5),
    "SAR 1299": (None, 1299, 1299),
    "12 usd": (None, 12, 12),
    "US$D 7\n": (7, 7, 7),
    "-5": (-5, 5, 5),
    "+.5": (0.5, 0.5, 5),
    "7.": (7, 7, 7),
    "1e3": (1000, 13, 1),
    "1e999": (None, 1999, 1),
    "1.0d": (None, 1, 1),
    "ر.س 1299": (None, 0.1299, 1299),
    "$10.00 - $12.00": (None, None, 10),
    "9" * 400: (None, None, None),
    "١٢٩٩": (None, None, None),
    "nan": (None, None, None),
    "inf": (None, None, None),
    ".": (None, None, None),
    "": (None, None, None),
    None: (None, None, None),
}


def assert_cases(spark, column_fn, cases: dict) -> None:
    assert (
        dict(
            zip(
                cases, evaluate_expression(spark, column_fn(F.col("text")), list(cases))
            )
        )
        == cases
    )


@pytest.mark.parametrize("parser", PARSERS)
def test_price_parsers(spark, parser):
    assert_cases(
        spark,
        parser,
        {
            text: expected[PARSERS.index(parser)]
            for text, expected in PRICE_PARSING_CASES.items()
        },
    )


def test_market_is_inferred_from_currency(spark):
    assert_cases(
        spark,
        prices.infer_market,
        {"$5": "US", "5 USD": "US", "5 usd": "SA", "5": "SA", None: "SA"},
    )


def test_price_format_pattern_collapses_ascii_and_arabic_indic_digits(spark):
    assert_cases(
        spark,
        prices.price_format_pattern,
        {"$1,299.00": "$9,9.9", "١٢3٫٠٠": "9٫9", "free": "free"},
    )


def test_rounding_is_half_away_from_zero_and_tolerates_float_error(spark):
    cases = {
        "1.005": 1.01,
        "-0.125": -0.13,
        "2.674999999999": 2.68,
        "2.67499": 2.67,
        "1e300": 1e300,
    }
    assert_cases(spark, lambda text: round_cents(text.cast("double")), cases)


def test_translations_apply_in_order_and_match_substrings(spark):
    cases = {
        "أبل آيباد 256جيجابايت 8جيجا": "apple ipad 256gb 8gb",
        " تابلت PRO": " tabلت pro",
        None: "",
    }
    assert_cases(spark, titles.normalize_title, cases)


def test_tokens_are_distinct_sorted_ascii_words(spark):
    cases = {
        "Pro pro PRO 15.6-Inch x": ["15", "inch", "pro"],
        "Café ١٢٨ GB\nWi-Fi": ["caf", "fi", "gb", "wi"],
        "Case for Cover with Gen": [],
        "word " * 5000 + "last": ["last", "word"],
        None: [],
    }
    assert_cases(spark, titles.tokenize, cases)


def test_jaccard_is_zero_without_tokens(spark):
    assert_cases(
        spark,
        lambda text: titles.jaccard(titles.tokenize(text), titles.tokenize(text)),
        {"": 0, "aa bb": 1},
    )


def test_labels_follow_rule_precedence(spark):
    assert_cases(
        spark,
        labels.rule_based_brand,
        {"HP or APPLE": "Apple", "Spacer": "Acer", "لينوفو": "Lenovo", None: "Other"},
    )
    assert_cases(
        spark,
        labels.dashboard_brand,
        {"Apple or hp": "HP", "macbook": "MacBook", "": "Other", None: "Unknown"},
    )
    assert_cases(
        spark,
        labels.rule_based_category,
        {"Tablet iPad": "Ipad", "Headphone": "Phone", "CCTV": "TV", None: "Other"},
    )


def test_detects_substring_only_brand_matches(spark):
    cases = {
        "Spacer": True,
        "Spacer by Acer": False,
        "acer14": False,
        "موديل": True,
        "Éacer": True,
        "Box": False,
    }
    assert_cases(
        spark,
        lambda text: labels.is_substring_only_match(
            text, labels.rule_based_brand(text)
        ),
        cases,
    )


def test_null_markers_require_exact_match(spark):
    cases = {
        "N/A": None,
        "": None,
        "nan": None,
        "none": "none",
        " ": " ",
        " NA": " NA",
        None: None,
    }
    assert_cases(spark, lambda _: null_if_marker("text"), cases)


def test_strip_whitespace_handles_unicode(spark):
    assert_cases(spark, strip_whitespace, {"\u00a0\t a b \u2003\n": "a b"})


def test_timestamps_are_utc_regardless_of_session_time_zone(spark):
    # This timestamp falls in the session time zone's DST gap, when clocks jump from 02:00 to 03:00.
    timestamp = times.utc_timestamp("2026-03-08 02:30:00")
    df = spark.range(1).select(
        times.from_epoch_seconds(F.lit(9_999_999_999)),
        times.from_epoch_seconds(F.unix_seconds(times.as_instant(timestamp))),
        times.utc_week_start(timestamp),
    )
    assert tuple(df.first()) == (
        datetime(2286, 11, 20, 17, 46, 39),
        datetime(2026, 3, 8, 2, 30),
        date(2026, 3, 2),
    )
