"""Parse amounts and markets from price strings, and compare SAR and USD prices.

Price formats vary across sources, and the three parsers trade off coverage against safety:

=============  ============================  =======================  ====================
text           parse_price_without_currency  parse_price_from_digits  extract_first_number
=============  ============================  =======================  ====================
``$1299.00``   1299                          1299                     1299
``$1,299.00``  null                          1299                     1299
``-5``         -5                            5                        5
``2 for $30``  null                          230                      2
=============  ============================  =======================  ====================

None of the parsers raises on malformed input.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfgap.functions.lexicon import CURRENCY_MARKS, DOLLAR_MARKS, SAR_PER_USD
from shelfgap.functions.numbers import round_cents
from shelfgap.functions.text import contains_any

PADDED_NUMBER = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)
GROUPED_NUMBER = r"[0-9][0-9,]*(?:\.[0-9]+)?"


def _finite_number(text: Column) -> Column:
    return F.nullif(
        F.nullif(text.try_cast("double"), F.lit(math.inf)), F.lit(-math.inf)
    )


def parse_price_without_currency(text: Column) -> Column:
    """Strip known currency markers and parse the remainder, returning null if it isn't a number."""
    for marker in CURRENCY_MARKS:
        text = F.replace(text, F.lit(marker))
    return _finite_number(F.regexp_extract(text, PADDED_NUMBER, 1))


def parse_price_from_digits(text: Column) -> Column:
    """Parse the amount after removing everything except ASCII digits and dots."""
    return _finite_number(F.regexp_replace(text, "[^0-9.]+", ""))


def extract_first_number(text: Column) -> Column:
    """Extract the first number, allowing commas as thousands separators and ignoring the sign."""
    return _finite_number(
        F.replace(F.regexp_extract(text, GROUPED_NUMBER, 0), F.lit(","))
    )


# Parsers keyed by the names used in the parser audit.
PRICE_PARSERS = {
    "token": parse_price_without_currency,
    "digits": parse_price_from_digits,
    "number": extract_first_number,
}


def price_format_pattern(text: Column) -> Column:
    """Derive a price's format pattern by replacing each run of ASCII or Arabic-Indic digits with a single 9."""
    return F.regexp_replace(text, "[0-9\u0660-\u0669]+", "9")


def infer_market(text: Column) -> Column:
    """Return ``US`` if the price string contains a dollar marker, otherwise ``SA``."""
    return F.when(contains_any(text, DOLLAR_MARKS), "US").otherwise("SA")


def to_sar(amount: Column, market: Column) -> Column:
    """Convert an amount from its market's currency to SAR."""
    return amount * F.when(market == "US", SAR_PER_USD).otherwise(1.0)


def price_ratio(ksa_sar: Column, us_usd: Column) -> Column:
    """Return the ratio of the Saudi price to the US price in SAR, or null unless both are positive."""
    return F.when(
        (ksa_sar > 0) & (us_usd > 0), F.try_divide(ksa_sar, us_usd * SAR_PER_USD)
    )


def price_gap_columns(
    ksa_sar: Column, us_usd: Column, rate: float = SAR_PER_USD
) -> dict[str, Column]:
    """Build the Saudi-minus-US price gap columns at ``rate`` SAR per USD, rounding only the final values."""
    us_sar = us_usd * rate
    return {
        "price_us_in_sar": round_cents(us_sar),
        "price_diff_sar": round_cents(ksa_sar - us_sar),
        "price_diff_percent": round_cents(F.try_divide(ksa_sar - us_sar, us_sar) * 100),
    }
