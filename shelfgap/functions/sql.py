"""DuckDB SQL equivalents of the column expressions, used in the reference queries that jobs are tested against."""

from collections.abc import Iterable, Mapping, Sequence

from shelfgap.functions import lexicon


def to_literal_list(values: Iterable[str]) -> str:
    """Format strings as a comma-separated list of SQL literals."""
    return ", ".join(f"'{value}'" for value in values)


def round_cents(value: str) -> str:
    """Round half away from zero, first to six decimals and then to two."""
    return f"round(({value})::DECIMAL(38, 6), 2)::DOUBLE"


def null_if_marker(text: str) -> str:
    """Convert null markers to NULL."""
    return f"CASE WHEN {text} NOT IN ({to_literal_list(lexicon.NULL_MARKERS)}) THEN {text} END"


def parse_price_from_digits(text: str) -> str:
    """Parse the amount after removing everything except ASCII digits and dots."""
    return f"try_cast(regexp_replace({text}, '[^0-9.]', '', 'g') AS DOUBLE)"


def parse_price_without_currency(text: str) -> str:
    """Strip known currency markers and parse the remainder as a number."""
    for marker in lexicon.CURRENCY_MARKS:
        text = f"replace({text}, '{marker}', '')"
    number_pattern = (
        r"^[\s\pZ]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\pZ]*$"
    )
    return f"try_cast(regexp_extract({text}, '{number_pattern}', 1) AS DOUBLE)"


def market(text: str) -> str:
    """Infer the market from a price string."""
    return f"CASE WHEN contains({text}, '$') OR contains({text}, 'USD') THEN 'US' ELSE 'SA' END"


def normalize_title(title: str) -> str:
    """Lowercase the title and translate known Arabic words to English."""
    expr = f"lower(coalesce({title}, ''))"
    for arabic, english in lexicon.TRANSLATIONS:
        expr = f"replace({expr}, '{arabic}', '{english}')"
    return expr


def tokens(title: str) -> str:
    """Tokenize the title into a sorted list of distinct tokens."""
    words = f"list_distinct(regexp_extract_all({normalize_title(title)}, '[a-z0-9]+'))"
    return f"list_sort(list_filter({words}, lambda w: length(w) > 1 AND w NOT IN ({to_literal_list(lexicon.STOP_WORDS)})))"


def jaccard(left: str, right: str) -> str:
    """Compute the Jaccard similarity of two token lists."""
    return f"len(list_intersect({left}, {right})) / greatest(len(list_distinct({left} || {right})), 1)"


def label(title: str, keywords: Mapping[str, Sequence[str]]) -> str:
    """Select the first label with a keyword in the title."""
    patterns = {name: "|".join(words) for name, words in keywords.items()}
    rules = (
        f"WHEN regexp_matches(lower({title}), '{pattern}') THEN '{name}'"
        for name, pattern in patterns.items()
    )
    return f"CASE {' '.join(rules)} ELSE 'Other' END"


def brand(title: str) -> str:
    """Classify the brand using keyword rules."""
    return label(title, lexicon.BRAND_KEYWORDS)


def category(title: str) -> str:
    """Classify the device category using keyword rules."""
    return label(title, lexicon.CATEGORY_KEYWORDS)


def dashboard_brand(title: str) -> str:
    """Classify the brand using the dashboard's brand list."""
    keywords = {name: [name.lower()] for name in lexicon.LISTED_BRANDS}
    return f"CASE WHEN {title} IS NULL THEN 'Unknown' ELSE {label(title, keywords)} END"
