"""Flag matches between different variants of a device, where the price gap would be misleading."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.titles import normalize_title
from shelfgap.operators.columns import compute_once
from shelfgap.plans.matching.best import match_products, filter_matched, with_partner
from shelfgap.plans.matching.catalogs import rename_pair_columns, read_markets

ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"

# Matches a complete number with at most one decimal point, plus an optional separator before the unit.
AMOUNT_PATTERN = r"(?<![0-9.])([0-9]++\.?+[0-9]*+|\.[0-9]++)[ \u00a0-]?"

# Unit regex patterns and their conversion factors, per specification.
SPEC_UNITS = {
    "storage_gb": {"gb(?![a-z])": 1, "tb(?![a-z])": 1024},
    "screen_inches": {'(?:inch|")': 1},
}


def with_specs(products: DataFrame) -> DataFrame:
    """Add the maximum ``storage_gb`` and ``screen_inches`` parsed from each title, or null if none is found."""

    def extract_max_amount(unit_pattern: str) -> Column:
        return F.array_max(
            F.regexp_extract_all(
                "spec_text", F.lit(AMOUNT_PATTERN + unit_pattern), 1
            ).cast("array<double>")
        )

    spec_text = F.translate(
        normalize_title(F.col("title")), ARABIC_INDIC_DIGITS, "0123456789"
    )
    specs = {
        name: F.array_max(
            F.array(
                *(
                    extract_max_amount(pattern) * factor
                    for pattern, factor in units.items()
                )
            )
        )
        for name, units in SPEC_UNITS.items()
    }
    return (
        compute_once(products, spec_text=spec_text).withColumns(specs).drop("spec_text")
    )


def compare_specs(ksa: DataFrame, us: DataFrame) -> DataFrame:
    """Return the best matches with both products' specifications and a ``spec_verdict``.

    Only specifications present in both titles are compared. The verdict is ``conflict`` if any differ,
    ``agree`` if all are equal, and ``unknown`` if there are none to compare.
    """
    pairs = with_partner(
        with_specs(filter_matched(match_products(ksa, us))), with_specs(us), *SPEC_UNITS
    )
    has_conflict = F.greatest(
        *(F.col(name) != F.col(f"partner_{name}") for name in SPEC_UNITS)
    )
    prefixes = {"ksa": "", "us": "partner_"}
    return rename_pair_columns(pairs).select(
        "ksa_row_id",
        "us_row_id",
        *(
            F.col(prefix + name).alias(f"{market}_{name}")
            for name in SPEC_UNITS
            for market, prefix in prefixes.items()
        ),
        F.when(has_conflict, "conflict")
        .when(~has_conflict, "agree")
        .otherwise("unknown")
        .alias("spec_verdict"),
    )


def match_spec_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each best match in the standard catalogue for storage and screen size conflicts."""
    return compare_specs(*read_markets(spark, data_dir))
