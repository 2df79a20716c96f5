"""Check that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from shelfgap.plans.lake.sql import EXACT_WEEKLY_PROFILE
from shelfgap.plans.lake.upkeep import approx_bronze_profile
from shelfgap.plans.matching.best import approx_best_match
from shelfgap.plans.matching.sql import BEST_MATCH, CROSS_MARKET_SCORES
from shelfgap.plans.pricing.spread import QUANTILES, approx_price_quantiles
from shelfgap.plans.pricing.sql import EXACT_ROLLING_ASSORTMENT, PRICES_PER_CATEGORY
from shelfgap.plans.pricing.trends import approx_rolling_assortment
from tests.compare import run_sql


def pair_estimates_with_exact(estimates: list, exact: list) -> list[tuple]:
    """Return (estimated, exact) value pairs, using the first two columns as the join key."""
    estimates, exact = (
        {tuple(row[:2]): row[2:] for row in rows} for rows in (estimates, exact)
    )
    assert estimates.keys() == exact.keys()
    return [(estimates[key], exact[key]) for key in exact]


def test_weekly_profile(spark, rough_dir):
    rows = approx_bronze_profile(spark, rough_dir).collect()
    for estimated, exact in pair_estimates_with_exact(
        rows, run_sql(rough_dir, EXACT_WEEKLY_PROFILE)
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2] == pytest.approx(exact[2], rel=0.05, abs=min(exact[2], 2))


def test_rolling_assortment(spark, rough_dir):
    rows = approx_rolling_assortment(spark, rough_dir).collect()
    for estimated, exact in pair_estimates_with_exact(
        rows, run_sql(rough_dir, EXACT_ROLLING_ASSORTMENT)
    ):
        assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_price_quantiles(spark, rough_dir):
    rows = approx_price_quantiles(spark, rough_dir).collect()
    for (count, *estimates), (prices,) in pair_estimates_with_exact(
        rows, run_sql(rough_dir, PRICES_PER_CATEGORY)
    ):
        assert count == len(prices)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            assert bisect_left(prices, estimate) <= (quantile + 0.005) * count + 1
            assert bisect_right(prices, estimate) >= (quantile - 0.005) * count - 1


def test_approx_best_match_keeps_high_scoring_matches(spark, rough_dir):
    approx_matches = set(map(tuple, approx_best_match(spark, rough_dir).collect()))
    pairs_sql = (
        "SELECT ksa_row_id, us_row_id, match_score FROM ({}) WHERE match_score >= {}"
    )
    assert set(run_sql(rough_dir, pairs_sql.format(BEST_MATCH, 0.5))) <= approx_matches
    assert approx_matches <= set(
        run_sql(rough_dir, pairs_sql.format(CROSS_MARKET_SCORES, 0.15))
    )
