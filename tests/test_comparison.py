import pytest

from shelfgap import cli
from shelfgap.plans.matching.coverage import find_unmatched
from shelfgap.plans.matching.sql import TITLE_SCORES
from shelfgap.plans.matching.title_pairs import one_to_one_matching
from shelfgap.plans.pricing.checks import (
    check_comparison,
    check_export,
    format_failed_checks,
)
from shelfgap.plans.pricing.comparison import (
    COMPARISON_COLUMNS,
    compare_catalogs,
    compare_prices,
)
from shelfgap.sources.stored import StoredTable
from tests import brute_force
from tests.builders import (
    CATALOG_SCHEMA,
    list_exported_files,
    read_exported_rows,
    make_df,
    make_market_dfs,
    write_files,
)
from tests.compare import assert_same_rows, run_sql


def words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


def test_best_match_edge_cases(spark):
    ksa_df, us_df = make_market_dfs(
        spark,
        ksa=[
            ("سامسونج جالكسي", "375 ريال"),
            (words("a", 20), "10"),
            (words("b", 21), "10"),
            ("lamp red", "10"),
            ("free gift", "5"),
            ("nothing alike", "5"),
            (None, "5"),
        ],
        us=[
            ("Samsung Galaxy Two", "$80"),
            ("Samsung Galaxy One", "$1"),
            (words("a", 3), "1"),
            (words("b", 3), "1"),
            ("lamp red", None),
            ("lamp red big", "1"),
            ("free gift", "0"),
        ],
    )
    columns = (
        "ksa_row_id",
        "us_row_id",
        "price_diff_sar",
        "price_diff_percent",
        "match_score",
    )
    assert_same_rows(
        compare_prices(ksa_df, us_df).select(*columns).collect(),
        [
            (1, 101, 75.0, 25.0, 0.67),
            (2, 103, 6.25, 166.67, 0.15),
            (5, 107, 5.0, None, 1.0),
        ],
    )
    assert_same_rows(
        find_unmatched(ksa_df, us_df).drop("product_title").collect(),
        [
            (3, 3 / 21, "below_threshold"),
            (6, 0.0, "no_shared_token"),
            (7, 0.0, "no_tokens"),
        ],
    )


def test_one_to_one_matching_equals_greedy_reference(spark, rough_dir):
    pairs_sql = f"SELECT ksa_row_id, us_row_id, match_score FROM ({TITLE_SCORES}) WHERE match_score >= 0.5"
    assert_same_rows(
        one_to_one_matching(spark, rough_dir).collect(),
        brute_force.match_greedily(run_sql(rough_dir, pairs_sql)),
    )


@pytest.mark.usefixtures("many_partitions")
def test_export_is_sorted_by_match_score_descending(spark, small_dir, tmp_path):
    comparison_df = compare_catalogs(
        spark, f"{small_dir}/market_catalog.parquet", str(tmp_path)
    )
    scores = [
        float(row["match_score"])
        for row in read_exported_rows(spark, tmp_path / "price_comparison")
    ]
    assert scores == sorted(
        (row.match_score for row in comparison_df.collect()), reverse=True
    )


def test_export_writes_header_when_there_are_no_matches(spark, tmp_path):
    make_df(spark, [(1, "KSA", "lamp", "5")], CATALOG_SCHEMA).write.parquet(
        f"{tmp_path}/catalog"
    )
    assert compare_catalogs(spark, f"{tmp_path}/catalog", str(tmp_path)).isEmpty()
    [export_file] = list_exported_files(spark, tmp_path / "price_comparison", "*.csv")
    assert export_file.read_text().strip().split(",") == [
        "ksa_row_id",
        "us_row_id",
        *COMPARISON_COLUMNS,
    ]
    assert format_failed_checks(check_export(spark, str(tmp_path))) == [
        "not_empty of table (1 rows)"
    ]


def test_every_failing_check_is_reported(spark):
    # Synthetic rows: the first is off by 0.01, which is within tolerance; the rest cover each failure type.
    rows = [("a", "3", "1", "33.34"), ("a", "3", "1", "33.35"), (None, "0", "1", None)]
    schema = "product_title_ksa string, price_us_in_sar string, price_diff_sar string, price_diff_percent string"
    assert format_failed_checks(check_comparison(make_df(spark, rows, schema))) == [
        "not_null of product_title_ksa (1 rows)",
        "column_present of product_title_us (3 rows)",
        "not_null of price_diff_percent (1 rows)",
        "positive of price_us_in_sar (1 rows)",
        "percent_formula of price_diff_percent (1 rows)",
    ]


def test_cli_builds_and_validates_comparison_from_csv_files(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    extracts_dir = write_files(
        tmp_path / "in",
        [
            (
                "KSA_Products.csv",
                "asin,product_title,product_price\nA,أبل ايباد اير,450 ريال\n",
            ),
            ("US_Search_Devices.csv", "title,price,productId\nApple iPad Air,$100,7\n"),
        ],
    )
    assert cli.main(["check-comparison", "--out", str(tmp_path)]) == 1
    assert (
        cli.main(["compare-files", "--extracts", extracts_dir, "--out", str(tmp_path)])
        == 0
    )
    assert cli.main(["check-comparison", "--out", str(tmp_path)]) == 0

    [row] = read_exported_rows(spark, tmp_path / "price_comparison")
    assert (row["us_asin"], row["price_diff_percent"]) == ("7", "20.0")
    assert len(read_exported_rows(spark, tmp_path / "final_catalog")) == 2
    assert "Apple iPad Air" in capsys.readouterr().out


def test_cli_writes_query_result(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    query_name = "plans.matching.scoring.match_threshold_sweep"
    assert (
        cli.main(
            [
                "query",
                "--name",
                query_name,
                "--data-dir",
                small_dir,
                "--out",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert StoredTable(spark, str(tmp_path)).read().count() == 20
