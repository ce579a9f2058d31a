"""Edge cases of the column functions and small operators, on rows built here."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ratescope.functions import (
    census_region,
    normalize_key,
    normalize_zip,
    null_tokens,
    parse_count,
    parse_year,
    prefix_flag,
    size_bucket,
    split_code_label,
)
from ratescope.operators import cities, rates, runs


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def apply(spark, values, expr, dtype="string"):
    rows = one_col(spark, values, dtype).select("i", expr.alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


def test_normalize_key_strips_tabs_and_no_break_spaces(spark):
    assert apply(spark, [" a\t", " b ", None, "  ", "é x"], normalize_key("v")) == [
        "A", "B", "NAN", "", "É X"
    ]


def test_null_tokens_matches_exactly(spark):
    out = apply(spark, ["N/A", " N/A", "", "nan", "NaN", "none", "x"], null_tokens("v"))
    assert out == [None, " N/A", None, None, None, "none", "x"]


def test_split_code_label(spark):
    df = one_col(spark, ["31-33 - M", "1 - a - b", "Other", None, " 54 -x", "22 -  Utilities "])
    code, label = split_code_label("v")
    rows = df.select("i", code.alias("c"), label.alias("l")).orderBy("i").collect()
    assert [(r.c, r.l) for r in rows] == [
        ("31-33", "M"), ("1", "a - b"), ("Other", None), ("nan", None), ("54 -x", None), ("22", "Utilities")
    ]


def test_normalize_zip(spark):
    assert apply(spark, ["2139.0", "12345-6789", "123456789", "x", None, "02139", "none"], normalize_zip("v")) == [
        "02139", "12345", "123456789", None, None, "02139", None
    ]


def test_prefix_flag_and_region(spark):
    assert apply(spark, ["54", "31-33", "33", "Other", None], prefix_flag("v")) == [1, 0, 1, 0, 0]
    assert apply(spark, ["DC", "PR", "XX", "TX", None], census_region("v")) == [
        "South", "Other", "Other", "South", "Other"
    ]


def test_size_buckets_are_right_closed(spark):
    out = apply(spark, [1, 2, 5, 6, 25, 26, 100, 101, None], size_bucket("v"), "bigint")
    assert out == ["single", "small", "small", "medium", "medium", "large", "large", "mega", None]


def test_parse_count(spark):
    values = ["1,234", "3.7", "-3.7", " 4 ", "1e2", "5d", None, "4\t", "N/A", ".5", "+2", "9e40"]
    assert apply(spark, values, parse_count("v")) == [0, 3, -3, 4, 100, 0, 0, 4, 0, 0, 2, 0]


def test_parse_year(spark):
    assert apply(spark, ["2024", None, "2024.0", "2024.5", "abc"], parse_year("v")) == [2024, None, 2024, None, None]


def test_city_rollup_rate_is_ratio_of_sums(spark):
    df = spark.createDataFrame(
        [("TX", "A", "e1", 1, 1, 0, 1, 0.5, "South"), ("TX", "A", "e2", 9, 0, 9, 0, 0.0, "South")],
        "state string, city string, employer string, total_petitions long, total_approvals long, "
        "total_denials long, is_stem long, share_continuing double, region string",
    )
    r = cities.city_outcomes(df).first()
    assert r.approval_rate == pytest.approx(0.1) and r.share_stem == pytest.approx(0.5) and r.n_employers == 2


def test_city_attributes_first_non_null_and_wage_cap(spark):
    df = spark.createDataFrame(
        [
            (1, " tx", "a", 100000.0, None, None, 1.0, 1.0, 1.0, None),
            (2, "TX", "A ", 500000.0, None, 5.0, None, 2.0, 2.0, 0.3),
            (3, "TX", "A", 500001.0, None, 7.0, 3.0, 3.0, 3.0, 0.4),
            (4, "TX", "A", float("nan"), None, 9.0, 4.0, 4.0, 4.0, 0.5),
        ],
        "row_id long, employer_state string, employer_city string, avg_annual_wage double, "
        "lca_applications long, population double, density double, avg_rent_2022 double, "
        "employed_pct double, unemployed_z double",
    )
    r = cities.city_attributes(df).first()
    assert (r.state, r.city) == ("TX", "A")
    assert r.avg_wage == pytest.approx(300000.0)
    assert r.population == 5.0 and r.density == 1.0 and r.unemployed_z == pytest.approx(0.3)
    assert r.lca_applications == 0 and r.log_lca == 0.0


def test_min_volume_filter_drops_null_labels(spark):
    df = spark.createDataFrame(
        [("a", 99, 90), ("b", 100, 90), (None, 500, 400)],
        "naics_label string, total_petitions long, total_approvals long",
    )
    out = rates.approval_by_industry(df).collect()
    assert [r.naics_label for r in out] == ["b"]


def test_pearson_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 0.1), (1.0, 0.2), (1.0, 0.3)], "x double, y double")
    r = cities.pearson(df, "x", "y").first()
    assert r.n == 3 and r.r is None


def test_residual_share_is_strict(spark):
    df = spark.createDataFrame(
        [(1, 1, 0.05, 0.0), (1, 2, 0.0, 0.06), (1, 2, 0.0, 0.06)],
        "run_id long, row_id long, y_true double, y_pred double",
    )
    r = runs.residual_summary(df).first()
    assert r.n == 2 and r.share_off == pytest.approx(0.5)


def test_extremes_repeat_with_few_groups(spark):
    df = spark.createDataFrame(
        [("a", 1, 1, 0.1), ("b", 1, 1, 0.5), ("c", 1, 1, 0.9)],
        "state string, petitions long, approvals long, approval_rate double",
    )
    rows = rates.extremes(df, "state", 2).orderBy("position").collect()
    assert [(r.position, r.state) for r in rows] == [(1, "a"), (2, "b"), (3, "b"), (4, "c")]


def test_regression_scores_edge_cases(spark):
    df = spark.createDataFrame(
        [("x", 0.0, 1.0), ("x", 1.0, 0.0), ("c", 0.5, 0.5), ("c", 0.5, 0.5), ("d", 0.5, 0.5), ("d", 0.5, 0.4)],
        "run string, y double, p double",
    ).withColumn("residual", F.col("y") - F.col("p"))
    got = {r.run: r for r in runs.regression_scores(df, ["run"], y="y").collect()}
    assert got["x"].r2 == pytest.approx(-3.0) and got["x"].mae == pytest.approx(1.0)
    assert got["c"].r2 == 1.0 and got["d"].r2 == 0.0


def test_missing_required_column_fails_before_any_job(spark, tmp_path):
    from ratescope.sources import MissingColumnsError, read_filings

    path = tmp_path / "petition_filings.parquet"
    spark.createDataFrame([(1, "x")], "row_id long, employer string").write.parquet(str(path))
    with pytest.raises(MissingColumnsError):
        read_filings(spark, str(tmp_path))


def test_unknown_table_raises(spark, tmp_path):
    from ratescope.sources import read_runs

    with pytest.raises(AnalysisException):
        read_runs(spark, str(tmp_path))
