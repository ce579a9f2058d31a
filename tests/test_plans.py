"""Physical plans stay on the JVM and results do not depend on how the input is partitioned."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ratescope import jobs
from ratescope.operators import cities, features
from ratescope.operators.cleaning import clean_filings

BATCH_JOBS = (
    "land_raw_filings", "clean_filings", "build_features", "city_table", "merge_coverage", "unmatched_cities",
    "approval_by_state", "approval_by_industry", "approval_by_region", "approval_by_size_bucket",
    "approval_by_stem", "state_industry_rates", "rate_by_fiscal_year", "rate_by_landing_year",
    "rate_by_state_year", "employer_rates", "top_employers", "employer_totals", "mean_group_rate",
    "state_extremes", "industry_chart_data", "variance_decomposition", "approval_rate_histogram",
    "near_perfect_share", "duplicate_grain_filings", "dropped_filings_by_reason",
    "approx_distinct_employers_by_city", "approx_rate_quantiles_by_state", "wage_rate_correlation",
    "holdout_metrics", "residual_histogram", "residual_by_group", "top_importances",
    "run_results_long", "best_model_per_run", "enrichment_delta", "rejected_metric_runs",
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _children(node) -> list:
    if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        return [node.inputPlan()]
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _unbounded_global_windows(node) -> list[str]:
    """Window operators without partition keys whose input is not cut by a limit first."""
    found = []
    if node.getClass().getSimpleName() == "WindowExec" and node.partitionSpec().isEmpty():
        below, bounded = _children(node), False
        while below:
            name = below[0].getClass().getSimpleName()
            if name in ("TakeOrderedAndProjectExec", "GlobalLimitExec", "CollectLimitExec"):
                bounded = True
                break
            below = _children(below[0])
        if not bounded:
            found.append(node.toString())
    for child in _children(node):
        found.extend(_unbounded_global_windows(child))
    return found


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_and_no_global_window(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = _plan(df)
    assert "PythonUDF" not in plan and "EvalPython" not in plan, plan
    # A window without partition keys puts all of its input in one task; it is allowed only
    # over the few rows left by a top-k limit.
    assert _unbounded_global_windows(df._jdf.queryExecution().executedPlan()) == []


def test_global_window_check_detects_one(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(100).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert len(_unbounded_global_windows(df._jdf.queryExecution().executedPlan())) == 1
    limited = spark.range(100).orderBy("id").limit(5).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert _unbounded_global_windows(limited._jdf.queryExecution().executedPlan()) == []


def test_employer_volume_is_a_join_not_a_window(spark, sf0001):
    plan = _plan(jobs.build_features(spark, sf0001))
    assert "Window" not in plan
    assert "Join" in plan


def test_hot_employer_is_split_where_totals_are_not_broadcast(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.shuffle.partitions": "8",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        other = F.concat(F.lit("E"), (F.col("id") % 5000).cast("string"))
        lines = spark.range(0, 40_000, 1, 8).select(
            "id", F.when(F.col("id") % 2 == 0, "HOT").otherwise(other).alias("employer"), F.lit(2).alias("n")
        )
        joined = features.attach_group_total(lines, "employer", "n", "total")
        rows = joined.collect()
        assert "SortMergeJoin(skew=true)" in _plan(joined)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert joined.columns == ["employer", "id", "n", "total"]
    assert len(rows) == 40_000
    assert {r["total"] for r in rows if r["employer"] == "HOT"} == {40_000}


def test_reports_that_need_no_employer_volume_skip_its_join(spark, sf0001):
    assert "Join" not in _plan(jobs.approval_by_state(spark, sf0001))


def test_city_rollup_is_hash_aggregated(spark, sf0001):
    """Only the removal of re-landed copies (keyed by row_id) may sort; the roll-up hashes."""
    plan = _plan(cities.city_outcomes(jobs.build_features(spark, sf0001)))
    for line in plan.splitlines():
        if "SortAggregate(" in line:
            assert re.search(r"SortAggregate\(key=\[row_id#\d+L\]", line), line


def _rows(df) -> list[tuple]:
    """Rows as a sorted multiset; doubles to 9 places, since sums may be added in another order."""
    rows = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=repr)
