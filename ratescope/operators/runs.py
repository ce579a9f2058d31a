"""Reports over what model runs leave behind: metrics documents, importances, predictions.

A run's metrics are one row holding an array of per-model results, so per-run questions
(best model, enriched-vs-structural gain) are answered with array functions on that row and
need no shuffle at all. Importances and predictions are long tables and are aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratescope import presets
from ratescope.operators.distribution import histogram_sql, histogram

RESULT_FIELDS: tuple[str, ...] = ("spec", "model", "r2", "mae", "mean_target", "std_target", "n_train", "n_test")


def results_long(runs: DataFrame) -> DataFrame:
    """One row per element of each run's results, with its 1-based position; empty runs vanish."""
    return runs.select("run_id", "level", F.posexplode("results").alias("_pos", "_r")).select(
        "run_id",
        "level",
        (F.col("_pos") + 1).cast("int").alias("position"),
        *[F.col("_r")[f].alias(f) for f in RESULT_FIELDS],
    )


def _scored(results: Column) -> Column:
    return F.filter(results, lambda e: e["r2"].isNotNull() & ~F.isnan(e["r2"]))


def best_model_per_run(runs: DataFrame, level: str = "employer") -> DataFrame:
    """Per run of ``level``: the model with the highest R², ties to the earliest element.

    Elements with a NULL or NaN R² are ignored; runs with none left give no row.
    """
    scored = _scored(F.col("results"))
    best = F.aggregate(
        scored,
        F.get(scored, 0),
        lambda acc, e: F.when(e["r2"] > acc["r2"], e).otherwise(acc),
    )
    return (
        runs.where(F.col("level") == level)
        .select("run_id", scored.alias("_scored"), best.alias("_best"))
        .where(F.size("_scored") > 0)
        .select(
            "run_id",
            F.col("_best")["model"].alias("best_model"),
            F.col("_best")["r2"].alias("best_r2"),
            F.size("_scored").cast("bigint").alias("n_models"),
        )
    )


def _pairs(results: Column) -> Column:
    return F.transform(results, lambda e: F.struct(e["spec"].alias("spec"), e["model"].alias("model")))


def enrichment_delta(
    runs: DataFrame, base: str = "structural", other: str = "enriched", level: str = "city"
) -> DataFrame:
    """Per city-level run and model: R² of both specs and the gain ``other - base``.

    A run repeating any (spec, model) pair is rejected whole. NaN propagates to the gain.
    """
    results = F.col("results")
    unique = F.size(F.array_distinct(_pairs(results))) == F.size(results)
    models = F.array_distinct(F.transform(results, lambda e: e["model"]))

    def r2_of(model: Column, spec: str) -> Column:
        match = F.filter(results, lambda e: (e["model"] == model) & (e["spec"] == F.lit(spec)))
        return F.struct(F.size(match).alias("n"), F.get(match, 0)["r2"].alias("r2"))

    per_model = F.transform(
        models,
        lambda m: F.struct(m.alias("model"), r2_of(m, other).alias("o"), r2_of(m, base).alias("b")),
    )
    return (
        runs.where((F.col("level") == level) & unique)
        .select("run_id", F.explode(per_model).alias("_m"))
        .where((F.col("_m.o.n") > 0) & (F.col("_m.b.n") > 0))
        .select(
            "run_id",
            F.col("_m.model").alias("model"),
            F.col("_m.o.r2").alias(other),
            F.col("_m.b.r2").alias(base),
            (F.col("_m.o.r2") - F.col("_m.b.r2")).alias("delta"),
        )
    )


def score_drift(runs: DataFrame, level: str = "employer") -> DataFrame:
    """R² of each model family over the runs of ``level`` in order of finish, ties by run, with the change since its last score.

    Results without a model are ignored. A run that names a model twice is ambiguous and left out whole; a missing or NaN R² gives no row.
    """
    named = F.filter("results", lambda e: e["model"].isNotNull())
    models = F.transform(named, lambda e: e["model"])
    in_order = Window.partitionBy("model").orderBy("finished_at", "run_id")
    return (
        runs.where((F.col("level") == level) & (F.size(F.array_distinct(models)) == F.size(models)))
        .select("run_id", "finished_at", F.inline(F.transform(_scored(named), lambda e: F.struct(e["model"].alias("model"), e["r2"].alias("r2")))))
        .select(
            "model", "run_id", "finished_at", F.row_number().over(in_order).cast("bigint").alias("position"), "r2",
            (F.col("r2") - F.lag("r2").over(in_order)).alias("change"),
        )
    )


def rejected_metric_runs(runs: DataFrame, level: str = "city") -> DataFrame:
    """(run, spec, model) pairs occurring more than once in a run's results."""
    return (
        runs.where(F.col("level") == level)
        .select("run_id", F.explode("results").alias("_r"))
        .groupBy("run_id", F.col("_r.spec").alias("spec"), F.col("_r.model").alias("model"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def top_importances(importances: DataFrame, k: int = presets.TOP_CHART_IMPORTANCES) -> DataFrame:
    """The ``k`` largest importances per (run, spec), ties by feature; exact repeats count once.

    One shuffle on (run_id, spec): a dense rank over (importance, feature) gives identical rows
    the same rank, and a second window on the same partitioning keeps one of them.
    """
    group = ["run_id", "spec"]
    order = [F.desc("importance"), F.asc("feature")]
    ranked = importances.withColumn("rank", F.dense_rank().over(Window.partitionBy(*group).orderBy(*order)))
    kept = ranked.where(F.col("rank") <= k)
    first = F.row_number().over(Window.partitionBy(*group, "rank").orderBy(*order))
    return kept.withColumn("_copy", first).where(F.col("_copy") == 1).select(
        "run_id", "spec", F.col("rank").cast("int").alias("rank"), "feature", "importance"
    )


def scored_residuals(residuals: DataFrame) -> DataFrame:
    """Saved predictions, one per (run, row), without missing predictions, with ``r = y - ŷ``.

    Copies share (run_id, row_id), so the de-duplication shuffles on that well-spread key;
    per-run aggregates then pre-aggregate map-side, so one dominant run stays cheap.
    """
    return (
        residuals.where(F.col("y_pred").isNotNull())
        .dropDuplicates(["run_id", "row_id"])
        .withColumn("residual", F.col("y_true") - F.col("y_pred"))
    )


def regression_scores(scored: DataFrame, by: Sequence[str], y: str = "y_true", e: str = "residual") -> DataFrame:
    """R² against the test mean, MAE and target statistics per group of ``by``.

    With a constant target R² is 1 for a perfect fit and 0 otherwise.
    """
    sse = F.sum(F.col(e) * F.col(e))
    sst = F.var_pop(y) * F.count(F.lit(1))
    r2 = F.when(sst > 0, F.lit(1.0) - sse / sst).when(F.max(F.abs(e)) == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_test"),
        r2.alias("r2"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(y).alias("mean_target"),
        F.stddev_samp(y).alias("std_target"),
    )


def holdout_metrics(residuals: DataFrame) -> DataFrame:
    """Each run's test scores recomputed from its saved predictions."""
    return regression_scores(scored_residuals(residuals), ["run_id"])


def residual_summary(residuals: DataFrame, tol: float = presets.RESIDUAL_TOLERANCE) -> DataFrame:
    """Per run: rows, root mean squared residual, share of rows with ``|r| > tol``."""
    r = F.col("residual")
    return scored_residuals(residuals).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(r * r)).alias("rmse"),
        F.avg(F.when(F.abs(r) > tol, 1.0).otherwise(0.0)).alias("share_off"),
    )


def residual_histogram(residuals: DataFrame, bins: int = presets.RESIDUAL_BINS) -> DataFrame:
    """Per run, residuals in ``bins`` equal-width bins over the run's own range."""
    return histogram(scored_residuals(residuals), "residual", bins, by=["run_id"])


def residual_by_group(
    residuals: DataFrame, groupings: Sequence[str] = ("state", "naics_code", "size_bucket")
) -> DataFrame:
    """Per run, grouping column and non-NULL value: count, mean and RMS of residuals.

    One pass with grouping sets (run_id, c) for every column c.
    """
    cols = list(groupings)
    r = F.col("residual")
    grouped = scored_residuals(residuals).groupingSets([["run_id", c] for c in cols], "run_id", *cols).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n"),
        F.avg(r).alias("mean_residual"),
        F.sqrt(F.avg(r * r)).alias("rmse"),
    )
    all_bits = (1 << len(cols)) - 1
    name = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, c in enumerate(cols):
        gid = all_bits ^ (1 << (len(cols) - 1 - i))
        name = F.when(F.col("_gid") == gid, F.lit(c)).otherwise(name)
        value = F.when(F.col("_gid") == gid, F.col(c)).otherwise(value)
    return grouped.select(
        "run_id", name.alias("grouping"), value.alias("group_value"), "n", "mean_residual", "rmse"
    ).where(F.col("group_value").isNotNull())


# Reference SQL (DuckDB).

_RESULTS_LONG = """
SELECT run_id, level, CAST(unnest(generate_series(1, len(results))) AS INTEGER) AS position,
       unnest(results) AS r
FROM model_runs
"""

# One row per element of each run's results.
RUN_RESULTS_LONG_SQL = f"""
SELECT run_id, level, position, r.spec AS spec, r.model AS model, r.r2 AS r2, r.mae AS mae,
       r.mean_target AS mean_target, r.std_target AS std_target, r.n_train AS n_train, r.n_test AS n_test
FROM ({_RESULTS_LONG})
"""

# Best-scoring model of each filing-level run.
BEST_MODEL_PER_RUN_SQL = f"""
SELECT run_id, arg_max(model, (r2, -position)) AS best_model, max(r2) AS best_r2, count(*) AS n_models
FROM ({RUN_RESULTS_LONG_SQL}) WHERE level = 'employer' AND r2 IS NOT NULL AND NOT isnan(r2)
GROUP BY run_id
"""

# Enriched and structural R-squared per city run and model.
ENRICHMENT_DELTA_SQL = f"""
WITH e AS (SELECT * FROM ({RUN_RESULTS_LONG_SQL}) WHERE level = 'city'),
bad AS (SELECT DISTINCT run_id FROM e GROUP BY run_id, spec, model HAVING count(*) > 1),
ok AS (SELECT * FROM e WHERE run_id NOT IN (SELECT run_id FROM bad))
SELECT o.run_id, o.model, o.r2 AS enriched, b.r2 AS structural, o.r2 - b.r2 AS delta
FROM ok o JOIN ok b ON o.run_id = b.run_id AND o.model = b.model
WHERE o.spec = 'enriched' AND b.spec = 'structural'
"""

# Repeated (spec, model) pairs of city runs.
REJECTED_METRIC_RUNS_SQL = f"""
SELECT run_id, spec, model, count(*) AS n FROM ({RUN_RESULTS_LONG_SQL}) WHERE level = 'city'
GROUP BY run_id, spec, model HAVING count(*) > 1
"""

# The 15 largest importances per run and spec.
TOP_IMPORTANCES_SQL = f"""
SELECT run_id, spec, CAST(rank AS INTEGER) AS rank, feature, importance FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, spec ORDER BY importance DESC, feature ASC) AS rank
  FROM (SELECT DISTINCT * FROM run_importances)
) WHERE rank <= {presets.TOP_CHART_IMPORTANCES}
"""

_SCORED = """
SELECT *, y_true - y_pred AS residual FROM (SELECT DISTINCT * FROM holdout_residuals) WHERE y_pred IS NOT NULL
"""

# Test scores per run from saved predictions.
HOLDOUT_METRICS_SQL = f"""
SELECT run_id, count(*) AS n_test,
  CASE WHEN var_pop(y_true) * count(*) > 0 THEN 1 - sum(residual * residual) / (var_pop(y_true) * count(*))
       WHEN max(abs(residual)) = 0 THEN 1.0 ELSE 0.0 END AS r2,
  avg(abs(residual)) AS mae, avg(y_true) AS mean_target, stddev_samp(y_true) AS std_target
FROM ({_SCORED}) GROUP BY run_id
"""

# RMSE and share of large residuals per run.
RESIDUAL_SUMMARY_SQL = f"""
SELECT run_id, count(*) AS n, sqrt(avg(residual * residual)) AS rmse,
       avg(CASE WHEN abs(residual) > {presets.RESIDUAL_TOLERANCE} THEN 1.0 ELSE 0.0 END) AS share_off
FROM ({_SCORED}) GROUP BY run_id
"""

# Residuals of each run in 60 bins.
RESIDUAL_HISTOGRAM_SQL = histogram_sql(_SCORED, "residual", presets.RESIDUAL_BINS, "run_id")

# Residual count, mean and RMS per run, grouping and value.
RESIDUAL_BY_GROUP_SQL = "\nUNION ALL\n".join(
    f"""SELECT run_id, '{c}' AS grouping, {c} AS group_value, count(*) AS n, avg(residual) AS mean_residual,
       sqrt(avg(residual * residual)) AS rmse FROM ({_SCORED}) WHERE {c} IS NOT NULL GROUP BY run_id, {c}"""
    for c in ("state", "naics_code", "size_bucket")
)

# R² of each model family over employer-level runs that name each model once, in order of finish.
SCORE_DRIFT_SQL = """
WITH elements AS (
  SELECT run_id, finished_at, e.model AS model, e.r2 AS r2
  FROM (SELECT run_id, finished_at, unnest(results) AS e FROM model_runs WHERE level = 'employer') WHERE e.model IS NOT NULL
), clear AS (SELECT run_id FROM elements GROUP BY run_id HAVING count(*) = count(DISTINCT model))
SELECT model, run_id, finished_at, row_number() OVER w AS position, r2, r2 - lag(r2) OVER w AS change
FROM elements SEMI JOIN clear USING (run_id) WHERE r2 IS NOT NULL AND NOT isnan(r2)
WINDOW w AS (PARTITION BY model ORDER BY finished_at, run_id)
"""
