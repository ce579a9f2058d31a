"""Ready-to-run jobs: each reads the raw tables under a data folder and returns its result.

Every function takes ``(spark, root)`` where ``root`` is the folder holding the raw tables
(``petition_filings``, ``city_indicators``, ``model_runs``, ``run_importances``,
``holdout_residuals``). Results are lazy DataFrames; nothing runs until the caller acts on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratescope.operators import cities, city_names, cleaning, distribution, employers, features, peers, quality, rates, runs
from ratescope.sources import read_filings, read_importances, read_indicators, read_residuals, read_runs


# ---- stage tables ---------------------------------------------------------------------------

def land_raw_filings(spark: SparkSession, root: str) -> DataFrame:
    """The landed filing table: declared text schema, missing tokens as NULL, one row per line."""
    return cleaning.land_filings(read_filings(spark, root))


def clean_filings(spark: SparkSession, root: str) -> DataFrame:
    """The clean filing table."""
    return cleaning.clean_filings(read_filings(spark, root))


def build_features(spark: SparkSession, root: str) -> DataFrame:
    """The filing feature table."""
    return features.build_features(clean_filings(spark, root))


def city_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Filing outcomes per (state, city)."""
    return cities.city_outcomes(build_features(spark, root))


def city_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Wage and local-economy figures per (state, city)."""
    return cities.city_attributes(read_indicators(spark, root))


def city_table(spark: SparkSession, root: str) -> DataFrame:
    """Complete cities present in both roll-ups."""
    return cities.city_table(city_outcomes(spark, root), city_attributes(spark, root))


def merge_coverage(spark: SparkSession, root: str) -> DataFrame:
    """City counts on both sides, kept cities and the petition share they hold."""
    return cities.merge_coverage(city_outcomes(spark, root), city_attributes(spark, root))


def unmatched_cities(spark: SparkSession, root: str) -> DataFrame:
    """Filing cities with no indicator row."""
    return cities.unmatched_cities(city_outcomes(spark, root), city_attributes(spark, root))


def city_match_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Likely indicator cities for filing cities that match none."""
    attributes = city_attributes(spark, root)
    return city_names.match_suggestions(cities.unmatched_cities(city_outcomes(spark, root), attributes), attributes)


def peer_city_rates(spark: SparkSession, root: str) -> DataFrame:
    """Each city's approval rate against that of the cities most like it."""
    return peers.peer_rates(city_table(spark, root))


def wage_rate_points(spark: SparkSession, root: str) -> DataFrame:
    """Wage and rate of well-supported cities (the scatter chart's data)."""
    return cities.wage_rate_points(city_table(spark, root))


def wage_rate_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of raw city wage and city rate."""
    return cities.pearson(wage_rate_points(spark, root), "avg_wage", "approval_rate")


def dropped_filings_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Lines removed by cleaning, per reason."""
    return cleaning.dropped_by_reason(read_filings(spark, root))


def audit_released_figures(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose released counts cannot be read or contradict each other."""
    return quality.audit_released_figures(read_filings(spark, root))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of each stage table."""
    return quality.table_counts(read_filings(spark, root), city_table(spark, root))


def employer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lines, petitions and cities per normalised employer."""
    return features.employer_totals(clean_filings(spark, root))


def duplicate_grain_filings(spark: SparkSession, root: str) -> DataFrame:
    """Employer × city × year cells held by more than one line."""
    return quality.duplicate_grain(clean_filings(spark, root))


# ---- rate reports ---------------------------------------------------------------------------

def approval_by_state(spark: SparkSession, root: str) -> DataFrame:
    return rates.approval_by_state(build_features(spark, root))


def approval_by_industry(spark: SparkSession, root: str) -> DataFrame:
    return rates.approval_by_industry(build_features(spark, root))


def approval_by_region(spark: SparkSession, root: str) -> DataFrame:
    return rates.approval_by_region(build_features(spark, root))


def approval_by_size_bucket(spark: SparkSession, root: str) -> DataFrame:
    return rates.approval_by_size_bucket(build_features(spark, root))


def approval_by_stem(spark: SparkSession, root: str) -> DataFrame:
    return rates.approval_by_stem(build_features(spark, root))


def state_industry_rates(spark: SparkSession, root: str) -> DataFrame:
    return rates.state_industry_rates(clean_filings(spark, root))


def rate_by_fiscal_year(spark: SparkSession, root: str) -> DataFrame:
    return rates.rate_by_fiscal_year(clean_filings(spark, root))


def rate_by_landing_year(spark: SparkSession, root: str) -> DataFrame:
    return rates.rate_by_landing_year(clean_filings(spark, root))


def rate_by_state_year(spark: SparkSession, root: str) -> DataFrame:
    return rates.rate_by_state_year(clean_filings(spark, root))


def rate_change_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Yearly changes in approval rate, split into who files and how the same groups fare."""
    return rates.rate_change_decomposition(clean_filings(spark, root))


def employer_rates(spark: SparkSession, root: str) -> DataFrame:
    return rates.employer_rates(clean_filings(spark, root))


def top_employers(spark: SparkSession, root: str) -> DataFrame:
    return rates.top_employers(clean_filings(spark, root))


def mean_group_rate(spark: SparkSession, root: str) -> DataFrame:
    return rates.mean_group_rate(build_features(spark, root))


def state_extremes(spark: SparkSession, root: str) -> DataFrame:
    return rates.state_extremes(build_features(spark, root))


def industry_chart_data(spark: SparkSession, root: str) -> DataFrame:
    return rates.industry_chart_data(build_features(spark, root))


def employer_expected_denials(spark: SparkSession, root: str) -> DataFrame:
    """Denials of large employers against what their years, states and industries would give."""
    return employers.expected_denials(clean_filings(spark, root))


def employer_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Employers whose names differ only in punctuation or legal form."""
    return employers.spelling_variants(clean_filings(spark, root))


def rate_by_prior_record(spark: SparkSession, root: str) -> DataFrame:
    """Approval rates of new employers, of those denied before and of the others, per fiscal year."""
    return employers.rate_by_prior_record(clean_filings(spark, root))


# ---- distribution ---------------------------------------------------------------------------

def variance_decomposition(spark: SparkSession, root: str) -> DataFrame:
    return distribution.variance_decomposition(build_features(spark, root))


def explained_variance_ceiling(spark: SparkSession, root: str) -> DataFrame:
    """Approval-rate variance that state, industry, size and employer could explain at most."""
    return distribution.explained_variance_ceiling(build_features(spark, root))


def approval_rate_histogram(spark: SparkSession, root: str) -> DataFrame:
    return distribution.histogram(build_features(spark, root), "approval_rate", 50)


def near_perfect_share(spark: SparkSession, root: str) -> DataFrame:
    return distribution.near_perfect_share(build_features(spark, root))


def approx_rate_quantiles_by_state(spark: SparkSession, root: str) -> DataFrame:
    return distribution.approx_quantiles(clean_filings(spark, root), "approval_rate", ["state"])


def approx_distinct_employers_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Exact petitions and an HLL estimate of distinct employers per (state, city)."""
    return cities.approx_employers_by_city(clean_filings(spark, root))


# ---- model-run reports ----------------------------------------------------------------------

def run_results_long(spark: SparkSession, root: str) -> DataFrame:
    return runs.results_long(read_runs(spark, root))


def best_model_per_run(spark: SparkSession, root: str) -> DataFrame:
    return runs.best_model_per_run(read_runs(spark, root))


def enrichment_delta(spark: SparkSession, root: str) -> DataFrame:
    return runs.enrichment_delta(read_runs(spark, root))


def run_score_drift(spark: SparkSession, root: str) -> DataFrame:
    """R² of each model family over employer-level runs in order of finish."""
    return runs.score_drift(read_runs(spark, root))


def rejected_metric_runs(spark: SparkSession, root: str) -> DataFrame:
    return runs.rejected_metric_runs(read_runs(spark, root))


def top_importances(spark: SparkSession, root: str) -> DataFrame:
    return runs.top_importances(read_importances(spark, root))


def holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    return runs.holdout_metrics(read_residuals(spark, root))


def residual_summary(spark: SparkSession, root: str) -> DataFrame:
    return runs.residual_summary(read_residuals(spark, root))


def residual_histogram(spark: SparkSession, root: str) -> DataFrame:
    return runs.residual_histogram(read_residuals(spark, root))


def residual_by_group(spark: SparkSession, root: str) -> DataFrame:
    return runs.residual_by_group(read_residuals(spark, root))


# ---- models ---------------------------------------------------------------------------------

_EXPERIMENTS: dict[tuple, tuple] = {}


def _shared(spark: SparkSession, root: str, name: str, table: str, make):
    """What ``make`` returned for this name while the table's files are the same; when they change, its
    experiments' stored rows are released and it is made anew."""
    files = spark.read.parquet(f"{root}/{table}.parquet").select(
        "_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size"
    ).distinct()
    version = (spark.sparkContext.applicationId, *sorted(map(tuple, files.collect())))
    known, made, experiments = _EXPERIMENTS.get((root, name), (None, None, ()))
    if known != version:
        if known and known[0] == version[0]:
            for experiment in experiments:
                experiment.release()
        made, experiments = make()
        _EXPERIMENTS[root, name] = version, made, experiments
    return made


def employer_experiment(spark: SparkSession, root: str, preset=None):
    """The filing-level experiment over ``root``: one split, one encoding, fitted models.

    Shared by the model queries of one session so each model family is fitted once.
    """
    from pyspark.sql import functions as F

    from ratescope import presets
    from ratescope.ml.experiments import Experiment

    preset = preset or presets.EMPLOYER_MODELS

    def make():
        experiment = Experiment(
            build_features(spark, root), presets.EMPLOYER_SPEC, preset, "row_id", F.col("row_id"),
            carry=("state", "naics_code", "size_bucket"),
        )
        return experiment, (experiment,)

    return _shared(spark, root, f"employer {preset}", "petition_filings", make)


def holdout_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Seeded train/test side of every clean line."""
    from ratescope.ml.holdout import holdout_assignment as assign

    return assign(clean_filings(spark, root))


def category_levels(spark: SparkSession, root: str) -> DataFrame:
    """Per categorical column and training level: count, pooling and design-column name."""
    from ratescope import presets
    from ratescope.ml.encoding import category_levels as levels

    exp = employer_experiment(spark, root)
    spec = presets.EMPLOYER_SPEC
    return levels(exp.train_rows(), spec.categorical, spec.min_frequency)


def feature_names(spark: SparkSession, root: str) -> DataFrame:
    """Ordered names of the filing-level design columns."""
    names = employer_experiment(spark, root).feature_names
    return spark.createDataFrame(list(enumerate(names)), "position int, feature string")


def fit_ols_employer(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares test predictions."""
    return employer_experiment(spark, root).predictions("OLS").select("row_id", "y_true", "y_pred")


def fit_forest_employer(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest test predictions."""
    return employer_experiment(spark, root).predictions("RandomForest").select("row_id", "y_true", "y_pred")


def fit_boosted_employer(spark: SparkSession, root: str) -> DataFrame:
    """Boosted-tree test predictions."""
    return employer_experiment(spark, root).predictions("GBT").select("row_id", "y_true", "y_pred")


def forest_importance_employer(spark: SparkSession, root: str) -> DataFrame:
    """The forest's 30 largest importances by design-column name."""
    return employer_experiment(spark, root).importances(30)


def compare_models_employer(spark: SparkSession, root: str) -> DataFrame:
    """Test scores of the three model families on the filing features, best flagged."""
    from ratescope.ml.experiments import compare_models

    return compare_models(employer_experiment(spark, root))


def best_model_residuals_employer(spark: SparkSession, root: str) -> DataFrame:
    """Test-row residuals of the best filing-level model with grouping columns."""
    from ratescope.ml.experiments import best_residuals

    return best_residuals(employer_experiment(spark, root))


def city_model_rows(spark: SparkSession, root: str) -> DataFrame:
    """The city table with the text key its holdout hashes."""
    from ratescope.ml.holdout import city_key

    return city_table(spark, root).withColumn("city_key", city_key())


def city_ablation(spark: SparkSession, root: str, rows: DataFrame | None = None, preset=None):
    """Structural against enriched city features over identical rows: metrics and experiments."""
    from pyspark.sql import functions as F

    from ratescope import presets
    from ratescope.ml.experiments import feature_ablation

    rows = rows if rows is not None else city_model_rows(spark, root)
    return feature_ablation(
        rows, [presets.STRUCTURAL_SPEC, presets.ENRICHED_SPEC], preset or presets.CITY_MODELS,
        "city_key", F.col("city_key"),
    )


def feature_ablation_city(spark: SparkSession, root: str) -> DataFrame:
    """Test R² of each model family on both city feature sets and the gain between them."""
    metrics, experiments = city_ablation(spark, root)
    return released(metrics, experiments)


def released(metrics: DataFrame, experiments: dict) -> DataFrame:
    """The few rows of a comparison as a table of their own, its experiments' stored rows released."""
    rows = metrics.collect()
    for experiment in experiments.values():
        experiment.release()
    return metrics.sparkSession.createDataFrame(rows, metrics.schema)


# ---- plans ----------------------------------------------------------------------------------

def report_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the study's report from the raw tables under ``root``; one summary row per item.

    The report goes to a new folder under the session's shared checkpoint folder.
    """
    from ratescope.plans.report import ReportInputs, write_report
    from ratescope.runtime import work_dir
    from ratescope.sources import has_table

    from pyspark import StorageLevel

    # Eight report items read the features; compute them once for this report.
    feats = build_features(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    inputs = ReportInputs(
        features=feats,
        city=city_table(spark, root) if has_table(spark, root, "city_indicators") else None,
        runs=read_runs(spark, root) if has_table(spark, root, "model_runs") else None,
        importances=read_importances(spark, root) if has_table(spark, root, "run_importances") else None,
        residuals=read_residuals(spark, root) if has_table(spark, root, "holdout_residuals") else None,
    )
    try:
        return write_report(spark, inputs, work_dir(spark, "report"))
    finally:
        feats.unpersist()


def run_study(spark: SparkSession, root: str) -> DataFrame:
    """Run every stage of the study from the raw tables under ``root``; one row per stage."""
    from ratescope.plans.study import Study
    from ratescope.runtime import work_dir

    return Study(spark, root, work_dir(spark, "study")).run()


def study_report_own_models(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole study and return its charts' main figures, those of the models taken from what this run has written."""
    from ratescope.plans.report import chart_headlines
    from ratescope.plans.study import Study
    from ratescope.runtime import work_dir

    study = Study(spark, root, work_dir(spark, "study"))
    failed = study.run().where("status <> 'ok'").first()
    if failed:
        raise RuntimeError(f"stage {failed['stage']} failed: {failed['error']}")
    return chart_headlines(spark, study.path("report"))


def city_demand_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Low/medium/high petition-volume classes of cities from local-economy features."""
    from ratescope.ml.classifier import city_demand_classifier as classify

    return classify(city_table(spark, root))
