"""Readers for the study's raw tables.

Every reader declares the schema it needs, checks that the stored table carries each required
column before any job starts, and then reads with that schema, so nothing is inferred and the
Parquet scan only materialises the columns a plan actually uses.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


_TEXT = T.StringType()

FILING_TEXT_COLUMNS: tuple[str, ...] = (
    "fiscal_year", "employer", "tax_id", "naics", "city", "state", "zip",
    "initial_approval", "initial_denial", "continuing_approval", "continuing_denial",
    "total_approvals", "total_denials", "approval_rate", "denial_rate",
)

FILINGS_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(c, _TEXT) for c in FILING_TEXT_COLUMNS]
    + [T.StructField("ingested_at", T.TimestampType())]
)

INDICATORS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("employer_state", _TEXT),
    T.StructField("employer_city", _TEXT),
    T.StructField("avg_annual_wage", T.DoubleType()),
    T.StructField("lca_applications", T.LongType()),
    T.StructField("population", T.DoubleType()),
    T.StructField("density", T.DoubleType()),
    T.StructField("avg_rent_2022", T.DoubleType()),
    T.StructField("employed_pct", T.DoubleType()),
    T.StructField("unemployed_z", T.DoubleType()),
])

RESULT_STRUCT = T.StructType([
    T.StructField("spec", _TEXT),
    T.StructField("model", _TEXT),
    T.StructField("r2", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("mean_target", T.DoubleType()),
    T.StructField("std_target", T.DoubleType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
])

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("level", _TEXT),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("n_cities", T.LongType()),
    T.StructField("results", T.ArrayType(RESULT_STRUCT)),
])

IMPORTANCES_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("spec", _TEXT),
    T.StructField("feature", _TEXT),
    T.StructField("importance", T.DoubleType()),
])

RESIDUALS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("state", _TEXT),
    T.StructField("naics_code", _TEXT),
    T.StructField("size_bucket", _TEXT),
    T.StructField("y_true", T.DoubleType()),
    T.StructField("y_pred", T.DoubleType()),
])


DELTA_STRUCT = T.StructType([
    T.StructField("model", _TEXT),
    T.StructField("enriched", T.DoubleType()),
    T.StructField("structural", T.DoubleType()),
    T.StructField("delta", T.DoubleType()),
])

# A metrics document as a study stage writes it: the best model (filing level) or the number
# of cities and the per-model R-squared gains (city level), and one result per fitted model.
METRICS_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("best_model", _TEXT),
    T.StructField("n_cities", T.LongType()),
    T.StructField("results", T.ArrayType(RESULT_STRUCT)),
    T.StructField("delta_r2", T.ArrayType(DELTA_STRUCT)),
])


class MissingColumnsError(ValueError):
    """A stored table lacks columns that a job needs."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder: ``<root>/<name>.parquet`` if present,
    else ``<root>/<name>`` (a directory written by Spark)."""
    single = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(single):
        return single
    return os.path.join(root, name)


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema after checking its columns.

    Only the footer is read for the check. Raises :class:`MissingColumnsError` naming every
    absent column, before any job runs.
    """
    stored = set(spark.read.parquet(path).columns)
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise MissingColumnsError(f"{path} lacks required columns: {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_filings(spark: SparkSession, root: str, name: str = "petition_filings") -> DataFrame:
    """Raw filing lines, every released value as text."""
    return read_declared(spark, table_path(root, name), FILINGS_SCHEMA)


def read_indicators(spark: SparkSession, root: str, name: str = "city_indicators") -> DataFrame:
    """Raw wage and local-economy rows."""
    return read_declared(spark, table_path(root, name), INDICATORS_SCHEMA)


def read_runs(spark: SparkSession, root: str, name: str = "model_runs") -> DataFrame:
    """One row per finished model run with its array of per-model results."""
    return read_declared(spark, table_path(root, name), RUNS_SCHEMA)


def read_importances(spark: SparkSession, root: str, name: str = "run_importances") -> DataFrame:
    """Feature importances saved by runs."""
    return read_declared(spark, table_path(root, name), IMPORTANCES_SCHEMA)


def read_residuals(spark: SparkSession, root: str, name: str = "holdout_residuals") -> DataFrame:
    """Test-row predictions saved by filing-level runs."""
    return read_declared(spark, table_path(root, name), RESIDUALS_SCHEMA)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Metrics documents under ``path`` flattened to one row per fitted model.

    Columns: the document's ``best_model`` and ``n_cities``, the model's ``position`` in its
    document, then every result field (absent fields are NULL). Documents are JSON lines read
    with a declared schema, so nothing is inferred and any number of documents may be read.
    """
    from pyspark.sql import functions as F

    doc = spark.read.schema(METRICS_DOCUMENT_SCHEMA).json(path)
    return doc.select("best_model", "n_cities", F.posexplode("results").alias("position", "result")).select(
        "best_model", "n_cities", F.col("position").cast("int").alias("position"), "result.*"
    )


def has_table(spark: SparkSession, root: str, name: str) -> bool:
    """Whether an optional table exists under a data folder on any file system Spark reads."""
    try:
        spark.read.parquet(table_path(root, name))
        return True
    except AnalysisException:
        return False


__all__ = [
    "FILINGS_SCHEMA",
    "FILING_TEXT_COLUMNS",
    "INDICATORS_SCHEMA",
    "METRICS_DOCUMENT_SCHEMA",
    "IMPORTANCES_SCHEMA",
    "MissingColumnsError",
    "RESIDUALS_SCHEMA",
    "RUNS_SCHEMA",
    "has_table",
    "read_declared",
    "read_filings",
    "read_importances",
    "read_indicators",
    "read_metrics",
    "read_residuals",
    "read_runs",
    "table_path",
]
