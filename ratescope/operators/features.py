"""Filing-level modelling features.

All features but one are row-wise expressions. The exception is the employer's total volume
over all clean lines, which needs an aggregate joined back to the lines. One employer files
about a tenth of all lines, so a window partitioned by employer would put that employer in a
single task; instead the totals are pre-aggregated (map-side partial sums make the hot key
cheap) and joined back. Adaptive execution turns the join into a broadcast when the measured
totals are small, and otherwise splits the hot employer's partition across tasks (skew join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratescope import presets
from ratescope.functions import census_region, indicator, log1p, prefix_flag, ratio, size_bucket
from ratescope.operators.cleaning import CLEAN_COLUMNS, CLEAN_FILINGS_SQL

FEATURE_COLUMNS: tuple[str, ...] = CLEAN_COLUMNS + (
    "is_stem", "region", "share_continuing", "share_initial", "log_petitions", "size_bucket",
    "employer_total", "log_employer_total", "near_perfect", "any_denial",
)


def group_totals(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Sum of ``value`` per ``key``."""
    return df.groupBy(key).agg(F.sum(value).cast("bigint").alias(name))


def attach_group_total(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Each row with the sum of ``value`` over all rows sharing its ``key``.

    Adaptive execution splits a hot key only where both sides of a join come straight from a
    shuffle. The totals are already dealt out by ``key`` and would be joined as they are, so the
    join also compares a hash of the key, which has both sides dealt out anew.
    """
    hashed = f"{name}_key_hash"
    totals = group_totals(df, key, value, name).withColumn(hashed, F.xxhash64(key))
    return df.withColumn(hashed, F.xxhash64(key)).join(totals, on=[key, hashed], how="left").drop(hashed)


def row_features(clean: DataFrame) -> DataFrame:
    """The row-wise features of clean lines (everything except the employer total)."""
    total = F.col("total_petitions")
    return clean.withColumns(
        {
            "is_stem": prefix_flag("naics_code", presets.STEM_PREFIXES),
            "region": census_region("state"),
            "share_continuing": ratio(F.col("continuing_approval") + F.col("continuing_denial"), total),
            "share_initial": ratio(F.col("initial_approval") + F.col("initial_denial"), total),
            "log_petitions": log1p(total),
            "size_bucket": size_bucket(total),
            "near_perfect": indicator(F.col("approval_rate") >= F.lit(presets.NEAR_PERFECT_AT)),
            "any_denial": indicator(F.col("total_denials") > 0),
        }
    )


def build_features(clean: DataFrame) -> DataFrame:
    """Clean lines with the modelling features, in the feature table's column order.

    ``employer_total`` sums petitions over every clean line of the same normalised employer
    (``UNKNOWN`` and ``NAN`` each count as one employer). It is computed before any train/test
    split, which leaks test volume into training features, as the study does.
    """
    with_total = attach_group_total(clean, "employer", "total_petitions", "employer_total")
    return row_features(with_total).withColumn(
        "log_employer_total", log1p("employer_total")
    ).select(*FEATURE_COLUMNS)


def employer_totals(clean: DataFrame) -> DataFrame:
    """Per normalised employer: clean lines, summed petitions and distinct (state, city) pairs."""
    return clean.groupBy("employer").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("total_petitions").cast("bigint").alias("employer_total"),
        F.count_distinct("state", "city").alias("n_cities"),
    )


# Reference SQL (DuckDB).

# Feature rows of the clean table.
BUILD_FEATURES_SQL = f"""
WITH clean AS ({CLEAN_FILINGS_SQL}),
totals AS (SELECT employer, CAST(sum(total_petitions) AS BIGINT) AS employer_total FROM clean GROUP BY employer)
SELECT clean.*,
  CASE WHEN substr(naics_code, 1, 2) IN ({", ".join(f"'{p}'" for p in presets.STEM_PREFIXES)}) THEN 1 ELSE 0 END::BIGINT AS is_stem,
  CASE {" ".join(f"WHEN state = '{s}' THEN '{r}'" for s, r in presets.CENSUS_REGION.items())} ELSE 'Other' END AS region,
  (continuing_approval + continuing_denial)::DOUBLE / total_petitions AS share_continuing,
  (initial_approval + initial_denial)::DOUBLE / total_petitions AS share_initial,
  ln(1 + total_petitions) AS log_petitions,
  CASE WHEN total_petitions <= 1 THEN 'single' WHEN total_petitions <= 5 THEN 'small'
       WHEN total_petitions <= 25 THEN 'medium' WHEN total_petitions <= 100 THEN 'large' ELSE 'mega' END AS size_bucket,
  totals.employer_total,
  ln(1 + totals.employer_total) AS log_employer_total,
  CASE WHEN approval_rate >= {presets.NEAR_PERFECT_AT} THEN 1 ELSE 0 END::BIGINT AS near_perfect,
  CASE WHEN total_denials > 0 THEN 1 ELSE 0 END::BIGINT AS any_denial
FROM clean LEFT JOIN totals USING (employer)
"""

# Per employer: lines, summed petitions, distinct (state, city) pairs.
EMPLOYER_TOTALS_SQL = f"""
SELECT employer, count(*) AS n_rows, CAST(sum(total_petitions) AS BIGINT) AS employer_total,
       count(DISTINCT (state, city)) AS n_cities
FROM ({CLEAN_FILINGS_SQL}) GROUP BY employer
"""
