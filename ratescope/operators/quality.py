"""Checks on the release itself: repeated grain cells and per-stage table sizes."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratescope.functions import add_counts, parse_count, ratio
from ratescope.functions.numbers import DECIMAL_PATTERN
from ratescope.functions.text import strip_ws
from ratescope.operators.cities import CITY_COLUMNS, CITY_TABLE_SQL
from ratescope.operators.cleaning import (
    CLEAN_COLUMNS,
    CLEAN_FILINGS_SQL,
    COUNT_COLUMNS,
    LAND_RAW_FILINGS_SQL,
    LANDED_COLUMNS,
    land_rows,
    line_counts,
    number_sql,
    one_per_line,
)
from ratescope.operators.features import BUILD_FEATURES_SQL, FEATURE_COLUMNS
from ratescope.operators.sql_fragments import strip_sql


def duplicate_grain(clean: DataFrame, keys=("employer", "state", "city", "fiscal_year")) -> DataFrame:
    """Grain cells (employer, city, year by default) held by two or more clean lines.

    NULL years form their own cell. ``n_distinct_counts`` counts distinct
    (approvals, denials) pairs among the cell's lines.
    """
    return (
        clean.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("total_petitions").cast("bigint").alias("petitions"),
            F.count_distinct("total_approvals", "total_denials").alias("n_distinct_counts"),
        )
        .where(F.col("n_rows") >= 2)
    )


def audit_released_figures(raw: DataFrame, tolerance: float = 0.000002) -> DataFrame:
    """Landed lines whose released counts cannot be read or contradict each other, one row per line and problem.

    ``unread_count``: a count is there but is no number, so cleaning takes it for 0. Only lines with six readable counts can have the
    others. ``total_mismatch``: a total is not the sum of its parts. ``rate_mismatch``: the released rate is further than ``tolerance``
    from the totals' rate; the release itself moves rates of 0 and 1 by half of that.
    """
    line = one_per_line(land_rows(raw))
    count = {c: parse_count(c, None) for c in COUNT_COLUMNS}
    unread = reduce(or_, [F.col(c).isNotNull() & count[c].isNull() for c in COUNT_COLUMNS])
    readable = reduce(and_, [count[c].isNotNull() for c in COUNT_COLUMNS])
    approvals, denials = (count["initial_" + k] + count["continuing_" + k] for k in ("approval", "denial"))
    total = add_counts(parse_count("total_approvals"), parse_count("total_denials"))
    text = strip_ws("approval_rate")
    released = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    problems = F.array(
        F.when(unread, "unread_count"),
        F.when(readable & ((count["total_approvals"] != approvals) | (count["total_denials"] != denials)), "total_mismatch"),
        F.when(readable & (total > 0) & (F.abs(released - ratio(count["total_approvals"], total)) > tolerance), "rate_mismatch"),
    )
    return line.select("row_id", F.explode(F.array_compact(problems)).alias("problem"), total.alias("total_petitions"))


def table_counts(raw: DataFrame, city: DataFrame) -> DataFrame:
    """One row per stage table: its rows and its published column count.

    One pass counts landed and clean lines; every clean line has its features.
    """
    stages = {"landed": ("landed", LANDED_COLUMNS), "clean": ("clean", CLEAN_COLUMNS), "features": ("clean", FEATURE_COLUMNS)}
    row = lambda stage, n_rows, columns: F.struct(F.lit(stage).alias("stage"), n_rows.alias("n_rows"), F.lit(len(columns)).alias("n_columns"))
    lines = line_counts(raw).select(F.inline(F.array(*[row(stage, F.col(n), columns) for stage, (n, columns) in stages.items()])))
    return lines.unionByName(city.agg(F.count(F.lit(1)).alias("n_rows")).select(F.inline(F.array(row("city", F.col("n_rows"), CITY_COLUMNS)))))


# Reference SQL (DuckDB).

# Grain cells held by two or more clean lines.
DUPLICATE_GRAIN_FILINGS_SQL = f"""
SELECT employer, state, city, fiscal_year, count(*) AS n_rows, CAST(sum(total_petitions) AS BIGINT) AS petitions,
       count(DISTINCT (total_approvals, total_denials)) AS n_distinct_counts
FROM ({CLEAN_FILINGS_SQL}) GROUP BY employer, state, city, fiscal_year HAVING count(*) >= 2
"""

# Rows and columns of each stage table.
TABLE_COUNTS_SQL = f"""
SELECT 'landed' AS stage, (SELECT count(*) FROM ({LAND_RAW_FILINGS_SQL})) AS n_rows, 17 AS n_columns
UNION ALL SELECT 'clean', (SELECT count(*) FROM ({CLEAN_FILINGS_SQL})), 22
UNION ALL SELECT 'features', (SELECT count(*) FROM ({BUILD_FEATURES_SQL})), 32
UNION ALL SELECT 'city', (SELECT count(*) FROM ({CITY_TABLE_SQL})), 24
"""

# Problems of landed lines, found one after the other.
AUDIT_RELEASED_FIGURES_SQL = f"""
WITH lines AS (
  SELECT row_id, {", ".join(f"{c} IS NOT NULL AND {number_sql(c)} IS NULL AS unread_{c}, {number_sql(c)} AS {c}" for c in COUNT_COLUMNS)},
    CASE WHEN regexp_full_match({strip_sql("approval_rate")}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({strip_sql("approval_rate")} AS DOUBLE) END AS rate
  FROM ({LAND_RAW_FILINGS_SQL})
), full_lines AS (SELECT * FROM lines WHERE {" AND ".join(f"{c} IS NOT NULL" for c in COUNT_COLUMNS)})
SELECT row_id, problem, coalesce(total_approvals, 0) + coalesce(total_denials, 0) AS total_petitions FROM (
  SELECT *, 'unread_count' AS problem FROM lines WHERE {" OR ".join(f"unread_{c}" for c in COUNT_COLUMNS)}
  UNION ALL SELECT *, 'total_mismatch' FROM full_lines
  WHERE total_approvals <> initial_approval + continuing_approval OR total_denials <> initial_denial + continuing_denial
  UNION ALL SELECT *, 'rate_mismatch' FROM full_lines
  WHERE total_approvals + total_denials > 0 AND abs(rate - total_approvals::DOUBLE / (total_approvals + total_denials)) > 0.000002
)
"""
