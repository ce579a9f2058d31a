"""Reports that follow employers: their record so far, their expected denials, and names that may be one filer.

Lines are summed per employer, or per employer and cell, before anything is compared, so an employer with a tenth of all lines
is a handful of rows from then on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratescope import presets
from ratescope.functions import ratio
from ratescope.functions.text import WHITESPACE, strip_ws
from ratescope.operators.cleaning import CLEAN_FILINGS_SQL
from ratescope.operators.sql_fragments import strip_sql

# Last words that tell a company's legal form and not its name.
COMPANY_FORMS: tuple[str, ...] = (
    "INC", "INCORPORATED", "CORP", "CORPORATION", "CO", "COMPANY", "LLC", "LLP", "LP", "LTD", "LIMITED", "PC", "PLC",
)
_FORMS = f"( ({'|'.join(COMPANY_FORMS)}))+$"


def is_named() -> Column:
    """Whether a line names its employer."""
    return F.col("employer_known") & (F.col("employer") != presets.MISSING_KEY)


def _sum(name: str) -> Column:
    return F.sum(name).cast("bigint")


def expected_denials(clean: DataFrame, min_petitions: int = presets.MIN_EMPLOYER_PETITIONS) -> DataFrame:
    """Denials of each named employer with enough petitions, against those that the denial rates of its cells would give.

    A cell is a fiscal year, state and industry code; its rate takes in everyone who filed there. ``ratio`` is NULL where no
    denial is expected. Over all employers, actual and expected denials are equal.
    """
    cell = ["fiscal_year", "state", "naics_code"]
    shares = clean.groupBy(*cell, "employer", "employer_known").agg(_sum("total_petitions").alias("petitions"), _sum("total_denials").alias("denials"))
    in_cell = Window.partitionBy(*cell)
    rate = ratio(F.sum("denials").over(in_cell), F.sum("petitions").over(in_cell))
    return (
        shares.withColumn("expected", F.col("petitions") * rate)
        .where(is_named())
        .groupBy("employer")
        .agg(_sum("petitions").alias("petitions"), _sum("denials").alias("denials"), F.sum("expected").alias("expected_denials"))
        .where(F.col("petitions") >= min_petitions)
        .withColumn("ratio", ratio("denials", "expected_denials"))
    )


def core_name(employer: Column | str) -> Column:
    """A normalised name without punctuation and without legal forms at its end; a name that is only a legal form stays."""
    plain = F.regexp_replace(F.regexp_replace(employer, r"\p{P}", ""), f"[{WHITESPACE}]+", " ")
    return F.regexp_replace(strip_ws(plain), _FORMS, "")


def spelling_variants(clean: DataFrame) -> DataFrame:
    """Named employers that share their core name with another one, with their lines and petitions."""
    same = Window.partitionBy("core_name")
    return (
        clean.where(is_named())
        .groupBy("employer")
        .agg(F.count(F.lit(1)).alias("n_rows"), _sum("total_petitions").alias("petitions"))
        .withColumn("core_name", core_name("employer"))
        .where(F.col("core_name") != "")
        .withColumn("n_spellings", F.count(F.lit(1)).over(same))
        .where(F.col("n_spellings") > 1)
        .select("employer", "core_name", "n_rows", "petitions", "n_spellings")
    )


def rate_by_prior_record(clean: DataFrame) -> DataFrame:
    """Per fiscal year: approval rates of employers that are ``new``, were ``denied`` in an earlier year, or have a ``clean`` record."""
    years = clean.where(is_named() & F.col("fiscal_year").isNotNull()).groupBy("employer", "fiscal_year").agg(
        F.count(F.lit(1)).alias("n_rows"), _sum("total_petitions").alias("petitions"), _sum("total_approvals").alias("approvals"),
        F.max("total_denials").alias("most_denials"),
    )
    year, of_employer = F.col("fiscal_year"), Window.partitionBy("employer")
    first_denial = F.min(F.when(F.col("most_denials") > 0, year)).over(of_employer)
    record = F.when(year == F.min(year).over(of_employer), "new").when(first_denial < year, "denied").otherwise("clean")
    return (
        years.withColumn("record", record)
        .groupBy("fiscal_year", "record")
        .agg(F.count(F.lit(1)).alias("n_employers"), *[_sum(c).alias(c) for c in ("n_rows", "petitions", "approvals")])
        .withColumn("approval_rate", ratio("approvals", "petitions"))
    )


# Reference SQL (DuckDB).

_NAMED = f"employer_known AND employer <> '{presets.MISSING_KEY}'"

# Denials of large employers, and those that their years, states and industries would give.
EXPECTED_DENIALS_SQL = f"""
WITH clean AS ({CLEAN_FILINGS_SQL}), cells AS (
  SELECT fiscal_year, state, naics_code, sum(total_denials)::DOUBLE / sum(total_petitions) AS rate FROM clean GROUP BY ALL
), sums AS (
  SELECT employer, CAST(sum(total_petitions) AS BIGINT) AS petitions, CAST(sum(total_denials) AS BIGINT) AS denials, sum(total_petitions * rate) AS expected_denials
  FROM clean l JOIN cells c ON l.fiscal_year IS NOT DISTINCT FROM c.fiscal_year AND l.state = c.state AND l.naics_code = c.naics_code
  WHERE {_NAMED} GROUP BY employer
)
SELECT *, CASE WHEN expected_denials > 0 THEN denials / expected_denials END AS ratio FROM sums WHERE petitions >= {presets.MIN_EMPLOYER_PETITIONS}
"""

_PLAIN_SQL = strip_sql("regexp_replace(regexp_replace(employer, '\\p{P}', '', 'g'), '[\\s\\v\\x1c-\\x1f\\x{85}\\p{Z}]+', ' ', 'g')")

# Employers that differ only in punctuation or legal form.
SPELLING_VARIANTS_SQL = f"""
SELECT employer, core_name, n_rows, petitions, n_spellings FROM (
  SELECT *, count(*) OVER (PARTITION BY core_name) AS n_spellings FROM (
    SELECT employer, regexp_replace({_PLAIN_SQL}, '{_FORMS}', '') AS core_name, count(*) AS n_rows, CAST(sum(total_petitions) AS BIGINT) AS petitions
    FROM ({CLEAN_FILINGS_SQL}) WHERE {_NAMED} GROUP BY employer
  ) WHERE core_name <> ''
) WHERE n_spellings > 1
"""

# Rates per fiscal year and earlier record, each line looking back at its employer's earlier years.
RATE_BY_PRIOR_RECORD_SQL = f"""
WITH lines AS (SELECT * FROM ({CLEAN_FILINGS_SQL}) WHERE {_NAMED} AND fiscal_year IS NOT NULL),
years AS (SELECT employer, fiscal_year, max(total_denials) > 0 AS denied FROM lines GROUP BY ALL),
records AS (
  SELECT y.employer, y.fiscal_year, CASE WHEN count(e.employer) = 0 THEN 'new' WHEN bool_or(e.denied) THEN 'denied' ELSE 'clean' END AS record
  FROM years y LEFT JOIN years e ON e.employer = y.employer AND e.fiscal_year < y.fiscal_year GROUP BY ALL
)
SELECT fiscal_year, record, count(DISTINCT employer) AS n_employers, count(*) AS n_rows, CAST(sum(total_petitions) AS BIGINT) AS petitions,
  CAST(sum(total_approvals) AS BIGINT) AS approvals, sum(total_approvals)::DOUBLE / sum(total_petitions) AS approval_rate
FROM lines JOIN records USING (employer, fiscal_year) GROUP BY fiscal_year, record
"""
