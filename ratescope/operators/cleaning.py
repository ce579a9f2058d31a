"""Landing and cleaning of raw filing lines.

Both steps are row-wise projections and filters, fused by Catalyst into whole-stage-codegen
spans. The only shuffle is the removal of re-landed copies: one hash exchange on ``row_id``
of just the landed text columns a query reads (column pruning reaches through it to the
Parquet scan). Parsing and normalising run *after* that exchange, spread over its
partitions, so the costly text work never depends on how the input happens to split: a
release delivered as one large unsplittable file would otherwise clean in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratescope import presets
from ratescope.functions import (
    add_counts,
    normalize_key,
    normalize_zip,
    null_tokens,
    parse_count,
    parse_year,
    ratio,
    split_code_label,
)
from ratescope.operators.sql_fragments import key_sql, land_sql, strip_sql
from ratescope.sources.tables import FILING_TEXT_COLUMNS, FILINGS_SCHEMA

COUNT_COLUMNS: tuple[str, ...] = (
    "initial_approval", "initial_denial", "continuing_approval", "continuing_denial",
    "total_approvals", "total_denials",
)

LANDED_COLUMNS: tuple[str, ...] = tuple(f.name for f in FILINGS_SCHEMA.fields)

CLEAN_COLUMNS: tuple[str, ...] = (
    "row_id", "fiscal_year", "employer", "tax_id", "naics", "city", "state", "zip",
    *COUNT_COLUMNS, "approval_rate", "denial_rate", "ingested_at",
    "naics_code", "naics_label", "zip3", "total_petitions", "employer_known",
)


def land_rows(raw: DataFrame) -> DataFrame:
    """Declared text columns with missing-value tokens turned to NULL; copies are kept.

    Matching is exact, so ``' N/A'`` stays text. Applying it twice changes nothing.
    """
    text = set(FILING_TEXT_COLUMNS)
    tokens = [F.lit(t) for t in presets.MISSING_TOKENS]  # made once for all columns
    return raw.select(
        *[
            null_tokens(F.col(f.name).cast("string"), tokens).alias(f.name)
            if f.name in text
            else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in FILINGS_SCHEMA.fields
        ]
    )


def one_per_line(df: DataFrame, key: str = "row_id") -> DataFrame:
    """One row per ``key``; copies of a line are identical, so any one may be kept.

    Hash-partitioning on the key first means the de-duplication runs once per partition after
    a single exchange, with no map-side sort (copies are too rare for a map-side pass to pay).
    """
    return df.repartition(key).dropDuplicates([key])


def land_filings(raw: DataFrame) -> DataFrame:
    """The landed filing table: one row per ``row_id`` (copies of a line are identical)."""
    return one_per_line(land_rows(raw))


def _derived(landed: DataFrame) -> DataFrame:
    """Row-wise cleaning of landed lines, before the validity filter."""
    code, label = split_code_label("naics")
    counts = {c: parse_count(c) for c in COUNT_COLUMNS}
    total = add_counts(counts["total_approvals"], counts["total_denials"])
    return landed.select(
        "row_id",
        parse_year("fiscal_year").alias("fiscal_year"),
        normalize_key("employer").alias("employer"),
        "tax_id",
        "naics",
        normalize_key("city").alias("city"),
        normalize_key("state").alias("state"),
        normalize_zip("zip").alias("zip"),
        *[counts[c].alias(c) for c in COUNT_COLUMNS],
        ratio(counts["total_approvals"], total).alias("approval_rate"),
        "denial_rate",
        "ingested_at",
        code.alias("naics_code"),
        label.alias("naics_label"),
        F.substring(normalize_zip("zip"), 1, 3).alias("zip3"),
        total.alias("total_petitions"),
        (normalize_key("employer") != F.lit(presets.UNKNOWN_EMPLOYER)).alias("employer_known"),
    )


def is_valid(state_len: int = 2) -> F.Column:
    """A line is kept when it decides at least one petition and its state has two characters."""
    return (F.col("total_petitions") > 0) & (F.length("state") == state_len)


def clean_rows(landed: DataFrame) -> DataFrame:
    """Clean one landed batch row by row; duplicate ``row_id`` values are not removed."""
    return _derived(land_rows(landed)).where(is_valid())


def clean_filings(raw: DataFrame, deduplicate: bool = True) -> DataFrame:
    """The clean filing table: normalised keys, split industry, fixed zip, typed counts,
    recomputed approval rate, and only lines with decided petitions and a two-character state.

    ``raw`` may be the raw or the landed table (landing is idempotent). With ``deduplicate``
    one row per ``row_id`` is kept; copies are dropped in the ``row_id`` exchange, before the
    row-wise work, which then runs in parallel over the exchanged partitions.
    """
    landed = land_rows(raw)
    if deduplicate:
        landed = one_per_line(landed)
    return _derived(landed).where(is_valid())


def line_counts(raw: DataFrame) -> DataFrame:
    """One row: how many lines have landed, and how many of them are clean."""
    return _derived(one_per_line(land_rows(raw))).agg(F.count(F.lit(1)).alias("landed"), F.count_if(is_valid()).alias("clean"))


def dropped_lines(raw: DataFrame) -> DataFrame:
    """Landed lines that cleaning removes, one per ``row_id``, with the reason.

    ``no_petitions`` when the released totals decide nothing; otherwise ``bad_state`` when the
    normalised state does not have exactly two characters.
    """
    d = _derived(one_per_line(land_rows(raw)))
    reason = (
        F.when(~F.coalesce(F.col("total_petitions") > 0, F.lit(False)), F.lit("no_petitions"))
        .when(F.length("state") != 2, F.lit("bad_state"))
    )
    return d.withColumn("reason", reason).where(F.col("reason").isNotNull())


def dropped_by_reason(raw: DataFrame) -> DataFrame:
    """How many landed lines cleaning drops per reason, and their petitions."""
    return (
        dropped_lines(raw)
        .groupBy("reason")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.coalesce(F.sum("total_petitions"), F.lit(0)).cast("bigint").alias("petitions"),
        )
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw ``petition_filings`` table, used by the tests.

def number_sql(c: str) -> str:
    """A released count as a number, NULL if it is none."""
    t = strip_sql(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS BIGINT) END"
    )


def _count_sql(c: str) -> str:
    return f"coalesce({number_sql(c)}, 0)"


_LANDED_SQL = (
    "SELECT DISTINCT row_id, "
    + ", ".join(f"{land_sql(c)} AS {c}" for c in FILING_TEXT_COLUMNS)
    + ", CAST(ingested_at AS TIMESTAMP) AS ingested_at FROM petition_filings"
)

# Landed lines, one per row_id.
LAND_RAW_FILINGS_SQL = _LANDED_SQL

_DERIVED_SQL = f"""
SELECT row_id,
  CASE WHEN TRY_CAST({strip_sql('fiscal_year')} AS DOUBLE) = floor(TRY_CAST({strip_sql('fiscal_year')} AS DOUBLE))
       THEN CAST(TRY_CAST({strip_sql('fiscal_year')} AS DOUBLE) AS BIGINT) END AS fiscal_year,
  {key_sql('employer')} AS employer, tax_id, naics,
  {key_sql('city')} AS city, {key_sql('state')} AS state,
  zip_digits AS zip_digits_raw,
  {', '.join(f'{_count_sql(c)} AS {c}' for c in COUNT_COLUMNS)},
  denial_rate, ingested_at,
  coalesce(CASE WHEN strpos(naics, ' - ') > 0 THEN {strip_sql("substr(naics, 1, strpos(naics, ' - ') - 1)")}
                ELSE {strip_sql('naics')} END, 'nan') AS naics_code,
  CASE WHEN strpos(naics, ' - ') > 0 THEN {strip_sql("substr(naics, strpos(naics, ' - ') + 3)")} END AS naics_label
FROM (SELECT *, nullif(regexp_extract(zip, '[0-9]+'), '') AS zip_digits FROM ({_LANDED_SQL}))
"""

_TYPED_SQL = f"""
SELECT row_id, fiscal_year, employer, tax_id, naics, city, state,
  CASE WHEN length(zip_digits_raw) < 5 THEN lpad(zip_digits_raw, 5, '0') ELSE zip_digits_raw END AS zip,
  {', '.join(COUNT_COLUMNS)},
  CASE WHEN total_approvals + total_denials > 0
       THEN CAST(total_approvals AS DOUBLE) / (total_approvals + total_denials) END AS approval_rate,
  denial_rate, ingested_at, naics_code, naics_label,
  substr(CASE WHEN length(zip_digits_raw) < 5 THEN lpad(zip_digits_raw, 5, '0') ELSE zip_digits_raw END, 1, 3) AS zip3,
  total_approvals + total_denials AS total_petitions,
  employer <> 'UNKNOWN' AS employer_known
FROM ({_DERIVED_SQL})
"""

# Clean filing lines: one per row_id with decided petitions and a two-character state.
CLEAN_FILINGS_SQL = f"SELECT * FROM ({_TYPED_SQL}) WHERE total_petitions > 0 AND length(state) = 2"

# Lines that cleaning drops, counted per reason.
DROPPED_FILINGS_BY_REASON_SQL = f"""
SELECT reason, count(*) AS n_rows, CAST(coalesce(sum(total_petitions), 0) AS BIGINT) AS petitions
FROM (
  SELECT total_petitions,
         CASE WHEN NOT (total_petitions > 0) THEN 'no_petitions'
              WHEN length(state) <> 2 THEN 'bad_state' END AS reason
  FROM ({_TYPED_SQL})
) WHERE reason IS NOT NULL
GROUP BY reason
"""
