"""City roll-ups of filings and of wage and local-economy rows, and their join.

Both sides are aggregated to one row per (state, city) *before* the join, so the join only
ever sees city-grain tables whose size is bounded by the number of cities, not by filings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratescope import presets
from ratescope.functions import census_region, log1p, nan_to_null, normalize_key, null_above, ratio
from ratescope.operators.distribution import approx_distinct
from ratescope.operators.features import BUILD_FEATURES_SQL
from ratescope.operators.sql_fragments import key_sql

CITY_KEYS: tuple[str, ...] = ("state", "city")

OUTCOME_COLUMNS: tuple[str, ...] = (
    "state", "city", "total_petitions", "total_approvals", "total_denials", "n_employers",
    "share_stem", "share_continuing", "region", "approval_rate", "log_petitions", "log_employers",
)

ATTRIBUTE_COLUMNS: tuple[str, ...] = (
    "state", "city", "avg_wage", "lca_applications", "population", "density", "avg_rent",
    "employed_pct", "unemployed_z", "log_wage", "log_population", "log_density", "log_rent", "log_lca",
)

CITY_COLUMNS: tuple[str, ...] = OUTCOME_COLUMNS + ATTRIBUTE_COLUMNS[2:]

# Columns a city must carry to be kept after the join. unemployed_z is not among them.
REQUIRED_CITY_COLUMNS: tuple[str, ...] = ("avg_wage", "population", "density", "avg_rent", "employed_pct")

# Local-economy figures taken as the first non-null value in file order.
_FIRST_VALUE_COLUMNS: dict[str, str] = {
    "population": "population",
    "density": "density",
    "avg_rent": "avg_rent_2022",
    "employed_pct": "employed_pct",
    "unemployed_z": "unemployed_z",
}


def city_outcomes(features: DataFrame, keys: Sequence[str] = CITY_KEYS) -> DataFrame:
    """Filing outcomes per (state, city): sums, distinct employers, unweighted shares, rate.

    The rate is a ratio of sums; ``share_stem`` and ``share_continuing`` are plain means over
    lines. A state determines its region, so the region is looked up from the state key after
    the aggregate: every aggregation buffer is then numeric and the roll-up stays a hash
    aggregate (a text ``min`` or ``first`` would force sorting the filing rows).
    """
    return (
        features.groupBy(*keys)
        .agg(
            F.sum("total_petitions").cast("bigint").alias("total_petitions"),
            F.sum("total_approvals").cast("bigint").alias("total_approvals"),
            F.sum("total_denials").cast("bigint").alias("total_denials"),
            F.count_distinct("employer").alias("n_employers"),
            F.avg("is_stem").alias("share_stem"),
            F.avg("share_continuing").alias("share_continuing"),
        )
        .withColumns(
            {
                "region": census_region("state"),
                "approval_rate": ratio("total_approvals", "total_petitions"),
                "log_petitions": log1p("total_petitions"),
                "log_employers": log1p("n_employers"),
            }
        )
        .select(*OUTCOME_COLUMNS)
    )


def _first_by_row(value: str, order: str = "row_id") -> F.Column:
    """First non-null ``value`` in ``order``: rows with NULL values get no ordering key."""
    v = F.col(value)
    return F.min_by(v, F.when(v.isNotNull(), F.col(order)))


def city_attributes(indicators: DataFrame, wage_cap: float = presets.WAGE_CAP) -> DataFrame:
    """Wage and local-economy rows rolled up to one row per normalised (state, city).

    Wages above ``wage_cap`` or NaN count as missing (the row still counts otherwise);
    ``avg_wage`` is the mean of present wages, ``lca_applications`` the sum (0 when none),
    and every other figure the first non-null value in ``row_id`` order.
    """
    rows = indicators.select(
        normalize_key("employer_state").alias("state"),
        normalize_key("employer_city").alias("city"),
        "row_id",
        null_above(nan_to_null("avg_annual_wage"), wage_cap).alias("wage"),
        "lca_applications",
        *[nan_to_null(src).alias(src) for src in _FIRST_VALUE_COLUMNS.values()],
    )
    return (
        rows.groupBy("state", "city")
        .agg(
            F.avg("wage").alias("avg_wage"),
            F.coalesce(F.sum("lca_applications"), F.lit(0)).cast("bigint").alias("lca_applications"),
            *[_first_by_row(src).alias(name) for name, src in _FIRST_VALUE_COLUMNS.items()],
        )
        .withColumns(
            {
                "log_wage": log1p("avg_wage"),
                "log_population": log1p("population"),
                "log_density": log1p("density"),
                "log_rent": log1p("avg_rent"),
                "log_lca": log1p("lca_applications"),
            }
        )
        .select(*ATTRIBUTE_COLUMNS)
    )


def is_complete(required: Sequence[str] = REQUIRED_CITY_COLUMNS) -> F.Column:
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond


def city_table(outcomes: DataFrame, attributes: DataFrame) -> DataFrame:
    """Cities present on both sides whose wage, population, density, rent and employment
    share are all known (the completeness filter runs after the join, on aggregated values).
    """
    return outcomes.join(attributes, on=list(CITY_KEYS), how="inner").where(is_complete()).select(*CITY_COLUMNS)


def merge_coverage(outcomes: DataFrame, attributes: DataFrame) -> DataFrame:
    """One row: cities on each side, cities kept, and the share of petitions they hold.

    Computed in a single pass over a full outer join of the two city tables.
    """
    a = attributes.select(*CITY_KEYS, *REQUIRED_CITY_COLUMNS, F.lit(True).alias("_has_attr"))
    o = outcomes.select(*CITY_KEYS, "total_petitions", F.lit(True).alias("_has_filing"))
    both = o.join(a, on=list(CITY_KEYS), how="full_outer")
    merged = F.coalesce(F.col("_has_filing") & F.col("_has_attr") & is_complete(), F.lit(False))
    return both.agg(
        F.count_if(F.col("_has_filing").isNotNull()).alias("filing_cities"),
        F.count_if(F.col("_has_attr").isNotNull()).alias("indicator_cities"),
        F.count_if(merged).alias("merged_cities"),
        ratio(
            F.sum(F.when(merged, F.col("total_petitions"))),
            F.sum("total_petitions"),
        ).alias("coverage"),
    )


def unmatched_cities(outcomes: DataFrame, attributes: DataFrame) -> DataFrame:
    """Filing cities with no wage and local-economy row at all."""
    return outcomes.join(attributes.select(*CITY_KEYS), on=list(CITY_KEYS), how="left_anti").select(
        *CITY_KEYS, "total_petitions", "approval_rate"
    )


def wage_rate_points(city: DataFrame, min_volume: int = presets.MIN_CITY_PETITIONS) -> DataFrame:
    """Wage and rate of cities with both values and at least ``min_volume`` petitions."""
    return city.where(
        F.col("avg_wage").isNotNull()
        & F.col("approval_rate").isNotNull()
        & (F.col("total_petitions") >= min_volume)
    ).select("state", "city", "avg_wage", "approval_rate", "total_petitions")


def approx_employers_by_city(clean: DataFrame, lg_k: int = 12) -> DataFrame:
    """Exact petitions and an approximate count of distinct employers per (state, city)."""
    return clean.groupBy(*CITY_KEYS).agg(
        F.sum("total_petitions").cast("bigint").alias("total_petitions"),
        approx_distinct("employer", lg_k).alias("n_employers_approx"),
    )


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: ``n`` and the Pearson correlation ``r``; NULL (never an error) when ``n < 2``
    or either column is constant. ``F.corr`` would divide by zero under ANSI mode."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("r"),
    )


# Reference SQL (DuckDB).

_OUTCOMES_SQL = f"""
SELECT state, city, CAST(sum(total_petitions) AS BIGINT) AS total_petitions,
  CAST(sum(total_approvals) AS BIGINT) AS total_approvals, CAST(sum(total_denials) AS BIGINT) AS total_denials,
  count(DISTINCT employer) AS n_employers, avg(is_stem) AS share_stem, avg(share_continuing) AS share_continuing,
  min(region) AS region,
  sum(total_approvals)::DOUBLE / sum(total_petitions) AS approval_rate,
  ln(1 + sum(total_petitions)) AS log_petitions, ln(1 + count(DISTINCT employer)) AS log_employers
FROM ({BUILD_FEATURES_SQL}) GROUP BY state, city
"""

def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _first(c: str) -> str:
    return f"arg_min({c}, row_id) FILTER (WHERE {c} IS NOT NULL)"


_ATTRIBUTES_SQL = f"""
SELECT state, city, avg_wage, lca_applications, population, density, avg_rent, employed_pct, unemployed_z,
  ln(1 + avg_wage) AS log_wage, ln(1 + population) AS log_population, ln(1 + density) AS log_density,
  ln(1 + avg_rent) AS log_rent, ln(1 + lca_applications) AS log_lca
FROM (
  SELECT state, city, avg(wage) AS avg_wage, CAST(coalesce(sum(lca_applications), 0) AS BIGINT) AS lca_applications,
    {_first('population')} AS population, {_first('density')} AS density, {_first('avg_rent_2022')} AS avg_rent,
    {_first('employed_pct')} AS employed_pct, {_first('unemployed_z')} AS unemployed_z
  FROM (
    SELECT {key_sql('employer_state')} AS state, {key_sql('employer_city')} AS city, row_id,
      CASE WHEN avg_annual_wage <= {presets.WAGE_CAP} AND NOT isnan(avg_annual_wage) THEN avg_annual_wage END AS wage,
      lca_applications, {_nn('population')} AS population, {_nn('density')} AS density,
      {_nn('avg_rent_2022')} AS avg_rent_2022, {_nn('employed_pct')} AS employed_pct, {_nn('unemployed_z')} AS unemployed_z
    FROM city_indicators
  ) GROUP BY state, city
)
"""

# Filing outcomes per (state, city).
CITY_OUTCOMES_SQL = _OUTCOMES_SQL
# Wage and local-economy figures per (state, city).
CITY_ATTRIBUTES_SQL = _ATTRIBUTES_SQL

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_CITY_COLUMNS)

# Complete cities present on both sides.
CITY_TABLE_SQL = f"""
SELECT {", ".join("o." + c for c in OUTCOME_COLUMNS)}, {", ".join("a." + c for c in ATTRIBUTE_COLUMNS[2:])}
FROM ({_OUTCOMES_SQL}) o JOIN ({_ATTRIBUTES_SQL}) a USING (state, city)
WHERE {_COMPLETE}
"""

# City counts of both sides, kept cities, petition share kept.
MERGE_COVERAGE_SQL = f"""
SELECT (SELECT count(*) FROM ({_OUTCOMES_SQL})) AS filing_cities,
       (SELECT count(*) FROM ({_ATTRIBUTES_SQL})) AS indicator_cities,
       (SELECT count(*) FROM ({CITY_TABLE_SQL})) AS merged_cities,
       (SELECT sum(total_petitions) FROM ({CITY_TABLE_SQL}))::DOUBLE
         / (SELECT sum(total_petitions) FROM ({_OUTCOMES_SQL})) AS coverage
"""

# Filing cities with no indicator row.
UNMATCHED_CITIES_SQL = f"""
SELECT state, city, total_petitions, approval_rate FROM ({_OUTCOMES_SQL}) o
WHERE NOT EXISTS (SELECT 1 FROM ({_ATTRIBUTES_SQL}) a WHERE a.state = o.state AND a.city = o.city)
"""

# Wage and rate of well-supported cities.
WAGE_RATE_POINTS_SQL = f"""
SELECT state, city, avg_wage, approval_rate, total_petitions FROM ({CITY_TABLE_SQL})
WHERE avg_wage IS NOT NULL AND approval_rate IS NOT NULL AND total_petitions >= {presets.MIN_CITY_PETITIONS}
"""

# Pearson correlation of raw wage and rate over well-supported cities.
WAGE_RATE_CORRELATION_SQL = f"""
SELECT count(*) AS n,
  CASE WHEN stddev_samp(avg_wage) > 0 AND stddev_samp(approval_rate) > 0
       THEN covar_samp(avg_wage, approval_rate) / (stddev_samp(avg_wage) * stddev_samp(approval_rate)) END AS r
FROM ({WAGE_RATE_POINTS_SQL})
"""
