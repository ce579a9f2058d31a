"""Approval rates per group, and the report tables and chart data built from them.

Each report is one hash aggregate over filing lines (map-side partial sums, so a hot group
costs no more than a cold one) followed by work on the small aggregated result only.
Rates are ratios of sums, NULL when a group decides nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratescope import presets
from ratescope.functions import ratio, truncate_label
from ratescope.operators.cleaning import CLEAN_FILINGS_SQL
from ratescope.operators.features import BUILD_FEATURES_SQL


def rate_by_group(
    df: DataFrame,
    keys: Sequence[str],
    min_petitions: int | None = None,
    extra: Mapping[str, Column] | None = None,
    lines: bool = False,
    drop_null_keys: bool = False,
) -> DataFrame:
    """Petitions, approvals and their ratio per group of ``keys``.

    ``min_petitions`` keeps groups with at least that many petitions (a HAVING clause);
    ``lines`` adds ``n_rows`` first; ``extra`` appends further named aggregates;
    ``drop_null_keys`` leaves out rows whose key is NULL before grouping.
    """
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    extra = dict(extra or {})
    aggs = [
        F.sum("total_petitions").cast("bigint").alias("petitions"),
        F.sum("total_approvals").cast("bigint").alias("approvals"),
        *[agg.alias(name) for name, agg in extra.items()],
    ]
    if lines:
        aggs.insert(0, F.count(F.lit(1)).alias("n_rows"))
    out = df.groupBy(*keys).agg(*aggs)
    if min_petitions is not None:
        out = out.where(F.col("petitions") >= min_petitions)
    base = [*keys, *(["n_rows"] if lines else []), "petitions", "approvals"]
    return out.select(*base, ratio("approvals", "petitions").alias("approval_rate"), *extra)


def rank_groups(rates: DataFrame, key: str, by: str = "approval_rate") -> DataFrame:
    """Rates in reading order: ascending rate (missing last), ties by key."""
    return rates.orderBy(F.asc_nulls_last(by), F.asc(key))


def approval_by_state(features: DataFrame) -> DataFrame:
    """Petitions, approvals and rate per normalised two-character state, lowest rate first."""
    return rank_groups(rate_by_group(features, ["state"]), "state")


def approval_by_industry(features: DataFrame, min_petitions: int = presets.MIN_INDUSTRY_PETITIONS) -> DataFrame:
    """Per industry label with at least ``min_petitions`` petitions, lowest rate first.

    Lines without a label are left out before grouping.
    """
    rates = rate_by_group(features, ["naics_label"], min_petitions=min_petitions, drop_null_keys=True)
    return rank_groups(rates, "naics_label")


def approval_by_region(features: DataFrame) -> DataFrame:
    """Per census region of the filing state."""
    return rate_by_group(features, ["region"])


def approval_by_size_bucket(features: DataFrame) -> DataFrame:
    """Per filing size bucket, with lines and the unweighted mean of line rates."""
    return rate_by_group(
        features, ["size_bucket"], lines=True, extra={"mean_row_rate": F.avg("approval_rate")}
    )


def approval_by_stem(features: DataFrame) -> DataFrame:
    """Science-and-technology industries against the rest."""
    return rate_by_group(features, ["is_stem"], lines=True)


def state_industry_rates(clean: DataFrame, min_petitions: int = presets.MIN_CELL_PETITIONS) -> DataFrame:
    """Per (state, industry code) cell with at least ``min_petitions`` petitions."""
    return rate_by_group(clean, ["state", "naics_code"], min_petitions=min_petitions)


def rate_by_fiscal_year(clean: DataFrame) -> DataFrame:
    """Per fiscal year (NULL years form one group): lines, rate and distinct employers."""
    return rate_by_group(
        clean, ["fiscal_year"], lines=True, extra={"n_employers": F.count_distinct("employer")}
    )


def landing_year(ts: str = "ingested_at") -> Column:
    """Calendar year (UTC) in which a line landed, whatever the session time zone."""
    return F.year(F.convert_timezone(None, F.lit("UTC"), F.col(ts)))


def rate_by_landing_year(clean: DataFrame) -> DataFrame:
    """Per fiscal year and calendar year of landing: lines, petitions, rate, and the share of the
    fiscal year's petitions that landed in that year.

    Lines of a fiscal year keep landing for years after its first release, so a year's rate as
    first published can differ from the settled one; this shows by how much and how late.
    The share is a window per fiscal year over the aggregated cells only.
    """
    cells = rate_by_group(clean.withColumn("landing_year", landing_year()), ["fiscal_year", "landing_year"], lines=True)
    per_year = Window.partitionBy("fiscal_year")
    return cells.withColumn("share_of_year", F.try_divide(F.col("petitions"), F.sum("petitions").over(per_year)))


def rate_by_state_year(clean: DataFrame) -> DataFrame:
    """Per (state, fiscal year) over lines with a known year."""
    return rate_by_group(clean.where(F.col("fiscal_year").isNotNull()), ["state", "fiscal_year"])


def _known_employers(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("employer_known") & (F.col("employer") != F.lit(presets.MISSING_KEY)))


def employer_rates(clean: DataFrame, min_petitions: int = presets.MIN_EMPLOYER_PETITIONS) -> DataFrame:
    """Known employers with at least ``min_petitions`` petitions, lowest rate first."""
    rates = rate_by_group(
        _known_employers(clean),
        ["employer"],
        min_petitions=min_petitions,
        extra={"n_states": F.count_distinct("state")},
    )
    return rank_groups(rates, "employer")


def top_employers(clean: DataFrame, k: int = presets.TOP_EMPLOYERS) -> DataFrame:
    """The ``k`` known employers with most petitions (ties by name), with their rates.

    The top-k runs as a distributed take-ordered (each partition keeps its best ``k``); only
    the final ``k`` rows are numbered.
    """
    rates = rate_by_group(_known_employers(clean), ["employer"])
    top = rates.orderBy(F.desc("petitions"), F.asc("employer")).limit(k)
    order = Window.orderBy(F.desc("petitions"), F.asc("employer"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "employer", "petitions", "approvals", "approval_rate",
    )


def sums_by_grouping(df: DataFrame, groupings: Sequence[str], *keys: str) -> DataFrame:
    """Petitions and approvals per ``grouping`` (a column's name), ``group`` (its value) and ``keys``, from one pass."""
    groups = F.array(*[F.struct(F.lit(g).alias("grouping"), F.col(g).alias("group")) for g in groupings])
    return (
        df.select(*keys, "total_petitions", "total_approvals", F.inline(groups))
        .groupBy("grouping", "group", *keys)
        .agg(F.sum("total_petitions").cast("bigint").alias("petitions"), F.sum("total_approvals").cast("bigint").alias("approvals"))
    )


def mean_group_rate(features: DataFrame, min_petitions: int = presets.MIN_INDUSTRY_PETITIONS) -> DataFrame:
    """The charts' reference lines: the unweighted mean state rate and mean industry rate, and the number of groups.

    Industries need a label and ``min_petitions`` petitions.
    """
    groupings, grouping = ("state", "naics_label"), F.col("grouping")
    counted = (grouping == "state") | (F.col("group").isNotNull() & (F.col("petitions") >= min_petitions))
    means = [
        F.struct(
            F.lit(g).alias("grouping"),
            F.avg(F.when(grouping == g, ratio("approvals", "petitions"))).alias("mean_rate"),
            F.count_if(grouping == g).alias("n_groups"),
        )
        for g in groupings
    ]
    return sums_by_grouping(features, groupings).where(counted).agg(F.array(*means).alias("means")).select(F.inline("means"))


def rate_change_decomposition(clean: DataFrame, groupings: Sequence[str] = ("state", "naics_code", "employer")) -> DataFrame:
    """Each fiscal year's change in approval rate since the year before, split by grouping into two effects that add up to it.

    ``mix_effect`` is the part from who files: changed shares of petitions, at the mean of both years' rates. ``rate_effect`` is
    the part from how the same groups fare. A group absent from one year has no share there and takes its rate from the other.
    """
    year = F.col("fiscal_year")
    groups = sums_by_grouping(clean.where(year.isNotNull()), groupings, "fiscal_year")
    in_order = Window.partitionBy("grouping").orderBy("fiscal_year")
    years = (
        groups.groupBy("grouping", "fiscal_year")
        .agg(F.sum("petitions").alias("all_petitions"), ratio(F.sum("approvals"), F.sum("petitions")).alias("approval_rate"))
        .withColumns(
            {
                "previous_year": F.lag("fiscal_year").over(in_order), "previous_rate": F.lag("approval_rate").over(in_order),
                "next_year": F.lead("fiscal_year").over(in_order),
            }
        )
    )
    # A group's year counts twice: as the later year of one change and as the earlier year of the next.
    share, rate, none = ratio("petitions", "all_petitions"), ratio("approvals", "petitions"), F.lit(None).cast("double")
    sides = F.array(
        F.struct(F.when(F.col("previous_year").isNotNull(), year).alias("year"), share.alias("s1"), rate.alias("r1"), none.alias("s0"), none.alias("r0")),
        F.struct(F.col("next_year").alias("year"), none.alias("s1"), none.alias("r1"), share.alias("s0"), rate.alias("r0")),
    )
    both = (
        groups.join(years, ["grouping", "fiscal_year"])
        .select("grouping", "group", F.inline(sides))
        .where(F.col("year").isNotNull())
        .groupBy("grouping", "group", "year")
        .agg(*[F.max(c).alias(c) for c in ("s1", "r1", "s0", "r0")])
    )
    s1, s0 = (F.coalesce(s, F.lit(0.0)) for s in ("s1", "s0"))
    r1, r0 = F.coalesce("r1", "r0"), F.coalesce("r0", "r1")
    effects = both.groupBy("grouping", F.col("year").alias("fiscal_year")).agg(
        F.sum((s1 - s0) * (r1 + r0) / 2).alias("mix_effect"), F.sum((r1 - r0) * (s1 + s0) / 2).alias("rate_effect")
    )
    return effects.join(years, ["grouping", "fiscal_year"]).select(
        "grouping", "fiscal_year", "previous_year", "approval_rate", "previous_rate",
        (F.col("approval_rate") - F.col("previous_rate")).alias("change"), "mix_effect", "rate_effect",
    )


def extremes(rates: DataFrame, key: str, k: int = presets.EXTREME_GROUPS) -> DataFrame:
    """Positions 1..k: the k lowest rates; positions k+1..2k: the k highest, both ascending.

    Ties are broken by ``key``. With fewer than ``2k`` groups some appear twice; with fewer
    than ``k`` each half holds every group.
    """
    asc = [F.asc("approval_rate"), F.asc(key)]
    desc = [F.desc("approval_rate"), F.desc(key)]
    low = rates.orderBy(*asc).limit(k).withColumn("position", F.row_number().over(Window.orderBy(*asc)))
    high = (
        rates.orderBy(*desc)
        .limit(k)
        .withColumn("position", F.row_number().over(Window.orderBy(*asc)) + F.lit(k))
    )
    cols = ["position", key, *[c for c in rates.columns if c != key]]
    return low.unionByName(high).select(F.col("position").cast("int").alias("position"), *cols[1:])


def state_extremes(features: DataFrame, k: int = presets.EXTREME_GROUPS) -> DataFrame:
    """The ten lowest-rate and ten highest-rate states: the state chart's data."""
    return extremes(rate_by_group(features, ["state"]), "state", k)


def industry_chart_data(
    features: DataFrame,
    min_petitions: int = presets.MIN_INDUSTRY_PETITIONS,
    label_chars: int = presets.INDUSTRY_LABEL_CHARS,
) -> DataFrame:
    """Industry rates with display labels and the mean industry rate on every row.

    The mean is a scalar subquery over the (small) industry aggregate.
    """
    rates = rate_by_group(features, ["naics_label"], min_petitions=min_petitions, drop_null_keys=True)
    mean = rates.select(F.avg("approval_rate")).scalar()
    return rates.select(
        "naics_label",
        truncate_label("naics_label", label_chars).alias("label"),
        "approval_rate",
        mean.alias("mean_rate"),
    )


# Reference SQL (DuckDB).

_FEATURES = f"({BUILD_FEATURES_SQL})"
_CLEAN = f"({CLEAN_FILINGS_SQL})"
_RATE = "CAST(sum(total_petitions) AS BIGINT) AS petitions, CAST(sum(total_approvals) AS BIGINT) AS approvals, " \
        "sum(total_approvals)::DOUBLE / sum(total_petitions) AS approval_rate"
_KNOWN = f"(SELECT * FROM {_CLEAN} WHERE employer_known AND employer <> '{presets.MISSING_KEY}')"

# Rate per state.
APPROVAL_BY_STATE_SQL = f"SELECT state, {_RATE} FROM {_FEATURES} GROUP BY state"
# Rate per industry label with enough petitions.
APPROVAL_BY_INDUSTRY_SQL = (
    f"SELECT naics_label, {_RATE} FROM {_FEATURES} WHERE naics_label IS NOT NULL "
    f"GROUP BY naics_label HAVING sum(total_petitions) >= {presets.MIN_INDUSTRY_PETITIONS}"
)
# Rate per census region.
APPROVAL_BY_REGION_SQL = f"SELECT region, {_RATE} FROM {_FEATURES} GROUP BY region"
# Lines, rate and mean line rate per size bucket.
APPROVAL_BY_SIZE_BUCKET_SQL = (
    f"SELECT size_bucket, count(*) AS n_rows, {_RATE}, avg(approval_rate) AS mean_row_rate "
    f"FROM {_FEATURES} GROUP BY size_bucket"
)
# Lines and rate of STEM industries against the rest.
APPROVAL_BY_STEM_SQL = f"SELECT is_stem, count(*) AS n_rows, {_RATE} FROM {_FEATURES} GROUP BY is_stem"
# Rate per (state, industry code) cell with enough petitions.
STATE_INDUSTRY_RATES_SQL = (
    f"SELECT state, naics_code, {_RATE} FROM {_CLEAN} GROUP BY state, naics_code "
    f"HAVING sum(total_petitions) >= {presets.MIN_CELL_PETITIONS}"
)
# Lines, rate and distinct employers per fiscal year.
RATE_BY_FISCAL_YEAR_SQL = (
    f"SELECT fiscal_year, count(*) AS n_rows, {_RATE}, count(DISTINCT employer) AS n_employers "
    f"FROM {_CLEAN} GROUP BY fiscal_year"
)
# Lines, rate and share of the fiscal year's petitions per (fiscal year, UTC landing year).
RATE_BY_LANDING_YEAR_SQL = (
    f"SELECT fiscal_year, CAST(year(ingested_at AT TIME ZONE 'UTC') AS INTEGER) AS landing_year, "
    f"count(*) AS n_rows, {_RATE}, CAST(sum(total_petitions) AS DOUBLE) / "
    f"sum(CAST(sum(total_petitions) AS DOUBLE)) OVER (PARTITION BY fiscal_year) AS share_of_year "
    f"FROM {_CLEAN} GROUP BY 1, 2"
)
# Rate per (state, fiscal year).
RATE_BY_STATE_YEAR_SQL = (
    f"SELECT state, fiscal_year, {_RATE} FROM {_CLEAN} WHERE fiscal_year IS NOT NULL GROUP BY state, fiscal_year"
)
# Known employers with enough petitions.
EMPLOYER_RATES_SQL = (
    f"SELECT employer, {_RATE}, count(DISTINCT state) AS n_states FROM {_KNOWN} GROUP BY employer "
    f"HAVING sum(total_petitions) >= {presets.MIN_EMPLOYER_PETITIONS}"
)
# The largest known employers by petitions.
TOP_EMPLOYERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY petitions DESC, employer ASC) AS INTEGER) AS rank,
       employer, petitions, approvals, approval_rate
FROM (SELECT employer, {_RATE} FROM {_KNOWN} GROUP BY employer)
ORDER BY petitions DESC, employer ASC LIMIT {presets.TOP_EMPLOYERS}
"""
# Mean state rate and mean industry rate.
MEAN_GROUP_RATE_SQL = f"""
SELECT 'state' AS grouping, avg(approval_rate) AS mean_rate, count(*) AS n_groups FROM ({APPROVAL_BY_STATE_SQL})
UNION ALL
SELECT 'naics_label', avg(approval_rate), count(*) FROM ({APPROVAL_BY_INDUSTRY_SQL})
"""
# Ten lowest and ten highest states.
STATE_EXTREMES_SQL = f"""
WITH r AS (SELECT * FROM ({APPROVAL_BY_STATE_SQL})),
lo AS (SELECT * FROM r ORDER BY approval_rate ASC, state ASC LIMIT {presets.EXTREME_GROUPS}),
hi AS (SELECT * FROM r ORDER BY approval_rate DESC, state DESC LIMIT {presets.EXTREME_GROUPS})
SELECT CAST(row_number() OVER (ORDER BY approval_rate ASC, state ASC) AS INTEGER) AS position,
       state, petitions, approvals, approval_rate FROM lo
UNION ALL
SELECT CAST({presets.EXTREME_GROUPS} + row_number() OVER (ORDER BY approval_rate ASC, state ASC) AS INTEGER),
       state, petitions, approvals, approval_rate FROM hi
"""
# Industry labels for display with the mean industry rate.
INDUSTRY_CHART_DATA_SQL = f"""
SELECT naics_label, substring(naics_label, 1, {presets.INDUSTRY_LABEL_CHARS}) AS label, approval_rate,
       (SELECT avg(approval_rate) FROM ({APPROVAL_BY_INDUSTRY_SQL})) AS mean_rate
FROM ({APPROVAL_BY_INDUSTRY_SQL})
"""
# Each year's change in rate, split into the groups' changed shares and their changed rates.
RATE_CHANGE_DECOMPOSITION_SQL = f"""
WITH lines AS (SELECT * FROM {_CLEAN} WHERE fiscal_year IS NOT NULL),
years AS (
  SELECT fiscal_year, sum(total_petitions) AS p, sum(total_approvals)::DOUBLE / p AS rate, lag(fiscal_year) OVER w AS previous_year, lag(rate) OVER w AS previous_rate
  FROM lines GROUP BY fiscal_year WINDOW w AS (ORDER BY fiscal_year)
), groups AS (
  SELECT grouping, value, fiscal_year, sum(total_petitions) AS n, sum(total_approvals)::DOUBLE / n AS r
  FROM (SELECT fiscal_year, total_petitions, total_approvals, unnest(['state', 'naics_code', 'employer']) AS grouping, unnest([state, naics_code, employer]) AS value FROM lines)
  GROUP BY ALL
), shares AS (SELECT g.*, n / p AS s FROM groups g JOIN years USING (fiscal_year)),
names AS (SELECT DISTINCT grouping, value FROM groups),
both_years AS (
  SELECT names.grouping, y.*, coalesce(b.s, 0) AS s1, coalesce(a.s, 0) AS s0, coalesce(b.r, a.r) AS r1, coalesce(a.r, b.r) AS r0
  FROM names CROSS JOIN years y
  LEFT JOIN shares a ON a.grouping = names.grouping AND a.value IS NOT DISTINCT FROM names.value AND a.fiscal_year = y.previous_year
  LEFT JOIN shares b ON b.grouping = names.grouping AND b.value IS NOT DISTINCT FROM names.value AND b.fiscal_year = y.fiscal_year
  WHERE y.previous_year IS NOT NULL
)
SELECT grouping, fiscal_year, previous_year, rate AS approval_rate, previous_rate, rate - previous_rate AS change,
  sum((s1 - s0) * (r1 + r0) / 2) AS mix_effect, sum((r1 - r0) * (s1 + s0) / 2) AS rate_effect
FROM both_years GROUP BY ALL
"""
