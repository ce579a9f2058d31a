"""The study's constants, kept in one place so every operator takes them as arguments.

Operators never hard-code these values; they receive them as parameters whose defaults
point here, so a different study can swap any of them without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass

# Text values that a release uses to mean "missing"; matched exactly (case and padding count).
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Replacement for a missing employer, state or city key after normalisation.
MISSING_KEY = "NAN"
# Replacement for a missing industry code.
MISSING_CODE = "nan"
# Employer placeholder; such lines stay but are not a "known" employer.
UNKNOWN_EMPLOYER = "UNKNOWN"
# Separator between industry code and label, e.g. "54 - Professional Services".
CODE_LABEL_SEPARATOR = " - "

# Two-digit industry-code prefixes counted as science and technology.
STEM_PREFIXES: tuple[str, ...] = ("51", "54", "33", "52", "61")

# Census region of each state code (DC counts as South); anything else is "Other".
CENSUS_REGION: dict[str, str] = {
    "CT": "Northeast", "ME": "Northeast", "MA": "Northeast",
    "NH": "Northeast", "RI": "Northeast", "VT": "Northeast",
    "NJ": "Northeast", "NY": "Northeast", "PA": "Northeast",
    "IL": "Midwest", "IN": "Midwest", "MI": "Midwest", "OH": "Midwest",
    "WI": "Midwest", "IA": "Midwest", "KS": "Midwest", "MN": "Midwest",
    "MO": "Midwest", "NE": "Midwest", "ND": "Midwest", "SD": "Midwest",
    "DE": "South", "FL": "South", "GA": "South", "MD": "South",
    "NC": "South", "SC": "South", "VA": "South", "DC": "South",
    "WV": "South", "AL": "South", "KY": "South", "MS": "South",
    "TN": "South", "AR": "South", "LA": "South", "OK": "South", "TX": "South",
    "AZ": "West", "CO": "West", "ID": "West", "MT": "West", "NV": "West",
    "NM": "West", "UT": "West", "WY": "West", "AK": "West", "CA": "West",
    "HI": "West", "OR": "West", "WA": "West",
}
OTHER_REGION = "Other"

# Right-closed upper edges of the filing size buckets and their labels; above the last edge is "mega".
SIZE_EDGES: tuple[float, ...] = (1, 5, 25, 100)
SIZE_LABELS: tuple[str, ...] = ("single", "small", "medium", "large", "mega")

# A rate at or above this counts as near-perfect.
NEAR_PERFECT_AT = 0.999
# Offered wages strictly above this are treated as missing (hourly figures scaled into millions).
WAGE_CAP = 500_000.0

# Report thresholds.
MIN_INDUSTRY_PETITIONS = 100
MIN_EMPLOYER_PETITIONS = 100
MIN_CELL_PETITIONS = 100
MIN_CITY_PETITIONS = 10
INDUSTRY_LABEL_CHARS = 45
RATE_BINS = 50
RESIDUAL_BINS = 60
RESIDUAL_TOLERANCE = 0.05
EXTREME_GROUPS = 10
TOP_EMPLOYERS = 20
TOP_CHART_IMPORTANCES = 15

# Holdout: seeded 80/20 by a hash of "<seed>:<key>".
SPLIT_SEED = 42
TEST_PERCENT = 20


@dataclass(frozen=True)
class FeatureSpec:
    """Named numeric and categorical inputs of a model, plus its target."""

    name: str | None
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    target: str = "approval_rate"
    min_frequency: int = 20

    @property
    def columns(self) -> tuple[str, ...]:
        return self.numeric + self.categorical + (self.target,)


EMPLOYER_SPEC = FeatureSpec(
    name=None,
    numeric=("share_continuing", "log_petitions", "log_employer_total", "is_stem"),
    categorical=("state", "naics_code", "region", "size_bucket"),
    min_frequency=20,
)

STRUCTURAL_SPEC = FeatureSpec(
    name="structural",
    numeric=("share_stem", "share_continuing", "log_petitions", "log_employers"),
    categorical=("state", "region"),
    min_frequency=10,
)

ENRICHED_SPEC = FeatureSpec(
    name="enriched",
    numeric=STRUCTURAL_SPEC.numeric
    + ("log_wage", "log_population", "log_density", "log_rent", "employed_pct", "unemployed_z", "log_lca"),
    categorical=("state", "region"),
    min_frequency=10,
)


@dataclass(frozen=True)
class ModelPreset:
    """Hyper-parameters of the three model families compared by an experiment."""

    forest_trees: int
    forest_depth: int
    boost_rounds: int
    boost_depth: int
    boost_rate: float = 0.05
    sample_rate: float = 0.9
    seed: int = 42
    max_bins: int = 128
    models: tuple[str, ...] = ("OLS", "RandomForest", "GBT")


# The study's settings at filing level and at city level.
EMPLOYER_MODELS = ModelPreset(forest_trees=200, forest_depth=12, boost_rounds=400, boost_depth=6)
CITY_MODELS = ModelPreset(forest_trees=300, forest_depth=12, boost_rounds=500, boost_depth=5)

