"""Column-level building blocks shared by the operators."""

from ratescope.functions.categories import bucketize, census_region, map_lookup, prefix_flag, size_bucket
from ratescope.functions.numbers import (
    add_counts,
    indicator,
    log1p,
    nan_to_null,
    null_above,
    parse_count,
    parse_year,
    ratio,
)
from ratescope.functions.text import (
    normalize_key,
    normalize_zip,
    null_tokens,
    split_code_label,
    strip_ws,
    truncate_label,
)

__all__ = [
    "add_counts",
    "bucketize",
    "census_region",
    "indicator",
    "log1p",
    "map_lookup",
    "nan_to_null",
    "normalize_key",
    "normalize_zip",
    "null_above",
    "null_tokens",
    "parse_count",
    "parse_year",
    "prefix_flag",
    "ratio",
    "size_bucket",
    "split_code_label",
    "strip_ws",
    "truncate_label",
]
