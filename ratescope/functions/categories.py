"""Categorical derivations: prefix flags, lookups and right-closed buckets."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratescope import presets
from ratescope.functions.numbers import indicator
from ratescope.functions.text import _col, prefix


def prefix_flag(c: Column | str, prefixes: Iterable[str] = presets.STEM_PREFIXES, n: int = 2) -> Column:
    """1 when the first ``n`` characters are one of ``prefixes``, else 0 (NULL gives 0)."""
    return indicator(prefix(c, n).isin(*prefixes))


def map_lookup(c: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """Look a key up in a small constant mapping; unknown and NULL keys give ``default``.

    Keys are grouped by their value so each branch is one hashed ``IN`` test instead of a
    linear scan through a literal map.
    """
    c = _col(c)
    by_value: dict[str, list[str]] = {}
    for key, value in mapping.items():
        by_value.setdefault(value, []).append(key)
    out = None
    for value, keys in by_value.items():
        cond = c.isin(*keys)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def census_region(state: Column | str) -> Column:
    """Census region of a two-letter state code; other codes give ``'Other'``."""
    return map_lookup(state, presets.CENSUS_REGION, presets.OTHER_REGION)


def bucketize(c: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed buckets: ``c <= edges[0]`` gets ``labels[0]`` and so on; above the last edge
    gets ``labels[-1]``. NULL stays NULL.

    MLlib's ``Bucketizer`` is left-closed, which would misplace every edge value.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("bucketize needs one more label than edges")
    c = _col(c)
    out = F.when(c.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        out = out.when(c <= F.lit(edge), F.lit(label))
    return out.otherwise(F.lit(labels[-1]))


def size_bucket(total: Column | str) -> Column:
    """Filing size bucket of a petition total: single, small, medium, large or mega."""
    return bucketize(total, presets.SIZE_EDGES, presets.SIZE_LABELS)
