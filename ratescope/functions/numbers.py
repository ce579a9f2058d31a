"""Numeric parsing and arithmetic as Column expressions.

Spark runs in ANSI mode, where a bad cast or a division by zero raises; these helpers use the
``try_*`` forms so that dirty input gives NULL or a default instead of failing a whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratescope.functions.text import _col, strip_ws

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent. Thousands separators, hex, 'inf' and trailing type suffixes do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_count(c: Column | str, default: int | None = 0) -> Column:
    """Parse a released count: a decimal number truncated toward zero, anything else ``default``.

    ``'3.7'`` gives 3, ``'-3.7'`` gives -3, ``'1e2'`` gives 100, ``' 4 '`` gives 4, while
    ``'1,234'``, ``'5d'``, ``'N/A'`` and NULL give ``default``. Values beyond the range of a
    64-bit integer also give ``default``.
    """
    t = strip_ws(c)
    # Plain integers (the common case) parse exactly without a regex; only other text is
    # checked against the decimal pattern and truncated through a double.
    as_integer = t.try_cast("bigint")
    as_decimal = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double").try_cast("bigint"))
    return F.coalesce(as_integer, as_decimal, F.lit(default).cast("bigint"))


def parse_year(c: Column | str) -> Column:
    """Integer value of a year written as ``'2024'`` or ``'2024.0'``; NULL, text or a fraction give NULL."""
    d = strip_ws(c).try_cast("double")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is zero or NULL."""
    return F.try_divide(_col(numerator), _col(denominator))


def null_above(c: Column | str, cap: float) -> Column:
    """Keep values at or below ``cap``; larger values and NaN become NULL (the row stays)."""
    c = _col(c)
    return F.when(c <= F.lit(cap), c)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that it counts as missing rather than as the largest double."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def log1p(c: Column | str) -> Column:
    """ln(1 + x); NULL for NULL input and for x <= -1."""
    return F.log1p(_col(c))


def indicator(condition: Column) -> Column:
    """1 where ``condition`` holds, else 0 (NULL counts as false), as a bigint."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def add_counts(a: Column | str, b: Column | str) -> Column:
    """Sum of two counts that never raises on overflow (gives NULL instead)."""
    return F.try_add(_col(a), _col(b))
