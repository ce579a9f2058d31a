"""Text normalisation as Column expressions.

Everything here is a built-in Spark expression, so it runs inside whole-stage codegen and
never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratescope import presets

# Characters stripped from both ends of a key: ASCII and Unicode white space, including tabs,
# no-break spaces and the information separators \x1c-\x1f that Python's str.strip() also removes.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (``F.trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def null_tokens(c: Column | str, tokens: Iterable[Column | str] = presets.MISSING_TOKENS) -> Column:
    """NULL where the text equals one of ``tokens`` exactly; other values are kept byte for byte."""
    c = _col(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def normalize_key(c: Column | str, missing: str | None = presets.MISSING_KEY) -> Column:
    """Strip, upper-case, and replace a missing key by ``missing`` (``None`` keeps NULL)."""
    out = F.upper(strip_ws(c))
    return out if missing is None else F.coalesce(out, F.lit(missing))


def split_code_label(
    c: Column | str,
    sep: str = presets.CODE_LABEL_SEPARATOR,
    missing_code: str = presets.MISSING_CODE,
) -> tuple[Column, Column]:
    """Split ``'<code> - <label>'`` at the first separator and strip both parts.

    Without a separator the whole stripped value is the code and the label is NULL; a NULL
    input gives ``missing_code`` and a NULL label.
    """
    c = _col(c)
    pos = F.instr(c, sep)
    has_sep = pos > 0
    code = F.when(has_sep, strip_ws(F.substring(c, F.lit(1), pos - 1))).otherwise(strip_ws(c))
    label = F.when(has_sep, strip_ws(F.substring(c, pos + len(sep), F.lit(1 << 30))))
    return F.coalesce(code, F.lit(missing_code)), label


def normalize_zip(c: Column | str, width: int = 5) -> Column:
    """First run of ASCII digits, left-padded with zeros to ``width`` but never shortened.

    Text without a digit gives NULL.
    """
    digits = F.regexp_substr(_col(c), F.lit("[0-9]+"))
    return F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits)


def prefix(c: Column | str, n: int) -> Column:
    """First ``n`` characters."""
    return F.substring(_col(c), 1, n)


def truncate_label(c: Column | str, n: int = presets.INDUSTRY_LABEL_CHARS) -> Column:
    """Shorten a display label to its first ``n`` characters (characters, not bytes)."""
    return F.substring(_col(c), 1, n)
