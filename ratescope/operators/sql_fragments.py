"""Small DuckDB SQL fragments shared by the reference queries that tests compare against."""

from __future__ import annotations

from ratescope import presets
from ratescope.functions.text import WHITESPACE

WS_SQL = " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE)
TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in presets.MISSING_TOKENS)


def land_sql(c: str) -> str:
    """NULL for an exact missing-value token."""
    return f"CASE WHEN {c} IN ({TOKENS_SQL}) THEN NULL ELSE {c} END"


def strip_sql(e: str) -> str:
    """Strip white space of any kind from both ends."""
    return f"trim({e}, {WS_SQL})"


def key_sql(c: str) -> str:
    """Normalised key: stripped, upper-cased, NULL as 'NAN'."""
    return f"coalesce(upper({strip_sql(c)}), '{presets.MISSING_KEY}')"


def md5_percent_sql(text: str) -> str:
    """First eight hex digits of md5(text) as an unsigned integer, modulo 100."""
    return f"(('0x' || substr(md5({text}), 1, 8))::BIGINT % 100)"
