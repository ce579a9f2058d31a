"""Likely spellings of filing cities that match no indicator row.

Two names at most two edits apart have a part in common: if one is cut into three, at least one part stands unchanged in the other,
moved by two characters at most. So names meet by an equi-join on state, length and part, and only such pairs are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratescope import presets

MAX_EDITS = 2
_PARTS = MAX_EDITS + 1


def _cut(length: Column, part: Column) -> Column:
    """Where a part starts, from 0."""
    return F.floor(length * part / _PARTS).cast("int")


def _named(cities: DataFrame) -> DataFrame:
    return cities.where(F.col("city") != presets.MISSING_KEY)


def _explode(df: DataFrame, name: str, low, high) -> DataFrame:
    return df.withColumn(name, F.explode(F.sequence(low, high)))


def match_suggestions(unmatched: DataFrame, attributes: DataFrame) -> DataFrame:
    """The nearest names of the same state in ``attributes`` for each city of ``unmatched``, at distance 1 or 2, all if several tie."""
    first, last = F.lit(0), F.lit(_PARTS - 1)
    known = _explode(_named(attributes).select("state", F.col("city").alias("suggested_city")), "part", first, last)
    length, part = F.length("suggested_city"), F.col("part")
    known = known.select("state", "suggested_city", length.alias("length"), "part", F.substring("suggested_city", _cut(length, part) + 1, _cut(length, part + 1) - _cut(length, part)).alias("text"))

    own = F.length("city")
    sought = _named(unmatched).select("state", "city", "total_petitions")
    sought = _explode(sought, "length", F.greatest(own - MAX_EDITS, F.lit(0)), own + MAX_EDITS)
    sought = _explode(_explode(sought, "part", first, last), "moved", F.lit(-MAX_EDITS), F.lit(MAX_EDITS))
    start, end = (_cut(F.col("length"), p) for p in (part, part + 1))
    at = start + F.col("moved")
    sought = sought.where((at >= 0) & (at + end - start <= own)).select("state", "city", "total_petitions", "length", "part", F.substring("city", at + 1, end - start).alias("text"))

    nearest = Window.partitionBy("state", "city")
    return (
        sought.join(known, ["state", "length", "part", "text"])
        .select("state", "city", "suggested_city", "total_petitions")
        .distinct()
        .withColumn("distance", F.levenshtein("city", "suggested_city"))
        .where(F.col("distance").between(1, MAX_EDITS))
        .withColumn("least", F.min("distance").over(nearest))
        .where(F.col("distance") == F.col("least"))
        .withColumn("n_suggestions", F.count(F.lit(1)).over(nearest))
        .select("state", "city", "suggested_city", "distance", "n_suggestions", "total_petitions")
    )
