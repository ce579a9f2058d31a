"""Suggested city names equal those found by comparing all names of a state."""

from __future__ import annotations

import random

from ratescope.operators.city_names import match_suggestions


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_brute_force(spark):
    """Made-up names over few letters, so that many are close; accents, ties, very short and long ones."""
    pick = random.Random(7)
    name = lambda: "".join(pick.choices("ABÉ ", k=pick.choice([1, 2, 3, 5, 8, 60]))).strip() or "A"
    known = {(s, n) for s in ("MA", "NY") for n in [name() for _ in range(60)] + ["NAN", "SÃO PAULO", "A" * 300]}
    sought = {(s, n) for s in ("MA", "NY", "TX") for n in [name() for _ in range(60)] + ["NAN", "SAO PAULO", "A" * 150 + "B" + "A" * 150]} - known
    want = []
    for state, city in sought - {(s, "NAN") for s in ("MA", "NY", "TX")}:
        close = {n: d for s, n in known if s == state and n != "NAN" and 0 < (d := edits(city, n)) <= 2}
        best = [n for n in close if close[n] == min(close.values())]
        want += [(state, city, n, close[n], len(best), 5) for n in best]
    unmatched = spark.createDataFrame([(*c, 5) for c in sought], "state string, city string, total_petitions long")
    got = match_suggestions(unmatched, spark.createDataFrame([*known], "state string, city string"))
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 50
