"""The sketch-based queries stay within their promised error against exact brute-force answers."""

from __future__ import annotations

import bisect
import math

from ratescope import jobs


def test_approx_distinct_employers_within_bounds(spark, sf001):
    approx = {
        (r["state"], r["city"]): (r["total_petitions"], r["n_employers_approx"])
        for r in jobs.approx_distinct_employers_by_city(spark, sf001).collect()
    }
    exact = {
        (r["state"], r["city"]): (r["total_petitions"], r["n_employers"])
        for r in jobs.city_outcomes(spark, sf001).select("state", "city", "total_petitions", "n_employers").collect()
    }
    assert approx.keys() == exact.keys()
    within_tenth = 0
    for key, (petitions, n_exact) in exact.items():
        got_petitions, n_approx = approx[key]
        assert got_petitions == petitions
        err = abs(n_approx - n_exact)
        if n_exact <= 10:
            assert err == 0, (key, n_approx, n_exact)
        assert err <= math.ceil(0.25 * n_exact), (key, n_approx, n_exact)
        within_tenth += err <= 0.1 * n_exact
    assert within_tenth >= 0.95 * len(exact)


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    clean = jobs.clean_filings(spark, sf001).select("state", "approval_rate").collect()
    by_state: dict[str, list[float]] = {}
    for r in clean:
        by_state.setdefault(r["state"], []).append(r["approval_rate"])
    got = {r["state"]: r for r in jobs.approx_rate_quantiles_by_state(spark, sf001).collect()}
    assert got.keys() == by_state.keys()
    for state, values in by_state.items():
        values.sort()
        n = len(values)
        row = got[state]
        assert row["n_rows"] == n
        tol = max(1.0, 0.01 * n)
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = row[name]
            lo = bisect.bisect_left(values, v) + 1
            hi = bisect.bisect_right(values, v)
            assert lo <= hi, (state, name, v)  # the value occurs in the state
            target = math.ceil(q * n)
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= tol, (state, name, v, lo, hi, target)
