"""Poisson regression against a dense fit with all dummies. The panels are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from plantpanel.plans.poisson import poisson_rows

PANEL = "fips_5 string, year int, shale_post double, cap_coal double, cap_ng double, cap_re double"


def _dense(rows):
    """Rows left, coefficient and clustered error of y on x with all dummies; rows (unit, year, x, y)."""
    while True:
        fed = {k: {r[k] for r in rows if r[3] > 0} for k in (0, 1)}
        left = [r for r in rows if r[0] in fed[0] and r[1] in fed[1]]
        if len(left) == len(rows):
            break
        rows = left
    units, years = sorted({r[0] for r in rows}, key=str), sorted({r[1] for r in rows})
    d = np.array([[*(r[0] == u for u in units), *(r[1] == t for t in years)] for r in rows], float)
    x, y = np.array([r[2] for r in rows]), np.array([r[3] for r in rows])
    design = np.column_stack([x, d])
    mu = (y + y.mean()) / 2
    for _ in range(200):
        z = np.log(mu) + (y - mu) / mu
        b = np.linalg.lstsq(design * np.sqrt(mu)[:, None], z * np.sqrt(mu), rcond=1e-12)[0]
        mu = np.exp(design @ b)
    own = x - d @ np.linalg.lstsq(d * np.sqrt(mu)[:, None], x * np.sqrt(mu), rcond=1e-12)[0]
    u = [sum((own * (y - mu))[[r[0] == g for r in rows]]) for g in units]
    g = len(units)
    return len(rows), b[0], math.sqrt(g / (g - 1) * sum(v * v for v in u)) / (mu * own**2).sum()


def test_equals_dense_regression(spark):
    rng = np.random.default_rng(2)
    rows = []
    for g in range(25):
        index = float(rng.uniform(0, 2)) if g % 3 == 0 else 0.0
        for year in range(2006, 2014):
            if rng.random() < 0.9:
                y = [float(v) for v in rng.poisson(np.exp(rng.normal(1, 1) + 0.3 * index * (year >= 2010)), 3)]
                if g in (4, 5):
                    y[0] = 0.0
                rows.append((f"{g}" if g else None, year, index * (year >= 2010), y[0], None if year == 2007 and g == 9 else y[1], -1.0 if g == 7 else y[2] * (year != 2008)))
    found = {r[0]: r for r in poisson_rows(spark.createDataFrame(rows, PANEL))}
    thousand = {r[0]: r for r in poisson_rows(spark.createDataFrame([(*r[:3], *(v and v * 1000 for v in r[3:])) for r in rows], PANEL).repartition(5))}
    for i, outcome in enumerate(("cap_coal", "cap_ng", "cap_re")):
        sample = [(r[0], r[1], r[2], r[3 + i]) for r in rows if r[3 + i] is not None and r[3 + i] >= 0]
        n, coef, se = _dense(sample)
        assert found[outcome][1] == n and thousand[outcome][1] == n
        assert (found[outcome][2], found[outcome][4]) == pytest.approx((coef, se), rel=1e-6)
        assert thousand[outcome][2:] == pytest.approx(found[outcome][2:], rel=1e-6)
        assert found[outcome][3] == pytest.approx(100 * (math.exp(coef) - 1), rel=1e-6)


def test_rows_whose_capacity_vanishes(spark):
    # The treated county has no coal once treated, so its effect has no finite estimate.
    rows = [(u, t, float(u == "a" and t > 2010), 0.0 if u == "a" and t > 2010 else float(1 + (t + ord(u)) % 3), 5.0, 0.0) for u in "abcd" for t in range(2008, 2013)]
    found = {r[0]: r[1:] for r in poisson_rows(spark.createDataFrame(rows, PANEL))}
    assert found["cap_coal"] == (18, *[None] * 5)
    assert found["cap_ng"][:2] == (20, pytest.approx(0, abs=1e-9))
    assert found["cap_re"] == (0, *[None] * 5)
    assert {r[1:] for r in poisson_rows(spark.createDataFrame([], PANEL))} == {(0, *[None] * 5)}
