"""Spatial errors and the wild bootstrap against dense computations. The panels are made up for the tests."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from conftest import data_dir
from plantpanel.jobs import extensions, study
from plantpanel.plans import estimation, inference
from plantpanel.plans.panels import OUTCOMES
from plantpanel.plans.pipeline import StudyFrames
from plantpanel.sources.tables import RawTables

PANEL = "fips_5 string, year int, cap_coal double, cap_ng double, cap_re double, shale_index double, post int, shale_post double"


def _panel(n, years, exposed, seed=1):
    """Counties of which the first has no code, some years missing."""
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(n):
        index = float(exposed.get(g, 0.0))
        for year in years:
            if rng.random() < 0.85:
                post = int(year >= 2010)
                y = [float(v) for v in rng.normal(g, 2, 3) + index * post]
                rows.append((f"{g:05d}" if g else None, year, y[0], y[1] if g % 3 else None, y[2], index, post, index * post))
    return rows


def _demeaned(rows, outcome):
    """Units, demeaned treatment, outcome and projection, by dense dummies."""
    rows = [r for r in rows if r[2 + outcome] is not None]
    units, years = sorted({r[0] or "" for r in rows}), sorted({r[1] for r in rows})
    dummies = np.array([[*(u == (r[0] or "") for u in units), *(t == r[1] for t in years)] for r in rows], float)
    out = np.eye(len(rows)) - dummies @ np.linalg.pinv(dummies)
    return np.array([units.index(r[0] or "") for r in rows]), units, out @ np.array([r[7] for r in rows]), np.array([r[2 + outcome] for r in rows]), out


def _km(a, b):
    (lon, lat), (lon2, lat2) = np.radians(a), np.radians(b)
    h = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def _spatial(rows, outcome, places, cutoff):
    unit, units, x, y, out = _demeaned(rows, outcome)
    coef = x @ y / (x @ x)
    u = np.bincount(unit, x * (out @ y - coef * x))
    total = 0.0
    for g, h in itertools.product(range(len(units)), repeat=2):
        near = 1.0 if g == h else max(0.0, 1 - _km(places[units[g]], places[units[h]]) / cutoff) if {units[g], units[h]} <= set(places) else 0.0
        total += near * u[g] * u[h]
    return coef, math.sqrt(total) / (x @ x) if total > 0 else None


def test_spatial_errors_equal_all_pairs(spark):
    rows = _panel(40, range(2006, 2014), {3: 1.0, 4: 2.0, 9: 0.5, 20: 1.5})
    rng = np.random.default_rng(4)
    # Around the date line, and near a pole.
    spots = {f"{g:05d}": (float((175 + rng.uniform(0, 12) + 180) % 360 - 180), float(rng.uniform(60, 89))) for g in range(1, 38)}
    coded = [(c, lon + d, lat) for c, (lon, lat) in spots.items() for d in (-0.01, 0.01, 0.01)]
    coded += [("00038", 0.0, 0.0), ("00039", None, 70.0), (None, 10.0, 70.0), ("00001", 0.0, 0.0), ("00002", float("nan"), 1.0)]
    positions = inference.county_positions(spark.createDataFrame(coded, "FIPS_state_county_5digit string, Longitude double, Latitude double"))
    panel = spark.createDataFrame(rows, PANEL)
    found = inference.spatial_errors(inference.demeaned_cells(panel), positions, estimation.fit_county_year(panel), [50, 300, 2000])
    assert len(found) == 9
    for outcome, cutoff, coef, se, t, _ in found:
        expected = _spatial(rows, OUTCOMES.index(outcome), spots, cutoff)
        assert (coef, se) == pytest.approx(expected, rel=1e-6)
        assert t == (None if se is None else pytest.approx(coef / se))


def _exact_share(rows, outcome):
    """The share of all choices of signs with a t statistic at least as large, refitting each."""
    unit, units, x, y, out = _demeaned(rows, outcome)
    r = out @ y

    def t(values):
        coef = x @ values / (x @ x)
        return abs(coef) / math.sqrt((np.bincount(unit, x * (out @ values - coef * x)) ** 2).sum())

    drawn = [t(y - r + np.array(signs)[unit] * r) for signs in itertools.product((-1.0, 1.0), repeat=len(units))]
    return np.mean(np.array(drawn) >= t(y) * (1 - 1e-9))


def test_bootstrap_is_near_the_share_of_all_signs(spark, monkeypatch):
    rows = _panel(11, range(2007, 2013), {3: 1.0, 4: 2.0, 5: 0.7}, seed=6)
    panel = spark.createDataFrame(rows, PANEL)
    cells, fit = inference.demeaned_cells(panel), estimation.fit_county_year(panel)
    found = inference.wild_bootstrap(cells, fit)
    for outcome, _, t, p in found:
        assert t is not None and p == pytest.approx(_exact_share(rows, OUTCOMES.index(outcome)), abs=0.02)
    monkeypatch.setattr(inference, "_COUNTIES", 3)
    blocks = inference.wild_bootstrap(cells.repartition(7), fit)
    assert [r[3] for r in blocks] == [r[3] for r in found]


def test_absorbed_treatment_has_no_estimates(spark):
    panel = spark.createDataFrame(_panel(6, range(2011, 2014), {2: 1.0}), PANEL)
    cells, fit = inference.demeaned_cells(panel), estimation.fit_county_year(panel)
    assert {r[1:] for r in inference.wild_bootstrap(cells, fit, 99)} == {(None, None, None)}
    positions = spark.createDataFrame([], "fips_5 string, px double, py double, pz double")
    assert {r[2:] for r in inference.spatial_errors(cells, positions, fit, [100])} == {(None,) * 4}


def test_registered_estimates(spark):
    tables = data_dir("sf0.001")
    did = {r["dep_var"]: r for r in study.county_year_did(spark, tables).collect()}
    frames = StudyFrames(RawTables(spark, tables))
    rows = [tuple(r) for r in frames.county_year_panel.select(*[column.split()[0] for column in PANEL.split(", ")]).collect()]
    places: dict[str, set] = {}
    for r in frames.coded_capacity.collect():
        code, spot = r["FIPS_state_county_5digit"], (r["Longitude"], r["Latitude"])
        if code and None not in spot and spot != (0.0, 0.0):
            places.setdefault(code.strip().zfill(5), set()).add(spot)
    means = {c: tuple(np.mean(sorted(s), axis=0)) for c, s in places.items()}
    for r in extensions.spatial_error_estimates(spark, tables).collect():
        coef, se = _spatial(rows, OUTCOMES.index(r["dep_var"]), means, r["cutoff_km"])
        assert (r["coef_shale_post"], r["se"]) == pytest.approx((coef, se), rel=1e-6)
    for r in extensions.wild_bootstrap_pvalues(spark, tables).collect():
        assert (r["coef_shale_post"], r["t"]) == pytest.approx((did[r["dep_var"]]["coef_shale_post"], did[r["dep_var"]]["t"]))
        assert 0 <= r["pval"] <= 1
