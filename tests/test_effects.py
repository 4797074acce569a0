"""Effects beyond the study's main model, against dense computations of the same panels."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from conftest import data_dir
from plantpanel.jobs import expected_sql as sql
from plantpanel.jobs import extensions
from plantpanel.operators.pvalues import normal_two_sided
from plantpanel.plans.panels import OUTCOMES
from plantpanel.plans.pipeline import StudyFrames
from plantpanel.plans.synthetic import mix_weights, synthetic_controls
from plantpanel.sources.tables import RawTables


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


def _ols(rows, terms, requested):
    """Coefficients and clustered covariance with all dummies; rows (unit, year, regressors, y)."""
    units, years = sorted({r[0] or "" for r in rows}), sorted({r[1] for r in rows})
    x = np.array([[*r[2], *((r[0] or "") == u for u in units), *(r[1] == t for t in years[1:])] for r in rows], float)
    y = np.array([r[3] for r in rows])
    inverse = np.linalg.pinv(x.T @ x)
    b = inverse @ x.T @ y
    score = x * (y - x @ b)[:, None]
    sums = np.array([score[[(r[0] or "") == u for r in rows]].sum(axis=0) for u in units])
    n, g, k = len(rows), len(units), len(units) + len(years) - 1 + requested
    return b[:terms], (inverse @ sums.T @ sums @ inverse * g / (g - 1) * (n - 1) / (n - k))[:terms, :terms]


def test_spillovers_equal_dense_regression(spark, tables):
    panel = extensions.county_adjacency_panel(spark, tables).collect()
    found = {(r["dep_var"], r["term"]): tuple(r)[2:] for r in extensions.shale_spillover_effects(spark, tables).collect()}
    assert len(found) == 9
    for outcome in OUTCOMES:
        b, v = _ols([(r["fips_5"], r["year"], (r["shale_post"], r["neighbor_shale_post"]), r[outcome]) for r in panel], 2, 2)
        for term, coef, var in ("shale_post", b[0], v[0, 0]), ("neighbor_shale_post", b[1], v[1, 1]), ("total", b.sum(), v.sum()):
            se = math.sqrt(var)
            assert found[outcome, term] == pytest.approx((coef, se, coef / se, normal_two_sided(coef / se)), rel=1e-5)


def test_generation_effects_equal_dense_regression(spark, tables):
    import duckdb

    con = duckdb.connect()
    for t in ("plant_locations", "generation_records", "code_sheet_rows", "shale_scores"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    con.sql(f"CREATE TABLE coded AS {sql.CODED_GENERATION}")
    con.sql(f"CREATE TABLE scores AS {sql.COUNTY_SHALE_SCORES}")
    key = "facilid, plant_state, year, month, prime_mover, fuel_code"
    figures = f"""WITH dated AS (SELECT *, max(received_at) OVER (PARTITION BY {key}) AS last_at FROM coded),
        figures AS (SELECT {key}, max(net_generation_mwh) AS mwh FROM dated WHERE received_at = last_at GROUP BY {key}),
        places AS (SELECT DISTINCT {key}, {sql.zfill('FIPS_state_county_5digit')} AS fips_5 FROM coded)
        SELECT p.fips_5, p.year, p.fuel_code, coalesce(mwh, 0), coalesce(shale_valScoreW_sum, 0)
        FROM places p JOIN figures f ON f.facilid IS NOT DISTINCT FROM p.facilid AND f.plant_state = p.plant_state AND f.year = p.year
         AND f.month = p.month AND f.prime_mover = p.prime_mover AND f.fuel_code = p.fuel_code
        LEFT JOIN scores s ON s.fips_5 = p.fips_5 WHERE p.fips_5 IS NOT NULL"""
    sources = {"BIT": 0, "SUB": 0, "LIG": 0, "NG": 1, "WND": 2, "SUN": 2}
    sums, shale = defaultdict(lambda: [0.0, 0.0, 0.0]), {}
    for county, year, fuel, mwh, score in con.sql(figures).fetchall():
        sums[county, year][sources.get(fuel, 0)] += mwh if fuel in sources else 0.0
        shale[county] = math.log1p(score)
    found = {r["dep_var"]: tuple(r)[1:] for r in extensions.shale_generation_effects(spark, tables).collect()}
    for i, outcome in enumerate(("gen_coal", "gen_gas", "gen_re")):
        (coef,), v = _ols([(c, y, (shale[c] * (y >= 2010),), s[i]) for (c, y), s in sums.items()], 1, 3)
        se = math.sqrt(v[0, 0])
        assert found[outcome] == pytest.approx((len(sums), coef, se, coef / se, normal_two_sided(coef / se)), rel=1e-5)


def test_weights_are_optimal():
    rng = np.random.default_rng(9)
    for n, years, scale in ((1, 4, 10), (3, 9, 2_000), (400, 9, 3_000), (50, 0, 1), (30, 9, 0.5)):
        donors = rng.exponential(scale, (n, years)) * (rng.random((n, 1)) < 0.6)
        target = rng.exponential(2 * scale, years)
        w = mix_weights(target, donors)
        assert w.min() >= 0 and w.sum() == pytest.approx(1)
        # No shift of weight from one donor to another lowers the sum of squares.
        slope = 2 * (donors @ (w @ donors - target) + w)
        assert slope[w > 1e-9].max() - slope.min() < 1e-5 * max(1.0, abs(slope).max())


def test_registered_controls(spark, tables):
    panel = StudyFrames(RawTables(spark, tables)).county_year_panel.where("fips_5 is not null").collect()
    years = sorted({r["year"] for r in panel})
    exposed = {r["fips_5"] for r in panel if r["shale_raw"] > 0}
    values = {(r["fips_5"], r["year"]): r for r in panel}
    found = extensions.synthetic_controls(spark, tables).collect()
    assert len(found) == len(exposed) * 3 * sum(y >= 2010 for y in years)
    donors = {r["fips_5"] for r in panel} - exposed
    for r in found:
        key = r["fips_5"], r["year"]
        assert r["actual_mw"] == pytest.approx(values[key][r["dep_var"]] if key in values else 0.0)
        others = [values[d, r["year"]][r["dep_var"]] if (d, r["year"]) in values else 0.0 for d in donors]
        assert min(others) - 0.01 <= r["synthetic_mw"] <= max(others) + 0.01 and r["pre_error_mw"] >= 0


def test_controls_without_donors_or_earlier_years(spark):
    kind = "fips_5 string, year int, shale_raw double, cap_coal double, cap_ng double, cap_re double"
    alone = synthetic_controls(spark.createDataFrame([("a", 2009, 1.0, 1.0, 2.0, 3.0), ("a", 2010, 1.0, 4.0, 5.0, 6.0)], kind))
    assert {tuple(r)[3:] for r in alone.collect()} == {(4.0, None, None), (5.0, None, None), (6.0, None, None)}
    late = synthetic_controls(spark.createDataFrame([("a", 2010, 1.0, 1.0, 1.0, 1.0), ("b", 2010, 0.0, 2.0, 2.0, 2.0), ("c", 2010, 0.0, 4.0, 4.0, 4.0)], kind))
    assert [tuple(r)[3:] for r in late.collect()] == [(1.0, pytest.approx(3.0), None)] * 3
    assert synthetic_controls(spark.createDataFrame([], kind)).count() == 0
