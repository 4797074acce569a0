"""The two-way estimator against dense dummy-variable regression and known cases."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantpanel.operators import fixed_effects
from plantpanel.operators.fixed_effects import (
    EmptySampleError,
    demean_two_way,
    fit_two_way,
    stack_outcomes,
)
from plantpanel.operators.pvalues import normal_two_sided, student_t_two_sided

REGRESSORS = ["shale_post", "shale_index", "post"]
SCHEMA = "fips_5 string, year int, y double, shale_post double, shale_index double, post double"


def _hand_rows():
    # The hand-sized unbalanced panel: county, raw score, outcome by year (None = no row).
    cells = {
        "01001": (0, [10, 12, 13, 15]),
        "01003": (1, [20, 21, 26, 27]),
        "02001": (3, [5, None, 14, 18]),
        "02003": (7, [None, 30, 39, 44]),
        "04001": (0, [8, 7, None, 12]),
        "04003": (2, [None, None, 50, None]),
    }
    rows = []
    for fips, (raw, ys) in cells.items():
        for year, y in zip([2008, 2009, 2010, 2011], ys):
            if y is not None:
                idx, post = math.log1p(raw), float(year >= 2010)
                rows.append((fips, year, float(y), idx * post, idx, post))
    return rows


def _fit(spark, rows, by=("dep_var",)):
    df = spark.createDataFrame(rows, SCHEMA)
    sample = stack_outcomes(df, ["y"], "fips_5", "year", REGRESSORS)
    return fit_two_way(sample, y="y", regressors=REGRESSORS, unit="fips_5", time="year", by=list(by))


def test_hand_panel_county_year_preset(spark):
    g = _fit(spark, _hand_rows()).groups[0]
    t = g.terms[0]
    assert (g.n_obs, g.n_clusters, g.n_years) == (18, 6, 4)
    assert t.coef == pytest.approx(4.596538, abs=1e-6)
    assert t.se_dummy == pytest.approx(0.539068, abs=1e-6)
    assert t.se_uncorrected == pytest.approx(0.292351, abs=1e-6)
    assert g.r2 == pytest.approx(0.997038, abs=1e-6)
    assert [x.omitted for x in g.terms] == [False, True, True]


def test_hand_panel_without_singleton(spark):
    rows = [r for r in _hand_rows() if r[0] != "04003"]
    g = _fit(spark, rows).groups[0]
    t = g.terms[0]
    assert (g.n_obs, g.n_clusters) == (17, 5)
    assert t.se_nested == pytest.approx(0.377423, abs=1e-6)
    assert g.constant == pytest.approx(16.633357, abs=1e-6)
    assert g.constant_se("nested") == pytest.approx(0.184666, abs=1e-6)
    assert g.r2 == pytest.approx(0.995671, abs=1e-6)


def _random_panel(seed, n_units=30, years=range(2003, 2015), p_keep=0.7, repeats=3):
    """An unbalanced panel with repeated cells and one disconnected pair of units."""
    rng = np.random.default_rng(seed)
    rows = []
    for u in range(n_units):
        score = float(rng.gamma(1.0, 2.0)) if u % 3 else 0.0
        unit_fe = rng.normal(0, 5)
        span = list(years) if u < n_units - 2 else list(years)[:3]
        for year in span:
            if rng.random() > p_keep and u < n_units - 2:
                continue
            for _ in range(int(rng.integers(1, repeats + 1))):
                idx, post = math.log1p(score), float(year >= 2010)
                y = unit_fe + 0.3 * (year - 2003) + 2.5 * idx * post + rng.normal(0, 1)
                rows.append((f"{u:05d}", year, float(y), idx * post, idx, post))
    return rows


def _dense(rows):
    """Dense dummy regression of y on shale_post with unit and year dummies."""
    units = sorted({r[0] for r in rows})
    years = sorted({r[1] for r in rows})
    x = np.array([[r[3]] for r in rows])
    d_u = np.array([[float(r[0] == u) for u in units] for r in rows])
    d_t = np.array([[float(r[1] == t) for t in years[1:]] for r in rows])
    design = np.hstack([x, d_u, d_t])
    y = np.array([r[2] for r in rows])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    e = y - design @ beta
    pinv = np.linalg.pinv(design.T @ design)
    meat = np.zeros_like(pinv)
    for u in units:
        idx = [i for i, r in enumerate(rows) if r[0] == u]
        s = design[idx].T @ e[idx]
        meat += np.outer(s, s)
    v = pinv @ meat @ pinv
    r2 = 1 - (e @ e) / ((y - y.mean()) @ (y - y.mean()))
    return beta[0], math.sqrt(v[0, 0]), r2, len(units), len(years)


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_dense_dummy_regression(spark, seed):
    rows = _random_panel(seed)
    coef, se, r2, g_count, t_count = _dense(rows)
    g = _fit(spark, rows).groups[0]
    t = g.terms[0]
    assert t.coef == pytest.approx(coef, rel=1e-8)
    assert t.se_uncorrected == pytest.approx(se, rel=1e-8)
    assert g.r2 == pytest.approx(r2, rel=1e-8)
    assert (g.n_clusters, g.n_years) == (g_count, t_count)
    n = len(rows)
    k_dummy = g_count + t_count + 2
    factor = g_count / (g_count - 1) * (n - 1) / (n - k_dummy)
    assert t.se_dummy == pytest.approx(se * math.sqrt(factor), rel=1e-8)


def test_unit_and_year_constants_leave_the_fit_unchanged(spark):
    rows = _random_panel(3)
    shifted = [
        (u, yr, y + 7.0 * int(u) - 0.5 * yr, sp, si, p) for (u, yr, y, sp, si, p) in rows
    ]
    a, b = _fit(spark, rows).groups[0], _fit(spark, shifted).groups[0]
    assert b.terms[0].coef == pytest.approx(a.terms[0].coef, rel=1e-8)
    assert b.terms[0].se_dummy == pytest.approx(a.terms[0].se_dummy, rel=1e-8)


def test_row_order_and_partitioning_do_not_matter(spark):
    rows = _random_panel(4)
    df = spark.createDataFrame(rows, SCHEMA)
    fits = []
    for parts in (1, 7):
        shuffled = df.repartition(parts).orderBy(F.rand(seed=parts))
        sample = stack_outcomes(shuffled, ["y"], "fips_5", "year", REGRESSORS)
        fits.append(
            fit_two_way(sample, y="y", regressors=REGRESSORS, unit="fips_5", time="year", by=["dep_var"])
        )
    a, b = (f.groups[0].terms[0] for f in fits)
    assert b.coef == pytest.approx(a.coef, rel=1e-10)
    assert b.se_nested == pytest.approx(a.se_nested, rel=1e-10)


def test_treatment_before_cutoff_is_omitted(spark):
    rows = [r for r in _random_panel(5) if r[1] < 2010]
    g = _fit(spark, rows).groups[0]
    assert g.terms[0].omitted and g.terms[0].coef is None


def test_empty_sample_fails(spark):
    with pytest.raises(EmptySampleError):
        _fit(spark, [])


def test_residuals_sum_to_zero_by_unit_and_year(spark):
    rows = _random_panel(6)
    df = spark.createDataFrame(rows, SCHEMA)
    resid = demean_two_way(df, "fips_5", "year", ["y", "shale_post"])
    for key in ("fips_5", "year"):
        for col in ("y_resid", "shale_post_resid"):
            sums = resid.groupBy(key).agg(F.sum(col).alias("s")).agg(F.max(F.abs("s"))).first()[0]
            assert sums < 1e-8, (key, col, sums)


def test_tail_probabilities():
    assert normal_two_sided(1.959963984540054) == pytest.approx(0.05, abs=1e-12)
    assert student_t_two_sided(1.0, 1) == pytest.approx(0.5, abs=1e-12)
    assert student_t_two_sided(2.0, 2) == pytest.approx(1 - 2 / math.sqrt(6), abs=1e-12)
    assert student_t_two_sided(2.0, 3) == pytest.approx(0.139326, abs=1e-6)
    assert student_t_two_sided(2.0, 500) == pytest.approx(normal_two_sided(2.0), abs=2e-3)


def test_significance_stars():
    from plantpanel.plans.estimation import stars

    assert [stars(p) for p in (0.009, 0.01, 0.05, 0.1, None)] == ["***", "**", "*", "", ""]


def test_regression_table_layout(spark):
    from plantpanel.plans.estimation import PLANT_LEVEL, regression_table

    rows = [r for r in _hand_rows() if r[0] != "04003"]
    df = spark.createDataFrame(rows, SCHEMA)
    stacked = df.select(
        "fips_5", "year", *REGRESSORS,
        *[df["y"].alias(o) for o in ("cap_coal", "cap_ng", "cap_re")],
    )
    sample = stack_outcomes(stacked, ["cap_coal", "cap_ng", "cap_re"], "fips_5", "year", REGRESSORS)
    fit = fit_two_way(sample, y="y", regressors=REGRESSORS, unit="fips_5", time="year", by=["dep_var"])
    table = regression_table(spark, fit, PLANT_LEVEL).collect()
    assert [r["VARIABLES"] for r in table] == ["shale_post", "", "Constant", "", "Observations", "R-squared"]
    assert table[0]["Coal capacity"].startswith("4.597")
    assert table[1]["Gas capacity"] == "(0.377)"
    assert table[3]["Renewable capacity"] == "(0.185)"
    assert table[4]["Coal capacity"] == "17"


def test_an_empty_outcome_sample_fails(spark):
    df = spark.createDataFrame(_hand_rows(), SCHEMA)
    sample = stack_outcomes(df, ["y"], "fips_5", "year", REGRESSORS)
    with pytest.raises(EmptySampleError, match="cap_ng"):
        fit_two_way(
            sample, y="y", regressors=REGRESSORS, unit="fips_5", time="year",
            by=["dep_var"], expected_groups=[("y",), ("cap_ng",)],
        )


def test_more_periods_than_units(spark):
    rows = _random_panel(8, n_units=9, years=range(1990, 2030))
    coef, se, r2, g_count, t_count = _dense(rows)
    # One unit has no code.
    g = _fit(spark, [(None if r[0] == "00004" else r[0], *r[1:]) for r in rows]).groups[0]
    assert (g.n_clusters, g.n_years) == (g_count, t_count)
    assert (g.terms[0].coef, g.terms[0].se_uncorrected, g.r2) == pytest.approx((coef, se, r2), rel=1e-6)


def test_blocks_of_units_add_up(spark, monkeypatch):
    rows = _random_panel(9)
    whole = _fit(spark, rows).groups[0].terms[0]
    monkeypatch.setattr(fixed_effects, "_BLOCK_NUMBERS", 1)
    blocks = _fit(spark, rows).groups[0].terms[0]
    assert (blocks.coef, blocks.se_uncorrected) == pytest.approx((whole.coef, whole.se_uncorrected), rel=1e-10)
