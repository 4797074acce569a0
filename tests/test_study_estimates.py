"""Estimates of the study's jobs on the tables against dense dummy regression of their panels."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from conftest import data_dir
from plantpanel.jobs import extensions, study
from plantpanel.operators.pvalues import normal_two_sided, student_t_two_sided
from plantpanel.plans.estimation import MODEL_TITLES
from plantpanel.plans.panels import OUTCOMES
from plantpanel.plans.pipeline import StudyFrames
from plantpanel.sources.tables import RawTables
from test_extensions import _dense_event_study
from test_fixed_effects import _dense


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def panels(spark, tables):
    frames = StudyFrames(RawTables(spark, tables))
    return frames.county_year_panel.collect(), frames.plant_level_panel.collect()


def _sample(panel, outcome):
    """Complete rows as the dense regression takes them; the pooled county is the unit ''."""
    return [(r["fips_5"] or "", r["year"], r[outcome], r["shale_post"]) for r in panel if r[outcome] is not None]


def _pruned(rows):
    """Rows left once no county and no year has a single row."""
    while True:
        units, years = Counter(r[0] for r in rows), Counter(r[1] for r in rows)
        kept = [r for r in rows if units[r[0]] > 1 and years[r[1]] > 1]
        if len(kept) == len(rows):
            return rows
        rows = kept


def _expected(rows, nested):
    coef, se, r2, g, t = _dense(rows)
    k = 1 + t if nested else g + t + 2
    se *= math.sqrt(g / (g - 1) * (len(rows) - 1) / (len(rows) - k))
    p = student_t_two_sided(coef / se, g - 1) if nested else normal_two_sided(coef / se)
    return (coef, se, coef / se, p), (len(rows), g, t, r2)


def test_both_presets(spark, tables, panels):
    tidy = {(r["preset"], r["dep_var"]): r for r in study.fe_tidy_results(spark, tables).collect() if r["term"] == "shale_post"}
    fits = {(r["preset"], r["dep_var"]): r for r in study.fe_fit_statistics(spark, tables).collect()}
    report = {r["dep_var"]: r for r in study.singleton_removal_report(spark, tables).collect()}
    for outcome in OUTCOMES:
        pruned = _pruned(_sample(panels[1], outcome))
        assert report[outcome]["rows_final"] == len(pruned)
        for preset, rows in ("county_year", _sample(panels[0], outcome)), ("plant_level", pruned):
            estimate, fit = _expected(rows, nested=preset == "plant_level")
            r, f = tidy[preset, outcome], fits[preset, outcome]
            assert (r["coef"], r["se"], r["t"], r["pval"]) == pytest.approx(estimate, rel=1e-6)
            assert (f["n_obs"], f["n_clusters"], f["n_years"], f["r2"]) == pytest.approx(fit, rel=1e-6)


def test_pruned_cells_and_published_table(spark, tables, panels):
    cells = {(r["dep_var"], r["fips_5"], r["year"]): r["n_rows"] for r in study.singleton_pruned_sample(spark, tables).collect()}
    table = {r["VARIABLES"] or i: r for i, r in enumerate(study.plant_level_did(spark, tables).collect())}
    expected = Counter()
    for outcome in OUTCOMES:
        rows = _pruned(_sample(panels[1], outcome))
        expected.update((outcome, r[0], r[1]) for r in rows)
        (coef, se, _, _), (n, _, _, r2) = _expected(rows, nested=True)
        title = MODEL_TITLES[outcome]
        assert table["shale_post"][title].rstrip("*") == f"{coef:.3f}" and table[1][title] == f"({se:.3f})"
        assert (table["Observations"][title], table["R-squared"][title]) == (f"{n:,}", f"{r2:.3f}")
    assert cells == expected


def test_error_conventions_and_absorbed_terms(spark, tables, panels):
    counties, plants = panels
    samples = {
        "county_year_pooled": lambda o: _sample(counties, o),
        "county_year_dropped": lambda o: _sample([r for r in counties if r["fips_5"] is not None], o),
        "plant_level": lambda o: _pruned(_sample(plants, o)),
    }
    found = study.cluster_se_conventions(spark, tables).collect()
    assert {(r["sample"], r["dep_var"]) for r in found} == {(s, o) for s in samples for o in OUTCOMES}
    for r in found:
        rows = samples[r["sample"]](r["dep_var"])
        (coef, dummy, _, _), (n, g, _, _) = _expected(rows, nested=False)
        (_, nested, _, _), _ = _expected(rows, nested=True)
        assert (r["n_obs"], r["n_clusters"]) == (n, g)
        got = r["coef"], r["se_uncorrected"], r["se_dummy"], r["se_nested"]
        assert got == pytest.approx((coef, _dense(rows)[1], dummy, nested), rel=1e-6)
    absorbed = study.absorbed_regressors(spark, tables).collect()
    assert len(absorbed) == 2 * 3 * len(OUTCOMES)
    assert all(r["omitted"] == (r["term"] != "shale_post") for r in absorbed)


def test_sample_without_the_pooled_county(spark, tables, panels):
    rows = [r for r in panels[0] if r["fips_5"] is not None]
    for r in study.county_year_did_dropped(spark, tables).collect():
        estimate, _ = _expected(_sample(rows, r["dep_var"]), nested=False)
        assert (r["coef_shale_post"], r["se"], r["t"], r["pval"]) == pytest.approx(estimate, rel=1e-6)


def test_event_study_over_all_years(spark, tables, panels):
    found = {(r["dep_var"], r["year"]): (r["coef"], r["se"]) for r in extensions.shale_event_study(spark, tables).collect()}
    years = {r["year"] for r in panels[0]}
    assert len(years) == 22 and len(found) == 3 * len(years)
    for outcome in OUTCOMES:
        rows = [(r["fips_5"], r["year"], r["shale_index"], r[outcome]) for r in panels[0] if r[outcome] is not None]
        for year, expected in _dense_event_study(rows, 2009).items():
            if found[outcome, year][0] is not None:
                assert found[outcome, year] == pytest.approx(expected, rel=1e-5)
