"""Plant use and turnover, county neighbours and codes, and the event study, on small made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from plantpanel.jobs.extensions import show_number
from plantpanel.plans import counties, estimation, plants
from plantpanel.plans.geocoding import CAPACITY_COLUMNS

CAPACITY_SCHEMA = ", ".join(f"{c} {'int' if c == 'year' else 'string'}" for c in CAPACITY_COLUMNS)
GENERATION_SCHEMA = (
    "facilid string, plant_state string, year int, month int, prime_mover string, fuel_code string, "
    "net_generation_mwh double, received_at timestamp_ntz"
)


def _capacity(plant, year, **sources):
    values = {f"capacity_source_{k[1:]}": v for k, v in sources.items()}
    return tuple({"facilid": plant, "utilid": "u", "year": year, **values}.get(c) for c in CAPACITY_COLUMNS)


def _generation(spark, rows):
    df = spark.createDataFrame([(*r[:-1], f"2020-01-{r[-1]:02d} 00:00:00") for r in rows],
                               GENERATION_SCHEMA.replace("timestamp_ntz", "string"))
    return df.withColumn("received_at", df.received_at.cast("timestamp"))


def test_capacity_factors(spark):
    cap = spark.createDataFrame(
        [
            _capacity("007", 2020, s1="1,000", s3="n/a"),
            _capacity("007", 2020, s1="1,000", s3="n/a"),  # a repeated row counts once
            _capacity("7.0", 2020, s4="10"),
            _capacity("99999", 2020, s1="5"),
            _capacity(None, 2020, s1="5"),
        ],
        CAPACITY_SCHEMA,
    )
    gen = _generation(
        spark,
        [
            ("7", "TX", 2020, 2, "ST", "BIT", 100.0, 1),
            ("7.0", "TX", 2020, 2, "ST", "BIT", 69_600.0, 2),  # replaces the figure above
            ("7", "TX", 2020, 2, "ST", "BIT", None, 2),  # received at once with it: the number counts
            ("7", "TX", 2020, 2, "ST", "SUB", 0.0, 1),  # the same month adds no hours
            ("7", "TX", 2020, 3, "ST", "BIT", 50.0, 1),
            ("7", "TX", 2020, 3, "ST", "BIT", None, 2),  # withdrawn later: the month has no figure
            ("7", "TX", 2020, 3, "ST", "WAT", 1.0, 1),
        ],
    )
    out = {(r["facilid"], r["source"]): tuple(r)[3:] for r in plants.capacity_factors(cap, gen).collect()}
    assert out == {
        ("7", "coal"): (1000.0, 69_600.0, 29 * 24, 0.1),
        ("7", "wind"): (10.0, None, 0, None),
    }


def test_openings_and_closures(spark):
    def row(county, *args, **kw):
        return (*_capacity(*args, **kw), county)

    rows = [
        row("1001", "1", 2001, s1="5"),  # runs from the start of the records: no opening
        row("1001", "1", 2003, s1="7"),
        row("1001", "1", 2003, s1="7"),
        row("1001", "2", 2002, s1="2"),
        row("1001", "2", 2005, s1="3"),  # runs at the end of the records: no closure
        row(None, "3", 2002, s5="1"),
        row("1001", None, 2002, s1="100"),
        row("1001", "4", 2002, s1="0"),
    ]
    coded = spark.createDataFrame(rows, CAPACITY_SCHEMA + ", FIPS_state_county_5digit string")
    out = {tuple(r)[:3]: tuple(r)[3:] for r in plants.openings_and_closures(coded, 2001, 2005).collect()}
    assert out == {
        ("01001", 2002, "coal"): (1, 2.0, 0, 0.0),
        ("01001", 2004, "coal"): (0, 0.0, 1, 7.0),
        (None, 2002, "solar"): (1, 1.0, 0, 0.0),
        (None, 2003, "solar"): (0, 0.0, 1, 1.0),
    }
    assert plants.openings_and_closures(coded.limit(0), None, None).collect() == []


def test_neighbor_exposure_counts_pairs_from_both_sides_once(spark):
    pairs = [(1001, 1001), (1001, 1003), (1003, 1001), (1001, 1003), (1005, 1001), (1007, None), (1007, 1007)]
    adjacency = spark.createDataFrame(pairs, "fips long, neighbor_fips long")
    scores = spark.createDataFrame([("01003", 3.0), (None, 9.0)], "fips_5 string, shale_valScoreW_sum double")
    exposure = counties.neighbor_exposure(adjacency, scores)
    panel = spark.createDataFrame([("01001", 1), ("01005", 1), ("01007", 1), (None, 0)], "fips_5 string, post int")
    out = {r["fips_5"]: r for r in counties.add_neighbor_exposure(panel, exposure).collect()}
    assert (out["01001"]["n_neighbors"], out["01001"]["neighbor_shale_raw"]) == (2, 1.5)
    assert out["01001"]["neighbor_shale_post"] == pytest.approx(math.log(2.5))
    assert (out["01005"]["n_neighbors"], out["01005"]["neighbor_shale_raw"]) == (1, 0.0)
    assert (out["01007"]["n_neighbors"], out["01007"]["neighbor_shale_index"]) == (0, 0.0)
    assert (out[None]["n_neighbors"], out[None]["neighbor_shale_post"]) == (0, 0.0)


def test_recover_codes_by_spelling(spark):
    lookup = spark.createDataFrame(
        [
            ("MO", "ST. LOUIS COUNTY", "29189"),
            ("MO", "ST. LOUIS CITY", "29510"),
            ("MO", "CLAY", "29047"),
            ("MO", "CLARY", "29045"),
            ("MO", "NODE", None),
            ("NM", "DOÑA ANA COUNTY", "35013"),
            (None, "CLAY", "00000"),
        ],
        "state_clean string, county_clean string, fips_state_county_2007 string",
    )
    names = [("mo", "Saint Louis"), ("MO", "Clay"), ("MO", "Clar"), ("MO", "Claxy"), ("MO", "Nod"),
             ("NM", "Dona Ana"), ("NM", "Doña-Ana"), ("XX", "Clay"), ("MO", None), ("mo", "SAINT LOUIS ")]
    locations = spark.createDataFrame(names, "State string, County string")
    out = {r["county_clean"]: tuple(r)[2:] for r in counties.recover_codes(locations, lookup).collect()}
    assert out == {
        "SAINT LOUIS": (2, 0, ["29189"], "29189"),
        "CLAR": (1, 1, ["29045", "29047"], None),
        "CLAXY": (1, 1, ["29045", "29047"], None),
        "NOD": (1, None, [], None),
        "DONA ANA": (1, 0, ["35013"], "35013"),
        "DOÑA-ANA": (1, 0, ["35013"], "35013"),
        "CLAY": (1, None, [], None),
    }


def _dense_event_study(rows, base):
    """Coefficients and clustered errors by a regression on all dummies."""
    units = sorted({r[0] for r in rows}, key=str)
    years = sorted({r[1] for r in rows})
    effects = [y for y in years if y != base]
    x = np.array(
        [[r[2] * (r[1] == y) for y in effects] + [r[0] == u for u in units] + [r[1] == y for y in years[1:]] for r in rows],
        dtype=float,
    )
    y = np.array([r[3] for r in rows])
    inverse = np.linalg.pinv(x.T @ x)
    b = inverse @ x.T @ y
    score = x * (y - x @ b)[:, None]
    sums = np.array([score[[r[0] == u for r in rows]].sum(axis=0) for u in units])
    n, g, k = len(rows), len(units), len(units) + 2 * len(years) - 2
    v = inverse @ sums.T @ sums @ inverse * g / (g - 1) * (n - 1) / (n - k)
    return {t: (b[i], math.sqrt(v[i, i])) for i, t in enumerate(effects)}


def _event_panel(spark, rows):
    return spark.createDataFrame(
        [(u, t, i, y, 2 * y, -y) for u, t, i, y in rows],
        "fips_5 string, year int, shale_index double, cap_coal double, cap_ng double, cap_re double",
    )


def test_event_study_equals_dense_regression(spark):
    rng = np.random.default_rng(5)
    index = {u: float(rng.uniform(0, 2)) for u in [None, *"abcdefghijk"]}
    rows = [(u, t, i, float(rng.normal() + i * (t - 2008))) for u, i in index.items() for t in range(2007, 2013)
            if rng.random() < 0.85]
    expected = _dense_event_study(rows, 2009)
    out = {(r[0], r[1]): r[2:] for r in estimation.event_study_rows(_event_panel(spark, rows))}
    assert len(out) == 18 and out["cap_ng", 2009] == (0.0, None, None, None)
    for year, (coef, se) in expected.items():
        assert out["cap_coal", year][:2] == pytest.approx((coef, se), rel=1e-7)
        assert out["cap_ng", year][:2] == pytest.approx((2 * coef, 2 * se), rel=1e-7)


def test_event_study_leaves_undetermined_years_empty(spark):
    # Counties seen in 2009 and 2010 never meet those seen in 2011 and 2012,
    # so only the difference of the last two effects is known.
    rng = np.random.default_rng(6)
    rows = [(f"{first}{u}", t, float(u), float(rng.normal()))
            for first in (2009, 2011) for u in range(8) for t in (first, first + 1)]
    out = {(r[0], r[1]): r[2:] for r in estimation.event_study_rows(_event_panel(spark, rows))}
    assert out["cap_coal", 2010][0] is not None
    assert out["cap_coal", 2011] == out["cap_coal", 2012] == (None,) * 4
    assert estimation.event_study_rows(_event_panel(spark, []).limit(0)) == []


@pytest.mark.parametrize(
    "value, places, percent, shown",
    [
        (0.034, 3, False, "0.034"),
        (0.9505, 1, True, "95.1%"),  # the stored number lies just above the tie
        (0.125, 2, False, "0.12"),
        (-0.00001, 4, False, "0.0000"),
        (1e6, 0, False, "1000000"),
        (None, 4, False, None),
    ],
)
def test_shown_figures_round_once(value, places, percent, shown):
    assert show_number(value, places, percent) == shown
