"""Panel construction on small made-up scored rows."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException

from plantpanel.plans import geocoding, panels

COLUMNS = ["facilid", "utilid", "year", *[f"capacity_source_{k}" for k in range(1, 13)],
           "FIPS_state_county_5digit", "fips_5", "shale_valScoreW_sum", "shale_valScoreM_max"]


def _scored(spark, rows):
    schema = ", ".join(
        f"{c} int" if c == "year" else f"{c} double" if c.startswith("shale_") else f"{c} string"
        for c in COLUMNS
    )
    full = []
    for r in rows:
        base = dict(zip(COLUMNS, [None] * len(COLUMNS)))
        base.update(r)
        full.append(tuple(base[c] for c in COLUMNS))
    return spark.createDataFrame(full, schema)


def test_renewables_add_after_summing_but_per_row_at_plant_level(spark):
    rows = [
        dict(facilid="1", year=2011, capacity_source_4="5", capacity_source_5=None,
             FIPS_state_county_5digit="01001", fips_5="01001", shale_valScoreW_sum=1.5),
        # An all-NULL group: sums are 0, maxima stay NULL.
        dict(facilid="2", year=2009, FIPS_state_county_5digit="01003", fips_5="01003"),
        # Junk and thousands separators.
        dict(facilid="3", year=2012, capacity_source_1="1,200.5", capacity_source_3="12d",
             FIPS_state_county_5digit=" 123456", fips_5="123456", shale_valScoreW_sum=0.0),
    ]
    df = _scored(spark, rows)
    cy = {r["fips_5"]: r for r in panels.county_year_panel(df).collect()}
    assert cy["01001"]["cap_re"] == 5.0 and cy["01001"]["post"] == 1
    assert cy["01001"]["shale_post"] == pytest.approx(math.log1p(1.5))
    assert cy["01003"]["cap_coal"] == 0.0 and cy["01003"]["shale_valScoreM_max"] is None
    assert cy["01003"]["shale_raw"] == 0.0 and cy["01003"]["post"] == 0
    assert cy["123456"]["cap_coal"] == 1200.5 and cy["123456"]["cap_ng"] == 0.0
    pl = {r["facilid"]: r for r in panels.plant_level_panel(df).collect()}
    assert pl["1"]["cap_re"] is None and pl["1"]["cap_wind"] == 5.0
    assert pl["3"]["fips_5"] == "23456" and pl["3"]["cap_ng"] is None


def test_county_year_panel_fails_on_missing_year(spark):
    df = _scored(spark, [dict(facilid="1", year=None, fips_5="01001")])
    with pytest.raises(PySparkException, match="without a year"):
        panels.county_year_panel(df).collect()


def test_plant_level_drops_rows_without_code_and_keeps_repeats(spark):
    row = dict(facilid="1", year=2010, capacity_source_1="1", FIPS_state_county_5digit="1001")
    df = _scored(spark, [row, row, dict(facilid="2", year=2010)])
    out = panels.plant_level_panel(df).collect()
    assert [r["fips_5"] for r in out] == ["01001", "01001"]


def test_scores_fill_zero_and_null_code_never_matches(spark):
    coded = spark.createDataFrame(
        [("01001",), (None,), ("9999",)], "FIPS_state_county_5digit string"
    )
    scores = spark.createDataFrame(
        [(1001, "p", 1.0, None), (1001, "q", None, 0.5), (None, "r", 2.0, 2.0)],
        "fips bigint, play string, valScoreW double, valScoreM double",
    )
    county = geocoding.county_scores(scores)
    got = {r["fips_5"]: r for r in geocoding.attach_scores(coded, county).collect()}
    assert got["01001"]["shale_valScoreW_sum"] == 1.0 and got["01001"]["shale_valScoreM_max"] == 0.5
    assert got[None]["shale_valScoreW_sum"] == 0.0 and not got[None]["_scored"]
    assert got["09999"]["shale_valScoreM_max"] == 0.0
