"""Every job with expected SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from plantpanel.jobs import audits, extensions, records, runs, study
from plantpanel.jobs import expected_sql as sql

CASES = {
    "canonical_plant_ids": (records.canonical_plant_ids, sql.CANONICAL_PLANT_IDS),
    "clean_place_names": (records.clean_place_names, sql.CLEAN_PLACE_NAMES),
    "score_fips_zero_fill": (records.score_fips_zero_fill, sql.SCORE_FIPS_ZERO_FILL),
    "parse_capacity_numbers": (records.parse_capacity_numbers, sql.PARSE_CAPACITY_NUMBERS),
    "county_name_lookup": (records.county_name_lookup, sql.COUNTY_NAME_LOOKUP),
    "unmatched_capacity_rows": (records.unmatched_capacity_rows, sql.UNMATCHED_CAPACITY_ROWS),
    "unmatched_generation_rows": (records.unmatched_generation_rows, sql.UNMATCHED_GENERATION_ROWS),
    "distinct_plant_counts": (records.distinct_plant_counts, sql.DISTINCT_PLANT_COUNTS),
    "location_match_audit": (audits.location_match_audit, sql.LOCATION_MATCH_AUDIT),
    "county_shale_scores": (study.county_shale_scores, sql.COUNTY_SHALE_SCORES),
    "generation_county_year_panel": (study.generation_county_year_panel, sql.GENERATION_COUNTY_YEAR_PANEL),
    "county_year_all_fuels": (study.county_year_all_fuels, sql.COUNTY_YEAR_ALL_SOURCES),
    "code_sheet_scan": (study.code_sheet_scan, sql.CODE_SHEET_SCAN),
    "require_capacity_columns": (study.require_capacity_columns, sql.REQUIRE_CAPACITY_COLUMNS),
    "dispatch_code_type": (study.dispatch_code_type, sql.DISPATCH_CODE_TYPE),
    "fips_match_audit": (audits.fips_match_audit, sql.FIPS_MATCH_AUDIT),
    "score_match_audit": (audits.score_match_audit, sql.SCORE_MATCH_AUDIT),
    "match_rate_by_state": (audits.match_rate_by_state, sql.MATCH_RATE_BY_STATE),
    "geocoding_funnel_by_year": (audits.geocoding_funnel_by_year, sql.GEOCODING_FUNNEL_BY_YEAR),
    "location_key_duplicates": (records.location_key_duplicates, sql.LOCATION_KEY_DUPLICATES),
    "crosswalk_name_collisions": (records.crosswalk_name_collisions, sql.CROSSWALK_NAME_COLLISIONS),
    "state_key_validation": (records.state_key_validation, sql.STATE_KEY_VALIDATION),
    "repeated_capacity_rows": (records.repeated_capacity_rows, sql.REPEATED_CAPACITY_ROWS),
    "repeated_generation_rows": (records.repeated_generation_rows, sql.REPEATED_GENERATION_ROWS),
    "plants_without_location": (records.plants_without_location, sql.PLANTS_WITHOUT_LOCATION),
    "capacity_key_repeats": (records.capacity_key_repeats, sql.CAPACITY_KEY_REPEATS),
    "generation_corrections": (records.generation_corrections, sql.GENERATION_CORRECTIONS),
    "locate_capacity": (study.locate_capacity, sql.LOCATED_CAPACITY),
    "locate_generation": (study.locate_generation, sql.LOCATED_GENERATION),
    "state_crosswalk": (study.state_crosswalk, sql.STATE_CROSSWALK),
    "county_crosswalk": (study.county_crosswalk, sql.COUNTY_CROSSWALK),
    "geocode_capacity": (study.geocode_capacity, sql.CODED_CAPACITY),
    "geocode_generation": (study.geocode_generation, sql.CODED_GENERATION),
    "attach_shale_scores": (study.attach_shale_scores, sql.SCORED_CAPACITY),
    "county_year_panel": (study.county_year_panel, sql.COUNTY_YEAR_PANEL),
    "capacity_in_force": (extensions.capacity_in_force, sql.CAPACITY_IN_FORCE),
    "plant_outage_spells": (extensions.plant_outage_spells, sql.PLANT_OUTAGE_SPELLS),
    "generation_study_run": (runs.generation_study_run, sql.CODED_GENERATION),
    "csv_sink_roundtrip": (runs.csv_sink_roundtrip, sql.CODED_CAPACITY),
    "generation_geocode_stream": (runs.generation_geocode_stream, sql.CODED_GENERATION),
    "generation_panel_upkeep": (runs.generation_panel_upkeep, sql.GENERATION_PANEL_UPKEEP),
    "capacity_panel_stream": (runs.capacity_panel_stream, sql.COUNTY_YEAR_PANEL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, duck, tables_dir, name):
    job, query = CASES[name]
    actual = job(spark, tables_dir)
    expected = duck.sql(query)
    assert actual.columns == list(expected.columns)
    assert_same_rows(actual.collect(), expected.fetchall())


def test_two_way_residuals_match_alternating_projections(spark, duck, tables_dir):
    actual = study.two_way_demeaned_panel(spark, tables_dir).collect()
    expected = duck.sql(sql.TWO_WAY_DEMEANED_PANEL).fetchall()
    scale = max(abs(v) for r in expected for v in r[2:])
    assert_same_rows(actual, expected, rel=1e-6, abs_=1e-6 * scale)


@pytest.fixture(scope="module")
def odd_dir():
    import os

    from conftest import data_dir

    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no table folder with odd rows")
    return path


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    import duckdb

    from conftest import TABLES

    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{odd_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(n for n in CASES if "stream" not in n))
def test_matches_expected_sql_on_odd_rows(spark, odd_duck, odd_dir, name):
    """Tables with NULLs, repeated rows and repeated keys give the same rows as the SQL."""
    job, query = CASES[name]
    actual = job(spark, odd_dir)
    expected = odd_duck.sql(query)
    assert actual.columns == list(expected.columns)
    assert_same_rows(actual.collect(), expected.fetchall())
