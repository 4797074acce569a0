"""A staged study run stopped part-way and resumed ends with the outputs of an uninterrupted run."""

from __future__ import annotations

import tempfile

from conftest import assert_same_rows
from plantpanel.plans.study_runs import capacity_stages, run_capacity_study
from plantpanel.sources.staging import StageStore, run_stages
from plantpanel.sources.tables import RawTables

STAGES = ["state_crosswalk", "county_crosswalk", "located_capacity", "coded_capacity",
          "scored_capacity", "county_year_panel", "county_year_did"]


def test_resumed_run_matches_uninterrupted_run(spark, tables_dir):
    whole_root = tempfile.mkdtemp(prefix="plantpanel-run-")
    whole, whole_store = run_capacity_study(spark, tables_dir, whole_root)

    root = tempfile.mkdtemp(prefix="plantpanel-run-")
    partial = StageStore(spark, root, run_id="resume-me")
    # Stop after the third stage: later stages have no committed output yet.
    run_stages(partial, capacity_stages(RawTables(spark, tables_dir))[:3])
    assert partial.committed("coded_capacity") is None
    first = {s: partial.committed(s) for s in STAGES[:3]}

    resumed, resumed_store = run_capacity_study(spark, tables_dir, root, run_id="resume-me")
    # Committed stages were not redone.
    assert all(resumed_store.committed(s).path == first[s].path for s in STAGES[:3])
    assert_same_rows(resumed.collect(), whole.collect())
    for stage in STAGES:
        assert_same_rows(resumed_store.read(stage).collect(), whole_store.read(stage).collect())
    # A third call finds everything committed and returns the same rows.
    again, _ = run_capacity_study(spark, tables_dir, root, run_id="resume-me")
    assert_same_rows(again.collect(), whole.collect())
    audits = {r["stage"]: r for r in resumed_store.read("match_audits").collect()}
    assert set(audits) == {"located_capacity", "coded_capacity", "scored_capacity"}
    assert audits["coded_capacity"]["total_rows"] == resumed_store.read("coded_capacity").count()
    # Leading zeros survive the written stages.
    codes = resumed_store.read("county_year_panel").where("fips_5 LIKE '0%'").count()
    assert codes > 0
