"""Physical plans of the pipelines keep the shape that scales: broadcasts, pruning, no Python rows."""

from __future__ import annotations

import contextlib
import io

from plantpanel.plans.pipeline import StudyFrames
from plantpanel.sources.tables import RawTables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_generation_joins_stream_the_facts(spark, tables_dir):
    plan = _plan(StudyFrames(RawTables(spark, tables_dir)).coded_generation)
    assert plan.count("BroadcastHashJoin LeftOuter") >= 2
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # Columns the jobs never use are not read from the directory.
    directory_scan = [line for line in plan.splitlines() if "ReadSchema: struct<Plant_Code" in line]
    assert directory_scan and all("Zip" not in line for line in directory_scan)


def test_county_year_panel_aggregates_before_shuffling(spark, tables_dir):
    plan = _plan(StudyFrames(RawTables(spark, tables_dir)).county_year_panel)
    assert "SortMergeJoin" not in plan and "EvalPython" not in plan
    # Directory, county lookup and scores; the lookup has its own state join inside.
    assert plan.count("BroadcastHashJoin LeftOuter") >= 3
    # Partial then final aggregation around the one shuffle of the fact rows.
    assert "partial_sum" in plan and "HashAggregate" in plan


def test_fits_read_capacity_once(spark, tables_dir):
    plan = _plan(StudyFrames(RawTables(spark, tables_dir)).capacity_cells)
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "capacity_source_1" in line]
    assert len(scans) == 1
    assert "HashAggregate" in plan and "SortMergeJoin" not in plan
