"""CSV and Stata round trips and restartable stage outputs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from conftest import assert_same_rows
from plantpanel.sources import stata
from plantpanel.sources.staging import Stage, StageStore, run_stages

# Made-up rows with the awkward cases a round trip must keep.
ODD = [
    ("01001", "1,200.5", 'a "q" b', "  outer  ", 1.5),
    ("007", "n/a", "tab\there", "Pleál", None),
    (None, "", "comma, inside", "x", -0.0),
]
SCHEMA = "code string, amount string, name string, county string, lon double"


def _fresh():
    return tempfile.mkdtemp(prefix="plantpanel-src-")


def test_sorted_stage_counts_its_rows_and_readers_see_the_latest_run(spark):
    root = _fresh()
    for n in (50, 30):
        written = StageStore(spark, root).write("t", spark.range(n).repartition(4), format="csv", sort_by=["id"])
        assert written.rows == n
    reader = StageStore(spark, root)
    assert spark.read.csv(reader.latest("t").path).count() == 30
    assert reader.committed("t") is None and reader.latest("other") is None


def test_stata_shards_round_trip(spark):
    df = spark.createDataFrame(ODD * 20, SCHEMA).repartition(3)
    folder = _fresh()
    manifest = stata.write_stata_shards(df, folder, shard_bytes=300).collect()
    assert len(manifest) > 3 and sum(r["rows"] for r in manifest) == 60
    back = stata.read_stata(spark, folder, stata.export_frame(df).schema)
    expected = [(a or "", b, c, d, e) for a, b, c, d, e in ODD] * 20
    assert_same_rows(back.collect(), expected)


def test_stata_names_are_legal_and_unique():
    names = stata.legal_names(["capacity source 1", "capacity_source_1", "x" * 40, "a-b"])
    assert names[0] == "capacity_source_1" and names[1] != names[0]
    assert all(len(n) <= 32 for n in names) and names[3] == "a_b"


def test_restarted_run_skips_committed_stages(spark):
    root = _fresh()
    calls = []

    def stage(name, fail=False):
        def build(store):
            calls.append(name)
            if fail:
                raise RuntimeError("stopped")
            return spark.range(5).withColumnRenamed("id", name), []

        return Stage(name, build)

    store = StageStore(spark, root, run_id="r1")
    with pytest.raises(RuntimeError):
        run_stages(store, [stage("a"), stage("b", fail=True)])
    assert store.committed("a") is not None and store.committed("b") is None
    results = run_stages(StageStore(spark, root, run_id="r1"), [stage("a"), stage("b")])
    assert calls == ["a", "b", "b"]
    assert results["b"].rows == 5
    assert StageStore(spark, root, run_id="r1").read("b").count() == 5


def test_stata_export_reads_back_as_its_input(spark, tables_dir):
    from plantpanel.jobs import runs
    from plantpanel.plans.geocoding import without_markers
    from plantpanel.plans.pipeline import StudyFrames
    from plantpanel.sources.tables import RawTables

    back = runs.stata_shard_export(spark, tables_dir)
    scored = without_markers(StudyFrames(RawTables(spark, tables_dir)).scored_capacity)
    expected = stata.export_frame(scored)
    assert back.columns == expected.columns
    assert "MapInPandas" not in back._jdf.queryExecution().toString()
    assert_same_rows(back.collect(), expected.collect())
