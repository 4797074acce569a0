"""Steps that group generation records deal them to more tasks as the table grows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from plantpanel.jobs import extensions, records, runs
from plantpanel.plans import plants
from plantpanel.session import TASK_ROWS_CONF, deal_by_value
from plantpanel.sources.tables import RawTables
from plantpanel.streaming.records import generation_upkeep_stream

JOBS = [
    extensions.plant_capacity_factors,
    records.generation_corrections,
    extensions.capacity_in_force,
    extensions.plant_outage_spells,
    runs.generation_panel_upkeep,
    extensions.shale_generation_effects,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_task_groups_a_growing_share_of_the_records(spark, tables_dir, monkeypatch, job):
    step, partitions = plants.figure_versions, []

    def observed(*args, **kwargs):
        out = step(*args, **kwargs)
        partitions.append(out.rdd.getNumPartitions())
        return out

    monkeypatch.setattr(plants, "figure_versions", observed)
    monkeypatch.setattr(records, "figure_versions", observed)
    spark.conf.set(TASK_ROWS_CONF, "1000")
    try:
        out = job(spark, tables_dir)
        needed = math.ceil(RawTables(spark, tables_dir).generation_records.count() / 1000)
        assert partitions and min(partitions) >= needed
        if job in (extensions.plant_capacity_factors, extensions.capacity_in_force, extensions.plant_outage_spells):
            # The steps after it keep to as many tasks.
            assert out.rdd.getNumPartitions() >= needed
    finally:
        spark.conf.unset(TASK_ROWS_CONF)


def test_no_task_stores_a_growing_share_of_the_records(spark, tables_dir, tmp_path):
    spark.conf.set(TASK_ROWS_CONF, "1000")
    try:
        generation_upkeep_stream(spark, tables_dir, str(tmp_path))
    finally:
        spark.conf.unset(TASK_ROWS_CONF)
    task = F.regexp_extract(F.input_file_name(), "part-([0-9]+)", 1)
    stored = [r["count"] for r in spark.read.parquet(f"{tmp_path}/figures").groupBy(task).count().collect()]
    assert sum(stored) == RawTables(spark, tables_dir).generation_records.count()
    # Rows are spread by chance, so a task may get a few more.
    assert max(stored) < 1500


def test_each_task_gets_rows_of_one_value(spark):
    value = F.when(F.col("id") < 3000, 2001).when(F.col("id") < 3500, 2002)
    df = spark.range(3520).select("id", value.alias("year"))
    spark.conf.set(TASK_ROWS_CONF, "1000")
    try:
        dealt = deal_by_value(df, "year", {2001: 3000, None: 20, 2002: 500})
    finally:
        spark.conf.unset(TASK_ROWS_CONF)
    tasks = dealt.groupBy(F.spark_partition_id().alias("task"), "year").count().collect()
    assert len(tasks) == len({r["task"] for r in tasks}) == 5
    assert sorted(r["count"] for r in tasks if r["year"] != 2001) == [20, 500]
    assert dealt.distinct().count() == 3520
