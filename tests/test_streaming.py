"""Streams resumed from saved progress end with the batch result, no row lost or doubled."""

from __future__ import annotations

import os
import tempfile

import pytest

from conftest import TABLES, assert_same_rows
from plantpanel.jobs import expected_sql as sql
from plantpanel.streaming.records import capacity_panel_stream, generation_upkeep_stream, geocode_generation_stream


@pytest.fixture(scope="module")
def arriving(spark, tables_dir):
    """A table folder where the record table arrives as four files, two at a time."""
    folder = tempfile.mkdtemp(prefix="plantpanel-stream-")
    for t in TABLES:
        df = spark.read.parquet(f"{tables_dir}/{t}.parquet")
        if t in ("capacity_records", "generation_records"):
            parts = df.randomSplit([1.0, 1.0, 1.0, 1.0], seed=11)
            for i, part in enumerate(parts):
                part.coalesce(1).write.parquet(os.path.join(folder, "waves", t, f"wave{i}"))
        else:
            df.write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


def _arrive(spark, folder, table, waves):
    """Move the files of the given waves into the table's folder (copies written by Spark)."""
    target = os.path.join(folder, f"{table}.parquet")
    for i in waves:
        src = os.path.join(folder, "waves", table, f"wave{i}")
        spark.read.parquet(src).coalesce(1).write.mode("append").parquet(target)


def _duck(folder):
    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        if os.path.isdir(f"{folder}/{t}.parquet"):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet/*.parquet'")
    return con


def test_capacity_panel_stream_resumes(spark, arriving):
    root = tempfile.mkdtemp(prefix="plantpanel-cap-stream-")
    _arrive(spark, arriving, "capacity_records", [0, 1])
    first = capacity_panel_stream(spark, arriving, root)
    assert first.count() > 0
    _arrive(spark, arriving, "capacity_records", [2, 3])
    final = capacity_panel_stream(spark, arriving, root)
    again = capacity_panel_stream(spark, arriving, root)
    expected = _duck(arriving).sql(sql.COUNTY_YEAR_PANEL).fetchall()
    assert_same_rows(final.collect(), expected)
    assert_same_rows(again.collect(), expected)


def test_generation_stream_resumes(spark, arriving):
    root = tempfile.mkdtemp(prefix="plantpanel-gen-stream-")
    _arrive(spark, arriving, "generation_records", [0, 1])
    geocode_generation_stream(spark, arriving, root)
    _arrive(spark, arriving, "generation_records", [2, 3])
    final = geocode_generation_stream(spark, arriving, root)
    expected = _duck(arriving).sql(sql.CODED_GENERATION).fetchall()
    assert_same_rows(final.collect(), expected)


def test_generation_upkeep_ends_with_the_batch_result_in_any_order(spark, tables_dir, arriving):
    folder = tempfile.mkdtemp(prefix="plantpanel-upkeep-")
    for t in TABLES:
        if t not in ("capacity_records", "generation_records"):
            spark.read.parquet(f"{tables_dir}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    # The last wave comes first and once more at the end, so corrections arrive before what they correct.
    root = tempfile.mkdtemp(prefix="plantpanel-upkeep-root-")
    for waves in ([2, 1], [0, 2]):
        for i in waves:
            rows = spark.read.parquet(os.path.join(arriving, "waves", "generation_records", f"wave{i}"))
            rows.coalesce(1).write.mode("append").parquet(f"{folder}/generation_records.parquet")
        final = generation_upkeep_stream(spark, folder, root, files_per_batch=1)
    assert_same_rows(final.collect(), _duck(folder).sql(sql.GENERATION_PANEL_UPKEEP).fetchall())
    assert_same_rows(generation_upkeep_stream(spark, folder, root).collect(), final.collect())
