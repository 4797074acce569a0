"""Entry points of the staged study runs, the streams and the sinks.

Each call starts a fresh run in its own folder under the session's shared work
folder; the library functions they wrap take an explicit folder and run id so
a stopped run can be resumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from plantpanel.plans.geocoding import without_markers
from plantpanel.plans.pipeline import StudyFrames
from plantpanel.plans.study_runs import run_capacity_study, run_generation_study
from plantpanel.session import job_folder
from plantpanel.sources import csv, stata
from plantpanel.sources.staging import StageStore, new_id
from plantpanel.sources.tables import RawTables
from plantpanel.streaming.records import capacity_panel_stream as _capacity_panel_stream
from plantpanel.streaming.records import generation_upkeep_stream, geocode_generation_stream


def capacity_study_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tables to the county-year DiD summary, every stage written and audited."""
    summary, _ = run_capacity_study(spark, tables_dir, job_folder(spark, "capacity_study"))
    return summary


def generation_study_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw generation records to the written, county-coded generation table."""
    coded, _ = run_generation_study(spark, tables_dir, job_folder(spark, "generation_study"))
    return coded


def generation_geocode_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream generation records through the location and name joins; return the output table."""
    root = f"{job_folder(spark, 'generation_geocode_stream')}/{new_id()}"
    return geocode_generation_stream(spark, tables_dir, root)


def capacity_panel_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream capacity records into the county-year panel; return the published panel."""
    root = f"{job_folder(spark, 'capacity_panel_stream')}/{new_id()}"
    return _capacity_panel_stream(spark, tables_dir, root)


def generation_panel_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream generation records into county-year generation by fuel, corrections replacing what they correct."""
    return generation_upkeep_stream(spark, tables_dir, f"{job_folder(spark, 'generation_panel_upkeep')}/{new_id()}")


CODED_CAPACITY_TYPES = {"year": T.IntegerType(), "Longitude": T.DoubleType(), "Latitude": T.DoubleType()}


def csv_sink_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write coded capacity rows as a CSV folder with a header, then read them back.

    Only an empty field reads back as NULL here, so text such as 'n/a' or
    'nan' in the rows survives the round trip.  Each run's folder replaces the
    one before it for readers, who ask the store for the latest.
    """
    coded = without_markers(StudyFrames(RawTables(spark, tables_dir)).coded_capacity)
    store = StageStore(spark, job_folder(spark, "csv_sink"))
    store.write("coded_capacity_csv", coded, format="csv", options=csv.WRITE_OPTIONS)
    return csv.read_csv_typed(spark, store.latest("coded_capacity_csv").path, CODED_CAPACITY_TYPES, missing=[""])


def stata_shard_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export scored capacity rows under names that Stata allows, as a Parquet table; return it read back.

    Spark writes and reads the table, so it can have any size and be on any storage.
    """
    scored = without_markers(StudyFrames(RawTables(spark, tables_dir)).scored_capacity)
    store = StageStore(spark, job_folder(spark, "stata_export"))
    store.write("scored_capacity", stata.export_frame(scored))
    return store.read("scored_capacity")
