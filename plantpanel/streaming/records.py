"""Structured Streaming jobs over arriving record files.

* ``geocode_generation_stream``: generation records are located and coded
  as they arrive, with stream-static joins against the plant directory and
  the county lookup, and appended to a Parquet table.  The file sink's
  commit log and the checkpoint give exactly-once output: after a restart
  from the same checkpoint, committed rows are neither lost nor repeated.
  No watermark is used, so no row is dropped for lateness, and rows are never
  merged with earlier figures.
* ``capacity_panel_stream``: capacity records are located, coded and scored
  on arrival and summed into the county-year panel held in streaming state
  (bounded by counties x years).  Each micro-batch publishes the complete,
  updated panel as a new committed snapshot; old years update whenever their
  rows arrive.
* ``generation_upkeep_stream``: generation records are added to a store of reported
  figures, partitioned by year.  Each micro-batch then publishes the panel of the
  years it touched anew, from the latest version of every figure.  So a correction
  replaces what it corrects, whichever arrives first, and years without new
  records are neither read nor written.

Static sides are built once per query start; the lookups are broadcast behind
the same row-count check as the batch jobs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantpanel.functions.codes import with_canonical_code
from plantpanel.operators.joins import lookup_join
from plantpanel.plans import crosswalk, geocoding, panels, plants
from plantpanel.session import cut_lineage, deal_by_value
from plantpanel.sources.staging import StageStore, new_id
from plantpanel.sources.tables import CAPACITY_RECORDS, GENERATION_RECORDS, RawTables

PANEL_STAGE = "county_year_panel"


def _record_stream(raw: RawTables, name: str, files_per_batch: int | None) -> DataFrame:
    """A file stream over a table: its folder of part files, or a single stored file."""
    schema = raw.table(name).schema
    reader = raw.spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = raw.path(name)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        # A table stored as one file: watch its folder for that file name.
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def start_generation_geocoding(
    raw: RawTables, output: str, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the streaming location and name join of generation records into ``output``."""
    lookup = crosswalk.county_name_lookup(
        crosswalk.state_crosswalk(raw.code_sheet_rows), crosswalk.county_crosswalk(raw.code_sheet_rows)
    )
    stream = _record_stream(raw, GENERATION_RECORDS, files_per_batch)
    located = geocoding.locate_generation(stream, raw.plant_locations)
    coded = geocoding.geocode(located, lookup, null_state_matches=False)
    writer = (
        geocoding.without_markers(coded)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def geocode_generation_stream(
    spark: SparkSession, tables_dir: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Process every generation record file that has arrived and return the coded table.

    Reusing ``root`` resumes from the saved progress: files already committed
    are skipped and their rows are kept once.
    """
    raw = RawTables(spark, tables_dir)
    output, checkpoint = f"{root}/coded_generation", f"{root}/checkpoint"
    query = start_generation_geocoding(raw, output, checkpoint, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(output)


def start_capacity_panel(
    raw: RawTables, store: StageStore, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the streaming county-year capacity panel, publishing snapshots to ``store``."""
    lookup = crosswalk.county_name_lookup(
        crosswalk.state_crosswalk(raw.code_sheet_rows), crosswalk.county_crosswalk(raw.code_sheet_rows)
    )
    scores = geocoding.county_scores(raw.shale_scores)
    stream = _record_stream(raw, CAPACITY_RECORDS, files_per_batch)
    located = geocoding.locate_capacity(stream, raw.plant_locations)
    coded = geocoding.geocode(located, lookup, null_state_matches=True)
    scored = geocoding.without_markers(geocoding.attach_scores(coded, scores))
    panel = panels.county_year_panel(scored)

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write(PANEL_STAGE, batch, sort_by=["fips_5", "year"])

    writer = (
        panel.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def capacity_panel_stream(
    spark: SparkSession, tables_dir: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Fold every capacity record file that has arrived into the panel and return it.

    Reusing ``root`` resumes from the saved aggregation state.
    """
    raw = RawTables(spark, tables_dir)
    store = StageStore(spark, f"{root}/published", run_id="stream")
    query = start_capacity_panel(raw, store, f"{root}/checkpoint", files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store.read(PANEL_STAGE)


def start_generation_upkeep(
    raw: RawTables, root: str, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that keeps county-year generation by fuel under ``root`` current.

    A batch that is repeated after a failure adds the same figures again, which
    changes nothing, and publishes its years again.
    """
    lookup = crosswalk.county_name_lookup(
        crosswalk.state_crosswalk(raw.code_sheet_rows), crosswalk.county_crosswalk(raw.code_sheet_rows)
    )
    counties = cut_lineage(geocoding.plant_counties(raw.plant_locations, lookup))
    columns = [*plants.FIGURE_KEY, "net_generation_mwh", "received_at"]
    figures, panel = f"{root}/figures", f"{root}/panel"

    def publish(batch: DataFrame, batch_id: int) -> None:
        years = {r["year"]: r["n"] for r in batch.groupBy("year").agg(F.count(F.lit(1)).alias("n")).collect()}
        if not years:
            return
        deal_by_value(batch, "year", years).write.mode("append").partitionBy("year").parquet(figures)
        stored = batch.sparkSession.read.schema(batch.schema).parquet(figures).where(F.col("year").isin(list(years)))
        placed = lookup_join(plants.figure_versions(stored), counties, ["facilid"], null_safe=True)
        current = placed.groupBy("fips_5", "year", "fuel_code").agg(
            F.sum("latest_net_generation_mwh").alias("net_generation_mwh"), F.count(F.lit(1)).alias("n_figures")
        )
        current.withColumn("written", F.lit(new_id())).write.mode("append").partitionBy("year").parquet(panel)

    stream = with_canonical_code(_record_stream(raw, GENERATION_RECORDS, files_per_batch).select(*columns), "facilid", what="plant code")
    writer = stream.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


GENERATION_PANEL = "fips_5 string, year int, fuel_code string, net_generation_mwh double, n_figures long, written string"


def current_generation_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel under ``root`` as last published: of each year the newest version."""
    published = spark.read.schema(GENERATION_PANEL).parquet(f"{root}/panel")
    newest = published.groupBy("year").agg(F.max("written").alias("written"))
    current = published.join(F.broadcast(newest), ["year", "written"], "left_semi")
    return current.select("fips_5", "year", "fuel_code", "net_generation_mwh", "n_figures")


def generation_upkeep_stream(
    spark: SparkSession, tables_dir: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Take in every generation record file that has arrived and return the current panel.

    Reusing ``root`` resumes from the saved progress.
    """
    query = start_generation_upkeep(RawTables(spark, tables_dir), root, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_generation_panel(spark, root)
