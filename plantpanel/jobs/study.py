"""Study jobs: crosswalks, located, coded and scored tables, panels and estimates.

Jobs that produce a table the study keeps write it through a ``StageStore``
under the session's shared work folder and return the written table read
back; the audit figures of each join are observed during the write and kept
with the commit.  Estimation jobs return small result tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpanel.functions.codes import zero_fill
from plantpanel.operators.audit import distinct_with_null, observe_matches, rate_summary
from plantpanel.operators.fixed_effects import demean_two_way
from plantpanel.plans import crosswalk, estimation, geocoding, panels
from plantpanel.plans.estimation import COUNTY_YEAR, PLANT_LEVEL
from plantpanel.plans.pipeline import StudyFrames
from plantpanel.plans.plants import POOLED_PLANTS
from plantpanel.session import cut_lineage, job_folder
from plantpanel.sources import csv, stata
from plantpanel.sources.staging import StageStore
from plantpanel.sources.tables import RawTables

log = logging.getLogger(__name__)


def _frames(spark: SparkSession, tables_dir: str) -> StudyFrames:
    return StudyFrames(RawTables(spark, tables_dir))


def _store(spark: SparkSession, job: str) -> StageStore:
    return StageStore(spark, job_folder(spark, job))


# --------------------------------------------------------------------------
# Crosswalks
# --------------------------------------------------------------------------


def state_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the state code crosswalk."""
    store = _store(spark, "state_crosswalk")
    store.write("state_crosswalk", _frames(spark, tables_dir).states)
    return store.read("state_crosswalk")


def county_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the county code crosswalk."""
    store = _store(spark, "county_crosswalk")
    store.write("county_crosswalk", _frames(spark, tables_dir).counties)
    return store.read("county_crosswalk")


# --------------------------------------------------------------------------
# Located, coded and scored tables
# --------------------------------------------------------------------------


def plant_code_audit(located: DataFrame, raw: RawTables) -> DataFrame:
    """Distinct canonical plant codes of a written located table and of the directory.

    NULL counts as one value.  The located table already holds canonical codes
    and repeats do not change a distinct count, so one column is read.
    """
    inputs = {"records": located.select("facilid"), "directory": geocoding.directory(raw.plant_locations).select("Plant_Code")}
    counts = [
        df.agg(F.lit(name).alias("input"), distinct_with_null(df.columns[0]).alias("distinct_plants"))
        for name, df in inputs.items()
    ]
    return counts[0].unionByName(counts[1])


def write_located(store: StageStore, stage: str, located: DataFrame) -> dict:
    """Write a located table; returns its row count and share of rows without a location."""
    observed, obs = observe_matches(located, geocoding.LOCATED, f"{stage}-located")
    c = store.write(stage, geocoding.without_markers(observed), observations=[obs])
    m = rate_summary(c.metrics)
    audit = {
        "output_rows": m["total_rows"],
        "unmatched_rows": m["total_rows"] - m["matched_rows"],
        "missing_fraction": 1.0 - m["match_rate"] if m["match_rate"] is not None else None,
    }
    log.info("%s: %s", stage, audit)
    return audit


def write_marked(store: StageStore, stage: str, df: DataFrame, marker: str, **kw) -> dict:
    """Write ``df`` without markers, observing matched and total rows of ``marker``."""
    observed, obs = observe_matches(df, marker, f"{stage}-{marker}")
    c = store.write(stage, geocoding.without_markers(observed), observations=[obs], **kw)
    audit = rate_summary(c.metrics)
    log.info("%s: %s", stage, audit)
    return audit


def locate_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the located capacity table, audit it, and return it."""
    frames = _frames(spark, tables_dir)
    store = _store(spark, "locate_capacity")
    write_located(store, "located_capacity", frames.located_capacity)
    located = store.read("located_capacity")
    store.write("plant_codes", plant_code_audit(located, frames.raw))
    return located


def locate_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the located generation table, audit it, and return it."""
    frames = _frames(spark, tables_dir)
    store = _store(spark, "locate_generation")
    write_located(store, "located_generation", frames.located_generation)
    located = store.read("located_generation")
    store.write("plant_codes", plant_code_audit(located, frames.raw))
    return located


def geocode_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the county-coded capacity table with its match-rate audit, and return it."""
    store = _store(spark, "geocode_capacity")
    write_marked(store, "coded_capacity", _frames(spark, tables_dir).coded_capacity, geocoding.CODED)
    return store.read("coded_capacity")


def geocode_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the county-coded generation table with its match-rate audit, and return it."""
    store = _store(spark, "geocode_generation")
    write_marked(
        store, "coded_generation", _frames(spark, tables_dir).coded_generation, geocoding.CODED
    )
    return store.read("coded_generation")


def county_shale_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County x play scores collapsed to one row per county code."""
    return _frames(spark, tables_dir).county_scores


def attach_shale_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write scored capacity rows (0.0 where a county has no score) and return them."""
    store = _store(spark, "attach_shale_scores")
    write_marked(
        store, "scored_capacity", _frames(spark, tables_dir).scored_capacity, geocoding.SCORED
    )
    return store.read("scored_capacity")


# --------------------------------------------------------------------------
# Panels
# --------------------------------------------------------------------------


def county_year_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the county-year panel ordered by county and year, and return it."""
    store = _store(spark, "county_year_panel")
    store.write(
        "county_year_panel", _frames(spark, tables_dir).county_year_panel, sort_by=["fips_5", "year"]
    )
    return store.read("county_year_panel")


def plant_level_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the plant-level panel, and a copy that Stata imports, and return it.

    The copy is CSV under names that Stata allows, written by Spark, so it can be on
    any storage and have any size.
    """
    store = _store(spark, "plant_level_panel")
    store.write("plant_level_panel", _frames(spark, tables_dir).plant_level_panel)
    panel = store.read("plant_level_panel")
    store.write("plant_level_panel_for_stata", stata.export_frame(panel), format="csv", options=csv.WRITE_OPTIONS)
    return panel


def county_year_all_fuels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County-year sums of all twelve capacity sources."""
    scored = geocoding.without_markers(_frames(spark, tables_dir).scored_capacity)
    return panels.county_year_all_sources(scored)


def generation_county_year_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded monthly generation summed to county, year and fuel (NULL county pooled)."""
    coded = _frames(spark, tables_dir).coded_generation
    keyed = coded.withColumn("fips_5", zero_fill("FIPS_state_county_5digit"))
    return keyed.groupBy("fips_5", "year", "fuel_code").agg(
        F.sum("net_generation_mwh").alias("net_generation_mwh"),
        F.sum("fuel_consumed_mmbtu").alias("fuel_consumed_mmbtu"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def latest_generation(coded: DataFrame, pooled: tuple[str, ...] = POOLED_PLANTS) -> DataFrame:
    """County, year and fuel generation of ``coded`` rows, counting each reported figure once.

    A figure is a plant, state, period, prime mover and fuel; of its versions the
    one received last counts (a non-NULL figure, then the greater, winning a tie).
    Plants in ``pooled`` report many separate figures under one such key, so of
    theirs only exact repeats are dropped.  A plant with several directory rows
    counts once, in the county with the smallest code.
    """
    values = ["received_at", "net_generation_mwh", "fuel_consumed_mmbtu"]
    separate = F.when(F.col("facilid").isin(*pooled), F.struct(*values))
    latest = coded.groupBy(
        "facilid", "plant_state", "year", "month", "prime_mover", "fuel_code", separate.alias("_separate")
    ).agg(
        F.max(
            F.struct(
                F.col("received_at"),
                F.col("net_generation_mwh").isNotNull(),
                F.col("net_generation_mwh"),
                F.col("fuel_consumed_mmbtu"),
            )
        ).alias("_latest"),
        F.min(zero_fill("FIPS_state_county_5digit")).alias("fips_5"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return latest.groupBy("fips_5", "year", "fuel_code").agg(
        F.sum("_latest.net_generation_mwh").alias("net_generation_mwh"),
        F.sum("_latest.fuel_consumed_mmbtu").alias("fuel_consumed_mmbtu"),
        F.count(F.lit(1)).alias("n_figures"),
        F.sum("_rows").alias("n_rows"),
    )


def generation_county_year_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County, year and fuel generation counting each reported figure once, at its latest version."""
    return latest_generation(_frames(spark, tables_dir).coded_generation)


# --------------------------------------------------------------------------
# Estimation
# --------------------------------------------------------------------------


def county_year_did(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County-year difference-in-differences summary, plants without a code pooled."""
    fit = estimation.fit_county_year(_frames(spark, tables_dir).county_year_panel)
    return estimation.as_frame(
        spark, estimation.summary_rows(fit, COUNTY_YEAR), estimation.SUMMARY_SCHEMA
    )


def county_year_did_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``county_year_did``, leaving out plants without a county code."""
    fit = estimation.fit_county_year(
        _frames(spark, tables_dir).county_year_panel, drop_missing_unit=True
    )
    return estimation.as_frame(
        spark, estimation.summary_rows(fit, COUNTY_YEAR), estimation.SUMMARY_SCHEMA
    )


def _both_fits(spark: SparkSession, tables_dir: str):
    cells = cut_lineage(_frames(spark, tables_dir).capacity_cells)
    return estimation.fit_county_year(panels.sum_to_counties(cells)), estimation.fit_plant_level(cells)


def fe_tidy_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimates of every requested term for both presets."""
    cy, pl = _both_fits(spark, tables_dir)
    rows = estimation.tidy_rows(cy, COUNTY_YEAR) + estimation.tidy_rows(pl, PLANT_LEVEL)
    return estimation.as_frame(spark, rows, estimation.TIDY_SCHEMA)


def fe_fit_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N, clusters, years, R-squared, constant and its SE for both presets."""
    cy, pl = _both_fits(spark, tables_dir)
    rows = estimation.fit_rows(cy, COUNTY_YEAR) + estimation.fit_rows(pl, PLANT_LEVEL)
    return estimation.as_frame(spark, rows, estimation.FIT_SCHEMA)


def absorbed_regressors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which requested regressors the county and year effects absorb, per preset and outcome."""
    cy, pl = _both_fits(spark, tables_dir)
    rows = estimation.absorbed_rows(cy, COUNTY_YEAR) + estimation.absorbed_rows(pl, PLANT_LEVEL)
    return estimation.as_frame(spark, rows, estimation.ABSORBED_SCHEMA)


def cluster_se_conventions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncorrected and both corrected clustered SEs of shale_post on three samples."""
    cells = cut_lineage(_frames(spark, tables_dir).capacity_cells)
    panel = panels.sum_to_counties(cells)
    fits = [
        ("county_year_pooled", estimation.fit_county_year(panel)),
        ("county_year_dropped", estimation.fit_county_year(panel, drop_missing_unit=True)),
        ("plant_level", estimation.fit_plant_level(cells)),
    ]
    rows = [r for name, fit in fits for r in estimation.convention_rows(fit, name)]
    return estimation.as_frame(spark, rows, estimation.CONVENTIONS_SCHEMA)


def plant_level_did(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plant-level fits of coal, gas and renewable capacity as a side-by-side table."""
    fit = estimation.fit_plant_level(_frames(spark, tables_dir).capacity_cells)
    return estimation.regression_table(spark, fit, PLANT_LEVEL)


def singleton_pruned_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of each outcome's plant-level sample left after repeated singleton removal."""
    _, cells, _ = estimation.pruned_sample(_frames(spark, tables_dir).capacity_cells)
    return cells.select("dep_var", "fips_5", F.col("year").cast("int").alias("year"), "n_rows")


def singleton_removal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How repeated singleton removal shrinks each outcome's plant-level sample."""
    _, _, report = estimation.pruned_sample(_frames(spark, tables_dir).capacity_cells)
    return estimation.as_frame(spark, estimation.prune_rows(report), estimation.PRUNE_SCHEMA)


def two_way_demeaned_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County-year panel variables with county and year effects removed exactly."""
    panel = _frames(spark, tables_dir).county_year_panel
    return demean_two_way(
        panel, "fips_5", "year", ["cap_coal", "cap_ng", "cap_re", "shale_post"]
    )


# --------------------------------------------------------------------------
# Checks
# --------------------------------------------------------------------------


def require_capacity_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fail unless the four study capacity columns exist; then return them with keys."""
    cap = panels.require_study_columns(RawTables(spark, tables_dir).capacity_records, "capacity_records")
    return cap.select(
        "facilid", "year", *[panels.source_column(k) for k in panels.STUDY_SOURCES.values()]
    )


def dispatch_code_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County codes rebuilt from a text column and from the same column stored as numbers."""
    scored = geocoding.without_markers(_frames(spark, tables_dir).scored_capacity)
    versions = []
    for name, df in (
        ("numeric", scored.withColumn(
            "FIPS_state_county_5digit", F.col("FIPS_state_county_5digit").try_cast("double")
        )),
        ("text", scored),
    ):
        code = F.col("FIPS_state_county_5digit")
        code_text = (
            F.when(code.isNotNull(), F.format_string("%.0f", code))
            if panels.is_numeric(df, "FIPS_state_county_5digit")
            else code
        )
        versions.append(
            df.select(
                F.lit(name).alias("source_type"),
                "facilid",
                F.col("year").cast("int").alias("year"),
                code_text.alias("code_text"),
                panels.plant_fips(df).alias("fips_5"),
            )
        )
    return versions[0].unionByName(versions[1])


def code_sheet_scan(spark: SparkSession, tables_dir: str, sheet: str = crosswalk.COUNTY_SHEET) -> DataFrame:
    """One sheet of the code workbook below its header, every cell as text."""
    return crosswalk.sheet_cells(RawTables(spark, tables_dir).code_sheet_rows, sheet)
