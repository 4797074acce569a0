"""Jobs that extend the study: neighbours, event study, plant use and turnover, recovered codes, report."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpanel.jobs import audits, records, study
from plantpanel.functions.codes import with_canonical_code
from plantpanel.operators.joins import lookup_join
from plantpanel.plans import counties, estimation, inference, plants, poisson, synthetic
from plantpanel.plans.geocoding import plant_counties, without_markers
from plantpanel.plans.pipeline import StudyFrames
from plantpanel.session import cut_lineage
from plantpanel.sources.tables import RawTables


def county_adjacency_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The county-year panel with the shale exposure of each county's neighbours."""
    frames = StudyFrames(RawTables(spark, tables_dir))
    panel = frames.county_year_panel.select(
        "fips_5", "year", "cap_coal", "cap_ng", "cap_re", "shale_index", "post", "shale_post"
    )
    exposure = counties.neighbor_exposure(frames.raw.county_adjacency, frames.county_scores)
    return counties.add_neighbor_exposure(panel, exposure)


def plant_capacity_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How heavily each plant's coal, gas, wind and solar capacity runs each year."""
    raw = RawTables(spark, tables_dir)
    return plants.capacity_factors(raw.capacity_records, raw.generation_records)


def capacity_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plant's monthly generation beside the capacity last reported before that year."""
    raw = RawTables(spark, tables_dir)
    return plants.capacity_in_force(raw.generation_records, raw.capacity_records)


def plant_outage_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a plant stood still between months of generation."""
    return plants.outage_spells(RawTables(spark, tables_dir).generation_records)


def plant_openings_closures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plants and capacity that open and close per county, year and source."""
    frames = StudyFrames(RawTables(spark, tables_dir))
    ends = frames.raw.capacity_records.agg(F.min("year"), F.max("year")).first()
    return plants.openings_and_closures(without_markers(frames.coded_capacity), *ends)


def recover_county_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed county codes for directory names that match no county of their state."""
    frames = StudyFrames(RawTables(spark, tables_dir))
    return counties.recover_codes(frames.raw.plant_locations, frames.county_lookup)


def shale_event_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shale effect on coal, gas and renewable capacity year by year."""
    panel = cut_lineage(StudyFrames(RawTables(spark, tables_dir)).county_year_panel)
    return estimation.as_frame(spark, estimation.event_study_rows(panel), estimation.EVENT_SCHEMA)


#: Distances up to which neighbouring counties are taken to share shocks.
CUTOFFS_KM = [100, 200, 500]


def spatial_error_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shale estimates with standard errors that allow for shocks shared by nearby counties."""
    frames = StudyFrames(RawTables(spark, tables_dir))
    panel = cut_lineage(frames.county_year_panel)
    positions = inference.county_positions(frames.coded_capacity)
    rows = inference.spatial_errors(inference.demeaned_cells(panel), positions, estimation.fit_county_year(panel), CUTOFFS_KM)
    return spark.createDataFrame(rows, inference.SPATIAL_SCHEMA)


def wild_bootstrap_pvalues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shale estimates with p-values that stay reliable when few counties have shale."""
    panel = cut_lineage(StudyFrames(RawTables(spark, tables_dir)).county_year_panel)
    rows = inference.wild_bootstrap(inference.demeaned_cells(panel), estimation.fit_county_year(panel))
    return spark.createDataFrame(rows, inference.BOOTSTRAP_SCHEMA)


def poisson_capacity_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shale effect on capacity in per cent, by a model that suits counties without a fuel."""
    panel = cut_lineage(StudyFrames(RawTables(spark, tables_dir)).county_year_panel)
    return spark.createDataFrame(poisson.poisson_rows(panel), poisson.POISSON_SCHEMA)


def synthetic_controls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exposed county's capacity beside that of a mix of counties without shale."""
    return synthetic.synthetic_controls(cut_lineage(StudyFrames(RawTables(spark, tables_dir)).county_year_panel))


def shale_spillover_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The effects of a county's shale and of its neighbours' on capacity, apart and together."""
    return spark.createDataFrame(estimation.spillover_rows(county_adjacency_panel(spark, tables_dir)), estimation.SPILLOVER_SCHEMA)


def shale_generation_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shale effect on what counties generate from coal, gas, wind and solar.

    Every reported figure counts once, at its latest version, in each county of its plant.
    """
    frames = StudyFrames(RawTables(spark, tables_dir))
    figures = plants.figure_versions(with_canonical_code(frames.raw.generation_records, "facilid", what="plant code"))
    placed = lookup_join(figures, plant_counties(frames.raw.plant_locations, frames.county_lookup), ["facilid"], null_safe=True)
    panel = cut_lineage(estimation.generation_panel(placed, frames.county_scores))
    return spark.createDataFrame(estimation.generation_rows(panel), estimation.GENERATION_SCHEMA)


def show_number(value: float | None, places: int, percent: bool = False) -> str | None:
    """``value`` with a fixed number of decimals, rounded once from its exact binary value."""
    if value is None:
        return None
    exact = Decimal(value).scaleb(2) if percent else Decimal(value)
    rounded = exact.quantize(Decimal(1).scaleb(-places), ROUND_HALF_EVEN)
    return f"{abs(rounded) if rounded == 0 else rounded:f}" + ("%" if percent else "")


def study_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plant counts, match rates and estimates of the study, each with its text for display.

    Every part is an aggregate of a few rows, so only those reach the driver.
    """
    figures = [
        ("distinct_plants", r["source"], r["distinct_plants"], 0, False)
        for r in records.distinct_plant_counts(spark, tables_dir).collect()
    ]
    figures += [
        ("missing_location", r["source"], r["missing_fraction"], 3, False)
        for r in audits.location_match_audit(spark, tables_dir).collect()
    ]
    figures += [
        ("county_match", r["source"], r["match_rate"], 1, True)
        for r in audits.fips_match_audit(spark, tables_dir).collect()
    ]
    figures += [
        ("score_match", "capacity_records", r["match_rate"], 1, True)
        for r in audits.score_match_audit(spark, tables_dir).collect()
    ]
    figures += [
        (measure, r["dep_var"], r[measure], 4, False)
        for r in study.county_year_did(spark, tables_dir).collect()
        for measure in ("coef_shale_post", "se", "t", "pval")
    ]
    rows = [
        (measure, subject, None if value is None else float(value), show_number(value, places, percent))
        for measure, subject, value, places, percent in figures
    ]
    return spark.createDataFrame(rows, "measure string, subject string, value double, shown string")
