"""Restartable staged runs of the study, from raw tables to written outputs.

Each stage reads the committed outputs of the stages before it (not their
lazy plans), writes its own output through a ``StageStore`` and observes its
join audit during the write; a last stage writes those audits as a table
(``match_audits``).  Re-running with the same ``run_id`` skips the
stages that committed and redoes the rest, so a run stopped anywhere ends with
the same outputs as an uninterrupted one.
"""

from __future__ import annotations

import logging

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from plantpanel.operators.audit import observe_matches, rate_summary
from plantpanel.plans import crosswalk, estimation, geocoding, panels
from plantpanel.sources.staging import Committed, Stage, StageStore, run_stages
from plantpanel.sources.tables import RawTables

log = logging.getLogger(__name__)


def _marked(df: DataFrame, marker: str, name: str):
    observed, obs = observe_matches(df, marker, name)
    return geocoding.without_markers(observed), [obs]


def _crosswalk_stages(raw: RawTables) -> list[Stage]:
    return [
        Stage("state_crosswalk", lambda s: (crosswalk.state_crosswalk(raw.code_sheet_rows), [])),
        Stage("county_crosswalk", lambda s: (crosswalk.county_crosswalk(raw.code_sheet_rows), [])),
    ]


def _lookup(store: StageStore) -> DataFrame:
    return crosswalk.county_name_lookup(
        store.read("state_crosswalk"), store.read("county_crosswalk")
    )


def capacity_stages(raw: RawTables) -> list[Stage]:
    """Crosswalks, located, coded and scored capacity, and the county-year panel."""
    return [
        *_crosswalk_stages(raw),
        Stage(
            "located_capacity",
            lambda s: _marked(
                geocoding.locate_capacity(raw.capacity_records, raw.plant_locations),
                geocoding.LOCATED,
                "located_capacity",
            ),
        ),
        Stage(
            "coded_capacity",
            lambda s: _marked(
                geocoding.geocode(s.read("located_capacity"), _lookup(s), null_state_matches=True),
                geocoding.CODED,
                "coded_capacity",
            ),
        ),
        Stage(
            "scored_capacity",
            lambda s: _marked(
                geocoding.attach_scores(
                    s.read("coded_capacity"), geocoding.county_scores(raw.shale_scores)
                ),
                geocoding.SCORED,
                "scored_capacity",
            ),
        ),
        Stage(
            "county_year_panel",
            lambda s: (panels.county_year_panel(s.read("scored_capacity")), []),
            sort_by=["fips_5", "year"],
        ),
    ]


def generation_stages(raw: RawTables) -> list[Stage]:
    """Crosswalks, located and coded generation."""
    return [
        *_crosswalk_stages(raw),
        Stage(
            "located_generation",
            lambda s: _marked(
                geocoding.locate_generation(raw.generation_records, raw.plant_locations),
                geocoding.LOCATED,
                "located_generation",
            ),
        ),
        Stage(
            "coded_generation",
            lambda s: _marked(
                geocoding.geocode(
                    s.read("located_generation"), _lookup(s), null_state_matches=False
                ),
                geocoding.CODED,
                "coded_generation",
            ),
        ),
    ]


def audits(results: dict[str, Committed]) -> dict[str, dict]:
    """Match audits observed while writing, per stage that has one."""
    out = {}
    for name, c in results.items():
        if "matched_rows" in c.metrics:
            out[name] = rate_summary(c.metrics)
    return out


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("matched_rows", T.LongType()),
        T.StructField("match_rate", T.DoubleType()),
    ]
)


def _audit_stage(spark: SparkSession, names: Sequence[str]) -> Stage:
    """A stage writing the match audits observed while the named stages were written."""

    def build(store: StageStore):
        rows = []
        for name in names:
            c = store.committed(name)
            if c is not None and "matched_rows" in c.metrics:
                m = rate_summary(c.metrics)
                rows.append((name, int(m["total_rows"]), int(m["matched_rows"]), m["match_rate"]))
        return spark.createDataFrame(rows, AUDIT_SCHEMA), []

    return Stage("match_audits", build)


def run_capacity_study(
    spark: SparkSession, tables_dir: str, root: str, run_id: str | None = None
) -> tuple[DataFrame, StageStore]:
    """Run (or resume) the capacity study; returns the county-year DiD summary and the store."""
    raw = RawTables(spark, tables_dir)
    store = StageStore(spark, root, run_id)
    did = Stage("county_year_did", lambda s: (_summary(spark, s.read("county_year_panel")), []))
    audited = ["located_capacity", "coded_capacity", "scored_capacity"]
    results = run_stages(store, [*capacity_stages(raw), did, _audit_stage(spark, audited)])
    for name, audit in audits(results).items():
        log.info("%s audit: %s", name, audit)
    return store.read("county_year_did"), store


def _summary(spark: SparkSession, panel: DataFrame) -> DataFrame:
    fit = estimation.fit_county_year(panel)
    return estimation.as_frame(
        spark, estimation.summary_rows(fit, estimation.COUNTY_YEAR), estimation.SUMMARY_SCHEMA
    )


def run_generation_study(
    spark: SparkSession, tables_dir: str, root: str, run_id: str | None = None
) -> tuple[DataFrame, StageStore]:
    """Run (or resume) the generation study; returns the coded generation table and the store."""
    raw = RawTables(spark, tables_dir)
    store = StageStore(spark, root, run_id)
    audited = ["located_generation", "coded_generation"]
    results = run_stages(store, [*generation_stages(raw), _audit_stage(spark, audited)])
    for name, audit in audits(results).items():
        log.info("%s audit: %s", name, audit)
    return store.read("coded_generation"), store
