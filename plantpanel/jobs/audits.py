"""Match-rate audits of the location, name and score joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpanel.operators.audit import match_counts
from plantpanel.plans.geocoding import CODED, LOCATED, SCORED
from plantpanel.plans.pipeline import StudyFrames
from plantpanel.sources.tables import RawTables


def _frames(spark: SparkSession, tables_dir: str) -> StudyFrames:
    return StudyFrames(RawTables(spark, tables_dir))


def location_match_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record table: rows after the location join, rows without a directory match, share."""
    frames = _frames(spark, tables_dir)
    parts = []
    for name, df in (
        ("capacity_records", frames.located_capacity),
        ("generation_records", frames.located_generation),
    ):
        total = F.count(F.lit(1))
        unmatched = F.count_if(~F.col(LOCATED))
        parts.append(
            df.agg(
                total.alias("output_rows"),
                unmatched.alias("unmatched_rows"),
                F.try_divide(unmatched.cast("double"), total.cast("double")).alias(
                    "missing_fraction"
                ),
            ).withColumn("source", F.lit(name))
        )
    return parts[0].unionByName(parts[1]).select(
        "source", "output_rows", "unmatched_rows", "missing_fraction"
    )


def fips_match_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record table: rows after the name join, rows placed in a county, match rate."""
    frames = _frames(spark, tables_dir)
    parts = [
        df.agg(*match_counts(CODED)).withColumn("source", F.lit(name))
        for name, df in (
            ("capacity_records", frames.coded_capacity),
            ("generation_records", frames.coded_generation),
        )
    ]
    return parts[0].unionByName(parts[1]).select("source", "total_rows", "matched_rows", "match_rate")


def score_match_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored capacity rows whose county code found a score county."""
    return _frames(spark, tables_dir).scored_capacity.agg(*match_counts(SCORED))


def match_rate_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity name-join match rate per cleaned state, with distinct unmatched counties."""
    coded = _frames(spark, tables_dir).coded_capacity
    unmatched = ~F.col(CODED)
    rows = F.count(F.lit(1))
    matched = F.count_if(F.col(CODED))
    return coded.groupBy("state_clean").agg(
        rows.alias("rows"),
        matched.alias("matched_rows"),
        F.try_divide(matched.cast("double"), rows.cast("double")).alias("match_rate"),
        (
            F.count_distinct(F.when(unmatched, F.col("county_clean")))
            + F.coalesce(F.max((unmatched & F.col("county_clean").isNull()).cast("int")), F.lit(0))
        ).alias("unmatched_counties"),
    )


def geocoding_funnel_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report year: input rows, located rows, rows coded to a county, rows with a score."""
    frames = _frames(spark, tables_dir)
    inputs = frames.raw.capacity_records.groupBy("year").agg(F.count(F.lit(1)).alias("input_rows"))
    located = frames.located_capacity.groupBy("year").agg(
        F.count_if(F.col(LOCATED)).alias("located_rows")
    )
    scored = frames.scored_capacity.groupBy("year").agg(
        F.count_if(F.col(CODED)).alias("coded_rows"),
        F.count_if(F.col(SCORED)).alias("scored_rows"),
    )
    funnel = inputs.join(located, "year", "left").join(scored, "year", "left")
    return funnel.select(
        F.col("year").cast("int").alias("year"),
        "input_rows",
        F.coalesce("located_rows", F.lit(0)).alias("located_rows"),
        F.coalesce("coded_rows", F.lit(0)).alias("coded_rows"),
        F.coalesce("scored_rows", F.lit(0)).alias("scored_rows"),
    )
