"""How plants run, and when they open and close.

Both tables join or follow plants by canonical code and work per energy source.
Repeated rows are removed before anything is added up, so a row delivered twice
does not double a plant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantpanel.functions.codes import with_canonical_code, zero_fill
from plantpanel.functions.numbers import parse_number
from plantpanel.plans.geocoding import CAPACITY_COLUMNS
from plantpanel.plans.panels import source_column
from plantpanel.session import tasks_for

#: Plant codes that collect the estimates of many small producers.
POOLED_PLANTS = ("99999",)

#: Modelled energy sources: the capacity column and the fuel codes of each.
PLANT_SOURCES = {"coal": 1, "gas": 3, "wind": 4, "solar": 5}
FUEL_SOURCES = {"BIT": "coal", "SUB": "coal", "LIG": "coal", "NG": "gas", "WND": "wind", "SUN": "solar"}

#: What one reported generation figure is about.
FIGURE_KEY = ["facilid", "plant_state", "year", "month", "prime_mover", "fuel_code"]


def _source_capacity() -> Column:
    """Generator of (source, capacity_mw), one row per source, NULL capacity as 0."""
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("source"),
                    F.coalesce(parse_number(source_column(k)), F.lit(0.0)).alias("capacity_mw"),
                )
                for name, k in PLANT_SOURCES.items()
            ]
        )
    )


def figure_versions(generation: DataFrame, tasks: int | None = None, by: Sequence[str] = FIGURE_KEY) -> DataFrame:
    """One row per reported figure, with its number of versions and the latest of them.

    ``generation`` holds canonical plant codes.  The latest version has the
    greatest ``received_at``; among rows received at that instant the greatest
    non-NULL value counts.  Rows are shuffled once, by the figure's key or the part
    of it named in ``by``, which later steps can share, to ``tasks`` partitions (by
    default as many as ``generation`` needs); the three aggregations after that keep
    only numbers and timestamps, so they hash instead of sorting the table.
    """
    value = "net_generation_mwh"
    values = (
        generation.select(*FIGURE_KEY, value, "received_at")
        .repartition(tasks or tasks_for(generation), *by)
        .groupBy(*FIGURE_KEY, value)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("received_at").alias("_first"),
            F.max("received_at").alias("_last"),
        )
    )
    instants = values.groupBy(*FIGURE_KEY, "_last").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_values"),
        F.min("_first").alias("_first"),
        F.max(value).alias(value),
    )
    # A missing time of receipt is older than any other.
    order = F.coalesce(F.unix_micros("_last"), F.lit(-(2**63)))
    return instants.groupBy(*FIGURE_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_values").alias("n_values"),
        F.min("_first").alias("first_received_at"),
        F.max("_last").alias("last_received_at"),
        F.max_by(value, order).alias(f"latest_{value}"),
    )


def with_known_plant(df: DataFrame) -> DataFrame:
    """Rows with a canonical plant code, without those that have none or a pooled one."""
    coded = with_canonical_code(df, "facilid", what="plant code")
    return coded.where(F.col("facilid").isNotNull() & ~F.col("facilid").isin(*POOLED_PLANTS))


def capacity_in_force(generation: DataFrame, capacity: DataFrame) -> DataFrame:
    """Each plant's monthly generation with the capacity last reported for a year before it.

    A report needs at least one number; its capacity adds up all sources of the
    plant's rows of that year, repeated rows once.  It is in force from the next
    year until the year of the following report, so each month meets one report at
    most, and none from its own year or later.
    """
    tasks = tasks_for(generation)
    sources = [parse_number(source_column(k)) for k in range(1, 13)]
    reported = (
        with_known_plant(capacity.distinct())
        .select(
            "facilid",
            F.col("year").cast("int").alias("report_year"),
            F.coalesce(*sources).isNotNull().alias("_number"),
            sum(F.coalesce(s, F.lit(0.0)) for s in sources).alias("_mw"),
        )
        .repartition(tasks, "facilid")
        .groupBy("facilid", "report_year")
        .agg(F.sum("_mw").alias("capacity_mw"), F.max("_number").alias("_number"))
        .where(F.col("_number") & F.col("report_year").isNotNull())
    )
    following = F.lead("report_year").over(Window.partitionBy("facilid").orderBy("report_year"))
    reports = reported.select(F.col("facilid").alias("_plant"), "report_year", "capacity_mw", following.alias("_until"))
    monthly = (
        figure_versions(with_known_plant(generation), tasks, ["facilid"])
        .groupBy("facilid", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
        .agg(F.sum("latest_net_generation_mwh").alias("net_generation_mwh"))
    )
    in_force = (
        (F.col("facilid") == F.col("_plant"))
        & (F.col("year") > F.col("report_year"))
        & (F.col("_until").isNull() | (F.col("year") <= F.col("_until")))
    )
    return monthly.join(reports, in_force, "left").select(
        "facilid", "year", "month", "net_generation_mwh", "report_year", "capacity_mw"
    )


def outage_spells(generation: DataFrame) -> DataFrame:
    """The months in which a plant stood still, from one month with generation to the next.

    A plant runs in a month if one of its figures for it is above 0.  Months without
    rows, and with figures that are missing, zero or negative, are part of an
    outage.  What comes before a plant's first running month or after its last one
    isn't.  ``n_reported`` counts an outage's months that have a figure.
    """
    value = F.col("latest_net_generation_mwh")
    months = (
        figure_versions(with_known_plant(generation).where("month between 1 and 12"), tasks_for(generation), ["facilid"])
        .groupBy("facilid", (F.col("year") * 12 + F.col("month") - 1).cast("long").alias("_month"))
        .agg(F.coalesce(F.max(value > 0), F.lit(False)).alias("_runs"), F.count(value).alias("_figures"))
    )
    in_order = Window.partitionBy("facilid").orderBy("_month")
    counted = months.withColumn("_reported", F.count(F.when(F.col("_figures") > 0, 1)).over(in_order)).where("_runs")
    ends = counted.withColumns({"_next": F.lead("_month").over(in_order), "_next_reported": F.lead("_reported").over(in_order)})
    first, last = F.col("_month") + 1, F.col("_next") - 1

    def part(month: Column, name: str) -> list[Column]:
        return [F.floor(month / 12).cast("int").alias(f"{name}_year"), (F.pmod(month, F.lit(12)) + 1).cast("int").alias(f"{name}_month")]

    return ends.where(last >= first).select(
        "facilid",
        *part(first, "start"),
        *part(last, "end"),
        (last - first + 1).alias("n_months"),
        # The running month that ends the outage has a figure too.
        (F.col("_next_reported") - F.col("_reported") - 1).alias("n_reported"),
    )


def capacity_factors(capacity: DataFrame, generation: DataFrame) -> DataFrame:
    """Generation of each plant, year and source as a share of what its capacity could give.

    Plants without a code and pooled codes are left out.  The hours are those of
    the months that have a figure; without any, generation and factor are NULL.
    """
    key, tasks = ["facilid", "year", "source"], tasks_for(generation)
    installed = (
        with_known_plant(capacity.distinct())
        .select("facilid", F.col("year").cast("int").alias("year"), _source_capacity())
        .repartition(tasks, *key)
        .groupBy(*key)
        .agg(F.sum("capacity_mw").alias("capacity_mw"))
        .where(F.col("capacity_mw") > 0)
    )
    source = F.create_map(*[F.lit(v) for pair in FUEL_SOURCES.items() for v in pair])[F.col("fuel_code")]
    figures = figure_versions(with_known_plant(generation.where(F.col("fuel_code").isin(*FUEL_SOURCES))), tasks, ["facilid"])
    monthly = (
        figures.where(F.col("latest_net_generation_mwh").isNotNull())
        .groupBy("facilid", "year", source.alias("source"), "month")
        .agg(F.sum("latest_net_generation_mwh").alias("_mwh"))
    )
    month_hours = 24 * F.day(F.last_day(F.make_date("year", "month", F.lit(1))))
    produced = monthly.groupBy("facilid", F.col("year").cast("int").alias("year"), "source").agg(
        F.sum("_mwh").alias("net_generation_mwh"), F.sum(month_hours).alias("hours")
    )
    return installed.join(produced.repartition(tasks, *key), key, "left").select(
        "facilid",
        "year",
        "source",
        "capacity_mw",
        "net_generation_mwh",
        F.coalesce("hours", F.lit(0)).cast("bigint").alias("hours"),
        F.try_divide(F.col("net_generation_mwh"), F.col("capacity_mw") * F.col("hours")).alias("capacity_factor"),
    )


def openings_and_closures(coded: DataFrame, first_year: int | None, last_year: int | None) -> DataFrame:
    """Plants and capacity that open and close per county, year and source.

    ``coded`` holds county-coded capacity rows.  A plant's source opens in its first
    year with capacity and closes in the year after its last one; gaps in between
    are neither.  What already runs in ``first_year`` or still runs in
    ``last_year``, the ends of the records, has no known opening or closure.
    """
    facts = [c for c in CAPACITY_COLUMNS if c != "facilid"]
    rows = (
        coded.where(F.col("facilid").isNotNull())
        .select(zero_fill("FIPS_state_county_5digit").alias("fips_5"), "facilid", *facts)
        .distinct()
    )
    yearly = (
        rows.select("fips_5", "facilid", F.col("year").cast("int").alias("year"), _source_capacity())
        .groupBy("fips_5", "facilid", "source", "year")
        .agg(F.sum("capacity_mw").alias("_mw"))
        .where(F.col("_mw") > 0)
    )
    lives = yearly.groupBy("fips_5", "facilid", "source").agg(
        F.min("year").alias("_from"),
        F.min_by("_mw", "year").alias("_from_mw"),
        F.max("year").alias("_to"),
        F.max_by("_mw", "year").alias("_to_mw"),
    )
    opened = F.struct(
        F.when(F.col("_from") > F.lit(first_year), F.col("_from")).alias("year"),
        F.lit(1).alias("_opened"),
        F.col("_from_mw").alias("_opened_mw"),
        F.lit(0).alias("_closed"),
        F.lit(0.0).alias("_closed_mw"),
    )
    closed = F.struct(
        F.when(F.col("_to") < F.lit(last_year), F.col("_to") + 1).alias("year"),
        F.lit(0).alias("_opened"),
        F.lit(0.0).alias("_opened_mw"),
        F.lit(1).alias("_closed"),
        F.col("_to_mw").alias("_closed_mw"),
    )
    events = lives.select("fips_5", "source", F.inline(F.array(opened, closed))).where(F.col("year").isNotNull())
    return events.groupBy("fips_5", "year", "source").agg(
        F.sum("_opened").alias("n_opened"),
        F.sum("_opened_mw").alias("opened_mw"),
        F.sum("_closed").alias("n_closed"),
        F.sum("_closed_mw").alias("closed_mw"),
    )
