"""Locating plant records, coding them to counties and attaching county scores.

Three left joins take a fact table (yearly capacity or monthly generation
records) to county scores:

1. ``locate``: plant directory fields by canonical plant code only.  A NULL
   code matches a NULL code; directory repeats multiply fact rows.
2. ``geocode``: county FIPS codes by cleaned (state, county) names against
   the county lookup.  Capacity matches NULL names to NULL names on both keys;
   generation never matches a NULL state name.
3. ``attach_scores``: county score sums and maxima by the zero-filled code,
   0.0 where there is none.

Each step adds a boolean marker column (``_located``, ``_coded``,
``_scored``) that audits count; writers drop it.  Lookup sides are broadcast
only behind a row-count check, so the fact table is streamed without a
shuffle and hot plant codes cost nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpanel.functions.codes import with_canonical_code, zero_fill
from plantpanel.functions.text import clean_name, strip_outer_ws
from plantpanel.operators.joins import lookup_join

LOCATED = "_located"
CODED = "_coded"
SCORED = "_scored"
MARKERS = [LOCATED, CODED, SCORED]

LOCATION_COLUMNS = [
    "Plant_Code",
    "Utility_ID",
    "Plant_Name",
    "Utility_Name",
    "County",
    "State",
    "Longitude",
    "Latitude",
]
CODE_COLUMNS = ["state_clean", "county_clean", "FIPS_state", "FIPS_county", "FIPS_state_county_5digit"]

CAPACITY_COLUMNS = [
    "facilid",
    "utilid",
    "year",
    *[f"capacity_source_{k}" for k in range(1, 13)],
]
GENERATION_COLUMNS = [
    "facilid",
    "utilid",
    "plant_state",
    "year",
    "month",
    "prime_mover",
    "fuel_code",
    "net_generation_mwh",
    "fuel_consumed_mmbtu",
    "received_at",
]


def directory(plant_locations: DataFrame) -> DataFrame:
    """The plant directory as the location join uses it.

    Plant and utility codes are canonical; County and State lose outer
    whitespace; other fields are kept as stored.
    """
    coded = with_canonical_code(plant_locations, "Plant_Code", what="plant code")
    coded = with_canonical_code(coded, "Utility_ID", what="utility code")
    return coded.select(
        "Plant_Code",
        "Utility_ID",
        "Plant_Name",
        "Utility_Name",
        strip_outer_ws("County").alias("County"),
        strip_outer_ws("State").alias("State"),
        F.col("Longitude").cast("double").alias("Longitude"),
        F.col("Latitude").cast("double").alias("Latitude"),
    )


def canonical_facts(facts: DataFrame, columns: list[str]) -> DataFrame:
    """Fact rows with a canonical plant code and a trimmed utility code."""
    trimmed = [strip_outer_ws("utilid").alias("utilid") if c == "utilid" else F.col(c) for c in columns]
    return with_canonical_code(facts.select(*trimmed), "facilid", what="plant code")


def locate(facts: DataFrame, plant_locations: DataFrame, columns: list[str]) -> DataFrame:
    """Fact columns, then the eight location columns, plus the ``_located`` marker."""
    left = canonical_facts(facts, columns)
    return lookup_join(
        left,
        directory(plant_locations),
        [("facilid", "Plant_Code")],
        null_safe=True,
        marker=LOCATED,
        keep_right_keys=True,
    )


def locate_capacity(capacity_records: DataFrame, plant_locations: DataFrame) -> DataFrame:
    return locate(capacity_records, plant_locations, CAPACITY_COLUMNS)


def locate_generation(generation_records: DataFrame, plant_locations: DataFrame) -> DataFrame:
    return locate(generation_records, plant_locations, GENERATION_COLUMNS)


def geocode(located: DataFrame, lookup: DataFrame, *, null_state_matches: bool = True) -> DataFrame:
    """Add cleaned names and county codes by a join on (state_clean, county_clean).

    ``lookup`` is ``county_name_lookup``.  With ``null_state_matches`` a NULL
    cleaned state matches a NULL state on the county side; a NULL cleaned
    county always matches a NULL county name.
    """
    facts = located.withColumns(
        {"state_clean": clean_name("State"), "county_clean": clean_name("County")}
    )
    right = lookup.select(
        "state_clean",
        "county_clean",
        F.col("fips_state_code").alias("FIPS_state"),
        F.col("fips_county_2007").alias("FIPS_county"),
        F.col("fips_state_county_2007").alias("FIPS_state_county_5digit"),
    )
    safe = ["state_clean", "county_clean"] if null_state_matches else ["county_clean"]
    return lookup_join(
        facts, right, ["state_clean", "county_clean"], null_safe=safe, marker=CODED
    )


def plant_counties(plant_locations: DataFrame, lookup: DataFrame) -> DataFrame:
    """(facilid, fips_5): the distinct counties in which generation records of each plant are placed.

    A plant has one row for each code of its directory rows, NULL for those that
    match no county.
    """
    coded = geocode(directory(plant_locations), lookup, null_state_matches=False)
    return coded.select(F.col("Plant_Code").alias("facilid"), zero_fill("FIPS_state_county_5digit").alias("fips_5")).distinct()


def county_scores(shale_scores: DataFrame) -> DataFrame:
    """County x play scores collapsed to one row per zero-filled county code.

    The sum of ``valScoreW`` ignores NULLs and is 0.0 for an all-NULL group;
    the maximum of ``valScoreM`` stays NULL then.  Rows with a NULL code form
    one group with a NULL ``fips_5``.  Partial aggregation runs map-side.
    """
    code = zero_fill(F.col("fips").cast("bigint").cast("string"))
    return (
        shale_scores.withColumn("fips_5", code)
        .groupBy("fips_5")
        .agg(
            F.coalesce(F.sum(F.col("valScoreW").cast("double")), F.lit(0.0)).alias(
                "shale_valScoreW_sum"
            ),
            F.max(F.col("valScoreM").cast("double")).alias("shale_valScoreM_max"),
        )
    )


def attach_scores(coded: DataFrame, scores: DataFrame) -> DataFrame:
    """Add ``fips_5`` and county scores; no match, or a NULL maximum, gives 0.0.

    A NULL code never matches, not even the score group with a NULL code.
    """
    facts = coded.withColumn("fips_5", zero_fill("FIPS_state_county_5digit"))
    joined = lookup_join(facts, scores, ["fips_5"], marker=SCORED)
    return joined.withColumns(
        {
            "shale_valScoreW_sum": F.coalesce("shale_valScoreW_sum", F.lit(0.0)),
            "shale_valScoreM_max": F.coalesce("shale_valScoreM_max", F.lit(0.0)),
        }
    )


def without_markers(df: DataFrame) -> DataFrame:
    return df.drop(*[m for m in MARKERS if m in df.columns])
