"""County-year and plant-level panels of scored capacity.

Both panels carry the study's treatment columns:

* ``shale_raw``   = county score sum, 0 when missing
* ``shale_index`` = ln(1 + shale_raw)
* ``post``        = 1 from the cutoff year (2010) on
* ``shale_post``  = shale_index x post

The county-year panel sums capacity to (county, year) in one shuffle with
map-side partial aggregation; plants without a county code are pooled into a
single NULL county.  The plant-level panel keeps rows one for one and drops
rows without a county code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from plantpanel.functions.codes import code_by_type
from plantpanel.functions.numbers import log_index, parse_number, post_indicator
from plantpanel.operators.cleaning import require_columns
from plantpanel.operators.fixed_effects import outcome_sums

CUTOFF_YEAR = 2010

# Energy source codes of the capacity columns.
ENERGY_SOURCES = {
    1: "coal",
    2: "oil",
    3: "natural gas",
    4: "wind",
    5: "solar",
    6: "hydro",
    7: "biomass",
    8: "nuclear",
    9: "other fossil",
    10: "other non-fossil",
    11: "other gas",
    12: "other",
}
# The four sources the study models, by panel column.
STUDY_SOURCES = {"cap_coal": 1, "cap_ng": 3, "cap_wind": 4, "cap_solar": 5}
OUTCOMES = ["cap_coal", "cap_ng", "cap_re"]
REGRESSORS = ["shale_post", "shale_index", "post"]

PANEL_COLUMNS = [
    "fips_5",
    "year",
    "cap_coal",
    "cap_ng",
    "cap_wind",
    "cap_solar",
    "shale_valScoreW_sum",
    "shale_valScoreM_max",
    "cap_re",
    "shale_raw",
    "shale_index",
    "post",
    "shale_post",
]


def source_column(k: int) -> str:
    return f"capacity_source_{k}"


def require_study_columns(df: DataFrame, table: str = "capacity table") -> DataFrame:
    """Fail, naming the first absent one, unless sources 1, 3, 4 and 5 are present."""
    return require_columns(df, [source_column(k) for k in STUDY_SOURCES.values()], table)


def _zero_if_empty_sum(c) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def treatment_columns(df: DataFrame, cutoff: int = CUTOFF_YEAR) -> DataFrame:
    """Add shale_raw, shale_index, post and shale_post after the county score."""
    return (
        df.withColumn("shale_raw", F.coalesce(F.col("shale_valScoreW_sum"), F.lit(0.0)))
        .withColumn("shale_index", log_index("shale_raw"))
        .withColumn("post", post_indicator("year", cutoff))
        .withColumn("shale_post", F.col("shale_index") * F.col("post"))
    )


def county_year_panel(scored: DataFrame, cutoff: int = CUTOFF_YEAR) -> DataFrame:
    """One row per (fips_5, year): summed capacity, maximum scores, treatment columns.

    Capacity text is parsed (commas removed, junk to NULL); sums ignore NULLs
    and are 0 for an all-NULL group; repeated rows count each time.  A NULL
    year fails the job.
    """
    require_study_columns(scored)
    return sum_to_counties(scored.select("fips_5", F.col("year").cast("int").alias("year"), *_measures()), cutoff)


def _measures() -> list[Column]:
    """The study's capacity columns, parsed, and both scores."""
    return [
        *[parse_number(source_column(k)).alias(name) for name, k in STUDY_SOURCES.items()],
        F.col("shale_valScoreW_sum").cast("double").alias("shale_valScoreW_sum"),
        F.col("shale_valScoreM_max").cast("double").alias("shale_valScoreM_max"),
    ]


def sum_to_counties(parsed: DataFrame, cutoff: int = CUTOFF_YEAR) -> DataFrame:
    """The county-year panel from parsed rows or from ``capacity_cells``."""
    year = F.when(F.col("year").isNotNull(), F.col("year")).otherwise(
        F.raise_error(F.lit("capacity row without a year")).cast("int")
    )
    panel = parsed.groupBy("fips_5", year.alias("year")).agg(
        *[_zero_if_empty_sum(name).alias(name) for name in STUDY_SOURCES],
        F.max("shale_valScoreW_sum").alias("shale_valScoreW_sum"),
        F.max("shale_valScoreM_max").alias("shale_valScoreM_max"),
    )
    panel = panel.withColumn("cap_re", F.col("cap_wind") + F.col("cap_solar"))
    return treatment_columns(panel, cutoff).select(*PANEL_COLUMNS)


def capacity_cells(scored: DataFrame) -> DataFrame:
    """Scored capacity reduced, in one pass, to what the fits on either panel need.

    One row per county code as each panel reads it (``fips_5``, ``plant_fips_5``),
    year and county score: summed capacity and, for each outcome, its plant rows,
    their mean and squared deviations.
    """
    require_study_columns(scored)
    parsed = scored.select(
        "fips_5", plant_fips(scored).alias("plant_fips_5"), F.col("year").cast("int").alias("year"), *_measures()
    ).withColumn("cap_re", F.col("cap_wind") + F.col("cap_solar"))
    return parsed.groupBy("fips_5", "plant_fips_5", "year", "shale_valScoreW_sum").agg(
        *[F.sum(name).alias(name) for name in STUDY_SOURCES],
        F.max("shale_valScoreM_max").alias("shale_valScoreM_max"),
        *outcome_sums(OUTCOMES),
    )


def county_year_all_sources(scored: DataFrame) -> DataFrame:
    """County-year sums of all twelve capacity sources and the row count."""
    return scored.groupBy("fips_5", F.col("year").cast("int").alias("year")).agg(
        *[
            _zero_if_empty_sum(parse_number(source_column(k))).alias(f"cap_source_{k}")
            for k in ENERGY_SOURCES
        ],
        F.count(F.lit(1)).alias("n_rows"),
    )


def plant_fips(df: DataFrame, column: str = "FIPS_state_county_5digit", width: int = 5):
    """Five-character county code rebuilt by the stored type of ``column``."""
    return code_by_type(df.schema[column].dataType, F.col(column), width)


def plant_level_panel(scored: DataFrame, cutoff: int = CUTOFF_YEAR) -> DataFrame:
    """Scored capacity rows with outcome and treatment columns, without aggregating.

    ``fips_5`` is rebuilt from the 5-digit code (text: trimmed, zero-prefixed,
    last five characters; numeric: zero-padded whole number); rows without
    it are dropped.  ``cap_re`` adds wind and solar per row, so it is NULL
    when either is.  ``post`` is NULL for a NULL year.
    """
    require_study_columns(scored)
    with_code = scored.withColumn("fips_5", plant_fips(scored)).where(F.col("fips_5").isNotNull())
    rows = with_code.select(
        "facilid",
        "utilid",
        "fips_5",
        F.col("year").cast("int").alias("year"),
        *_measures(),
    ).withColumn("cap_re", F.col("cap_wind") + F.col("cap_solar"))
    return treatment_columns(rows, cutoff).select("facilid", "utilid", *PANEL_COLUMNS)


def is_numeric(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, NumericType)
