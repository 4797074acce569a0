"""Jobs that clean keys and names and diagnose the record tables.

Every function takes the session and the folder of raw tables and returns a
DataFrame; all work is aggregations and joins over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpanel.functions.codes import canonical_code, with_canonical_code, zero_fill
from plantpanel.functions.numbers import parse_number
from plantpanel.functions.text import clean_name, strip_outer_ws
from plantpanel.operators.audit import approx_distinct_with_null, distinct_with_null
from plantpanel.operators.joins import anti_join
from plantpanel.plans import crosswalk, geocoding
from plantpanel.plans.panels import source_column
from plantpanel.plans.pipeline import StudyFrames
from plantpanel.plans.plants import figure_versions
from plantpanel.sources.tables import RawTables


def _frames(spark: SparkSession, tables_dir: str) -> StudyFrames:
    return StudyFrames(RawTables(spark, tables_dir))


def _code_sources(raw: RawTables) -> list[tuple[str, DataFrame]]:
    """Raw plant code columns of the three tables, each as ``code`` with its ``year``."""
    return [
        ("plant_locations", raw.plant_locations.select(F.col("Plant_Code").alias("code"), F.lit(None).cast("int").alias("year"))),
        ("capacity_records", raw.capacity_records.select(F.col("facilid").alias("code"), "year")),
        ("generation_records", raw.generation_records.select(F.col("facilid").alias("code"), "year")),
    ]


def canonical_plant_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw plant code spelling per table with its canonical code and row count.

    Rows are counted per raw spelling first (map-side partial aggregation), so
    the canonical form is computed once per distinct spelling.
    """
    raw = RawTables(spark, tables_dir)
    parts = [
        df.groupBy(F.col("code").alias("raw"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("source", F.lit(name))
        for name, df in _code_sources(raw)
    ]
    spellings = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return spellings.select(
        "source", "raw", canonical_code("raw", "plant code").alias("canonical"), "n_rows"
    )


def clean_place_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (State, County) pairs of the directory with the names the name join compares."""
    loc = RawTables(spark, tables_dir).plant_locations
    pairs = loc.groupBy("State", "County").agg(F.count(F.lit(1)).alias("n_rows"))
    return pairs.select(
        "State",
        "County",
        clean_name("State").alias("state_clean"),
        clean_name("County").alias("county_clean"),
        "n_rows",
    )


def score_fips_zero_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct county codes of coded capacity rows and of the score table, zero-filled."""
    frames = _frames(spark, tables_dir)
    capacity = frames.coded_capacity.groupBy(
        F.col("FIPS_state_county_5digit").alias("raw")
    ).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("source", F.lit("capacity"))
    scores = frames.raw.shale_scores.groupBy(
        F.col("fips").cast("bigint").cast("string").alias("raw")
    ).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("source", F.lit("scores"))
    both = capacity.unionByName(scores)
    return both.select("source", "raw", zero_fill("raw").alias("padded"), "n_rows")


def parse_capacity_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct capacity text over the twelve source columns with its parsed value."""
    cap = RawTables(spark, tables_dir).capacity_records
    cells = cap.select(F.explode(F.array(*[F.col(source_column(k)) for k in range(1, 13)])).alias("raw"))
    counted = cells.groupBy("raw").agg(F.count(F.lit(1)).alias("n_cells"))
    return counted.select("raw", parse_number("raw").alias("value"), "n_cells")


def county_name_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County crosswalk rows with their state name and cleaned names (validated join)."""
    lookup = _frames(spark, tables_dir).county_lookup
    return lookup.select(
        "row_no",
        *crosswalk.COUNTY_COLUMNS.values(),
        "fips_state_county_2007",
        "state_name",
        "state_clean",
        "county_clean",
    )


def state_key_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State crosswalk keys that repeat; any row means the county join must not run."""
    return crosswalk.state_key_repeats(_frames(spark, tables_dir).states)


def crosswalk_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned name pairs held by several county rows, with their distinct 5-digit codes."""
    return crosswalk.name_collisions(_frames(spark, tables_dir).county_lookup)


def unmatched_capacity_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located capacity rows the name join placed in no county."""
    coded = _frames(spark, tables_dir).coded_capacity
    return coded.where(~F.col(geocoding.CODED)).select(
        "facilid", "year", "Plant_Code", "State", "County", "state_clean", "county_clean"
    )


def unmatched_generation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located generation rows the name join placed in no county."""
    coded = _frames(spark, tables_dir).coded_generation
    return coded.where(~F.col(geocoding.CODED)).select(
        "facilid",
        "year",
        "month",
        "prime_mover",
        "fuel_code",
        "Plant_Code",
        "State",
        "County",
        "state_clean",
        "county_clean",
    )


def _canonical_codes(raw: RawTables) -> list[tuple[str, DataFrame]]:
    return [(name, with_canonical_code(df, "code", what="plant code")) for name, df in _code_sources(raw)]


def distinct_plant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct canonical plant codes per table, NULL counted as one value."""
    raw = RawTables(spark, tables_dir)
    parts = [
        df.agg(distinct_with_null("code").alias("distinct_plants")).withColumn("source", F.lit(n))
        for n, df in _canonical_codes(raw)
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select("source", "distinct_plants")


def approx_distinct_plants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct canonical plant codes per table (1% relative error)."""
    raw = RawTables(spark, tables_dir)
    parts = [
        df.agg(approx_distinct_with_null("code").alias("estimated_plants")).withColumn(
            "source", F.lit(n)
        )
        for n, df in _canonical_codes(raw)
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select("source", "estimated_plants")


def plants_without_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record-table plants whose canonical code matches no directory row (NULL matches NULL)."""
    raw = RawTables(spark, tables_dir)
    codes = dict(_canonical_codes(raw))
    directory_codes = codes["plant_locations"].select("code").distinct()
    parts = []
    for name in ("capacity_records", "generation_records"):
        per_code = codes[name].groupBy(F.col("code").alias("facilid")).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("year").cast("int").alias("first_year"),
            F.max("year").cast("int").alias("last_year"),
        )
        missing = anti_join(per_code, directory_codes, [("facilid", "code")], null_safe=True)
        parts.append(missing.withColumn("source", F.lit(name)))
    return parts[0].unionByName(parts[1]).select(
        "source", "facilid", "n_rows", "first_year", "last_year"
    )


def location_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical plant codes held by two or more directory rows."""
    loc = RawTables(spark, tables_dir).plant_locations
    keyed = with_canonical_code(
        loc.select("Plant_Code", strip_outer_ws("County").alias("County")), "Plant_Code", what="plant code"
    )
    return (
        keyed.groupBy("Plant_Code")
        .agg(F.count(F.lit(1)).alias("n_rows"), distinct_with_null("County").alias("n_counties"))
        .where(F.col("n_rows") > 1)
    )


def _repeated_rows(df: DataFrame) -> DataFrame:
    cols = df.columns
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def repeated_capacity_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full capacity rows that occur two or more times, with their number of copies."""
    cap = RawTables(spark, tables_dir).capacity_records
    return _repeated_rows(cap.select(*geocoding.CAPACITY_COLUMNS))


def repeated_generation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full generation rows that occur two or more times; corrections are not repeats."""
    gen = RawTables(spark, tables_dir).generation_records
    return _repeated_rows(gen.select(*geocoding.GENERATION_COLUMNS))


def capacity_key_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plant-year keys held by several capacity rows, with the number of distinct rows.

    Two aggregations: distinct full rows with their counts, then per key.  No
    distinct-value buffer grows with a group, so a hot key stays cheap.
    """
    cap = RawTables(spark, tables_dir).capacity_records.select(*geocoding.CAPACITY_COLUMNS)
    per_row = cap.groupBy(*cap.columns).agg(F.count(F.lit(1)).alias("_copies"))
    keyed = with_canonical_code(per_row, "facilid", "_code", what="plant code")
    return (
        keyed.groupBy(F.col("_code").alias("facilid"), "year")
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
    )


def generation_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generation figures reported more than once for one plant, period, prime mover and fuel.

    The latest figure is the one with the greatest ``received_at``; among
    rows received at that instant a non-NULL figure, then the greater, wins.
    """
    gen = RawTables(spark, tables_dir).generation_records
    keyed = with_canonical_code(gen, "facilid", what="plant code")
    return figure_versions(keyed).where(F.col("n_rows") > 1)
