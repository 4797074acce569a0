"""County tables beside the panels: exposure of neighbours, and codes for misspelt county names."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpanel.functions.codes import zero_fill
from plantpanel.functions.numbers import log_index
from plantpanel.functions.text import clean_name
from plantpanel.operators.joins import anti_join, lookup_join

#: Names further apart than this many single-character edits are different counties.
MAX_EDITS = 2


def neighbor_exposure(adjacency: DataFrame, scores: DataFrame) -> DataFrame:
    """Number of neighbours per county and the mean of their score sums.

    A pair counts for both of its counties however often and from whichever side
    it is listed.  A neighbour without scores counts as 0.
    """

    def code(c: str) -> Column:
        return zero_fill(F.col(c).cast("bigint").cast("string"))

    pairs = adjacency.select(code("fips").alias("_a"), code("neighbor_fips").alias("_b"))
    sides = F.array(
        F.struct(F.col("_a").alias("fips_5"), F.col("_b").alias("_neighbor")),
        F.struct(F.col("_b").alias("fips_5"), F.col("_a").alias("_neighbor")),
    )
    # A comparison with NULL is never true, so pairs with a missing side go as well.
    links = pairs.where(F.col("_a") != F.col("_b")).select(F.inline(sides)).distinct()
    scored = lookup_join(
        links, scores.select(F.col("fips_5").alias("_neighbor"), "shale_valScoreW_sum"), ["_neighbor"]
    )
    return scored.groupBy("fips_5").agg(
        F.count(F.lit(1)).alias("n_neighbors"),
        F.avg(F.coalesce("shale_valScoreW_sum", F.lit(0.0))).alias("neighbor_shale_raw"),
    )


def add_neighbor_exposure(panel: DataFrame, exposure: DataFrame) -> DataFrame:
    """Panel rows with the shale exposure of the county's neighbours, 0 without neighbours."""
    joined = lookup_join(panel, exposure, ["fips_5"])
    filled = joined.withColumns(
        {
            "n_neighbors": F.coalesce("n_neighbors", F.lit(0)).cast("bigint"),
            "neighbor_shale_raw": F.coalesce("neighbor_shale_raw", F.lit(0.0)),
        }
    )
    return filled.withColumn("neighbor_shale_index", log_index("neighbor_shale_raw")).withColumn(
        "neighbor_shale_post", F.col("neighbor_shale_index") * F.col("post")
    )


@cache
def _accented_letters() -> tuple[str, str]:
    """Letters of the basic plane that decompose into one letter and accents, and those letters."""
    accented, plain = [], []
    for ch in map(chr, range(0xC0, 0xFB50)):
        base, *marks = unicodedata.normalize("NFD", ch)
        if marks and base.isalpha() and all(unicodedata.category(m) == "Mn" for m in marks):
            accented.append(ch)
            plain.append(base)
    return "".join(accented), "".join(plain)


def loose_name(c: Column | str) -> Column:
    """A cleaned county name reduced to what spellings share: 'ST. MARY COUNTY' -> 'STMARY'.

    Accents go, all but letters and digits separates words, a final COUNTY is
    dropped, SAINT reads ST, and the words are then run together.
    """
    c = F.col(c) if isinstance(c, str) else c
    plain = F.translate(F.regexp_replace(c, r"\p{Mn}", ""), *_accented_letters())
    words = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{Nd}]+", " "))
    words = F.regexp_replace(words, r"(^| )COUNTY\z", "")
    words = F.regexp_replace(words, r"(?<![^ ])SAINT(?![^ ])", "ST")
    return F.replace(words, F.lit(" "), F.lit(""))


def recover_codes(plant_locations: DataFrame, lookup: DataFrame) -> DataFrame:
    """Codes of the counties spelt most like each directory name that matches no county.

    Names are compared within their state, distinct names against distinct
    counties.  A name gets a code only if all its nearest counties share one.
    """
    names = ["state_clean", "county_clean"]
    unmatched = anti_join(
        plant_locations.select(clean_name("State").alias(names[0]), clean_name("County").alias(names[1]))
        .dropna()
        .groupBy(*names)
        .agg(F.count(F.lit(1)).alias("n_rows")),
        lookup,
        names,
    ).withColumn("_loose", loose_name("county_clean"))
    counties = (
        lookup.select("state_clean", loose_name("county_clean").alias("_county"), F.col("fips_state_county_2007").alias("_code"))
        .dropna()
        .distinct()
    )
    compared = lookup_join(unmatched, counties, ["state_clean"])
    edits = F.levenshtein("_loose", "_county")
    compared = compared.withColumn("_edits", F.when(edits <= MAX_EDITS, edits))
    nearest = compared.groupBy(*names, "n_rows").agg(
        F.min("_edits").alias("distance"),
        # At most the counties of one state.
        *[F.collect_set(F.when(F.col("_edits") == d, F.col("_code"))).alias(f"_at{d}") for d in range(MAX_EDITS + 1)],
    )
    at_distance = F.array(*[F.col(f"_at{d}") for d in range(MAX_EDITS + 1)])
    codes = F.coalesce(F.array_sort(F.get(at_distance, F.col("distance"))), F.array().cast("array<string>"))
    return nearest.select(*names, "n_rows", "distance", codes.alias("fips_codes")).withColumn(
        "fips_state_county_2007", F.when(F.size("fips_codes") == 1, F.get("fips_codes", F.lit(0)))
    )
