"""State and county code crosswalks from the rows of the code workbook.

The workbook arrives as one table of sheet rows (``sheet``, ``row_no``, cells
``A`` to ``H``).  Each sheet has a header row, title and note rows, a blank
row and a national total row before the data.  Cleaning keeps the original
step order: blank rows and the total row are dropped first, then the first
four remaining rows (the notes), by row position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpanel.functions.codes import compose_code
from plantpanel.functions.text import blank_to_null, clean_name, null_to_blank, strip_spaces
from plantpanel.operators.cleaning import drop_blank_rows, drop_code_rows, drop_leading_rows
from plantpanel.operators.joins import broadcast_max_rows, key_repeats, unique_lookup_rows

STATE_SHEET = "State Codes"
COUNTY_SHEET = "County Codes"
CELLS = ["A", "B", "C", "D", "E", "F", "G", "H"]
LEADING_NOTE_ROWS = 4

STATE_COLUMNS = {"B": "govs_state_code", "C": "state_name", "D": "fips_state_code"}
COUNTY_COLUMNS = {
    "B": "govs_id",
    "C": "govs_state_code",
    "D": "govs_county_code",
    "E": "county_name",
    "F": "fips_state_code",
    "G": "fips_county_2002",
    "H": "fips_county_2007",
}
STATE_KEY = ["govs_state_code", "fips_state_code"]


def sheet_cells(rows: DataFrame, sheet: str) -> DataFrame:
    """Rows of one sheet below its header row, every cell as text, NULL as empty text."""
    return rows.where((F.col("sheet") == sheet) & (F.col("row_no") > 1)).select(
        F.col("row_no").cast("bigint").alias("row_no"),
        *[null_to_blank(F.col(c).cast("string")).alias(c) for c in CELLS],
    )


def _clean_sheet(
    rows: DataFrame, sheet: str, columns: dict[str, str], blank_test: list[str], total: tuple[str, str]
) -> DataFrame:
    cells = sheet_cells(rows, sheet).select(
        "row_no", *[strip_spaces(F.col(c)).alias(name) for c, name in columns.items()]
    )
    cells = drop_blank_rows(cells, blank_test)
    cells = drop_code_rows(cells, *total)
    return drop_leading_rows(cells, LEADING_NOTE_ROWS, "row_no")


def state_crosswalk(rows: DataFrame) -> DataFrame:
    """State sheet to ``row_no, govs_state_code, state_name, fips_state_code``.

    Cells lose outer spaces only (tabs stay); codes keep leading zeros;
    empty cells come back as NULL; later note rows are kept as they are.
    """
    names = list(STATE_COLUMNS.values())
    cleaned = _clean_sheet(rows, STATE_SHEET, STATE_COLUMNS, names, ("govs_state_code", "00"))
    return cleaned.select("row_no", *[blank_to_null(c).alias(c) for c in names])


def county_crosswalk(rows: DataFrame) -> DataFrame:
    """County sheet to the county crosswalk with ``fips_state_county_2007``.

    The blank-row test ignores ``govs_id``; the total row has govs_id
    ``00000``.  The five-character code is the state code followed by the
    2007 county code, with no padding and an empty part adding nothing.
    """
    names = list(COUNTY_COLUMNS.values())
    cleaned = _clean_sheet(rows, COUNTY_SHEET, COUNTY_COLUMNS, names[1:], ("govs_id", "00000"))
    combined = cleaned.withColumn(
        "fips_state_county_2007", compose_code("fips_state_code", "fips_county_2007")
    )
    out = [*names, "fips_state_county_2007"]
    return combined.select("row_no", *[blank_to_null(c).alias(c) for c in out])


def state_key_repeats(states: DataFrame) -> DataFrame:
    """State crosswalk keys (NULL as a value) held by two or more rows."""
    return key_repeats(states, STATE_KEY)


def county_name_lookup(states: DataFrame, counties: DataFrame) -> DataFrame:
    """County rows with the name of their state and both names cleaned for the name join.

    Fails, naming the repeated key, if the state crosswalk holds a
    ``(govs_state_code, fips_state_code)`` pair (NULL equal to NULL) twice,
    whether or not any county uses it.  The join is many-to-one, NULL-safe on
    both keys, and keeps counties without a state.
    """
    n_states = unique_lookup_rows(states, STATE_KEY, "state crosswalk")
    s = states.select(
        F.col("govs_state_code").alias("_sg"),
        F.col("fips_state_code").alias("_sf"),
        "state_name",
    )
    if n_states <= broadcast_max_rows(states):
        s = F.broadcast(s)
    joined = counties.join(
        s,
        on=[
            counties["govs_state_code"].eqNullSafe(s["_sg"]),
            counties["fips_state_code"].eqNullSafe(s["_sf"]),
        ],
        how="left",
    ).drop("_sg", "_sf")
    return joined.withColumns(
        {"state_clean": clean_name("state_name"), "county_clean": clean_name("county_name")}
    )


def name_collisions(lookup: DataFrame) -> DataFrame:
    """Cleaned (state, county) name pairs held by two or more county rows."""
    return (
        lookup.groupBy("state_clean", "county_clean")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("fips_state_county_2007")).alias("fips_codes"),
        )
        .where(F.col("n_rows") > 1)
    )
