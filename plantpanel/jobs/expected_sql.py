"""Expected SQL of the jobs, for DuckDB over the raw tables registered as views.

Each constant states, in plain SQL, what one job returns; the tests run it
on DuckDB and compare the result with the Spark job.  The building blocks
below spell out the same cleaning rules as the column functions: outer
whitespace, canonical codes, zero-filling and number parsing.
"""

from __future__ import annotations

# Outer-whitespace class: the Unicode White_Space set plus U+001C to U+001F.
_WS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_DEC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def ws(x: str) -> str:
    """Remove outer whitespace of any kind."""
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def sp(x: str) -> str:
    """Remove outer U+0020 spaces only."""
    return f"regexp_replace({x}, '^ +| +$', '', 'g')"


def clean(x: str) -> str:
    return ws(f"upper({x})")


def canon(x: str) -> str:
    """Canonical plant code; a fractional number raises."""
    s = ws(x)
    d = f"coalesce(TRY_CAST({s} AS DECIMAL(38,18)), TRY_CAST(TRY_CAST({s} AS DOUBLE) AS DECIMAL(38,18)))"
    return (
        f"(CASE WHEN {s} IS NULL OR NOT regexp_matches({s}, '{_DEC}') THEN NULL "
        f"WHEN {d} = floor({d}) THEN CAST(CAST({d} AS DECIMAL(38,0)) AS VARCHAR) "
        f"ELSE error('fractional plant code') END)"
    )


def zfill(x: str) -> str:
    s = ws(x)
    return (
        f"(CASE WHEN {s} IS NULL THEN NULL "
        f"WHEN regexp_matches({s}, '^[+-]') THEN left({s}, 1) || lpad(substr({s}, 2), CAST(greatest(4, length({s}) - 1) AS INTEGER), '0') "
        f"ELSE lpad({s}, CAST(greatest(5, length({s})) AS INTEGER), '0') END)"
    )


def parse(x: str) -> str:
    t = sp(f"replace({x}, ',', '')")
    return f"(CASE WHEN regexp_matches({t}, '{_DEC}') THEN TRY_CAST({t} AS DOUBLE) END)"


def _cells(letters: str) -> str:
    return ", ".join(f"{sp(f'coalesce({c}, {chr(39)}{chr(39)})')} AS {c}" for c in letters)


SOURCES = ", ".join(f"capacity_source_{k}" for k in range(1, 13))

CROSSWALK_CTES = f"""
state_cells AS (
  SELECT row_no, {_cells('BCD')} FROM code_sheet_rows WHERE sheet = 'State Codes' AND row_no > 1
), state_kept AS (
  SELECT *, row_number() OVER (ORDER BY row_no) AS rn FROM state_cells
  WHERE NOT (B = '' AND C = '' AND D = '') AND B <> '00'
), states AS (
  SELECT CAST(row_no AS BIGINT) AS row_no, nullif(B, '') AS govs_state_code,
         nullif(C, '') AS state_name, nullif(D, '') AS fips_state_code
  FROM state_kept WHERE rn > 4
), county_cells AS (
  SELECT row_no, {_cells('BCDEFGH')} FROM code_sheet_rows WHERE sheet = 'County Codes' AND row_no > 1
), county_kept AS (
  SELECT *, row_number() OVER (ORDER BY row_no) AS rn FROM county_cells
  WHERE NOT (C = '' AND D = '' AND E = '' AND F = '' AND G = '' AND H = '') AND B <> '00000'
), counties AS (
  SELECT CAST(row_no AS BIGINT) AS row_no, nullif(B, '') AS govs_id, nullif(C, '') AS govs_state_code,
         nullif(D, '') AS govs_county_code, nullif(E, '') AS county_name, nullif(F, '') AS fips_state_code,
         nullif(G, '') AS fips_county_2002, nullif(H, '') AS fips_county_2007,
         nullif(F || H, '') AS fips_state_county_2007
  FROM county_kept WHERE rn > 4
), lookup AS (
  SELECT c.*, s.state_name, {clean('s.state_name')} AS state_clean, {clean('c.county_name')} AS county_clean
  FROM counties c LEFT JOIN states s
    ON c.govs_state_code IS NOT DISTINCT FROM s.govs_state_code
   AND c.fips_state_code IS NOT DISTINCT FROM s.fips_state_code
)"""

DIRECTORY_CTE = f"""
directory AS (
  SELECT {canon('Plant_Code')} AS Plant_Code, {canon('Utility_ID')} AS Utility_ID, Plant_Name, Utility_Name,
         {ws('County')} AS County, {ws('State')} AS State, Longitude, Latitude, true AS _hit
  FROM plant_locations
)"""

LOCATION_COLUMNS = "d.Plant_Code, d.Utility_ID, d.Plant_Name, d.Utility_Name, d.County, d.State, d.Longitude, d.Latitude"
CODE_COLUMNS = "state_clean, county_clean, FIPS_state, FIPS_county, FIPS_state_county_5digit"

_CAPACITY_BODY = f"""
located_capacity AS (
  SELECT {canon('f.facilid')} AS facilid, {ws('f.utilid')} AS utilid, f.year, {SOURCES},
         {LOCATION_COLUMNS}, coalesce(d._hit, false) AS _located
  FROM capacity_records f LEFT JOIN directory d ON {canon('f.facilid')} IS NOT DISTINCT FROM d.Plant_Code
), coded_capacity AS (
  SELECT l.*, {clean('l.State')} AS state_clean, {clean('l.County')} AS county_clean,
         k.fips_state_code AS FIPS_state, k.fips_county_2007 AS FIPS_county,
         k.fips_state_county_2007 AS FIPS_state_county_5digit, k.row_no IS NOT NULL AS _coded
  FROM located_capacity l LEFT JOIN lookup k
    ON {clean('l.State')} IS NOT DISTINCT FROM k.state_clean
   AND {clean('l.County')} IS NOT DISTINCT FROM k.county_clean
), county_scores AS (
  SELECT {zfill('CAST(CAST(fips AS BIGINT) AS VARCHAR)')} AS fips_5,
         coalesce(sum(valScoreW), 0.0) AS shale_valScoreW_sum, max(valScoreM) AS shale_valScoreM_max
  FROM shale_scores GROUP BY 1
), scored_capacity AS (
  SELECT c.*, {zfill('c.FIPS_state_county_5digit')} AS fips_5,
         coalesce(s.shale_valScoreW_sum, 0.0) AS shale_valScoreW_sum,
         coalesce(s.shale_valScoreM_max, 0.0) AS shale_valScoreM_max, s.fips_5 IS NOT NULL AS _scored
  FROM coded_capacity c LEFT JOIN county_scores s ON {zfill('c.FIPS_state_county_5digit')} = s.fips_5
), county_year_panel AS (
  SELECT fips_5, year, cap_coal, cap_ng, cap_wind, cap_solar, shale_valScoreW_sum, shale_valScoreM_max,
         cap_wind + cap_solar AS cap_re, coalesce(shale_valScoreW_sum, 0.0) AS shale_raw,
         ln(1 + coalesce(shale_valScoreW_sum, 0.0)) AS shale_index, CAST(year >= 2010 AS INTEGER) AS post,
         ln(1 + coalesce(shale_valScoreW_sum, 0.0)) * CAST(year >= 2010 AS INTEGER) AS shale_post
  FROM (
    SELECT fips_5, year,
           coalesce(sum({parse('capacity_source_1')}), 0.0) AS cap_coal,
           coalesce(sum({parse('capacity_source_3')}), 0.0) AS cap_ng,
           coalesce(sum({parse('capacity_source_4')}), 0.0) AS cap_wind,
           coalesce(sum({parse('capacity_source_5')}), 0.0) AS cap_solar,
           max(shale_valScoreW_sum) AS shale_valScoreW_sum, max(shale_valScoreM_max) AS shale_valScoreM_max
    FROM scored_capacity GROUP BY fips_5, year
  )
)"""
CAPACITY_CTES = f"WITH {CROSSWALK_CTES}, {DIRECTORY_CTE}, {_CAPACITY_BODY}"

GENERATION_COLUMNS = (
    "plant_state, year, month, prime_mover, fuel_code, net_generation_mwh, fuel_consumed_mmbtu, received_at"
)

_GENERATION_BODY = f"""
located_generation AS (
  SELECT {canon('f.facilid')} AS facilid, {ws('f.utilid')} AS utilid, {GENERATION_COLUMNS},
         {LOCATION_COLUMNS}, coalesce(d._hit, false) AS _located
  FROM generation_records f LEFT JOIN directory d ON {canon('f.facilid')} IS NOT DISTINCT FROM d.Plant_Code
), coded_generation AS (
  SELECT l.*, {clean('l.State')} AS state_clean, {clean('l.County')} AS county_clean,
         k.fips_state_code AS FIPS_state, k.fips_county_2007 AS FIPS_county,
         k.fips_state_county_2007 AS FIPS_state_county_5digit, k.row_no IS NOT NULL AS _coded
  FROM located_generation l LEFT JOIN lookup k
    ON {clean('l.State')} = k.state_clean
   AND {clean('l.County')} IS NOT DISTINCT FROM k.county_clean
)"""
GENERATION_CTES = f"WITH {CROSSWALK_CTES}, {DIRECTORY_CTE}, {_GENERATION_BODY}"

_LOCATED_CAP = f"facilid, utilid, year, {SOURCES}, Plant_Code, Utility_ID, Plant_Name, Utility_Name, County, State, Longitude, Latitude"
_LOCATED_GEN = "facilid, utilid, plant_state, year, month, prime_mover, fuel_code, net_generation_mwh, fuel_consumed_mmbtu, received_at, Plant_Code, Utility_ID, Plant_Name, Utility_Name, County, State, Longitude, Latitude"

STATE_CROSSWALK = f"WITH {CROSSWALK_CTES} SELECT * FROM states"
COUNTY_CROSSWALK = f"WITH {CROSSWALK_CTES} SELECT * FROM counties"
COUNTY_NAME_LOOKUP = f"WITH {CROSSWALK_CTES} SELECT * FROM lookup"
STATE_KEY_VALIDATION = f"""WITH {CROSSWALK_CTES}
SELECT govs_state_code, fips_state_code, count(*) AS n_rows FROM states GROUP BY ALL HAVING count(*) > 1"""
CROSSWALK_NAME_COLLISIONS = f"""WITH {CROSSWALK_CTES}
SELECT state_clean, county_clean, count(*) AS n_rows,
       list_sort(list_distinct(list(fips_state_county_2007) FILTER (WHERE fips_state_county_2007 IS NOT NULL))) AS fips_codes
FROM lookup GROUP BY ALL HAVING count(*) > 1"""

LOCATED_CAPACITY = f"{CAPACITY_CTES} SELECT {_LOCATED_CAP} FROM located_capacity"
CODED_CAPACITY = f"{CAPACITY_CTES} SELECT {_LOCATED_CAP}, {CODE_COLUMNS} FROM coded_capacity"
SCORED_CAPACITY = f"""{CAPACITY_CTES} SELECT {_LOCATED_CAP}, {CODE_COLUMNS}, fips_5,
  shale_valScoreW_sum, shale_valScoreM_max FROM scored_capacity"""
COUNTY_YEAR_PANEL = f"{CAPACITY_CTES} SELECT * FROM county_year_panel"
COUNTY_SHALE_SCORES = f"{CAPACITY_CTES} SELECT * FROM county_scores"
COUNTY_YEAR_ALL_SOURCES = f"""{CAPACITY_CTES}
SELECT fips_5, year, {", ".join(f"coalesce(sum({parse(f'capacity_source_{k}')}), 0.0) AS cap_source_{k}" for k in range(1, 13))},
       count(*) AS n_rows
FROM scored_capacity GROUP BY fips_5, year"""

LOCATED_GENERATION = f"{GENERATION_CTES} SELECT {_LOCATED_GEN} FROM located_generation"
CODED_GENERATION = f"{GENERATION_CTES} SELECT {_LOCATED_GEN}, {CODE_COLUMNS} FROM coded_generation"
GENERATION_COUNTY_YEAR_PANEL = f"""{GENERATION_CTES}
SELECT {zfill('FIPS_state_county_5digit')} AS fips_5, year, fuel_code,
       sum(net_generation_mwh) AS net_generation_mwh, sum(fuel_consumed_mmbtu) AS fuel_consumed_mmbtu,
       count(*) AS n_rows
FROM coded_generation GROUP BY ALL"""

UNMATCHED_CAPACITY_ROWS = f"""{CAPACITY_CTES}
SELECT facilid, year, Plant_Code, State, County, state_clean, county_clean FROM coded_capacity WHERE NOT _coded"""
UNMATCHED_GENERATION_ROWS = f"""{GENERATION_CTES}
SELECT facilid, year, month, prime_mover, fuel_code, Plant_Code, State, County, state_clean, county_clean
FROM coded_generation WHERE NOT _coded"""

LOCATION_MATCH_AUDIT = f"""WITH {DIRECTORY_CTE},
cap AS (SELECT coalesce(d._hit, false) AS hit FROM capacity_records f
        LEFT JOIN directory d ON {canon('f.facilid')} IS NOT DISTINCT FROM d.Plant_Code),
gen AS (SELECT coalesce(d._hit, false) AS hit FROM generation_records f
        LEFT JOIN directory d ON {canon('f.facilid')} IS NOT DISTINCT FROM d.Plant_Code)
SELECT 'capacity_records' AS source, count(*) AS output_rows, count(*) FILTER (WHERE NOT hit) AS unmatched_rows,
       (count(*) FILTER (WHERE NOT hit)) / count(*) AS missing_fraction FROM cap
UNION ALL
SELECT 'generation_records', count(*), count(*) FILTER (WHERE NOT hit), (count(*) FILTER (WHERE NOT hit)) / count(*) FROM gen"""

FIPS_MATCH_AUDIT = f"""WITH {CROSSWALK_CTES}, {DIRECTORY_CTE}, {_CAPACITY_BODY}, {_GENERATION_BODY}
SELECT 'capacity_records' AS source, count(*) AS total_rows, count(*) FILTER (WHERE _coded) AS matched_rows,
       (count(*) FILTER (WHERE _coded)) / count(*) AS match_rate FROM coded_capacity
UNION ALL
SELECT 'generation_records', count(*), count(*) FILTER (WHERE _coded),
       (count(*) FILTER (WHERE _coded)) / count(*) FROM coded_generation"""

SCORE_MATCH_AUDIT = f"""{CAPACITY_CTES}
SELECT count(*) AS total_rows, count(*) FILTER (WHERE _scored) AS matched_rows,
       (count(*) FILTER (WHERE _scored)) / count(*) AS match_rate FROM scored_capacity"""

MATCH_RATE_BY_STATE = f"""{CAPACITY_CTES}
SELECT state_clean, count(*) AS rows, count(*) FILTER (WHERE _coded) AS matched_rows,
       (count(*) FILTER (WHERE _coded)) / count(*) AS match_rate,
       count(DISTINCT county_clean) FILTER (WHERE NOT _coded)
         + coalesce(max(CAST(NOT _coded AND county_clean IS NULL AS INTEGER)), 0) AS unmatched_counties
FROM coded_capacity GROUP BY state_clean"""

GEOCODING_FUNNEL_BY_YEAR = f"""{CAPACITY_CTES},
inp AS (SELECT year, count(*) AS input_rows FROM capacity_records GROUP BY year),
loc AS (SELECT year, count(*) FILTER (WHERE _located) AS located_rows FROM located_capacity GROUP BY year),
sc AS (SELECT year, count(*) FILTER (WHERE _coded) AS coded_rows, count(*) FILTER (WHERE _scored) AS scored_rows
       FROM scored_capacity GROUP BY year)
SELECT inp.year, input_rows, coalesce(located_rows, 0) AS located_rows, coalesce(coded_rows, 0) AS coded_rows,
       coalesce(scored_rows, 0) AS scored_rows
FROM inp LEFT JOIN loc USING (year) LEFT JOIN sc USING (year)"""

CANONICAL_PLANT_IDS = f"""
SELECT 'plant_locations' AS source, Plant_Code AS raw, {canon('Plant_Code')} AS canonical, count(*) AS n_rows
FROM plant_locations GROUP BY ALL
UNION ALL SELECT 'capacity_records', facilid, {canon('facilid')}, count(*) FROM capacity_records GROUP BY ALL
UNION ALL SELECT 'generation_records', facilid, {canon('facilid')}, count(*) FROM generation_records GROUP BY ALL"""

CLEAN_PLACE_NAMES = f"""
SELECT State, County, {clean('State')} AS state_clean, {clean('County')} AS county_clean, count(*) AS n_rows
FROM plant_locations GROUP BY State, County"""

PARSE_CAPACITY_NUMBERS = f"""
WITH cells AS (SELECT unnest([{SOURCES}]) AS raw FROM capacity_records)
SELECT raw, {parse('raw')} AS value, count(*) AS n_cells FROM cells GROUP BY raw"""

SCORE_FIPS_ZERO_FILL = f"""{CAPACITY_CTES}
SELECT 'capacity' AS source, FIPS_state_county_5digit AS raw, {zfill('FIPS_state_county_5digit')} AS padded,
       count(*) AS n_rows FROM coded_capacity GROUP BY ALL
UNION ALL
SELECT 'scores', CAST(CAST(fips AS BIGINT) AS VARCHAR), {zfill('CAST(CAST(fips AS BIGINT) AS VARCHAR)')}, count(*)
FROM shale_scores GROUP BY ALL"""

_DISTINCT = "count(DISTINCT c) + max(CAST(c IS NULL AS INTEGER))"
DISTINCT_PLANT_COUNTS = f"""
SELECT 'plant_locations' AS source, {_DISTINCT} AS distinct_plants FROM (SELECT {canon('Plant_Code')} AS c FROM plant_locations)
UNION ALL SELECT 'capacity_records', {_DISTINCT} FROM (SELECT {canon('facilid')} AS c FROM capacity_records)
UNION ALL SELECT 'generation_records', {_DISTINCT} FROM (SELECT {canon('facilid')} AS c FROM generation_records)"""

PLANTS_WITHOUT_LOCATION = f"""
WITH dir AS (SELECT DISTINCT {canon('Plant_Code')} AS code FROM plant_locations),
facts AS (
  SELECT 'capacity_records' AS source, {canon('facilid')} AS facilid, year FROM capacity_records
  UNION ALL SELECT 'generation_records', {canon('facilid')}, year FROM generation_records
)
SELECT source, facilid, count(*) AS n_rows, min(year) AS first_year, max(year) AS last_year
FROM facts WHERE NOT EXISTS (SELECT 1 FROM dir WHERE dir.code IS NOT DISTINCT FROM facts.facilid)
GROUP BY source, facilid"""

LOCATION_KEY_DUPLICATES = f"""
SELECT Plant_Code, count(*) AS n_rows, count(DISTINCT County) + max(CAST(County IS NULL AS INTEGER)) AS n_counties
FROM (SELECT {canon('Plant_Code')} AS Plant_Code, {ws('County')} AS County FROM plant_locations)
GROUP BY Plant_Code HAVING count(*) > 1"""

REPEATED_CAPACITY_ROWS = f"""
SELECT facilid, utilid, year, {SOURCES}, count(*) AS n_copies FROM capacity_records GROUP BY ALL HAVING count(*) > 1"""

REPEATED_GENERATION_ROWS = """
SELECT facilid, utilid, plant_state, year, month, prime_mover, fuel_code, net_generation_mwh,
       fuel_consumed_mmbtu, received_at, count(*) AS n_copies
FROM generation_records GROUP BY ALL HAVING count(*) > 1"""

CAPACITY_KEY_REPEATS = f"""
WITH rows_ AS (SELECT facilid, utilid, year, {SOURCES}, count(*) AS copies FROM capacity_records GROUP BY ALL)
SELECT {canon('facilid')} AS facilid, year, sum(copies) AS n_rows, count(*) AS n_distinct
FROM rows_ GROUP BY 1, 2 HAVING sum(copies) > 1"""

GENERATION_CORRECTIONS = f"""
WITH keyed AS (
  SELECT {canon('facilid')} AS facilid, plant_state, year, month, prime_mover, fuel_code, net_generation_mwh, received_at
  FROM generation_records
), latest AS (
  SELECT facilid, plant_state, year, month, prime_mover, fuel_code,
         max(net_generation_mwh) AS latest_net_generation_mwh
  FROM (
    SELECT *, max(received_at) OVER (PARTITION BY facilid, plant_state, year, month, prime_mover, fuel_code) AS last_at
    FROM keyed
  ) WHERE received_at = last_at GROUP BY ALL
)
SELECT k.facilid, k.plant_state, k.year, k.month, k.prime_mover, k.fuel_code, count(*) AS n_rows,
       count(DISTINCT net_generation_mwh) + max(CAST(net_generation_mwh IS NULL AS INTEGER)) AS n_values,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       any_value(l.latest_net_generation_mwh) AS latest_net_generation_mwh
FROM keyed k JOIN latest l
  ON k.facilid IS NOT DISTINCT FROM l.facilid AND k.plant_state = l.plant_state AND k.year = l.year
 AND k.month = l.month AND k.prime_mover = l.prime_mover AND k.fuel_code = l.fuel_code
GROUP BY k.facilid, k.plant_state, k.year, k.month, k.prime_mover, k.fuel_code HAVING count(*) > 1"""

CODE_SHEET_SCAN = """
SELECT CAST(row_no AS BIGINT) AS row_no, coalesce(A, '') AS A, coalesce(B, '') AS B, coalesce(C, '') AS C,
       coalesce(D, '') AS D, coalesce(E, '') AS E, coalesce(F, '') AS F, coalesce(G, '') AS G, coalesce(H, '') AS H
FROM code_sheet_rows WHERE sheet = 'County Codes' AND row_no > 1"""

REQUIRE_CAPACITY_COLUMNS = """
SELECT facilid, year, capacity_source_1, capacity_source_3, capacity_source_4, capacity_source_5 FROM capacity_records"""

DISPATCH_CODE_TYPE = f"""{CAPACITY_CTES}
SELECT 'numeric' AS source_type, facilid, year,
       CASE WHEN TRY_CAST(FIPS_state_county_5digit AS DOUBLE) IS NOT NULL
            THEN printf('%.0f', TRY_CAST(FIPS_state_county_5digit AS DOUBLE)) END AS code_text,
       CASE WHEN TRY_CAST(FIPS_state_county_5digit AS DOUBLE) IS NOT NULL
            THEN printf('%05.0f', TRY_CAST(FIPS_state_county_5digit AS DOUBLE)) END AS fips_5
FROM scored_capacity
UNION ALL
SELECT 'text', facilid, year, FIPS_state_county_5digit,
       CASE WHEN FIPS_state_county_5digit IS NOT NULL
            THEN right('00000' || {sp('FIPS_state_county_5digit')}, 5) END
FROM scored_capacity"""

# Residuals of the county-year panel variables after removing county and year
# effects by alternating demeaning (an iterative method independent of the
# exact solver), unrolled to forty sweeps.
_SWEEPS = 40


def _demeaning_sweeps() -> str:
    variables = ["cap_coal", "cap_ng", "cap_re", "shale_post"]
    steps = ["d0 AS (SELECT fips_5, year, " + ", ".join(variables) + " FROM county_year_panel)"]
    for i in range(1, _SWEEPS + 1):
        county = ", ".join(f"{v} - avg({v}) OVER (PARTITION BY fips_5) AS {v}" for v in variables)
        year = ", ".join(f"{v} - avg({v}) OVER (PARTITION BY year) AS {v}" for v in variables)
        steps.append(f"c{i} AS (SELECT fips_5, year, {county} FROM d{i - 1})")
        steps.append(f"d{i} AS (SELECT fips_5, year, {year} FROM c{i})")
    cols = ", ".join(f"{v} AS {v}_resid" for v in variables)
    return f"{CAPACITY_CTES}, " + ", ".join(steps) + f" SELECT fips_5, year, {cols} FROM d{_SWEEPS}"


TWO_WAY_DEMEANED_PANEL = _demeaning_sweeps()

# Each reported generation figure once, at its latest version, for plants with a code of their own.
_FIGURE = "facilid, plant_state, year, month, prime_mover, fuel_code"
_FIGURES = f"""
WITH keyed AS (
  SELECT {canon('facilid')} AS facilid, plant_state, year, month, prime_mover, fuel_code, net_generation_mwh, received_at
  FROM generation_records
), figures AS (
  SELECT {_FIGURE}, max(net_generation_mwh) AS mwh
  FROM (SELECT *, max(received_at) OVER (PARTITION BY {_FIGURE}) AS last_at FROM keyed WHERE facilid <> '99999')
  WHERE received_at IS NOT DISTINCT FROM last_at GROUP BY {_FIGURE}
)"""

_NUMBERS = [parse(f"capacity_source_{k}") for k in range(1, 13)]
CAPACITY_IN_FORCE = f"""{_FIGURES}, monthly AS (
  SELECT facilid, year, month, sum(mwh) AS net_generation_mwh FROM figures GROUP BY ALL
), reports AS (
  SELECT {canon('facilid')} AS facilid, year AS report_year, sum({' + '.join(f'coalesce({n}, 0)' for n in _NUMBERS)}) AS capacity_mw
  FROM (SELECT DISTINCT * FROM capacity_records)
  GROUP BY 1, 2 HAVING bool_or(coalesce({', '.join(_NUMBERS)}) IS NOT NULL)
), latest AS (
  SELECT m.facilid, m.year, max(report_year) AS report_year
  FROM (SELECT DISTINCT facilid, year FROM monthly) m JOIN reports r ON r.facilid = m.facilid AND r.report_year < m.year
  GROUP BY ALL
)
SELECT m.facilid, m.year, m.month, m.net_generation_mwh, l.report_year, r.capacity_mw
FROM monthly m LEFT JOIN latest l ON l.facilid = m.facilid AND l.year = m.year
LEFT JOIN reports r ON r.facilid = m.facilid AND r.report_year = l.report_year"""

PLANT_OUTAGE_SPELLS = f"""{_FIGURES}, months AS (
  SELECT facilid, year * 12 + month - 1 AS m, max(mwh) > 0 AS runs, count(mwh) > 0 AS reported
  FROM figures WHERE month BETWEEN 1 AND 12 GROUP BY ALL
), running AS (
  SELECT facilid, m, lead(m) OVER (PARTITION BY facilid ORDER BY m) AS following FROM months WHERE runs
)
SELECT r.facilid, CAST((r.m + 1) // 12 AS INTEGER) AS start_year, CAST((r.m + 1) % 12 + 1 AS INTEGER) AS start_month,
       CAST((following - 1) // 12 AS INTEGER) AS end_year, CAST((following - 1) % 12 + 1 AS INTEGER) AS end_month,
       following - r.m - 1 AS n_months, count(i.m) AS n_reported
FROM running r LEFT JOIN months i ON i.facilid = r.facilid AND i.m > r.m AND i.m < following AND i.reported
WHERE following > r.m + 1 GROUP BY r.facilid, r.m, following"""

GENERATION_PANEL_UPKEEP = f"""
WITH coded AS ({CODED_GENERATION}), dated AS (
  SELECT *, max(received_at) OVER (PARTITION BY {_FIGURE}) AS last_at FROM coded
), figures AS (
  SELECT {_FIGURE}, max(net_generation_mwh) FILTER (received_at IS NOT DISTINCT FROM last_at) AS mwh,
         unnest(list_distinct(list(coalesce({zfill('FIPS_state_county_5digit')}, '')))) AS fips_5
  FROM dated GROUP BY {_FIGURE}
)
SELECT nullif(fips_5, '') AS fips_5, year, fuel_code, sum(mwh) AS net_generation_mwh, count(*) AS n_figures
FROM figures GROUP BY ALL"""
