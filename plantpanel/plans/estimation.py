"""Difference-in-differences of capacity on the shale treatment, in two presets.

Model: ``y = b shale_post + b2 shale_index + b3 post + county + year + e``,
clustered by county, for ``y`` in coal, gas and renewable capacity.

* ``county_year``: the county-year panel (plants without a code pooled into
  one county, or dropped in the ``dropped`` sample); every row kept;
  small-sample factor counting all design columns (K = G + T + 2); normal
  p-values.
* ``plant_level``: plant rows with a county code, singleton counties and
  years removed repeatedly; factor counting kept terms and years
  (K = kept + T); Student t p-values with G - 1 degrees of freedom.

``shale_index`` and ``post`` vary only by county and by year, so the effects
absorb them; they are reported as omitted.  All three outcomes are fitted in
one set of passes over cells (county, year, outcome), never over plant rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpanel.operators.fixed_effects import FixedEffectsFit, fit_two_way, stack_outcomes, stack_sums
from plantpanel.operators.joins import lookup_join
from plantpanel.operators.singletons import PruneReport, prune_singletons, restrict_to_cells
from plantpanel.plans.panels import CUTOFF_YEAR, OUTCOMES, REGRESSORS, treatment_columns
from plantpanel.session import cut_lineage

UNIT = "fips_5"
TIME = "year"
TREATMENT = "shale_post"


@dataclass(frozen=True)
class Preset:
    name: str
    dof: str  # "dummy" or "nested"
    dist: str  # "normal" or "t"
    prune_singletons: bool


COUNTY_YEAR = Preset("county_year", "dummy", "normal", False)
PLANT_LEVEL = Preset("plant_level", "nested", "t", True)


def county_sample(panel: DataFrame, drop_missing_unit: bool = False) -> DataFrame:
    """Cells of each outcome's sample of the county-year panel."""
    if drop_missing_unit:
        panel = panel.where(F.col(UNIT).isNotNull())
    return stack_outcomes(panel, OUTCOMES, UNIT, TIME, REGRESSORS)


def plant_sample(cells: DataFrame) -> DataFrame:
    """Cells of each outcome's sample of plants with a county code, from ``capacity_cells``."""
    coded = cells.where("plant_fips_5 is not null").drop(UNIT).withColumnRenamed("plant_fips_5", UNIT)
    return stack_sums(treatment_columns(coded), OUTCOMES, UNIT, TIME, REGRESSORS)


def pruned_sample(cells: DataFrame) -> tuple[DataFrame, DataFrame, list[PruneReport]]:
    """The plant-level sample after singleton removal: (its cells, their row counts, report)."""
    sample = cut_lineage(plant_sample(cells))
    left, report = prune_singletons(sample, UNIT, TIME, by=["dep_var"], rows="n_rows")
    return restrict_to_cells(sample, left, UNIT, TIME, by=["dep_var"]), left, report


def fit_sample(sample: DataFrame) -> FixedEffectsFit:
    return fit_two_way(
        sample,
        y="y",
        regressors=REGRESSORS,
        unit=UNIT,
        time=TIME,
        by=["dep_var"],
        expected_groups=[(o,) for o in OUTCOMES],
    )


def fit_county_year(panel: DataFrame, drop_missing_unit: bool = False) -> FixedEffectsFit:
    return fit_sample(county_sample(panel, drop_missing_unit))


def fit_plant_level(cells: DataFrame) -> FixedEffectsFit:
    sample, _, _ = pruned_sample(cells)
    return fit_sample(sample)


# --------------------------------------------------------------------------
# Result tables (a few rows each, built from the fitted summaries)
# --------------------------------------------------------------------------

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("dep_var", T.StringType()),
        T.StructField("coef_shale_post", T.DoubleType()),
        T.StructField("se", T.DoubleType()),
        T.StructField("t", T.DoubleType()),
        T.StructField("pval", T.DoubleType()),
    ]
)

TIDY_SCHEMA = T.StructType(
    [
        T.StructField("preset", T.StringType()),
        T.StructField("dep_var", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("coef", T.DoubleType()),
        T.StructField("se", T.DoubleType()),
        T.StructField("t", T.DoubleType()),
        T.StructField("pval", T.DoubleType()),
        T.StructField("omitted", T.BooleanType()),
    ]
)

FIT_SCHEMA = T.StructType(
    [
        T.StructField("preset", T.StringType()),
        T.StructField("dep_var", T.StringType()),
        T.StructField("n_obs", T.LongType()),
        T.StructField("n_clusters", T.LongType()),
        T.StructField("n_years", T.LongType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("constant", T.DoubleType()),
        T.StructField("constant_se", T.DoubleType()),
    ]
)

CONVENTIONS_SCHEMA = T.StructType(
    [
        T.StructField("sample", T.StringType()),
        T.StructField("dep_var", T.StringType()),
        T.StructField("n_obs", T.LongType()),
        T.StructField("n_clusters", T.LongType()),
        T.StructField("coef", T.DoubleType()),
        T.StructField("se_uncorrected", T.DoubleType()),
        T.StructField("se_dummy", T.DoubleType()),
        T.StructField("se_nested", T.DoubleType()),
    ]
)

ABSORBED_SCHEMA = T.StructType(
    [
        T.StructField("preset", T.StringType()),
        T.StructField("dep_var", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("omitted", T.BooleanType()),
    ]
)

PRUNE_SCHEMA = T.StructType(
    [
        T.StructField("dep_var", T.StringType()),
        T.StructField("rows_start", T.LongType()),
        T.StructField("rows_final", T.LongType()),
        T.StructField("counties_start", T.LongType()),
        T.StructField("counties_final", T.LongType()),
        T.StructField("years_start", T.LongType()),
        T.StructField("years_final", T.LongType()),
        T.StructField("rounds", T.LongType()),
    ]
)


EVENT_SCHEMA = T.StructType(
    [
        T.StructField("dep_var", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("coef", T.DoubleType()),
        T.StructField("se", T.DoubleType()),
        T.StructField("t", T.DoubleType()),
        T.StructField("pval", T.DoubleType()),
    ]
)


def event_study_rows(panel: DataFrame, cutoff: int = CUTOFF_YEAR) -> list[tuple]:
    """The effect of the shale index on each outcome by year, against the last year before ``cutoff``.

    ``panel`` is a written county-year panel; it is read once for its years and
    once for the fit.  The base year (the first year, if none lies before the
    cutoff) has coefficient 0.  A coefficient that the data do not determine is
    NULL, as are standard errors that too few counties or rows allow.
    """
    years = sorted(r[TIME] for r in panel.select(TIME).distinct().collect())
    if not years:
        return []
    base = max((y for y in years if y < cutoff), default=years[0])
    terms = {f"index_{y}": y for y in years if y != base}
    rows = [(o, base, 0.0, None, None, None) for o in OUTCOMES]
    if not terms:
        return rows
    # The yearly columns are made from written cells: grouping by them would have Spark
    # derive constraints between all of them, which takes hours from a dozen years on.
    cells = cut_lineage(stack_outcomes(panel, OUTCOMES, UNIT, TIME, ["shale_index"]))
    by_year = cells.select(
        *[c for c in cells.columns if c != "shale_index"],
        *[F.when(F.col(TIME) == y, F.col("shale_index")).otherwise(0.0).alias(name) for name, y in terms.items()],
    )
    fit = fit_two_way(by_year, y="y", regressors=list(terms), unit=UNIT, time=TIME, by=["dep_var"])
    for group in fit.groups:
        for term in group.terms:
            stats = _term_stats(group, term, COUNTY_YEAR) if term.determined else (None,) * 4
            rows.append((group.key[0], terms[term.term], *stats))
    return rows


SPILLOVER_SCHEMA = "dep_var string, term string, coef double, se double, t double, pval double"


def spillover_rows(panel: DataFrame) -> list[tuple]:
    """The effects of a county's own shale, of its neighbours', and of both together on each outcome.

    ``panel`` has ``shale_post`` and ``neighbor_shale_post``.  Their sum is estimated
    by a second form of the same model, in which it is itself a coefficient, so its
    standard error allows for how the two vary together.
    """
    own, near = F.col("shale_post"), F.col("neighbor_shale_post")
    cells = cut_lineage(stack_outcomes(panel, OUTCOMES, UNIT, TIME, ["shale_post", "neighbor_shale_post"]))
    forms = F.array(F.struct(F.lit("apart").alias("form"), own.alias("a"), near.alias("b")), F.struct(F.lit("total").alias("form"), (own - near).alias("a"), near.alias("b")))
    fit = fit_two_way(
        cells.select("dep_var", UNIT, TIME, "n_rows", "y", "y_ss", F.inline(forms)),
        y="y",
        regressors=["a", "b"],
        unit=UNIT,
        time=TIME,
        by=["dep_var", "form"],
    )
    names = {("apart", "a"): "shale_post", ("apart", "b"): "neighbor_shale_post", ("total", "b"): "total"}
    return [
        (g.key[0], names[g.key[1], t.term], *(_term_stats(g, t, COUNTY_YEAR) if t.determined else (None,) * 4))
        for g in fit.groups
        for t in g.terms
        if (g.key[1], t.term) in names
    ]


GENERATION_SCHEMA = "dep_var string, n_obs long, coef_shale_post double, se double, t double, pval double"
#: Outcomes of the generation panel and the fuel codes that each adds up.
GENERATION_OUTCOMES = {"gen_coal": ("BIT", "SUB", "LIG"), "gen_gas": ("NG",), "gen_re": ("WND", "SUN")}


def generation_panel(figures: DataFrame, scores: DataFrame) -> DataFrame:
    """County-year generation by outcome with the treatment columns, from figures with their county.

    ``figures`` holds fips_5, year, fuel_code and latest_net_generation_mwh; those
    without a county are left out.  ``scores`` are the county scores.
    """
    value = F.coalesce("latest_net_generation_mwh", F.lit(0.0))
    sums = figures.where(F.col(UNIT).isNotNull()).groupBy(UNIT, F.col(TIME).cast("int").alias(TIME)).agg(
        *[F.sum(F.when(F.col("fuel_code").isin(*fuels), value).otherwise(0.0)).alias(o) for o, fuels in GENERATION_OUTCOMES.items()]
    )
    return treatment_columns(lookup_join(sums, scores, [UNIT]))


def generation_rows(panel: DataFrame) -> list[tuple]:
    """Rows of ``GENERATION_SCHEMA``: the estimates of the county-year model on a generation panel."""
    outcomes = list(GENERATION_OUTCOMES)
    fit = fit_two_way(stack_outcomes(panel, outcomes, UNIT, TIME, REGRESSORS), y="y", regressors=REGRESSORS, unit=UNIT, time=TIME, by=["dep_var"])
    sizes = {g.key[0]: g.n_obs for g in fit.groups}
    return [(row[0], sizes[row[0]], *row[1:]) for row in summary_rows(fit, COUNTY_YEAR)]


def _term_stats(group, term, preset: Preset):
    if term.omitted:
        return None, None, None, None
    se = group.se(term, preset.dof)
    t_stat = term.coef / se if se else None
    return term.coef, se, t_stat, group.pvalue(t_stat, preset.dist)


def summary_rows(fit: FixedEffectsFit, preset: Preset) -> list[tuple]:
    rows = []
    for g in fit.groups:
        term = next(t for t in g.terms if t.term == TREATMENT)
        rows.append((g.key[0], *_term_stats(g, term, preset)))
    return rows


def tidy_rows(fit: FixedEffectsFit, preset: Preset) -> list[tuple]:
    return [
        (preset.name, g.key[0], t.term, *_term_stats(g, t, preset), t.omitted)
        for g in fit.groups
        for t in g.terms
    ]


def fit_rows(fit: FixedEffectsFit, preset: Preset) -> list[tuple]:
    return [
        (
            preset.name,
            g.key[0],
            g.n_obs,
            g.n_clusters,
            g.n_years,
            g.r2,
            g.constant,
            g.constant_se(preset.dof),
        )
        for g in fit.groups
    ]


def convention_rows(fit: FixedEffectsFit, sample: str) -> list[tuple]:
    rows = []
    for g in fit.groups:
        t = next(t for t in g.terms if t.term == TREATMENT)
        rows.append(
            (sample, g.key[0], g.n_obs, g.n_clusters, t.coef, t.se_uncorrected, t.se_dummy, t.se_nested)
        )
    return rows


def absorbed_rows(fit: FixedEffectsFit, preset: Preset) -> list[tuple]:
    return [(preset.name, g.key[0], t.term, t.omitted) for g in fit.groups for t in g.terms]


def prune_rows(report: list[PruneReport]) -> list[tuple]:
    return [
        (
            r.key[0],
            r.rows_start,
            r.rows_final,
            r.units_start,
            r.units_final,
            r.periods_start,
            r.periods_final,
            r.rounds,
        )
        for r in report
    ]


def _plain(v):
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.floating):
        return None if np.isnan(v) else float(v)
    return v


def as_frame(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small result table from fitted summaries."""
    return spark.createDataFrame([tuple(_plain(v) for v in r) for r in rows], schema)


# --------------------------------------------------------------------------
# Side-by-side regression table
# --------------------------------------------------------------------------

# Column titles of the three models, in outcome order.
MODEL_TITLES = {"cap_coal": "Coal capacity", "cap_ng": "Gas capacity", "cap_re": "Renewable capacity"}
TABLE_SCHEMA = T.StructType(
    [
        T.StructField("row_no", T.IntegerType()),
        T.StructField("VARIABLES", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("cell", T.StringType()),
    ]
)


def stars(p: float | None) -> str:
    """Significance stars: *** below 0.01, ** below 0.05, * below 0.1."""
    if p is None:
        return ""
    return "***" if p < 0.01 else "**" if p < 0.05 else "*" if p < 0.1 else ""


def _num(x: float | None) -> str:
    return "" if x is None else f"{x:.3f}"


def table_cells(fit: FixedEffectsFit, preset: Preset) -> list[tuple]:
    """Long cells ``(row_no, label, model, text)`` of the regression table."""
    cells = []
    for g in fit.groups:
        model = MODEL_TITLES.get(g.key[0], g.key[0])
        term = next(t for t in g.terms if t.term == TREATMENT)
        coef, se, _, p = _term_stats(g, term, preset)
        c_se = g.constant_se(preset.dof)
        c_p = g.pvalue(g.constant / c_se if c_se else None, preset.dist)
        cells += [
            (1, TREATMENT, model, _num(coef) + stars(p)),
            (2, "", model, f"({_num(se)})" if se is not None else ""),
            (3, "Constant", model, _num(g.constant) + stars(c_p)),
            (4, "", model, f"({_num(c_se)})" if c_se is not None else ""),
            (5, "Observations", model, f"{g.n_obs:,}"),
            (6, "R-squared", model, _num(g.r2)),
        ]
    return cells


def regression_table(spark: SparkSession, fit: FixedEffectsFit, preset: Preset) -> DataFrame:
    """Models side by side: one column per outcome, rows in ``row_no`` order."""
    long = spark.createDataFrame(table_cells(fit, preset), TABLE_SCHEMA)
    titles = [MODEL_TITLES[o] for o in OUTCOMES]
    wide = long.groupBy("row_no", "VARIABLES").pivot("model", titles).agg(F.first("cell"))
    return wide.select("VARIABLES", *titles, "row_no").orderBy("row_no")
