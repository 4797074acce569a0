"""Poisson regression of capacity on the shale treatment, with county and year effects.

County effects have a closed form: given all else, a county's expected capacities
add up to its actual ones.  Left are the coefficient and one effect a year, which
Newton steps find.  For each step one pass over blocks of counties adds up the
slope and curvature of the likelihood; the driver only sees sums by year.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpanel.operators.pvalues import normal_two_sided
from plantpanel.plans.estimation import TIME, TREATMENT, UNIT
from plantpanel.plans.panels import OUTCOMES
from plantpanel.session import cut_lineage

POISSON_SCHEMA = "dep_var string, n_obs long, coef double, percent double, se double, t double, pval double"

_COUNTIES = 5_000
#: A row without capacity whose expected share of its county falls below this has none in the limit.
_VANISHED = 1e-9


def _sums(n_years: int, effects: dict[str, np.ndarray], slopes: dict[str, np.ndarray] | None = None):
    """Log likelihood, gradient, curvature, rows, counties and squared scores of one block of counties.

    ``effects`` are the coefficient and the year effects.  ``slopes`` is what the
    year effects explain of the treatment, which only the scores need.
    """

    def sums(pdf: pd.DataFrame) -> pd.DataFrame:
        outcome = pdf["dep_var"].iloc[0]
        b, by_year = effects[outcome][0], effects[outcome][1:]
        unit, counties = pd.factorize(pdf["county"])
        y, x, known = (np.zeros((len(counties), n_years)) for _ in range(3))
        y[unit, pdf["year_no"]], x[unit, pdf["year_no"]], known[unit, pdf["year_no"]] = pdf["y"], pdf["x"], 1.0
        eta = np.where(known > 0, b * x + by_year, -np.inf)
        top = eta.max(axis=1, keepdims=True)
        share = np.exp(eta - top)
        size = share.sum(axis=1, keepdims=True)
        share /= size
        total = y.sum(axis=1, keepdims=True)
        mu, rest = total * share, y - total * share
        value = (y * np.where(known > 0, eta, 0.0)).sum() - (total * (np.log(size) + top)).sum()
        z = np.concatenate([x[:, :, None], np.broadcast_to(np.eye(n_years), (len(counties), n_years, n_years))], axis=2)
        mean = (share[:, :, None] * z).sum(axis=1)
        curve = np.einsum("gt,gti,gtj->ij", mu, z, z) - (total * mean).T @ mean
        u = ((x - slopes[outcome]) * rest).sum(axis=1) if slopes else np.zeros(1)
        vanished = ((y == 0) & (known > 0) & (share < _VANISHED)).sum()
        parts = [value, (z * rest[:, :, None]).sum(axis=(0, 1)), curve.ravel(), vanished, known.sum(), len(counties), (u * u).sum()]
        return pd.DataFrame({"dep_var": [outcome], "sums": [np.concatenate([np.atleast_1d(p) for p in parts])]})

    return sums


def _pass(cells: DataFrame, n_years: int, effects: dict, slopes: dict | None = None) -> dict[str, tuple]:
    """The sums over all counties, by outcome."""
    added: dict[str, np.ndarray] = {}
    some = cells.where(F.col("dep_var").isin(list(effects)))
    for r in some.groupBy("dep_var", "block").applyInPandas(_sums(n_years, effects, slopes), "dep_var string, sums array<double>").collect():
        added[r["dep_var"]] = added.get(r["dep_var"], 0.0) + np.array(r["sums"])
    k = n_years + 1
    return {o: (s[0], s[1 : 1 + k], s[1 + k : 1 + k + k * k].reshape(k, k), *s[1 + k + k * k :]) for o, s in added.items()}


def _climb(cells: DataFrame, n_years: int, effects: dict[str, np.ndarray]) -> dict[str, tuple]:
    """Newton steps until no outcome's likelihood rises any more; the effects and sums at the end."""
    done: dict[str, tuple] = {}
    step = {o: np.zeros(n_years + 1) for o in effects}
    last: dict[str, tuple] = {}
    for _ in range(200):
        if not step:
            break
        for o, found in _pass(cells, n_years, {o: effects[o] + s for o, s in step.items()}).items():
            slack = 1e-12 * max(1.0, abs(found[0]))
            if o in last and found[0] < last[o][0] - slack:
                step[o] = step[o] / 2  # too far
                continue
            gain = found[0] - last[o][0] if o in last else math.inf
            effects[o], last[o] = effects[o] + step[o], found
            if gain <= slack:
                done[o] = effects[o], found
                del step[o]
            else:
                step[o] = np.linalg.pinv(found[2], rcond=1e-13, hermitian=True) @ found[1]
    return done | {o: (effects[o], last[o]) for o in step}


def _with_capacity(cells: DataFrame) -> DataFrame:
    """Cells without the counties, and then the years, that have no capacity at all."""
    for key in ("county", TIME):
        some = cells.groupBy("dep_var", key).agg(F.sum("y").alias("_all")).where("_all > 0").drop("_all")
        cells = cells.join(some, ["dep_var", key], "left_semi")
    return cut_lineage(cells)


def poisson_rows(panel: DataFrame, outcomes: Iterable[str] = OUTCOMES) -> list[tuple]:
    """Rows of ``POISSON_SCHEMA``: the effect of ``shale_post`` on each outcome, in per cent.

    ``panel`` is a county-year panel; rows without a county are one county.  Rows
    with a missing or negative outcome are left out, and so are those whose expected
    capacity tends to 0 as the fit gets better, such as all rows of a county that
    never had the fuel.  ``n_obs`` counts the rest.  Where that leaves nothing to
    tell the treatment from the effects, all but ``n_obs`` is NULL.  Standard errors
    are clustered by county.
    """
    stacked = F.array(*[F.struct(F.lit(o).alias("dep_var"), F.col(o).cast("double").alias("y")) for o in outcomes])
    cells = panel.select(F.xxhash64(F.lit("county"), UNIT).alias("county"), TIME, F.col(TREATMENT).alias("x"), F.inline(stacked)).where("y >= 0 and x is not null")
    cells = _with_capacity(cells)
    years = sorted(r[TIME] for r in cells.select(TIME).distinct().collect())
    numbers = F.array_position(F.lit(years).cast("array<int>"), F.col(TIME).cast("int")) - 1 if years else F.lit(0)
    blocks = max(1, -(-cells.select("county").distinct().count() // _COUNTIES))
    # Capacities are scaled to add up to 1, so that their unit changes nothing.
    totals = {r["dep_var"]: r["y"] for r in cells.groupBy("dep_var").agg(F.sum("y").alias("y")).collect()}
    scale = F.coalesce(*[F.when(F.col("dep_var") == o, F.lit(t)) for o, t in totals.items()], F.lit(1.0))
    cells = cut_lineage(
        cells.select("dep_var", "county", F.pmod("county", F.lit(blocks)).alias("block"), numbers.cast("int").alias("year_no"), (F.col("y") / scale).alias("y"), "x")
    )
    n = len(years)
    effects = {o: np.zeros(n + 1) for o in totals}
    while True:
        found = _climb(cells, n, effects)
        if not any(sums[3] for _, sums in found.values()):
            break
        cells = cut_lineage(_without_vanished(cells, {o: e for o, (e, _) in found.items()}))
        effects = {o: e for o, (e, _) in found.items()}

    slopes, information = {}, {}
    for o, (_, sums) in found.items():
        curve = sums[2]
        own = np.linalg.pinv(curve[1:, 1:], rcond=1e-11, hermitian=True) @ curve[1:, 0]
        slopes[o], information[o] = own, curve[0, 0] - curve[0, 1:] @ own
    scores = _pass(cells, n, {o: e for o, (e, _) in found.items()}, slopes) if found else {}
    rows = []
    for o in outcomes:
        if o not in found:
            rows.append((o, 0, *[None] * 5))
            continue
        b, (_, _, curve, _, n_obs, counties, _) = float(found[o][0][0]), found[o][1]
        if not information[o] > 1e-9 * max(curve[0, 0], 1e-6):
            rows.append((o, int(n_obs), *[None] * 5))
            continue
        se = math.sqrt(counties / (counties - 1) * scores[o][6]) / float(information[o]) if counties > 1 else None
        t = b / se if se else None
        rows.append((o, int(n_obs), b, 100 * math.expm1(b), se, t, normal_two_sided(t)))
    return rows


def _without_vanished(cells: DataFrame, effects: dict[str, np.ndarray]) -> DataFrame:
    """Cells but for those whose expected capacity tends to 0."""
    table = F.create_map(*[F.lit(v) for o, e in effects.items() for v in (o, [float(x) for x in e])])[F.col("dep_var")]
    eta = F.get(table, F.lit(0)) * F.col("x") + F.get(table, F.col("year_no") + 1)
    placed = cells.withColumn("eta", eta)
    tops = placed.groupBy("dep_var", "county").agg(F.max("eta").alias("top"))
    sizes = placed.join(tops, ["dep_var", "county"]).withColumn("part", F.exp(F.col("eta") - F.col("top")))
    total = sizes.groupBy("dep_var", "county").agg(F.sum("part").alias("size"))
    return sizes.join(total, ["dep_var", "county"]).where(f"y > 0 or part / size >= {_VANISHED}").select(*cells.columns)
