"""Standard errors and tests of the county-year estimates that rest on fewer assumptions than clustering.

Both start from the same table: each county's rows with the county and year effects
removed from treatment and outcome.  As the effects are removed by least squares,
the estimate and all its variants are sums over counties:

* ``spatial_errors`` lets nearby counties share shocks.  Their scores are paired by
  a grid join, so only counties within reach of each other meet.
* ``wild_bootstrap`` gives every county a random sign, thousands of times.  One
  pass over the counties adds up what all draws need.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpanel.functions.codes import zero_fill
from plantpanel.operators.fixed_effects import FixedEffectsFit, demean_two_way, stack_outcomes
from plantpanel.operators.pvalues import normal_two_sided
from plantpanel.plans.estimation import COUNTY_YEAR, TIME, TREATMENT, UNIT, summary_rows
from plantpanel.plans.panels import OUTCOMES
from plantpanel.session import cut_lineage

EARTH_RADIUS_KM = 6371.0

SPATIAL_SCHEMA = "dep_var string, cutoff_km int, coef_shale_post double, se double, t double, pval double"
BOOTSTRAP_SCHEMA = "dep_var string, coef_shale_post double, t double, pval double"

#: Counties whose sums one task adds up, and draws that it does so for.
_COUNTIES, _DRAWS = 5_000, 1_000


def demeaned_cells(panel: DataFrame) -> DataFrame:
    """(dep_var, fips_5, year, x, y): treatment and outcome without county and year effects."""
    cells = stack_outcomes(panel, OUTCOMES, UNIT, TIME, [TREATMENT])
    resid = demean_two_way(cells, UNIT, TIME, [TREATMENT, "y"], by=["dep_var"])
    return resid.withColumnsRenamed({f"{TREATMENT}_resid": "x", "y_resid": "y"})


# --------------------------------------------------------------------------
# Spatially correlated errors
# --------------------------------------------------------------------------


def county_positions(coded: DataFrame) -> DataFrame:
    """Each county's mean over the distinct positions of its coded rows, as a point on the unit sphere.

    Positions with a missing coordinate, or with 0 for both, aren't positions.
    """
    lon, lat = F.nanvl("Longitude", F.lit(None)), F.nanvl("Latitude", F.lit(None))
    placed = (
        coded.select(zero_fill("FIPS_state_county_5digit").alias(UNIT), lon.alias("lon"), lat.alias("lat"))
        .dropna()
        .where("lon != 0 or lat != 0")
        .distinct()
        .groupBy(UNIT)
        .agg(F.radians(F.avg("lon")).alias("lon"), F.radians(F.avg("lat")).alias("lat"))
    )
    return placed.select(
        UNIT, (F.cos("lat") * F.cos("lon")).alias("px"), (F.cos("lat") * F.sin("lon")).alias("py"), F.sin("lat").alias("pz")
    )


def near_pairs(points: DataFrame, reach_km: float, columns: list[str]) -> DataFrame:
    """Unordered pairs of ``points`` (px, py, pz) less than ``reach_km`` apart, with ``km`` and both sides' ``columns``.

    Space is cut into cubes as wide as the reach, so a point only meets those of its
    own and the 26 cubes around it; neither the poles nor the date line matter.
    """
    side = 2 * math.sin(min(reach_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    cube = [F.floor(F.col(p) / side) for p in ("px", "py", "pz")]
    keyed = points.withColumn("_id", F.xxhash64(UNIT)).withColumns(dict(zip(("cx", "cy", "cz"), cube)))
    steps = F.array(*[F.struct(*[F.lit(s).alias(n) for s, n in zip((i, j, k), "ijk")]) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    around = keyed.select(*[F.col(c).alias(f"{c}_2") for c in ("px", "py", "pz", "_id", *columns)], "cx", "cy", "cz", F.inline(steps))
    around = around.withColumns({c: F.col(c) + F.col(s) for c, s in zip(("cx", "cy", "cz"), "ijk")}).drop("i", "j", "k")
    chord = F.sqrt(sum((F.col(p) - F.col(f"{p}_2")) ** 2 for p in ("px", "py", "pz")))
    pairs = keyed.join(around, ["cx", "cy", "cz"]).where("_id < _id_2")
    km = 2 * EARTH_RADIUS_KM * F.asin(F.least(chord / 2, F.lit(1.0)))
    return pairs.select(km.alias("km"), *columns, *[f"{c}_2" for c in columns]).where(F.col("km") < reach_km)


def spatial_errors(cells: DataFrame, positions: DataFrame, fit: FixedEffectsFit, cutoffs_km: list[int]) -> list[tuple]:
    """Rows of ``SPATIAL_SCHEMA``: the estimates of ``fit`` with errors that are correlated up to each cutoff.

    The correlation of two counties falls in proportion to their distance and ends
    at the cutoff.  A county without a position, and the pooled rows without a
    county, are correlated with themselves only.  ``cells`` are ``demeaned_cells``.
    """
    coefs = {r[0]: r[1] for r in summary_rows(fit, COUNTY_YEAR)}
    names = {o: f"u{i}" for i, o in enumerate(OUTCOMES)}
    score = F.coalesce(*[F.when(F.col("dep_var") == o, F.lit(float(coefs[o] or 0.0))) for o in OUTCOMES])
    u = F.col("x") * (F.col("y") - score * F.col("x"))
    scores = cut_lineage(
        cells.groupBy(UNIT).agg(
            *[F.coalesce(F.sum(F.when(F.col("dep_var") == o, u)), F.lit(0.0)).alias(n) for o, n in names.items()],
            *[F.coalesce(F.sum(F.when(F.col("dep_var") == o, F.col("x") ** 2)), F.lit(0.0)).alias(f"s{n}") for o, n in names.items()],
        )
    )
    own = scores.agg(*[F.sum(F.col(n) ** 2).alias(n) for n in names.values()], *[F.sum(f"s{n}").alias(f"s{n}") for n in names.values()]).first()
    pairs = near_pairs(scores.join(positions, UNIT), max(cutoffs_km), list(names.values()))
    shared = pairs.agg(
        *[
            F.sum(F.greatest(1 - F.col("km") / c, F.lit(0.0)) * F.col(n) * F.col(f"{n}_2")).alias(f"{n}_{c}")
            for n in names.values()
            for c in cutoffs_km
        ]
    ).first()
    rows = []
    for outcome, n in names.items():
        for cutoff in cutoffs_km:
            coef = coefs[outcome]
            square = own[n] + 2 * (shared[f"{n}_{cutoff}"] or 0.0)
            se = math.sqrt(square) / own[f"s{n}"] if coef is not None and square > 0 else None
            t = coef / se if se else None
            rows.append((outcome, cutoff, coef, se, t, normal_two_sided(t)))
    return rows


# --------------------------------------------------------------------------
# Wild cluster bootstrap
# --------------------------------------------------------------------------


def _signs(counties: np.ndarray, first: int, n: int) -> np.ndarray:
    """A sign for each county and draw, from a hash of both; draw 0 leaves all as they are."""
    with np.errstate(over="ignore"):
        x = counties.astype(np.uint64)[:, None] + np.arange(first, first + n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
            x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    signs = 1.0 - 2.0 * (x >> np.uint64(63))
    signs[:, np.arange(first, first + n) == 0] = 1.0
    return signs


def _draw_sums(years: list[int], draws: int):
    """Sums over one block of counties, for each chunk of draws.

    With x and r the demeaned treatment and outcome of a county, a = x.r and
    z = (x by year, x.x), a draw needs the sums of s r, s a and s a z, and all draws
    those of a a, z z' and the year effects' normal equations.
    """

    def sums(pdf: pd.DataFrame) -> pd.DataFrame:
        unit, counties = pd.factorize(pdf["county"])
        year = np.searchsorted(years, pdf["year"])
        x, r, n = (np.zeros((len(counties), len(years))) for _ in range(3))
        for table, values in (x, pdf["x"]), (r, pdf["y"]), (n, 1.0):
            np.add.at(table, (unit, year), values)
        a, z = (x * r).sum(axis=1), np.column_stack([x, (x * x).sum(axis=1)])
        system = np.diag(n.sum(axis=0)) - (n / n.sum(axis=1)[:, None]).T @ n
        fixed = np.concatenate([[(a * a).sum()], (z.T @ z).ravel(), system.ravel()])
        each = np.column_stack([r, a, a[:, None] * z])
        chunks = range(0, draws + 1, _DRAWS)
        drawn = [(_signs(np.asarray(counties), c, min(_DRAWS, draws + 1 - c)).T @ each).ravel() for c in chunks]
        # Every chunk holds the sums without signs, to which its draws are compared.
        plain = each.sum(axis=0)
        return pd.DataFrame({"dep_var": pdf["dep_var"].iloc[0], "chunk": list(chunks), "fixed": [fixed] * len(drawn), "plain": [plain] * len(drawn), "drawn": drawn})

    return sums


def _share_beyond(n_years: int):
    """How many of a chunk's draws have a t statistic as far from 0 as the estimate's."""

    def share(pdf: pd.DataFrame) -> pd.DataFrame:
        fixed, plain, drawn = (np.sum(np.stack(pdf[c]), axis=0) for c in ("fixed", "plain", "drawn"))
        k = n_years + 1
        aa, zz, system = fixed[0], fixed[1 : 1 + k * k].reshape(k, k), fixed[1 + k * k :].reshape(n_years, n_years)
        sums = np.vstack([plain, drawn.reshape(-1, len(plain))])
        effects = sums[:, :n_years] @ np.linalg.pinv(system, rcond=1e-11, hermitian=True)
        coef = sums[:, n_years] / np.trace(zz[:n_years, :n_years])
        v = np.column_stack([effects, coef])
        squares = aa - 2 * (v * sums[:, k:]).sum(axis=1) + ((v @ zz) * v).sum(axis=1)
        t = np.abs(coef) / np.sqrt(np.maximum(squares, 1e-14 * aa))
        beyond = t[1:] >= t[0] * (1 - 1e-7)
        if pdf["chunk"].iloc[0] == 0:  # its first draw has no signs
            beyond = beyond[1:]
        return pd.DataFrame({"dep_var": [pdf["dep_var"].iloc[0]], "beyond": [int(beyond.sum())], "draws": [len(beyond)]})

    return share


def wild_bootstrap(cells: DataFrame, fit: FixedEffectsFit, draws: int = 19_999) -> list[tuple]:
    """Rows of ``BOOTSTRAP_SCHEMA``: the estimates of ``fit`` with p-values of the wild cluster bootstrap.

    The null hypothesis is imposed.  A county's sign in a draw is a hash of the two,
    so reruns agree and neither row order nor partitioning matters.  ``cells`` are
    ``demeaned_cells``.  The sums of a draw are as long as two panels' years.
    """
    years = sorted(r[TIME] for r in cells.select(TIME).distinct().collect())
    counties = cells.select("dep_var", F.xxhash64(F.lit("county"), UNIT).alias("county"), TIME, "x", "y")
    n_counties = counties.select("county").distinct().count()
    blocks = F.pmod("county", F.lit(max(1, -(-n_counties // _COUNTIES))))
    sums = counties.groupBy("dep_var", blocks.alias("_block")).applyInPandas(
        _draw_sums(years, draws), "dep_var string, chunk int, fixed array<double>, plain array<double>, drawn array<double>"
    )
    shares = sums.groupBy("dep_var", "chunk").applyInPandas(_share_beyond(len(years)), "dep_var string, beyond long, draws long")
    pvalues = {r["dep_var"]: r["p"] for r in shares.groupBy("dep_var").agg((F.sum("beyond") / F.sum("draws")).alias("p")).collect()}
    return [(o, coef, t, None if t is None else pvalues[o]) for o, coef, _, t, _ in summary_rows(fit, COUNTY_YEAR)]
