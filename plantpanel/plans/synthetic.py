"""Synthetic controls: each exposed county beside a weighted mix of counties without shale.

The weights of one county minimise the squared differences before the cutoff plus
their own squares, are not negative and add up to 1.  Their number is that of the
donors, but the dual problem only has one unknown a year and one for the sum.  It is
smooth and convex, so a few Newton steps solve it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpanel.plans.estimation import TIME, UNIT
from plantpanel.plans.panels import CUTOFF_YEAR, OUTCOMES
from plantpanel.session import cut_lineage

SYNTHETIC_SCHEMA = "fips_5 string, dep_var string, year int, actual_mw double, synthetic_mw double, pre_error_mw double"


def _weights_of(used: np.ndarray, target: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """What every donor's weight would be if exactly the ``used`` ones had any; negative for those that should have none."""
    u, size, v = np.linalg.svd(donors[used], full_matrices=False)
    to_target = u @ (size / (1 + size**2) * (v @ target))
    to_all = 1 - u @ (size**2 / (1 + size**2) * u.sum(axis=0))
    constant = (1 - to_target.sum()) / to_all.sum()
    w = to_target + constant * to_all
    wanted = donors @ (target - w @ donors[used]) + constant
    wanted[used] = w
    return wanted


def mix_weights(target: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """The weights w >= 0 with sum 1 that minimise |target - w donors|^2 + |w|^2.

    ``donors`` has a row for each donor.  With r the difference that is left, a
    donor's weight is its product with r less a constant, or 0 if that is negative.
    """

    def weights(point: np.ndarray) -> np.ndarray:
        return np.maximum(0.0, donors @ point[:-1] - point[-1])

    def height(point: np.ndarray) -> float:
        return point[:-1] @ point[:-1] / 2 - target @ point[:-1] + (weights(point) ** 2).sum() / 2 + point[-1]

    point = np.append(np.zeros(len(target)), -1 / len(donors))
    level = height(point)
    for _ in range(500):
        w = weights(point)
        slope = np.append(point[:-1] - target + w @ donors, 1 - w.sum())
        used = np.column_stack([donors[w > 0], -np.ones((w > 0).sum())])
        curve = used.T @ used
        curve[np.arange(len(target)), np.arange(len(target))] += 1.0
        curve[-1, -1] += 1e-12
        step = -np.linalg.solve(curve, slope)
        size = 1.0
        while size > 1e-12 and height(point + size * step) > level + 1e-4 * size * (slope @ step):
            size /= 2
        new = point + size * step
        lower = height(new)
        if not lower < level:
            break
        point, level = new, lower
    # The steps end where rounding hides any gain.  Which donors count is known by then, and their weights solve a linear system.
    w = weights(point)
    for _ in range(100):
        used = w > 0
        wanted = _weights_of(used, target, donors)
        w = np.maximum(0.0, wanted)
        if np.array_equal(w > 0, used):
            break
    return w / w.sum()


def _wide(panel: DataFrame, years: list[int]) -> DataFrame:
    """One row for each county: its capacities by year, 0 where it has no row, and whether it has shale."""
    return panel.groupBy(UNIT).agg(
        F.max(F.coalesce(F.col("shale_raw") > 0, F.lit(False))).alias("exposed"),
        *[F.array(*[F.coalesce(F.sum(F.when(F.col(TIME) == y, F.col(o))), F.lit(0.0)) for y in years]).alias(o) for o in OUTCOMES],
    )


def synthetic_controls(panel: DataFrame, cutoff: int = CUTOFF_YEAR) -> DataFrame:
    """Actual and synthetic capacity of each exposed county and outcome from ``cutoff`` on.

    ``panel`` is a county-year panel; rows without a county are left out.  Exposed
    counties are dealt over the tasks.  All donors, one row for each county without
    shale, are sent to every task: there are at most as many as the country has
    counties.  Without donors or earlier years, what depends on them is NULL.
    """
    spark = panel.sparkSession
    panel = panel.where(F.col(UNIT).isNotNull())
    years = sorted(r[TIME] for r in panel.select(TIME).distinct().collect())
    wide = cut_lineage(_wide(panel, years))
    rows = wide.where("not exposed").orderBy(UNIT).collect()
    shared = spark.sparkContext.broadcast({o: np.array([r[o] for r in rows], float).reshape(len(rows), len(years)) for o in OUTCOMES})
    before = np.array([y < cutoff for y in years], bool)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = []
            for _, county in pdf.iterrows():
                for outcome, donors in shared.value.items():
                    actual = np.asarray(county[outcome], float)
                    mix, error = np.full(len(years), np.nan), np.nan
                    if len(donors):
                        mix = mix_weights(actual[before], donors[:, before]) @ donors
                        if before.any():
                            error = float(np.sqrt(((actual - mix)[before] ** 2).mean()))
                    found += [(county[UNIT], outcome, y, a, m, error) for y, a, m in zip(years, actual, mix) if y >= cutoff]
            yield pd.DataFrame(found, columns=[c.split()[0] for c in SYNTHETIC_SCHEMA.split(", ")])

    tasks = spark.sparkContext.defaultParallelism
    compared = wide.where("exposed").repartition(tasks, UNIT).mapInPandas(compare, SYNTHETIC_SCHEMA)
    return compared.withColumns({c: F.nanvl(c, F.lit(None)) for c in ("synthetic_mw", "pre_error_mw")})
