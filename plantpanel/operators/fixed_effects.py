"""Two-way fixed-effects least squares with one-way cluster-robust errors, as Spark aggregations.

Model, per group of ``by`` (typically one group per outcome)::

    y = x'b + unit effect + time effect + e,  clustered by unit

Rows that share unit, period and regressors enter every formula only by their
number, their mean outcome and the squared deviations from it.  One aggregation
reduces the data to these cells; all later steps read the cells.

Both effects are removed exactly, without iteration (Frisch-Waugh-Lovell).  The
dimension with fewer values (here called periods) gives the equations, the other
(units) is eliminated:

1. Units are dealt to blocks; for each block one task adds up its share of the
   T x T matrix ``A[t,u] = 1(t=u) n_t - sum_g n_gt n_gu / n_g`` and right-hand
   sides ``r[t] = S_t - sum_g n_gt m_g`` as a dense matrix product, never pairs
   of rows, and a grouped sum adds the blocks.  The driver solves ``A gamma = r``
   by least squares.
2. Unit effects ``alpha_g = m_g - sum_t n_gt gamma_t / n_g`` and residuals
   ``z - alpha_g - gamma_t`` are computed back in Spark.
3. One aggregation gives X'X and X'y of the residualised variables; a second,
   grouped by cluster, gives cluster scores, and sums of their outer products.

The driver sees k x k matrices and one square matrix of the smaller dimension;
everything else stays distributed.  Results are invariant to row order and
partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpanel.operators.joins import broadcast_max_rows, join_on_columns
from plantpanel.operators.pvalues import normal_two_sided, student_t_two_sided
from plantpanel.session import cut_lineage

COLLINEARITY_TOL = 1e-9

_ALL = "__all"
# Numbers in the dense matrix of one block of units.
_BLOCK_NUMBERS = 1 << 22


class EmptySampleError(ValueError):
    """The estimation sample has no rows."""


# --------------------------------------------------------------------------
# Sample preparation
# --------------------------------------------------------------------------


def outcome_sums(outcomes: Sequence[str]) -> list[Column]:
    """Aggregates with all that a fit needs of each outcome: its rows, mean and squared deviations."""
    sums = []
    for o in outcomes:
        y = F.col(o).cast("double")
        rows = F.count(y)
        sums += [rows.alias(f"{o}_rows"), F.avg(y).alias(f"{o}_mean"), (rows * F.var_pop(y)).alias(f"{o}_ss")]
    return sums


def stack_sums(
    groups: DataFrame,
    outcomes: Sequence[str],
    unit: str,
    time: str,
    regressors: Sequence[str],
    label: str = "dep_var",
) -> DataFrame:
    """Cells of each outcome, from rows grouped to at least ``unit, time, regressors``.

    ``groups`` holds the ``outcome_sums``.  Returns ``label, unit, time, n_rows, y,
    y_ss, regressors``: the rows, their mean outcome and its squared deviations.
    Rows missing the outcome, a regressor or the time are left out per outcome, so
    each has its own complete-case sample.  A NULL unit is a group of its own.
    """
    per_outcome = F.array(
        *[
            F.struct(
                F.lit(o).alias(label),
                F.col(f"{o}_rows").alias("n_rows"),
                F.col(f"{o}_mean").alias("y"),
                F.col(f"{o}_ss").alias("y_ss"),
            )
            for o in outcomes
        ]
    )
    stacked = groups.dropna(subset=[time, *regressors]).select(unit, time, *regressors, F.inline(per_outcome))
    return stacked.where("n_rows > 0").select(label, unit, time, "n_rows", "y", "y_ss", *regressors)


def stack_outcomes(
    df: DataFrame,
    outcomes: Sequence[str],
    unit: str,
    time: str,
    regressors: Sequence[str],
    label: str = "dep_var",
) -> DataFrame:
    """The cells of ``stack_sums`` from plain rows, in one aggregation for all outcomes."""
    keys = [F.col(unit), F.col(time), *[F.col(x).cast("double").alias(x) for x in regressors]]
    return stack_sums(df.groupBy(*keys).agg(*outcome_sums(outcomes)), outcomes, unit, time, regressors, label)


# --------------------------------------------------------------------------
# Exact removal of unit and period effects
# --------------------------------------------------------------------------


@dataclass
class TwoWayEffects:
    """Unit and period effects of ``m`` variables, per ``by`` group."""

    by: list[str]
    n_vars: int
    solved: str  # the dimension with fewer values, _t or _u
    other: str
    gamma: DataFrame  # by, solved, _g0.._g{m-1}
    alpha: DataFrame  # by, other, _a0.._a{m-1}
    n_units: dict  # by-key tuple -> number of units
    n_periods: dict  # by-key tuple -> number of periods


def _prepared(df: DataFrame, by: Sequence[str], unit: str, time: str, variables: Sequence[str], *more: Column):
    by = list(by)
    cols = [F.col(b) for b in by]
    if not by:
        cols = [F.lit(0).alias(_ALL)]
        by = [_ALL]
    out = df.select(
        *cols,
        F.col(unit).alias("_u"),
        F.col(time).alias("_t"),
        *[F.col(v).cast("double").alias(f"_v{i}") for i, v in enumerate(variables)],
        *more,
    )
    return out, by


def _key(row, by) -> tuple:
    return tuple(row[b] for b in by)


def value_counts(rows: DataFrame, by: Sequence[str], columns: Sequence[str]) -> list[dict]:
    """For each column the number of its values, NULL being one, by group key."""
    found = rows.groupBy(*by).agg(
        *[(F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).alias(f"_n{i}") for i, c in enumerate(columns)]
    ).collect()
    return [{_key(r, by): int(r[f"_n{i}"]) for r in found} for i in range(len(columns))]


def _partial_system(by: list[str], m: int, solved: str, other: str):
    """One block's share of the normal equations, as rows ``by, i, j, k, v``.

    ``j`` is set for entries of the matrix, ``k`` for those of right-hand side k.
    """

    def partial(pdf: pd.DataFrame) -> pd.DataFrame:
        units, unit_values = pd.factorize(pdf[other], use_na_sentinel=False)
        codes, values = pd.factorize(pdf[solved], use_na_sentinel=False)
        n = pdf["_n"].to_numpy("float64")
        s = pdf[[f"_s{i}" for i in range(m)]].to_numpy("float64")
        w = np.zeros((len(unit_values), len(values)))
        np.add.at(w, (units, codes), n)
        sums = np.zeros((len(unit_values), m))
        np.add.at(sums, units, s)
        share = (w / w.sum(axis=1)[:, None]).T
        right = -share @ sums
        np.add.at(right, codes, s)
        size = len(values)
        values = pd.Series(values, dtype=pdf[solved].dtype)
        at = np.arange(size)
        matrix = pd.DataFrame(
            {
                "i": values.take(np.repeat(at, size)).array,
                "j": values.take(np.tile(at, size)).array,
                "k": -1,
                "v": (np.diag(w.sum(axis=0)) - share @ w).ravel(),
            }
        )
        sides = pd.DataFrame(
            {
                "i": values.take(np.repeat(at, m)).array,
                "j": values.take(np.repeat(at, m)).array,
                "k": np.tile(np.arange(m), size),
                "v": right.ravel(),
            }
        )
        out = pd.concat([matrix, sides], ignore_index=True)
        for b in by:
            out[b] = pdf[b].iloc[0]
        return out[[*by, "i", "j", "k", "v"]]

    return partial


def two_way_effects(sample: DataFrame, by: list[str], m: int) -> TwoWayEffects:
    """Solve for unit and period effects of ``_v0.._v{m-1}`` in a written sample with weights ``_w``."""
    spark = sample.sparkSession
    n_units, n_periods = value_counts(sample, by, ["_u", "_t"])
    most_units, most_periods = max(n_units.values(), default=0), max(n_periods.values(), default=0)
    solved, other = ("_t", "_u") if most_periods <= most_units else ("_u", "_t")
    size = max(1, min(most_units, most_periods))
    blocks = math.ceil(max(most_units, most_periods) / max(size, _BLOCK_NUMBERS // size)) or 1

    cells = sample.groupBy(*by, "_u", "_t").agg(
        F.sum("_w").alias("_n"), *[F.sum(F.col("_w") * F.col(f"_v{i}")).alias(f"_s{i}") for i in range(m)]
    )
    fields = [sample.schema[b] for b in by]
    value_type = sample.schema[solved].dataType
    system_schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in fields]
        + [T.StructField("i", value_type), T.StructField("j", value_type)]
        + [T.StructField("k", T.IntegerType()), T.StructField("v", T.DoubleType())]
    )
    system = (
        cells.groupBy(*by, F.pmod(F.xxhash64(other), F.lit(blocks)).alias("_block"))
        .applyInPandas(_partial_system(by, m, solved, other), system_schema)
        .groupBy(*by, "i", "j", "k")
        .agg(F.sum("v").alias("v"))
        .toArrow()
        .to_pandas(integer_object_nulls=True)
    )

    gamma_rows = []
    for _, part in system.groupby(by, dropna=False, sort=False):
        key = tuple(None if pd.isna(x) else x for x in part[by].astype(object).iloc[0])
        codes, values = pd.factorize(pd.concat([part["i"], part["j"]]), use_na_sentinel=False)
        rows, columns = np.split(codes, 2)
        k, v = part["k"].to_numpy(), part["v"].to_numpy()
        matrix, right = np.zeros((len(values), len(values))), np.zeros((len(values), m))
        inner = k < 0
        matrix[rows[inner], columns[inner]] = v[inner]
        right[rows[~inner], k[~inner]] = v[~inner]
        effects = np.linalg.lstsq(matrix, right, rcond=1e-11)[0]
        gamma_rows += [
            (*key, None if pd.isna(x) else x, *e) for x, e in zip(pd.Series(values).astype(object), effects.tolist())
        ]
    gamma_schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in fields]
        + [T.StructField(solved, value_type)]
        + [T.StructField(f"_g{i}", T.DoubleType()) for i in range(m)]
    )
    gamma = spark.createDataFrame(gamma_rows, gamma_schema)

    with_gamma = join_on_columns(sample, gamma, [*by, solved], null_safe=[*by, solved], broadcast="always")
    alpha = with_gamma.groupBy(*by, other).agg(
        *[
            (F.sum(F.col("_w") * (F.col(f"_v{i}") - F.col(f"_g{i}"))) / F.sum("_w")).alias(f"_a{i}")
            for i in range(m)
        ]
    )
    return TwoWayEffects(by, m, solved, other, gamma, alpha, n_units, n_periods)


def residualize(sample: DataFrame, eff: TwoWayEffects) -> DataFrame:
    """Add ``_r{i} = _v{i} - alpha(unit) - gamma(period)`` to a prepared sample."""
    by = eff.by
    # The effects' numbers are known, so no job checks them.
    rows = sum((eff.n_units if eff.other == "_u" else eff.n_periods).values())
    small = rows <= broadcast_max_rows(sample)
    joined = join_on_columns(
        sample, eff.alpha, [*by, eff.other], null_safe=[*by, eff.other], broadcast="always" if small else None
    )
    joined = join_on_columns(joined, eff.gamma, [*by, eff.solved], null_safe=[*by, eff.solved], broadcast="always")
    return joined.select(
        *sample.columns,
        *[
            (F.col(f"_v{i}") - F.col(f"_a{i}") - F.col(f"_g{i}")).alias(f"_r{i}")
            for i in range(eff.n_vars)
        ],
    )


def demean_two_way(
    df: DataFrame,
    unit: str,
    time: str,
    variables: Sequence[str],
    by: Sequence[str] = (),
    suffix: str = "_resid",
) -> DataFrame:
    """Residuals of each variable after removing unit and period effects exactly.

    Returns ``by, unit, time`` and ``<variable><suffix>`` per input row.  Works
    on unbalanced panels with any number of rows per cell; rows with a NULL
    variable are not expected (filter first).
    """
    prepared, keys = _prepared(df, by, unit, time, variables, F.lit(1.0).alias("_w"))
    prepared = cut_lineage(prepared)
    eff = two_way_effects(prepared, keys, len(variables))
    resid = residualize(prepared, eff)
    out = [F.col(b) for b in by] + [F.col("_u").alias(unit), F.col("_t").alias(time)]
    out += [F.col(f"_r{i}").alias(f"{v}{suffix}") for i, v in enumerate(variables)]
    return resid.select(*out)


# --------------------------------------------------------------------------
# Estimation
# --------------------------------------------------------------------------


@dataclass
class TermResult:
    term: str
    omitted: bool
    determined: bool = True  # the data admit only one value of the coefficient
    coef: float | None = None
    se_uncorrected: float | None = None
    se_dummy: float | None = None
    se_nested: float | None = None


@dataclass
class GroupFit:
    key: tuple
    n_obs: int
    n_clusters: int
    n_years: int
    k_requested: int
    terms: list[TermResult] = field(default_factory=list)
    r2: float | None = None
    constant: float | None = None
    constant_se_uncorrected: float | None = None
    factor_dummy: float | None = None
    factor_nested: float | None = None

    @property
    def k_kept(self) -> int:
        return sum(not t.omitted for t in self.terms)

    def factor(self, dof: str) -> float | None:
        return self.factor_dummy if dof == "dummy" else self.factor_nested

    def se(self, term: TermResult, dof: str) -> float | None:
        return term.se_dummy if dof == "dummy" else term.se_nested

    def constant_se(self, dof: str) -> float | None:
        f = self.factor(dof)
        if f is None or self.constant_se_uncorrected is None:
            return None
        return self.constant_se_uncorrected * math.sqrt(f)

    def pvalue(self, t_stat: float | None, dist: str) -> float | None:
        if t_stat is None:
            return None
        if dist == "normal":
            return normal_two_sided(t_stat)
        return student_t_two_sided(t_stat, self.n_clusters - 1)


@dataclass
class FixedEffectsFit:
    by: list[str]
    regressors: list[str]
    groups: list[GroupFit]


def _small_sample_factor(n: int, g: int, k: int) -> float | None:
    if g < 2 or n <= k:
        return None
    return (g / (g - 1.0)) * ((n - 1.0) / (n - k))


def _kept_terms(gram: np.ndarray, centred: np.ndarray) -> list[bool]:
    """Sequential pivot test in term order: drop a term the effects or earlier terms absorb."""
    kept: list[int] = []
    flags = []
    for j in range(gram.shape[0]):
        total = centred[j]
        if not (total > 0):
            flags.append(False)
            continue
        rss = gram[j, j]
        if kept:
            sub = gram[np.ix_(kept, kept)]
            cross = gram[kept, j]
            rss = gram[j, j] - cross @ np.linalg.solve(sub, cross)
        ok = rss > COLLINEARITY_TOL * total
        flags.append(bool(ok))
        if ok:
            kept.append(j)
    return flags


def _determined_terms(gram: np.ndarray, centred: np.ndarray) -> list[bool]:
    """Terms whose coefficient is the same in every least-squares solution.

    A term is undetermined if some combination of terms that includes it is
    absorbed by the effects, whichever of those terms a fit would leave out.
    """
    varies = centred > 0
    scale = np.where(varies, 1.0 / np.sqrt(np.where(varies, centred, 1.0)), 0.0)
    values, vectors = np.linalg.eigh(gram * np.outer(scale, scale))
    absorbed = vectors[:, values <= COLLINEARITY_TOL]
    return list(varies & ((absorbed**2).sum(axis=1) < 1e-6))


def fit_two_way(
    df: DataFrame,
    *,
    y: str,
    regressors: Sequence[str],
    unit: str,
    time: str,
    by: Sequence[str] = (),
    expected_groups: Sequence[tuple] | None = None,
) -> FixedEffectsFit:
    """Least squares of ``y`` on ``regressors`` with unit and time effects, per ``by`` group.

    ``df`` holds cells as ``stack_outcomes`` gives them: ``n_rows`` rows with mean
    outcome ``y`` and squared deviations ``y_ss``.  Cells may repeat.

    ``expected_groups`` lists the ``by`` values that must each have a
    non-empty sample; a missing one fails the fit rather than dropping out.

    Standard errors are clustered by ``unit`` and
    reported uncorrected and with both small-sample factors
    ``G/(G-1) (N-1)/(N-K)``: ``dummy`` counts every design column
    (``K = G + T - 1 + requested terms``), ``nested`` counts kept terms and
    periods only (``K = kept + T``), since unit effects nest in the clusters.
    """
    regressors = list(regressors)
    k = len(regressors)
    m = k + 1
    spark = df.sparkSession
    weights = F.col("n_rows").cast("double").alias("_w"), F.col("y_ss").alias("_ss")
    sample, keys = _prepared(df, by, unit, time, [y, *regressors], *weights)
    sample = cut_lineage(sample)
    eff = two_way_effects(sample, keys, m)
    resid = residualize(sample, eff).persist()
    try:
        w = F.col("_w")
        moments = [F.sum(w).alias("_N"), F.sum("_ss").alias("_within")]
        moments += [F.sum(w * F.col(f"_v{i}")).alias(f"_sv{i}") for i in range(m)]
        moments += [F.sum(w * F.col(f"_v{i}") * F.col(f"_v{i}")).alias(f"_svv{i}") for i in range(m)]
        moments += [
            F.sum(w * F.col(f"_r{i}") * F.col(f"_r{j}")).alias(f"_rr{i}_{j}")
            for i in range(m)
            for j in range(i, m)
        ]
        moment_rows = {_key(r, keys): r for r in resid.groupBy(*keys).agg(*moments).collect()}
        if not moment_rows:
            raise EmptySampleError("the estimation sample is empty")
        missing = [g for g in (expected_groups or []) if tuple(g) not in moment_rows]
        if missing:
            raise EmptySampleError(f"empty estimation sample for {missing}")

        fits: dict[tuple, GroupFit] = {}
        coef_rows = []
        for key, r in moment_rows.items():
            n = int(r["_N"])
            rr = np.zeros((m, m))
            for i in range(m):
                for j in range(i, m):
                    rr[i, j] = rr[j, i] = float(r[f"_rr{i}_{j}"])
            mean = np.array([float(r[f"_sv{i}"]) / n for i in range(m)])
            centred = np.array([float(r[f"_svv{i}"]) - n * mean[i] ** 2 for i in range(m)])
            # Deviations within cells add to the outcome's squares alone.
            centred[0] += float(r["_within"])
            gram = rr[1:, 1:]
            flags = _kept_terms(gram, centred[1:]) if k else []
            determined = _determined_terms(gram, centred[1:]) if k else []
            kept = [j for j in range(k) if flags[j]]
            b = np.zeros(k)
            if kept:
                b[kept] = np.linalg.solve(gram[np.ix_(kept, kept)], rr[1:, 0][kept])
            fit = GroupFit(
                key=key,
                n_obs=n,
                n_clusters=eff.n_units[key],
                n_years=eff.n_periods[key],
                k_requested=k,
                terms=[
                    TermResult(
                        term=regressors[j],
                        omitted=not flags[j],
                        determined=bool(determined[j]),
                        coef=float(b[j]) if flags[j] else None,
                    )
                    for j in range(k)
                ],
            )
            fit._gram, fit._kept, fit._b, fit._mean = gram, kept, b, mean  # type: ignore[attr-defined]
            tss = centred[0]
            fits[key] = fit
            fit._tss = tss  # type: ignore[attr-defined]
            coef_rows.append((*key, *[float(x) for x in b]))

        coef_schema = T.StructType(
            [T.StructField(b_, sample.schema[b_].dataType, True) for b_ in keys]
            + [T.StructField(f"_b{j}", T.DoubleType(), True) for j in range(k)]
        )
        coefs = spark.createDataFrame(coef_rows, coef_schema)
        with_b = join_on_columns(resid, coefs, keys, null_safe=keys, broadcast="always")
        e = F.col("_r0")
        for j in range(k):
            e = e - F.col(f"_b{j}") * F.col(f"_r{j + 1}")
        with_e = with_b.withColumn("_e", e)
        per_cluster = with_e.groupBy(*keys, "_u").agg(
            *[F.sum(w * F.col(f"_r{j + 1}") * F.col("_e")).alias(f"_u{j}") for j in range(k)],
            F.sum(w * F.col("_e")).alias("_E"),
            F.sum(w * F.col("_e") * F.col("_e") + F.col("_ss")).alias("_ee"),
        )
        score_aggs = [F.sum("_ee").alias("_sse")]
        score_aggs += [
            F.sum(F.col(f"_u{i}") * F.col(f"_u{j}")).alias(f"_uu{i}_{j}")
            for i in range(k)
            for j in range(i, k)
        ]
        score_aggs += [F.sum(F.col(f"_u{i}") * F.col("_E")).alias(f"_uE{i}") for i in range(k)]
        score_aggs += [F.sum(F.col("_E") * F.col("_E")).alias("_EE")]
        score_rows = {_key(r, keys): r for r in per_cluster.groupBy(*keys).agg(*score_aggs).collect()}
    finally:
        resid.unpersist()

    for key, fit in fits.items():
        s = score_rows[key]
        n, g, t_count = fit.n_obs, fit.n_clusters, fit.n_years
        sse = float(s["_sse"])
        fit.r2 = (1.0 - sse / fit._tss) if fit._tss > 0 else None  # type: ignore[attr-defined]
        kept, gram, b, mean = fit._kept, fit._gram, fit._b, fit._mean  # type: ignore[attr-defined]
        xbar = mean[1:]
        fit.constant = float(mean[0] - xbar[kept] @ b[kept]) if kept else float(mean[0])
        fit.factor_dummy = _small_sample_factor(n, g, g + t_count - 1 + fit.k_requested)
        fit.factor_nested = _small_sample_factor(n, g, len(kept) + t_count)

        uu = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                uu[i, j] = uu[j, i] = float(s[f"_uu{i}_{j}"] or 0.0)
        ue = np.array([float(s[f"_uE{i}"] or 0.0) for i in range(k)])
        ee = float(s["_EE"] or 0.0)

        if kept:
            bread = np.linalg.inv(gram[np.ix_(kept, kept)])
            meat = uu[np.ix_(kept, kept)]
            v0 = bread @ meat @ bread
            for pos, j in enumerate(kept):
                var = max(v0[pos, pos], 0.0)
                term = fit.terms[j]
                term.se_uncorrected = math.sqrt(var)
                term.se_dummy = math.sqrt(var * fit.factor_dummy) if fit.factor_dummy else None
                term.se_nested = math.sqrt(var * fit.factor_nested) if fit.factor_nested else None
            # Constant: regressors (x~ + xbar, 1) with the same residuals.
            kk = len(kept)
            xk = xbar[kept]
            bread_c = np.zeros((kk + 1, kk + 1))
            bread_c[:kk, :kk] = gram[np.ix_(kept, kept)] + n * np.outer(xk, xk)
            bread_c[:kk, kk] = bread_c[kk, :kk] = n * xk
            bread_c[kk, kk] = n
            meat_c = np.zeros((kk + 1, kk + 1))
            uek = ue[kept]
            meat_c[:kk, :kk] = meat + np.outer(xk, uek) + np.outer(uek, xk) + ee * np.outer(xk, xk)
            meat_c[:kk, kk] = meat_c[kk, :kk] = uek + xk * ee
            meat_c[kk, kk] = ee
            inv_c = np.linalg.inv(bread_c)
            vc = inv_c @ meat_c @ inv_c
            fit.constant_se_uncorrected = math.sqrt(max(vc[kk, kk], 0.0))
        else:
            fit.constant_se_uncorrected = math.sqrt(ee) / n if n else None

    ordered = [fits[k_] for k_ in sorted(fits, key=lambda t: tuple("" if v is None else str(v) for v in t))]
    return FixedEffectsFit(by=list(by), regressors=regressors, groups=ordered)
