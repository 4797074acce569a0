"""Left lookup joins with NULL-safe keys, match markers and key validation.

Every join in the study is a left outer equi-join of a large fact table to a
lookup table.  Physical strategy:

* A lookup side whose row count is proven to be under a bound (a bounded
  ``limit(n + 1).count()`` check) is broadcast, so the fact side never
  shuffles and hot fact keys (a pseudo-plant holding a tenth of all rows, or
  NULL keys) cost nothing extra.
* Beyond the bound the join is a shuffle join.  Left keys holding very many
  rows are split off first and joined against a broadcast of their few right
  rows; adaptive query execution splits whatever skew remains.

NULL-safe keys use ``<=>``, which Spark still plans as a hash or sort-merge
equi-join (NULL keys hash to one value), so they stay cheap.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpanel.session import cut_lineage

# Lookup tables with at most this many rows are broadcast.  Lookups here are
# directories and crosswalks whose rows are a few hundred bytes, so the bound
# keeps a broadcast well under a hundred megabytes.
DEFAULT_BROADCAST_MAX_ROWS = 200_000
BROADCAST_CONF = "plantpanel.broadcast.maxRows"

# When a lookup is too large to broadcast, left keys holding at least this many
# rows are joined separately against a broadcast of their few right rows, so no
# single shuffle task receives a hot key (a pseudo-plant, NULL codes).
DEFAULT_HOT_KEY_ROWS = 5_000_000
HOT_KEY_CONF = "plantpanel.join.hotKeyRows"


def broadcast_max_rows(df: DataFrame) -> int:
    """Row bound for broadcasting, from the session setting or the default."""
    value = df.sparkSession.conf.get(BROADCAST_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_MAX_ROWS


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only if it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large; a large table is returned unhinted and the
    join falls back to a shuffle join.
    """
    bound = broadcast_max_rows(df) if max_rows is None else max_rows
    n = df.limit(bound + 1).count()
    return F.broadcast(df) if n <= bound else df


def _hot_key_rows(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(HOT_KEY_CONF, None)
    return int(value) if value else DEFAULT_HOT_KEY_ROWS


def _as_pairs(keys: Iterable[str | tuple[str, str]]) -> list[tuple[str, str]]:
    return [(k, k) if isinstance(k, str) else (k[0], k[1]) for k in keys]


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str | tuple[str, str]],
    *,
    null_safe: Iterable[str] | bool = False,
    marker: str | None = None,
    keep_right_keys: bool = False,
    suffix: str = "_loc",
    how: str = "left",
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Join ``right`` onto ``left`` by equal keys and return left columns then right columns.

    ``keys`` holds names present on both sides or ``(left_name, right_name)``
    pairs.  Keys named in ``null_safe`` (left names; ``True`` for all) match
    NULL to NULL.  ``marker`` adds a boolean column that is true exactly on
    rows paired with a right row, so a match is never inferred from payload
    columns that may themselves be NULL.  Right key columns are dropped unless
    ``keep_right_keys``; duplicate right rows multiply left rows, as a join does.
    A right column whose name equals a left column's, case ignored, gets
    ``suffix`` appended, so the output never holds two names Spark would
    confuse.
    """
    pairs = _as_pairs(keys)
    if null_safe is True:
        safe = {lk for lk, _ in pairs}
    elif null_safe is False:
        safe = set()
    else:
        safe = set(null_safe)

    tmp = [f"__rk{i}" for i in range(len(pairs))]
    right_payload = [c for c in right.columns if keep_right_keys or c not in {rk for _, rk in pairs}]
    taken = {c.lower() for c in left.columns}
    r = right.select(
        *[F.col(rk).alias(t) for (_, rk), t in zip(pairs, tmp)],
        *[F.col(c).alias(c + suffix if c.lower() in taken else c) for c in right_payload],
        *([F.lit(True).alias(marker)] if marker else []),
    )
    bound = broadcast_max_rows(right) if max_broadcast_rows is None else max_broadcast_rows
    small = right.limit(bound + 1).count() <= bound

    def join(lhs: DataFrame, rhs: DataFrame) -> DataFrame:
        cond = [
            lhs[lk].eqNullSafe(rhs[t]) if lk in safe else lhs[lk] == rhs[t]
            for (lk, _), t in zip(pairs, tmp)
        ]
        return lhs.join(rhs, on=cond, how=how).drop(*[rhs[t] for t in tmp])

    if small:
        out = join(left, F.broadcast(r))
    else:
        out = _split_hot_keys(left, r, pairs, tmp, safe, join, bound)
    if marker:
        out = out.withColumn(marker, F.coalesce(F.col(marker), F.lit(False)))
    return out


def _split_hot_keys(left, r, pairs, tmp, safe, join, bound) -> DataFrame:
    """Shuffle join with hot left keys split off and joined against a broadcast.

    One aggregation over the left key columns (partial, map-side) finds the keys
    holding at least the hot-key threshold of rows, however many there are.
    Rows are told apart by a join with that short table; the right rows of hot keys
    are broadcast after the usual size check.  Every other row takes the
    shuffle join, where adaptive execution still splits any remaining skew.
    """
    if left.isStreaming:
        # A stream's keys are unknown ahead of time; adaptive execution handles its skew.
        return join(left, r)
    left_keys = [lk for lk, _ in pairs]
    marks = [f"__hk{i}" for i in range(len(pairs))]
    hot = cut_lineage(
        left.groupBy(*[F.col(k).alias(h) for k, h in zip(left_keys, marks)])
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= _hot_key_rows(left))
        .drop("_n")
    )
    if hot.isEmpty():
        return join(left, r)
    hot = bounded_broadcast(hot, bound)

    def part(df: DataFrame, keys: list[str], how: str) -> DataFrame:
        return df.join(hot, [df[k].eqNullSafe(hot[h]) for k, h in zip(keys, marks)], how)

    hot_right = bounded_broadcast(part(r, tmp, "left_semi"), bound)
    cold = join(part(left, left_keys, "left_anti"), r)
    return cold.unionByName(join(part(left, left_keys, "left_semi"), hot_right))


def anti_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str | tuple[str, str]],
    *,
    null_safe: Iterable[str] | bool = False,
) -> DataFrame:
    """Rows of ``left`` with no partner in ``right`` (a left anti join)."""
    pairs = _as_pairs(keys)
    safe = {lk for lk, _ in pairs} if null_safe is True else set(null_safe or [])
    tmp = [f"__rk{i}" for i in range(len(pairs))]
    r = bounded_broadcast(right.select(*[F.col(rk).alias(t) for (_, rk), t in zip(pairs, tmp)]))
    cond = [
        left[lk].eqNullSafe(r[t]) if lk in safe else left[lk] == r[t]
        for (lk, _), t in zip(pairs, tmp)
    ]
    return left.join(r, on=cond, how="left_anti")


class DuplicateKeyError(ValueError):
    """A lookup that must be unique on its key holds a key more than once."""


def key_repeats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys (NULL counting as a value) held by two or more rows, with ``n_rows``."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def assert_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "lookup") -> None:
    """Fail, naming the first repeated keys, if ``df`` is not unique on ``keys``.

    Runs one aggregation job that returns at most five rows.  Every row counts,
    referenced by a fact or not, and a NULL key is a value like any other.
    """
    bad = key_repeats(df, keys).limit(5).collect()
    if bad:
        shown = "; ".join(
            "(" + ", ".join(repr(r[k]) for k in keys) + f") x{r['n_rows']}" for r in bad
        )
        raise DuplicateKeyError(
            f"{what} must be unique on ({', '.join(keys)}), repeated keys: {shown}"
        )


def unique_lookup_rows(df: DataFrame, keys: Sequence[str], what: str = "lookup") -> int:
    """Row count of a lookup that must be unique on ``keys``; fails naming repeats otherwise.

    One aggregation answers both questions, so a validated lookup needs no
    separate job to prove it small enough to broadcast.
    """
    stats = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"), F.max("_n").alias("most"))
        .first()
    )
    if stats["most"] is not None and stats["most"] > 1:
        assert_unique_keys(df, keys, what)
    return int(stats["rows"])


def join_on_columns(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: Iterable[str] = (),
    how: str = "inner",
    broadcast: str | None = None,
) -> DataFrame:
    """Join two frames on same-named key columns, keeping one copy of each key.

    Keys in ``null_safe`` match NULL to NULL.  ``broadcast="checked"`` applies
    the bounded broadcast check to the right side; ``"always"`` is for tiny
    tables built on the driver from summaries.
    """
    safe = set(null_safe)
    tmp = {k: f"__jk_{k}" for k in keys}
    r = right.withColumnsRenamed(tmp)
    if broadcast == "checked":
        r = bounded_broadcast(r)
    elif broadcast == "always":
        r = F.broadcast(r)
    cond = [
        left[k].eqNullSafe(r[tmp[k]]) if k in safe else left[k] == r[tmp[k]] for k in keys
    ]
    joined = left.join(r, on=cond, how=how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    return joined.drop(*[r[t] for t in tmp.values()])
