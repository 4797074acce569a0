"""Audits computed as aggregations: distinct keys, missing shares, match rates.

Each audit is a small aggregate DataFrame.  Where a table is written anyway,
``observe_matches`` collects the same figures during the write through an
``Observation``, so the audit costs no extra pass over the data.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def _null_value(c: Column) -> Column:
    """1 if a NULL is present, else 0, also without rows."""
    return F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))


def distinct_with_null(c: Column | str) -> Column:
    """Exact number of distinct values, counting NULL as one more value when present."""
    c = F.col(c) if isinstance(c, str) else c
    return F.count_distinct(c) + _null_value(c)


def approx_distinct_with_null(c: Column | str, rsd: float = 0.005) -> Column:
    """HyperLogLog++ estimate of distinct values, NULL counted as one value.

    With ``rsd = 0.005`` the relative standard error is half a per cent, so the
    estimate is practically always within 3% of the exact figure; the sketch is some
    tens of kilobytes per group however many rows are read.
    """
    c = F.col(c) if isinstance(c, str) else c
    return (F.approx_count_distinct(c, rsd) + _null_value(c)).cast("double")


def match_counts(marker: str) -> list[Column]:
    """total_rows, matched_rows, match_rate over a boolean match marker."""
    total = F.count(F.lit(1))
    matched = F.count_if(F.col(marker))
    return [
        total.alias("total_rows"),
        matched.alias("matched_rows"),
        F.try_divide(matched.cast("double"), total.cast("double")).alias("match_rate"),
    ]


def match_audit(df: DataFrame, marker: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows, rows marked as matched and their ratio, overall or per group."""
    return df.groupBy(*by).agg(*match_counts(marker))


def observe_matches(df: DataFrame, marker: str, name: str) -> tuple[DataFrame, Observation]:
    """Attach an observation of total and matched rows to ``df``.

    The figures become available through ``observation.get`` once an action
    (typically the write of ``df``) has finished.
    """
    obs = Observation(name)
    observed = df.observe(
        obs,
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(marker)).alias("matched_rows"),
    )
    return observed, obs


def rate_summary(metrics: dict) -> dict:
    """Add ``match_rate`` to an observed ``total_rows`` / ``matched_rows`` pair."""
    total = metrics.get("total_rows") or 0
    matched = metrics.get("matched_rows") or 0
    return {**metrics, "match_rate": (matched / total) if total else None}
