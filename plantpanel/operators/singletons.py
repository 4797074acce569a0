"""Repeated removal of singleton units and periods from an estimation sample.

A row is a singleton when its unit or its period has exactly one row in the
current sample.  Removing singletons can create new ones, so removal repeats
until a fixed point.  The fixed point does not depend on the removal order:
removal only shrinks counts, so a row that becomes a singleton stays removable.

Work is done on cells (unit, period, row count), never on rows: a cell holding
two or more rows can never be a singleton, so cells are removed whole.  Each
round is one aggregation plus a reliable checkpoint that cuts lineage.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpanel.operators.joins import broadcast_max_rows, join_on_columns
from plantpanel.session import cut_lineage


@dataclass
class PruneReport:
    key: tuple
    rows_start: int
    rows_final: int
    units_start: int
    units_final: int
    periods_start: int
    periods_final: int
    rounds: int


def _sizes(cells: DataFrame, by: Sequence[str], unit: str, time: str) -> dict[tuple, tuple]:
    rows = cells.groupBy(*by).agg(
        F.sum("n_rows").alias("rows"),
        (F.count_distinct(unit) + F.max(F.col(unit).isNull().cast("int"))).alias("units"),
        (F.count_distinct(time) + F.max(F.col(time).isNull().cast("int"))).alias("periods"),
    ).collect()
    return {tuple(r[b] for b in by): (int(r["rows"]), int(r["units"]), int(r["periods"])) for r in rows}


def prune_singletons(
    sample: DataFrame, unit: str, time: str, by: Sequence[str] = (), rows: str | None = None
) -> tuple[DataFrame, list[PruneReport]]:
    """Cells ``by, unit, time, n_rows`` left after repeated singleton removal, and a report.

    Each round removes, at once, every cell whose unit or period holds exactly
    one row at the round's start; ``rounds`` counts rounds that removed rows.
    A row of ``sample`` stands for as many as its column ``rows`` says, if named.
    """
    by = list(by)
    cells = sample.groupBy(*by, unit, time).agg(F.sum(rows or F.lit(1)).alias("n_rows"))
    cells = cut_lineage(cells)
    start = _sizes(cells, by, unit, time)
    rounds = {k: 0 for k in start}
    few_periods = sum(periods for _, _, periods in start.values()) <= broadcast_max_rows(cells)
    while True:
        unit_rows = cells.groupBy(*by, unit).agg(F.sum("n_rows").alias("_unit_rows"))
        period_rows = cells.groupBy(*by, time).agg(F.sum("n_rows").alias("_period_rows"))
        marked = join_on_columns(cells, unit_rows, [*by, unit], null_safe=[*by, unit])
        marked = join_on_columns(
            marked, period_rows, [*by, time], null_safe=[*by, time], broadcast="always" if few_periods else None
        )
        marked = marked.withColumn(
            "_drop", (F.col("_unit_rows") == 1) | (F.col("_period_rows") == 1)
        ).select(*by, unit, time, "n_rows", "_drop")
        marked = cut_lineage(marked)
        removed = marked.where("_drop").groupBy(*by).count().collect()
        if not removed:
            break
        for r in removed:
            key = tuple(r[b] for b in by)
            rounds[key] = rounds.get(key, 0) + 1
        cells = marked.where(~F.col("_drop")).drop("_drop")
    final = _sizes(cells, by, unit, time)
    report = [
        PruneReport(
            key=k,
            rows_start=v[0],
            rows_final=final.get(k, (0, 0, 0))[0],
            units_start=v[1],
            units_final=final.get(k, (0, 0, 0))[1],
            periods_start=v[2],
            periods_final=final.get(k, (0, 0, 0))[2],
            rounds=rounds.get(k, 0),
        )
        for k, v in sorted(start.items(), key=lambda kv: tuple(str(x) for x in kv[0]))
    ]
    return cells, report


def restrict_to_cells(
    sample: DataFrame, cells: DataFrame, unit: str, time: str, by: Sequence[str] = ()
) -> DataFrame:
    """Rows of ``sample`` whose cell survived pruning (a semi join on the cell keys)."""
    keys = [*by, unit, time]
    kept = cells.select(*keys)
    return join_on_columns(sample, kept, keys, null_safe=keys, how="left_semi", broadcast="checked")
