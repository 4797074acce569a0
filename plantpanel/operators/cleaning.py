"""Row and column clean-up steps for tables with meaningful row positions."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpanel.functions.text import null_to_blank


class MissingColumnError(KeyError):
    """A required column is absent."""


def require_columns(df: DataFrame, columns: Sequence[str], table: str = "table") -> DataFrame:
    """Return ``df`` unchanged if every column is present, else fail naming the first absent one.

    Names compare exactly, case included.  Only the schema is inspected, so no
    data is read.
    """
    present = set(df.columns)
    for c in columns:
        if c not in present:
            raise MissingColumnError(f"{table} has no column {c!r}; it has: {', '.join(df.columns)}")
    return df


def drop_blank_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows whose listed columns are all empty text or NULL."""
    all_blank = reduce(lambda a, b: a & b, [null_to_blank(c) == "" for c in columns])
    return df.where(~all_blank)


def drop_code_rows(df: DataFrame, column: str, code: str) -> DataFrame:
    """Drop rows whose ``column`` equals ``code`` (such as a national total row); NULLs stay."""
    return df.where(~F.col(column).eqNullSafe(F.lit(code)))


def drop_leading_rows(df: DataFrame, n: int, order_by: str = "row_no") -> DataFrame:
    """Drop the first ``n`` rows by ``order_by``.

    The first rows are found with a top-k (no full sort) and removed with a
    broadcast anti join, so the table itself is never sorted or collected.
    """
    if n <= 0:
        return df
    first = df.select(order_by).orderBy(order_by).limit(n)
    return df.join(F.broadcast(first), on=order_by, how="left_anti")
