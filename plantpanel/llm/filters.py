"""Filters that return the documents they keep, with all their columns.

A row is known by a hash of its doc_id and text.  So rows that share a doc_id but
not a text are judged each, and rows without doc_id are judged like others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpanel.llm.decontaminate import find_contaminated
from plantpanel.llm.near_duplicates import near_duplicates
from plantpanel.llm.quality import learn_quality, quality_score
from plantpanel.session import cut_lineage

_BROADCAST_ROWS = 1_000_000


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _rows(documents: DataFrame) -> DataFrame:
    return documents.select(_row_hash().alias("doc_id"), "text")


def _select(documents: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """The documents that are (``left_semi``) or aren't (``left_anti``) among ``rows`` (doc_id: the hash)."""
    rows = cut_lineage(rows.select(F.col("doc_id").alias("_row")).distinct())
    if rows.count() <= _BROADCAST_ROWS:
        rows = F.broadcast(rows)
    return documents.join(rows, _row_hash() == F.col("_row"), how)


def drop_low_quality(documents: DataFrame, labels: DataFrame, *, least: float = 0.3) -> DataFrame:
    """The documents whose text scores at least ``least`` with a model learned from ``labels``."""
    return documents.filter(quality_score(F.col("text"), learn_quality(documents, labels)) >= least)


def drop_near_duplicates(documents: DataFrame, *, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates; texts without words all stay."""
    groups = cut_lineage(near_duplicates(_rows(documents), shingle=shingle, percent=percent))
    repeated = cut_lineage(groups.filter("kept and n_shingles > 0").groupBy("doc_id").count().filter("count > 1"))
    dropped = groups.filter("not kept").select("doc_id")
    if repeated.isEmpty():
        return _select(documents, dropped, "left_anti")
    once = _select(documents, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return _select(documents, dropped.union(repeated.select("doc_id")), "left_anti").unionByName(once)


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold none of the test ``items`` (item_id, text), whole or edited."""
    return _select(documents, find_contaminated(_rows(documents), items), "left_anti")
