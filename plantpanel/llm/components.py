"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpanel.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); nodes share a root if and only if they connect.

    Each round gives every node the smallest id among itself and its neighbours,
    and contracts the graph to those ids until no edge is left.  With ids in
    random order the graph shrinks by a constant factor a round, so that long
    chains take few rounds too.  Ids are 64-bit hashes; the root is one of them.
    Parallel edges stay, as each round's partial minima absorb them before the
    shuffle; removing them would take a shuffle of its own.
    """
    steps = []
    left = cut_lineage(edges.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    while not left.isEmpty():
        ends = left.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("a").alias("near")), F.struct(F.col("b").alias("node"), F.col("a").alias("near")))))
        step = cut_lineage(ends.groupBy("node").agg(F.min("near").alias("root")))
        steps.append(step)
        a, b = step.toDF("a", "ra"), step.toDF("b", "rb")
        left = cut_lineage(
            left.join(a, "a").join(b, "b").filter("ra != rb").select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
        )
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    roots = steps[0]
    for step in steps[1:]:
        roots = roots.join(step.toDF("root", "next"), "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return cut_lineage(roots)
