"""Mix sources of documents to target weights.

Every source's documents are dealt by hash into blocks.  A target over the
source's size takes all of its blocks once or more, and the rest from blocks in
a permuted order, where the last document is cut at the target.  A splitting
tree deals the blocks to output shards: at each node a multivariate
hypergeometric draw splits the exact quotas of all sources between the two
halves of the shards, so each shard is a fair sample of the whole mix.  Inside
a shard the documents are shuffled by hash.

The driver holds one row for each source and block.  A block has five million
words once the data are large, so 100 TB of text make a few million rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpanel.session import cut_lineage

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def target_sizes(sizes: dict, weights: tuple[float, ...], most: float) -> dict:
    """Share the total of ``sizes`` by weight, no source above ``most`` times its size.

    Sources are ordered by code point, null last, and take the weights in turn.
    What a source can't take is shared again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, rest = {}, [s for s in order], float(sum(sizes.values()))
    while left:
        share = rest / sum(weight[s] for s in left)
        full = [s for s in left if share * weight[s] > most * sizes[s]]
        if not full:
            return target | {s: share * weight[s] for s in left}
        target |= {s: most * float(sizes[s]) for s in full}
        rest -= sum(target[s] for s in full)
        left = [s for s in left if s not in target]
    return target


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Split each source's number of blocks among ``shards``: a row for each shard."""
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    first = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return np.concatenate([split_quotas(first, half, rng), split_quotas(quotas - first, shards - half, rng)])


@dataclass(frozen=True)
class Mix:
    """How to mix: the weights that sources take in turn, and the most times a source may repeat.

    There are at least ``blocks`` blocks and ``shards`` output shards, and more of
    them where one would pass ``block_words`` or ``shard_words`` on average.
    ``seed`` fixes every random choice.
    """

    weights: tuple[float, ...] = (5, 2, 1)
    most: int = 3
    blocks: int = 20_000
    shards: int = 64
    block_words: int = 5_000_000
    shard_words: int = 50_000_000
    seed: int = 7

    def sized_for(self, words: int) -> Mix:
        """The same mix with enough blocks and shards for this many words."""
        blocks, shards = max(self.blocks, words // self.block_words), max(self.shards, words // self.shard_words)
        return replace(self, blocks=blocks, shards=shards)


def _allocate(sized: DataFrame, rows: DataFrame, mix: Mix) -> tuple[DataFrame, int]:
    """``rows`` with source_size, target, taken and shards, and the number of shards.

    ``sized`` has the same documents' sizes.
    """
    spark = rows.sparkSession
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    total = max(1, sum(sizes.values()))
    mix = mix.sized_for(total)
    target = target_sizes(sizes, mix.weights, mix.most)
    sources = spark.createDataFrame(
        [(s, i, sizes[s], float(target[s]), 1 + mix.blocks * sizes[s] // total) for i, s in enumerate(names)],
        "name string, source_no int, source_size long, target double, blocks long",
    )

    def dealt(df: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64(F.lit(mix.seed), "doc_id"), F.col("blocks"))
        return df.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")), "left").withColumn("block", block)

    filled: dict = {i: {} for i in range(len(names))}
    for i, block, size in dealt(sized.filter("size > 0")).groupBy("source_no", "block").agg(F.sum("size")).collect():
        filled[i][block] = size
    plan = spark.createDataFrame(
        _deal_blocks([filled[i] for i in range(len(names))], [round(target[s]) for s in names], mix),
        "source_no int, block long, into array<int>, cut long",
    )
    columns = rows.columns + ["source_size", "target"]
    nowhere = F.array().cast("array<int>")
    planned = dealt(rows).join(F.broadcast(plan), ["source_no", "block"], "left")
    planned = planned.withColumn("into", F.when(F.col("size") > 0, F.col("into"))).withColumn("into", F.coalesce("into", nowhere))
    whole = planned.filter("cut is null").select(
        *columns, (F.col("size") * F.size("into")).alias("taken"), F.col("into").alias("shards")
    )
    # At most one block of a source is cut; only its documents are put in order.
    order = Window.partitionBy("source_no", "block").orderBy(F.xxhash64(F.lit(mix.seed + 1), "doc_id"), "doc_id", "size")
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = F.greatest(F.lit(0), F.least(F.col("size"), F.col("cut") - F.col("before")))
    copies = F.greatest(F.lit(0), F.size("into") - F.when(F.col("last") > 0, 0).otherwise(1))
    part = (
        planned.filter("cut is not null")
        .withColumn("before", before)
        .withColumn("last", last)
        .select(
            *columns,
            (F.col("size") * F.greatest(F.lit(0), F.size("into") - 1) + F.col("last")).alias("taken"),
            F.slice("into", F.lit(1), copies).alias("shards"),
        )
    )
    return whole.unionByName(part), mix.shards


def _deal_blocks(filled: list[dict], targets: list[int], mix: Mix) -> list[tuple]:
    """(source number, block, shards that take it, words of the last take or None if whole)."""
    rng = np.random.default_rng(mix.seed)
    taken, planned = [], {}
    for i, (blocks, target) in enumerate(zip(filled, targets)):
        size = sum(blocks.values())
        times, rest = divmod(target, size) if size else (0, 0)
        order = rng.permutation(sorted(blocks)).tolist()
        units = [b for _ in range(times) for b in order]
        for b in order:
            if rest > 0:
                units.append(b)
                if rest < blocks[b]:
                    planned[i, b] = ([], rest)
                rest -= blocks[b]
        taken.append(units)
    quotas = split_quotas(np.array([len(u) for u in taken], np.int64), mix.shards, rng)
    for i, units in enumerate(taken):
        # A shard's quota is a run of the permuted blocks, so shards draw disjoint ones.
        into = np.repeat(np.arange(mix.shards), quotas[:, i])
        for place, unit in enumerate(rng.permutation(len(units)).tolist()):
            planned.setdefault((i, units[unit]), ([], None))[0].append(int(into[place]))
    return [(i, int(b), shards, cut) for (i, b), (shards, cut) in planned.items()]


def plan_mix(documents: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """How much of each document (doc_id, text, source) the mix takes, and into which shards.

    Returns doc_id, source, size (words), source_size, target (its source's),
    taken (words, repeats counted, at most ``mix.most`` times the size) and shards:
    an element for each time that the document is taken, where only the last time
    can be cut.  There is one row for each input row; repeated rows count as
    documents of their own.  A null or empty text has size 0 and is never taken.
    The plan depends only on the rows and ``mix``.
    """
    sized = cut_lineage(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return _allocate(sized, sized, mix)[0]


def mix_documents(documents: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mixed documents: their own columns, with shard, copy (from 0) and taken_words.

    A document comes once for each time that the mix takes it; of the last copy
    only the first ``taken_words`` words may count.  Rows are grouped by shard
    and shuffled inside it.  Documents without words are in no mix.  Columns
    named like the new ones are replaced.
    """
    own = [c for c in documents.columns if c not in ("shard", "copy", "taken_words")]
    size = word_count(F.col("text")).alias("size")
    sized = cut_lineage(documents.select("doc_id", "source", size))
    rows, shards = _allocate(sized, documents.select("doc_id", "source", size, F.struct(*own).alias("row")), mix)
    copies = rows.select("row", "size", "taken", F.posexplode("shards").alias("copy", "shard"))
    taken = F.least(F.col("size"), F.col("taken") - F.col("copy") * F.col("size"))
    order = F.xxhash64(F.lit(mix.seed + 2), "row.doc_id", "copy")
    return (
        copies.withColumn("taken_words", taken)
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", order)
        .select("row.*", "shard", "copy", "taken_words")
    )
