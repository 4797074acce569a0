"""Near-duplicate documents by min-max hashing.

A document is its set of word shingles.  Each permutation of the shingles gives
two signature values, the smallest and the largest, so that half as many hashes
are evaluated as with minima alone.  Bands of the signature put similar sets
into common buckets.

Sets, not documents, are compared: exact copies share one.  In each bucket every
set is compared with one hub, the member that meets the most other sets over all
its buckets.  Where that leaves a cluster in several parts, the cluster is first split by
rare shingles: two linked sets share one of their rarest, so sets that have only
common passages in common come apart.  Then each set outside the largest part is
compared with what is left of its cluster, in blocks.  No link between different
sets of a cluster is missed, yet a large group of copies costs about one
comparison a member, and shared passages cost none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpanel.llm.batches import bound_batches
from plantpanel.llm.components import components
from plantpanel.llm.words import mix, shingle_sets, text_slices, word_hashes
from plantpanel.session import cut_lineage

#: 25 bands of 4 values: two sets of similarity 0.8 share no bucket about twice in a million times.
BANDS, BAND_SIZE = 25, 4
_PERMUTATIONS = BANDS * BAND_SIZE // 2
_FLIP = mix(np.arange(1, _PERMUTATIONS + 1, dtype=np.uint64))
_SCALE = mix(_FLIP) | np.uint64(1)
#: Sets of a cluster that one task compares with each other.
_BLOCK = 512
_BROADCAST_ROWS = 1_000_000
#: Shingles are counted in 2**20 slots by their hash, 8 MB however many there are.
_SLOT_BITS = 20


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Bucket keys of each non-empty set: an array of sets x bands."""
    low, high = [], []
    for flip, scale in zip(_FLIP, _SCALE):
        permuted = (shingles ^ flip) * scale
        low.append(np.minimum.reduceat(permuted, starts))
        high.append(np.maximum.reduceat(permuted, starts))
    values = np.stack(low + high).reshape(BANDS, BAND_SIZE, len(starts))
    keys = np.zeros((BANDS, len(starts)), np.uint64) + np.arange(BANDS, dtype=np.uint64)[:, None]
    for k in range(BAND_SIZE):
        keys = mix(keys ^ values[:, k]) + np.uint64(k + 1)
    return keys.T


def _set_ids(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit id of each non-empty set."""
    return mix(np.add.reduceat(mix(shingles), starts) ^ mix(np.bitwise_xor.reduceat(shingles * _SCALE[0], starts)))


def _sets(column: pa.Array, shingle: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of the texts: their range, all shingles, all bounds and the numbers of non-empty sets."""
    for begin, end in text_slices(column):
        shingles, bounds = shingle_sets(*word_hashes(column.slice(begin, end - begin)), shingle)
        yield begin, end, shingles, bounds, np.flatnonzero(np.diff(bounds))


def _sign(shingle: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, shingles, bounds, full in _sets(batch.column("text"), shingle):
                starts = bounds[full]
                ids = np.zeros(end - begin, np.int64)
                offsets = np.zeros(end - begin + 1, np.int32)
                keys = np.zeros((0, BANDS), np.uint64)
                if len(full):
                    ids[full] = _set_ids(shingles, starts).view(np.int64)
                    keys = _signatures(shingles, starts)
                offsets[full + 1] = BANDS
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(begin, end - begin),
                        pa.array(np.diff(bounds)),
                        pa.array(ids, mask=np.diff(bounds) == 0),
                        pa.ListArray.from_arrays(pa.array(np.cumsum(offsets, dtype=np.int32)), pa.array(keys.ravel().view(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "node", "buckets"],
                )

    return sign


def _full_sets(shingle: int):
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, shingles, bounds, full in _sets(batch.column("text"), shingle):
                if len(full):
                    lists = pa.ListArray.from_arrays(pa.array(np.append(bounds[full], len(shingles)).astype(np.int32)), pa.array(shingles.view(np.int64)))
                    yield pa.RecordBatch.from_arrays([pa.array(_set_ids(shingles, bounds[full]).view(np.int64)), lists], ["node", "shingles"])

    return full_sets


def _flat(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of a task's sets fall into each slot."""
    counts = np.zeros(1 << _SLOT_BITS, np.int64)
    for batch in batches:
        slots, n = np.unique(_slots(_flat(batch.column("shingles"))), return_counts=True)
        counts[slots] += n
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def _rarest(percent: int, counts):
    """The shingles of each set of which any linked set holds at least one.

    A linked set holds at least ``percent`` per cent of a set's n shingles.  With
    all shingles in one order, the first common one is among the first n + 1 minus
    that number in both sets.  Any order is right; by rarity, few sets meet.
    """

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = _flat(batch.column("shingles"))
            sizes = batch.column("shingles").value_lengths().to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((shingles, counts.value[_slots(shingles)], row))
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            first = place <= (sizes - (percent * sizes.astype(np.int64) + 99) // 100)[row]
            rows = pa.array(row[first])
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(rows), batch.column("cluster").take(rows), pa.array(shingles[order][first].view(np.int64))],
                ["node", "cluster", "shingle"],
            )

    return rarest


def _block_links(percent: int):
    """Links between the outlying sets and all sets of one block pair."""

    def links(pdf: pd.DataFrame) -> pd.DataFrame:
        outer, every = pdf[pdf.outer], pdf[~pdf.outer]
        found = []
        if len(outer) and len(every):
            sizes = every.shingles.map(len).to_numpy()
            values = np.concatenate(every.shingles.to_numpy())
            owner = np.repeat(np.arange(len(every)), sizes)
            order = np.argsort(values, kind="stable")
            values, owner = values[order], owner[order]
            for node, own in zip(outer.node, outer.shingles):
                lo, hi = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
                runs = hi - lo
                at = np.repeat(lo - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
                common = np.bincount(owner[at], minlength=len(every))
                near = np.flatnonzero(100 * common >= percent * (sizes + len(own) - common))
                found += [(node, other) for other in every.node.to_numpy()[near] if other != node]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return links


def _main_parts(placed: DataFrame) -> DataFrame:
    """The largest part of each cluster that has several, with its size and the cluster's."""
    sizes = placed.groupBy("cluster", "part").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("cluster").agg(F.max_by("part", "n").alias("main"), F.sum("n").alias("size"), F.max("n").alias("largest"))
    return cut_lineage(main.filter("largest < size"))


def _split_clusters(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``placed`` (node, cluster, part) with clusters split where no set shares a rare shingle with the rest."""
    spark = placed.sparkSession
    full = placed.join(sets, "node")
    counts = np.zeros(1 << _SLOT_BITS, np.int64)
    found = full.select("shingles").mapInArrow(_count_slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    rarest = _rarest(percent, spark.sparkContext.broadcast(counts))
    rare = cut_lineage(full.select("node", "cluster", "shingles").mapInArrow(rarest, "node long, cluster long, shingle long"))
    hubs = rare.groupBy("cluster", "shingle").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub < last")
    meets = rare.join(hubs, ["cluster", "shingle"]).select(F.col("node").alias("a"), F.col("hub").alias("b"))
    return cut_lineage(placed.drop("cluster").join(components(meets).withColumnRenamed("root", "cluster"), "node"))


def _links_outside(stars: DataFrame, parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of the sets that the hubs left outside the largest part of their cluster."""
    clusters = components(stars)
    placed = cut_lineage(
        clusters.withColumnRenamed("root", "cluster").join(parts, "node", "left").select("node", "cluster", F.coalesce("root", "node").alias("part"))
    )
    placed = _split_clusters(cut_lineage(placed.join(_main_parts(placed).select("cluster"), "cluster")), sets, percent)
    main = _main_parts(placed)
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / _BLOCK))
    outer_blocks = F.ceil((F.col("size") - F.col("largest")) / _BLOCK)
    split = placed.join(main, "cluster").withColumn("every_block", block).withColumn("outer_block", F.pmod(F.xxhash64("node"), outer_blocks))
    every = split.select("node", "cluster", "every_block", F.explode(F.sequence(F.lit(0).cast("long"), outer_blocks - 1)).alias("outer_block"), F.lit(False).alias("outer"))
    outer = split.filter("part != main").select(
        "node", "cluster", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("size") / _BLOCK) - 1)).alias("every_block"), "outer_block", F.lit(True).alias("outer")
    )
    return (
        every.unionByName(outer)
        .join(sets, "node")
        .groupBy("cluster", "every_block", "outer_block")
        .applyInPandas(_block_links(percent), "a long, b long")
    )


def near_duplicates(documents: DataFrame, *, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose sets of ``shingle``-word shingles are alike.

    Two documents are linked if their sets' intersection is at least ``percent``
    per cent of the union.  Returns for each row: doc_id, n_shingles (of its set),
    component_id (the smallest doc_id that links reach, itself included) and kept
    (whether that is its own).  A text with fewer words than a shingle has its
    whole sequence as one; a null or empty text has none and is linked with
    nothing.  So is a row without doc_id, which is kept.  Repeated rows link with
    each other and share kept.  Other columns are not read.
    """
    bound_batches(documents.sparkSession)
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    signed = cut_lineage(texts.mapInArrow(_sign(shingle), f"doc_id {kind}, n_shingles long, node long, buckets array<long>"))
    nodes = cut_lineage(
        signed.filter("node is not null and doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("doc"), F.first("buckets").alias("buckets"))
    )
    in_bucket = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = cut_lineage(in_bucket.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"))
    members = cut_lineage(in_bucket.join(shared, "bucket"))
    met = members.groupBy("node").agg(F.sum("size").alias("met"))
    hubs = cut_lineage(members.join(met, "node").groupBy("bucket").agg(F.max_by("node", "met").alias("hub")))
    stars = cut_lineage(members.join(hubs, "bucket").filter("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct())

    wanted = met.select("node").join(nodes.select("node", "doc"), "node").select(F.col("node").alias("own"), F.col("doc").alias("doc_id"))
    wanted = cut_lineage(wanted)
    if wanted.count() <= _BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    sets = texts.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_full_sets(shingle), "node long, shingles array<long>")
    sets = cut_lineage(sets.groupBy("node").agg(F.first("shingles").alias("shingles")))

    common = F.size(F.array_intersect("x", "y"))
    links = cut_lineage(
        stars.join(sets.toDF("a", "x"), "a")
        .join(sets.toDF("b", "y"), "b")
        .filter(100 * common >= percent * (F.size("x") + F.size("y") - common))
        .select("a", "b")
    )
    parts = components(links)
    own, other = parts.toDF("a", "part_a"), parts.toDF("b", "part_b")
    between = cut_lineage(_links_outside(stars, parts, sets, percent)).join(own, "a", "left").join(other, "b", "left")
    joined = components(between.select(F.coalesce("part_a", "a").alias("a"), F.coalesce("part_b", "b").alias("b")))
    placed = nodes.select("node", "doc").join(parts.toDF("node", "part"), "node", "left").withColumn("part", F.coalesce("part", "node"))
    placed = placed.join(joined.toDF("part", "root"), "part", "left").select("node", "doc", F.coalesce("root", "part").alias("root"))
    placed = cut_lineage(placed)
    smallest = placed.groupBy("root").agg(F.min("doc").alias("component_id"))
    named = cut_lineage(placed.join(smallest, "root").select("node", "component_id"))
    return signed.join(named, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.col("doc_id").eqNullSafe(F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))).alias("kept"),
    )
