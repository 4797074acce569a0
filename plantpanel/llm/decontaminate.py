"""Find training documents that hold test items, whole or edited.

Pairs of neighbouring words are the seeds.  An item that still scores half its
length after words were changed or left out keeps a third of its pairs, so even one
of which every third word is changed is found.  Each item's pairs that are commonest in the
documents don't seed: fewer than the copies must keep, so no copy is missed for that.
Where enough of the others fall on about the same diagonal of a document, the
item is aligned with that part of it (Smith-Waterman over words).

Items are broadcast in blocks of ``block`` items, so that a large collection of
tests takes more passes, not more memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpanel.llm.batches import bound_batches
from plantpanel.llm.words import ALPHANUMERIC, ngram_hashes, text_slices, word_hashes

_N = 2


def align(item: np.ndarray, text: np.ndarray, edit: float = 0.5) -> tuple[float, int]:
    """The best local alignment's score and its last word: 1 for a match, ``-edit`` for each change."""
    slope = np.arange(len(text) + 1) * edit
    row, best, last = np.zeros(len(text) + 1), 0.0, -1
    for word in item:
        step = np.maximum(0, row - edit)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(text == word, 1.0, -edit))
        row = np.maximum.accumulate(step + slope) - slope
        top = int(row.argmax())
        if row[top] > best:
            best, last = float(row[top]), top - 1
    return best, last


def intact_pairs(words: int, least: float) -> int:
    """How many word pairs an item keeps if it scores ``least`` after changes and omissions; at least 3, if it has them.

    With e words changed, 1.5 e is at most (1 - least) of the words, and each costs two pairs.
    """
    return max(min(3, words - 1), math.ceil(words * (4 * least - 1) / 3 - 1))


class _Seeds:
    """Word pairs of a block of items, sorted by hash, with their item and place."""

    def __init__(self, items: list[tuple], least: float = 0.5):
        self.ids = [i for i, _ in items]
        hashes, bounds = word_hashes(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC)
        self.words = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        self.sizes = np.diff(bounds)
        self.needed = np.array([intact_pairs(int(n), least) for n in self.sizes], np.int64)
        # Items of under three words match nothing.
        grams = [ngram_hashes(w, _N) if len(w) > 2 else w[:0] for w in self.words]
        item = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        place = np.concatenate([np.zeros(0, int), *[np.arange(len(g)) for g in grams]])
        self.gram, rank = np.unique(np.concatenate([hashes[:0], *grams]), return_inverse=True)
        order = np.lexsort((item, rank))
        self.item, self.place = item[order], place[order]
        self.rank_item = rank[order] * len(items) + self.item

    def ranks(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``grams`` that hold a pair of an item, and the pair's number in ``gram``."""
        rank = np.minimum(np.searchsorted(self.gram, grams), len(self.gram) - 1)
        at = np.flatnonzero(self.gram[rank] == grams)
        return at, rank[at]

    def keep_rare(self, counts: np.ndarray) -> None:
        """Drop each item's commonest pairs: half of those that a copy keeps beyond the least number."""
        common = np.maximum(0, self.needed - 3) // 2
        order = np.lexsort((self.place, -counts[self.rank_item // len(self.ids)], self.item))
        item = self.item[order]
        kept = np.sort(order[np.arange(len(item)) - np.searchsorted(item, item) >= common[item]])
        self.item, self.place, self.rank_item = self.item[kept], self.place[kept], self.rank_item[kept]
        self.needed = self.needed - common

    def hits(self, grams: np.ndarray, most: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in ``grams`` and the matching seed, for every match.

        More than ``most`` matches come in parts, each with all matches of its items.
        """
        at, rank = self.ranks(grams)
        first = rank * len(self.ids)
        parts = [(0, len(self.ids))]
        while parts:
            begin, end = parts.pop()
            lo = np.searchsorted(self.rank_item, first + begin)
            runs = np.searchsorted(self.rank_item, first + end) - lo
            if runs.sum() > most and end - begin > 1:
                middle = (begin + end) // 2
                parts += [(middle, end), (begin, middle)]
                continue
            seeds = np.repeat(lo - np.concatenate([[0], np.cumsum(runs)])[:-1], runs) + np.arange(runs.sum())
            yield np.repeat(at, runs), seeds


def _documents(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of texts: number of the first, its words, their bounds and their n-grams."""
    for begin, end in text_slices(column):
        words, bounds = word_hashes(column.slice(begin, end - begin), ALPHANUMERIC)
        yield begin, words, bounds, ngram_hashes(words, _N)


def _count_pairs(spark: SparkSession, texts: DataFrame, seeds: _Seeds) -> np.ndarray:
    """How often the documents hold each pair of the items; one number a pair reaches the driver."""
    known = spark.sparkContext.broadcast(seeds)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(known.value.gram), np.int64)
        for batch in batches:
            for _, _, _, grams in _documents(batch.column("text")):
                pairs, n = np.unique(known.value.ranks(grams)[1], return_counts=True)
                counts[pairs] += n
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["pair", "n"])

    found = texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(seeds.gram), np.int64)
    counts[found["pair"].to_numpy()] = found["n"].to_numpy()
    return counts


def _dense_parts(seeds: _Seeds, text: np.ndarray, item: np.ndarray, diagonal: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Text, item, first and last diagonal wherever enough of an item's pairs lie on diagonals close together."""
    order = np.lexsort((diagonal, item, text))
    text, item, diagonal = text[order], item[order], diagonal[order]
    last = np.arange(len(text)) + seeds.needed[item] - 1
    end = np.minimum(last, len(text) - 1)
    near = (last == end) & (text[end] == text) & (item[end] == item) & (diagonal[end] - diagonal <= seeds.sizes[item])
    start = np.flatnonzero(near)
    for part in np.split(start, np.flatnonzero(start[1:] > end[start[:-1]]) + 1):
        if len(part):
            yield int(text[part[0]]), int(item[part[0]]), int(diagonal[part[0]]), int(diagonal[end[part[-1]]])


def _aligned(words: np.ndarray, own: np.ndarray, first: int, last: int, least: float) -> tuple[float, int] | None:
    """The item's best alignment near diagonals ``first`` to ``last``, if it scores at least ``least`` of its length."""
    slack = 2 + len(own) // 4
    begin = max(0, first - slack)
    part = words[begin : last + len(own) + slack]
    if np.isin(own, part).sum() < least * len(own):
        return None  # no alignment scores more than the item's words that are there
    score, end = align(own, part)
    return (score / len(own), begin + end) if score >= least * len(own) else None


def find_contaminated(documents: DataFrame, items: DataFrame, *, least: float = 0.5, block: int = 20_000) -> DataFrame:
    """Pairs of a document (doc_id, text) and a test item (item_id, text) that it holds.

    Returns doc_id, item_id, similarity (alignment score over the item's words,
    from ``least`` to 1; each changed, added or missing word costs half a word)
    and last_word (the place of the copy's last word in the document).  Words are
    letters and digits, lower-cased.  Items of under three words match nothing,
    and so do null texts.  Repeated rows give one pair.  No items, no pairs.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    kinds = [df.schema[c].dataType.simpleString() for df, c in ((documents, "doc_id"), (items, "item_id"))]
    items = items.select("item_id", "text").filter("text is not null")
    parts = -(-items.count() // block)
    found = []
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) if parts > 1 else items
        seeds = _Seeds([(r["item_id"], r["text"]) for r in own.collect()], least)
        if not len(seeds.gram):
            continue
        seeds.keep_rare(_count_pairs(spark, texts, seeds))
        known = spark.sparkContext.broadcast(seeds)

        def search(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            seeds = known.value
            for batch in batches:
                rows = []
                for begin, words, bounds, grams in _documents(batch.column("text")):
                    for at, seed in seeds.hits(grams):
                        text = np.searchsorted(bounds, at, "right") - 1
                        inside = at + _N <= bounds[text + 1]
                        at, seed, text = at[inside], seed[inside], text[inside]
                        diagonal = at - bounds[text] - seeds.place[seed]
                        for t, i, first, last in _dense_parts(seeds, text, seeds.item[seed], diagonal):
                            hit = _aligned(words[bounds[t] : bounds[t + 1]], seeds.words[i], first, last, least)
                            if hit:
                                rows.append((begin + t, seeds.ids[i], *hit))
                number, item_id, similarity, last = zip(*rows) if rows else ((),) * 4
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(number, pa.int64())),
                        pa.array(item_id, items_type),
                        pa.array(similarity, pa.float64()),
                        pa.array(last, pa.int64()),
                    ],
                    ["doc_id", "item_id", "similarity", "last_word"],
                )

        items_type = items.select("item_id").limit(0).toArrow().schema.field(0).type
        found.append(texts.mapInArrow(search, f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, last_word long"))
    if not found:
        return spark.createDataFrame([], f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, last_word long")
    pairs = reduce(DataFrame.unionByName, found)
    return pairs.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"), F.max_by("last_word", "similarity").alias("last_word"))
