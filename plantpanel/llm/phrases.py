"""Phrases whose words occur together far more often than apart, by a weighted de Bruijn graph.

An edge begins at every word: the word and up to three more, until a word that is
too rare for any phrase or the end of a piece of text.  Edges are dealt to tasks by
their first two words and sorted, so that one pass adds up the phrases of all
lengths.  The count of three words is the flow through their node: the edges that
leave it and the pieces that end there.  The same holds for two words.  Only
frequent phrases leave that pass.

Nodes that a single edge enters and a single edge leaves are compacted into paths.
These tell a set phrase from a piece of a longer passage that is repeated as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantpanel.llm.batches import bound_batches
from plantpanel.llm.components import components
from plantpanel.llm.words import letter_table, located_words, mix, text_bytes, text_slices
from plantpanel.operators.joins import lookup_join
from plantpanel.session import cut_lineage

_MOST_WORDS = 4
_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_LETTERS = letter_table(lambda b: b in b" \t" or _BREAKS[b])
#: Bytes of text whose edges are merged before they are sent on.
_SLICE = 4 << 20
#: Up to so many frequent words are numbered, which halves the edges; beyond that, edges hold hashes.
NUMBERED_WORDS = 4_000_000
#: Edges that begin with two words which each make up this share of all words are dealt by their third word too.
_HEAVY, _PARTS = 1 / 2_000, 64


def _words(texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every word its hash, which differs by language, its text's number, its piece, and where it lies."""
    data, offsets = text_bytes(texts)
    hashes, starts, ends = located_words(data, offsets, _LETTERS)
    text = np.searchsorted(offsets, starts, "right") - 1
    first = int(offsets[0])
    breaks = np.flatnonzero(_BREAKS[data[first : int(offsets[-1])]]) + first
    names = langs.dictionary_encode()
    salts = np.array([int.from_bytes(blake2b(n.encode(), digest_size=8).digest(), "little") for n in names.dictionary.to_pylist()], np.uint64)
    if len(text):
        hashes = mix(hashes ^ salts[names.indices.to_numpy()[text]])
    return hashes, text, np.searchsorted(breaks, starts) + text, np.stack([starts, ends], axis=1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end in text_slices(batch.column("text"), _SLICE):
            texts, langs = (batch.column(c).slice(begin, end - begin) for c in ("text", "lang"))
            hashes, text, _, places = _words(texts, langs)
            code, first, n = np.unique(hashes, return_index=True, return_counts=True)
            data = text_bytes(texts)[0]
            words = [data[a:b].tobytes().lower() for a, b in places[first].tolist()]
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(text[first])), pa.array(code.view(np.int64)), pa.array(words, pa.binary()), pa.array(n)], ["lang", "code", "word", "n"]
            )


def _edges(codes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Each word that has a code, with the next three; zeros follow a rare word or the piece's end."""
    edges = np.zeros((len(codes), _MOST_WORDS), np.uint64)
    edges[:, 0] = codes
    for k in range(1, min(_MOST_WORDS, len(codes))):
        follows = (edges[:-k, k - 1] != 0) & (pieces[k:] == pieces[:-k])
        edges[:-k, k] = np.where(follows, codes[k:], 0)
    return edges[codes != 0]


def _merge(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal neighbouring rows of ``keys`` as one, with their summed ``n``."""
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    at = np.flatnonzero(new)
    return keys[at], np.add.reduceat(n, at) if len(at) else n


class _Codes:
    """How edges write their words: numbers of frequent words, two to a column, or one hash a column."""

    def __init__(self, frequent: np.ndarray | None):
        self.hashes = frequent  # sorted
        self.columns = ["a", "b"] if frequent is not None else ["a", "b", "c", "d"]

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        if self.hashes is None:
            return hashes
        if not len(self.hashes):
            return np.zeros(len(hashes), np.uint64)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, place + 1, 0).astype(np.uint64)

    def pack(self, edges: np.ndarray) -> np.ndarray:
        return edges if self.hashes is None else edges[:, ::2] << np.uint64(32) | edges[:, 1::2]

    def unpack(self, keys: np.ndarray) -> np.ndarray:
        """Hashes of the words of each edge, 0 where there is none."""
        if self.hashes is None:
            return keys
        numbers = np.stack([keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)], axis=2).reshape(len(keys), -1)
        return np.append(np.uint64(0), self.hashes)[numbers.astype(np.int64)]


def _frequent_phrases(texts: DataFrame, known: DataFrame, least: int, numbered: int) -> DataFrame:
    """(words, f): hashes and count of all phrases of two to four words that occur at least ``least`` times."""

    def hashes_of(rows: DataFrame) -> np.ndarray:
        return np.sort(rows.select("code").toArrow()["code"].to_numpy().view(np.uint64))

    few = known.limit(numbered + 1).count() <= numbered
    words = known.agg(F.sum("n")).first()[0] or 0
    heavy = hashes_of(known.filter(F.col("n") >= words * _HEAVY))  # at most 1 / _HEAVY words
    shared = texts.sparkSession.sparkContext.broadcast((_Codes(hashes_of(known) if few else None), heavy))
    columns = shared.value[0].columns

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, heavy = shared.value
        heavy = codes.encode(heavy)
        for batch in batches:
            for begin, end in text_slices(batch.column("text"), _SLICE):
                hashes, _, pieces, _ = _words(*(batch.column(c).slice(begin, end - begin) for c in ("text", "lang")))
                found = _edges(codes.encode(hashes), pieces)
                part = np.where(np.isin(found[:, :2], heavy).all(axis=1), mix(found[:, 2]) % np.uint64(_PARTS) + np.uint64(1), np.uint64(0))
                keys = np.column_stack([part, codes.pack(found)])
                order = np.lexsort(keys.T[:0:-1])
                keys, n = _merge(keys[order], np.ones(len(order), np.int64))
                yield pa.RecordBatch.from_arrays([*[pa.array(k.copy().view(np.int64)) for k in keys.T], pa.array(n)], ["part", *columns, "n"])

    def flows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = shared.value[0]
        last = {k: (np.zeros((0, k + 1), np.uint64), np.zeros(0, np.int64)) for k in range(2, _MOST_WORDS + 1)}

        def frequent(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            lists, counts = [], []
            for paths, f in found:
                # Two heavy words have a count in each part, which are added up later.
                enough = (f >= least) | ((paths[:, 0] != 0) & (paths.shape[1] == 3))
                lists += paths[enough, 1:].view(np.int64).tolist()
                counts.append(f[enough])
            return pa.RecordBatch.from_arrays([pa.array(lists, pa.list_(pa.int64())), pa.array(np.concatenate(counts))], ["words", "f"])

        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy().view(np.uint64) for c in ("part", *columns)], axis=1)
            n, words = batch.column("n").to_numpy(), codes.unpack(keys[:, 1:])
            found = []
            for k, (path, f) in last.items():
                full = words[:, k - 1] != 0
                paths, counts = _merge(np.vstack([path, np.column_stack([keys[full, 0], words[full, :k]])]), np.append(f, n[full]))
                last[k] = paths[-1:], counts[-1:]  # may go on in the next batch
                found.append((paths[:-1], counts[:-1]))
            yield frequent(found)
        yield frequent(list(last.values()))

    longs = ", ".join(f"{c} long" for c in ("part", *columns, "n"))
    dealt = texts.mapInArrow(edges, longs).repartition("part", *columns[: len(columns) // 2])
    phrases = dealt.sortWithinPartitions("part", *columns).mapInArrow(flows, "words array<long>, f long")
    return phrases.groupBy("words").agg(F.sum("f").alias("f")).filter(F.col("f") >= least)


def _passages(phrases: DataFrame) -> DataFrame:
    """(words, passage_words) of four-word phrases on a path that only ever goes on in one way."""
    nodes = phrases.filter("size(words) = 3").withColumnRenamed("words", "node")
    edges = phrases.filter("size(words) = 4").withColumn("id", F.xxhash64("words"))
    # An edge that carries the whole count of a node is the only one on that side.
    enters = edges.select(F.slice("words", 2, 3).alias("node"), "f", F.col("id").alias("a")).join(nodes, ["node", "f"])
    leaves = edges.select(F.slice("words", 1, 3).alias("node"), "f", F.col("id").alias("b"))
    paths = components(enters.join(leaves, ["node", "f"]).select("a", "b"))
    lengths = paths.groupBy("root").agg((F.count(F.lit(1)) + _MOST_WORDS - 1).alias("passage_words"))
    return edges.join(paths.join(lengths, "root"), F.col("id") == F.col("node")).select("words", "passage_words")


def association(a: str, left: str, right: str) -> Column:
    """2,000,000 a / (left + right), rounded down, in exact arithmetic."""
    number = "cast({} as decimal(20, 0))".format
    return F.expr(f"2000000BD * {number(a)} div ({number(left)} + {number(right)})")


def _without_pieces(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases but for those of which a longer one has at least ``percent`` per cent of the occurrences."""
    ends = F.expr("flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))")
    pieces = phrases.filter("size(words) > 2").select(F.explode(ends).alias("words"), "f").groupBy("words").agg(F.max("f").alias("longer"))
    return lookup_join(phrases, pieces, ["words"]).filter(F.expr(f"longer is null or 100 * longer < {percent} * f")).drop("longer")


def find_phrases(documents: DataFrame, *, least: int = 30, percent: int = 80, top: int = 2_000, numbered: int = NUMBERED_WORDS) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, from documents (text, lang).

    Texts are lower-cased (A to Z) and split into pieces at . , ; : ! ? and line
    ends, and pieces into words at spaces and tabs.  A phrase lies within one piece.
    It counts if it occurs at least ``least`` times and no longer such phrase has
    ``percent`` per cent of its occurrences.  Its score is the least ``association``
    over all ways to cut it in two; ties go to the shortest first part.

    Returns lang, rank, phrase, a (occurrences), l and r (those of the two parts),
    n (all words of the language), score and passage_words (the length of the longer
    passage that a four-word phrase is a piece of, else the phrase's own).  Ranks go
    by score, then a, then phrase.  A null language is ``und``; null and empty texts
    have no words.  Repeated rows count each.  Words are known by 64-bit hashes.  Up to
    ``numbered`` frequent words are sent to all tasks.
    """
    bound_batches(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    words = texts.mapInArrow(_count_words, "lang string, code long, word binary, n long")
    words = cut_lineage(words.groupBy("lang", "code", "word").agg(F.sum("n").alias("n")))
    known = cut_lineage(words.filter(F.col("n") >= least))
    phrases = cut_lineage(_frequent_phrases(texts, known, least, numbered))
    counts = cut_lineage(phrases.unionByName(known.select(F.array("code").alias("words"), F.col("n").alias("f"))))

    cuts = cut_lineage(_without_pieces(phrases, percent)).withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
    cuts = cuts.select("words", F.col("f").alias("a"), "k", F.slice("words", F.lit(1), F.col("k")).alias("first"), F.expr("slice(words, k + 1, size(words) - k)").alias("rest"))
    cuts = cut_lineage(lookup_join(cuts, counts.toDF("first", "l"), ["first"]))
    cuts = lookup_join(cuts, counts.toDF("rest", "r"), ["rest"]).withColumn("score", association("a", "l", "r"))
    scored = cuts.groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("words", "a", "cut.*", F.get("words", F.lit(0)).alias("code"))
    scored = lookup_join(scored, known.select("code", "lang"), ["code"]).drop("code", "k")

    order = [F.desc("score"), F.desc("a")]
    best = cut_lineage(scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top))
    spelt = lookup_join(best.select("words", F.posexplode("words").alias("i", "code")), known.select("code", "word"), ["code"])
    spelt = spelt.groupBy("words").agg(F.array_sort(F.collect_list(F.struct("i", F.col("word").cast("string").alias("word")))).alias("spelt"))
    named = best.join(spelt, "words").withColumn("phrase", F.array_join("spelt.word", " "))
    named = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))).filter(F.col("rank") <= top)
    named = lookup_join(named, words.groupBy("lang").agg(F.sum("n").alias("n")), ["lang"]).join(_passages(phrases), "words", "left")
    return named.select("lang", "rank", "phrase", "a", "l", "r", "n", "score", F.coalesce("passage_words", F.size("words")).alias("passage_words"))
