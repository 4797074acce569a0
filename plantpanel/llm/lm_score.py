"""Score texts by a byte model and by a word-frequency baseline, both learned from the corpus.

Counts of byte n-grams and of words are gathered over all training texts by
Spark.  At most ``grams`` n-grams and ``frequent`` words, those with the highest
counts, are broadcast.  All others stay in tables and are looked up by a join, so
scores are those of the whole model whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpanel.llm import ppm
from plantpanel.llm.batches import bound_batches
from plantpanel.llm.words import text_slices, word_hashes
from plantpanel.session import cut_lineage

_MERGE_AT = 4_000_000
#: Contexts of fewer bytes are broadcast whole; their number depends on the alphabet, not on the corpus.
_NEAR = 3
#: N-grams that one task holds while it codes those that aren't broadcast.
_PART = 500_000


class _Counter:
    """Counts of 64-bit keys; hands them out whenever it has grown large."""

    def __init__(self, kind: str):
        self.kind, self.parts, self.held = kind, [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.parts.append((keys, counts))
        self.held += len(keys)
        if self.held > _MERGE_AT:
            keys, counts = self._merged()
            self.parts, self.held = [(keys, counts)], len(keys)
            if len(keys) > _MERGE_AT // 2:
                yield from self.rest()

    def _merged(self) -> tuple[np.ndarray, np.ndarray]:
        return ppm.count_keys(np.concatenate([k for k, _ in self.parts]), np.concatenate([c for _, c in self.parts]))

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.parts:
            keys, counts = self._merged()
            self.parts, self.held = [], 0
            for at in range(0, len(keys), 100_000):
                own = keys[at : at + 100_000].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([self.kind] * len(own)), pa.array(own), pa.array(counts[at : at + 100_000])],
                    ["kind", "key", "count"],
                )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams, words, texts_seen = _Counter("gram"), _Counter("word"), 0
    for batch in batches:
        column = batch.column(0)
        texts = column.to_pylist()
        texts_seen += len(texts)
        for begin, end in text_slices(column):
            keys, _ = ppm.symbol_keys(texts[begin:end])
            yield from grams.add(*ppm.count_keys(keys))
            yield from words.add(*ppm.count_keys(word_hashes(column.slice(begin, end - begin))[0]))
    yield from grams.rest()
    yield from words.rest()
    if texts_seen:
        yield pa.RecordBatch.from_arrays([pa.array(["end"]), pa.array([0]), pa.array([texts_seen])], ["kind", "key", "count"])


def _least_count(counts: DataFrame, most: int) -> int:
    """The smallest power of two that at most ``most`` rows of ``counts`` reach."""
    steps = [1 << i for i in range(40)]
    reach = counts.agg(*[F.count(F.when(F.col("count") >= s, 1)).alias(str(s)) for s in steps]).first()
    return next(s for s in steps if reach[str(s)] <= most)


def _pairs(df: DataFrame, value: str = "count") -> tuple[np.ndarray, np.ndarray]:
    table = df.select("key", value).toArrow()
    keys = table.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table.column(value).to_numpy()[order]


def _level(grams: DataFrame, k: int) -> DataFrame:
    """Counts of the n-grams with ``k`` bytes of context."""
    if k == ppm.ORDER:
        return grams
    return grams.groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1)).alias("key")).agg(F.sum("count").alias("count"))


def _frequent_codes(grams: DataFrame, least: int) -> DataFrame:
    """The code (key, code) of each n-gram that occurs at least ``least`` times."""
    context = F.shiftright("key", 8).alias("context")
    totals = grams.groupBy(context).agg(F.sum("count").alias("total"))
    listed = grams.filter(F.col("count") >= least).select("key", "count", context)
    return listed.join(totals, "context").select("key", (F.log10(F.col("count") - 0.5) - F.log10("total")).alias("code"))


def _codes(keys: DataFrame, grams: DataFrame) -> DataFrame:
    """The code (key, code) of each distinct symbol in ``keys``, by the model of all ``grams``.

    The contexts of a symbol, long and short, end with the same bytes.  So rows are dealt
    out by the last bytes of context, and each task has all counts that its symbols need.
    """
    shared = grams.sparkSession.sparkContext.broadcast([_pairs(_level(grams, k)) for k in range(_NEAR)])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("key").to_numpy().view(np.uint64), b.column("count").to_numpy()) for b in batches]
        if not parts:
            return
        own, counts = (np.concatenate(p) for p in zip(*parts))
        seen = counts > 0
        wanted = own[~seen]
        if not len(wanted):
            return
        longer = [ppm.count_keys(own[seen] & np.uint64((1 << 8 * (k + 1)) - 1), counts[seen]) for k in range(_NEAR, ppm.ORDER + 1)]
        model = ppm.Model(shared.value + longer)
        for at in range(0, len(wanted), 100_000):
            some = wanted[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some.view(np.int64)), pa.array(model.code(some).astype(np.float64))], ["key", "code"])

    rows = cut_lineage(keys.distinct().select("key", F.lit(0).cast("long").alias("count"))).unionByName(grams.select("key", "count"))
    parts = max(grams.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // _PART))
    near = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * _NEAR) - 1))
    return rows.repartition(parts, near).mapInArrow(code, "key long, code double")


def score_texts(
    documents: DataFrame, training: Column, *, grams: int = 2_000_000, frequent: int = 500_000
) -> DataFrame:
    """Score every document (doc_id, text), learning from the rows where ``training`` holds.

    Texts are lower-cased (ASCII) and read as words, then an end token.  Returns,
    for each row: doc_id, trained_on, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by smoothed word frequency) and
    score (that of the byte model).  A null text is empty and has the end token
    only.  Repeated rows are scored each; other columns are not read.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(training, F.lit(False)).alias("trained_on"))
    counted = rows.filter("trained_on").select("text").mapInArrow(_count, "kind string, key long, count long")
    counts = cut_lineage(counted.groupBy("kind", "key").agg(F.sum("count").alias("count")))
    words, bytes_ = counts.filter("kind = 'word'"), counts.filter("kind = 'gram'")
    total, distinct = counts.filter("kind != 'gram'").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("key")).first()
    ends = counts.filter("kind = 'end'").agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]

    least = _least_count(bytes_, grams)
    whole = least == 1
    if whole:
        model = ppm.Model([_pairs(_level(bytes_, k)) for k in range(ppm.ORDER + 1)])
    else:
        model = ppm.Listed(*_pairs(_frequent_codes(bytes_, least), "code"))
    listed = words.filter(F.col("count") >= _least_count(words, frequent))
    norm = np.log10(total + 0.5 * (distinct + 1))
    known = spark.sparkContext.broadcast((model, *_pairs(listed)))
    end_score = float(np.log10(ends + 0.5) - norm)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, keys, times = known.value
        logs = np.log10(times + 0.5) - norm
        for batch in batches:
            column = batch.column("text")
            texts = column.to_pylist()
            for begin, end in text_slices(column):
                symbols, bounds = ppm.symbol_keys(texts[begin:end])
                codes = model.code(symbols).astype(np.float64)
                absent = np.isnan(codes)
                sums = np.add.reduceat(np.where(absent, 0, codes), bounds[:-1])
                upto_absent = np.concatenate([[0], np.cumsum(absent)])[bounds].astype(np.int32)
                own, edges = word_hashes(column.slice(begin, end - begin))
                at = np.minimum(np.searchsorted(keys, own), max(0, len(keys) - 1))
                found = keys[at] == own if len(keys) else np.zeros(len(own), bool)
                upto = np.concatenate([[0.0], np.cumsum(np.where(found, logs[at], 0) if len(keys) else np.zeros(len(own)))])
                seen, rare = np.concatenate([[0], np.cumsum(found)]), own[~found].view(np.int64)
                offsets = (edges - seen[edges]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).slice(begin, end - begin) for c in ("row", "doc_id", "trained_on")),
                        pa.array(np.diff(edges) + 1),
                        pa.array(np.diff(seen[edges])),
                        pa.array(np.diff(upto[edges])),
                        pa.array(sums),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(rare)),
                        pa.ListArray.from_arrays(pa.array(upto_absent), pa.array(symbols[absent].view(np.int64))),
                    ],
                    ["row", "doc_id", "trained_on", "n_tokens", "n_frequent", "frequent_score", "score", "rare", "rare_grams"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = cut_lineage(
        rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            score,
            f"row long, doc_id {kind}, trained_on boolean, n_tokens long, n_frequent long, frequent_score double, score double, rare array<long>, rare_grams array<long>",
        )
    )
    rare = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(words.select("key", "count"), "key", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(F.coalesce("count", F.lit(0)) + F.lit(0.5)) - F.lit(float(norm))).alias("rare_score"),
            F.count("count").alias("n_rare"),
        )
    )
    if not whole:
        symbols = scored.select("row", F.explode("rare_grams").alias("key"))
        coded = symbols.join(_codes(symbols.select("key"), bytes_), "key").groupBy("row").agg(F.sum("code").alias("rare_code"))
        scored = scored.join(coded, "row", "left").withColumn("score", F.col("score") + F.coalesce("rare_code", F.lit(0.0)))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "trained_on",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0)) + F.lit(end_score)).alias("base_score"),
        "score",
    )
