"""Removal of lines that several documents share, which later insertions and deletions keep right.

An index holds three written tables:

* ``holders``: which document holds which line, as counts that additions raise and
  removals lower;
* ``repeated``: the exact reference count and first document of every line that at
  least two documents hold;
* ``filters``: the same lines in cuckoo filters, one a shard, of about three bytes a line.

When texts are cleaned, the filters pick the few lines that may be repeated, and
only those are looked up in the exact table.  A cuckoo filter can forget a line, so
a line whose other holders are deleted comes back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpanel.llm.batches import bound_batches
from plantpanel.llm.words import mix
from plantpanel.operators.joins import lookup_join
from plantpanel.session import cut_lineage

_WHITE = b" \t\n\x0b\x0c\r"
#: Bytes that continue a character in UTF-8.
_CONTINUED = bytes(range(0x80, 0xC0))
_BUCKETS, _SLOTS = 1024, 4
#: Filters up to this size in all are sent to every task; larger ones are passed over.
_BROADCAST_BYTES = 48 << 20


@dataclass(frozen=True)
class LineIndex:
    holders: DataFrame  # line, doc_id, held
    repeated: DataFrame  # line, first_doc, n_docs
    filters: DataFrame  # shard, slots
    shards: int
    shortest: int


class CuckooFilter:
    """A set of 128-bit digests; each leaves a 16-bit mark in one of its two buckets.

    ``slots`` has a row for each bucket; 0 is free.  Where marks find no place, all
    buckets get more slots.
    """

    def __init__(self, slots: bytes | None = None):
        kept = np.zeros((_BUCKETS, _SLOTS), np.uint16) if slots is None else np.frombuffer(slots, np.uint16).reshape(_BUCKETS, -1)
        self.slots = kept.copy()

    @staticmethod
    def _marks(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first bucket and the mark of each digest (rows of two 64-bit numbers)."""
        return (digests[:, 1] % np.uint64(_BUCKETS)).astype(np.int64), (digests[:, 1] >> np.uint64(48)).astype(np.uint16) | np.uint16(1)

    @staticmethod
    def _other(bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(mark.astype(np.uint64)) % np.uint64(_BUCKETS)).astype(np.int64)

    @staticmethod
    def _nth(*keys: np.ndarray) -> np.ndarray:
        """The place of each element among those with the same keys."""
        order = np.lexsort(keys)
        new = np.ones(len(order), bool)
        new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
        begin = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        nth = np.empty(len(order), np.int64)
        nth[order] = np.arange(len(order)) - begin
        return nth

    def _take(self, wanted: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each row of ``wanted`` has more than ``nth`` true places, and the place after those."""
        counts = np.cumsum(wanted, axis=1)
        return counts[:, -1] > nth, (counts > nth[:, None]).argmax(axis=1)

    def add(self, digests: np.ndarray) -> None:
        bucket, mark = self._marks(digests)
        turn = 0
        while len(bucket):
            fits, place = self._take(self.slots[bucket] == 0, self._nth(bucket))
            self.slots[bucket[fits], place[fits]] = mark[fits]
            bucket, mark, turn = bucket[~fits], mark[~fits], turn + 1
            if turn % 64 == 0:
                self.slots = np.hstack([self.slots, np.zeros((_BUCKETS, _SLOTS), np.uint16)])
            elif turn > 1:  # one newcomer a bucket takes the place of an older mark, which moves instead
                _, one = np.unique(bucket, return_index=True)
                column = turn % self.slots.shape[1]
                mark[one], self.slots[bucket[one], column] = self.slots[bucket[one], column], mark[one].copy()
            bucket = self._other(bucket, mark)

    def remove(self, digests: np.ndarray) -> None:
        """Take out digests that were added before."""
        bucket, mark = self._marks(digests)
        for _ in range(2):
            found, place = self._take(self.slots[bucket] == mark[:, None], self._nth(bucket, mark))
            self.slots[bucket[found], place[found]] = 0
            bucket, mark = self._other(bucket[~found], mark[~found]), mark[~found]

    def may_hold(self, digests: np.ndarray) -> np.ndarray:
        bucket, mark = self._marks(digests)
        here = (self.slots[bucket] == mark[:, None]).any(axis=1)
        return here | (self.slots[self._other(bucket, mark)] == mark[:, None]).any(axis=1)


def _line_digest(line: bytes, shortest: int) -> bytes | None:
    """The digest of a line's key: stripped and with A-Z lower-cased; none for keys that are too short."""
    key = line.strip(_WHITE).lower()
    if len(key) < shortest or len(key.translate(None, _CONTINUED)) < shortest:
        return None
    return blake2b(key, digest_size=16).digest()


def _numbers(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def _shard(shards: int) -> Column:
    """The shard of a line, equal to its digest's first 32 bits modulo ``shards``."""
    return F.conv(F.hex(F.substring("line", 1, 4)), 16, 10).cast("long") % shards


def _shards_of(digests: list[bytes], shards: int) -> np.ndarray:
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4)[:, 0] % shards


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.col("text").cast("binary").alias("text"))


def _held_lines(documents: DataFrame, index: LineIndex, filters: dict[int, bytes] | None = None) -> DataFrame:
    """(line, doc_id) for the distinct lines of each row; with ``filters``, only lines that these may hold."""
    shortest, shards = index.shortest, index.shards
    known = filters and documents.sparkSession.sparkContext.broadcast(filters)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = known and {shard: CuckooFilter(slots) for shard, slots in known.value.items()}
        for batch in batches:
            lines, owner = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                own = {_line_digest(line, shortest) for line in (text or b"").split(b"\n")} - {None}
                lines += own
                owner += [i] * len(own)
            if chosen and lines:
                shard, numbers, keep = _shards_of(lines, shards), _numbers(lines), np.zeros(len(lines), bool)
                for s in np.unique(shard).tolist():
                    if s in chosen:
                        keep[shard == s] = chosen[s].may_hold(numbers[shard == s])
                at = np.flatnonzero(keep).tolist()
                lines, owner = [lines[i] for i in at], [owner[i] for i in at]
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary()), batch.column("doc_id").take(pa.array(owner, pa.int64()))], ["line", "doc_id"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return _texts(documents).filter("doc_id is not null").mapInArrow(held, f"line binary, doc_id {kind}")


def _refresh(shard: tuple, filters: pa.Table, changes: pa.Table) -> pa.Table:
    """One shard's filter after its changed lines were added or taken out."""
    kept = CuckooFilter(filters["slots"][0].as_py() if len(filters) else None)
    step = changes["step"].to_numpy()
    if len(step):
        lines = _numbers(changes["line"].to_pylist())
        kept.remove(lines[step < 0])
        kept.add(lines[step > 0])
    return pa.table({"shard": pa.array([shard[0].as_py()], pa.int64()), "slots": pa.array([kept.slots.tobytes()], pa.binary())})


def empty_index(documents: DataFrame, *, shortest: int = 10, shards: int = 256) -> LineIndex:
    """An index without documents, for ids of the type that ``documents`` has.

    Lines of fewer than ``shortest`` characters never count as shared.  One task
    handles the changed lines of a shard, so very large indexes need more ``shards``.
    """
    spark, kind = documents.sparkSession, documents.schema["doc_id"].dataType.simpleString()
    return LineIndex(
        spark.createDataFrame([], f"line binary, doc_id {kind}, held int"),
        spark.createDataFrame([], f"line binary, first_doc {kind}, n_docs long"),
        spark.createDataFrame([], "shard long, slots binary"),
        shards,
        shortest,
    )


def _update(index: LineIndex, documents: DataFrame, step: int) -> LineIndex:
    bound_batches(documents.sparkSession)
    change = cut_lineage(_held_lines(documents, index).withColumn("held", F.lit(step)))
    lines = change.select("line").distinct()
    new = index.holders.isEmpty()
    touched = change if new else change.unionByName(index.holders.join(lines, "line", "left_semi"))
    held = touched.groupBy("line", "doc_id").agg(F.sum("held").alias("held")).filter("held > 0")
    counts = held.groupBy("line").agg(F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("n_docs"))
    counts = cut_lineage(counts.filter("n_docs > 1"))
    if new:
        repeated, steps = counts, counts.select("line", F.lit(1).alias("step"))
    else:
        repeated = cut_lineage(index.repeated.join(lines, "line", "left_anti").unionByName(counts))
        before = index.repeated.join(lines, "line", "left_semi").select("line", F.lit(-1).alias("step"))
        steps = before.unionByName(counts.select("line", F.lit(1).alias("step"))).groupBy("line").agg(F.sum("step").cast("int").alias("step"))
    changed = steps.filter("step != 0").withColumn("shard", _shard(index.shards))
    filters = index.filters.groupBy("shard").cogroup(changed.groupBy("shard")).applyInArrow(_refresh, "shard long, slots binary")
    return LineIndex(change if new else index.holders.unionByName(change), repeated, cut_lineage(filters), index.shards, index.shortest)


def add_documents(index: LineIndex, documents: DataFrame) -> LineIndex:
    """The index with ``documents`` (doc_id, text) added.  Rows without doc_id are left out."""
    return _update(index, documents, 1)


def remove_documents(index: LineIndex, documents: DataFrame) -> LineIndex:
    """The index without ``documents``, which must have the texts with which they were added.

    A document added twice has to be removed twice.
    """
    return _update(index, documents, -1)


def drop_repeated_lines(documents: DataFrame, index: LineIndex) -> DataFrame:
    """Documents (doc_id, text) without the lines that a document of smaller doc_id in the index holds too.

    Lines end at line feeds and are the same if they differ only in outer white space
    and in the case of A to Z.  The first document keeps all its copies of a line.
    Returns doc_id, text (the lines left), n_lines (before) and n_dropped.  A null or
    empty text is one empty line.  Rows that share a doc_id count as one document;
    rows without one keep all lines.  Other columns aren't read.
    """
    bound_batches(documents.sparkSession)
    size = index.filters.agg(F.sum(F.length("slots"))).first()[0] or 0
    filters = {r["shard"]: r["slots"] for r in index.filters.collect()} if size <= _BROADCAST_BYTES else None
    if filters == {}:
        maybe = _held_lines(documents, index).limit(0)
    else:
        maybe = _held_lines(documents, index, filters)
    maybe = cut_lineage(maybe)
    later = lookup_join(maybe, index.repeated.select("line", "first_doc"), ["line"]).filter("doc_id > first_doc")
    drops = cut_lineage(later.groupBy("doc_id").agg(F.collect_set("line").alias("drops")))
    shortest = index.shortest

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, dropped in zip(batch.column("text").to_pylist(), batch.column("drops").to_pylist()):
                lines = (text or b"").split(b"\n")
                gone = set(dropped or ())
                kept = [line for line in lines if _line_digest(line, shortest) not in gone] if gone else lines
                texts.append(b"\n".join(kept))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                ["doc_id", "text", "n_lines", "n_dropped"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    cleaned = _texts(documents).join(drops, "doc_id", "left").mapInArrow(clean, f"doc_id {kind}, text binary, n_lines long, n_dropped long")
    return cleaned.withColumn("text", F.col("text").cast("string"))
