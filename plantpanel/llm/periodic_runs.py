"""Runs of words that repeat with a fixed period, such as looped or stuttering text.

A run that goes through its period at least ``repeats`` times holds none of its
words less often.  So a word that occurs more rarely within its segment splits
the segment there, and the parts are split again by their own frequencies until
nothing changes.  Little of ordinary text is left.

What is left is scanned at every lag: the segment is cut into blocks as long as
the lag, and a run shows as neighbouring blocks that are equal.  Hashes of all
blocks come from one array of sums, so all lags of n words take about n log n
comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpanel.llm.batches import bound_batches
from plantpanel.llm.words import CASED, text_slices, word_hashes

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Pairs of blocks compared at once.
_PAIRS = 1 << 20
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def frequent_segments(words: np.ndarray, bounds: np.ndarray, repeats: int, shortest: int) -> list[tuple[int, int]]:
    """Stretches of the texts in which every word occurs at least ``repeats`` times."""
    settled = []
    at, segment = np.arange(len(words)), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    while len(at):
        # Two words that share a key by chance can only keep a segment longer than need be.
        _, key, count = np.unique(words[at] ^ (segment.astype(np.uint64) * _BASE), return_inverse=True, return_counts=True)
        keep = count[key] >= repeats
        whole = np.bincount(segment[~keep], minlength=segment[-1] + 1) == 0
        begin = np.flatnonzero(np.diff(segment, prepend=-1))
        end = np.append(begin[1:], len(at))
        settled += [(int(at[a]), int(at[b - 1]) + 1) for a, b in zip(begin, end) if whole[segment[a]] and b - a >= shortest]
        keep &= ~whole[segment]
        at, segment = at[keep], segment[keep]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(segment) != 0)
        segment = np.cumsum(new) - 1
        long = np.bincount(segment)[segment] >= shortest if len(at) else new
        at, segment = at[long], np.unique(segment[long], return_inverse=True)[1]
    return sorted(settled)


def _equal_blocks(sums: np.ndarray, powers: np.ndarray, lags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(lag, begin, end) of stretches in which at least three blocks in a row are equal."""
    pairs = (len(sums) - 1) // lags - 1
    lag = np.repeat(lags, pairs)
    place = (np.arange(len(lag)) - np.repeat(np.cumsum(pairs) - pairs, pairs)) * lag
    middle = sums[place + lag]
    same = (middle - sums[place]) * powers[lag] == sums[place + 2 * lag] - middle
    first, last = same.copy(), same.copy()
    joined = same[1:] & same[:-1] & (lag[1:] == lag[:-1])
    first[1:] &= ~joined
    last[:-1] &= ~joined
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    first, last = first[last > first], last[last > first]
    return lag[first], place[first], place[last] + 2 * lag[first]


def periodic_runs(words: np.ndarray, repeats: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in one array of word hashes, by start, then period.

    ``repeats`` is at least 4, so that three whole blocks fit into any run.
    """
    lags = np.arange(1, len(words) // repeats + 1)
    powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(words) // repeats, _BASE)))
    steps = np.multiply.accumulate(np.append(np.uint64(1), np.full(max(0, len(words) - 1), _BASE)))[: len(words)]
    sums = np.append(np.uint64(0), np.cumsum(words * steps))
    work = np.cumsum(len(words) // lags) // _PAIRS
    runs: list[tuple[int, int, int]] = []
    starts, reach = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for part in np.split(lags, np.flatnonzero(np.diff(work)) + 1):
        lag, begin, end = _equal_blocks(sums, powers, part) if len(part) else (part,) * 3
        while len(lag):
            if runs:  # a stretch inside a run of a smaller period only repeats that run
                before = np.searchsorted(starts, begin, "right")
                new = (before == 0) | (reach[before - 1] < end)
                lag, begin, end = lag[new], begin[new], end[new]
            if not len(lag):
                break
            now, found = lag[0], []
            here = lag == now
            for a, b in zip(begin[here].tolist(), end[here].tolist()):
                q = int(now)
                if not np.array_equal(words[a : b - q], words[a + q : b]):
                    continue  # equal hashes of different blocks
                left, right = max(0, a - q), min(len(words), b + q)
                unlike = np.flatnonzero(words[left:a] != words[left + q : a + q])
                a = left + int(unlike[-1]) + 1 if len(unlike) else left
                unlike = np.flatnonzero(words[b:right] != words[b - q : right - q])
                b = b + int(unlike[0]) if len(unlike) else right
                if b - a >= max(shortest, repeats * q):
                    found.append((a, b - a, q))
            lag, begin, end = lag[~here], begin[~here], end[~here]
            if found:
                runs = sorted(runs + found)
                starts = np.array([s for s, _, _ in runs])
                reach = np.maximum.accumulate(np.array([s + n for s, n, _ in runs]))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _without_repeats(text: bytes | None, runs: list[tuple[int, int, int]]) -> bytes:
    """The text's words joined by single spaces, each run cut to its first period."""
    words = (text or b"").split()
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def find_periodic_runs(documents: DataFrame, *, repeats: int = 4, shortest: int = 6) -> DataFrame:
    """Periodic runs of words in each document (doc_id, text), and the text without the repeats.

    A run is a stretch of consecutive words with smallest period q, at least
    ``repeats`` periods and ``shortest`` words long, that no neighbouring word
    extends.  Words are separated by spaces and ASCII control white space; capitals
    count.  Returns doc_id, runs (start, length, period; by start, then period),
    strongest (the run with most periods; ties go to the smallest start, then
    period; null without runs) and collapsed (the words left when each run keeps its
    first period, joined by one space).  Null and empty texts have no runs and an
    empty collapsed text.  Repeated rows are judged each; other columns aren't read.
    """
    bound_batches(documents.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in text_slices(batch.column("text")):
                texts = batch.column("text").slice(begin, end - begin)
                words, bounds = word_hashes(texts, CASED)
                found: list[list] = [[] for _ in range(len(texts))]
                for a, b in frequent_segments(words, bounds, repeats, shortest):
                    text = int(np.searchsorted(bounds, a, "right")) - 1
                    shift = a - int(bounds[text])
                    found[text] += [(s + shift, n, q) for s, n, q in periodic_runs(words[a:b], repeats, shortest)]
                best = [min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else None for runs in found]
                flat = np.array([run for runs in found for run in runs], np.int64).reshape(-1, 3)
                offsets = np.cumsum([0, *map(len, found)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(begin, end - begin),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(_RUN))),
                        pa.array([run and dict(zip(("start", "length", "period"), run)) for run in best], _RUN),
                        pa.array([_without_repeats(t, runs) for t, runs in zip(texts.to_pylist(), found)], pa.binary()),
                    ],
                    ["doc_id", "runs", "strongest", "collapsed"],
                )

    run = "struct<start: long, length: long, period: long>"
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(search, f"doc_id {kind}, runs array<{run}>, strongest {run}, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
