"""Text quality by a generalised additive model with pairwise interactions.

Every text becomes a few measures of its characters and words.  Boosting visits
them in turn and fits a shallow tree to what is still unexplained, a small step
each time; the trees of a measure add up to one lookup table over its bins.  The
pairs of measures that explain most of the rest get tables of their own.  A
score is the sum of one entry from each table, so it can be read and audited.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpanel.llm.batches import bound_batches
from plantpanel.llm.sampling import bounded_sample
from plantpanel.llm.words import mix, text_bytes, text_slices, word_hashes

MEASURES = (
    "log_words",
    "word_bytes",
    "capitals",
    "digits",
    "symbols",
    "marks",
    "line_breaks",
    "distinct_words",
    "repeated_next",
    "repeated_pairs",
    "lone_symbols",
)


def _kind(characters: bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(characters)] = 1
    return table


_CAPITALS, _DIGITS = _kind(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _kind(b"0123456789")
_SYMBOLS, _MARKS = _kind(b"#$%&*+/<=>@[\\]^_`{|}~"), _kind(b"!?")


def measure(column: pa.Array) -> np.ndarray:
    """MEASURES of each text, a row a text; an empty text has zeros."""
    data, offsets = text_bytes(column)
    own = data[offsets[0] : offsets[-1]]
    edges = offsets - offsets[0]
    size = np.maximum(1, np.diff(edges))

    def share(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges]) / size

    words, bounds = word_hashes(column)
    count = np.diff(bounds)
    some = np.maximum(1, count)
    text = np.repeat(np.arange(len(count)), count)
    next_same = np.concatenate([(words[1:] == words[:-1]) & (text[1:] == text[:-1]), [False]]) if len(words) else np.zeros(0, bool)

    def distinct(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
        order = np.lexsort((keys, owner))
        keys, owner = keys[order], owner[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
        return np.bincount(owner[new], minlength=len(count))

    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    within = text[1:] == text[:-1]
    symbols = _SYMBOLS[own]
    lone = symbols * np.concatenate([[0], own[:-1] == 32])[: len(own)]
    return np.stack(
        [
            np.log1p(count),
            np.minimum(50, size * (count > 0) / some),
            share(_CAPITALS[own]),
            share(_DIGITS[own]),
            share(symbols),
            share(_MARKS[own]),
            share(own == 10) * size / some,
            distinct(words, text) / some,
            np.diff(np.concatenate([[0], np.cumsum(next_same)])[bounds]) / some,
            1 - (distinct(pairs[within], text[1:][within]) + 1) / some if len(words) else np.zeros(len(count)),
            share(lone),
        ],
        axis=1,
    ).astype(np.float64) * (count > 0)[:, None]


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Leaf value for each bin, from a tree that cuts the bins at most ``depth`` levels deep."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + 1.0))


def _crossed_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values and gain of the best tree that cuts a grid of bins once each way."""
    cg, ch = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)

    def corners(c: np.ndarray) -> list[np.ndarray]:
        a, row, col, total = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1], c[-1, -1]
        return [a, row - a, col - a, total - row - col + a]

    quarters = list(zip(corners(cg), corners(ch)))
    gain = sum(_gain(x, y) for x, y in quarters)
    i, j = np.unravel_index(int(gain.argmax()), gain.shape)
    value = [x[i, j] / (y[i, j] + 1.0) for x, y in quarters]
    leaf = np.empty_like(g)
    leaf[: i + 1, : j + 1], leaf[: i + 1, j + 1 :], leaf[i + 1 :, : j + 1], leaf[i + 1 :, j + 1 :] = value
    return leaf, float(gain[i, j])


@dataclass
class AdditiveModel:
    """``base`` plus a table entry for each measure and for each pair in ``pairs``; the sum is a log-odds."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, i], "right") for i, e in enumerate(self.edges)], axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of measures."""
        at = self.bins(values)
        total = np.full(len(values), self.base)
        for i, table in enumerate(self.tables):
            total += table[at[:, i]]
        for i, j, table in self.pairs:
            total += table[at[:, i], at[:, j]]
        return 1 / (1 + np.exp(-total))


def fit(values: np.ndarray, labels: np.ndarray, *, rounds: int = 200, rate: float = 0.1, bins: int = 32, pairs: int = 5) -> AdditiveModel:
    """Fit by cyclic boosting.  Without labels of both kinds the model is constant."""
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    cuts = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(v, cuts)) if len(v) else np.zeros(0) for v in values.T]
    model = AdditiveModel(float(np.log(mean / (1 - mean))), edges, [np.zeros(len(e) + 1) for e in edges], [])
    if len(np.unique(labels)) < 2:
        return model
    at = model.bins(values)
    total = np.full(len(values), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            g, h = (np.bincount(at[:, i], x, len(table)) for x in slopes())
            step = rate * _tree(g, h, 2)
            table += step
            total += step[at[:, i]]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        cell = at[:, i] * shape[1] + at[:, j]
        return cell, *(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in slopes())

    wide = [i for i, t in enumerate(model.tables) if len(t) > 1]
    ranked = sorted(combinations(wide, 2), key=lambda p: -_crossed_tree(*grid(*p)[1:])[1])[:pairs]
    model.pairs = [(i, j, np.zeros((len(model.tables[i]), len(model.tables[j])))) for i, j in ranked]
    for _ in range(rounds):
        for i, j, table in model.pairs:
            cell, g, h = grid(i, j)
            step = rate * _crossed_tree(g, h)[0]
            table += step
            total += step.ravel()[cell]
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, *, sample: int = 20_000) -> AdditiveModel:
    """A model of ``labels`` (doc_id, quality 0 or 1; other values are ignored) from the texts of ``documents``.

    It learns from at most ``sample`` labels, chosen by a hash.
    """
    bound_batches(documents.sparkSession)
    known = bounded_sample(labels.filter("quality in (0, 1)").select("doc_id", "quality"), ["doc_id", "quality"], sample)
    taught = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("quality", F.xxhash64("doc_id", "text").alias("row"), _measured("text").alias("measures"))
    rows = taught.orderBy("row", "quality").limit(sample).toPandas()
    values = np.stack(rows.measures.to_numpy()) if len(rows) else np.zeros((0, len(MEASURES)))
    return fit(values, rows.quality.to_numpy(np.float64))


def _all_measures(texts: pa.Array) -> np.ndarray:
    parts = [measure(texts.slice(begin, end - begin)) for begin, end in text_slices(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(MEASURES)))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _measured(texts: pa.Array) -> pa.Array:
    values = _all_measures(texts)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(MEASURES)), pa.array(values.ravel()))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """The probability that a text is of good quality; a null text is scored as an empty one."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(_all_measures(texts)))

    return score(text)


def score_quality(documents: DataFrame, labels: DataFrame, *, sample: int = 20_000) -> DataFrame:
    """The probability that each document (doc_id, text) is of good quality: doc_id and score.

    Only the text enters a score.  There is one row for each input row.  Without
    labels of both kinds all scores are equal.
    """
    model = learn_quality(documents, labels, sample=sample)
    return documents.select("doc_id", quality_score(F.col("text"), model).alias("score"))
