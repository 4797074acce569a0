"""Approximate nearest neighbours by inner product, on robust-pruned directed graphs.

Equal vectors are indexed once.  The distinct ones are dealt to shards, and each
shard gets a graph: a greedy search from its centre proposes neighbours for every
vector, and pruning keeps an edge only if no kept neighbour is much nearer to its
end, so that edges point in diverse directions.  A beam search then follows the
edges for many queries at once.  Every query searches every shard.

One more coordinate gives all vectors of a shard the same length.  The largest
inner product then is the smallest distance, whatever the lengths were.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpanel.session import cut_lineage

_SHARD = 8_192
_QUERIES = 20_000
_DEGREE, _BUILD_BEAM, _SLACK = 32, 64, 1.2
_BATCH = 256


def _level(vectors: np.ndarray) -> np.ndarray:
    """The vectors with a coordinate that makes their lengths equal."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(np.maximum(0, squares.max() - squares))]).astype(np.float32)


def beam_search(points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int, wide: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best points that a search meets for each query, best first, and their products (-inf: none)."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(points) + 1), bool)
    seen[:, [start, -1]] = True
    found = np.full((n, beam), -1, np.int32)
    value = np.full((n, beam), -np.inf, np.float32)
    found[:, 0], value[:, 0] = start, queries @ points[start]
    open_ = np.zeros((n, beam), bool)
    open_[:, 0] = True
    while open_.any():
        # The best few unexpanded points come first, as the beam is sorted.
        order = np.argsort(~open_, axis=1, kind="stable")[:, :wide]
        chosen = np.where(open_[rows, order], found[rows, order], -1)
        open_[rows, order] = False
        near = np.where(chosen[..., None] >= 0, graph[chosen], -1).reshape(n, -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[rows, near]] = -1
        seen[rows, near] = True
        new = np.where(near >= 0, np.einsum("ijk,ik->ij", points[near], queries), -np.inf)
        value, found = np.concatenate([value, new], axis=1), np.concatenate([found, near], axis=1)
        open_ = np.concatenate([open_, near >= 0], axis=1)
        best = np.argsort(-value, axis=1, kind="stable")[:, :beam]
        value, found, open_ = value[rows, best], found[rows, best], open_[rows, best]
    return found, value


def _prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """At most _DEGREE diverse neighbours of each point in ``own``, out of its candidates (-1: none)."""
    rows = np.arange(len(own))
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates[candidates == own[:, None]] = -1
    there = points[candidates]
    squared = 2 * (points[0] @ points[0])  # all points have one length
    between = squared - 2 * there @ there.transpose(0, 2, 1)
    away = np.where(candidates >= 0, squared - 2 * np.einsum("ijk,ik->ij", there, points[own]), np.inf)
    left, kept = away.copy(), np.full((len(own), _DEGREE), -1, np.int32)
    for k in range(_DEGREE):
        pick = left.argmin(axis=1)
        some = np.isfinite(left[rows, pick])
        if not some.any():
            break
        kept[some, k] = candidates[rows, pick][some]
        left[_SLACK**2 * between[rows, pick] <= away] = np.inf
        left[rows, pick] = np.inf
    return kept


def build_graph(vectors: np.ndarray, seed: int = 1) -> tuple[np.ndarray, int]:
    """The neighbours of each vector (-1: none) and the vector where searches start."""
    points = _level(vectors)
    n, rng = len(points), np.random.default_rng(seed)
    start = int((points @ points.mean(axis=0)).argmax())
    graph = np.full((n, _DEGREE), -1, np.int32)
    graph[:, : _DEGREE // 2] = rng.integers(0, n, (n, _DEGREE // 2))
    order = rng.permutation(n)
    for at in range(0, n, _BATCH):
        own = order[at : at + _BATCH]
        met, _ = beam_search(points, graph, start, points[own], _BUILD_BEAM)
        graph[own] = _prune(points, own, np.concatenate([met, graph[own]], axis=1))
        # Edges back: each new neighbour considers those that chose it, at most _DEGREE in a batch.
        source, target = np.repeat(own, _DEGREE), graph[own].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        ends, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        back = np.full((len(ends), _DEGREE), -1, np.int32)
        fits = place < _DEGREE
        back[np.searchsorted(ends, target[fits]), place[fits]] = source[fits]
        for part in range(0, len(ends), _BATCH):
            some = ends[part : part + _BATCH]
            graph[some] = _prune(points, some, np.concatenate([graph[some], back[part : part + _BATCH]], axis=1))
    return graph, start


def _index(pdf: pd.DataFrame) -> pd.DataFrame:
    graph, start = build_graph(np.stack(pdf.vector.to_numpy()).astype(np.float64))
    return pdf.assign(place=np.arange(len(pdf)), near=list(graph), start=start)


def _search(nearest: int, beam: int):
    def search(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(index) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        index = index.sort_values("place")
        exact = np.stack(index.vector.to_numpy()).astype(np.float64)
        graph, points = np.stack(index.near.to_numpy()), _level(exact)
        members, start = index.members.to_numpy(), int(index.start.iloc[0])
        out = []
        for at in range(0, len(asked), _BATCH):
            own = asked.iloc[at : at + _BATCH]
            queries = np.stack(own.vector.to_numpy()).astype(np.float64)
            flat = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
            found, _ = beam_search(points, graph, start, flat, beam)
            scores = np.where(found >= 0, np.einsum("ijk,ik->ij", exact[found], queries), -np.inf)
            for query, places, values in zip(own.vec_id, found, scores):
                rows = []
                for k in np.argsort(-values, kind="stable"):
                    if places[k] < 0 or len(rows) >= nearest and values[k] < rows[-1][0]:
                        break
                    rows += [(values[k], m) for m in members[places[k]] if m != query]
                rows.sort(key=lambda r: (-r[0], r[1]))
                out += [(query, vec_id, score) for score, vec_id in rows[:nearest]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, *, nearest: int = 20, beam: int = 160) -> DataFrame:
    """For each query (vec_id, embedding), the vectors (vec_id, embedding) of the largest inner product.

    Returns query_id, rank (from 1), vec_id and score (the product in double
    precision), nearest first, equal scores by vec_id.  A query never finds its own
    vec_id.  Vectors that are null, zero or hold null or non-finite numbers take no
    part, nor do rows without vec_id; repeated rows count once.  Vectors of different
    lengths never meet.  With fewer than ``nearest`` other vectors all are returned.
    """

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        df = df.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).filter("vec_id is not null and vector is not null")
        return df.filter(F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))

    # Of equal vectors no more than these can be among the nearest, so Spark drops the rest before the shuffle.
    order = Window.partitionBy("vector").orderBy("vec_id")
    first = usable(vectors).withColumn("number", F.dense_rank().over(order)).filter(F.col("number") <= nearest + 1)
    distinct = cut_lineage(first.groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("members")))
    asked = cut_lineage(usable(queries).distinct())
    shards = -(-max(1, distinct.count()) // _SHARD)
    blocks = -(-max(1, asked.count()) // _QUERIES)

    length = F.size("vector").alias("length")
    placed = distinct.select("*", length, F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"))
    index = cut_lineage(
        placed.groupBy("length", "shard").applyInPandas(
            _index, "vector array<double>, members array<long>, length int, shard int, place int, near array<int>, start int"
        )
    )
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    searched = index.withColumn("block", numbers(blocks)).groupBy("length", "shard", "block")
    sent = asked.select("*", length, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")).withColumn("shard", numbers(shards))
    found = searched.cogroup(sent.groupBy("length", "shard", "block")).applyInPandas(
        _search(nearest, beam), "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
