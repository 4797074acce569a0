"""URL rules, source mixes and nearest vectors, against brute force on small rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from plantpanel.llm.components import components
from plantpanel.llm.mixing import Mix, mix_documents, plan_mix, split_quotas, target_sizes
from plantpanel.llm.nearest import nearest_vectors
from plantpanel.llm.url_filter import filter_urls


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame(
        [("allow", "org", "/"), ("block", "example.org", "/en/1"), ("allow", "b.example.org", "/"), ("block", "com", "/x"), ("allow", "com", "/x")],
        "action string, host string, path string",
    )
    want = {
        "http://WWW.Example.org/en/12?q": ("example.org/en/1", "block"),
        "http://example.org/es": ("org/", "allow"),
        "http://a.b.example.org/en/1": ("example.org/en/1", "block"),
        "http://notexample.org": (None, "allow"),
        "https://a.com/xy#z": ("com/x", "block"),
        "http://xcom/x": (None, "allow"),
        "no url": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(want)] + [(0, "http://WWW.Example.org/en/12?q")], "page_id long, url string")
    rows = filter_urls(pages, rules).collect()
    assert len(rows) == len(want) + 1
    assert {r["url"]: (r["rule"], r["verdict"]) for r in rows} == want
    assert filter_urls(pages, rules.limit(0)).filter("rule is null").count() == len(want) + 1


def test_targets_stop_at_three_times_the_size():
    target = target_sizes({"a": 10, "b": 100, None: 300, "c": 0}, (5, 2, 1), 3)
    assert target["a"] == 30 and target["c"] == 0 and abs(sum(target.values()) - 410) < 1e-9
    quotas = np.array([7, 0, 91])
    split = split_quotas(quotas, 5, np.random.default_rng(0))
    assert split.shape == (5, 3) and (split.sum(axis=0) == quotas).all() and np.ptp(split.sum(axis=1)) <= 3


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "w " * int(rng.integers(0, 60)), ["a", "b", "c", None][min(3, i % 7)], 1) for i in range(300)] + [(5, None, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    plan = plan_mix(docs).collect()
    assert len(plan) == 301 and all(0 <= r["taken"] <= 3 * r["size"] for r in plan)
    taken: dict = {}
    for r in plan:
        taken.setdefault(r["source"], [0, r["target"]])[0] += r["taken"]
    assert all(abs(got - target) <= 1 for got, target in taken.values())
    assert sorted(map(str, plan)) == sorted(map(str, plan_mix(docs.repartition(5)).collect()))
    mixed = mix_documents(docs, Mix(shards=4))
    assert mixed.columns == ["doc_id", "text", "source", "size", "shard", "copy", "taken_words"]
    assert mixed.agg(F.sum("taken_words")).first()[0] == sum(r["taken"] for r in plan)
    assert plan_mix(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    ids = np.random.default_rng(1).permutation(200).tolist()
    edges = spark.createDataFrame([*zip(ids[:150], ids[1:150]), (ids[160], ids[161]), (ids[170], ids[170])], "a long, b long")
    roots = {r["node"]: r["root"] for r in components(edges).collect()}
    assert len({roots[i] for i in ids[:150]}) == 1 and roots[ids[160]] == roots[ids[161]] != roots[ids[0]]


def test_nearest_vectors_against_all_products(spark):
    x = np.random.default_rng(2).normal(size=(600, 8)) * np.linspace(0.5, 2, 600)[:, None]
    x[100:160] = x[100]  # equal vectors tie
    odd = [(700, None), (701, [0.0] * 8), (702, [float("nan")] * 8), (703, [None] * 8), (None, x[0].tolist()), (0, x[0].tolist()), (704, [1.0, 2.0])]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    rows = nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0 or vec_id > 699")).collect()
    got: dict = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 600, 20)) and {len(v) for v in got.values()} == {20}
    hits = 0
    for query, found in got.items():
        scores = x @ x[query]
        scores[query] = -np.inf
        hits += len({int(i) for i in np.lexsort((np.arange(600), -scores))[:20]} & {i for i, _ in found})
        assert np.allclose([s for _, s in found], [scores[i] for i, _ in found])
    assert hits >= 0.95 * 20 * len(got)
