"""The corpus pipeline from end to end, on normal and on empty tables. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def _run(spark, folder, tables):
    for name, schema in TABLES.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_each_stage_takes_effect(spark, tmp_path):
    rng = np.random.default_rng(7)
    prose = ["the", "of", "and", "river", "house", "green", "walks", "under", "old", "bridge", "morning", "letter", "reads", "slowly", "water", "stone"]

    def text(n):
        words = [*rng.choice(prose, n), *(f"name{x}" for x in rng.integers(0, 10_000, n // 4))]
        rng.shuffle(words)
        return ". ".join(" ".join(words[i : i + 9]).capitalize() for i in range(0, len(words), 9)) + "."

    good = {i: text(80) for i in range(150)}
    junk = {i: "$$$ ### " * 40 + f"click{i} !!! " * 30 for i in range(200, 300)}
    items = [(1, text(30)), (2, text(30))]
    copies = {400: good[0] + " End", 401: good[0]}
    leaks = {500: text(40) + " " + items[0][1], 501: items[1][1] + " " + text(40)}
    documents = good | junk | copies | leaks
    # The mix takes all of a single source.
    rows = [(i, t, "en", "a", len(t)) for i, t in documents.items()]
    labels = [(i, 1, 0) for i in good] + [(i, 0, 0) for i in junk]
    mixed = _run(spark, tmp_path, {"documents": rows + [(600, None, None, "a", None), (601, "", "en", "a", 0)], "labels": labels, "benchmark": items})
    kept = {r["doc_id"] for r in mixed.select("doc_id").distinct().collect()}
    assert not kept & (set(junk) | set(leaks))
    assert len(kept & {0, 400, 401}) == 1
    assert len(kept & set(good)) >= 148


def test_empty_tables(spark, tmp_path):
    assert _run(spark, tmp_path, {}).count() == 0
