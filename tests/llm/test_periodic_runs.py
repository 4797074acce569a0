"""Periodic runs of words, against a plain search at every lag. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np

from plantpanel.llm.periodic_runs import find_periodic_runs

TEXTS = "doc_id long, text string, runs string"


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) by start, then period, comparing every word with those after it."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        begin = 0
        while begin + period < len(words):
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > begin and end + period - begin >= max(6, 4 * period):
                found.setdefault((begin, end + period - begin), period)
            begin = max(end, begin + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def _collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeats)


def test_runs_equal_a_search_at_every_lag(spark):
    rng = np.random.default_rng(5)
    texts = []
    for _ in range(400):
        parts = [list(rng.choice(list("aAbcd")[: rng.integers(1, 6)], rng.integers(1, 7))) * int(rng.integers(1, 9)) for _ in range(rng.integers(1, 6))]
        texts.append(" ".join(w for p in parts for w in p))
    rows = find_periodic_runs(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], TEXTS)).collect()
    assert len(rows) == len(texts) and sum(len(r["runs"]) for r in rows) > 200
    for row in rows:
        words = texts[row["doc_id"]].split(" ")
        runs = _runs(words)
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed"] == _collapsed(words, runs)
        if runs:
            most = max(n * 5040 // q for _, n, q in runs)
            assert row["strongest"]["length"] * 5040 // row["strongest"]["period"] == most
        else:
            assert row["strongest"] is None


def test_odd_texts(spark):
    long = "x " * 50_000
    texts = [None, "", " \t ", "a\ta\na  a\x0ba a", "a a a a a", "The the The the The the", long, long]
    rows = find_periodic_runs(spark.createDataFrame([(i if i < 7 else 6, t, None) for i, t in enumerate(texts)], TEXTS)).collect()
    found = sorted((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in rows)
    assert found == [
        (0, [], ""),
        (1, [], ""),
        (2, [], ""),
        (3, [(0, 6, 1)], "a"),
        (4, [], "a a a a a"),
        (5, [], "The the The the The the"),
        (6, [(0, 50_000, 1)], "x"),
        (6, [(0, 50_000, 1)], "x"),
    ]
    assert find_periodic_runs(spark.createDataFrame([], TEXTS)).count() == 0
