"""Repeated singleton removal reaches the same fixed point as a brute-force loop."""

from __future__ import annotations

from collections import Counter

import numpy as np

from plantpanel.operators.singletons import prune_singletons

SCHEMA = "g string, u string, t int"


def _brute_force(rows):
    rows = list(rows)
    rounds = 0
    while True:
        units = Counter((g, u) for g, u, _ in rows)
        years = Counter((g, t) for g, _, t in rows)
        kept = [r for r in rows if units[(r[0], r[1])] > 1 and years[(r[0], r[2])] > 1]
        if len(kept) == len(rows):
            return Counter(rows), rounds
        rows, rounds = kept, rounds + 1


def test_cascade_removes_both(spark):
    # Year 2003 has one row; removing it leaves county 'c' with one row.
    rows = [("a", "a", 2001), ("a", "a", 2002), ("a", "b", 2001), ("a", "b", 2002),
            ("a", "c", 2002), ("a", "c", 2003)]
    cells, report = prune_singletons(spark.createDataFrame(rows, SCHEMA), "u", "t", by=["g"])
    left = {(r["u"], r["t"]) for r in cells.collect()}
    assert left == {("a", 2001), ("a", 2002), ("b", 2001), ("b", 2002)}
    assert report[0].rounds == 2 and report[0].rows_final == 4


def test_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in ("x", "y"):
        for _ in range(160):
            rows.append((g, f"u{int(rng.integers(0, 40))}", int(rng.integers(2000, 2012))))
    expected, rounds = _brute_force(rows)
    cells, report = prune_singletons(spark.createDataFrame(rows, SCHEMA), "u", "t", by=["g"])
    got = Counter()
    for r in cells.collect():
        got[(r["g"], r["u"], r["t"])] += r["n_rows"]
    assert got == expected
    assert sum(r.rows_final for r in report) == sum(expected.values())
