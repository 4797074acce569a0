"""Phrases against a plain count of all word sequences. All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from plantpanel.llm.phrases import association, find_phrases

DOCS = "doc_id long, text string, lang string, words string"


def _phrases(rows: list[tuple], least: int, percent: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for _, text, lang, _ in rows:
        own = counts.setdefault("und" if lang is None else lang, Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        found = {p: c for p, c in own.items() if len(p) > 1 and c >= least}
        covered = {p[i : i + k] for p, c in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * c >= percent * own[p[i : i + k]]}
        scored = []
        for p, a in found.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("numbered", [1_000, 0])
def test_phrases_equal_a_plain_count(spark, numbered):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(300):
        words = rng.choice([*"abcdefg", "The", "the", "É", "é"], 40, p=[0.2, 0.1, 0.1, 0.1, 0.1, 0.1, 0.05, 0.05, 0.1, 0.05, 0.05])
        text = "".join(w + rng.choice([" ", "\t ", ". ", ",", "\n"], p=[0.8, 0.05, 0.05, 0.05, 0.05]) for w in words)
        rows.append((i, text + " one whole passage of seven words again" * (i % 3), [None, "en", "de"][i % 3], "x"))
    rows += [(0, None, "en", "x"), (0, "", "fr", None), rows[5]]
    found = find_phrases(spark.createDataFrame(rows, DOCS).repartition(5), least=12, top=70, numbered=numbered).collect()
    assert sorted(tuple(r)[:8] for r in found) == _phrases(rows, 12, 80, 70)
    assert {r["passage_words"] for r in found if r["phrase"] == "whole passage of seven"} == {7}


def test_no_phrases(spark):
    assert find_phrases(spark.createDataFrame([], DOCS)).count() == 0
    assert find_phrases(spark.createDataFrame([(1, "a b", None, None)], DOCS)).count() == 0


def test_association_is_exact_beyond_64_bits(spark):
    a, left, right = 9 * 10**15 + 7, 10**16 + 3, 9 * 10**15 + 11
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(association("a", "l", "r")).first()
    assert row[0] == 2_000_000 * a // (left + right)
