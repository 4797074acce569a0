"""Shared lines, their filters and the index that remembers them. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np

from plantpanel.llm.line_index import CuckooFilter, add_documents, drop_repeated_lines, empty_index, remove_documents

DOCS = "doc_id long, text string, line string"


def _key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def _cleaned(documents: list[tuple], held: list[tuple]) -> list[tuple]:
    """doc_id, text, lines and dropped lines, by a plain count of each key's documents."""
    holders: dict[str, set] = {}
    for doc, text, _ in held:
        for line in (text or "").split("\n"):
            if doc is not None and len(_key(line)) >= 10:
                holders.setdefault(_key(line), set()).add(doc)
    out = []
    for doc, text, _ in documents:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(holders.get(_key(x), ())) < 2 or min(holders[_key(x)]) >= doc]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def _rows(frame) -> list[tuple]:
    return sorted((tuple(r) for r in frame.collect()), key=str)


def _documents(seed: int, first: int, n: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    shared = [f"{a}Shared line É {i}{b}" for i in range(40) for a, b in (("", ""), (" \t", "\r"))] + ["short", "éééééééé", ""]
    return [(first + i, "\n".join(rng.choice(shared, rng.integers(0, 9)).tolist() + [f"own line of document {first + i}"]), None) for i in range(n)]


def test_lines_go_and_come_back(spark):
    def frame(rows):
        return spark.createDataFrame(rows, DOCS)

    first, second = _documents(1, 100, 60), _documents(2, 50, 60) + [(None, "Shared line É 1", "x"), (3, None, "x"), (4, "", "x"), (100, "Shared line É 2", "x")]
    one = add_documents(empty_index(frame(first), shards=4), frame(first))
    assert _rows(drop_repeated_lines(frame(first), one)) == _cleaned(first, first)
    both = add_documents(one, frame(second))
    assert _rows(drop_repeated_lines(frame(first + second), both)) == _cleaned(first + second, first + second)
    back = remove_documents(both, frame(second))
    assert _rows(drop_repeated_lines(frame(first), back)) == _cleaned(first, first)
    assert _rows(back.repeated) == _rows(one.repeated)
    none = remove_documents(back, frame(first))
    assert _rows(drop_repeated_lines(frame(first), none)) == _cleaned(first, [])


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    index = add_documents(empty_index(empty), empty)
    assert drop_repeated_lines(empty, index).count() == 0
    one = spark.createDataFrame([(1, "a line of some length", None)], DOCS)
    assert _rows(drop_repeated_lines(one, index)) == [(1, "a line of some length", 1, 0)]


def test_filter_keeps_what_was_added_until_it_is_removed():
    rng = np.random.default_rng(3)
    digests = rng.integers(0, 2**64, (20_000, 2), np.uint64)
    digests[5_000:5_100] = digests[:100]
    kept = CuckooFilter()
    kept.add(digests)
    assert kept.may_hold(digests).all() and (kept.slots > 0).sum() == 20_000
    kept = CuckooFilter(kept.slots.tobytes())
    kept.remove(digests[5_000:])
    assert kept.may_hold(digests[:5_000]).all() and (kept.slots > 0).sum() == 5_000
    assert kept.may_hold(rng.integers(0, 2**64, (100_000, 2), np.uint64)).mean() < 0.02
