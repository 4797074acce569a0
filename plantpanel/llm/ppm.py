"""Prediction by partial matching over bytes, pretrained on counts of byte n-grams.

The counts are a trie of byte contexts.  A symbol is coded at the longest known
context.  If it never followed there, an escape is coded and the next shorter
context is tried, without the symbols that the longer one has already ruled out
(symbol exclusion).  An escape counts as often as the context has distinct
successors.  Below the empty context all symbols are equally likely.

A text is coded as its lower-cased words, each with a space behind it, then an
end symbol.
"""

from __future__ import annotations

import numpy as np

#: Bytes of context.  A context and its symbol fit one 64-bit key.
ORDER = 5
_END = b"\n"
_SLOT = np.uint64(0x9E3779B97F4A7C15)


def _low_bytes(n: int) -> np.uint64:
    return np.uint64((1 << 8 * n) - 1)


def symbol_keys(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """A key for each coded symbol (its byte lowest, then the bytes before it), and each text's bounds."""
    coded = [b" ".join([*(t or b"").lower().split(), b""]) for t in texts]
    data = np.frombuffer(_END * ORDER + b"".join(c + _END * ORDER for c in coded), np.uint8)
    sizes = np.array([len(c) for c in coded], np.int64)
    starts = ORDER + np.concatenate([[0], np.cumsum(sizes + ORDER)])[:-1]
    keys = np.zeros(len(data), np.uint64)
    for back in range(ORDER + 1):
        keys[back:] |= data[: len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    scored = data != _END[0]
    scored[starts + sizes] = True
    return keys[scored], np.concatenate([[0], np.cumsum(sizes + 1)])


def count_keys(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and how often (or with what total weight) each occurs."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    if weights is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    if weights is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(weights, first)


class _Table:
    """An open-addressing map from 64-bit keys to rows of numbers, probed for whole arrays."""

    def __init__(self, keys: np.ndarray, *columns: np.ndarray):
        bits = max(4, int(2 * len(keys)).bit_length() + 1)
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.place = np.full(1 << bits, -1, np.int32)
        self.keys, self.columns = keys, [c.astype(np.float32) for c in columns]
        slot, left = self._slot(keys), np.arange(len(keys), dtype=np.int32)
        while len(left):
            free = self.place[slot] < 0
            self.place[slot[free]] = left[free]
            lost = self.place[slot] != left
            slot, left = (slot[lost] + 1) & self.mask, left[lost]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _SLOT) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, -1 if it has none."""
        slot = self._slot(keys)
        rows = self.place[slot]
        left = np.flatnonzero((rows >= 0) & (self.keys[rows] != keys)) if len(self.keys) else []
        while len(left):
            slot[left] = (slot[left] + 1) & self.mask
            rows[left] = self.place[slot[left]]
            left = left[(rows[left] >= 0) & (self.keys[rows[left]] != keys[left])]
        return rows


class Model:
    """Code lengths from counts: ``levels[k]`` has the keys and counts of k context bytes and a symbol."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        self.grams, self.contexts = [], []
        counts_before = distinct_before = None
        for k, (keys, counts) in enumerate(levels):
            context, total = count_keys(keys >> np.uint64(8), counts)
            _, distinct = count_keys(keys >> np.uint64(8))
            if k:
                # In the next shorter context, what is left once the symbols seen here are excluded.
                row = self.grams[k - 1].find(keys & _low_bytes(k))
                ruled = np.where(row >= 0, counts_before[row], 0)
                _, gone = count_keys(keys >> np.uint64(8), ruled)
                _, known = count_keys(keys >> np.uint64(8), (row >= 0).astype(np.int64))
                parent = self.contexts[k - 1].find(context & _low_bytes(k - 1))
                there = parent >= 0
                rest = np.where(there, totals_before[parent] - gone, 0)
                new = np.where(there, distinct_before[parent] - known, 0)
            else:
                rest, new = np.zeros(len(context)), 257.0 - distinct
            log = lambda x: np.log10(np.maximum(x, 1e-9))
            self.grams.append(_Table(keys, log(counts - 0.5)))
            self.contexts.append(_Table(context, log(total), log(distinct / 2), log(rest), log(new / 2 if k else new)))
            counts_before, totals_before, distinct_before = counts, total, distinct

    def code(self, keys: np.ndarray) -> np.ndarray:
        """The log10 probability of each symbol."""
        out = np.zeros(len(keys), np.float32)
        left = np.arange(len(keys))
        whole = np.zeros(len(keys), np.float32)  # after an escape: log of what the exclusions leave
        escape = np.full(len(keys), np.nan, np.float32)
        for k in range(len(self.grams) - 1, -1, -1):
            own = keys[left]
            row = self.contexts[k].find((own >> np.uint64(8)) & _low_bytes(k))
            known = row >= 0
            left_out, left, own, row = left[~known], left[known], own[known], row[known]
            total, esc, rest, new = (c[row] for c in self.contexts[k].columns)
            fresh = np.isnan(escape[left])
            total = np.where(fresh, total, whole[left])
            gram = self.grams[k].find(own & _low_bytes(k + 1))
            hit = gram >= 0
            out[left[hit]] += self.grams[k].columns[0][gram[hit]] - total[hit]
            miss = left[~hit]
            out[miss] += np.where(fresh[~hit], esc[~hit], escape[miss]) - total[~hit]
            whole[miss], escape[miss] = rest[~hit], new[~hit]
            left = np.concatenate([left_out, miss])
        out[left] -= np.where(np.isnan(escape[left]), np.log10(257), escape[left])
        return out


class Listed:
    """The codes of some symbols, worked out before."""

    def __init__(self, keys: np.ndarray, codes: np.ndarray):
        self.table = _Table(keys, codes)

    def code(self, keys: np.ndarray) -> np.ndarray:
        """The log10 probability of each symbol; not a number for those that aren't listed."""
        row = self.table.find(keys)
        out = np.full(len(keys), np.nan, np.float32)
        out[row >= 0] = self.table.columns[0][row[row >= 0]]
        return out
