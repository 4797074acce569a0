"""Word hashes of whole texts, computed with NumPy for many texts at once.

A text is read as UTF-8 bytes.  A letter table gives each byte its value, with
ASCII capitals lower-cased, and 0 to bytes that separate words.  Each word gets
a 64-bit hash, so rolling word n-grams and sets of them are plain array work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def letter_table(separates, lower: bool = True) -> np.ndarray:
    """The value of each byte in a word's hash, 0 for bytes that separate words."""
    return np.array(
        [0 if separates(b) else (b + 32 if lower and 65 <= b <= 90 else b) + 1 for b in range(256)], dtype=np.uint64
    )


#: Words end at a space or a control character from tab to carriage return.
SPACED = letter_table(lambda b: b == 32 or 9 <= b <= 13)
#: The same with capitals kept apart.
CASED = letter_table(lambda b: b == 32 or 9 <= b <= 13, lower=False)
#: Words hold digits, ASCII letters and every character beyond ASCII.
ALPHANUMERIC = letter_table(lambda b: b < 128 and not chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class _Powers:
    """Powers of the hash base and of its inverse, modulo 2**64."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, _PIECE)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_powers = _Powers()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of ``texts`` and the offsets at which each begins and ends; nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def text_slices(texts: pa.Array, size: int = _PIECE) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes each, so that work arrays stay small."""
    ends = text_bytes(texts)[1][1:] + np.arange(len(texts))
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + size, "right")))
        yield begin, min(end, len(texts))
        begin = end


def _piece_end(data: np.ndarray, offsets: np.ndarray, begin: int, end: int, letters: np.ndarray) -> int:
    """Where the piece from ``begin`` ends without cutting a word."""
    size = _PIECE
    while begin + size < end:
        stop = begin + size
        gaps = np.flatnonzero(letters[data[begin:stop]] == 0)
        cut = max(int(offsets[np.searchsorted(offsets, stop, "right") - 1]), begin + int(gaps[-1]) + 1 if len(gaps) else 0)
        if cut > begin:
            return cut
        size *= 2
    return end


def word_hashes(texts: pa.Array, letters: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and ``bounds``: text i has words bounds[i] to bounds[i + 1]."""
    hashes, starts, _ = located_words(*text_bytes(texts), letters)
    return hashes, np.searchsorted(starts, text_bytes(texts)[1])


def located_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of ``text_bytes``, and the bytes at which each begins and ends."""
    begin, end = int(offsets[0]), int(offsets[-1])
    hashes, starts, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while begin < end:
        stop = _piece_end(data, offsets, begin, end, letters)
        values = letters[data[begin:stop]]
        inside = values != 0
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        breaks = offsets[np.searchsorted(offsets, begin, "right") : np.searchsorted(offsets, stop, "left")] - begin
        first[breaks] = inside[breaks]
        last[breaks - 1] = inside[breaks - 1]
        up, down = _powers.upto(len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=sums[1:])
        at, after = np.flatnonzero(first), np.flatnonzero(last) + 1
        hashes.append(mix((sums[after] - sums[at]) * down[at]))
        starts.append(at + begin)
        ends.append(after + begin)
        begin = stop
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n words from each position on (those of the last n - 1 positions are missing)."""
    size = max(0, len(words) - n + 1)
    total = np.full(size, n, np.uint64)
    for k in range(n):
        total = (total ^ words[k : k + size]) * np.uint64(_BASE) + np.uint64(k + 1)
    return mix(total)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's sorted distinct n-word shingles, joined, and their bounds.

    A text of fewer than n words has its whole sequence as its one shingle; a
    text without words has none.
    """
    grams = ngram_hashes(words, n)
    sets = []
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - begin >= n:
            own = np.sort(grams[begin : end - n + 1])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            sets.append(own[keep])
        else:
            sets.append(ngram_hashes(words[begin:end], end - begin) if end > begin else words[:0])
    sizes = np.array([len(s) for s in sets], np.int64)
    return np.concatenate([words[:0], *sets]), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
