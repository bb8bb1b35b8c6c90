"""A compact n-gram trie: Elias-Fano coded levels with quantised weights, queried many n-grams at a time."""

from __future__ import annotations

import numpy as np

#: Weights, sums of log10 probabilities, are whole numbers of steps of this size.
STEP = 1 / 2048


def _select(word: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Position of the k-th (from 0) set bit of each 64-bit word."""
    at, k = np.zeros(len(word), np.uint64), k.astype(np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        low = np.bitwise_count((word >> at) & np.uint64((1 << width) - 1)).astype(np.int64)
        up = k >= low
        k -= np.where(up, low, 0)
        at += np.where(up, np.uint64(width), np.uint64(0))
    return at.astype(np.int64)


class EliasFano:
    """A non-decreasing sequence in about two bits a value above its low bytes, with random access and search."""

    def __init__(self, values: np.ndarray):
        n, top = len(values), int(values[-1]) + 1 if len(values) else 1
        need = max(0, (top // max(n, 1)).bit_length())
        self.bits, kind = next((b, t) for b, t in ((8, np.uint8), (16, np.uint16), (32, np.uint32), (63, np.uint64)) if need <= b)
        values = values.astype(np.uint64)
        self.low = (values & np.uint64((1 << self.bits) - 1)).astype(kind)
        high = (values >> np.uint64(self.bits)).astype(np.int64)
        marks = np.zeros((n + (top >> self.bits) + 2 + 63) // 64 * 64, np.uint8)
        marks[high + np.arange(n)] = 1
        self.words = np.packbits(marks, bitorder="little").view(np.uint64)
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = np.arange(len(self.ones)) * 64 - self.ones

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, i, "right") - 1
        high = word * 64 + _select(self.words[word], i - self.ones[word]) - i
        return (high << self.bits) | self.low[i].astype(np.int64)

    def _bucket(self, high: np.ndarray) -> np.ndarray:
        """How many values have a smaller high part."""
        k = np.maximum(high - 1, 0)
        word = np.searchsorted(self.zeros, k, "right") - 1
        at = word * 64 + _select(~self.words[word], k - self.zeros[word])
        return np.where(high > 0, at + 1 - high, 0)

    def find(self, x: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Index of each x between `first` and `stop`, or -1."""
        high, low = x >> self.bits, (x & ((1 << self.bits) - 1)).astype(self.low.dtype)
        most = len(self.words) * 64 - len(self.low) - 1
        inside = high < most
        high = np.minimum(high, most - 1)
        a, b = np.maximum(self._bucket(high), first), np.minimum(self._bucket(high + 1), stop)
        end = b.copy()
        while (open_ := a < b).any():
            mid = (a + b) // 2
            less = open_ & (self.low[np.minimum(mid, len(self.low) - 1)] < low)
            a, b = np.where(less, mid + 1, a), np.where(open_ & ~less, mid, b)
        hit = inside & (a < end)
        hit[hit] = self.low[a[hit]] == low[hit]
        return np.where(hit, a, -1)


class Level:
    """The words that follow each context, in order; a context is a number of the level before.

    `pointers` bound each context's words.  A word is stored relative to its context: its
    number is added to what the context before ended with, which makes the level one
    rising sequence with a small range.
    """

    def __init__(self, contexts: np.ndarray, words: np.ndarray, n_contexts: int):
        bounds = np.searchsorted(contexts, np.arange(n_contexts + 1))
        self.pointers = EliasFano(bounds)
        full = np.flatnonzero(np.diff(bounds))
        reach = words[bounds[full + 1] - 1] + 1
        base = np.repeat(np.cumsum(reach) - reach, np.diff(bounds)[full])
        self.words = EliasFano(base + words)
        self.size = len(words)

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Number of each (context, word) in this level, or -1."""
        if not self.size or not len(contexts):
            return np.full(len(contexts), -1)
        first, stop = self.pointers[contexts], self.pointers[contexts + 1]
        before = np.where(first > 0, self.words[np.maximum(first - 1, 0)] + 1, 0)
        limit = np.where(stop > first, self.words[np.maximum(stop - 1, 0)], -1)
        found = self.words.find(before + words, first, stop)
        return np.where(before + words <= limit, found, -1)


class NgramTrie:
    """Weights of words, pairs and triples; words are numbered by their place in `vocabulary` (sorted hashes)."""

    def __init__(self, vocabulary: np.ndarray, weights: np.ndarray):
        self.vocabulary, self.weights = vocabulary, [weights]
        self.levels: list[Level] = []

    def grow(self, contexts: np.ndarray, words: np.ndarray, weights: np.ndarray) -> None:
        """Add a level from n-grams sorted by (context, word)."""
        self.levels.append(Level(contexts, words, len(self.weights[-1])))
        self.weights.append(weights)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number, or -1."""
        if not len(self.vocabulary):
            return np.full(len(hashes), -1)
        k = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[k] == hashes, k, -1)

    def find(self, level: int, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Number of each n-gram, looked up once if it recurs; -1 where the context or word is."""
        out = np.full(len(words), -1)
        known = np.flatnonzero((contexts >= 0) & (words >= 0))
        if len(known):
            keys, which = np.unique(contexts[known] * len(self.vocabulary) + words[known], return_inverse=True)
            out[known] = self.levels[level].find(*np.divmod(keys, len(self.vocabulary)))[which]
        return out
