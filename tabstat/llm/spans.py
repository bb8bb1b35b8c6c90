"""NumPy helpers that read whole Arrow batches of text as bytes: words, rolling hashes and shingles.

A batch is worked on in chunks of about a megabyte, cut between documents, so the
temporary arrays stay small whatever the size of the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x5851F42D4C957F2D)  # 5 modulo 8: its powers have the longest period modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
NOT_LETTER = np.ones(256, bool)
NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _grown(k: int, n: int) -> np.ndarray:
    if len(_powers[k]) < n:
        steps = np.full(max(n, 2 * CHUNK_BYTES), (_BASE, _INVERSE)[k], np.uint64)
        steps[0] = 1
        _powers[k] = np.multiply.accumulate(steps)
    return _powers[k]


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows of the batch with their UTF-8 bytes and each document's bounds in them; a null is empty."""
    texts = pc.fill_null(batch.column(column), "")
    if len(texts) == 0:
        return
    wide = pa.types.is_large_string(texts.type)
    bounds = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    bounds = bounds[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield slice(first, last), data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


class Rolling:
    """Hashes of any span of a byte array in constant time each, equal for equal spans."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_LOWER_CODES if fold_case else _CODES)[data] * _grown(0, len(data))[: len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _grown(1, len(self.sums))[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of the window of this length that starts at each byte where one fits."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * _grown(1, len(self.sums))[:n])


def word_spans(
    data: np.ndarray, bounds: np.ndarray, outside: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without bytes marked `outside`), and each document's bounds among them."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(outside[data], out=inside[1:-1])
    before, after = inside[:-2].copy(), inside[2:].copy()
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    before[cuts] = False
    after[cuts - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values between each two bounds."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def shingles(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's runs of `length` words, and each document's bounds among them.

    A document with fewer words has one: its whole sequence.  One without words has none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= length, counts - length + 1, (counts > 0).astype(np.int64))
    out = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(out[-1]) - np.repeat(out[:-1] - bounds[:-1], runs)
    ends = np.repeat(bounds[1:], runs)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    for k in range(length):
        word = np.where(at + k < ends, padded[at + k], np.uint64(k + 1))
        total = mix(total * _BASE + word)
    return total, out
