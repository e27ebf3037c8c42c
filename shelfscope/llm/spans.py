"""Words, lines and their hashes for many texts at once, as numpy arrays over UTF-8 bytes.

Arrow hands a task its texts as one byte buffer with offsets. The functions
here work on that buffer directly, in chunks of about a megabyte, so a text
costs no Python objects and memory stays bounded by the longest single text.

Hashes of spans come from one running polynomial sum modulo 2**64, so the hash
of any span takes constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)

# White space between words: blank and the control characters 9 to 13.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers = {factor: np.ones(1, dtype=np.uint64) for factor in (BASE, INVERSE)}


def powers(factor: int, n: int) -> np.ndarray:
    """The first ``n`` powers of BASE or INVERSE modulo 2**64."""
    have = _powers[factor]
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(factor, len(have), 1 << 64))])
    _powers[factor] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RunningHash:
    """Constant-time hashes of any slice of ``values``."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * powers(INVERSE, len(self.sums))[start])


class Texts:
    """Texts side by side in one byte array; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.bounds = bounds
        self.count = len(bounds) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of true bytes in each text."""
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each longest run of true bytes; runs never cross texts."""
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[self.bounds] = True
        start = edge[:-1].copy()
        start[1:] |= ~inside[:-1]
        end = edge[1:].copy()
        end[:-1] |= ~inside[1:]
        start, end = np.flatnonzero(inside & start), np.flatnonzero(inside & end) + 1
        return start, end, np.searchsorted(self.bounds, start, "right") - 1


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow array, in order, in chunks of about ``size`` bytes; a null is an empty text."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(binary):
        return
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(binary):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        last = min(last, len(binary))
        yield Texts(data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different keys in ascending order."""
    ordered = np.sort(keys)
    new = np.ones(len(ordered), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return ordered[new]


def repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs more than once."""
    ordered = np.sort(keys)
    twice = distinct(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def seen_before(keys: np.ndarray) -> np.ndarray:
    """True where a key equals one at an earlier position."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][same]] = True
    return out


def within(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Keys that are only equal inside the same text."""
    return mix(keys ^ mix(text.astype(np.uint64) + np.uint64(1)))
