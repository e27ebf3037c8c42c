"""Document fingerprints by locally consistent parsing.

A text is cut into phrases, phrases into longer phrases, and so on. Where to
cut is decided by deterministic coin tossing: each symbol gets the position and
value of the lowest bit in which it differs from its left neighbour, and after
a few rounds the local maxima of these small labels start the phrases. A cut
depends on a few neighbouring symbols only, so equal substrings get the same
phrases inside, wherever they stand. A phrase's name is the hash of its bytes.

The fingerprint holds the smallest phrase names of a text, from the second
level up. The likeness of two fingerprints estimates the share of phrases the
texts have in common, 0 to 1. A null or empty text has an empty fingerprint;
two empty ones are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.llm import spans

LEVELS = 5
ROUNDS = 3
NAMES = 32


def _toss(label: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One round of coin tossing; ``first`` marks the symbols that start a text and have no left neighbour."""
    left = np.empty_like(label)
    left[1:] = label[:-1]
    left[first] = 0
    differ = left ^ label
    lowest = differ & (~differ + label.dtype.type(1))
    place = np.bitwise_count(lowest - label.dtype.type(1))
    return 2 * place + ((label & lowest) != 0)


def phrase_starts(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """True for each symbol that starts a phrase. A run of one symbol stays in one phrase."""
    label = names
    for _ in range(ROUNDS):
        label = _toss(label, first)
    left, right = np.zeros_like(label), np.zeros_like(label)
    left[1:], right[:-1] = label[:-1], label[1:]
    right[:-1][first[1:]] = 0
    return first | ((label > left) & (label >= right))


def sketch(texts: spans.Texts, names: int = NAMES) -> list[str]:
    """The fingerprint of each text: its smallest phrase names as eight hex digits each, ascending."""
    size = len(texts.data)
    if not size:
        return [""] * texts.count
    hashes = spans.RunningHash(texts.data)
    filled = np.flatnonzero(np.diff(texts.bounds))
    start, symbol = np.arange(size), texts.data
    found = []
    for level in range(1, LEVELS + 1):
        first = np.zeros(len(start), dtype=bool)
        first[np.searchsorted(start, texts.bounds[filled])] = True
        start = start[phrase_starts(symbol, first)]
        symbol = hashes.of(start, np.append(start[1:], size))
        if level > 1:
            text = np.searchsorted(texts.bounds, start, "right") - 1
            found.append(text.astype(np.uint64) << np.uint64(32) | symbol >> np.uint64(32))
    keys = spans.distinct(np.concatenate(found))
    text = (keys >> np.uint64(32)).astype(np.int64)
    begin = np.searchsorted(text, np.arange(texts.count + 1))
    digits = keys.astype(">u4").tobytes().hex()
    ends = np.minimum(begin[1:], begin[:-1] + names)
    return [digits[8 * a : 8 * b] for a, b in zip(begin.tolist(), ends.tolist(), strict=False)]


def alike(a: str, b: str, names: int = NAMES) -> float:
    """Estimated share of phrases that two texts have in common (Dice), from their fingerprints."""
    x, y = ({f[i : i + 8] for i in range(0, len(f), 8)} for f in (a, b))
    union = sorted(x | y)[:names]
    if not union:
        return 1.0
    both = sum(n in x and n in y for n in union) / len(union)
    return 2 * both / (1 + both)


def fingerprint(text: Column) -> Column:
    """Fingerprint of each text as hex digits."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([f for chunk in spans.chunks(batch) for f in sketch(chunk)], pa.string())

    return F.arrow_udf(run, "string").asNondeterministic()(text)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints, 0 to 1."""

    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([alike(x or "", y or "") for x, y in zip(left.to_pylist(), right.to_pylist(), strict=True)], pa.float64())

    return F.arrow_udf(run, "double")(a, b)
