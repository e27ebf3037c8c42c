"""Quality rules: how much of a text lies in repeated word sequences and lines.

Words are hashed once; a second running hash over the word hashes gives every
n-gram of several lengths in constant time each. The rules measure the share of
a text's word characters inside n-grams that occur twice or more in it, and
inside lines that repeat an earlier one. Statistics and verdicts are made per
text in one pass, without a shuffle.

A null or empty text has zero for every statistic and fails ``min_words``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.llm import spans

# Characters that mark leftover markup, tables or noise when they are frequent.
SYMBOLS = "#*$%&|<>"

STATS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeat_share double, line_repeat_share double, base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class Limits:
    """Largest accepted values.

    ``ngram_share`` maps an n-gram length to the share of word characters that
    may lie in repeated n-grams of that length. Shorter n-grams repeat more in
    ordinary prose, so their limits are wider.
    """

    min_words: int = 20
    window: int = 8
    repeat_percent: int = 30
    ngram_share: dict[int, float] = field(default_factory=lambda: {3: 0.5, 5: 0.4, 10: 0.3})
    line_share: float = 0.4
    symbol_share: float = 0.1


def _covered(hashes: spans.RunningHash, text: np.ndarray, n: int) -> np.ndarray:
    """True for each word inside an ``n``-word window that its text holds twice or more."""
    count = len(text)
    if count < n:
        return np.zeros(count, dtype=bool)
    first = np.arange(count - n + 1)
    first = first[text[first] == text[first + n - 1]]
    first = first[spans.repeated(spans.within(hashes.of(first, first + n), text[first]))]
    depth = np.zeros(count + 1, dtype=np.int64)
    depth[first] += 1
    depth[first + n] -= 1
    return np.cumsum(depth[:-1]) > 0


def measure(texts: spans.Texts, limits: Limits) -> dict[str, np.ndarray]:
    """The columns of ``STATS`` for one chunk of texts."""
    data, n = texts.data, texts.count
    word = ~spans.SPACE[data]
    letters = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(word & ((data & 0xC0) != 0x80), out=letters[1:])
    byte_hash = spans.RunningHash(data)

    start, end, text = texts.runs(word)
    length = letters[end] - letters[start]
    words = spans.RunningHash(byte_hash.of(start, end))
    total = lambda mask, size, owner: np.bincount(owner[mask], weights=size[mask], minlength=n)

    word_chars = letters[texts.bounds[1:]] - letters[texts.bounds[:-1]]
    symbols = texts.per_text(np.isin(data, np.frombuffer(SYMBOLS.encode(), dtype=np.uint8)))
    n_words = np.bincount(text, minlength=n)
    repeat_words = np.bincount(text[_covered(words, text, limits.window)], minlength=n)

    line_start, line_end, owner = texts.runs(data != 0x0A)
    size = letters[line_end] - letters[line_start]
    line_start, line_end, owner, size = (a[size > 0] for a in (line_start, line_end, owner, size))
    again = spans.seen_before(spans.within(byte_hash.of(line_start, line_end), owner))

    chars = np.maximum(word_chars, 1)
    shares = {k: total(_covered(words, text, k), length, text) / chars for k in limits.ngram_share}
    line_share = total(again, size, owner) / chars
    failed = (n_words < limits.min_words) | (100 * repeat_words > limits.repeat_percent * n_words)
    good = (line_share <= limits.line_share) & (symbols <= limits.symbol_share * chars)
    for k, most in limits.ngram_share.items():
        good &= shares[k] <= most
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": symbols,
        "n_dup_lines": np.bincount(owner[again], minlength=n),
        "n_repeat_words": repeat_words,
        "repeat_share": np.max([*shares.values(), np.zeros(n)], axis=0),
        "line_repeat_share": line_share,
        "base_failed": failed,
        "kept": good & ~failed,
    }


def judge(text: Column, limits: Limits | None = None) -> Column:
    """Statistics and verdict of each text as one struct with the fields of ``STATS``."""
    limits = limits or Limits()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [measure(chunk, limits) for chunk in spans.chunks(batch)]
            names = [item.split()[0] for item in STATS.split(", ")]
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate([p[c] for p in parts]) if parts else np.zeros(0)) for c in names], names
            )

    return F.arrow_udf(run, STATS).asNondeterministic()(text)
