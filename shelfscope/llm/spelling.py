"""Spelling variants: words one edit apart, each led to the form that the corpus uses most.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Such words have nearly the same letters: the squared distance of
their letter counts is at most two. Words are dealt into blocks of equal length
and equal counts of a few groups of letters, so near words lie in the same or
in adjacent blocks. For each block, one matrix product with the words of the blocks
around it gives all squared distances; pairs within two are verified letter by
letter. Large blocks are cut into tiles, and the other words pass by as a
stream, so memory is bounded and no pair is left out.

A word's form is the near word with the most
occurrences (ties: the smallest), if it has at least ``lead`` times as many as
the word itself. Following forms ends at the word's root.

Words are runs of the letters A to Z and those of Latin-1, with A to Z in lower
case. A null or empty text has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.session import stored_once

LETTERS = r"([A-Za-zÀ-ÿ]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS, MIN_COUNT, LEAD = 5, 3, 2
# Letters from frequent to rare in western European languages, dealt in turn into groups of about equal weight.
FREQUENT = "eanirtsoludcmphgbfvyzkqwjx"
GROUPS = 4
TILE, CHUNK, PAIRS = 2048, 4096, 1 << 20
# Matrix columns: one for each letter a to z, and six that the other letters share.
COLUMN = np.array([code - 97 if 97 <= code <= 122 else 26 + code % 6 for code in range(256)])
COLUMNS = 32


def word_counts(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for the words of all texts that are long and frequent enough."""
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS))).alias("word")).filter(F.char_length("word") >= min_letters)
    # Few of the counted words remain, so only they are put in lower case.
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    counts = counts.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return counts.filter(F.col("n") >= min_count)


def letter_groups(word: Column) -> Column:
    """How many letters of each group a word has; letters beyond a to z form the last group with some of them."""
    size = F.char_length(word)
    counts = [size - F.char_length(F.translate(word, FREQUENT[n::GROUPS], "")) for n in range(GROUPS - 1)]
    return F.array(*counts, size - sum(counts[1:], counts[0]))


def steps() -> list[tuple[int, ...]]:
    """All changes that one edit can make to the counts of letter groups."""
    one = {p for sign in (1, -1) for p in permutations((sign, *[0] * (GROUPS - 1)))}
    two = set(permutations((1, -1, *[0] * (GROUPS - 2))))
    return [(0,) * GROUPS, *sorted(one | two)]


class Words:
    """Words of equal length as a matrix of letters and one of letter counts."""

    def __init__(self, words: list[str], counts: np.ndarray):
        self.words, self.counts = words, counts
        self.letters = np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), -1)
        size = self.letters.shape[1]
        cells = np.arange(len(words))[:, None] * COLUMNS + COLUMN[self.letters]
        # Squares of the counts stay exact in the smaller type up to this length.
        self.vectors = np.bincount(cells.ravel(), minlength=len(words) * COLUMNS).reshape(-1, COLUMNS).astype(np.float32 if size <= 1000 else np.float64)
        self.norms = np.einsum("ij,ij->i", self.vectors, self.vectors)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of letters ``a`` is one edit from the same row of ``b``."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    if a.shape[1] > b.shape[1]:
        a, b = b, a
    size = a.shape[1]
    front, back = a != b[:, :-1], a != b[:, 1:]
    first = np.where(front.any(axis=1), front.argmax(axis=1), size)
    last = np.where(back.any(axis=1), size - 1 - back[:, ::-1].argmax(axis=1), -1)
    return last < first


def near_pairs(home: Words, other: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs that are one edit apart."""
    gram = home.vectors @ other.vectors.T
    gram *= -2
    gram += home.norms[:, None]
    gram += other.norms
    a, b = np.nonzero(gram <= 2)
    kept = [one_edit(home.letters[a[n : n + PAIRS]], other.letters[b[n : n + PAIRS]]) for n in range(0, len(a), PAIRS)]
    kept = np.concatenate(kept) if kept else np.zeros(0, dtype=bool)
    return a[kept], b[kept]


class Tile:
    """The words of one tile of a block, with what has been found about each so far."""

    def __init__(self, words: list[str], counts: np.ndarray):
        self.home = Words(words, counts)
        self.near = np.zeros(len(words), dtype=np.int64)
        self.best: list[tuple[int, str] | None] = [None] * len(words)

    def meet(self, other: Words) -> None:
        a, b = near_pairs(self.home, other)
        self.near += np.bincount(a, minlength=len(self.near))
        for row, match in zip(a.tolist(), b.tolist(), strict=True):
            found, best = (int(other.counts[match]), other.words[match]), self.best[row]
            if best is None or found[0] > best[0] or (found[0] == best[0] and found[1] < best[1]):
                self.best[row] = found

    def rows(self) -> pa.RecordBatch:
        counts, names = zip(*(b or (None, None) for b in self.best), strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.home.words), pa.array(self.home.counts), pa.array(self.near), pa.array(names, pa.string()), pa.array(counts, pa.int64())],
            ["word", "n", "n_near", "near", "near_n"],
        )


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(tile, length, word, n) rows, ordered so that a tile's own words (length 0) come before those it meets."""
    key, tile, words, counts = None, None, [], []
    for batch in batches:
        names, lengths = batch.column(0).to_pylist(), batch.column(1).to_numpy()
        numbers = batch.column(3).to_numpy()
        codes = batch.column(0).dictionary_encode().indices.to_numpy()
        cuts = np.flatnonzero((np.diff(codes) != 0) | (np.diff(lengths) != 0)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
            if names[start] != key:
                if tile:
                    yield tile.rows()
                key, tile, words, counts = names[start], None, [], []
            if lengths[start] == 0:
                words += batch.column(2)[start:end].to_pylist()
                counts.append(numbers[start:end])
                continue
            if tile is None:
                tile = Tile(words, np.concatenate(counts))
            for at in range(start, end, CHUNK):
                last = min(at + CHUNK, end)
                tile.meet(Words(batch.column(2)[at:last].to_pylist(), numbers[at:last]))
    if tile:
        yield tile.rows()


def near_words(words: DataFrame) -> DataFrame:
    """``words(word, n)`` with ``n_near`` (number of near words) and the one of them with the most occurrences as ``near`` and ``near_n``."""
    words = stored_once(words.select("word", "n", letter_groups(F.col("word")).alias("block")))
    tiles = words.groupBy("block").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")).withColumnRenamed("block", "_block")
    reach = F.array(*[F.array(*map(F.lit, step)) for step in steps()])
    around = F.transform(reach, lambda step: F.zip_with("block", step, lambda a, b: a + b))
    name = lambda tile: F.concat_ws(",", F.col("_block").cast("array<string>"), tile.cast("string"))

    own = words.join(tiles, F.col("block") == F.col("_block"))
    own = own.select(name(F.pmod(F.hash("word"), F.col("tiles"))).alias("tile"), F.lit(0).alias("length"), "word", "n")
    met = words.select("word", "n", F.explode(around).alias("block")).join(tiles, F.col("block") == F.col("_block"))
    met = met.select("word", "n", "_block", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("number"))
    met = met.select(name(F.col("number")).alias("tile"), F.char_length("word").alias("length"), "word", "n")
    rows = own.unionByName(met).repartition("tile").sortWithinPartitions("tile", "length")
    return rows.mapInArrow(compare, "word string, n long, n_near long, near string, near_n long")


def variants(words: DataFrame, lead: float = LEAD) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for ``words(word, n)``, each word once; see the module's description."""
    leads = F.col("near_n") >= lead * F.col("n")
    found = stored_once(near_words(words).select("word", F.when(leads, F.col("near")).alias("form"), "n", "n_near", F.when(leads, F.col("near_n")).alias("form_n")))
    # Each form is more frequent than its word, so chains end; every round doubles the distance followed.
    links = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        links = stored_once(links)
        ahead = links.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        if links.join(ahead, F.col("root") == F.col("_word"), "left_semi").isEmpty():
            break
        links = links.join(ahead, F.col("root") == F.col("_word"), "left").select("word", F.coalesce("_root", "root").alias("root"))
    links = links.select(F.col("word").alias("_word"), "root")
    return found.join(links, F.col("word") == F.col("_word"), "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
