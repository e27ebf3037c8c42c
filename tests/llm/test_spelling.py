"""Spelling variants against all pairs of words."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfscope.llm import spelling


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}


def plain_variants(counts):
    letters, out = sorted(set("".join(counts))), {}
    for word, n in counts.items():
        near = sorted((w for w in edits(word, letters) if w in counts and w != word), key=lambda w: (-counts[w], w))
        form = near[0] if near and counts[near[0]] >= 2 * n else None
        out[word] = (form, n, len(near), counts[form] if form else None)
    roots = {}
    for word in counts:
        root = word
        while out[root][0]:
            root = out[root][0]
        roots[word] = root
    return {(w, form, roots[w], *rest) for w, (form, *rest) in out.items()}


@pytest.mark.parametrize("tile", [spelling.TILE, 7])
def test_equals_the_plain_version(spark, monkeypatch, tile):
    """Dense random words, among them anagrams, long chains, accented and very long ones."""
    monkeypatch.setattr(spelling, "TILE", tile)
    dice = random.Random(tile)
    words = {"".join(dice.choices("abcéÀ", k=dice.randint(5, 7))) for _ in range(2500)}
    words |= {"".join(dice.choices(spelling.LOWER, k=8)) for _ in range(200)} | {"z" * n for n in (1500, 1501, 1503, 5000, 4999)}
    words |= {"chain" + "s" * n for n in range(9)}
    counts = {w: dice.choice([3, 4, 6, 12, 50, 100]) for w in words} | {"chain" + "s" * n: 3 * 2**n for n in range(9)}
    found = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in found.collect()} == plain_variants(counts)


def test_words_of_texts(spark, odd_docs):
    texts = [None, "", "Äpfel äpfel ÄPFEL\nnaïve-NAÏVE don't STRASSE straße", "hello,Hello;HELLO hello1hello", "x" * 100_000, "x" * 100_000, "X" * 100_000, "漢字hello漢字"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    # Only A to Z change their case, so words with other capitals stay apart.
    assert found == {"hello": 6, "x" * 100_000: 3}
    every = Counter({r.word: r.n for r in spelling.word_counts(docs, min_letters=1, min_count=1).collect()})
    assert every["Äpfel"] == 2 and every["äpfel"] == 1 and every["naÏve"] == 1 and every["don"] == 1 and every["straße"] == 1


def test_one_edit():
    dice = random.Random(1)
    for _ in range(2000):
        a = dice.choices("ab", k=dice.randint(1, 6))
        b = dice.choices("ab", k=max(1, len(a) + dice.randint(-1, 1)))
        got = spelling.one_edit(*(np.frombuffer("".join(w).encode(), dtype=np.uint8)[None] for w in (a, b)))
        assert got[0] == ("".join(b) in edits("".join(a), "ab") and a != b)


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).count() == 0
