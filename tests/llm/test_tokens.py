"""Token counts, BPE and packing against the tokenizers library."""

import os
import random
from array import array
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfscope.llm import bpe, packing, token_counts


@pytest.fixture(scope="module")
def word_file(tokenizers):
    return os.path.join(tokenizers, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def byte_file(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_50k.json")


def test_counts_equal_library(spark, odd_docs, word_file):
    library = Tokenizer.from_file(word_file)
    rows = odd_docs.select("text", token_counts.count_tokens(spark, F.col("text"), word_file).alias("n")).collect()
    assert len(rows) == odd_docs.count()
    assert [r.n for r in rows] == [len(library.encode(r.text or "", add_special_tokens=False).ids) for r in rows]


def test_codec_equals_library(spark, odd_docs, word_file):
    library, codec = Tokenizer.from_file(word_file), bpe.Codec(spark, word_file)
    rows = odd_docs.select("text", codec.encode(F.col("text")).alias("ids"), codec.round_trip(F.col("text")).alias("both"))
    rows = rows.select("*", codec.decode(F.col("ids")).alias("back")).collect()
    for row in rows:
        assert tuple(row.both) == (row.ids, row.back)
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert bytes(row.ids) == array("I", ids).tobytes()
        assert row.back == library.decode(ids, skip_special_tokens=False)


def test_merges_follow_rank_order(word_file):
    """Random words of few letters, which have many overlapping merges; a small cache is forgotten in between."""
    library, dice = Tokenizer.from_file(word_file), random.Random(5)
    with open(word_file, encoding="utf-8") as file:
        known = bpe.WordIds(bpe.Vocabulary(file.read()), limit=5000)
    texts = [" ".join("".join(dice.choices("aehnrst'1!", k=dice.randint(1, 40))) for _ in range(20)) for _ in range(60)]
    for start in range(0, 60, 7):
        part = texts[start : start + 7]
        assert known.encode(part) == [array("I", library.encode(t, add_special_tokens=False).ids).tobytes() for t in part]


def test_plan_places_every_piece_once():
    dice = random.Random(1)
    for _ in range(200):
        lengths = [dice.choice([1, 2, 99, 100, 101, dice.randint(1, 100)]) for _ in range(dice.randint(0, 12))]
        histogram = {n: dice.randint(1, 60) for n in lengths}
        patterns = packing.plan(histogram, size=100 + 1)
        assert all(sum(p) <= 101 and n > 0 for p, n in patterns)
        placed = Counter()
        for pattern, n in patterns:
            for length in pattern:
                placed[length] += n
        assert placed == Counter(histogram)


def test_equal_short_pieces_fill_sequences():
    assert sum(n for _, n in packing.plan({10: 1000}, size=100)) == 100


def test_packed_sequences_are_gapless(spark, odd_docs, byte_file):
    size = 16
    rows = packing.pack(odd_docs, byte_file, size=size).collect()
    library = Tokenizer.from_file(byte_file)
    want = Counter()
    for doc in odd_docs.collect():
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, packing.END_ID]
        for start in range(0, len(ids), size):
            piece = ids[start : start + size]
            want[doc.doc_id, start, len(piece), array("I", piece).tobytes(), len(ids)] += 1
    assert Counter((r.doc_id, r.start, r.length, bytes(r.ids), r.doc_tokens) for r in rows) == want
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size


def test_empty_tables(spark, odd_docs, word_file, byte_file):
    none = odd_docs.filter("false")
    assert packing.pack(none, byte_file).count() == 0
    assert none.select(token_counts.count_tokens(spark, F.col("text"), word_file)).count() == 0
