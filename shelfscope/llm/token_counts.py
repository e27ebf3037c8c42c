"""Token counts of whole texts without a shuffle.

The tokenizer never merges across white space, so a text's token count is the
sum over its white-space separated words. Two tiers hold word lengths: a table
of the words that the vocabulary lists whole (the frequent words of the
language; bounded by the vocabulary) is broadcast, and every worker caches the
other words it meets. Only a miss in both runs the tokenizer.

A null or empty text has no tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Words a worker remembers beside the broadcast table, about 150 MB.
CACHE_WORDS = 1_000_000

# str.split also cuts at these control characters, which tokenizers keep.
NOT_SPACE = re.compile(r"[\x1c-\x1f]")
WORD = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def words(text: str) -> list[str]:
    """The runs between Unicode white space."""
    return WORD.findall(text) if NOT_SPACE.search(text) else text.split()


class WordLengths(dict):
    """Tokens of a word; unknown words are encoded once and remembered."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int], limit: int = CACHE_WORDS):
        super().__init__(frequent)
        self.tokenizer, self.frequent, self.limit = tokenizer, frequent, limit + len(frequent)

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
            self.update(self.frequent)
        self[word] = n = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return n


def frequent_lengths(tokenizer_json: str) -> dict[str, int]:
    """Token counts of the words that the vocabulary holds whole (ASCII ones, which are spelled as themselves)."""
    spec = json.loads(tokenizer_json)
    suffix = spec["model"].get("end_of_word_suffix") or ""
    whole = [w.removesuffix(suffix) for w in spec["model"]["vocab"] if w.endswith(suffix) and w.isascii()]
    whole = [w for w in whole if w]
    encoded = plain_tokenizer(tokenizer_json).encode_batch(whole, add_special_tokens=False)
    return {w: len(e.ids) for w, e in zip(whole, encoded, strict=True)}


def plain_tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer without truncation and padding."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_tokens(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Tokens of each text as the tokenizer in ``tokenizer_path`` encodes it, without added special tokens.

    The file must hold a tokenizer that drops white space between words. It is
    read here and sent to the workers, so they need no copy of it.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    shared = spark.sparkContext.broadcast((spec, frequent_lengths(spec)))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spec, frequent = shared.value
        length = WordLengths(plain_tokenizer(spec), frequent).__getitem__
        for batch in batches:
            yield pa.array([sum(map(length, words(t.as_py() or ""))) for t in batch], pa.int64())

    return F.arrow_udf(run, "long").asNondeterministic()(text)
