"""Byte-pair encoding and decoding of whole texts.

The merge order of a word comes from a segment tree over the ranks of its
adjacent symbol pairs. The root is the lowest rank, leftmost first; applying
that merge changes three leaves, each updated along its path to the root, until
no pair can be merged. The trees of many words of similar length advance
together as numpy arrays. Words repeat, so every worker keeps the ids of the
words it has met, within a fixed number of bytes.

Ids are little-endian unsigned 32-bit integers in one binary value per text. A
null or empty text has no ids and decodes to the empty text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.token_counts import plain_tokenizer, words

# What a worker's memory of words may take, and what an entry takes beside its characters and ids.
CACHE_BYTES, ENTRY_BYTES = 128 << 20, 200
NONE = np.int64(1) << 62


class Vocabulary:
    """Merge table, normalisation and token strings of a tokenizer file with byte-level BPE and word ends."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if model["type"] != "BPE" or spec["decoder"] is not None or not spec["normalizer"]:
            raise ValueError("needs a BPE tokenizer with a normalizer and without a decoder")
        tokenizer = plain_tokenizer(tokenizer_json)
        self.normalize = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        names = vocab | self.added
        self.tokens = [""] * (max(names.values()) + 1)
        for name, number in names.items():
            self.tokens[number] = name

        alphabet = {ord(name): number for name, number in vocab.items() if len(name) == 1}
        self.inner = np.full(max(alphabet) + 1, -1, dtype=np.int64)
        self.final = self.inner.copy()
        for code, number in alphabet.items():
            self.inner[code] = number
            self.final[code] = vocab.get(chr(code) + suffix, -1)

        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, NONE if it can't be merged; -1 stands for no symbol."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], NONE)


def merge_all(vocabulary: Vocabulary, symbols: np.ndarray) -> np.ndarray:
    """Merge each row of ``symbols`` to the end; -1 pads rows before and marks merged-away places after.

    The number of columns is a power of two, the leaves of one tree per row.
    """
    count, size = symbols.shape
    bits = size.bit_length() - 1
    place = np.arange(size)
    # One more column stands for "no neighbour".
    symbol = np.concatenate([symbols, np.full((count, 1), -1)], axis=1).ravel()
    after = np.tile(np.append(place + 1, size), count)
    before = np.tile(np.append(np.where(place, place - 1, size), size), count)
    tree = np.full((count, 2 * size), NONE)
    rank = vocabulary.ranks(symbols[:, :-1], symbols[:, 1:])
    tree[:, size : 2 * size - 1] = np.where(rank < NONE, rank << bits | place[:-1], NONE)
    width = size // 2
    while width:
        tree[:, width : 2 * width] = np.minimum(tree[:, 2 * width : 4 * width : 2], tree[:, 2 * width + 1 : 4 * width : 2])
        width //= 2
    tree = tree.ravel()

    rows = np.arange(count)
    while True:
        root = tree[rows * (2 * size) + 1]
        rows, root = rows[root < NONE], root[root < NONE]
        if not len(rows):
            return symbol.reshape(count, size + 1)[:, :size]
        line, here = rows * (size + 1), root & (size - 1)
        gone = after[line + here]
        following, previous = after[line + gone], before[line + here]
        symbol[line + here] = vocabulary.merged[root >> bits]
        symbol[line + gone] = -1
        after[line + here] = following
        before[line + following] = here
        before[line + size] = size

        right = vocabulary.ranks(symbol[line + here], symbol[line + following])
        left = vocabulary.ranks(symbol[line + previous], symbol[line + here])
        inner = previous < size
        owner = np.concatenate([rows, rows, rows[inner]]) * (2 * size)
        leaf = np.concatenate([gone, here, previous[inner]])
        value = np.concatenate([np.full(len(rows), NONE), right, left[inner]])
        node = leaf + size
        tree[owner + node] = np.where(value < NONE, value << bits | leaf, NONE)
        for _ in range(bits):
            node >>= 1
            tree[owner + node] = np.minimum(tree[owner + 2 * node], tree[owner + 2 * node + 1])


def encode_words(vocabulary: Vocabulary, plain: list[str]) -> list[bytes]:
    """Ids of words without white space or added tokens."""
    text = vocabulary.normalize(" ".join(plain))
    lengths = np.fromiter(map(len, text.split(" ")), dtype=np.int64)
    pieces = vocabulary.split(text)
    ends = np.cumsum(lengths + 1)
    owner = np.searchsorted(ends, np.fromiter((at[0] for _, at in pieces), dtype=np.int64), "right")

    size = np.fromiter((len(p) for p, _ in pieces), dtype=np.int64)
    codes = np.frombuffer("".join(p for p, _ in pieces).encode("utf-32-le"), dtype=np.uint32)
    offset = np.cumsum(size) - size
    symbols = vocabulary.inner[codes]
    symbols[offset + size - 1] = vocabulary.final[codes[offset + size - 1]]
    width = np.left_shift(2, np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64) - 1)
    for columns in np.unique(width):
        group = np.flatnonzero(width == columns)
        for part in np.array_split(group, max(1, len(group) * int(columns) >> 17)):
            at = offset[part][:, None] + np.arange(columns)
            real = np.arange(columns) < size[part][:, None]
            block = np.where(real, symbols[np.minimum(at, len(symbols) - 1)], -1)
            symbols[at[real]] = merge_all(vocabulary, block)[real]

    word = np.repeat(owner, size)[symbols >= 0]
    ids = symbols[symbols >= 0].astype("<u4").tobytes()
    ends = 4 * np.searchsorted(word, np.arange(len(plain)), "right")
    return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


class WordIds(dict):
    """Ids of each word met, forgotten all at once when they take too much memory."""

    def __init__(self, vocabulary: Vocabulary, limit: int = CACHE_BYTES):
        super().__init__()
        self.vocabulary, self.limit, self.size = vocabulary, limit, 0

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [words(t) for t in texts]
        needed = set().union(*split)
        if self.size > self.limit:
            self.clear()
            self.size = 0
        new = needed - self.keys()
        self.learn(new)
        self.size += sum(ENTRY_BYTES + len(w) + len(self[w]) for w in new)
        return [b"".join(map(self.__getitem__, w)) for w in split]

    def learn(self, new: set[str]) -> None:
        added, special = self.vocabulary.added, self.vocabulary.special
        mixed = {w: [p for p in special.split(w) if p] for w in new if special.search(w)} if special else {}
        plain = sorted((new - mixed.keys()) | {p for parts in mixed.values() for p in parts if p not in added})
        if plain:
            self.update(zip(plain, encode_words(self.vocabulary, plain), strict=True))
        for word, parts in mixed.items():
            self[word] = b"".join(added[p].to_bytes(4, "little") if p in added else self[p] for p in parts)


class Codec:
    """Column functions for one tokenizer file, which is read here and sent to the workers."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        with open(tokenizer_path, encoding="utf-8") as file:
            spec = file.read()
        self.spec = spark.sparkContext.broadcast(spec)
        self.tokens = spark.sparkContext.broadcast(Vocabulary(spec).tokens)

    def encode(self, text: Column) -> Column:
        """Ids of each text, without added special tokens."""
        spec = self.spec

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known = WordIds(Vocabulary(spec.value))
            for batch in batches:
                yield pa.concat_arrays([pa.array([], pa.binary()), *(pa.array(ids, pa.binary()) for ids in encoded(known, batch))])

        return F.arrow_udf(run, "binary").asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The tokens of each id sequence joined by blanks, special tokens included."""
        tokens = self.tokens

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array((decoded(tokens.value, i.as_py() or b"") for i in batch), pa.string())

        return F.arrow_udf(run, "string").asNondeterministic()(ids)

    def round_trip(self, text: Column) -> Column:
        """(ids, decoded) of each text in one pass, which takes half the worker memory of ``decode`` after ``encode``."""
        spec = self.spec

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known = WordIds(Vocabulary(spec.value))
            tokens = known.vocabulary.tokens
            kind = pa.struct([("ids", pa.binary()), ("decoded", pa.string())])
            for batch in batches:
                yield pa.concat_arrays([pa.array([], kind), *(pa.array([(i, decoded(tokens, i)) for i in ids], kind) for ids in encoded(known, batch))])

        return F.arrow_udf(run, "ids binary, decoded string").asNondeterministic()(text)


def encoded(known: WordIds, texts: pa.Array, size: int = 256) -> Iterator[list[bytes]]:
    """Ids of the texts, a few texts at a time; a null has none."""
    for at in range(0, len(texts), size):
        yield known.encode([t or "" for t in texts[at : at + size].to_pylist()])


def decoded(tokens: list[str], ids: bytes) -> str:
    return " ".join(map(tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
