"""Packing of tokenised documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence. The number of pieces of
each length (the histogram, one entry per possible length) is all that the
planning needs: lengths are placed longest first, each into the pack that is
shortest so far and still has room, and a pack stands for as many equal
sequences as the counts allow. The resulting patterns are then joined back to
the pieces: the r-th piece of a length takes the r-th place that the patterns
have for that length. Every task numbers the pieces that it cuts, by length, so
a rank needs only the number of pieces cut by the tasks before, and the token
ids stay where they were written.

A null or empty text has the end token only.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.line_dedup import lookup
from shelfscope.session import run_dir, stored_once

SEQUENCE_TOKENS = 2048
END_ID = 1
# Words a worker remembers, about 200 MB at most.
CACHE_WORDS = 1_000_000
# The split pattern of byte-level BPE vocabularies of this family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Coarser pieces that PATTERN never joins: a word with the blank before it, or white space.
WORD = re.compile(rf" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")


class ByteTokens(dict):
    """Ids (little-endian unsigned 32-bit) of each word met, by the vocabulary of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str, limit: int = CACHE_WORDS):
        super().__init__()
        spec = json.loads(tokenizer_json)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        order = [vocab["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in merges]
        if order != sorted(order) or spec["normalizer"] or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("needs a plain byte-level BPE tokenizer whose ids follow its merge order")
        # Printable Latin-1 characters stand for their own byte, the characters from 256 on for the other bytes in order.
        own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
        byte = {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in own)}
        ranks = {bytes(map(byte.__getitem__, name)): number for name, number in vocab.items()}
        self.encode = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.added = {t["content"]: array("I", [t["id"]]).tobytes() for t in spec["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.limit = limit

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        self[word] = ids = array("I", self.encode(word)).tobytes()
        return ids

    def of(self, text: str) -> bytes:
        """Ids of a whole text."""
        if self.special and self.special.search(text):
            return b"".join(self.added[p] if p in self.added else self.of(p) for p in self.special.split(text) if p)
        return b"".join(map(self.__getitem__, WORD.findall(text)))


def pieces(spark: SparkSession, text: Column, tokenizer_path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> Column:
    """Each text's tokens with ``end_id`` after them, cut into pieces: an array of (start, length, ids, doc_tokens, number).

    ``ids`` holds little-endian unsigned 32-bit numbers. ``number`` counts the
    pieces of the same length that the task has cut before.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("number", pa.int64())]))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens, end, seen = ByteTokens(shared.value), array("I", [end_id]).tobytes(), Counter()
        for batch in batches:
            out = []
            for text in batch:
                ids = tokens.of(text.as_py() or "") + end
                cut = [ids[a : a + 4 * size] for a in range(0, len(ids), 4 * size)]
                out.append([])
                for n, piece in enumerate(cut):
                    length = len(piece) // 4
                    out[-1].append((n * size, length, piece, len(ids) // 4, seen[length]))
                    seen[length] += 1
            yield pa.array(out, kind)

    return F.arrow_udf(run, "array<struct<start:long,length:long,ids:binary,doc_tokens:long,number:long>>").asNondeterministic()(text)


def plan(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[list[int], int]]:
    """Packing patterns as (lengths in order, number of sequences) for ``histogram``, pieces by length."""
    done: list[tuple[list[int], int]] = []
    packs: dict[int, list[tuple[list[int], int]]] = {}  # by free space
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max(packs, default=0)
            if room < length:
                packs.setdefault(size, []).append(([], max(1, left // (size // length))))
                room = size
            pattern, count = packs[room].pop()
            if not packs[room]:
                del packs[room]
            fit = min(room // length, max(1, left // count))
            used = min(count, left // fit)
            if used < count:
                packs.setdefault(room, []).append((pattern, count - used))
            left -= used * fit
            filled, free = (pattern + [length] * fit, used), room - fit * length
            (packs.setdefault(free, []) if free else done).append(filled)
    return done + [p for group in packs.values() for p in group]


def places(patterns: list[tuple[list[int], int]]) -> np.ndarray:
    """One row (length, first rank, first sequence, offset) per place in a pattern, ordered by length and rank."""
    rows, ranks, sequence = [], {}, 0
    for lengths, count in patterns:
        offset = 0
        for length in lengths:
            rank = ranks.get(length, 0)
            rows.append((length, rank, sequence, offset))
            ranks[length] = rank + count
            offset += length
        sequence += count
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of all documents with their token ids: one row per piece with its sequence and offset there."""
    spark = docs.sparkSession
    cut = docs.select(F.col(doc_id).alias("doc_id"), F.spark_partition_id().alias("task"), F.explode(pieces(spark, F.col(text), tokenizer_path, size)).alias("p"))
    path = f"{run_dir(spark, 'packing')}/pieces"
    cut.select("doc_id", "task", "p.*").write.parquet(path)
    cut = spark.read.parquet(path)

    counts = stored_once(cut.groupBy("task", "length").agg(F.count("*").alias("pieces")))
    histogram = counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()  # at most one row per length up to ``size``
    table = places(plan({r["length"]: r["pieces"] for r in histogram}, size))
    shared = spark.sparkContext.broadcast((table[:, 0] << 40 | table[:, 1], table))

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        keys, table = shared.value
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        row = table[np.searchsorted(keys, length << 40 | rank, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(F.col("task").alias("_task"), F.col("length").alias("_length"), F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("_before"))
    ranked = cut.join(lookup(stored_once(before)), (F.col("task") == F.col("_task")) & (F.col("length") == F.col("_length")))
    found = F.arrow_udf(place, "sequence_id long, offset long")(F.col("length"), F.col("_before") + F.col("number"))
    return ranked.withColumn("_at", found).select("doc_id", "start", "length", "ids", "doc_tokens", "_at.sequence_id", "_at.offset")
