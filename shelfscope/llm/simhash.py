"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in over half the hashes of
the text's word shingles. Two fingerprints that differ in at most ``d`` bits
have at least ``8 - d`` of their 8 bytes equal, each at its own position. An
inverted index over positional bytes finds the pairs that can reach this count:
its keys are sets of three byte positions, chosen so that any four equal bytes
contain one of the sets. Each pair found is tallied over all eight bytes, and
those that reach the minimum are verified bit by bit.

Equal fingerprints are one entry, and large groups of close ones are first
joined to the smallest entry of each index key. Only keys that still hold
several components are compared pair by pair, so neither exact nor near copies
make a quadratic number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.components import components
from shelfscope.session import stored_once

SEED = 42
BYTES = 8
MAX_DISTANCE = 4
# Every four of the eight positions contain one of these triples: positions in three groups,
# triples inside one group or with two positions in a group and one in the next.
TRIPLES = [t for t in combinations(range(BYTES), 3) if sorted(p % 3 for p in t) in ([0, 0, 0], [1, 1, 1], [0, 0, 1], [1, 1, 2], [0, 2, 2])]
BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def text_fingerprint(text: str, shingle: int) -> int:
    """SimHash of the text's shingles of ``shingle`` words, A-Z in lower case; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[: max(0, len(words) - shingle)]]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :], strict=True)])
    table = np.frombuffer(hashes, dtype=np.uint8).reshape(-1, BYTES) + np.arange(BYTES) * 256
    counts = np.bincount(table.ravel(), minlength=256 * BYTES).reshape(BYTES, 256) @ BITS
    return int.from_bytes(np.packbits(2 * counts > len(table), axis=1, bitorder="little").tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The fingerprint of each text as a signed 64-bit number; null and empty texts have 0."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([text_fingerprint(t.as_py() or "", shingle) for t in batch], pa.int64())

    return F.arrow_udf(run, "long").asNondeterministic()(text)


def shared_bytes(a: Column, b: Column) -> Column:
    """Number of positions at which two fingerprints have the same byte."""
    differ = a.bitwiseXOR(b)
    return sum(((F.shiftrightunsigned(differ, 8 * p).bitwiseAND(F.lit(255)) == 0).cast("int") for p in range(BYTES)), F.lit(0))


def index_keys(fingerprint: Column) -> Column:
    """The index keys of a fingerprint: three positional bytes and the number of the position triple."""
    part = [F.shiftrightunsigned(fingerprint, 8 * p).bitwiseAND(F.lit(255)) for p in range(BYTES)]
    return F.array(*[F.shiftleft(part[i], 24) + F.shiftleft(part[j], 16) + F.shiftleft(part[k], 8) + F.lit(n) for n, (i, j, k) in enumerate(TRIPLES)])


def fingerprint_groups(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(fingerprint, root): fingerprints linked by chains of at most ``max_distance`` differing bits share a root.

    ``fingerprints`` has one column, ``fingerprint``. Only those with a partner are returned.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")

    def close(a: str, b: str) -> Column:
        a, b = F.col(a), F.col(b)
        return (shared_bytes(a, b) >= BYTES - max_distance) & (F.bit_count(a.bitwiseXOR(b)) <= max_distance)

    entries = fingerprints.select("fingerprint").distinct()
    index = entries.select("fingerprint", F.explode(index_keys(F.col("fingerprint"))).alias("key"))
    smallest = index.groupBy("key").agg(F.min("fingerprint").alias("first"), F.count("*").alias("n")).filter("n > 1").select(F.col("key").alias("_key"), "first")
    stars = index.join(smallest, F.col("key") == F.col("_key")).filter((F.col("fingerprint") != F.col("first")) & close("fingerprint", "first"))
    stars = components(stars.select(F.col("fingerprint").alias("a"), F.col("first").alias("b")))

    rooted = entries.join(stars, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("root"))
    rooted = rooted.select("fingerprint", "root", F.explode(index_keys(F.col("fingerprint"))).alias("key"))
    mixed = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high").select(F.col("key").alias("_key"))
    open_ = rooted.join(mixed, F.col("key") == F.col("_key"), "left_semi")
    other = open_.select(F.col("fingerprint").alias("fingerprint2"), F.col("root").alias("root2"), F.col("key").alias("key2"))
    bridges = open_.join(other, (F.col("key") == F.col("key2")) & (F.col("root") < F.col("root2")) & close("fingerprint", "fingerprint2"))
    bridges = components(bridges.select(F.col("root").alias("a"), F.col("root2").alias("b")))

    merged = stars.join(bridges.select(F.col("node").alias("_node"), F.col("root").alias("_root")), F.col("root") == F.col("_node"), "left")
    merged = merged.select(F.col("node").alias("fingerprint"), F.coalesce("_root", "root").alias("root"))
    return merged.unionByName(bridges.select(F.col("node").alias("fingerprint"), "root")).distinct()


def _rooted(marked: DataFrame, max_distance: int) -> DataFrame:
    """(fingerprint, first_id, root) for each fingerprint in ``marked``: its smallest doc_id, and the fingerprint that names its group."""
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = fingerprint_groups(first, max_distance).select(F.col("fingerprint").alias("_f"), "root")
    return first.join(groups, F.col("fingerprint") == F.col("_f"), "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = MAX_DISTANCE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over links
    between fingerprints; a document without a partner is its own. Rows without
    an id take part and get the smallest id of their group, if it has one.
    """
    marked = stored_once(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("fingerprint")))
    rooted = _rooted(marked, max_distance)
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id")).withColumnRenamed("root", "_root")
    lookup = rooted.join(ids, F.col("root") == F.col("_root")).select(F.col("fingerprint").alias("_f"), "component_id")
    return marked.join(lookup, F.col("fingerprint") == F.col("_f")).select("doc_id", "fingerprint", "component_id")


def drop_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` per near-duplicate group: the one with the smallest doc_id; a row without an id only if none has one."""
    rooted = _rooted(stored_once(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint"))), max_distance)
    # Different groups can have the same smallest id, or none, so they are told apart by their root.
    first = rooted.groupBy("root").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "fingerprint")).alias("kept"))
    first = first.select(F.col("kept.first_id").alias("_kept_id"), F.col("kept.fingerprint").alias("_kept_print"))
    marked = docs.withColumn("_print", fingerprint(F.col("text"), shingle))
    kept = marked.join(first, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_print") == F.col("_kept_print")), "left_semi")
    return kept.dropDuplicates(["doc_id", "_print"]).drop("_print")
