"""Merkle manifests of datasets: one digest for all rows, and for each row a witness that proves it is among them.

Every row is a leaf. Leaves of a group stand in ascending order, every
``FANOUT`` consecutive nodes become one node above them, and so on until one is
left, the group's subroot. The subroots, in the order of their groups, are
hashed up to the root in the same way.

A witness lists the siblings on the way from a leaf to the root. Leaves arrive
as a stream in order. When a run of nodes is complete, the witnesses below each
of its nodes are extended by that node's siblings, so a witness in an open
subtree is partial until later siblings complete it. The stream is cut at
aligned blocks, complete subtrees of ``LEVELS`` levels, which many tasks read at once. The roots of
the blocks are then appended in the same way, and their witnesses extend those
of the leaves below them.

Digests are lowercase hexadecimal SHA-256. A null field is hashed as ``-``,
others as their length in UTF-8 bytes, a colon and the value. Rows without a
place in the order come first and equal places are ordered by digest, so
repeated rows are leaves of their own. An empty table has an empty manifest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.session import stored_once

FANOUT = 3
# Height of the subtrees that are appended as one stream, 729 leaves each.
LEVELS = 6
# monotonically_increasing_id holds the partition above this many bits and the row in it below.
ROW_BITS = 33


def field(value: Column) -> Column:
    """A value as it enters a leaf's digest."""
    text = value.cast("string")
    return F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def leaf_digest(*values: Column) -> Column:
    """The leaf of a row, from its columns in order."""
    return F.sha2(F.concat(*map(field, values)), 256)


def parent(digests: list[bytes]) -> bytes:
    """The node above a run of nodes."""
    return sha256("".join(map(bytes.hex, digests)).encode()).digest()


def encode_step(run: list[bytes], place: int) -> bytes:
    """One level of a witness: how many siblings stand before the node and after it, then their digests."""
    return bytes((place, len(run) - place - 1)) + b"".join(run[:place] + run[place + 1 :])


def steps(witness: bytes) -> Iterator[tuple[list[bytes], list[bytes]]]:
    """The siblings before and after the node at each level, from the leaf up."""
    at = 0
    while at < len(witness):
        before, after = witness[at], witness[at + 1]
        found = [witness[at + 2 + 32 * n : at + 34 + 32 * n] for n in range(before + after)]
        yield found[:before], found[before:]
        at += 2 + 32 * len(found)


def fold(leaf: bytes, witness: bytes) -> bytes:
    """The root that a leaf leads to with its witness."""
    for before, after in steps(witness):
        leaf = parent([*before, leaf, *after])
    return leaf


class Subtree:
    """A subtree that grows by appending nodes, with a witness for each of them."""

    def __init__(self):
        self.open: list[list[tuple[bytes, int]]] = []  # by level: the digests of the open run, each with its first leaf
        self.witness: list[list[bytes]] = []

    def append(self, digest: bytes) -> None:
        self.witness.append([])
        self._add(0, digest, len(self.witness) - 1)

    def _add(self, level: int, digest: bytes, first: int) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, first))
        if len(self.open[level]) == FANOUT:
            self._complete(level, len(self.witness))

    def _complete(self, level: int, end: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        ends = [first for _, first in run[1:]] + [end]
        for place, ((_, first), last) in enumerate(zip(run, ends, strict=True)):
            step = encode_step(digests, place)
            for leaf in range(first, last):
                self.witness[leaf].append(step)
        self._add(level + 1, parent(digests), run[0][1])

    def close(self, levels: int | None) -> tuple[bytes, list[bytes]]:
        """Its root and all witnesses. With ``levels`` it is that high; otherwise it ends where one node is left."""
        level = 0
        while level < levels if levels is not None else any(self.open[level + 1 :]) or len(self.open[level]) > 1:
            if self.open[level]:
                self._complete(level, len(self.witness))
            level += 1
        return self.open[level][0][0], [b"".join(w) for w in self.witness]


def grow(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """(tree, block, blocks, id, digest) rows, ordered by tree, block and place, each with its ``witness`` in the block and the block's ``top``."""
    key, subtree, ids, digests = None, Subtree(), [], []

    def finished() -> pa.RecordBatch:
        top, witness = subtree.close(levels if key[2] > 1 else None)
        return pa.RecordBatch.from_pydict({
            "tree": [key[0]] * len(ids), "block": [key[1]] * len(ids), "blocks": [key[2]] * len(ids),
            "id": ids, "digest": digests, "witness": witness, "top": [top] * len(ids),
        }, GROWN)

    for batch in batches:
        for tree, block, blocks, number, digest in zip(*(batch.column(n).to_pylist() for n in range(5)), strict=True):
            if (tree, block, blocks) != key:
                if ids:
                    yield finished()
                key, subtree, ids, digests = (tree, block, blocks), Subtree(), [], []
            ids.append(number)
            digests.append(digest)
            subtree.append(digest)
    if ids:
        yield finished()


GROWN = pa.schema([
    ("tree", pa.int64()), ("block", pa.int64()), ("blocks", pa.int64()), ("id", pa.int64()), ("digest", pa.binary()), ("witness", pa.binary()), ("top", pa.binary()),
])


def appended(nodes: DataFrame, levels: int) -> DataFrame:
    """(tree, id, witness, root) for ``nodes(tree, position, size, id, digest)``.

    ``position`` counts the nodes of a tree from 0 to ``size``. A tree of more
    than one block is finished by appending the roots of its blocks.
    """
    size = FANOUT**levels
    block = F.floor(F.col("position") / size)
    rows = nodes.select("tree", block.alias("block"), F.ceil(F.col("size") / size).alias("blocks"), "id", "digest", "position")
    rows = rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "position").drop("position")
    grown = stored_once(rows.mapInArrow(lambda batches: grow(batches, levels), "tree long, block long, blocks long, id long, digest binary, witness binary, top binary"))
    whole = grown.filter("blocks = 1").select("tree", "id", "witness", F.col("top").alias("root"))
    parts = grown.filter("blocks > 1")
    tops = parts.groupBy("tree", F.col("block").alias("position"), F.col("blocks").alias("size")).agg(F.first("top").alias("digest"))
    if tops.isEmpty():
        return whole
    above = appended(tops.withColumn("id", F.col("position")), levels)
    above = above.select(F.col("tree").alias("_tree"), F.col("id").alias("_block"), F.col("witness").alias("_above"), "root")
    parts = parts.join(above, (F.col("tree") == F.col("_tree")) & (F.col("block") == F.col("_block")))
    return whole.unionByName(parts.select("tree", "id", F.concat("witness", "_above").alias("witness"), "root"))


def numbered(rows: DataFrame, group: str | None, *order: str) -> DataFrame:
    """``rows`` stored in order, with ``id`` (unique), ``tree`` (the same for a group), ``position`` in the group and its ``size``.

    Rows are dealt by ranges of group and order, so no task holds a whole group.
    Their places follow from the number of rows in the partitions before.
    """
    keys = [F.col(c).asc_nulls_first() for c in ([group] if group else []) + [*order]]
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stored_once(rows.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys).withColumn("id", F.monotonically_increasing_id()))
    part = F.shiftright("id", ROW_BITS)
    name = F.col(group) if group else F.lit(0)
    runs = rows.groupBy(name.alias("_group"), part.alias("_part")).agg(F.min("id").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("_group")
    runs = runs.select(
        "_group", "_part", "_first",
        F.min("_first").over(whole).alias("tree"),
        F.sum("_rows").over(whole).alias("size"),
        F.coalesce(F.sum("_rows").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    joined = rows.join(runs, name.eqNullSafe(F.col("_group")) & (part == F.col("_part")))
    return joined.withColumn("position", F.col("_before") + F.col("id") - F.col("_first")).drop("_group", "_part", "_first", "_before")


def manifest(leaves: DataFrame, group: str, order: str, leaf: str = "leaf", levels: int = LEVELS) -> DataFrame:
    """``leaves`` with ``subroot`` (of the row's group), ``root`` (of all rows) and ``witness``.

    ``leaf`` is the column with each row's digest. Only the columns of
    ``leaves`` are moved between tasks, so it should not hold the texts.
    """
    names = [f"_{n}" for n in range(len(leaves.columns))]
    at = {c: n for c, n in zip(leaves.columns, names, strict=True)}
    rows = numbered(leaves.toDF(*names).withColumn(at[leaf], F.unhex(at[leaf])), at[group], at[order], at[leaf])
    found = appended(rows.select("tree", "position", "size", "id", F.col(at[leaf]).alias("digest")), levels)
    found = stored_once(found.select(F.col("id").alias("_id"), "tree", "witness", F.col("root").alias("subroot")))

    # Trees are named by their first row and rows are in order, so the names have the order of the groups.
    groups = numbered(found.groupBy(F.col("tree").alias("name")).agg(F.first("subroot").alias("digest")), None, "name")
    tops = appended(groups.select("tree", "position", "size", "id", "digest"), levels).select(F.col("id").alias("_top"), F.col("witness").alias("_above"), "root")
    tops = groups.select("name", F.col("id").alias("_name_id")).join(tops, F.col("_name_id") == F.col("_top")).select("name", "_above", "root")

    found = found.join(tops, F.col("tree") == F.col("name")).select("_id", "subroot", "root", F.concat("witness", "_above").alias("witness"))
    out = rows.select("id", *names).join(found, F.col("id") == F.col("_id"))
    kept = [(F.lower(F.hex(n)) if c == leaf else F.col(n)).alias(c) for c, n in at.items()]
    return out.select(*kept, *[F.lower(F.hex(c)).alias(c) for c in ("subroot", "root")], "witness")


def _each(function: Callable[..., str], *columns: Column) -> Column:
    def run(*batch: pa.Array) -> pa.Array:
        return pa.array([None if None in row else function(*row) for row in zip(*(c.to_pylist() for c in batch), strict=True)], pa.string())

    return F.arrow_udf(run, "string")(*columns)


def siblings(witness: Column) -> Column:
    """The digests in a witness from the leaf up, left to right, as one text."""
    return _each(lambda w: "".join(s.hex() for before, after in steps(w) for s in before + after), witness)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root recomputed from a leaf; it differs from the manifest's root if the row was changed."""
    return _each(lambda digest, w: fold(bytes.fromhex(digest), w).hex(), leaf, witness)
