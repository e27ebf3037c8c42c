"""Manifests against a plain recursive version."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfscope.llm import merkle


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root of ``nodes`` and each node's siblings from the leaf up."""
    owned, proofs = [[n] for n in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(a, min(a + 3, len(nodes))) for a in range(0, len(nodes), 3)]
        for run in runs:
            for own in run:
                for leaf in owned[own]:
                    proofs[leaf] += [nodes[n] for n in run if n != own]
        nodes = [digest("".join(nodes[n] for n in run)) for run in runs]
        owned = [sum((owned[n] for n in run), []) for run in runs]
    return nodes[0], proofs


def plain_manifest(rows):
    """(group, order, leaf) rows as (group, order, leaf, subroot, root, siblings)."""
    key = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    groups = {}
    for group, order, leaf in sorted(rows, key=lambda r: (key(r[0]), key(r[1]), r[2])):
        groups.setdefault(group, []).append((order, leaf))
    trees = [(g, leaves, *plain_tree([leaf for _, leaf in leaves])) for g, leaves in groups.items()]
    root, above = plain_tree([t[2] for t in trees])
    return [(g, o, leaf, sub, root, "".join(p + up)) for (g, leaves, sub, proofs), up in zip(trees, above) for (o, leaf), p in zip(leaves, proofs)]


@pytest.mark.parametrize("sizes", [[1], [4], [9, 1], [10, 28, 5, 81, 82, 2, 3], [730, 1, 2200]])
def test_equals_the_plain_version(spark, sizes):
    rows = [(None if g == 1 else f"g{'é' * g}{g}", n * 7919 % 100_003, digest(f"{g}/{n}")) for g, size in enumerate(sizes) for n in range(size)]
    docs = spark.createDataFrame(rows, "source string, doc_id long, leaf string").repartition(5)
    found = merkle.manifest(docs, "source", "doc_id").withColumn("siblings", merkle.siblings(F.col("witness")))
    found = found.withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("witness"))).collect()
    assert sorted(map(repr, plain_manifest(rows))) == sorted(repr(tuple(r[c] for c in ("source", "doc_id", "leaf", "subroot", "root", "siblings"))) for r in found)
    assert all(r.folded == r.root for r in found)


def test_trees_of_many_levels_of_blocks(spark):
    """With tiny blocks, the roots of blocks fill blocks of their own several times over."""
    rows = [("a", n, digest(str(n))) for n in range(100)]
    found = merkle.manifest(spark.createDataFrame(rows, "source string, doc_id long, leaf string"), "source", "doc_id", levels=1)
    assert sorted(plain_manifest(rows)) == sorted(tuple(r) for r in found.withColumn("witness", merkle.siblings(F.col("witness"))).collect())


def test_a_changed_row_is_found(spark, odd_docs):
    """Nulls and repeated rows are leaves like others, and another column's name may clash with one of the manifest's."""
    docs = odd_docs.withColumns({"source": F.col("score"), "root": F.lit("kept"), "leaf": merkle.leaf_digest(F.col("doc_id"), F.col("text"))})
    found = merkle.manifest(docs.drop("root"), "source", "doc_id")
    changed = merkle.leaf_digest(F.col("doc_id"), F.concat("text", F.lit("!")))
    rows = found.select("text", "root", merkle.folded_root("leaf", "witness").alias("same"), merkle.folded_root(changed, F.col("witness")).alias("other")).collect()
    assert len(rows) == docs.count() and len({r.root for r in rows}) == 1
    assert all(r.same == r.root and (r.other != r.root) == (r.text is not None) for r in rows)


def test_leaf_separates_its_fields(spark):
    row = spark.createDataFrame([("é", 12, None)], "a string, b long, c string")
    assert row.select(merkle.leaf_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == digest("2:é2:12-")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "source string, doc_id long, leaf string")
    assert merkle.manifest(docs, "source", "doc_id").count() == 0
