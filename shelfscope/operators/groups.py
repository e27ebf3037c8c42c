"""Skew-safe row primitives for keyed groups: first row of a group and row repetition.

A window partitioned by a key sends every row of that key to one task and
cannot be split. When one key (or one set of identical copies) holds a large
share of the data, that task becomes the whole job. These primitives only use
grouped aggregation, which combines rows map-side before the shuffle, and
joins, which adaptive execution splits when one side is skewed:

* keys seen once, the vast majority, are settled by a join against the set
  of repeated keys; that set ends in its own stage (a rebalance), so adaptive
  execution knows its real size and broadcasts it only when it is small;
* only rows of repeated keys are collapsed to (distinct row, copies), so a
  group of identical copies is one record however large it is;
* rows are re-expanded from their copy counts in chunks spread over tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Copies re-expanded by one task at most; larger counts are first split into
# chunks that are hash-spread over tasks.
CHUNK_ROWS = 1 << 20


def _same_keys(keys: list[str], prefix: str) -> Column:
    """Null-safe equality of ``keys`` with their ``prefix``-renamed copies (NULL keys form one group)."""
    return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{prefix}{k}")) for k in keys])


def repeat_rows(df: DataFrame, count: str, chunk: int = CHUNK_ROWS) -> DataFrame:
    """Each row of ``df`` repeated ``count`` times (rows with count <= 0 vanish); ``count`` is dropped.

    Counts are cut into chunks of at most ``chunk`` first and the chunks are
    hash-partitioned over the session's shuffle partitions, so a very large
    count is expanded by many tasks.
    """
    cols = [c for c in df.columns if c != count]
    n = F.col(count).cast("long")
    chunks = df.filter(n > 0).select(
        *cols, n.alias("_n"), F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk))).alias("_chunk")
    )
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    here = F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_chunk") * chunk)
    return chunks.repartition(parts, "_chunk", *cols).select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), here)).alias("_i")).drop("_i")


def first_in_group(df: DataFrame, keys: list[str], order: list[str], name: str = "is_first", chunk: int = CHUNK_ROWS) -> DataFrame:
    """``df`` with a boolean ``name``: true on exactly one row of each ``keys`` group.

    That row is the first by ``order`` ascending (NULLs first); ties are broken
    by the remaining columns, and among identical copies any one is first.
    The result has the same rows as ``df`` (same multiplicity), so it matches a
    ``row_number() == 1`` flag over a window partitioned by ``keys`` without
    putting a large group into one task.
    """
    cols = df.columns
    rest = [c for c in cols if c not in keys and c not in order]
    repeated = (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") > 1)
        .select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.lit(True).alias("_repeated"))
        .hint("rebalance")
    )
    tagged = df.join(repeated, _same_keys(keys, "_r_"), "left")
    single = tagged.filter(F.col("_repeated").isNull()).select(*cols, F.lit(True).alias(name))
    copies = tagged.filter(F.col("_repeated")).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    firsts = copies.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_min")).select(
        *[F.col(k).alias(f"_m_{k}") for k in keys], "_min"
    )
    is_min = F.struct(*order, *rest).eqNullSafe(F.col("_min"))
    one = F.when(is_min, F.lit(1)).otherwise(F.lit(0))
    split = copies.join(firsts, _same_keys(keys, "_m_"), "inner").select(
        *cols,
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("first"), one.cast("long").alias("n")),
                F.struct(F.lit(False).alias("first"), (F.col("_n") - one).alias("n")),
            )
        ).alias("_part"),
    ).select(*cols, F.col("_part.first").alias(name), F.col("_part.n").alias("_count"))
    return single.unionByName(repeat_rows(split, "_count", chunk))


def group_sizes(df: DataFrame, keys: list[str], name: str, min_rows: int = 1) -> DataFrame:
    """Rows of ``df`` whose ``keys`` group has at least ``min_rows`` rows, with the group size as ``name``.

    The sizes are a map-side-combined count; only keys at or over the bound are
    joined back, and NULL keys count as one group.
    """
    sizes = (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
        .filter(F.col(name) >= min_rows)
        .select(*[F.col(k).alias(f"_s_{k}") for k in keys], name)
        .hint("rebalance")
    )
    return df.join(sizes, _same_keys(keys, "_s_"), "inner").select(*df.columns, name)
