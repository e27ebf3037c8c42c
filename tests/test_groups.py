"""Skew-safe group primitives against brute-force window versions on small hand-built rows."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfscope.operators.groups import first_in_group, group_sizes, repeat_rows

# Keys with NULLs, identical copies, ties on the order column that differ
# elsewhere, and one hot key holding most rows.
ROWS = (
    [("a", 1, "x"), ("a", 2, "y"), ("b", 5, "z"), (None, 3, "n"), (None, 3, "n"), (None, 1, None)]
    + [("hot", 7, "c")] * 9
    + [("hot", 7, "d"), ("hot", None, "e"), ("t", 1, "p"), ("t", 1, "q")]
)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "k string, o int, v string")


def _bag(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("chunk", [1 << 20, 3])
def test_first_in_group_marks_one_row_per_key(rows, chunk):
    out = first_in_group(rows, ["k"], ["o"], "first", chunk=chunk)
    assert _bag(out, ["k", "o", "v"]) == _bag(rows, ["k", "o", "v"])
    firsts = Counter(r["k"] for r in out.filter("first").collect())
    assert firsts == Counter({k: 1 for k in {r[0] for r in ROWS}})
    brute = rows.withColumn("first", F.row_number().over(Window.partitionBy("k").orderBy("o")) == 1)
    # The first row's order value matches the brute-force window (ties may pick another copy).
    assert _bag(out.filter("first"), ["k", "o"]) == _bag(brute.filter("first"), ["k", "o"])
    # A NULL order value sorts first.
    assert out.filter("first AND k = 'hot'").collect()[0]["o"] is None


def test_first_in_group_breaks_ties_on_other_columns(rows):
    out = first_in_group(rows, ["k"], ["o"], "first")
    assert [r["v"] for r in out.filter("first AND k = 't'").collect()] == ["p"]


@pytest.mark.parametrize("chunk", [1 << 20, 2, 1])
def test_repeat_rows_restores_counts(spark, chunk):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 1), ("d", 7), ("e", -1)], "k string, n long")
    out = repeat_rows(df, "n", chunk=chunk)
    assert out.columns == ["k"]
    assert Counter(r["k"] for r in out.collect()) == Counter({"a": 3, "c": 1, "d": 7})


def test_group_sizes_matches_window_count(rows):
    out = group_sizes(rows, ["k"], "size", min_rows=2)
    brute = rows.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("k"))).filter("size >= 2")
    assert _bag(out, ["k", "o", "v", "size"]) == _bag(brute, ["k", "o", "v", "size"])
