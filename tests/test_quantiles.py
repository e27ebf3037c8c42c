"""Exact quantiles against numpy over made-up columns of very different shape."""

import random

import numpy as np

from shelfscope.functions.quantiles import exact_quantiles
from shelfscope.operators import profile

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def columns():
    dice = random.Random(4)
    return {
        "cents": [dice.randint(-500, 90_000) / 100 for _ in range(3_000)],
        "one_value_mostly": [7.0] * 2_000 + [dice.random() for _ in range(500)],
        "around_zero": [dice.gauss(0, 1) for _ in range(1_001)] + [0.0, -0.0] * 20,
        "wide": [dice.choice([-1, 1]) * 10.0 ** dice.randint(-300, 300) for _ in range(402)],
        "near_equal": [1e6 + dice.random() for _ in range(777)],
        "two": [1.0, 2.0],
        "single": [-3.5],
        "infinite": [float("-inf"), 1.0, 2.0, 3.0, float("inf")],
    }


def test_same_as_numpy(spark):
    data = columns()
    rows = [(name, x) for name, values in data.items() for x in [*values, None]] + [("nothing", None)]
    found = exact_quantiles(spark.createDataFrame(rows, "name string, x double").repartition(5), ["name"], "x", QUARTILES).collect()
    assert {r.name for r in found} == set(data)
    for r in found:
        if r.name == "infinite":  # numpy makes NaN of infinity times zero
            assert tuple(r[1:]) == (1.0, 2.0, 3.0)
            continue
        np.testing.assert_allclose(r[1:], np.quantile(data[r.name], list(QUARTILES.values())), rtol=1e-12, atol=1e-15)


def test_profile_of_columns(spark):
    """Columns of nulls only keep their row, and no plan gathers a column's values in one task."""
    values = columns()["cents"]
    table = spark.createDataFrame([(x, None) for x in values], "a double, b long")
    found = profile.profile_numeric({"t": (table, ["a", "b"])})
    a, b = sorted(found.collect(), key=lambda r: r.column_name)
    wanted = [len(values), np.mean(values), np.std(values, ddof=1), min(values), *np.quantile(values, [0.25, 0.5, 0.75]), max(values)]
    np.testing.assert_allclose(a[2:], wanted, rtol=1e-12)
    assert tuple(b) == ("t", "b", 0, None, None, None, None, None, None, None)
    assert "percentile" not in found._jdf.queryExecution().toString()
