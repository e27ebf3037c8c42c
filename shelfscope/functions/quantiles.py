"""Quantiles as plain DataFrame work: approximate with a relative-error guarantee, or exact.

:func:`relative_quantiles` is approximate. Positive values are counted in logarithmic buckets of ratio ``gamma`` (a
relative-error histogram). Each bucket's representative lies within
``(gamma - 1) / (gamma + 1)`` of every value in it, so a quantile linearly
interpolated between the representatives of its two neighbouring ranks has the
same relative error. The histogram is a map-side partial aggregate keyed by
(group, bucket): a group's state is bounded by its number of buckets, however
many rows it holds.

:func:`exact_quantiles` counts values by range first and ranks only those in
the few ranges that hold a quantile.
"""

from __future__ import annotations

import functools
import math
import operator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def relative_quantiles(
    df: DataFrame, by: list[str], value: str, probs: dict[str, float], rel_err: float = 0.005
) -> DataFrame:
    """Per group: row count and each named quantile of the positive ``value``.

    ``probs`` maps output column names to probabilities. Each result is within
    ``rel_err`` of the exact linearly interpolated quantile.
    """
    gamma = (1 + rel_err) / (1 - rel_err)
    log_gamma = math.log(gamma)
    x = F.col(value).cast("double")
    hist = (
        df.filter(x > 0)
        .groupBy(*by, F.ceil(F.log(x) / F.lit(log_gamma)).alias("_k"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    grp = Window.partitionBy(*by)
    upto = grp.orderBy("_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        hist.withColumn("_hi", F.sum("_n").over(upto))
        .withColumn("_lo", F.col("_hi") - F.col("_n"))
        .withColumn("_total", F.sum("_n").over(grp))
        .withColumn("_rep", F.lit(2.0) * F.pow(F.lit(gamma), F.col("_k")) / F.lit(gamma + 1))
    )
    aggs = [F.max("_total").alias("count")]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_total") - 1)
        lower = F.floor(pos)
        upper = F.ceil(pos)
        aggs += [
            F.max(F.when((F.col("_lo") <= lower) & (lower < F.col("_hi")), F.col("_rep"))).alias(f"_{name}_a"),
            F.max(F.when((F.col("_lo") <= upper) & (upper < F.col("_hi")), F.col("_rep"))).alias(f"_{name}_b"),
            F.max(pos - lower).alias(f"_{name}_f"),
        ]
    per = ranked.groupBy(*by).agg(*aggs)
    return per.select(
        *by, "count",
        *[
            (F.col(f"_{n}_a") + F.col(f"_{n}_f") * (F.col(f"_{n}_b") - F.col(f"_{n}_a"))).alias(n)
            for n in probs
        ],
    )


def exact_quantiles(df: DataFrame, by: list[str], value: str, probs: dict[str, float], rel_width: float = 0.001) -> DataFrame:
    """Per group: each named, linearly interpolated quantile of the non-null double ``value``.

    ``probs`` maps output column names to probabilities. The first pass counts values by
    range; a range spans a ratio of about ``1 + rel_width``, so their number is bounded
    however many rows a group holds. The second pass counts the distinct values in the at most
    two ranges that hold each quantile's neighbours. Groups should be few, as
    their ranges are broadcast. Groups without values are absent; NaN is the largest value.
    """
    x = F.col(value)
    # Grows with the value: negative ones below, zero at 0, positive ones above.
    reach = F.coalesce(F.signum(x) * F.rint(F.log(F.abs(x)) / math.log1p(rel_width) + 1e6), F.lit(0.0))
    keyed = df.filter(x.isNotNull()).select(*by, x.alias("_x"), reach.alias("_range"))
    group = Window.partitionBy(*by)
    ranges = (
        keyed.groupBy(*by, "_range").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_above", F.sum("_n").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_total", F.sum("_n").over(group))
    )
    position = {name: F.lit(p) * (F.col("_total") - 1) for name, p in probs.items()}
    ranks = [side(at) for at in position.values() for side in (F.floor, F.ceil)]
    below = F.col("_above") - F.col("_n")
    holds = functools.reduce(operator.or_, [(below <= r) & (r < F.col("_above")) for r in ranks])
    wanted = ranges.filter(holds).select(*by, "_range", below.alias("_below"), "_total")
    inside = Window.partitionBy(*by, "_range").orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        keyed.join(F.broadcast(wanted), [*by, "_range"])
        .groupBy(*by, "_range", "_below", "_total", "_x").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_above", F.col("_below") + F.sum("_n").over(inside))
    )

    def at_rank(rank):
        return F.max(F.when((below <= rank) & (rank < F.col("_above")), F.col("_x")))

    found = ranked.groupBy(*by).agg(
        *[c for name, at in position.items() for c in (
            at_rank(F.floor(at)).alias(f"_{name}_a"), at_rank(F.ceil(at)).alias(f"_{name}_b"), F.max(at - F.floor(at)).alias(f"_{name}_f"),
        )]
    )
    between = {n: (1 - F.col(f"_{n}_f")) * F.col(f"_{n}_a") + F.col(f"_{n}_f") * F.col(f"_{n}_b") for n in probs}
    return found.select(*by, *[F.when(F.col(f"_{n}_f") == 0, F.col(f"_{n}_a")).otherwise(v).alias(n) for n, v in between.items()])
