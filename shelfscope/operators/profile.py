"""Table profiling: schema and null counts, numeric summaries, categorical summaries,
value frequencies and completeness.

Each profile makes one aggregation pass per table: the columns are folded into
a single ``agg`` and the one-row result is unpivoted into one row per column.
Categorical profiles unpivot the selected columns first and count values with a
map-side partial aggregate, so a very frequent value never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.columns import pct, round_half_up, trimmed
from shelfscope.functions.quantiles import exact_quantiles

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _rows(structs: list) -> F.Column:
    return F.inline(F.array(*structs))


def profile_schema(df: DataFrame) -> DataFrame:
    """Row count, declared type and non-null count of every column, in schema order."""
    fields = df.schema.fields
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return one.select(_rows(structs), F.col("_rows").alias("row_count")).select(
        "position", "column_name", "data_type", "row_count", "non_null",
        (F.col("row_count") - F.col("non_null")).alias("null_count"),
    )


def profile_numeric(tables: dict[str, tuple[DataFrame, list[str]]], approx: bool = False) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column.

    ``tables`` maps a table name to (DataFrame, column names). Exact quartiles are found by
    :func:`~shelfscope.functions.quantiles.exact_quantiles`, which never holds a column's values in one
    task; ``approx=True`` uses a bounded sketch in the one pass over each table instead.
    """
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    out = None
    for name, (df, cols) in tables.items():
        aggs = []
        for i, col in enumerate(cols):
            x = F.col(col).cast("double")
            aggs += [
                F.count(x).alias(f"count{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"),
                F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"),
                *[F.percentile_approx(x, p, 100000).alias(f"{q}{i}") for q, p in quartiles.items() if approx],
            ]
        stats = ["count", "mean", "std", "min", *(quartiles if approx else []), "max"]
        structs = [
            F.struct(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), *[F.col(f"{s}{i}").alias(s) for s in stats])
            for i, col in enumerate(cols)
        ]
        part = df.agg(*aggs).select(_rows(structs))
        if not approx:
            values = [F.struct(F.lit(col).alias("column_name"), F.col(col).cast("double").alias("value")) for col in cols]
            ranked = exact_quantiles(df.select(_rows(values)), ["column_name"], "value", quartiles)
            part = part.join(ranked, "column_name", "left")
        part = part.select("table_name", "column_name", "count", "mean", "std", "min", *quartiles, "max")
        out = part if out is None else out.unionByName(part)
    return out


def _unpivot(name: str, df: DataFrame, cols: list[str]) -> DataFrame:
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    return df.select(F.lit(name).alias("table_name"), F.explode(F.array(*structs)).alias("_kv")).select(
        "table_name", "_kv.column_name", "_kv.value"
    )


def _value_counts(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    out = None
    for name, (df, cols) in tables.items():
        part = _unpivot(name, df, cols).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        out = part if out is None else out.unionByName(part)
    return out


def profile_categorical(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Non-null count, distinct values, most frequent value (ties: smallest) and its frequency."""
    counts = _value_counts(tables)
    has = F.col("value").isNotNull()
    top = F.min(F.when(has, F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))))
    return (
        counts.groupBy("table_name", "column_name")
        .agg(
            F.coalesce(F.sum(F.when(has, F.col("n"))), F.lit(0)).cast("bigint").alias("count"),
            F.count(F.col("value")).alias("distinct_count"),
            top.alias("_top"),
        )
        .select(
            "table_name", "column_name", "count", "distinct_count",
            F.col("_top.v").alias("top"), (-F.col("_top.neg")).alias("freq"),
        )
    )


def value_counts(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Frequency of each non-null value of the selected columns, with its share of non-null rows."""
    counts = _value_counts(tables).filter(F.col("value").isNotNull())
    per_col = Window.partitionBy("table_name", "column_name")
    return counts.select(
        "table_name", "column_name", "value", "n",
        round_half_up(pct("n", F.sum("n").over(per_col)), 2).alias("pct"),
    )


def completeness(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values per column; an empty or blank string also counts as missing."""
    out = None
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(df.schema.fields):
            x = F.col(f.name)
            miss = x.isNull() | (trimmed(x) == F.lit("")) if isinstance(f.dataType, T.StringType) else x.isNull()
            aggs.append(F.count_if(miss).alias(f"m{i}"))
        structs = [
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("missing"))
            for i, f in enumerate(df.schema.fields)
        ]
        part = df.agg(*aggs).select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), _rows(structs))
        out = part if out is None else out.unionByName(part)
    mp = round_half_up(pct("missing", "rows"), 2)
    return out.select(
        "table_name", "column_name", "rows", "missing",
        (F.col("rows") - F.col("missing")).alias("present"),
        mp.alias("missing_pct"),
        (F.lit(100.0) - mp).alias("present_pct"),
    )
