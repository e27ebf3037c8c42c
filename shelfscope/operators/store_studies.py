"""Studies of single stores: comparison with peers, effect of remodels, and a sales forecast.

Tickets are reduced to store-days or one month's store sums first. Everything
after that works on rows whose number depends on stores and days only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import completed, money, month_start, pct, ratio, valid, value_now
from shelfscope.operators.sales import cutoff
from shelfscope.operators.warehouse import dim_store_scd2

FORECAST_DAYS = 28
# Days that the forecast's weekday pattern and level are taken from.
PATTERN_DAYS, LEVEL_DAYS = 56, 28


def size_bands(stores: DataFrame) -> DataFrame:
    """(store_id, format, size_sqm, size_band): SMALL below the median area of the format's stores, else LARGE; UNKNOWN without an area."""
    sized = F.when(F.col("size_sqm") > 0, F.col("size_sqm"))
    medians = stores.groupBy(F.col("format").alias("_format")).agg(F.percentile(sized, 0.5).alias("_median"))
    band = F.when(sized.isNull(), "UNKNOWN").when(sized < F.col("_median"), "SMALL").otherwise("LARGE")
    return stores.join(medians, F.col("format").eqNullSafe(F.col("_format"))).select("store_id", "format", "size_sqm", band.alias("size_band"))


def others_median(rows: DataFrame, group: list[str], value: str) -> DataFrame:
    """``rows`` with ``peers``, ``peer_median`` and ``lower`` over the other rows of the group that have a value.

    Leaving a row out moves the middle by one place at most. So each group gives
    its values around the middle once, and a row picks the one or two that are
    in the middle without it. Rows are not paired with each other.
    """
    ranked = Window.partitionBy(*group).orderBy(F.col(value).asc_nulls_last())
    rows = rows.withColumn("_rank", F.row_number().over(ranked)).withColumn("lower", F.rank().over(ranked) - 1)
    n, rank = F.count(value).over(Window.partitionBy(*group)), F.col("_rank")
    rows = rows.withColumn("_n", n).withColumn("peers", F.col("_n") - F.col(value).isNotNull().cast("long"))
    around = F.abs(rank - (F.col("_n") + 1) / 2) <= 2
    middle = F.collect_list(F.when(around & F.col(value).isNotNull(), F.struct(rank, F.col(value)))).over(Window.partitionBy(*group))

    def at(place: Column) -> Column:
        """The value at a place (from 1) among the others."""
        skipped = F.col(value).isNotNull() & (place >= rank)
        return F.try_element_at("_middle", place.cast("int") + skipped.cast("int"))

    median = (at(F.floor((F.col("peers") + 1) / 2)) + at(F.floor((F.col("peers") + 2) / 2))) / 2
    return rows.withColumn("_middle", F.map_from_entries(middle)).withColumn("peer_median", F.when(F.col("peers") > 0, median)).drop("_rank", "_n", "_middle")


def store_peer_benchmark(tx: DataFrame, stores: DataFrame) -> DataFrame:
    """Each store's last full month against the other stores of its format and size band, per metric."""
    last = tx.filter(completed()).agg(F.max("transaction_date").alias("d"))
    month = value_now(last.select(F.add_months(month_start(F.date_add("d", 1)), -1)), "date")
    card = F.coalesce("loyalty_card", F.lit(False))
    sums = tx.filter((F.col("transaction_date") >= month) & (F.col("transaction_date") < F.add_months(month, 1))).groupBy(F.col("store_id").alias("_id")).agg(
        F.sum(F.when(valid(), F.col("total_amount"))).alias("gmv"), F.count_if(valid()).alias("tickets"), pct(F.count_if(card), F.count("*")).alias("loyalty_pct"),
    )
    joined = size_bands(stores).join(sums, F.col("store_id") == F.col("_id"), "left")
    metrics = {
        "gmv_per_sqm": F.when(F.col("size_sqm") > 0, ratio("gmv", "size_sqm")),
        "avg_ticket": ratio("gmv", "tickets"),
        "loyalty_pct": F.col("loyalty_pct"),
    }
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in metrics.items()]))
    rows = joined.select("store_id", "format", "size_band", values.alias("m")).select("store_id", "m.metric", month.alias("month"), "format", "size_band", "m.value")
    rows = others_median(rows, ["format", "size_band", "metric"], "value")
    return rows.withColumn("percentile", F.when(F.col("value").isNotNull(), pct("lower", "peers"))).drop("lower")


def running_gmv(tx: DataFrame) -> DataFrame:
    """(store_id, day, total): GMV of each store up to and with each day, from the day before the first sale of all to the last.

    The sum over any span of days is the difference of two rows.
    """
    daily = tx.filter(valid()).groupBy("store_id", F.col("transaction_date").alias("day")).agg(money(F.sum("total_amount")).alias("gmv"))
    span = daily.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    days = daily.select("store_id").distinct().select("store_id", F.explode(F.sequence(F.date_sub(span["first"], 1), span["last"])).alias("day"))
    so_far = Window.partitionBy("store_id").orderBy("day")
    return days.join(daily, ["store_id", "day"], "left").select("store_id", "day", money(F.coalesce(F.sum("gmv").over(so_far), F.lit(0))).alias("total"))


def store_remodel_impact(tx: DataFrame, stores: DataFrame, snapshots: DataFrame, days: int = 90) -> DataFrame:
    """Each change of a store's area or format: its GMV per m² before and after, against unchanged stores of the new format."""
    versions = dim_store_scd2(stores, snapshots).select("store_id", "scd_start_date", "scd_end_date", "format", "size_sqm")
    order = Window.partitionBy("store_id").orderBy("scd_start_date")
    changes = versions.select(
        "store_id", F.col("scd_start_date").alias("changed_on"),
        F.lag("format").over(order).alias("format_before"), F.col("format").alias("format_after"),
        F.lag("size_sqm").over(order).alias("size_before"), F.col("size_sqm").alias("size_after"), F.row_number().over(order).alias("_number"),
    ).filter("_number > 1").drop("_number")

    # The changed store itself and its peers, told apart by ``own``.
    other = versions.select(F.col("store_id").alias("_store"), F.col("scd_start_date").alias("_from"), F.col("scd_end_date").alias("_to"), F.col("format").alias("_format"))
    in_force = F.col("_format").eqNullSafe(F.col("format_after")) & F.col("changed_on").between(F.col("_from"), F.col("_to"))
    starts = versions.groupBy(F.col("store_id").alias("_changed")).agg(F.collect_set("scd_start_date").alias("_starts"))
    first, end = F.date_sub("changed_on", days), F.date_add("changed_on", days)
    steady = ~F.exists("_starts", lambda d: (d >= first) & (d < end))
    members = changes.join(other, in_force).join(starts, F.col("_store") == F.col("_changed"))
    members = members.withColumn("own", F.col("_store") == F.col("store_id")).filter(F.col("own") | steady)

    totals = running_gmv(tx)
    span = totals.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).first()[0]
    inside = lambda day: F.greatest(F.least(day, F.lit(span.last)), F.lit(span.first))
    for name, day in (("before", first), ("middle", F.col("changed_on")), ("after", end)):
        until = totals.select(F.col("store_id").alias(f"_{name}_store"), F.col("day").alias(f"_{name}_day"), F.col("total").alias(f"_{name}"))
        members = members.join(until, (F.col("_store") == F.col(f"_{name}_store")) & (inside(F.date_sub(day, 1)) == F.col(f"_{name}_day")), "left")
    spans = {"gmv_before": F.col("_middle") - F.col("_before"), "gmv_after": F.col("_after") - F.col("_middle")}
    total = lambda amount: money(F.coalesce(F.sum(amount), F.lit(0)))
    rows = members.groupBy(*changes.columns).agg(
        *[total(F.when(F.col("own"), gmv)).alias(c) for c, gmv in spans.items()],
        F.count_if(~F.col("own")).alias("peers"),
        *[total(F.when(~F.col("own"), gmv)).alias(f"_peer_{c}") for c, gmv in spans.items()],
    )
    per_sqm = lambda gmv, size: F.when(F.col(size) > 0, ratio(gmv, size))
    rows = rows.withColumns({"gmv_per_sqm_before": per_sqm("gmv_before", "size_before"), "gmv_per_sqm_after": per_sqm("gmv_after", "size_after")})
    change = lambda before, after: pct(F.col(after) - F.col(before), before)
    return rows.select(
        *changes.columns, "gmv_before", "gmv_after", "gmv_per_sqm_before", "gmv_per_sqm_after",
        change("gmv_per_sqm_before", "gmv_per_sqm_after").alias("change_pct"),
        "peers", change("_peer_gmv_before", "_peer_gmv_after").alias("peer_change_pct"),
        F.coalesce(F.date_sub(end, 1) <= cutoff(tx), F.lit(False)).alias("complete"),
    )


def store_sales_forecast(tx: DataFrame, stores: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Daily GMV of each store for the ``days`` after the cutoff, and for the ``days`` up to it as if they were unknown.

    A day's forecast is the store's recent daily mean times the weight of the
    weekday, both from sums over the weeks before the part. ``naive_gmv`` is the
    same weekday of the last week before the part, for comparison.
    """
    last = cutoff(tx)
    daily = tx.filter(valid()).join(stores.select("store_id"), "store_id", "left_semi").groupBy("store_id", F.col("transaction_date").alias("day")).agg(money(F.sum("total_amount")).alias("gmv"))

    age = F.datediff("known", "day")  # 0 on the last day before the part
    parts = {"BACKTEST": F.date_sub(last, days), "FORECAST": last}
    known = F.explode(F.array(*[F.struct(F.lit(part).alias("part"), until.alias("known")) for part, until in parts.items()]))
    seen = daily.select("store_id", "day", "gmv", known.alias("p")).select("store_id", "day", "gmv", "p.*").filter(F.col("day") <= F.col("known"))
    weekday = F.pmod(age, F.lit(7))
    recent = lambda most: F.sum(F.when(age < most, F.col("gmv")))
    sums = seen.groupBy("part", "known", "store_id").agg(
        F.max(age).alias("oldest"), recent(LEVEL_DAYS).alias("level"), recent(PATTERN_DAYS).alias("pattern"),
        *[F.sum(F.when((age < PATTERN_DAYS) & (weekday == n), F.col("gmv"))).alias(f"pattern_{n}") for n in range(7)],
        *[F.sum(F.when(age == n, F.col("gmv"))).alias(f"naive_{n}") for n in range(7)],
    )
    zero = lambda c: F.coalesce(c, F.lit(0))
    by_weekday = lambda name: F.element_at(F.array(*[zero(F.col(f"{name}_{n}")) for n in range(7)]), F.pmod(-F.col("ahead"), F.lit(7)).cast("int") + 1)
    # A young store has fewer days to take the mean over, but at least one week.
    level = zero(F.col("level")).cast("double") / F.greatest(F.least(F.col("oldest") + 1, F.lit(LEVEL_DAYS)), F.lit(7))
    weight = F.coalesce(7 * ratio(by_weekday("pattern"), "pattern"), F.lit(1.0))
    rows = sums.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
    rows = rows.select("part", "store_id", F.date_add("known", F.col("ahead")).alias("day"), money(by_weekday("naive")).alias("naive_gmv"), (level * weight).alias("predicted_gmv"))
    actual = daily.select(F.col("store_id").alias("_store"), F.col("day").alias("_day"), "gmv")
    rows = rows.join(actual, (F.col("store_id") == F.col("_store")) & (F.col("day") == F.col("_day")), "left")
    return rows.select("part", "store_id", "day", F.when(F.col("part") == "BACKTEST", money(zero(F.col("gmv")))).alias("actual_gmv"), "naive_gmv", "predicted_gmv")
