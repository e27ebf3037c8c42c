"""Sales reports: reporting calendar, same-store growth, floor-space productivity,
weekly GMV and its seasonality, country and payment mixes.

GMV is the header amount of valid tickets (completed, amount above zero). Facts
are reduced to store-day or store-period rows before any dimension is joined,
and dimensions are small fixed tables that adaptive execution broadcasts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import (
    clean_id,
    completed,
    iso_week,
    money,
    money_mean,
    pct,
    ratio,
    round_half_up,
    valid,
    value_now,
)

STORE_ATTRS = ["store_name", "country", "city", "format", "size_sqm", "region"]


def valid_sales(tx: DataFrame, stores: DataFrame) -> DataFrame:
    """Valid tickets with their store attributes; the base of exploratory analysis.

    Pre-opening tickets stay; tickets of unknown stores stay with NULL attributes.
    """
    base = tx.filter(valid()).withColumn("customer_id", clean_id("customer_id"))
    return base.join(stores.select("store_id", *STORE_ATTRS), "store_id", "left").select(
        "transaction_id", "transaction_date", "store_id", "customer_id", "loyalty_card",
        "payment_method", "total_amount", "status", *STORE_ATTRS,
    )


def enriched_lines(
    items: DataFrame, tx: DataFrame, products: DataFrame, vendors: DataFrame, stores: DataFrame
) -> DataFrame:
    """Lines of valid tickets with revenue and product, vendor and store attributes.

    Lines of other or unknown tickets are dropped; repeated lines stay.
    """
    heads = tx.filter(valid()).select("transaction_id", "transaction_date", "store_id")
    prod = products.select("item_id", "item_name", "category", "vendor_id", "cost")
    vend = vendors.select("vendor_id", "vendor_name", "tier")
    st = stores.select("store_id", "format", "country")
    return (
        items.join(heads, "transaction_id", "inner")
        .join(prod, "item_id", "left")
        .join(vend, "vendor_id", "left")
        .join(st, "store_id", "left")
        .select(
            "transaction_item_id", "transaction_id", "transaction_date", "store_id", "item_id",
            "quantity", "unit_price", "was_on_promo",
            money(F.col("quantity") * F.col("unit_price")).alias("revenue"),
            "item_name", "category", "vendor_id", "cost", "vendor_name", "tier", "format", "country",
        )
    )


def cutoff(tx: DataFrame, as_of: dt.date | str | None = None) -> Column:
    """The reporting cutoff as a scalar column.

    It is the latest date of any completed ticket (any amount), unless ``as_of``
    fixes it. It is computed first (one pass over two columns) and used as a
    literal, so the report windows derived from it reach the scan.
    """
    if as_of is not None:
        return F.lit(str(as_of)).cast("date")
    return value_now(tx.filter(completed()).agg(F.max("transaction_date")), "date")


def periods(cut: Column) -> dict[str, Column]:
    """The windows every report derives from the cutoff ``cut``.

    Current window: 1 January of the cutoff year to the cutoff. Prior window:
    1 January a year earlier to the last day of the cutoff month one year
    earlier. Quarter: the calendar quarter before the cutoff's. Velocity days
    count from 1 January of the year before the cutoff year.
    """
    return {
        "cutoff": cut,
        "cur_start": F.trunc(cut, "year"),
        "cur_end": cut,
        "prior_start": F.add_months(F.trunc(cut, "year"), -12),
        "prior_end": F.last_day(F.add_months(cut, -12)),
        "quarter_start": F.add_months(F.trunc(cut, "quarter"), -3),
        "quarter_end": F.date_sub(F.trunc(cut, "quarter"), 1),
        "velocity_start": F.add_months(F.trunc(cut, "year"), -12),
        "velocity_days": (F.datediff(cut, F.add_months(F.trunc(cut, "year"), -12)) + 1).cast("int"),
    }


def reporting_periods(tx: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """One row: the cutoff and the windows every report derives from it (see ``periods``)."""
    return tx.sparkSession.range(1).select(*[c.alias(n) for n, c in periods(cutoff(tx, as_of)).items()])


def _comparable_stores(tx: DataFrame, stores: DataFrame, min_age_months: int, as_of) -> DataFrame:
    """Per qualifying store: prior and current year-to-date GMV."""
    p = periods(cutoff(tx, as_of))
    d = F.col("transaction_date")
    in_cur = d.between(p["cur_start"], p["cur_end"])
    in_prior = d.between(p["prior_start"], p["prior_end"])
    sums = (
        tx.filter(valid())
        .select("store_id", "transaction_date", "total_amount")
        .filter(in_cur | in_prior)
        .groupBy("store_id")
        .agg(
            money(F.sum(F.when(in_prior, F.col("total_amount")))).alias("gmv_prior"),
            money(F.sum(F.when(in_cur, F.col("total_amount")))).alias("gmv_current"),
        )
    )
    eligible = stores.filter(F.col("opening_date") <= F.add_months(p["cutoff"], -min_age_months))
    return sums.join(eligible.select("store_id", "store_name", "country", "format"), "store_id").filter(
        (F.col("gmv_prior") > 0) & (F.col("gmv_current") > 0)
    )


def growth(cur: str | Column, prior: str | Column) -> Column:
    """``100 * (current - prior) / prior`` as double."""
    cur = F.col(cur) if isinstance(cur, str) else cur
    prior = F.col(prior) if isinstance(prior, str) else prior
    return pct(cur - prior, prior)


def comp_sales(tx: DataFrame, stores: DataFrame, min_age_months: int = 13, as_of=None) -> DataFrame:
    """Year-to-date same-store growth with rank and peer totals within (format, country).

    A store qualifies when it opened at least ``min_age_months`` before the
    cutoff and has positive valid GMV in both windows. Peer growth is the growth
    of the peer sums, not a mean of growths. Rank 1 is the highest growth, ties
    by store id.
    """
    comp = _comparable_stores(tx, stores, min_age_months, as_of)
    peers = Window.partitionBy("format", "country")
    ranked = Window.partitionBy("format", "country").orderBy(F.col("_g").desc(), F.col("store_id"))
    return (
        comp.withColumn("_g", growth("gmv_current", "gmv_prior"))
        .withColumn("_peer_prior", F.sum("gmv_prior").over(peers))
        .withColumn("_peer_cur", F.sum("gmv_current").over(peers))
        .select(
            "country", "format", "store_id", "store_name", "gmv_prior", "gmv_current",
            round_half_up("_g", 2).alias("growth_pct"),
            F.row_number().over(ranked).alias("growth_rank"),
            F.count(F.lit(1)).over(peers).alias("peer_stores"),
            round_half_up(growth("_peer_cur", "_peer_prior"), 2).alias("peer_growth_pct"),
            money(F.col("_peer_cur")).alias("peer_gmv_current"),
        )
    )


def comp_sales_benchmark(tx: DataFrame, stores: DataFrame, min_age_months: int = 13, as_of=None) -> DataFrame:
    """Comparable-store count, GMV and growth of the sums by (format, country), format and chain."""
    comp = _comparable_stores(tx, stores, min_age_months, as_of)
    return (
        comp.rollup("format", "country")
        .agg(
            F.count(F.lit(1)).alias("stores"),
            money(F.sum("gmv_prior")).alias("gmv_prior"),
            money(F.sum("gmv_current")).alias("gmv_current"),
        )
        .select(
            "format", "country", "stores", "gmv_prior", "gmv_current",
            round_half_up(growth("gmv_current", "gmv_prior"), 2).alias("growth_pct"),
        )
    )


def space_productivity(tx: DataFrame, stores: DataFrame, p: float = 0.25, as_of=None) -> DataFrame:
    """GMV and tickets per m² in the previous quarter, rank and percentile within format.

    Every store appears. A store without sales has GMV 0 and NULL ratios. The
    class is ``BAJO_RENDIMIENTO`` strictly below the format's interpolated
    ``p`` quantile of GMV per m² (NULLs ignored), else ``NORMAL``.
    """
    w = periods(cutoff(tx, as_of))
    sold = (
        tx.filter(valid())
        .select("store_id", "transaction_date", "total_amount")
        .filter(F.col("transaction_date").between(w["quarter_start"], w["quarter_end"]))
        .groupBy("store_id")
        .agg(F.sum("total_amount").alias("_gmv"), F.count(F.lit(1)).alias("_tickets"))
    )
    fmt = Window.partitionBy("format")
    has = F.col("tickets") > 0
    base = stores.join(sold, "store_id", "left").select(
        "store_id", "store_name", "country", "format", "region", "size_sqm",
        money(F.coalesce(F.col("_gmv"), F.lit(0))).alias("gmv"),
        F.coalesce(F.col("_tickets"), F.lit(0)).cast("bigint").alias("tickets"),
    )
    raw = base.withColumn("_gps", F.when(has, ratio("gmv", "size_sqm"))).withColumn(
        "_tps", F.when(has, ratio("tickets", "size_sqm"))
    )
    return raw.select(
        "store_id", "store_name", "country", "format", "region", "size_sqm", "gmv", "tickets",
        round_half_up("_gps", 2).alias("gmv_per_sqm"),
        round_half_up("_tps", 4).alias("tx_per_sqm"),
        F.coalesce(round_half_up(money_mean("gmv", "tickets"), 2), F.lit(0.0)).alias("avg_ticket"),
        F.row_number()
        .over(fmt.orderBy(F.col("_gps").desc_nulls_last(), F.col("store_id")))
        .alias("format_rank"),
        round_half_up(F.percent_rank().over(fmt.orderBy(F.col("_gps").asc_nulls_first())) * 100.0, 1).alias(
            "format_percentile"
        ),
        F.when(F.col("_gps") < F.percentile(F.col("_gps"), F.lit(p)).over(fmt), F.lit("BAJO_RENDIMIENTO"))
        .otherwise(F.lit("NORMAL"))
        .alias("class"),
    )


def _daily_format_sales(tx: DataFrame, stores: DataFrame) -> DataFrame:
    """Valid GMV and tickets per (date, format) for tickets of known stores."""
    return (
        tx.filter(valid())
        .select("store_id", "transaction_date", "total_amount")
        .join(stores.select("store_id", "format"), "store_id")
        .groupBy("transaction_date", "format")
        .agg(F.sum("total_amount").alias("gmv"), F.count(F.lit(1)).alias("tickets"))
        .withColumn("iso_week", iso_week("transaction_date"))
    )


def weekly_gmv_by_format(tx: DataFrame, stores: DataFrame) -> DataFrame:
    """GMV and tickets per ISO week and format; partial weeks keep their true day count."""
    daily = _daily_format_sales(tx, stores)
    days = daily.groupBy("iso_week").agg(F.countDistinct("transaction_date").alias("days_in_week"))
    return (
        daily.groupBy("iso_week", "format")
        .agg(money(F.sum("gmv")).alias("gmv"), F.sum("tickets").cast("bigint").alias("tickets"))
        .join(days, "iso_week")
        .select("iso_week", "format", "gmv", "tickets", "days_in_week")
    )


def chain_weekly_gmv(tx: DataFrame, stores: DataFrame) -> DataFrame:
    """Chain-wide GMV per ISO week with the week's count of sale days."""
    daily = _daily_format_sales(tx, stores)
    return daily.groupBy("iso_week").agg(
        money(F.sum("gmv")).alias("gmv"), F.countDistinct("transaction_date").alias("days_in_week")
    )


def weekly_gmv_summary(tx: DataFrame, stores: DataFrame) -> DataFrame:
    """Number of weeks and mean, maximum and minimum chain-wide weekly GMV."""
    return chain_weekly_gmv(tx, stores).agg(
        F.count(F.lit(1)).alias("weeks"),
        round_half_up(F.avg("gmv"), 2).alias("mean_gmv"),
        F.max("gmv").alias("max_gmv"),
        F.min("gmv").alias("min_gmv"),
    )


def seasonality_cv(tx: DataFrame, stores: DataFrame) -> DataFrame:
    """Per format: weeks, mean and sample std of weekly GMV, and ``100 * std / mean``."""
    g = F.col("gmv").cast("double")
    return (
        weekly_gmv_by_format(tx, stores)
        .groupBy("format")
        .agg(F.count(F.lit(1)).alias("weeks"), F.avg(g).alias("mean_gmv"), F.stddev_samp(g).alias("std_gmv"))
        .withColumn("cv_pct", pct("std_gmv", "mean_gmv"))
    )


def peak_weeks(tx: DataFrame, stores: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest and ``k`` lowest weeks of chain GMV by level (ties by week)."""
    weekly = chain_weekly_gmv(tx, stores)
    w_hi = Window.orderBy(F.col("gmv").desc(), F.col("iso_week"))
    w_lo = Window.orderBy(F.col("gmv").asc(), F.col("iso_week"))
    hi = weekly.withColumn("position", F.row_number().over(w_hi)).filter(F.col("position") <= k)
    lo = weekly.withColumn("position", F.row_number().over(w_lo)).filter(F.col("position") <= k)
    cols = ["kind", "position", "iso_week", "gmv", "days_in_week"]
    return hi.withColumn("kind", F.lit("PEAK")).select(*cols).unionByName(
        lo.withColumn("kind", F.lit("TROUGH")).select(*cols)
    )


def country_concentration(tx: DataFrame, stores: DataFrame, top: int = 2) -> DataFrame:
    """GMV, tickets, mean ticket and share per country, and the combined share of the top ``top``."""
    per = (
        tx.filter(valid())
        .select("store_id", "total_amount")
        .join(stores.select("store_id", "country"), "store_id")
        .groupBy("country")
        .agg(money(F.sum("total_amount")).alias("gmv"), F.count(F.lit(1)).alias("tickets"))
    )
    everything = Window.partitionBy()
    ranked = per.withColumn("share_pct", round_half_up(pct("gmv", F.sum("gmv").over(everything)), 1)).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("gmv").desc(), F.col("country")))
    )
    return ranked.select(
        "country", "gmv", "tickets",
        round_half_up(money_mean("gmv", "tickets"), 2).alias("avg_ticket"),
        "share_pct", "rank",
        round_half_up(F.sum(F.when(F.col("rank") <= top, F.col("share_pct"))).over(everything), 1).alias(
            "top_share_pct"
        ),
    )


def payment_mix(tx: DataFrame) -> DataFrame:
    """Mean ticket, ticket count and share of tickets per payment method (valid tickets)."""
    per = (
        tx.filter(valid() & F.col("payment_method").isNotNull())
        .groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("tickets"), F.avg("total_amount").alias("_avg"))
    )
    return per.select(
        "payment_method", "tickets",
        round_half_up("_avg", 2).alias("avg_ticket"),
        round_half_up(pct("tickets", F.sum("tickets").over(Window.partitionBy())), 1).alias("share_pct"),
    )
