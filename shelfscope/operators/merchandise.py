"""Merchandise reports: vendor margins, promotion basket uplift, category Pareto,
category traffic mix and ticket-value quantiles.

Line measures (revenue, cost, units) come from ticket lines; header amounts
stay the measure of a ticket. Lines meet the ticket headers once, on the ticket
id, and the small product, vendor and store tables join after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.quantiles import relative_quantiles
from shelfscope.functions.columns import month_start, money, pct, ratio, round_half_up, valid
from shelfscope.operators.sales import cutoff, periods
from shelfscope.session import stored_once


def _valid_heads(tx: DataFrame, *cols: str) -> DataFrame:
    return tx.filter(valid()).select("transaction_id", *cols)


def vendor_category_gmroi(
    items: DataFrame, tx: DataFrame, products: DataFrame, vendors: DataFrame,
    bands=(1.0, 1.5, 2.5), as_of=None,
) -> DataFrame:
    """Margin, GMROI, sales velocity and risk band per vendor and category.

    Lines of valid tickets with positive price and cost, of known products and
    vendors. GMV and cost are rounded to cents before the ratios; the band uses
    the ratio before its own rounding.
    """
    days = periods(cutoff(tx, as_of))["velocity_days"]
    lines = (
        items.filter(F.col("unit_price") > 0)
        .join(_valid_heads(tx), "transaction_id", "left_semi")
        .join(products.filter(F.col("cost") > 0).select("item_id", "category", "vendor_id", "cost"), "item_id")
        .join(vendors.select("vendor_id", "vendor_name", F.col("tier").alias("vendor_tier")), "vendor_id")
    )
    per = lines.groupBy("vendor_id", "vendor_name", "vendor_tier", "category").agg(
        F.count_distinct("item_id").alias("active_skus"),
        F.sum("quantity").cast("bigint").alias("units"),
        money(F.sum(F.col("quantity") * F.col("unit_price"))).alias("gmv"),
        money(F.sum(F.col("quantity") * F.col("cost"))).alias("cost"),
    )
    g = ratio(F.col("gmv") - F.col("cost"), "cost")
    lo, mid, hi = bands
    return per.select(
        "vendor_id", "vendor_name", "vendor_tier", "category", "active_skus", "units", "gmv", "cost",
        money(F.col("gmv") - F.col("cost")).alias("margin"),
        round_half_up(g, 4).alias("gmroi"),
        round_half_up(pct(F.col("gmv") - F.col("cost"), "gmv"), 2).alias("margin_pct"),
        round_half_up(ratio("units", days), 2).alias("units_per_day"),
        F.when(g < lo, F.lit("GMROI_CRITICO"))
        .when(g < mid, F.lit("GMROI_BAJO"))
        .when(g < hi, F.lit("GMROI_NORMAL"))
        .otherwise(F.lit("GMROI_ALTO"))
        .alias("class"),
    )


def promo_basket_uplift(items: DataFrame, tx: DataFrame, products: DataFrame) -> DataFrame:
    """Basket value and units of tickets with and without a promoted line in each category.

    The unit is a valid ticket × category of its known items; it is promoted if
    any line of that category was on promotion. Measures are the whole ticket's
    amount and units. One grouped pass per ticket yields its units and the sets
    of its categories and promoted categories; those sets are bounded by the
    catalogue's categories and are combined map-side, so a ticket with a huge
    number of lines is reduced before the shuffle.
    """
    lines = items.select("transaction_id", "item_id", "quantity", "was_on_promo").join(
        products.select("item_id", "category"), "item_id", "left"
    )
    per_ticket = lines.groupBy("transaction_id").agg(
        F.sum("quantity").alias("units"),
        F.collect_set("category").alias("_cats"),
        F.collect_set(F.when(F.col("was_on_promo"), F.col("category"))).alias("_promo"),
    )
    units = (
        per_ticket.join(_valid_heads(tx, "total_amount"), "transaction_id")
        .select("total_amount", "units", "_promo", F.explode("_cats").alias("category"))
        .withColumn("promoted", F.array_contains("_promo", F.col("category")))
    )
    promoted = F.col("promoted")
    amount, u = F.col("total_amount").cast("double"), F.col("units").cast("double")
    per = units.groupBy("category").agg(
        F.count_if(~promoted).alias("n_without"),
        F.avg(F.when(~promoted, amount)).alias("_tw0"),
        F.avg(F.when(~promoted, u)).alias("_uw0"),
        F.count_if(promoted).alias("n_with"),
        F.avg(F.when(promoted, amount)).alias("_tw1"),
        F.avg(F.when(promoted, u)).alias("_uw1"),
    )
    up_t = F.col("_tw1") > F.col("_tw0")
    up_u = F.col("_uw1") > F.col("_uw0")
    return per.select(
        "category", "n_without",
        round_half_up("_tw0", 2).alias("ticket_without"),
        round_half_up("_uw0", 2).alias("units_without"),
        "n_with",
        round_half_up("_tw1", 2).alias("ticket_with"),
        round_half_up("_uw1", 2).alias("units_with"),
        round_half_up(F.col("_tw1") - F.col("_tw0"), 2).alias("ticket_uplift"),
        round_half_up(pct(F.col("_tw1") - F.col("_tw0"), "_tw0"), 2).alias("ticket_uplift_pct"),
        round_half_up(pct(F.col("_uw1") - F.col("_uw0"), "_uw0"), 2).alias("units_uplift_pct"),
        F.when(up_t & up_u, F.lit("BASKET_UPLIFT_REAL"))
        .when(up_t, F.lit("SOLO_EFECTO_PRECIO"))
        .when(up_u, F.lit("VOLUMEN_SIN_TICKET_EXTRA"))
        .otherwise(F.lit("SIN_EFECTO_CLARO"))
        .alias("verdict"),
    )


def _pareto(revenue: DataFrame, by: list[str], cut: float) -> DataFrame:
    part = Window.partitionBy(*by)
    order = part.orderBy(F.col("revenue").desc(), F.col("category"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("revenue").over(part)
    out = (
        revenue.withColumn("position", F.row_number().over(order))
        .withColumn("share_pct", pct("revenue", total))
        .withColumn("running_pct", pct(F.sum("revenue").over(running), total))
    )
    first_over = F.coalesce(F.lag("running_pct").over(order), F.lit(0.0)) <= cut
    return out.withColumn("in_core", F.col("running_pct") <= cut).withColumn(
        "crosses_cut", (F.col("running_pct") > cut) & first_over
    )


def category_pareto(items: DataFrame, tx: DataFrame, products: DataFrame, cut: float = 80.0) -> DataFrame:
    """Line revenue per category with share, running share and the core set up to ``cut`` %."""
    rev = (
        items.join(_valid_heads(tx), "transaction_id", "left_semi")
        .join(products.select("item_id", "category"), "item_id", "left")
        .groupBy("category")
        .agg(money(F.sum(F.col("quantity") * F.col("unit_price"))).alias("revenue"))
    )
    return _pareto(rev, [], cut).select(
        "position", "category", "revenue", "share_pct", "running_pct", "in_core", "crosses_cut"
    )


def category_pareto_by_format(
    items: DataFrame, tx: DataFrame, products: DataFrame, stores: DataFrame, cut: float = 80.0
) -> DataFrame:
    """The category Pareto within each store format (tickets of known stores)."""
    heads = _valid_heads(tx, "store_id").join(stores.select("store_id", "format"), "store_id")
    rev = (
        items.join(heads, "transaction_id")
        .join(products.select("item_id", "category"), "item_id", "left")
        .groupBy("format", "category")
        .agg(money(F.sum(F.col("quantity") * F.col("unit_price"))).alias("revenue"))
    )
    return _pareto(rev, ["format"], cut).select(
        "format", "position", "category", "revenue", "share_pct", "running_pct", "in_core", "crosses_cut"
    )


def category_traffic_mix(items: DataFrame, tx: DataFrame, products: DataFrame) -> DataFrame:
    """Share of lines against share of revenue, and mean unit price, per category."""
    per = (
        items.join(_valid_heads(tx), "transaction_id", "left_semi")
        .join(products.select("item_id", "category"), "item_id")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            money(F.sum(F.col("quantity") * F.col("unit_price"))).alias("revenue"),
            F.avg(F.col("unit_price").cast("double")).alias("avg_unit_price"),
        )
    )
    everything = Window.partitionBy()
    return per.select(
        "category", "lines", "revenue",
        pct("lines", F.sum("lines").over(everything)).alias("line_share_pct"),
        pct("revenue", F.sum("revenue").over(everything)).alias("revenue_share_pct"),
        "avg_unit_price",
    )


def ticket_quantiles_approx(tx: DataFrame, stores: DataFrame, rel_err: float = 0.005) -> DataFrame:
    """Ticket count and approximate quartiles and 95th percentile per format and month.

    Quantiles come from a relative-error histogram (see
    :mod:`shelfscope.functions.quantiles`): every value is within ``rel_err``
    of the exact interpolated quantile, and no group is ever held whole.
    """
    rows = (
        tx.filter(valid())
        .select("store_id", "transaction_date", "total_amount")
        .join(stores.select("store_id", "format"), "store_id")
        .select("format", month_start("transaction_date").alias("month"), "total_amount")
    )
    q = relative_quantiles(rows, ["format", "month"], "total_amount", {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}, rel_err)
    return q.select("format", "month", F.col("count").alias("tickets"), "p25", "p50", "p75", "p95")


def basket_size_distribution(items: DataFrame, tx: DataFrame, stores: DataFrame) -> DataFrame:
    """Exact histograms of lines and units per valid ticket, per format and month.

    One row per (format, month, measure, value): ``measure`` is ``lines``
    (line rows of the ticket, repeats included) or ``units`` (sum of their
    quantity); a ticket without lines has 0 of both. ``tickets`` counts the
    valid ticket rows at that value and ``share_pct`` is their share of the
    format-month's tickets. Stores missing from the store table keep a NULL
    format; a store listed more than once takes its smallest format.

    Lines are reduced per ticket with map-side combining, so a ticket with a
    huge number of lines is never gathered whole; the share window runs over
    the aggregated bins of one format-month only.
    """
    per_ticket = items.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units")
    )
    fmt = stores.groupBy("store_id").agg(F.min("format").alias("format"))
    heads = tx.filter(valid()).select("transaction_id", "store_id", month_start("transaction_date").alias("month"))
    tickets = heads.join(per_ticket, "transaction_id", "left").join(fmt, "store_id", "left")
    measures = F.array(
        F.struct(F.lit("lines").alias("measure"), F.coalesce("_lines", F.lit(0)).cast("bigint").alias("value")),
        F.struct(F.lit("units").alias("measure"), F.coalesce("_units", F.lit(0)).cast("bigint").alias("value")),
    )
    bins = (
        tickets.select("format", "month", F.explode(measures).alias("_m"))
        .groupBy("format", "month", F.col("_m.measure").alias("measure"), F.col("_m.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    total = F.sum("tickets").over(Window.partitionBy("format", "month", "measure"))
    return bins.withColumn("share_pct", pct("tickets", total))



def basket_affinity(tx: DataFrame, items: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Pairs of items that share at least ``min_support`` of all baskets, and how much more often than chance.

    A pair can't be more frequent than its items, so rare items leave the
    baskets before pairs are made: at most ``items per basket / min_support``
    items are left, however long the tail of the catalogue is.
    """
    lines = items.filter("quantity > 0").select("transaction_id", "item_id").distinct()
    baskets = stored_once(lines.join(tx.filter(valid()).select("transaction_id"), "transaction_id", "left_semi"))
    total = baskets.agg(F.count_distinct("transaction_id")).first()[0]
    frequent = F.col("baskets") / F.lit(total) >= min_support
    counts = stored_once(baskets.groupBy("item_id").agg(F.count("*").alias("baskets")).filter(frequent))
    held = baskets.join(counts.select("item_id"), "item_id", "left_semi").groupBy("transaction_id").agg(F.collect_set("item_id").alias("held"))
    pairs = held.select(F.explode("held").alias("item_a"), "held").select("item_a", F.explode(F.filter("held", lambda b: b > F.col("item_a"))).alias("item_b"))
    pairs = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("baskets")).filter(frequent)
    for side in "ab":
        pairs = pairs.join(counts.select(F.col("item_id").alias(f"item_{side}"), F.col("baskets").alias(f"n_{side}")), f"item_{side}")
    share = lambda count: F.col(count) / F.lit(total)
    return pairs.select(
        "item_a", "item_b", "baskets", share("baskets").alias("support"),
        (F.col("baskets") / F.col("n_a")).alias("confidence_ab"), (F.col("baskets") / F.col("n_b")).alias("confidence_ba"),
        (share("baskets") / (share("n_a") * share("n_b"))).alias("lift"),
    )
