"""Loyalty cohorts: retention and ticket by first-purchase month, and store reach.

Tickets are reduced to customer-month rows before the cohort of each customer
is found, so the per-customer window holds at most one row per month. Anonymous
tickets (most of them) are filtered out before any shuffle on the customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import (
    completed,
    days_between,
    loyal,
    money,
    money_mean,
    month_label,
    month_start,
    months_apart,
    pct,
    quarter_start,
    round_half_up,
    valid,
)
from shelfscope.operators.sales import cutoff

SQL_OFFSETS = (0, 1, 2, 3, 6)


def customer_months(tx: DataFrame, require_valid: bool) -> DataFrame:
    """One row per loyal customer and month: tickets, amount sum, cohort month and offset."""
    rows = tx.filter((valid() if require_valid else completed()) & loyal())
    per = rows.groupBy("customer_id", month_start("transaction_date").alias("month")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("total_amount").alias("amount"),
        F.avg("total_amount").alias("mean_amount"),
    )
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    return per.withColumn("cohort_month", cohort).withColumn("offset", months_apart("cohort_month", "month"))


def cohort_retention(tx: DataFrame, offsets=SQL_OFFSETS) -> DataFrame:
    """Retention % and mean ticket (mean of each customer's monthly mean) at chosen month offsets.

    Completed loyal tickets of any amount; a cell without activity is NULL.
    """
    cm = customer_months(tx, require_valid=False).filter(F.col("offset").isin(0, *offsets))
    cells = cm.groupBy("cohort_month", "offset").agg(
        F.count(F.lit(1)).alias("active"), F.avg("mean_amount").alias("ticket")
    )
    aggs = [F.max(F.when(F.col("offset") == 0, F.col("active"))).alias("cohort_size")]
    for k in offsets:
        aggs.append(F.max(F.when(F.col("offset") == k, F.col("active"))).alias(f"_a{k}"))
        aggs.append(F.max(F.when(F.col("offset") == k, F.col("ticket"))).alias(f"_t{k}"))
    wide = cells.groupBy("cohort_month").agg(*aggs)
    return wide.select(
        month_label("cohort_month").alias("cohort"),
        "cohort_size",
        *[round_half_up(pct(f"_a{k}", "cohort_size"), 1).alias(f"ret_m{k}") for k in offsets],
        *[round_half_up(f"_t{k}", 2).alias(f"ticket_m{k}") for k in offsets],
    )


def cohort_activity(tx: DataFrame) -> DataFrame:
    """Active loyal customers per cohort and month offset, with cohort size and retention (valid tickets)."""
    cm = customer_months(tx, require_valid=True)
    cells = cm.groupBy("cohort_month", "offset").agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("offset") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        month_label("cohort_month").alias("cohort"), "offset", "active", "cohort_size",
        round_half_up(pct("active", "cohort_size"), 1).alias("retention_pct"),
    )


def retention_matrix(activity: DataFrame, horizon: int = 6) -> DataFrame:
    """Cohort retention in wide form, columns ``m0``..``m<horizon>``, zero-filled."""
    aggs = [
        F.coalesce(F.max(F.when(F.col("offset") == k, F.col("retention_pct"))), F.lit(0.0)).alias(f"m{k}")
        for k in range(horizon + 1)
    ]
    return activity.groupBy("cohort").agg(*aggs)


def retention_curve(activity: DataFrame, horizon: int = 6) -> DataFrame:
    """Unweighted mean of cohort retention per offset; absent cells are skipped."""
    return (
        activity.filter(F.col("offset").between(0, horizon))
        .groupBy("offset")
        .agg(F.count(F.lit(1)).alias("cohorts"), F.avg("retention_pct").alias("mean_retention_pct"))
    )


def cohort_ticket(tx: DataFrame) -> DataFrame:
    """Tickets and mean ticket (over tickets, not customers) per cohort and offset, valid loyal tickets."""
    cm = customer_months(tx, require_valid=True)
    return (
        cm.groupBy("cohort_month", "offset")
        .agg(F.sum("tickets").cast("bigint").alias("tickets"), F.sum("amount").alias("_amount"))
        .select(
            month_label("cohort_month").alias("cohort"), "offset", "tickets",
            round_half_up(money_mean("_amount", "tickets"), 2).alias("avg_ticket"),
        )
    )


def ticket_trend(tickets: DataFrame, horizon: int = 6) -> DataFrame:
    """Mean of the cohorts' rounded mean tickets per offset, and change from offset 0."""
    per = (
        tickets.filter(F.col("offset").between(0, horizon))
        .groupBy("offset")
        .agg(F.count(F.lit(1)).alias("cohorts"), F.avg("avg_ticket").alias("mean_ticket"))
    )
    base = F.max(F.when(F.col("offset") == 0, F.col("mean_ticket"))).over(Window.partitionBy())
    return per.withColumn("change_pct", pct(F.col("mean_ticket") - base, base))


def reach_sketches(tx: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per store and month: completed loyal tickets and an HLL sketch of their distinct customers.

    The sketch (Apache DataSketches HLL, ``2^lg_k`` buckets, about 0.8%
    relative standard error at the default and exact list mode for small
    groups) is a small binary value that can be stored and merged later, so
    reach over any set of stores and months is answered without rescanning
    tickets. Partial sketches merge across partitions; no task holds a group's ids.
    """
    return (
        tx.filter(completed() & loyal())
        .groupBy("store_id", month_start("transaction_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("tickets"), F.hll_sketch_agg("customer_id", lg_k).alias("sketch"))
    )


def customer_reach_approx(tx: DataFrame, lg_k: int = 14) -> DataFrame:
    """Tickets and approximate distinct loyal customers per store and month (see :func:`reach_sketches`)."""
    return reach_sketches(tx, lg_k).select(
        "store_id", "month", "tickets", F.hll_sketch_estimate("sketch").alias("customers")
    )


def reach_rollup_by_region(sketches: DataFrame, stores: DataFrame) -> DataFrame:
    """Approximate distinct loyal customers per region and quarter, merged from store-month sketches.

    A customer who shops in several stores of a region, or in several months
    of a quarter, counts once: the union of sketches is itself a sketch of the
    distinct ids. Sketches of stores missing from the store table are kept
    under a NULL region so no ticket is dropped; a store listed more than once
    takes its smallest region, so every store lands in exactly one region. The
    store table is a small dimension joined to already reduced rows.
    """
    regions = stores.groupBy("store_id").agg(F.min("region").alias("region"))
    return (
        sketches.join(regions, "store_id", "left")
        .groupBy("region", quarter_start("month").alias("quarter"))
        .agg(
            F.count_distinct("store_id").alias("stores"),
            F.sum("tickets").alias("tickets"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
    )


def loyalty_reactivation_list(tx: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Loyal customers who never came back after their first month, with their last store and favourite category.

    Completed loyal tickets of any amount count. A customer is listed once the
    month after the first one has ended by the cutoff. The favourite category has the
    highest revenue over the lines of these tickets; NULL if none of their items is known.
    """
    today = cutoff(tx)
    loyal_tickets = tx.filter(completed() & loyal())
    latest = F.struct("transaction_date", "transaction_id", "store_id")
    lapsed = (
        loyal_tickets.groupBy("customer_id")
        .agg(
            F.min("transaction_date").alias("_first"), F.max(latest).alias("_last"),
            F.count(F.lit(1)).alias("tickets"), money(F.sum("total_amount")).alias("spend"),
        )
        .withColumn("cohort_month", month_start("_first"))
        .filter(F.col("cohort_month") == month_start("_last.transaction_date"))
        .filter(F.last_day(F.add_months("cohort_month", 1)) <= today)
    )
    # Only customers whose first month is their last have lines to look up: few tickets each.
    theirs = loyal_tickets.select("transaction_id", "customer_id").join(lapsed.select("customer_id"), "customer_id", "left_semi")
    by_category = (
        items.select("transaction_id", "item_id", (F.col("quantity") * F.col("unit_price")).alias("revenue"))
        .join(theirs, "transaction_id")
        .join(products.select("item_id", "category"), "item_id")
        .filter(F.col("category").isNotNull())
        .groupBy("customer_id", "category")
        .agg(F.sum("revenue").alias("revenue"))
    )
    best = Window.partitionBy("customer_id").orderBy(F.desc_nulls_last("revenue"), "category")
    favourite = by_category.withColumn("_place", F.row_number().over(best)).filter("_place = 1")
    return lapsed.join(favourite.select("customer_id", F.col("category").alias("favourite_category")), "customer_id", "left").select(
        "customer_id", "cohort_month", "tickets", "spend",
        F.col("_last.transaction_date").alias("last_date"), F.col("_last.store_id").alias("last_store_id"),
        days_between(today, "_last.transaction_date").cast("int").alias("days_away"), "favourite_category",
    )


def loyalty_lifetime_value(tx: DataFrame) -> DataFrame:
    """What loyalty customers have spent since joining, by first month and whether they came back in the next one.

    Valid loyal tickets of months that had ended by the cutoff count, and cohorts whose next month had
    ended too. Every group has a row for each month up to the last ended one; ``spend`` adds up from its first month.
    """
    ended = F.add_months(month_start(F.date_add(cutoff(tx), 1)), -1)
    months = customer_months(tx.filter(month_start("transaction_date") <= ended), require_valid=True)
    back = F.max(F.col("offset") == 1).over(Window.partitionBy("customer_id"))
    cells = (
        months.withColumn("returned", back)
        .filter(F.add_months("cohort_month", 1) <= ended)
        .groupBy("cohort_month", "returned", F.col("offset").cast("int").alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active"), F.sum("amount").alias("amount"))
    )
    # One row per cohort, answer and month from here on; the first month has all customers of the group.
    group = ["cohort_month", "returned"]
    offsets = F.sequence(F.lit(0), months_apart("cohort_month", ended).cast("int"))
    grid = cells.filter("month_offset = 0").select(*group, F.col("active").alias("customers"), F.explode(offsets).alias("month_offset"))
    so_far = Window.partitionBy(*group).orderBy("month_offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        grid.join(cells.drop("active"), [*group, "month_offset"], "left")
        .withColumn("spend", money(F.sum("amount").over(so_far)))
        .select(*group, "month_offset", "customers", "spend", (F.col("spend").cast("double") / F.col("customers")).alias("value_per_customer"))
    )
