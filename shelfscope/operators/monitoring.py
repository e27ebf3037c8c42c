"""Store activity monitoring: days whose ticket count collapses against the
trailing mean, the outages that such days form, and how late each store's feed
rows arrive.

The store-day grid is generated per store from its own first eligible day, so
stores that sent nothing still get zero rows to alert on. The trailing mean is
a row-frame window partitioned by store; each partition holds one row per day.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import completed
from shelfscope.session import path_exists, stored_once

ALERTS = "store_id string, day date, tickets long, baseline double, month date"


def store_days(tx: DataFrame, stores: DataFrame, days: int = 30, ratio: float = 0.2) -> DataFrame:
    """Every grid day of every store: (store_id, day, tickets, baseline, is_alert).

    ``baseline`` is the mean of the previous ``days`` grid days, NULL if there are fewer.
    """
    done = tx.filter(completed())
    bounds = done.agg(F.struct(F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last"))).scalar()
    open_by_then = stores.filter(F.coalesce(F.col("opening_date") <= bounds["last"], F.lit(True)))
    grid = open_by_then.select(
        "store_id",
        F.explode(F.sequence(F.greatest(bounds["first"], "opening_date"), bounds["last"])).alias("day"),
    )
    counts = done.groupBy("store_id", F.col("transaction_date").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    trail = Window.partitionBy("store_id").orderBy("day").rowsBetween(-days, -1)
    filled = grid.join(counts, ["store_id", "day"], "left").withColumn(
        "tickets", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    )
    scored = filled.withColumn("_cnt", F.count(F.lit(1)).over(trail)).withColumn(
        "_mean", F.avg(F.col("tickets").cast("double")).over(trail)
    )
    baseline = F.when(F.col("_cnt") >= days, F.col("_mean"))
    alert = F.coalesce(F.col("tickets") < F.lit(ratio) * F.col("baseline"), F.lit(False))
    return scored.select("store_id", "day", "tickets", baseline.alias("baseline")).withColumn("is_alert", alert)


def store_activity_monitor(tx: DataFrame, stores: DataFrame, days: int = 30, ratio: float = 0.2) -> DataFrame:
    """Store-days with completed tickets under ``ratio`` × the mean of the previous ``days`` grid days."""
    return store_days(tx, stores, days, ratio).filter("is_alert").drop("is_alert")


def log_alerts(alerts: DataFrame, path: str) -> DataFrame:
    """Add the alerts that the log at ``path`` lacks, and return the log.

    An alert is known by its store and day. A logged one stays as it was raised,
    also if late tickets change its figures or lift the day over the threshold.
    """
    spark = alerts.sparkSession
    new = alerts.withColumn("month", F.trunc("day", "month"))
    if path_exists(spark, path):
        new = new.join(spark.read.schema(ALERTS).parquet(path).select("store_id", "day"), ["store_id", "day"], "left_anti")
    # Few rows; computed before the write, which adds files to the folder it compares with.
    stored_once(new.select("store_id", "day", "tickets", "baseline", "month")).coalesce(1).write.mode("append").partitionBy("month").parquet(path)
    return spark.read.schema(ALERTS).parquet(path).drop("month")


def store_outages(days: DataFrame) -> DataFrame:
    """Outages over the rows of :func:`store_days`: each starts with an alert and lasts while days are alerts or without tickets.

    A long silence stays one outage, also when the trailing mean has sunk to
    zero and days no longer raise alerts.
    """
    by_store = Window.partitionBy("store_id").orderBy("day")
    last = days.agg(F.max("day").alias("last_grid_day"))
    # Days in a row have the same distance to their number.
    low = days.filter(F.col("is_alert") | (F.col("tickets") == 0)).withColumn("run", F.date_sub("day", F.row_number().over(by_store)))
    started = F.max("is_alert").over(Window.partitionBy("store_id", "run").orderBy("day"))
    found = low.withColumn("started", started).filter("started").groupBy("store_id", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("days"), F.sum("tickets").alias("tickets"),
        (F.count("*") * F.min_by("baseline", "day")).alias("expected_tickets"),
    )
    return found.select(
        "store_id", "first_day", "last_day", "days", "tickets", "expected_tickets",
        (F.col("expected_tickets") - F.col("tickets")).alias("missing_tickets"), (F.col("last_day") == last.scalar()).alias("still_open"),
    )


def store_outage_log(tx: DataFrame, stores: DataFrame, root: str) -> DataFrame:
    """Log new alerts under ``root``, store all outages beside them and return the outages."""
    spark = tx.sparkSession
    days = stored_once(store_days(tx, stores))
    log_alerts(days.filter("is_alert").drop("is_alert"), os.path.join(root, "alerts"))
    path = os.path.join(root, "outages")
    store_outages(days).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _lag_hours(later: str | Column, earlier: str | Column) -> Column:
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def feed_arrival_lag(feed: DataFrame, tx: DataFrame, on_time_hours: float = 2.0, lookback_hours: float = 48.0) -> DataFrame:
    """Per store of the landing feed: how late rows load after the sale, against the load design.

    The hourly load expects rows within ``on_time_hours`` of the sale and
    recounts a sale day only for rows loaded within ``lookback_hours``; this
    report measures both per store (NULL store kept as its own row).

    * Row level, every feed row with a sale and load time: ``rows``,
      ``rows_on_time``, ``rows_in_lookback`` and ``max_lag_hours``.
    * New tickets (ids absent from the header table), placed at the store of
      their first row (earliest load, then smallest file): ``new_tickets``,
      ``first_on_time``, ``status_changes`` (tickets with a later row of another
      status) and ``changes_after_lookback`` (those whose first such row loaded
      more than ``lookback_hours`` after the ticket's sale).

    Tickets are reduced in two grouped passes, per (ticket, status) and then
    per ticket, both combined map-side, so a ticket repeated on many rows is
    never gathered whole; existing ids are found with a semi join of the header
    ids against the feed ids, so the header table is only scanned, not shuffled,
    when the feed's ids are small enough to broadcast.
    """
    timed = feed.filter(F.col("sold_at").isNotNull() & F.col("_loaded_at").isNotNull())
    lag = _lag_hours("_loaded_at", "sold_at")
    row_level = timed.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag <= on_time_hours).alias("rows_on_time"),
        F.count_if(lag <= lookback_hours).alias("rows_in_lookback"),
        F.max(lag).alias("max_lag_hours"),
    )
    ids = timed.filter(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    known = tx.select("transaction_id").join(ids, "transaction_id", "left_semi").distinct()
    fresh = timed.join(known, "transaction_id", "left_anti").filter(F.col("transaction_id").isNotNull())
    first_of = F.struct("_loaded_at", "_source_file", "sold_at", "store_id", "status")
    per_status = fresh.groupBy("transaction_id", "status").agg(
        F.min("_loaded_at").alias("_at"), F.min(first_of).alias("_first")
    )
    per_ticket = per_status.groupBy("transaction_id").agg(
        F.min("_first").alias("_f"), F.collect_list(F.struct("status", "_at")).alias("_by_status")
    )
    other = F.filter("_by_status", lambda x: ~x["status"].eqNullSafe(F.col("_f.status")))
    changed_at = F.array_min(F.transform(other, lambda x: x["_at"]))
    tickets = per_ticket.select(
        F.col("_f.store_id").alias("store_id"),
        (_lag_hours("_f._loaded_at", "_f.sold_at") <= on_time_hours).alias("_on_time"),
        changed_at.alias("_changed_at"),
        F.col("_f.sold_at").alias("_sold_at"),
    )
    changed = F.col("_changed_at").isNotNull()
    ticket_level = tickets.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("new_tickets"),
        F.count_if("_on_time").alias("first_on_time"),
        F.count_if(changed).alias("status_changes"),
        F.count_if(changed & (_lag_hours("_changed_at", "_sold_at") > lookback_hours)).alias("changes_after_lookback"),
    )
    t = ticket_level.withColumnRenamed("store_id", "_store")
    # Every new ticket's first row is a timed row, so its store has a row-level entry.
    joined = row_level.join(t, row_level["store_id"].eqNullSafe(t["_store"]), "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "store_id",
        *[F.coalesce(c, zero).alias(c) for c in ("rows", "rows_on_time", "rows_in_lookback")],
        "max_lag_hours",
        *[F.coalesce(c, zero).alias(c) for c in ("new_tickets", "first_on_time", "status_changes", "changes_after_lookback")],
    )
