"""Incremental loads of the hourly ticket feed.

The feed arrives as text. Rows are typed and checked; rows that do not parse go
to a quarantine with a reason. Per ticket the newest parsing row wins (greatest
load time, then greatest file name), chosen with a ``max`` over a struct so the
choice is a map-side partial aggregate. The header table is kept partitioned by
sale month and an upsert rewrites only the partitions it touches, once: with
dynamic partition overwrite Spark puts the new files in place of the old ones
when all of them are written, so the merged rows may come from the table itself.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.columns import money, pct, present, trimmed, valid
from shelfscope.operators.warehouse import loaded_at_literal
from shelfscope.session import stored_once

AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
HEADER_COLUMNS = [
    "transaction_id", "transaction_date", "store_id", "customer_id", "loyalty_card", "payment_method",
    "total_amount", "status",
]
# The header table as a load keeps it: the time and file of the last update, and whether the ticket came with the feed.
HEADER_TABLE = (
    "transaction_id string, transaction_date date, store_id string, customer_id string, loyalty_card boolean, payment_method string, "
    "total_amount decimal(18,2), status string, _updated_at timestamp, _updated_from string, _from_feed boolean, sale_month date"
)
FEED_COLUMNS = HEADER_COLUMNS + ["sold_at", "_loaded_at", "_source_file"]


def typed_feed(feed: DataFrame) -> DataFrame:
    """The feed with typed columns and ``_reason`` (NULL when the row loads)."""
    amount = trimmed("total_amount")
    amount_ok = amount.rlike(AMOUNT_PATTERN)
    date_txt = F.col("transaction_date")
    parsed_date = F.when(date_txt.rlike(DATE_PATTERN), F.try_to_date(date_txt, "yyyy-MM-dd"))
    card = F.col("loyalty_card")
    reason = (
        F.when(~F.coalesce(amount_ok, F.lit(False)), F.lit("BAD_AMOUNT"))
        .when(parsed_date.isNull(), F.lit("BAD_DATE"))
        .when(F.col("store_id").isNull(), F.lit("MISSING_STORE"))
    )
    return feed.select(
        "transaction_id",
        parsed_date.alias("transaction_date"),
        "store_id",
        F.when(present("customer_id"), F.col("customer_id")).alias("customer_id"),
        F.when(card == "True", F.lit(True)).when(card == "False", F.lit(False)).alias("loyalty_card"),
        "payment_method",
        F.when(amount_ok, amount.try_cast("decimal(18,2)")).alias("total_amount"),
        "status", "sold_at", "_loaded_at", "_source_file",
        reason.alias("_reason"),
    )


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Feed rows that cannot be loaded, raw text unchanged, each with its reason."""
    amount = trimmed("total_amount")
    amount_ok = F.coalesce(amount.rlike(AMOUNT_PATTERN), F.lit(False))
    date_txt = F.col("transaction_date")
    date_ok = F.when(date_txt.rlike(DATE_PATTERN), F.try_to_date(date_txt, "yyyy-MM-dd")).isNotNull()
    reason = (
        F.when(~amount_ok, F.lit("BAD_AMOUNT"))
        .when(~date_ok, F.lit("BAD_DATE"))
        .when(F.col("store_id").isNull(), F.lit("MISSING_STORE"))
    )
    return feed.select(
        "transaction_id", "transaction_date", "store_id", "total_amount", "_loaded_at", "_source_file",
        reason.alias("reason"),
    ).filter(F.col("reason").isNotNull())


def newest_per_ticket(typed: DataFrame) -> DataFrame:
    """Among rows that load, the newest per ticket: greatest load time, then greatest file."""
    cols = [c for c in HEADER_COLUMNS if c != "transaction_id"] + ["sold_at"]
    best = F.max(F.struct("_loaded_at", "_source_file", *cols)).alias("_b")
    return (
        typed.filter(F.col("_reason").isNull())
        .groupBy("transaction_id")
        .agg(best)
        .select("transaction_id", *[F.col(f"_b.{c}").alias(c) for c in cols], "_b._loaded_at", "_b._source_file")
    )


def stage_feed_tickets(feed: DataFrame) -> DataFrame:
    """One typed row per ticket: the newest feed row that parses."""
    return newest_per_ticket(typed_feed(feed)).select(*HEADER_COLUMNS, "sold_at", "_loaded_at")


def lookback_batch(feed: DataFrame, run_at: dt.datetime, hours: int = 48) -> DataFrame:
    """Feed rows loaded in ``[run_at - hours, run_at)``, unchanged and with repeats.

    When the feed is the raw layer partitioned by ``_loaded_date``, the date
    bounds prune partitions before the exact time filter.
    """
    end = loaded_at_literal(run_at)
    start = loaded_at_literal(run_at - dt.timedelta(hours=hours))
    rows = feed
    if "_loaded_date" in feed.columns:
        lo = (run_at - dt.timedelta(hours=hours)).astimezone(dt.timezone.utc).date() if run_at.tzinfo else (run_at - dt.timedelta(hours=hours)).date()
        hi = run_at.astimezone(dt.timezone.utc).date() if run_at.tzinfo else run_at.date()
        rows = rows.filter(F.col("_loaded_date").between(F.lit(lo), F.lit(hi)))
    return rows.filter((F.col("_loaded_at") >= start) & (F.col("_loaded_at") < end)).select(*FEED_COLUMNS)


def merge_tickets(target: DataFrame, batch: DataFrame, run_at: F.Column | None = None) -> DataFrame:
    """Merge a staged batch into the header rows.

    With ``run_at``, a ticket in both takes the batch's status and ``run_at`` as
    its update time, and a new ticket is inserted whole; other rows are unchanged.

    Without it, the newest feed row of a ticket decides (greatest load time,
    then greatest file), whichever batch brings it: a ticket of the extract
    takes its status, one that came with the feed is replaced whole. So the
    result doesn't depend on how the feed is cut into batches.
    """
    arrival = ["_loaded_at", "_source_file"]
    extra = [run_at.alias("_b_at"), F.lit(None).cast("string").alias("_b_file")] if run_at is not None else [F.col(c).alias(n) for c, n in zip(arrival, ["_b_at", "_b_file"])]
    b = batch.select(*[F.col(c).alias(f"_b_{c}") for c in HEADER_COLUMNS], *extra)
    joined = target.join(b, F.col("transaction_id") == F.col("_b_transaction_id"), "full_outer")
    held = F.col("transaction_id").isNotNull()
    applies, whole = F.col("_b_transaction_id").isNotNull(), ~held
    if run_at is None:
        # Rows without a load time count as oldest, as NULL is the least value of a struct's field.
        applies = applies & (~held | (F.struct("_b_at", "_b_file") >= F.struct("_updated_at", "_updated_from")))
        whole = ~held | F.col("_from_feed")
    taken = lambda c: F.when(applies & (F.lit(True) if c == "status" else whole), F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c)
    return joined.select(
        *[taken(c) for c in HEADER_COLUMNS],
        F.when(applies, F.col("_b_at")).otherwise(F.col("_updated_at")).alias("_updated_at"),
        F.when(applies, F.col("_b_file")).otherwise(F.col("_updated_from")).alias("_updated_from"),
        F.coalesce("_from_feed", F.lit(True)).alias("_from_feed"),
    )


def write_header_table(df: DataFrame, path: str) -> None:
    """Write header rows partitioned by sale month (first day of the month)."""
    write_months(df.withColumn("sale_month", F.trunc("transaction_date", "month")), path)


def write_months(rows: DataFrame, path: str) -> None:
    """Write rows partitioned by ``sale_month``, in files of the session's advisory partition size."""
    rows.hint("rebalance", "sale_month").write.mode("overwrite").partitionBy("sale_month").parquet(path)


def held_tickets(table: DataFrame, ids: DataFrame) -> DataFrame:
    """The tickets of ``ids(transaction_id)`` that ``table`` holds: (``transaction_id``, ``sale_month``, ``_from_feed``).

    The ids of the whole table are read once and, for a batch that is small
    enough to broadcast, not shuffled.
    """
    return stored_once(table.select("transaction_id", "sale_month", "_from_feed").join(ids, "transaction_id"))


def find_tickets(held: DataFrame, ids: DataFrame) -> DataFrame:
    """``ids(transaction_id)`` with the place of each ticket by :func:`held_tickets`: (.., ``known``, ``sale_month``, ``_from_feed``)."""
    held = held.select(F.col("transaction_id").alias("_id"), "sale_month", "_from_feed")
    found = ids.join(held, F.col("transaction_id") == F.col("_id"), "left")
    return found.select("transaction_id", F.col("_id").isNotNull().alias("known"), "sale_month", "_from_feed")


def in_months(months: list[dt.date | None]) -> F.Column:
    """Rows of the given sale months; as literals they prune the table's partitions."""
    return F.col("sale_month").isin([m for m in months if m is not None]) | (F.col("sale_month").isNull() & F.lit(None in months))


def replace_months(rows: DataFrame, table_path: str, months: list[dt.date | None]) -> None:
    """Replace the given months of a table partitioned by ``sale_month`` by ``rows``, which may come from the table itself.

    Each task writes its share of every month, so a month is not left to one task.
    """
    spark = rows.sparkSession
    files = lambda: set(spark.read.schema(rows.schema).parquet(table_path).inputFiles())
    before = files()
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("sale_month").parquet(table_path)
    # Dynamic overwrite leaves months alone that have no rows any more.
    left = {os.path.basename(os.path.dirname(f)) for f in before & files()}
    for folder in left & {f"sale_month={month or '__HIVE_DEFAULT_PARTITION__'}" for month in months}:
        spark.createDataFrame([], rows.drop("sale_month").schema).write.mode("overwrite").parquet(os.path.join(table_path, folder))


def upsert_partitions(
    spark: SparkSession, table_path: str, batch: DataFrame, staging_path: str | None, run_at: F.Column | None = None, found: DataFrame | None = None,
) -> None:
    """Merge ``batch`` into the month-partitioned header table at ``table_path``; see :func:`merge_tickets`.

    Only the months holding a matched ticket or a new ticket are rewritten.
    Rerunning the same batch gives the same rows. The batch is read several
    times, so it is written to ``staging_path`` first, unless that is None since
    the caller has stored it. ``found`` is the result of :func:`find_tickets`
    for the batch, if the caller has it already.
    """
    if staging_path is not None:
        batch.write.mode("overwrite").parquet(staging_path)
        batch = spark.read.schema(batch.schema).parquet(staging_path)
    table = header_table(spark, table_path)
    if found is None:
        ids = batch.select("transaction_id")
        found = find_tickets(held_tickets(table, ids), ids)
    found = found.withColumnRenamed("transaction_id", "_id")
    months = batch.select("transaction_id", "transaction_date").join(found, F.col("transaction_id") == F.col("_id"))
    # A ticket that is taken whole may have another date than before, which moves it.
    arrives = ~F.col("known") | (F.col("_from_feed") & F.lit(run_at is None))
    months = months.select(F.explode(F.array(
        F.struct(F.col("known").alias("old"), F.lit(False).alias("new"), "sale_month"),
        F.struct(F.lit(False).alias("old"), arrives.alias("new"), F.trunc("transaction_date", "month").alias("sale_month")),
    )).alias("m")).select("m.*").filter("old or new").groupBy("sale_month").agg(F.max("old").alias("old")).collect()  # bounded by the calendar
    merged = merge_tickets(table.filter(in_months([m.sale_month for m in months])).drop("sale_month"), batch, run_at)
    replace_months(merged.withColumn("sale_month", F.trunc("transaction_date", "month")), table_path, [m.sale_month for m in months if m.old])


def gmv_consistency_gate(tx: DataFrame, items: DataFrame, tol_pct: float = 0.01) -> DataFrame:
    """One row: header and line GMV of valid tickets, their % difference, and whether it passes."""
    heads = tx.filter(valid()).select("transaction_id", "total_amount")
    lines = items.groupBy("transaction_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("_l"))
    one = heads.join(lines, "transaction_id", "left").agg(
        money(F.coalesce(F.sum("total_amount"), F.lit(0))).alias("header_gmv"),
        money(F.coalesce(F.sum("_l"), F.lit(0))).alias("line_gmv"),
    )
    diff = pct(F.abs(F.col("line_gmv") - F.col("header_gmv")), "header_gmv")
    return one.select("header_gmv", "line_gmv", diff.alias("diff_pct"), (diff <= tol_pct).alias("passed"))


class GateFailed(RuntimeError):
    """The header and line GMV disagree beyond the tolerance; the load stops."""


def enforce_gate(gate: DataFrame) -> None:
    """Raise :class:`GateFailed` unless the one-row gate passed."""
    row = gate.first()
    if row is None or not row["passed"]:
        raise GateFailed(f"GMV consistency gate failed: {None if row is None else row.asDict()}")


def gmv_reconciliation(tx: DataFrame, items: DataFrame) -> DataFrame:
    """Store-day GMV under each rival definition side by side, with differences."""
    lines = items.groupBy("transaction_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("_l"))
    amt = F.col("total_amount")
    canon = valid()
    per = (
        tx.join(lines, "transaction_id", "left")
        .groupBy("store_id", "transaction_date")
        .agg(
            money(F.coalesce(F.sum(F.when(canon, amt)), F.lit(0))).alias("gmv_canonical"),
            money(F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0))).alias("gmv_with_returns"),
            money(F.coalesce(F.sum(F.when(canon, F.col("_l"))), F.lit(0))).alias("gmv_lines"),
            money(F.coalesce(F.sum(amt), F.lit(0))).alias("gmv_raw"),
        )
    )
    return per.select(
        "*",
        money(F.col("gmv_lines") - F.col("gmv_canonical")).alias("diff_lines"),
        money(F.col("gmv_with_returns") - F.col("gmv_canonical")).alias("diff_returns"),
    )


def header_target(tx: DataFrame) -> DataFrame:
    """The tickets table as an upsert target: no ticket has been updated, and none came with the feed."""
    unset = {"_updated_at": "timestamp", "_updated_from": "string"}
    return tx.select(*HEADER_COLUMNS, *[F.lit(None).cast(kind).alias(c) for c, kind in unset.items()], F.lit(False).alias("_from_feed"))


def header_table(spark: SparkSession, path: str) -> DataFrame:
    """The header table at ``path`` with all that a load keeps."""
    return spark.read.schema(HEADER_TABLE).parquet(path)


def table_rows(spark: SparkSession, path: str) -> DataFrame:
    """The tickets of the header table at ``path``, with their update time."""
    return header_table(spark, path).select(*HEADER_COLUMNS, "_updated_at")
