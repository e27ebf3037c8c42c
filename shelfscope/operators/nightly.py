"""The nightly load: ticket headers and lines kept in step by a ledger of runs.

A run takes the landing rows of the last two days, or of all days since the
last run that passed. Before it writes, it compares the GMV of new tickets with
that of their lines. If they disagree, say because lines are late, the run
writes an alert and nothing else, and a later run makes up for it.

A load lives in one folder:

* ``transactions`` and ``transaction_items``: the tables, by sale month;
* ``quarantine/headers`` and ``quarantine/lines``: rows that were left out, with a reason, by run;
* ``alerts``: one row for each stopped run;
* ``runs``: the ledger. Its row is written last, so a run that is interrupted is
  done again. What it counted the first time is kept in ``plans``, since its
  new tickets may be stored by then.

Lines are stored once their ticket is. Lines whose ticket is not stored wait in
the landing rows: the run that brings the ticket looks for its lines from the
time of the sale on.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.columns import money, pct, trimmed, valid
from shelfscope.operators import loads
from shelfscope.operators.warehouse import loaded_at_literal
from shelfscope.session import path_exists, stored_once

LOOKBACK = dt.timedelta(hours=48)
TOLERANCE_PCT = 0.01
RUN_TIME = dt.time(2, 30)
RUN_SCHEMA = (
    "run_at timestamp, tickets long, header_gmv decimal(38,2), line_gmv decimal(38,2), diff_pct double, passed boolean, inserted long, updated long"
)
LINE_TABLE = (
    "transaction_item_id string, transaction_id string, item_id string, quantity long, unit_price decimal(18,2), was_on_promo boolean, "
    "_loaded_at timestamp, _source_file string, sale_month date"
)
LINE_COLUMNS = ["transaction_item_id", "transaction_id", "item_id", "quantity", "unit_price", "was_on_promo"]
ARRIVAL = ["_loaded_at", "_source_file"]


def loaded_between(feed: DataFrame, since: dt.datetime | None, until: dt.datetime) -> DataFrame:
    """Landing rows loaded from ``since`` (all if None) to before ``until``; the bounds reach the Parquet scan."""
    rows = feed.filter(F.col("_loaded_at") < loaded_at_literal(until))
    return rows if since is None else rows.filter(F.col("_loaded_at") >= loaded_at_literal(since))


def typed_lines(feed: DataFrame) -> DataFrame:
    """Landing lines with typed columns; ``raw`` keeps the text of quantity and price, ``reason`` is NULL if the line loads."""
    quantity, price = trimmed("quantity"), trimmed("unit_price")
    whole = F.when(quantity.rlike("^-?[0-9]+$"), quantity.try_cast("long"))
    amount = F.when(price.rlike(loads.AMOUNT_PATTERN), price.try_cast("decimal(18,2)"))
    promo = F.when(F.col("was_on_promo") == "True", F.lit(True)).when(F.col("was_on_promo") == "False", F.lit(False))
    return feed.select(
        "transaction_item_id", "transaction_id", "item_id", whole.alias("quantity"), amount.alias("unit_price"), promo.alias("was_on_promo"), *ARRIVAL,
        F.struct("quantity", "unit_price").alias("raw"),
        F.when(whole.isNull(), F.lit("BAD_QUANTITY")).when(amount.isNull(), F.lit("BAD_PRICE")).alias("reason"),
    )


def line_quarantine(feed: DataFrame) -> DataFrame:
    """Landing lines that cannot be loaded, raw text unchanged, each with its reason."""
    return typed_lines(feed).filter("reason is not null").select("transaction_item_id", "transaction_id", "item_id", "raw.*", *ARRIVAL, "reason")


def newest_lines(typed: DataFrame) -> DataFrame:
    """Among lines that load, the newest of each id: greatest load time, then greatest file."""
    rest = [c for c in LINE_COLUMNS if c != "transaction_item_id"]
    best = typed.filter("reason is null").groupBy("transaction_item_id").agg(F.max(F.struct(*ARRIVAL, *rest)).alias("b"))
    return best.select("transaction_item_id", *[F.col(f"b.{c}").alias(c) for c in rest + ARRIVAL])


def start_load(tx: DataFrame, items: DataFrame, root: str) -> None:
    """Write the tables that the first run begins with. Lines without a ticket have no sale month."""
    loads.write_header_table(loads.header_target(tx), os.path.join(root, "transactions"))
    months = tx.select(F.col("transaction_id").alias("_id"), F.trunc("transaction_date", "month").alias("sale_month"))
    lines = items.join(months, F.col("transaction_id") == F.col("_id"), "left")
    arrival = [F.lit(None).cast("timestamp").alias("_loaded_at"), F.lit(None).cast("string").alias("_source_file")]
    loads.write_months(lines.select(*LINE_COLUMNS, *arrival, "sale_month"), os.path.join(root, "transaction_items"))


def merge_lines(spark: SparkSession, table_path: str, lines: DataFrame) -> None:
    """Upsert ``lines`` (with their ``sale_month``) into the line table: new lines are added, newer ones replace stored ones."""
    months = [r.sale_month for r in lines.select("sale_month").distinct().collect()]  # bounded by the calendar
    columns = [*LINE_COLUMNS, *ARRIVAL, "sale_month"]
    stored = spark.read.schema(LINE_TABLE).parquet(table_path).filter(loads.in_months(months)).select(*columns)
    new = lines.select(*[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = stored.join(new, F.col("transaction_item_id") == F.col("_new_transaction_item_id"), "full_outer")
    newer = F.col("transaction_item_id").isNull() | (F.struct(*[f"_new_{c}" for c in ARRIVAL]) > F.struct(*ARRIVAL))
    newer = F.col("_new_transaction_item_id").isNotNull() & newer
    merged = joined.select(*[F.when(newer, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in columns])
    loads.replace_months(merged, table_path, months)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """All finished runs."""
    path = os.path.join(root, "runs")
    return spark.read.schema(RUN_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], RUN_SCHEMA)


def ledger_row(spark: SparkSession, *values: object) -> DataFrame:
    """One row of the ledger."""
    fields = T.StructType.fromDDL(RUN_SCHEMA)
    return spark.range(1, numPartitions=1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, fields, strict=True)])


def nightly_run(
    headers: DataFrame, lines: DataFrame, root: str, run_at: dt.datetime, lookback: dt.timedelta = LOOKBACK,
    held: DataFrame | None = None, last_run: dt.datetime | None = None,
) -> DataFrame | None:
    """Do the run of ``run_at`` on the load in ``root``, unless the ledger has it already.

    ``headers`` and ``lines`` are the landing rows. Only those of the run's
    window are read; lines also from the earliest sale of a new ticket on.

    Returns which tickets of the landing rows the header table holds now, see
    :func:`loads.held_tickets`. Given as ``held`` to the next run, this saves it
    from reading the ids of the whole table; the first of several runs looks up
    the tickets of all runs up to ``last_run``.
    """
    spark = headers.sparkSession
    at = lambda *names: os.path.join(root, *names)
    name = f"run={run_at:%Y%m%dT%H%M}"
    moment = lambda micros: None if micros is None else dt.datetime.fromtimestamp(micros / 1e6, dt.timezone.utc)
    past = ledger(spark, root).agg(F.max(F.unix_micros("run_at")), F.max(F.when(F.col("passed"), F.unix_micros("run_at")))).first()
    latest, passed = map(moment, past)
    if latest is not None and latest >= run_at:
        return held
    since = None if passed is None else min(run_at - lookback, passed)

    staged = loads.newest_per_ticket(loads.typed_feed(loaded_between(headers, since, run_at)))
    if held is None:
        landed = [loaded_between(feed, since, last_run or run_at).select("transaction_id") for feed in (headers, lines)]
        held = loads.held_tickets(loads.header_table(spark, at("transactions")), landed[0].unionByName(landed[1]).distinct())
    late = loaded_between(lines, since, run_at).select("transaction_id")
    found = stored_once(loads.find_tickets(held, staged.select("transaction_id").unionByName(late).distinct()))
    places = found.select(F.col("transaction_id").alias("_id"), "known", F.coalesce("_from_feed", F.lit(True)).alias("new"))
    batch = stored_once(staged.join(places, F.col("transaction_id") == F.col("_id")).drop("_id"))
    sale = F.unix_micros(F.coalesce("sold_at", F.timestamp_micros(F.lit(0))))
    gated = F.col("new") & valid()  # tickets of the extract bring no lines
    total = lambda amount: money(F.coalesce(F.sum(amount), F.lit(0)))
    heads = batch.agg(
        F.count("*").alias("tickets"), F.count_if(~F.col("known")).alias("new"), total(F.when(gated, F.col("total_amount"))).alias("gmv"),
        F.min(F.when(F.col("new"), sale)).alias("first_sale"),
    ).first()

    first_line = since if since is None or heads.first_sale is None else min(since, moment(heads.first_sale))
    newest = stored_once(newest_lines(typed_lines(loaded_between(lines, first_line, run_at))))
    result = newest.join(batch.filter(gated).select("transaction_id"), "transaction_id", "left_semi").agg(total(F.col("quantity") * F.col("unit_price")).alias("line_gmv"))
    result = result.withColumn("header_gmv", F.lit(heads.gmv).cast("decimal(38,2)"))
    result = result.withColumn("diff_pct", F.coalesce(pct(F.abs(F.col("line_gmv") - F.col("header_gmv")), "header_gmv"), F.lit(0.0))).first()
    gate = (loaded_at_literal(run_at), heads.tickets, result.header_gmv, result.line_gmv, result.diff_pct)
    ok = result.diff_pct <= TOLERANCE_PCT
    record = ledger_row(spark, *gate, ok, *((heads.new, heads.tickets - heads.new) if ok else (0, 0)))
    if ok:
        if path_exists(spark, at("plans", name, "_SUCCESS")):  # interrupted after it had begun to write
            record = spark.read.schema(RUN_SCHEMA).parquet(at("plans", name))
        else:
            record.write.mode("overwrite").parquet(at("plans", name))
        loads.upsert_partitions(spark, at("transactions"), batch, None, loaded_at_literal(run_at), found)
        own = batch.select(F.col("transaction_id").alias("_id"), F.trunc("transaction_date", "month").alias("_month"))
        placed = found.join(own, F.col("transaction_id") == F.col("_id"), "left").filter(F.col("known") | F.col("_id").isNotNull())
        placed = placed.select(F.col("transaction_id").alias("_id"), F.when(F.col("known"), F.col("sale_month")).otherwise(F.col("_month")).alias("sale_month"))
        merge_lines(spark, at("transaction_items"), newest.join(placed, F.col("transaction_id") == F.col("_id")))
        # Rows before the last passed run are in its quarantine already.
        for kind, rejected in (("headers", loads.feed_quarantine(loaded_between(headers, passed, run_at))), ("lines", line_quarantine(loaded_between(lines, passed, run_at)))):
            rejected.write.mode("overwrite").parquet(at("quarantine", kind, name))
        if heads.new:
            added = batch.filter(~F.col("known")).select("transaction_id", F.trunc("transaction_date", "month").alias("sale_month"), F.lit(True).alias("_from_feed"))
            held = stored_once(held.unionByName(added))
    else:
        record.select("run_at", "header_gmv", "line_gmv", "diff_pct").write.mode("overwrite").parquet(at("alerts", name))
    record.write.mode("append").parquet(at("runs"))
    return held


def run_times(headers: DataFrame, at: dt.time = RUN_TIME) -> list[dt.datetime]:
    """Daily run times (UTC), from the first after the earliest landing row to the first after the latest."""
    bounds = headers.agg(F.unix_micros(F.min("_loaded_at")), F.unix_micros(F.max("_loaded_at"))).first()
    if bounds[0] is None:
        return []
    after = []
    for micros in bounds:
        loaded = dt.datetime.fromtimestamp(micros / 1e6, dt.timezone.utc)
        run = dt.datetime.combine(loaded.date(), at, dt.timezone.utc)
        after.append(run if run > loaded else run + dt.timedelta(days=1))
    return [after[0] + dt.timedelta(days=n) for n in range((after[1] - after[0]).days + 1)]


def nightly_sales_load(tx: DataFrame, items: DataFrame, headers: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Do every run that the landing rows call for and the load in ``root`` lacks; return the ledger."""
    spark = tx.sparkSession
    started = os.path.join(root, "transaction_items", "_SUCCESS")
    if not path_exists(spark, started):
        start_load(tx, items, root)
    runs, held = run_times(headers), None
    for run_at in runs:
        held = nightly_run(headers, lines, root, run_at, held=held, last_run=runs[-1])
    return ledger(spark, root)
