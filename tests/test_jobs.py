"""Job-level checks on the shipped tables: approximations, streams against batch, odd rows."""

import glob
import inspect
import os
import shutil
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfscope.operators import loads
from shelfscope.plans import jobs
from shelfscope.sources import Tables
from shelfscope.streaming import tickets as ticket_streams
from tests.compare import duck

JOB_NAMES = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
)


def test_ticket_quantiles_within_five_percent(spark, sf_mid):
    got = {(r.format, r.month): r for r in jobs.ticket_quantiles_approx(spark, sf_mid).collect()}
    exact = duck(sf_mid).sql("""
        SELECT s.format, date_trunc('month', t.transaction_date)::DATE AS month, count(*) AS n,
               quantile_cont(t.total_amount::DOUBLE, 0.25) AS p25, quantile_cont(t.total_amount::DOUBLE, 0.5) AS p50,
               quantile_cont(t.total_amount::DOUBLE, 0.75) AS p75, quantile_cont(t.total_amount::DOUBLE, 0.95) AS p95
        FROM transactions t JOIN stores s ON s.store_id = t.store_id
        WHERE t.status = 'COMPLETED' AND t.total_amount > 0 GROUP BY 1, 2""").fetchall()
    assert len(exact) == len(got)
    for fmt, month, n, *qs in exact:
        row = got[(fmt, month)]
        assert row.tickets == n
        for name, q in zip(("p25", "p50", "p75", "p95"), qs):
            assert abs(row[name] - q) <= 0.05 * abs(q), (fmt, month, name, row[name], q)


def test_customer_reach_within_five_percent(spark, sf_mid):
    got = {(r.store_id, r.month): r for r in jobs.customer_reach_approx(spark, sf_mid).collect()}
    exact = duck(sf_mid).sql("""
        SELECT store_id, date_trunc('month', transaction_date)::DATE, count(*), count(DISTINCT customer_id)
        FROM transactions WHERE status = 'COMPLETED' AND coalesce(loyalty_card, false)
          AND customer_id IS NOT NULL AND trim(customer_id) <> '' GROUP BY 1, 2""").fetchall()
    assert len(exact) == len(got)
    for store, month, n, k in exact:
        row = got[(store, month)]
        assert row.tickets == n and abs(row.customers - k) <= 0.05 * k


def test_reach_rollup_within_five_percent(spark, sf_mid):
    got = {(r.region, r.quarter): r for r in jobs.reach_rollup_by_region(spark, sf_mid).collect()}
    exact = duck(sf_mid).sql("""
        WITH r AS (SELECT store_id, min(region) AS region FROM stores GROUP BY 1)
        SELECT r.region, date_trunc('quarter', t.transaction_date)::DATE, count(DISTINCT t.store_id), count(*),
               count(DISTINCT t.customer_id)
        FROM transactions t LEFT JOIN r ON r.store_id = t.store_id
        WHERE t.status = 'COMPLETED' AND coalesce(t.loyalty_card, false)
          AND t.customer_id IS NOT NULL AND trim(t.customer_id) <> '' GROUP BY 1, 2""").fetchall()
    assert len(exact) == len(got) > 0
    for region, quarter, n_stores, n, k in exact:
        row = got[(region, quarter)]
        assert (row.stores, row.tickets) == (n_stores, n)
        assert abs(row.customers - k) <= 0.05 * k


def test_stream_upsert_equals_batch_load(spark, sf_small):
    streamed = sorted(map(tuple, jobs.stream_ticket_upsert(spark, sf_small).collect()))
    batch = sorted(map(tuple, jobs.hourly_ticket_load(spark, sf_small).select(*loads.HEADER_COLUMNS).collect()))
    assert streamed == batch


def test_stream_daily_activity_matches_rule(spark, sf_small):
    got = sorted(map(tuple, jobs.stream_store_daily_activity(spark, sf_small).collect()))
    feed = Tables(spark, sf_small).ticket_feed
    counted = feed.filter(F.col("store_id").isNotNull() & (F.col("_loaded_at") <= F.col("sold_at") + F.expr("INTERVAL 48 HOURS")))
    expect = counted.groupBy("store_id", F.to_date(F.col("sold_at")).alias("sale_day")).agg(
        F.count_distinct(F.when(F.col("status") == "COMPLETED", F.col("transaction_id"))).alias("tickets"),
        F.count(F.lit(1)).alias("rows"),
    )
    assert got == sorted(map(tuple, expect.collect()))


def test_stream_daily_activity_over_many_batches(spark, sf_small, tmp_path):
    feed = Tables(spark, sf_small).ticket_feed
    landing = str(tmp_path / "landing")
    # Four landing files in sale order, one per trigger, so later batches revisit days of earlier ones.
    parts = feed.withColumn("_part", F.ntile(4).over(Window.orderBy("_loaded_at", "transaction_id")))
    for k in range(1, 5):
        parts.filter(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(os.path.join(landing, f"part{k}"))
    files = sorted(glob.glob(os.path.join(landing, "part*", "*.parquet")))
    flat = str(tmp_path / "flat")
    os.makedirs(flat)
    landed = int(time.time()) - 60  # files are read by their time, so copies of the same moment could come in any order
    for i, f in enumerate(files[:3]):
        os.utime(shutil.copy(f, os.path.join(flat, f"feed{i}.parquet")), (landed + i, landed + i))
    root = str(tmp_path / "run")
    monitor, checkpoint, work = (os.path.join(root, name) for name in ("monitor", "_cp", "_work"))
    read = []
    # The last file arrives after a stop; the second run goes on from the stored state.
    late = os.path.join(flat, "feed3.parquet")
    for present in (False, True):
        if present:
            os.utime(shutil.copy(files[3], late), (landed + 3, landed + 3))
        query = ticket_streams.stream_store_daily_activity(ticket_streams.feed_stream(spark, flat, max_files=1), monitor, checkpoint, work)
        query.awaitTermination()
        read.append(sum(p.numInputRows > 0 for p in query.recentProgress))
    got = sorted(map(tuple, spark.read.parquet(os.path.join(root, "monitor")).select("store_id", "sale_day", "tickets", "rows").collect()))
    counted = feed.filter(F.col("store_id").isNotNull() & (F.col("_loaded_at") <= F.col("sold_at") + F.expr("INTERVAL 48 HOURS")))
    expect = counted.groupBy("store_id", F.to_date(F.col("sold_at")).alias("sale_day")).agg(
        F.count_distinct(F.when(F.col("status") == "COMPLETED", F.col("transaction_id"))).alias("tickets"),
        F.count(F.lit(1)).alias("rows"),
    )
    assert len(files) == 4 and read == [3, 1]
    assert got == sorted(map(tuple, expect.collect()))


def test_land_raw_keeps_feed_multiset(spark, sf_small):
    raw = jobs.land_raw(spark, sf_small).drop("_loaded_date")
    feed = Tables(spark, sf_small).ticket_feed
    assert sorted(map(tuple, raw.collect())) == sorted(map(tuple, feed.collect()))


def test_upsert_keeps_one_row_per_ticket(spark, sf_small):
    df = jobs.upsert_transactions(spark, sf_small)
    assert df.count() == df.select("transaction_id").distinct().count()
    base = Tables(spark, sf_small).transactions.count()
    new = loads.stage_feed_tickets(Tables(spark, sf_small).ticket_feed).join(
        Tables(spark, sf_small).transactions, "transaction_id", "left_anti").count()
    assert df.count() == base + new


@pytest.mark.parametrize("name", JOB_NAMES)
def test_every_job_runs_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert df.count() >= 0


PLAN_NODES_RULED_OUT = (
    "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
    "CartesianProduct", "BroadcastNestedLoopJoin",
)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_plan_has_no_python_or_nested_loop_nodes(spark, sf_small, name):
    plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    found = [node for node in PLAN_NODES_RULED_OUT if node in plan]
    assert not found, f"{name} plans {found}"


@pytest.mark.parametrize("name", ["comp_sales", "space_productivity", "ab_effect_by_store", "pretest_balance"])
def test_report_window_reaches_the_scan(spark, sf_small, name):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # print scan filters in full
    try:
        plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "transactions.parquet" in line]
    assert scans and all("GreaterThanOrEqual(transaction_date" in line for line in scans), scans

