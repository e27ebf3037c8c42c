"""Cases at the edge of a rule: exact halves, late offsets, white space, stores not open yet, feeds stored as folders."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfscope.functions.columns import pct, present, round_half_up
from shelfscope.operators.cohorts import cohort_retention, ticket_trend
from shelfscope.operators.kpis import kpi_loyalty_penetration
from shelfscope.operators.loads import GateFailed
from shelfscope.operators.monitoring import store_activity_monitor
from shelfscope.plans import jobs
from shelfscope.session import shared_dir
from shelfscope.sources import Tables


def test_percentages_round_exact_halves_up(spark):
    row = spark.range(1).select(round_half_up(pct(F.lit(23), F.lit(80)), 1).alias("p")).first()
    assert row.p == 28.8


def test_white_space_is_missing(spark):
    rows = spark.createDataFrame([("\t\n",), (" x\t",), ("",), (None,)], "v string").select(present("v").alias("p")).collect()
    assert [r.p for r in rows] == [False, True, False, False]


def test_retention_reaches_any_offset(spark):
    rows = [("a", date(2023, 1, 5), 10), ("b", date(2023, 1, 6), 20), ("a", date(2024, 2, 7), 30)]
    tx = spark.createDataFrame(rows, "customer_id string, transaction_date date, total_amount int").select(
        "customer_id", "transaction_date", F.col("total_amount").cast("decimal(18,2)"), F.lit(True).alias("loyalty_card"), F.lit("COMPLETED").alias("status")
    )
    row = cohort_retention(tx, offsets=(0, 13)).filter("cohort = '2023-01'").first()
    assert (row.cohort_size, row.ret_m13, row.ticket_m13) == (2, 50.0, 30.0)


def test_ticket_trend_covers_the_horizon(spark):
    rows = [("2024-01", 0, 10.0), ("2024-02", 0, 30.0), ("2024-01", 2, 25.0), ("2024-01", 6, 10.0), ("2024-01", 7, 99.0)]
    tickets = spark.createDataFrame(rows, "cohort string, offset int, avg_ticket double")
    found = ticket_trend(tickets).orderBy("offset").collect()
    assert [(r.offset, r.cohorts, r.mean_ticket, float(r.change_pct)) for r in found] == [(0, 2, 20.0, 0.0), (2, 1, 25.0, 25.0), (6, 1, 10.0, -50.0)]


def test_monitor_ignores_stores_not_open_yet(spark):
    days = [(f"t{d}", "s1", date(2024, 1, d), "COMPLETED") for d in range(1, 20)]
    tx = spark.createDataFrame(days, "transaction_id string, store_id string, transaction_date date, status string")
    stores = spark.createDataFrame([("s1", date(2023, 1, 1)), ("s2", date(2024, 3, 1))], "store_id string, opening_date date")
    assert store_activity_monitor(tx, stores, days=5).count() == 0


def test_streams_read_a_feed_stored_as_folder(spark, sf_small, tmp_path):
    tables = Tables(spark, sf_small)
    for name in ("ticket_feed", "transactions"):
        getattr(tables, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.land_raw, jobs.stream_ticket_upsert):
        want, got = job(spark, sf_small), job(spark, str(tmp_path))
        columns = [c for c in want.columns if c != "_source_file"]
        assert got.count() == want.count() > 0
        assert got.select(columns).exceptAll(want.select(columns)).count() == 0


def test_failing_gate_writes_nothing(spark, sf_small):
    folder = os.path.join(shared_dir(spark).removeprefix("file:"), "shelfscope", "hourly_ticket_load")
    runs = lambda: sorted(os.listdir(folder)) if os.path.isdir(folder) else []
    before = runs()
    with pytest.raises(GateFailed):
        jobs.hourly_ticket_load(spark, sf_small, enforce_gate=True)
    assert runs() == before


def test_weekly_loyalty_penetration(spark):
    days = [(date(2024, 1, 1), True), (date(2024, 1, 7), True), (date(2024, 1, 8), True), (date(2024, 1, 9), False), (date(2024, 1, 22), False)]
    tx = spark.createDataFrame([("s", *d) for d in days], "store_id string, transaction_date date, loyalty_card boolean")
    rows = kpi_loyalty_penetration(tx, grain="week").orderBy("week").collect()
    assert [(r.week, r.penetration_pct, r.change_pts) for r in rows] == [
        (date(2024, 1, 1), 100.0, None), (date(2024, 1, 8), 50.0, -50.0), (date(2024, 1, 22), 0.0, None)
    ]
