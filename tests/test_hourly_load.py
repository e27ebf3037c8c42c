"""The hourly load over landing files that arrive in parts, are repeated, or meet a run that stopped halfway."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import loads
from shelfscope.sources import Tables
from shelfscope.streaming import hourly, tickets


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def landing(spark, sf_small, tmp_path):
    """The feed in two parts, with made-up rows that a load must not depend on the cut for.

    Each part holds amounts that do not parse. The second also has rows without
    load times, a file much older than the two days looked back to, new tickets
    sent again with another amount and date, and rows as new as those of the first part.
    """
    feed = Tables(spark, sf_small).ticket_feed.select(*loads.FEED_COLUMNS)
    feed = feed.unionByName(feed.filter("hash(transaction_id) % 2 = 0").withColumn("total_amount", F.lit("N/A")))
    middle = feed.select(F.percentile(F.unix_micros("_loaded_at"), 0.5)).first()[0]
    early = F.unix_micros("_loaded_at") <= middle
    some = feed.filter(early & (F.pmod(F.hash("transaction_id"), F.lit(5)) == 1))
    made_up = [
        some.limit(2).withColumns({"_loaded_at": F.lit(None).cast("timestamp"), "_source_file": F.lit("landing/untimed.parquet")}),
        some.withColumns({"transaction_id": F.concat(F.lit("LATE"), "transaction_id"), "_source_file": F.lit("landing/late.parquet")}),
        some.withColumns({"total_amount": F.lit("77.70"), "transaction_date": F.lit("2025-07-01"), "_loaded_at": F.col("_loaded_at") + F.expr("interval 30 days")}),
        some.withColumns({"status": F.lit("RETURNED"), "_source_file": F.lit("a first file")}),
        some.withColumns({"total_amount": F.lit("88.80"), "_source_file": F.lit("z last file")}),
    ]
    second = feed.filter(~early)
    for rows in made_up:
        second = second.unionByName(rows)
    return str(tmp_path / "landing"), [feed.filter(early), second]


def run(spark, sf_small, folder, root, **options):
    t = Tables(spark, sf_small)
    return hourly.hourly_load(loads.header_target(t.transactions), spark.read.parquet(folder), folder, t.transaction_items, root, **options)


def test_parts_give_the_same_tables_as_one_run(spark, sf_small, landing, tmp_path, monkeypatch):
    folder, parts = landing
    root = str(tmp_path / "load")
    parts[0].write.parquet(folder)
    run(spark, sf_small, folder, root)
    parts[1].write.mode("append").parquet(folder)

    # The second run stops after landing; the third makes up for it.
    with monkeypatch.context() as broken:
        broken.setattr(loads, "upsert_partitions", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(spark, sf_small, folder, root)
    got = sorted_rows(run(spark, sf_small, folder, root))

    whole = str(tmp_path / "whole")
    assert got == sorted_rows(run(spark, sf_small, folder, whole))
    everything = spark.read.parquet(folder)
    assert sorted_rows(spark.read.parquet(f"{root}/raw").select(*loads.FEED_COLUMNS)) == sorted_rows(everything.select(*loads.FEED_COLUMNS))
    rejected = loads.feed_quarantine(everything)
    assert sorted_rows(spark.read.parquet(f"{root}/quarantine").select(rejected.columns)) == sorted_rows(rejected)


def test_unchanged_feed_stages_only_the_lookback(spark, sf_small, landing, tmp_path):
    folder, parts = landing
    root = str(tmp_path / "load")
    parts[0].write.parquet(folder)
    before = sorted_rows(run(spark, sf_small, folder, root))
    staged = set(os.listdir(f"{root}/staged"))
    assert sorted_rows(run(spark, sf_small, folder, root)) == before

    (again,) = set(os.listdir(f"{root}/staged")) - staged
    again = spark.read.parquet(f"{root}/staged/{again}")
    newest = parts[0].agg(F.max("_loaded_at")).first()[0]
    oldest = again.agg(F.min("_loaded_at")).first()[0]
    assert oldest >= newest - timedelta(hours=72)
    assert 0 < again.count() < parts[0].select("transaction_id").distinct().count()


def test_stream_gives_the_same_table_in_one_batch_and_in_many(spark, sf_small, landing, tmp_path):
    folder, parts = landing
    for part in parts:
        part.coalesce(2).write.mode("append").parquet(folder)
    tables = []
    for name, files in (("one", None), ("many", 1)):
        root = str(tmp_path / name)
        loads.write_header_table(loads.header_target(Tables(spark, sf_small).transactions), f"{root}/table")
        stream = tickets.feed_stream(spark, folder, max_files=files)
        tickets.stream_ticket_upsert(stream, f"{root}/table", f"{root}/quarantine", f"{root}/checkpoint", f"{root}/work").awaitTermination()
        tables.append(sorted_rows(loads.table_rows(spark, f"{root}/table")))
    assert tables[0] == tables[1]
