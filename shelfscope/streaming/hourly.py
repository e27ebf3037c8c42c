"""The hourly ticket load: each run handles what has landed since the last one, and the two days before that.

A load lives in one folder: ``transactions`` (the header table), ``raw`` (every
landed row once, by load date), and by run ``files`` (the landing files it was
the first to handle), ``quarantine`` (their rows that do not parse) and
``staged``. ``runs`` has one row for each finished run, with the result of its
GMV gate. It is written last: a run that stops halfway is done again under the
same number. Landing continues from its checkpoint, the folders of the run are
replaced, and the upsert gives the same rows when it is repeated.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.columns import utc_date
from shelfscope.operators import loads
from shelfscope.operators.warehouse import loaded_at_literal
from shelfscope.session import path_exists
from shelfscope.streaming.tickets import feed_stream, land_raw_stream

RUN_SCHEMA = "header_gmv decimal(18,2), line_gmv decimal(18,2), diff_pct double, passed boolean, loaded_until timestamp, from_date date"
FILE = "_metadata.file_path"


def last_run(spark: SparkSession, runs: str, lookback: dt.timedelta) -> tuple[int, dt.date | None]:
    """How many runs have finished, and the first load date that the next one looks back to."""
    if not path_exists(spark, runs):
        return 0, None
    done = spark.read.schema(RUN_SCHEMA).parquet(runs).agg(F.count("*").alias("runs"), F.max("loaded_until").alias("until"))
    return tuple(done.select("runs", utc_date(F.col("until") - F.lit(lookback))).first())


def new_files(feed: DataFrame, files: str, run: int) -> list[str]:
    """Landing files that no earlier run has handled."""
    landed = feed.select(F.col(FILE).alias("file")).distinct()
    if run:
        handled = feed.sparkSession.read.schema("file string, run int").parquet(files).filter(F.col("run") < run)
        landed = landed.join(handled, "file", "left_anti")
    return [r.file for r in landed.collect()]  # as many as have landed since the last run


def hourly_load(
    start: DataFrame, feed: DataFrame, landing: str, items: DataFrame, root: str,
    enforce_gate: bool = False, lookback: dt.timedelta = dt.timedelta(hours=48),
) -> DataFrame:
    """Bring the load in ``root`` up to date with the landing files and return its header table.

    ``feed`` holds the rows of the files at ``landing``. ``start`` is the header
    table that the first run begins with. The gate compares header and line GMV
    as they would be after the run; if it is enforced and fails,
    :class:`~shelfscope.operators.loads.GateFailed` is raised and nothing is written.
    """
    spark = feed.sparkSession
    table, raw, runs, files = (os.path.join(root, name) for name in ("transactions", "raw", "runs", "files"))
    run, first = last_run(spark, runs, lookback)
    of_run = lambda name: os.path.join(root, name, f"run={run}")
    target = loads.header_table(spark, table).drop("sale_month") if run else start

    # A file may arrive long after its rows were loaded, so new files count whatever their load times.
    landed = new_files(feed, files, run)
    fresh = feed.filter(F.col(FILE).isin(landed))
    again = feed.filter((F.col("_loaded_at") >= loaded_at_literal(dt.datetime.combine(first, dt.time()))) & ~F.col(FILE).isin(landed)) if first else feed.limit(0)
    staged = loads.newest_per_ticket(loads.typed_feed(fresh.unionByName(again)))
    gate = spark.createDataFrame([loads.gmv_consistency_gate(loads.merge_tickets(target, staged), items).first()], RUN_SCHEMA.rsplit(", ", 2)[0])
    if enforce_gate:
        loads.enforce_gate(gate)

    if not run:
        loads.write_header_table(start, table)
    land_raw_stream(feed_stream(spark, landing), raw, os.path.join(root, "_checkpoint")).awaitTermination()
    loads.feed_quarantine(fresh).write.mode("overwrite").parquet(of_run("quarantine"))
    staged.write.mode("overwrite").parquet(of_run("staged"))
    loads.upsert_partitions(spark, table, spark.read.parquet(of_run("staged")), None)

    spark.createDataFrame([(f,) for f in landed], "file string").write.mode("overwrite").parquet(of_run("files"))
    until = feed.agg(F.max("_loaded_at").alias("loaded_until")).first().loaded_until
    done = gate.withColumns({"loaded_until": F.lit(until).cast("timestamp"), "from_date": F.lit(first).cast("date")})
    done.coalesce(1).write.mode("append").parquet(runs)
    return loads.table_rows(spark, table)
