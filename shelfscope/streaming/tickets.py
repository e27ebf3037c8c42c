"""Streaming loads of the ticket landing feed.

* :func:`land_raw_stream` copies each landing file once into the raw layer,
  partitioned by UTC load date. The file source and the file sink both keep
  their progress in the checkpoint, so a rerun or a restart neither loses nor
  doubles rows.
* :func:`stream_ticket_upsert` keeps the month-partitioned header table
  current. Each micro-batch quarantines rows that do not parse, keeps the
  newest row per ticket and upserts it with the partition-touching writer; a
  stored row changes only for a row at least as new as its last update, so a
  replayed or reordered batch changes nothing. No watermark: a return may
  arrive days after the sale and must still apply.
* :func:`stream_store_daily_activity` counts tickets per store and sale day.
  The counts and the ticket ids already seen live in Spark's state store, so a
  batch reads only its new rows. State of a day is dropped once no row that
  may still count can arrive for it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfscope.functions.columns import completed, utc_date
from shelfscope.operators import loads
from shelfscope.session import path_exists
from shelfscope.sources.tables import SCHEMAS


def feed_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """The landing folder as a stream of feed rows, read with the declared feed schema."""
    reader = spark.readStream.schema(SCHEMAS["ticket_feed"]).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def land_raw_stream(stream: DataFrame, raw_path: str, checkpoint: str) -> StreamingQuery:
    """Append every arriving row to the raw layer, partitioned by UTC load date."""
    rows = stream.select(*loads.FEED_COLUMNS).withColumn("_loaded_date", utc_date("_loaded_at"))
    return (
        rows.writeStream.format("parquet")
        .option("path", raw_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("_loaded_date")
        .trigger(availableNow=True)
        .start()
    )


def stream_ticket_upsert(
    stream: DataFrame, table_path: str, quarantine_path: str, checkpoint: str, work_dir: str
) -> StreamingQuery:
    """Apply the feed to the header table at ``table_path`` micro-batch by micro-batch."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            loads.feed_quarantine(batch).write.mode("overwrite").parquet(
                os.path.join(quarantine_path, f"batch={batch_id}")
            )
            staged = loads.newest_per_ticket(loads.typed_feed(batch))
            loads.upsert_partitions(spark, table_path, staged, os.path.join(work_dir, f"staging-{batch_id}"))
        finally:
            batch.unpersist()

    return (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def counted_rows(batch: DataFrame, max_delay: str = "48 hours") -> DataFrame:
    """Rows with a store that loaded at most ``max_delay`` after the sale, with their UTC sale day."""
    on_time = F.col("_loaded_at") <= F.col("sold_at") + F.expr(f"INTERVAL {max_delay}")
    return batch.filter(F.col("store_id").isNotNull() & on_time).select(
        "store_id", utc_date("sold_at").alias("sale_day"), "transaction_id", "status"
    )


def daily_activity(counted: DataFrame, max_delay: str = "48 hours") -> DataFrame:
    """Distinct completed tickets and counted rows per store and sale day, over a stream of counted rows.

    Tickets are deduplicated within the watermark and added up together with the rows. The
    watermark trails the newest sale day by ``max_delay`` and a day, since the
    event time is the start of the sale day: rows that arrive in the order of
    their load time are never late.
    """
    rows = counted.withColumn("_day", F.col("sale_day").cast("timestamp")).withWatermark("_day", f"{max_delay} 1 day")
    tickets = rows.filter(completed() & F.col("transaction_id").isNotNull()).select("store_id", "_day", "transaction_id")
    parts = rows.select("store_id", "_day", F.lit(0).alias("ticket"), F.lit(1).alias("row")).unionByName(
        tickets.dropDuplicates().select("store_id", "_day", F.lit(1).alias("ticket"), F.lit(0).alias("row"))
    )
    return parts.groupBy("store_id", "_day").agg(F.sum("ticket").alias("tickets"), F.sum("row").alias("rows")).select(
        "store_id", F.to_date("_day").alias("sale_day"), "tickets", "rows"
    )


def stream_store_daily_activity(
    stream: DataFrame, monitor_path: str, checkpoint: str, work_dir: str, max_delay: str = "48 hours",
) -> StreamingQuery:
    """Maintain the store-day activity monitor table from the feed stream.

    A batch returns the new totals of the store-days that it changed; they replace
    those in the monitor, so a replayed batch changes nothing.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed_path, stage = (os.path.join(work_dir, f"{name}-{batch_id}") for name in ("changed", "staging"))
        batch.write.mode("overwrite").parquet(changed_path)
        changed = spark.read.schema(batch.schema).parquet(changed_path)
        # The distinct sale days of one batch: a short list of dates, bounded by the calendar.
        touched = [r.sale_day for r in changed.select("sale_day").distinct().collect()]
        if not touched:
            return
        fresh = changed
        if path_exists(spark, monitor_path):
            kept = spark.read.schema(batch.schema).parquet(monitor_path).filter(F.col("sale_day").isin(touched))
            fresh = changed.unionByName(kept.join(changed, ["store_id", "sale_day"], "left_anti"))
        fresh.write.mode("overwrite").parquet(stage)
        (
            spark.read.schema(batch.schema).parquet(stage).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("sale_day").parquet(monitor_path)
        )

    return (
        daily_activity(counted_rows(stream, max_delay), max_delay)
        .writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
