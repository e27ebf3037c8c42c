"""Declared schemas of the point-of-sale tables and a reader that applies them.

Every table is read with its declared schema, so a column that arrives with
another type fails early instead of silently changing results. Money is
``decimal(18,2)`` so that sums do not depend on partitioning.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, D, L, B, TS = T.StringType(), T.DateType(), T.LongType(), T.BooleanType(), T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "transactions": _schema(
        ("transaction_id", S), ("transaction_date", D), ("store_id", S), ("customer_id", S),
        ("loyalty_card", B), ("payment_method", S), ("total_amount", MONEY), ("status", S),
    ),
    "transaction_items": _schema(
        ("transaction_item_id", S), ("transaction_id", S), ("item_id", S), ("quantity", L),
        ("unit_price", MONEY), ("was_on_promo", B),
    ),
    "ticket_feed": _schema(
        ("transaction_id", S), ("transaction_date", S), ("store_id", S), ("customer_id", S),
        ("loyalty_card", S), ("payment_method", S), ("total_amount", S), ("status", S),
        ("sold_at", TS), ("_loaded_at", TS), ("_source_file", S),
    ),
    "ticket_item_feed": _schema(
        ("transaction_item_id", S), ("transaction_id", S), ("item_id", S), ("quantity", S), ("unit_price", S),
        ("was_on_promo", S), ("_loaded_at", TS), ("_source_file", S),
    ),
    "stores": _schema(
        ("store_id", S), ("store_name", S), ("country", S), ("city", S), ("format", S),
        ("size_sqm", L), ("opening_date", D), ("region", S),
    ),
    "products": _schema(
        ("item_id", S), ("item_name", S), ("brand", S), ("vendor_id", S), ("category", S),
        ("department", S), ("cost", MONEY),
    ),
    "vendor_master": _schema(
        ("vendor_id", S), ("vendor_name", S), ("country", S), ("tier", S), ("is_shared_catalog", B),
    ),
    "store_promotions": _schema(
        ("store_id", S), ("promo_name", S), ("variant", S), ("start_date", D), ("end_date", D),
        ("promo_type", S),
    ),
    "store_snapshots": _schema(
        ("store_id", S), ("snapshot_date", D), ("store_name", S), ("format", S), ("size_sqm", L),
    ),
    "country_holidays": _schema(("country", S), ("holiday_date", D), ("holiday_name", S)),
    "access_grants": _schema(("user_name", S), ("role", S), ("scope_type", S), ("scope_value", S)),
}


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema.

    ``fmt`` is ``parquet`` (``<name>.parquet``) or ``csv`` (``<name>.csv`` with a
    header, ISO dates and ``True``/``False`` booleans).
    """
    schema = SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(os.path.join(base_dir, f"{name}.parquet"))
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd")
            .csv(os.path.join(base_dir, f"{name}.csv"))
        )
    raise ValueError(f"unknown format {fmt!r}")


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).transactions``."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark, self.base_dir, self.fmt = spark, base_dir, fmt

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name, self.fmt)

    @cached_property
    def transactions(self) -> DataFrame:
        return self.get("transactions")

    @cached_property
    def transaction_items(self) -> DataFrame:
        return self.get("transaction_items")

    @cached_property
    def ticket_feed(self) -> DataFrame:
        return self.get("ticket_feed")

    @cached_property
    def ticket_item_feed(self) -> DataFrame:
        return self.get("ticket_item_feed")

    @cached_property
    def stores(self) -> DataFrame:
        return self.get("stores")

    @cached_property
    def products(self) -> DataFrame:
        return self.get("products")

    @cached_property
    def vendors(self) -> DataFrame:
        return self.get("vendor_master")

    @cached_property
    def promotions(self) -> DataFrame:
        return self.get("store_promotions")

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.get("store_snapshots")

    @cached_property
    def holidays(self) -> DataFrame:
        return self.get("country_holidays")

    @cached_property
    def grants(self) -> DataFrame:
        return self.get("access_grants")
