"""Governance extracts: pseudonymised ids, masked columns and row-level scopes.

These produce extracts for a reader; they are not an access-control boundary.
User grants are a small table, so the visible-store set is built with equi
joins per grant type and applied to the tickets with a semi join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import present

REDACTED = "REDACTED"


def digest(col: str, salt: str) -> F.Column:
    """Lower-case hex SHA-256 of salt followed by the id; NULL or blank stays NULL."""
    return F.when(present(col), F.sha2(F.concat(F.lit(salt), F.col(col)), 256))


def pseudonymize(df: DataFrame, salt: str, col: str = "customer_id") -> tuple[DataFrame, DataFrame]:
    """The rows with ``col`` replaced by its digest, and the id-to-digest mapping table."""
    data = df.withColumn(col, digest(col, salt))
    mapping = df.filter(present(col)).select(col).distinct().select(col, digest(col, salt).alias("digest"))
    return data, mapping


def is_steward(grants: DataFrame, user: str) -> Column:
    """Whether ``user`` holds the data steward role, as a scalar subquery."""
    return grants.agg(
        F.coalesce(F.max((F.col("user_name") == F.lit(user)) & (F.col("role") == F.lit("data_steward"))), F.lit(False))
    ).scalar()


def mask_columns(df: DataFrame, grants: DataFrame, user: str, cols=("customer_id", "payment_method")) -> DataFrame:
    """Redact ``cols`` (non-NULL values) unless ``user`` is a data steward."""
    steward = is_steward(grants, user)
    out = [
        F.when(F.col(c).isNotNull() & ~steward, F.lit(REDACTED)).otherwise(F.col(c)).alias(c)
        if c in cols else F.col(c)
        for c in df.columns
    ]
    return df.select(*out)


def visible_stores(stores: DataFrame, grants: DataFrame, user: str) -> DataFrame:
    """Store ids the user may see through STORE, REGION or COUNTRY grants."""
    mine = grants.filter(F.col("user_name") == F.lit(user))
    parts = []
    for scope, col in (("STORE", "store_id"), ("REGION", "region"), ("COUNTRY", "country")):
        values = mine.filter(F.col("scope_type") == scope).select(F.col("scope_value").alias(col))
        parts.append(stores.join(values, col, "left_semi").select("store_id"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def scope_rows(df: DataFrame, stores: DataFrame, grants: DataFrame, user: str) -> DataFrame:
    """The rows of stores the user may see; an ALL grant shows every row, unknown stores included."""
    everything = grants.agg(
        F.coalesce(F.max((F.col("user_name") == F.lit(user)) & (F.col("scope_type") == F.lit("ALL"))), F.lit(False))
    ).scalar()
    seen = visible_stores(stores, grants, user).withColumn("_seen", F.lit(True))
    return df.join(seen, "store_id", "left").filter(everything | F.col("_seen").isNotNull()).select(*df.columns)
