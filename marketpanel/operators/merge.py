"""Merges into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def applicable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows that may update the asset table.

    An id is applied only when it occurs exactly once and has a symbol and a
    name; a repeated id cannot say which of its rows is right.
    """
    counts = snapshots.groupBy("id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("symbol").alias("symbol"),
        F.first("name").alias("name"),
    )
    return counts.filter(
        (F.col("_n") == 1) & F.col("id").isNotNull() & F.col("symbol").isNotNull() & F.col("name").isNotNull()
    ).select(F.col("id").alias("crypto_id"), "symbol", "name")


def repeated_snapshot_ids(snapshots: DataFrame) -> DataFrame:
    """Snapshot ids that occur more than once, with their row count."""
    return (
        snapshots.groupBy("id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.col("id").alias("crypto_id"), "occurrences")
    )


def upsert_coins(coins: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The asset table after merging snapshot rows into it.

    New ids are inserted; known ids take the snapshot's symbol and name.
    Values are kept as they are (case and spaces included).  ``created_at``
    is the merge time for inserted or changed rows and is kept otherwise.
    Unmatched asset rows stay unchanged.
    """
    upd = applicable_snapshots(snapshots).select(
        "crypto_id", F.col("symbol").alias("_s"), F.col("name").alias("_n")
    )
    has_created = "created_at" in coins.columns
    cur = coins.select(
        "crypto_id", "symbol", "name",
        (F.col("created_at") if has_created else F.lit(None).cast("timestamp")).alias("created_at"),
    )
    merged = cur.join(upd, "crypto_id", "full_outer")
    changed = F.col("_s").isNotNull() & (
        F.col("symbol").isNull() | (F.col("symbol") != F.col("_s")) | (F.col("name") != F.col("_n"))
    )
    return merged.select(
        "crypto_id",
        F.coalesce("_s", "symbol").alias("symbol"),
        F.coalesce("_n", "name").alias("name"),
        F.when(changed, F.current_timestamp()).otherwise(F.col("created_at")).alias("created_at"),
    )


def new_coin_ids(coins: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Applicable snapshot ids that the asset table does not have yet."""
    return applicable_snapshots(snapshots).join(coins.select("crypto_id"), "crypto_id", "left_anti")
