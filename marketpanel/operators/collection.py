"""Collection-run operators over landed payloads and history.

The collection fetches, for each watchlist id, an asset-detail response and
a daily-history response.  These operators select, combine and summarise
what landed; the HTTP fetching itself happens outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions import as_date
from marketpanel.operators.cleaning import RAW_COLUMNS
from marketpanel.sources.payloads import parse_asset_payloads, parse_chart_payloads


def _tracked(df: DataFrame, watchlist: DataFrame, columns=("crypto_id",)) -> DataFrame:
    # The watchlist is a fixed table of a few dozen ids: broadcasting it is
    # bounded whatever the size of the landed tables.
    return df.join(F.broadcast(watchlist.select(*columns).distinct()), "crypto_id", "left_semi")


def select_watchlist(raw: DataFrame, watchlist: DataFrame, as_of=None) -> DataFrame:
    """Landed rows of tracked ids whose date is later than ``as_of`` minus the id's depth."""
    depth = F.broadcast(watchlist.select("crypto_id", "days_of_history").dropDuplicates(["crypto_id"]))
    return (
        raw.join(depth, "crypto_id")
        .filter(F.col("date") > F.date_sub(as_date(as_of), F.col("days_of_history")))
        .select(*raw.columns)
    )


def collected_snapshots(asset_payloads: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Snapshot rows parsed from the asset responses of tracked ids."""
    return parse_asset_payloads(_tracked(asset_payloads, watchlist))


def collected_history(chart_payloads: DataFrame, watchlist: DataFrame) -> DataFrame:
    """History points parsed from the daily-history responses of tracked ids."""
    return parse_chart_payloads(_tracked(chart_payloads, watchlist))


def last_fetch_time(asset_payloads: DataFrame, chart_payloads: DataFrame, watchlist: DataFrame) -> Column:
    """The latest fetch time of the tracked ids' responses, as ISO-8601 UTC text."""
    times = _tracked(asset_payloads, watchlist).select("fetched_at").unionByName(
        _tracked(chart_payloads, watchlist).select("fetched_at")
    )
    return times.agg(
        F.date_format(F.to_utc_timestamp(F.max("fetched_at"), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    ).scalar()


def combine_batches(raw: DataFrame, chart_payloads: DataFrame) -> DataFrame:
    """The landed history followed by every newly parsed history point.

    Parsed points land at their payload's ``fetched_at``.  Their ``seq`` values
    continue after the largest landed ``seq`` in the order
    ``(fetched_at, payload_id, position)``: the points are globally sorted
    (a range-partitioned sort) and numbered with
    ``monotonically_increasing_id``, which increases along that order across
    partitions, so no single task numbers every row.  Only the order is fixed,
    not the values.
    """
    start = raw.agg(F.coalesce(F.max("seq"), F.lit(-1)) + F.lit(1)).scalar()
    points = (
        parse_chart_payloads(chart_payloads, keep=("fetched_at",))
        .orderBy("fetched_at", "payload_id", "seq")
        .withColumn("_n", F.monotonically_increasing_id())
        .select(
            "crypto_id",
            "date",
            "price",
            "market_cap",
            "volume",
            F.col("fetched_at").alias("landed_at"),
            (F.col("_n") + start).alias("seq"),
        )
    )
    return raw.select(*RAW_COLUMNS).unionByName(points)


def collection_manifest(
    asset_payloads: DataFrame,
    chart_payloads: DataFrame,
    watchlist: DataFrame,
    collection_date: str | Column,
    days_of_history: int = 90,
) -> DataFrame:
    """One row summarising a collection run.

    ``collection_date``: the run time as ISO-8601 text (or a Column giving it);
    ``cryptos_count``: tracked ids with at least one parsed snapshot;
    ``data_points``: parsed history rows before deduplication; ``cryptos``:
    every requested id, sorted (the watchlist is bounded, so collecting its
    ids into one array is too).
    """
    snapshots = parse_asset_payloads(_tracked(asset_payloads, watchlist), keep=("crypto_id",))
    got = snapshots.agg(F.count_distinct("crypto_id")).scalar()
    points = collected_history(chart_payloads, watchlist).agg(F.count(F.lit(1))).scalar()
    return watchlist.agg(F.sort_array(F.collect_set("crypto_id")).alias("cryptos")).select(
        (collection_date if isinstance(collection_date, Column) else F.lit(collection_date)).alias(
            "collection_date"
        ),
        got.cast("bigint").alias("cryptos_count"),
        F.lit(days_of_history).cast("int").alias("days_of_history"),
        points.cast("bigint").alias("data_points"),
        "cryptos",
    )
