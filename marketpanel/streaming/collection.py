"""Continuous collection: landed API responses become raw rows as they arrive.

The stream remembers which responses it has seen, by kind and request id, so a response that is
delivered again is not stored again.  No response is too late.  Each micro-batch is stored as one
version: its ``snapshots``, ``history``, ``rejected`` responses and ``log`` become visible together.  A micro-batch
that is replayed after a stop finds itself recorded, or replaces what was never recorded.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.sources.payloads import parse_asset_payloads, parse_chart_payloads, parsed_assets, parsed_charts, rejected_payloads
from marketpanel.sources.versions import VersionedTables

RESPONSE = ("payload_id", "crypto_id", "fetched_at", "http_status", "payload")


def responses(assets: DataFrame, charts: DataFrame) -> DataFrame:
    """Both kinds of landed responses in one table or stream."""
    return assets.select(F.lit("asset").alias("kind"), *RESPONSE).unionByName(charts.select(F.lit("chart").alias("kind"), *RESPONSE))


def collection_log(assets: DataFrame, charts: DataFrame) -> DataFrame:
    """(kind, payload_id, crypto_id, outcome, rows_stored) of parsed responses.

    The outcome is ``accepted`` or the reason why the parsers set the response aside.
    """
    outcome = F.coalesce("_reason", F.lit("accepted")).alias("outcome")
    stored = lambda rows: F.when(F.col("_reason").isNull(), rows).otherwise(0).cast("long").alias("rows_stored")
    log = assets.select("kind", "payload_id", "crypto_id", outcome, stored(F.lit(1)))
    return log.unionByName(charts.select("kind", "payload_id", "crypto_id", outcome, stored(F.size("_j.prices"))))


def store_responses(batch: DataFrame, store: VersionedTables, number: int) -> None:
    """Store a batch of new responses as version ``number``, unless that is recorded already."""
    if any(version.number == number for version in store.versions()):
        return
    batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        assets, charts = parsed_assets(batch.where("kind = 'asset'")), parsed_charts(batch.where("kind = 'chart'"))
        with store.next(number) as version:
            version.write("snapshots", parse_asset_payloads(assets))
            version.write("history", parse_chart_payloads(charts))
            version.write("rejected", rejected_payloads(assets, charts))
            version.write("log", collection_log(assets, charts))
    finally:
        batch.unpersist()


def stream_collection(stream: DataFrame, store: VersionedTables, processing_time: str | None = None):
    """Collect a stream of :func:`responses` into ``store``; read it with ``store.read_all(name)``.

    The stream's progress and its memory of request ids are kept in the store's folder.  By default
    it takes in what has landed since the last run, then stops, and the store is returned.  With
    ``processing_time`` (such as ``"10 minutes"``) it keeps running and the query is returned.
    """
    fresh = stream.dropDuplicates(["kind", "payload_id"])
    writer = fresh.writeStream.foreachBatch(lambda batch, epoch: store_responses(batch, store, epoch))
    writer = writer.option("checkpointLocation", f"{store.path}/progress")
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return store
