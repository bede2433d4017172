"""Incremental and streaming loaders of the landed history into a :class:`PriceStore`.

* :func:`incremental_price_load` applies the landed rows in arrival batches
  (by default the UTC day of ``landed_at``) in ascending order, recording
  each applied batch so that a restarted load resumes after the last one.
* :func:`stream_prices` reads landed history files as an unbounded
  Structured Streaming source and applies each micro-batch with
  ``foreachBatch``; progress is checkpointed, and a replayed micro-batch is
  harmless because the store's merge is idempotent.

Late rows are never dropped: the merge is keyed on ``(crypto_id, date)``
and keeps the largest ``seq``, so a correction landing weeks after its date
replaces the older quote whatever the arrival order.  No watermark is used,
because no lateness bound would be safe for corrections.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel import schemas
from marketpanel.streaming.store import PriceStore


def landed_day(ts: Column | str = "landed_at") -> Column:
    """The UTC day of a timestamp, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def pending_batches(raw: DataFrame, store: PriceStore) -> dict[dt.date, str]:
    """Arrival days of ``raw`` to apply to ``store``, ascending, each with its content.

    A day is applied again if its rows have changed since its commit, so rows
    that land later on a day already loaded are not lost.  The result is
    bounded by the span of landing days, so it is collected.
    """
    rows = F.concat_ws("-", F.count("*"), F.hex(F.bit_xor(F.xxhash64(*schemas.RAW_PRICES.names))))
    days = sorted(tuple(r) for r in raw.groupBy(landed_day().alias("d")).agg(rows).collect())
    done = store.commits()
    return {d: content for d, content in days if (d.isoformat(), content) not in done}


def incremental_price_load(raw: DataFrame, store: PriceStore, batches_per_commit: int = 1) -> PriceStore:
    """Apply the landed rows to ``store`` one arrival day after another.

    ``batches_per_commit`` consecutive pending day-batches may be applied in
    one commit when catching up a backlog.  Within a commit the merge keeps
    the larger ``seq`` whatever the order, so the tables equal those of
    applying the days one by one; only the intermediate states between the
    grouped days are not materialised.  With 1, every day is its own commit.
    """
    contents = pending_batches(raw, store)
    pending = list(contents)
    for start in range(0, len(pending), max(1, batches_per_commit)):
        group = pending[start:start + max(1, batches_per_commit)]
        lo = dt.datetime.combine(group[0], dt.time(), dt.timezone.utc)
        hi = dt.datetime.combine(group[-1] + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        # The timestamp range reaches the Parquet scan as a pushed filter; the
        # day list keeps the batch exact.
        batch = raw.filter(
            (F.col("landed_at") >= F.lit(lo)) & (F.col("landed_at") < F.lit(hi)) & landed_day().isin(group)
        )
        store.apply(batch, {d.isoformat(): contents[d] for d in group})
    return store


def stream_prices(
    spark: SparkSession,
    source: str,
    store: PriceStore,
    checkpoint: str,
    path_glob: str | None = None,
    max_files_per_trigger: int = 200,
    processing_time: str | None = None,
):
    """Stream landed history files from ``source`` into ``store``.

    By default an available-now trigger processes everything that landed
    since the last checkpoint, in batches of ``max_files_per_trigger`` files,
    then stops, and the store is returned.  With
    ``processing_time`` (such as ``"10 minutes"``) the query keeps running and
    the started ``StreamingQuery`` is returned instead.
    """
    reader = spark.readStream.schema(schemas.RAW_PRICES)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    stream = reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)

    def apply(batch: DataFrame, epoch: int) -> None:
        store.apply(batch, f"epoch-{epoch}")

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return store
