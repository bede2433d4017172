"""An upsertable price store with per-asset metrics, kept as plain Parquet.

Layout under the store folder:

* ``winners/``  the winning landed rows of every batch, partitioned by calendar ``month`` of the
  date.  The winner of an asset-day is its row with the largest ``seq``, picked on read.
  NULL-price winners are kept here (they are the quarantine), so a later-arriving row with a
  smaller ``seq`` can never resurrect a day that a newer NULL quote removed.
* ``metrics/``  the metrics table, partitioned by an asset bucket
  ``pmod(xxhash64(crypto_id), buckets)``.
* ``commits/``  the batch ids applied so far, appended after each batch.

A batch only ever adds files, so stored rows are never at risk: a stop in the middle of a write
leaves at most some rows of the batch behind, and the replay adds them again, which changes
nothing.  The metrics of a touched asset depend on its whole history (returns use the previous
row, volatility the last 30, volume the last non-NULL value), so the buckets of touched assets are
recomputed from the price table and rewritten; the others are left as they are.  A batch is
recorded last, so metrics that a stop left half written are rewritten by its replay.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpanel import schemas
from marketpanel.operators.cleaning import RAW_COLUMNS, dedupe_prices, latest_quotes, to_price_table
from marketpanel.operators.metrics import METRIC_COLUMNS, build_metrics


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("crypto_id"), F.lit(buckets)).cast("int")


def _month():
    return F.date_format("date", "yyyy-MM")


_STORED_WINNERS = T.StructType(schemas.RAW_PRICES.fields + [T.StructField("month", T.StringType())])
_STORED_METRICS = T.StructType(schemas.METRICS.fields + [T.StructField("bucket", T.IntegerType())])


class PriceStore:
    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets

    # ------------------------------------------------------------ paths

    @property
    def winners_path(self) -> str:
        return f"{self.path}/winners"

    @property
    def metrics_path(self) -> str:
        return f"{self.path}/metrics"

    @property
    def commits_path(self) -> str:
        return f"{self.path}/commits"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    # ------------------------------------------------------------ reads

    def winners(self) -> DataFrame:
        if not self._exists(self.winners_path):
            return self.spark.createDataFrame([], schemas.RAW_PRICES)
        return dedupe_prices(self.spark.read.schema(_STORED_WINNERS).parquet(self.winners_path).select(*RAW_COLUMNS))

    def prices(self) -> DataFrame:
        """The stored price table: winners with a price."""
        return to_price_table(self.winners())

    def quarantine(self) -> DataFrame:
        """Winning rows with a NULL price, which keep their day out of the table."""
        return self.winners().filter(F.col("price").isNull()).withColumn("reason", F.lit("null_price"))

    def metrics(self) -> DataFrame:
        if not self._exists(self.metrics_path):
            return self.spark.createDataFrame([], schemas.METRICS)
        return (
            self.spark.read.schema(_STORED_METRICS)
            .parquet(self.metrics_path)
            .filter(F.col("crypto_id").isNotNull())
            .select(*METRIC_COLUMNS)
        )

    def commits(self) -> set:
        """(batch id, content) of every commit; content tells which rows the batch had then."""
        if not self._exists(self.commits_path):
            return set()
        return {tuple(r) for r in self.spark.read.schema("batch_id string, content string").parquet(self.commits_path).collect()}

    def committed(self) -> set:
        return {batch_id for batch_id, _ in self.commits()}

    # ------------------------------------------------------------ writes

    def upsert(self, batch: DataFrame) -> list:
        """Add a batch's winners; returns the buckets of the assets it touches."""
        # Kept (memory, then disk) for two uses.  A lost executor only means
        # recomputing them from the batch.
        incoming = latest_quotes(batch.select(*RAW_COLUMNS)).withColumn("month", _month()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Bounded by the bucket count, whatever the number of rows.
            buckets = sorted(r[0] for r in incoming.select(_bucket(self.buckets)).distinct().collect())
            if buckets:
                # Few files a month, while Spark splits a month too large for one task.
                incoming.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(self.winners_path)
            return buckets
        finally:
            incoming.unpersist()

    def refresh_metrics(self, buckets: list) -> None:
        """Recompute and rewrite the metrics of every asset in ``buckets``."""
        if not buckets:
            return
        bucket = _bucket(self.buckets)
        prices = self.prices().filter(bucket.isin(buckets))
        fresh = build_metrics(prices).withColumn("bucket", _bucket(self.buckets))
        # One marker row per bucket makes sure a bucket whose rows all vanish
        # is still rewritten; readers drop the markers.
        markers = self.spark.createDataFrame([(b,) for b in buckets], "bucket int")
        for name, dtype in [(f.name, f.dataType) for f in schemas.METRICS.fields]:
            markers = markers.withColumn(name, F.lit(None).cast(dtype))
        fresh = fresh.unionByName(markers.select(*fresh.columns)).hint("rebalance", "bucket")
        fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.metrics_path)

    def commit(self, batch_ids) -> None:
        """Record a batch id, or several as a dict of id and content."""
        contents = {batch_ids: None} if isinstance(batch_ids, str) else dict(batch_ids)
        self.spark.createDataFrame(list(contents.items()), "batch_id string, content string").write.mode("append").parquet(
            self.commits_path
        )

    def apply(self, batch: DataFrame, batch_ids) -> None:
        """Upsert a batch, refresh the metrics it touches, then record its id(s).

        A stop before the record replays the batch on restart, which changes
        nothing because every step is idempotent.
        """
        self.refresh_metrics(self.upsert(batch))
        self.commit(batch_ids)
