"""Load jobs: full refresh, stored-table writes, merges and incremental loads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel import schemas
from marketpanel.operators import cleaning as Cl
from marketpanel.operators import merge as Mg
from marketpanel.operators import quality as Q
from marketpanel.operators.metrics import build_metrics
from marketpanel.plans.inputs import landed
from marketpanel.plans.sql_common import METRICS, PRICES
from marketpanel.session import new_run_dir
from marketpanel.sources import files
from marketpanel.streaming.daily import DailyTables
from marketpanel.streaming.ingest import stream_prices
from marketpanel.streaming.store import PriceStore


@dataclass
class LoadedTables:
    """Where a load stored its tables and reports."""

    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def read(self, spark: SparkSession, name: str, schema=None) -> DataFrame:
        df = spark.read.parquet(self.path(name))
        return df.select(*schema.names) if schema is not None else df


def load_tables(snapshots: DataFrame, raw: DataFrame, folder: str) -> LoadedTables:
    """Full refresh of the stored tables from the landed snapshots and history.

    Steps, each an overwrite, so a rerun or a restart after a stop gives the
    same tables:

    1. the winners of every asset-day (NaN as NULL, largest ``seq``) are
       written once to a staging table, which cuts the lineage so that the
       deduplication shuffle runs a single time;
    2. ``prices`` (winners with a price) and ``quarantine/prices`` (NULL-price
       winners) are written from it, ``assets`` and ``quarantine/assets`` from
       the snapshots, each row stamped with ``created_at``;
    3. ``metrics`` is built from the stored prices;
    4. the reports ``reports/orphans``, ``reports/table_counts`` and
       ``reports/date_coverage`` are written from the stored tables.
    """
    spark = raw.sparkSession
    out = LoadedTables(folder.rstrip("/"))
    Cl.latest_quotes(raw).write.mode("overwrite").parquet(out.path("staging/winners"))
    winners = out.read(spark, "staging/winners", schemas.RAW_PRICES)

    files.write_table(Cl.asset_table(snapshots), out.path("assets"), sort_by=("crypto_id",))
    files.write_table(Cl.asset_quarantine(snapshots), out.path("quarantine/assets"), sort_by=())
    files.write_table(Cl.to_price_table(winners), out.path("prices"))
    files.write_table(
        winners.filter(F.col("price").isNull()).withColumn("reason", F.lit("null_price")),
        out.path("quarantine/prices"),
    )
    assets = out.read(spark, "assets", schemas.ASSETS)
    prices = out.read(spark, "prices", schemas.PRICES)
    files.write_table(build_metrics(prices), out.path("metrics"))
    metrics = out.read(spark, "metrics", schemas.METRICS)

    prices.join(assets.select("crypto_id"), "crypto_id", "left_anti").write.mode("overwrite").parquet(
        out.path("reports/orphans")
    )
    Q.table_counts(assets, prices, metrics).write.mode("overwrite").parquet(out.path("reports/table_counts"))
    Q.date_coverage(prices).write.mode("overwrite").parquet(out.path("reports/date_coverage"))
    return out


def load_market_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the full refresh and return the stored price table."""
    t = landed(spark, folder)
    stored = load_tables(t.coin_snapshots, t.raw_prices, out or new_run_dir(spark, "load"))
    return stored.read(spark, "prices", schemas.PRICES)


LOAD_MARKET_TABLES_SQL = f"""WITH {PRICES}
SELECT * FROM P"""


def write_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the three tables as a full refresh; return the price table with ``created_at``."""
    t = landed(spark, folder)
    stored = load_tables(t.coin_snapshots, t.raw_prices, out or new_run_dir(spark, "tables"))
    return stored.read(spark, "prices").select(*schemas.PRICES.names, "created_at")




def verify_load(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the three tables a load stores, and the date range, in one row."""
    t = landed(spark, folder)
    prices = Cl.price_table(t.raw_prices)
    return Q.verify_load(Cl.asset_table(t.coin_snapshots), prices)


VERIFY_LOAD_SQL = f"""WITH {METRICS},
ids AS (SELECT id FROM coin_snapshots GROUP BY id
        HAVING count(*) = 1 AND count(symbol) = 1 AND count(name) = 1 AND id IS NOT NULL)
SELECT (SELECT count(*) FROM ids) AS assets_count,
       (SELECT count(*) FROM P) AS prices_count,
       (SELECT count(*) FROM M) AS metrics_count,
       (SELECT min(date) FROM P) AS min_date,
       (SELECT max(date) FROM P) AS max_date"""


def upsert_coins(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the snapshots into the asset table and store it with its reports.

    Writes ``coins/`` (the merged table), ``reports/repeated_ids`` and
    ``reports/new_ids`` under ``out``; returns the merged table read back.
    """
    t = landed(spark, folder)
    out = (out or new_run_dir(spark, "coins")).rstrip("/")
    coins, snaps = t.coins, t.coin_snapshots
    Mg.repeated_snapshot_ids(snaps).write.mode("overwrite").parquet(f"{out}/reports/repeated_ids")
    Mg.new_coin_ids(coins, snaps).write.mode("overwrite").parquet(f"{out}/reports/new_ids")
    Mg.upsert_coins(coins, snaps).write.mode("overwrite").parquet(f"{out}/coins")
    return spark.read.parquet(f"{out}/coins").select("crypto_id", "symbol", "name")


UPSERT_COINS_SQL = """WITH upd AS (
  SELECT id AS crypto_id, any_value(symbol) AS symbol, any_value(name) AS name
  FROM coin_snapshots GROUP BY id
  HAVING count(*) = 1 AND count(symbol) = 1 AND count(name) = 1 AND id IS NOT NULL
)
SELECT coalesce(u.crypto_id, c.crypto_id) AS crypto_id,
       coalesce(u.symbol, c.symbol) AS symbol,
       coalesce(u.name, c.name) AS name
FROM coins c FULL OUTER JOIN upd u ON u.crypto_id = c.crypto_id"""


def incremental_price_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply the landed history one landing day after another; return the price table after the last.

    ``DailyTables(spark, out)`` gives the price and metrics tables after any of the days.  Running
    the job again applies only what has landed since.
    """
    t = landed(spark, folder)
    tables = DailyTables(spark, out or new_run_dir(spark, "incremental"))
    tables.apply(t.raw_prices)
    return tables.prices()


INCREMENTAL_PRICE_LOAD_SQL = LOAD_MARKET_TABLES_SQL


def _stream_store(spark: SparkSession, folder: str, out: str | None) -> PriceStore:
    out = (out or new_run_dir(spark, "stream")).rstrip("/")
    store = PriceStore(spark, f"{out}/store")
    # The landed history is either one file among the folder's tables or a
    # directory of files; a stream reads a directory, so pick the right one.
    history = f"{folder.rstrip('/')}/raw_prices.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(history)
    if hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory():
        return stream_prices(spark, history, store, f"{out}/checkpoint")
    return stream_prices(spark, folder.rstrip("/"), store, f"{out}/checkpoint", path_glob="raw_prices.parquet")


def stream_price_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the landed history into a price store; return the stored price table."""
    landed(spark, folder)
    return _stream_store(spark, folder, out).prices()


STREAM_PRICE_INGEST_SQL = LOAD_MARKET_TABLES_SQL


def stream_metrics_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the landed history and keep the metrics current; return the metrics table."""
    landed(spark, folder)
    return _stream_store(spark, folder, out).metrics()


STREAM_METRICS_REFRESH_SQL = f"""WITH {METRICS}
SELECT * FROM M"""
