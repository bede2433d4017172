"""Whole runs that store many tables as one version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.operators import analytics as A
from marketpanel.operators import collection as Col
from marketpanel.operators import correlation as C
from marketpanel.operators import gaps
from marketpanel.operators import reports as R
from marketpanel.operators.metrics import build_metrics
from marketpanel.plans.collection import CHART_POINTS
from marketpanel.plans.inputs import landed, prices
from marketpanel.plans.sql_common import PRICES
from marketpanel.session import new_run_dir
from marketpanel.sources.payloads import parse_asset_payloads, parse_chart_payloads, parsed_assets, parsed_charts, rejected_payloads
from marketpanel.sources.versions import Version, VersionedTables


def write_datasets(run: Version, assets: DataFrame, prices: DataFrame, metrics: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Store the three summary reports and six chart datasets; returns (dataset, row_count)."""
    tracked = prices.join(F.broadcast(watchlist.select("crypto_id").distinct()), "crypto_id", "left_semi")
    datasets = {
        "performance_summary": lambda: R.performance_summary(assets, prices),
        "volatility_summary": lambda: R.volatility_summary(assets, metrics),
        "dominance_summary": lambda: R.dominance_summary(assets, prices),
        "price_index": lambda: R.price_index(assets, prices),
        "volatility_ranking": lambda: R.volatility_ranking(assets, metrics),
        "return_correlation": lambda: C.return_correlation(watchlist, assets, tracked),
        "dominance_breakdown": lambda: R.dominance_breakdown(assets, prices),
        "performance_comparison": lambda: R.performance_comparison(assets, prices),
        "volume_series": lambda: R.volume_series(assets, prices),
    }
    counts = [(name, run.write(name, dataset()).count()) for name, dataset in datasets.items()]
    return run.store.spark.createDataFrame(counts, "dataset string, row_count long")


def analysis_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Produce all reports and chart datasets from one state of the history; returns their row counts.

    ``out`` holds one version per run, read with ``VersionedTables(spark, out).read(name)``.  If a
    dataset fails, so does the run, and readers keep the version before it.
    """
    t = landed(spark, folder)
    with VersionedTables(spark, out or new_run_dir(spark, "analysis")).next() as run:
        table = run.write("prices", prices(t))
        metrics = run.write("metrics", build_metrics(table))
        return write_datasets(run, t.coins, table, metrics, t.watchlist)


def backfill_prices(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fill days missing from the price table with landed history responses; returns the completed table.

    ``out`` holds one version per run of the tables ``prices``, whose rows say whether they were
    ``backfilled``, and ``metrics``.  If it has an earlier version, only the metrics of assets with a
    new, changed or removed day are computed anew.
    """
    t = landed(spark, folder)
    store = VersionedTables(spark, out or new_run_dir(spark, "backfill"))
    before = store.latest()
    with store.next() as run:
        own = run.write("landed_prices", prices(t))
        added = gaps.missing_days(own, parse_chart_payloads(t.chart_payloads, keep=("fetched_at",)))
        table = run.write("prices", own.withColumn("backfilled", F.lit(False)).unionByName(added.withColumn("backfilled", F.lit(True))))
        new = table.drop("backfilled")
        if before is None:
            run.write("metrics", build_metrics(new))
        else:
            old = before.read("prices").drop("backfilled")
            changed = new.exceptAll(old).unionByName(old.exceptAll(new))
            run.write("metrics", gaps.metrics_after(before.read("metrics"), new, changed))
    return table


BACKFILL_PRICES_SQL = f"""WITH {PRICES}, {CHART_POINTS},
found AS (
  SELECT crypto_id, date, price, market_cap, volume FROM points
  WHERE price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY crypto_id, date ORDER BY fetched_at DESC, payload_id DESC, seq DESC) = 1
)
SELECT *, false AS backfilled FROM P
UNION ALL
SELECT *, true FROM found WHERE (crypto_id, date) NOT IN (SELECT (crypto_id, date) FROM P)"""


def market_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Turn the landed responses into stored tables, reports and chart datasets; returns the analysis view.

    The responses are the only source.  ``out`` gets one version per run with the raw
    ``snapshots`` and ``history``, the ``manifest`` and the ``rejected`` responses, the tables
    ``assets``, ``prices`` and ``metrics``, and the nine datasets of :func:`analysis_run`.
    """
    t = landed(spark, folder)
    with VersionedTables(spark, out or new_run_dir(spark, "refresh")).next() as run:
        details, charts = parsed_assets(t.coin_payloads), parsed_charts(t.chart_payloads)
        snapshots = run.write("snapshots", parse_asset_payloads(details, keep=("fetched_at",)))
        history = run.write("history", parse_chart_payloads(charts, keep=("fetched_at",)))
        run.write("rejected", rejected_payloads(details, charts))
        fetched = Col.last_fetch_time(t.coin_payloads, t.chart_payloads, t.watchlist)
        run.write("manifest", Col.collection_manifest(t.coin_payloads, t.chart_payloads, t.watchlist, fetched))
        latest = F.max_by(F.struct("symbol", "name"), F.struct("fetched_at", "payload_id")).alias("row")
        assets = run.write("assets", snapshots.groupBy(F.col("id").alias("crypto_id")).agg(latest).select("crypto_id", "row.*"))
        table = run.write("prices", gaps.latest_points(history).where("price_usd is not null"))
        metrics = run.write("metrics", build_metrics(table))
        write_datasets(run, assets, table, metrics, t.watchlist)
    return A.price_analysis(assets, table, metrics, keep=("crypto_id",))
