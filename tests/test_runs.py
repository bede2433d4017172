"""Whole runs: one version of many tables, gap filling, and the refresh from landed responses."""

import pytest
from pyspark.sql import functions as F

from marketpanel.operators.gaps import missing_days
from marketpanel.operators.metrics import build_metrics
from marketpanel.plans import analysis, runs
from marketpanel.sources.versions import VersionedTables
from tests.compare import diff, duck, rows_of_spark, rows_of_sql
from tests.helpers import day, prices_df, series

DATASETS = [
    "performance_summary", "volatility_summary", "dominance_summary", "price_index", "volatility_ranking",
    "return_correlation", "dominance_breakdown", "performance_comparison", "volume_series",
]


def test_readers_keep_the_last_whole_version(spark, scratch):
    store = VersionedTables(spark, scratch)
    assert store.latest() is None
    with pytest.raises(KeyError):
        store.read("a")
    with store.next() as first:
        first.write("a", spark.range(3))
        first.write("b", spark.range(4))
        assert store.latest() is None
    with pytest.raises(ZeroDivisionError), store.next() as failed:
        failed.write("a", spark.range(9))
        1 / 0
    assert store.read("a").count() == 3 and store.read("b").count() == 4
    with store.next() as second:
        second.write("a", spark.range(5))
    assert store.read("a").count() == 5 and store.versions()[0].read("b").count() == 4
    with pytest.raises(KeyError):
        store.read("b")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_analysis_run_stores_what_each_query_returns(spark, data_dir, scratch, folder):
    path = f"{data_dir}/{folder}"
    counts = {r["dataset"]: r["row_count"] for r in runs.analysis_run(spark, path, scratch).collect()}
    store = VersionedTables(spark, scratch)
    assert sorted(counts) == sorted(DATASETS)
    for name in DATASETS:
        stored = store.read(name)
        want = getattr(analysis, name)(spark, path)
        assert stored.columns == want.columns and stored.count() == counts[name]
        problem = diff(rows_of_spark(stored), rows_of_spark(want))
        assert problem is None, f"{name}: {problem}"


def test_a_failed_analysis_leaves_the_last_one(spark, data_dir, scratch, monkeypatch):
    path = f"{data_dir}/sf0.001"
    runs.analysis_run(spark, path, scratch)

    def fail(*_):
        raise RuntimeError("last dataset")

    monkeypatch.setattr(runs.R, "volume_series", fail)
    with pytest.raises(RuntimeError, match="last dataset"):
        runs.analysis_run(spark, path, scratch)
    store = VersionedTables(spark, scratch)
    assert len(store.versions()) == 1 and all(store.read(name).count() > 0 for name in DATASETS)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_backfill_adds_missing_days_once(spark, data_dir, scratch, folder):
    path = f"{data_dir}/{folder}"
    want = rows_of_sql(duck(path), runs.BACKFILL_PRICES_SQL)
    store = VersionedTables(spark, scratch)
    for _ in range(2):
        found = runs.backfill_prices(spark, path, scratch)
        problem = diff(rows_of_spark(found), want)
        assert problem is None, problem
        problem = diff(rows_of_spark(store.read("metrics")), rows_of_spark(build_metrics(found)))
        assert problem is None, problem


def test_missing_days_take_the_latest_response_with_a_price(spark):
    have = prices_df(spark, series("a", [1, 2], step=2))
    points = spark.createDataFrame(
        [
            (1, 0, "a", day(0), 9.0, 1.0, 1.0, 5), (1, 1, "a", day(1), 5.0, 1.0, 1.0, 5), (2, 1, "a", day(1), 6.0, float("nan"), None, 5),
            (3, 0, "a", day(1), float("nan"), 1.0, 1.0, 9), (3, 1, "a", day(3), None, 1.0, 1.0, 9), (1, 0, "new", day(0), 0.0, None, 2.0, 1),
        ],
        "payload_id long, seq int, crypto_id string, date date, price double, market_cap double, volume double, fetched_at int",
    )
    found = sorted(tuple(r) for r in missing_days(have, points).collect())
    assert found == [("a", day(1), 6.0, None, None), ("new", day(0), 0.0, None, 2.0)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_from_responses(spark, data_dir, scratch, folder):
    path = f"{data_dir}/{folder}"
    found = runs.market_refresh(spark, path, scratch)
    store = VersionedTables(spark, scratch)
    prices, assets = store.read("prices"), store.read("assets")
    assert found.count() == prices.join(assets, "crypto_id").count() > 0
    assert prices.count() == prices.select("crypto_id", "date").distinct().count()
    # The latest response of an asset decides each of its days.
    history = store.read("history")
    last = history.join(history.groupBy("crypto_id").agg(F.max(F.struct("fetched_at", "payload_id")).alias("m")), "crypto_id").where("payload_id = m.payload_id")
    days = last.groupBy("crypto_id", "date").agg(F.max_by("price", "seq").alias("price")).where("price is not null and not isnan(price)")
    assert days.join(prices, ["crypto_id", "date"]).where("price = price_usd").count() == days.count()
    assert {"snapshots", "history", "rejected", "manifest", "metrics", *DATASETS} <= set(store.latest().tables)
    again = runs.market_refresh(spark, path, scratch)
    assert diff(rows_of_spark(found), rows_of_spark(again)) is None
