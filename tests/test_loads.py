"""Full refresh, merges, incremental loads and streams agree with the batch definitions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketpanel import schemas
from marketpanel.operators import cleaning as Cl
from marketpanel.operators import merge as Mg
from marketpanel.operators.metrics import build_metrics
from marketpanel.plans.inputs import latest_stored_day
from marketpanel.plans.load import load_tables
from marketpanel.session import shared_dir
from marketpanel.sources.landed import read_landed
from marketpanel.streaming.ingest import incremental_price_load, landed_day, pending_batches, stream_prices
from marketpanel.streaming.store import PriceStore
from tests.helpers import day, raw_df

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_nan(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def _nan(v):
    return "NaN" if isinstance(v, float) and v != v else v


def _late_raw(spark):
    """A small history with a correction landing weeks later, a NULL-price latest quote, a copy and NaN."""
    h = dt.timedelta(hours=1)
    rows = [
        ("a", day(0), 1.0, 10.0, 5.0, T0, 1),
        ("a", day(1), 2.0, 10.0, float("nan"), T0 + 25 * h, 2),
        ("a", day(2), 3.0, 10.0, 5.0, T0 + 49 * h, 3),
        ("a", day(1), 2.5, 10.0, 6.0, T0 + 30 * 24 * h, 9),  # late correction
        ("a", day(2), None, 10.0, 5.0, T0 + 31 * 24 * h, 10),  # newest quote has no price
        ("a", day(2), 3.5, 10.0, 5.0, T0 + 32 * 24 * h, 4),  # late arrival of an older quote
        ("b", day(0), 7.0, None, None, T0, 5),
        ("b", day(0), 7.0, None, None, T0, 5),  # exact re-delivery
        ("b", day(1), 8.0, None, None, T0 + 26 * h, 6),
    ]
    return raw_df(spark, rows)


def test_price_table_keeps_latest_and_quarantines_null_prices(spark):
    raw = _late_raw(spark)
    p = {(r["crypto_id"], r["date"]): r for r in Cl.price_table(raw).collect()}
    assert set(p) == {("a", day(0)), ("a", day(1)), ("b", day(0)), ("b", day(1))}
    assert p[("a", day(1))]["price_usd"] == 2.5
    assert [r["date"] for r in Cl.price_quarantine(raw).collect()] == [day(2)]


def test_dedupe_is_idempotent_and_independent_of_partitioning(spark, data_dir):
    raw = read_landed(spark, f"{data_dir}/odd", "raw_prices")
    once = Cl.dedupe_prices(raw)
    assert _rows(Cl.dedupe_prices(once)) == _rows(once)
    assert _rows(Cl.dedupe_prices(raw.repartition(1))) == _rows(Cl.dedupe_prices(raw.repartition(13, "seq")))
    assert once.count() == raw.select("crypto_id", "date").distinct().count()


def test_asset_table_skips_repeated_ids_and_missing_labels(spark):
    snaps = spark.createDataFrame(
        [("a", "A", "Alpha", 1, 1.0, 1.0, 1.0), ("a", "A2", "Alpha", 2, 1.0, 1.0, 1.0),
         ("b", None, "Beta", 3, 1.0, 1.0, 1.0), ("c", "C", " Gamma ", None, None, None, None)],
        schemas.COIN_SNAPSHOTS,
    )
    assert _rows(Cl.asset_table(snaps)) == [("c", "C", " Gamma ")]
    reasons = {(r["id"], r["reason"]) for r in Cl.asset_quarantine(snaps).collect()}
    assert reasons == {("a", "duplicate_id"), ("b", "null_symbol")}


def test_upsert_coins(spark):
    coins = spark.createDataFrame(
        [("a", "A", "Alpha", T0), ("b", "B", "Beta", T0), ("k", "K", "Kept", T0)], schemas.COINS
    )
    snaps = spark.createDataFrame(
        [("a", "A", "alpha ", 1, 1.0, 1.0, 1.0), ("b", "X", "Beta", 1, 1.0, 1.0, 1.0),
         ("b", "Y", "Beta", 1, 1.0, 1.0, 1.0), ("n", "N", "New", 1, 1.0, 1.0, 1.0)],
        schemas.COIN_SNAPSHOTS,
    )
    merged = Mg.upsert_coins(coins, snaps)
    assert _rows(merged, ["crypto_id", "symbol", "name"]) == [
        ("a", "A", "alpha "), ("b", "B", "Beta"), ("k", "K", "Kept"), ("n", "N", "New")
    ]
    kept = merged.filter(F.col("crypto_id") == "k").first()["created_at"]
    assert kept == T0.replace(tzinfo=None)
    changed = merged.filter(F.col("crypto_id") == "a").first()["created_at"]
    assert changed > T0.replace(tzinfo=None)
    assert _rows(Mg.repeated_snapshot_ids(snaps)) == [("b", 2)]
    assert [r["crypto_id"] for r in Mg.new_coin_ids(coins, snaps).collect()] == ["n"]


def test_full_refresh_is_repeatable(spark, data_dir, scratch):
    t = f"{data_dir}/odd"
    snaps, raw = read_landed(spark, t, "coin_snapshots"), read_landed(spark, t, "raw_prices")
    first = load_tables(snaps, raw, scratch)
    before = {n: _rows(first.read(spark, n).drop("created_at")) for n in ("assets", "prices", "metrics")}
    again = load_tables(snaps, raw, scratch)
    after = {n: _rows(again.read(spark, n).drop("created_at")) for n in ("assets", "prices", "metrics")}
    assert before == after
    assert before["prices"] == _rows(Cl.price_table(raw))
    stamped = first.read(spark, "prices")
    assert stamped.filter(F.col("created_at").isNull()).count() == 0


def test_incremental_load_per_day_equals_batch_and_resumes(spark, scratch):
    raw = _late_raw(spark)
    store = PriceStore(spark, scratch, buckets=4)
    days = sorted(r["d"] for r in raw.select(landed_day().alias("d")).distinct().collect())
    # stop after the first two days, then resume
    incremental_price_load(raw.filter(landed_day() <= days[1]), store)
    assert store.committed() == {d.isoformat() for d in days[:2]}
    incremental_price_load(raw, store)
    assert store.committed() == {d.isoformat() for d in days}
    want = Cl.price_table(raw)
    assert _rows(store.prices()) == _rows(want)
    assert _rows(store.metrics()) == _rows(build_metrics(want))
    # an exact re-delivery of every row changes nothing
    store.apply(raw, "replay")
    assert _rows(store.prices()) == _rows(want)


def test_rows_that_land_later_on_a_loaded_day_are_applied(spark, scratch):
    morning, noon = (dt.datetime(2025, 1, 3, h, tzinfo=dt.timezone.utc) for h in (8, 12))
    first = [("a", day(0), 1.0, None, None, morning, 1)]
    later = [("a", day(0), 2.0, None, None, noon, 2), ("b", day(0), 5.0, None, None, noon, 3)]
    store = PriceStore(spark, scratch, buckets=4)
    incremental_price_load(raw_df(spark, first), store)
    incremental_price_load(raw_df(spark, first + later), store)
    assert {r["crypto_id"]: r["price_usd"] for r in store.prices().collect()} == {"a": 2.0, "b": 5.0}
    assert not pending_batches(raw_df(spark, first + later), store)


def test_a_load_that_stops_inside_a_batch_is_completed_by_its_replay(spark, scratch, monkeypatch):
    raw, store = _late_raw(spark), PriceStore(spark, scratch, buckets=4)
    incremental_price_load(raw.filter(landed_day() <= day(0)), store)
    before = _rows(store.winners())

    def stop(buckets):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(store, "refresh_metrics", stop)
        with pytest.raises(KeyboardInterrupt):
            incremental_price_load(raw, store)
    assert set(before) <= set(_rows(store.winners()))
    incremental_price_load(raw, store)
    assert _rows(store.prices()) == _rows(Cl.price_table(raw))
    assert _rows(store.metrics()) == _rows(build_metrics(Cl.price_table(raw)))


def test_a_batch_adds_one_file_for_each_month(spark, scratch):
    rows = [(f"a{i}", day(n), 1.0, None, None, T0, 100 * i + n) for i in range(50) for n in range(90)]
    store = PriceStore(spark, scratch, buckets=4)
    store.apply(raw_df(spark, rows).repartition(8), "one")
    assert len(spark.read.parquet(store.winners_path).inputFiles()) <= 6


def test_latest_stored_day_skips_days_whose_winners_lack_a_price(spark):
    rows = [("a", day(0), 1.0, None, None, T0, 1), ("a", day(1), 2.0, None, None, T0, 2), ("a", day(1), None, None, None, T0, 3)]
    assert latest_stored_day(raw_df(spark, [*rows, ("a", day(2), float("nan"), None, None, T0, 4)])) == day(0)
    assert latest_stored_day(raw_df(spark, rows[2:])) is None


def test_storing_without_a_shared_folder_is_an_error():
    class Unset:  # a session in which the setting is missing
        conf = type("Conf", (), {"get": staticmethod(lambda key, default: default)})
        sparkContext = type("Context", (), {"getCheckpointDir": staticmethod(lambda: None)})

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(Unset)


def test_metrics_are_current_after_each_batch(spark, scratch):
    raw = _late_raw(spark)
    store = PriceStore(spark, scratch, buckets=4)
    days = sorted(r["d"] for r in raw.select(landed_day().alias("d")).distinct().collect())
    for d in days:
        store.apply(raw.filter(landed_day() == d), d.isoformat())
        seen = raw.filter(landed_day() <= d)
        assert _rows(store.metrics()) == _rows(build_metrics(Cl.price_table(seen)))


@pytest.mark.parametrize("order", ["seq", "reverse"])
def test_stream_ingest_any_order_and_restart(spark, scratch, order):
    raw = _late_raw(spark)
    rows = sorted(raw.collect(), key=lambda r: r["seq"], reverse=(order == "reverse"))
    src = f"{scratch}/landing"
    for i, r in enumerate(rows):
        spark.createDataFrame([r], schemas.RAW_PRICES).write.mode("append").parquet(src)
    store = PriceStore(spark, f"{scratch}/store", buckets=4)
    stream_prices(spark, src, store, f"{scratch}/ck", max_files_per_trigger=2)
    want = Cl.price_table(raw)
    assert _rows(store.prices()) == _rows(want)
    assert _rows(store.metrics()) == _rows(build_metrics(want))
    # a restart with nothing new leaves the tables unchanged; new files are picked up
    stream_prices(spark, src, store, f"{scratch}/ck", max_files_per_trigger=2)
    extra = raw_df(spark, [("b", day(1), 9.0, None, None, T0, 99)])
    extra.write.mode("append").parquet(src)
    stream_prices(spark, src, store, f"{scratch}/ck")
    want = Cl.price_table(raw.unionByName(extra))
    assert _rows(store.prices()) == _rows(want)
    assert _rows(store.metrics()) == _rows(build_metrics(want))


def test_continuous_stream_keeps_the_store_current(spark, scratch):
    raw = _late_raw(spark)
    src = f"{scratch}/landing"
    raw.write.mode("append").parquet(src)
    store = PriceStore(spark, f"{scratch}/store", buckets=4)
    query = stream_prices(spark, src, store, f"{scratch}/ck", processing_time="1 second")
    try:
        query.processAllAvailable()
        extra = raw_df(spark, [("c", day(3), 2.0, None, None, T0, 50)])
        extra.write.mode("append").parquet(src)
        query.processAllAvailable()
    finally:
        query.stop()
    assert _rows(store.prices()) == _rows(Cl.price_table(raw.unionByName(extra)))


def test_stream_jobs_read_a_history_directory(spark, data_dir, scratch):
    from marketpanel.plans.load import stream_price_ingest

    landed = f"{scratch}/landed"
    raw = read_landed(spark, f"{data_dir}/sf0.001", "raw_prices")
    raw.repartition(3).write.parquet(f"{landed}/raw_prices.parquet")
    got = stream_price_ingest(spark, landed, out=f"{scratch}/out")
    assert _rows(got) == _rows(Cl.price_table(raw))
