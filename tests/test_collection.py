"""Payload parsing, collection runs and CSV round trips."""

import datetime as dt
import json

from pyspark.sql import functions as F

from marketpanel import schemas
from marketpanel.operators import collection as Col
from marketpanel.sources import files
from tests.helpers import day, raw_df

T0 = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)


def _asset(**over):
    # made-up asset-detail response for the test
    body = {
        "id": "kobali-network", "symbol": "kbn", "name": " Kobali Network", "market_cap_rank": 7,
        "description": {"en": "text"},
        "market_data": {"current_price": {"usd": 1.5, "eur": 1.4}, "market_cap": {"usd": 1e9},
                        "total_volume": {"usd": None}},
    }
    body.update(over)
    return json.dumps(body)


def _chart(n=3, caps=None):
    # made-up daily-history response for the test
    ms = [int(dt.datetime(2025, 2, 1 + i, tzinfo=dt.timezone.utc).timestamp() * 1000) for i in range(n)]
    return json.dumps({
        "prices": [[t, 10.0 + i] for i, t in enumerate(ms)],
        "market_caps": caps if caps is not None else [[t, None if i == 1 else 1e9] for i, t in enumerate(ms)],
        "total_volumes": [[t, 5.0] for t in ms],
    })


def test_combine_batches_extends_the_arrival_order(spark):
    raw = raw_df(spark, [("a", day(0), 1.0, None, None, T0, 100), ("a", day(0), 1.0, None, None, T0, 100)])
    later = T0 + dt.timedelta(days=1)
    charts = spark.createDataFrame(
        [(9, "b", later, 200, 90, _chart(2)), (3, "c", later, 200, 90, _chart(2)), (1, "d", T0, 200, 90, _chart(2))],
        schemas.CHART_PAYLOADS,
    )
    out = Col.combine_batches(raw, charts)
    assert out.count() == 2 + 6
    new = out.filter(F.col("seq") > 100).orderBy("seq").collect()
    assert [(r["crypto_id"]) for r in new] == ["d", "d", "c", "c", "b", "b"]
    assert len({r["seq"] for r in new}) == 6
    assert new[0]["landed_at"] == T0.replace(tzinfo=None) and new[-1]["landed_at"] == later.replace(tzinfo=None)


def test_select_watchlist_depth_is_per_id(spark):
    raw = raw_df(spark, [(i, day(d), 1.0, None, None, T0, d) for i in ("a", "b", "z") for d in range(100)])
    watch = spark.createDataFrame([("a", 90), ("b", 10), ("ghost", 90)], schemas.WATCHLIST)
    got = Col.select_watchlist(raw, watch, as_of=day(99)).groupBy("crypto_id").count().collect()
    assert {r["crypto_id"]: r["count"] for r in got} == {"a": 90, "b": 10}


def test_manifest_counts(spark):
    assets = spark.createDataFrame(
        [(1, "a", T0, 200, _asset(id="a")), (2, "a", T0, 200, _asset(id="a")), (3, "b", T0, 500, None)],
        schemas.COIN_PAYLOADS,
    )
    charts = spark.createDataFrame([(1, "a", T0, 200, 90, _chart(4)), (2, "zz", T0, 200, 90, _chart(4))], schemas.CHART_PAYLOADS)
    watch = spark.createDataFrame([("b", 90), ("a", 90), ("c", 90)], schemas.WATCHLIST)
    m = Col.collection_manifest(assets, charts, watch, "2025-03-01T12:00:00+00:00").first()
    assert (m["cryptos_count"], m["days_of_history"], m["data_points"], m["cryptos"]) == (1, 90, 4, ["a", "b", "c"])


def test_csv_round_trip_keeps_text_and_skips_empty_writes(spark, scratch):
    # made-up rows with awkward text for the test
    snaps = spark.createDataFrame(
        [("x", "X", ' Comma, "quoted" Ñame ', 1, 1.0, float("nan"), None)], schemas.COIN_SNAPSHOTS
    )
    raw = raw_df(spark, [("a b", day(0), float("nan"), None, 2.5, T0, 1), ("a b", day(0), 3.0, 1.0, None, T0, 1)])
    assert files.write_raw_csv(raw, snaps, scratch) == {"history": True, "snapshots": True}
    back = files.read_history_csv(spark, f"{scratch}/history").orderBy("price").collect()
    assert [tuple(r) for r in back] == [("a b", day(0), None, None, 2.5, 1), ("a b", day(0), 3.0, 1.0, None, 1)]
    assert files.read_assets(spark, f"{scratch}/snapshots").first()["name"] == ' Comma, "quoted" Ñame '
    empty = raw.limit(0)
    assert files.write_raw_csv(empty, snaps.limit(0), scratch) == {"history": False, "snapshots": False}
    assert files.read_history_csv(spark, f"{scratch}/history").count() == 2


def test_history_without_seq_takes_the_file_order(spark, scratch):
    # made-up history files in the shape of a plain export without an arrival column
    first = "crypto_id,date,price,market_cap,volume\na,2025-01-01,1.0,,\na,2025-01-01,2.0,,\n"
    second = "crypto_id,date,price,market_cap,volume\na,2025-01-01,3.0,,\nb,2025-01-02,4.0,,\n"
    import os

    os.makedirs(f"{scratch}/plain")
    for name, text in (("part-00000.csv", first), ("part-00001.csv", second)):
        with open(f"{scratch}/plain/{name}", "w") as fh:
            fh.write(text)
    rows = files.read_prices(spark, f"{scratch}/plain", arrival="file").orderBy("seq").collect()
    assert [r["price_usd"] for r in rows] == [1.0, 2.0, 3.0, 4.0]
    assert len({r["seq"] for r in rows}) == 4
    latest = {(r["crypto_id"], r["date"]): r["price_usd"] for r in rows}
    assert latest[("a", dt.date(2025, 1, 1))] == 3.0


def test_names_survive_csv(spark, scratch):
    names = ["", " two\nlines ", 'a "quote", comma', "\\N-like", None]
    rows = [(str(i), "S", name, None, None, None, None) for i, name in enumerate(names)]
    files.write_csv(spark.createDataFrame(rows, schemas.COIN_SNAPSHOTS), f"{scratch}/snapshots")
    assert {r["crypto_id"]: r["name"] for r in files.read_assets(spark, f"{scratch}/snapshots").collect()} == {str(i): n for i, n in enumerate(names)}
