"""Metric semantics against hand-computed values and a pandas model."""

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketpanel.functions import week_label
from marketpanel.operators import metrics as M
from tests.helpers import day, prices_df, series


def _by_date(df, col):
    return [r[col] for r in df.orderBy("date").collect()]


def test_week_label_matches_monday_weeks(spark):
    import datetime as dt

    start = dt.date(1995, 1, 1)
    n = (dt.date(2031, 1, 1) - start).days
    df = spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    got = {r["d"]: r["w"] for r in df.select("d", week_label("d").alias("w")).collect()}
    assert got[dt.date(2024, 12, 30)] == "2024-W53"
    assert got[dt.date(2025, 1, 1)] == "2025-W00"
    assert got[dt.date(2025, 1, 6)] == "2025-W01"
    assert all(w == d.strftime("%Y-W%W") for d, w in got.items())


def test_rolling_volatility_needs_full_frames(spark):
    rng = random.Random(7)
    prices = [100 + rng.uniform(-5, 5) for _ in range(40)]
    rows = [("a", day(i * 2 if i % 5 else i * 2 + 1), p, None, None) for i, p in enumerate(prices)]
    df = prices_df(spark, rows)
    v7 = _by_date(M.volatility_7d(df), "volatility_7d")
    v30 = _by_date(M.volatility_30d(df), "volatility_30d")
    assert all(v is None for v in v7[:7]) and v7[7] is not None
    assert all(v is None for v in v30[:30]) and v30[30] is not None
    # pandas: row-counted rolling deviation of percent changes
    s = pd.Series(prices)
    ret = s.pct_change() * 100
    for got, want in zip(v7, ret.rolling(7).std()):
        assert (got is None and math.isnan(want)) or got == pytest.approx(want, rel=1e-9)
    for got, want in zip(v30, ret.rolling(30).std()):
        assert (got is None and math.isnan(want)) or got == pytest.approx(want, rel=1e-9)


def test_zero_price_gives_null_return_and_drops_the_next_row(spark):
    rows = series("a", [10, 0, 5] + [5 + i for i in range(10)])
    df = prices_df(spark, rows)
    r = _by_date(M.daily_return(df), "daily_return")
    assert r[0] is None and r[1] == pytest.approx(-100.0) and r[2] is None
    v7 = _by_date(M.volatility_7d(df), "volatility_7d")
    assert all(v is None for v in v7[:9]) and v7[9] is not None
    kept = [row["date"] for row in M.build_metrics(df).collect()]
    assert day(0) not in kept and day(2) not in kept and day(1) in kept


def test_constant_price_has_zero_volatility(spark):
    df = prices_df(spark, series("a", [1.0] * 35))
    assert _by_date(M.volatility_30d(df), "volatility_30d")[30:] == [0.0] * 5


def test_volume_change_carries_missing_volumes_forward(spark):
    rows = [("a", day(0), 1.0, None, 10.0), ("a", day(1), 1.0, None, None), ("a", day(2), 1.0, None, 20.0)]
    df = prices_df(spark, rows)
    assert _by_date(M.volume_change(df), "volume_change_24h") == [None, 0.0, 100.0]
    assert _by_date(M.volume_change(df, fill=False), "volume_change_24h") == [None, None, None]


def test_volume_change_of_zero_volume_is_null(spark):
    rows = [("a", day(0), 1.0, None, 0.0), ("a", day(1), 1.0, None, 5.0)]
    assert _by_date(M.volume_change(prices_df(spark, rows)), "volume_change_24h") == [None, None]


def test_build_metrics_matches_pandas_on_gapped_series(spark):
    rng = random.Random(11)
    rows, frames = [], []
    for asset in ("a", "b", "c"):
        d, ps, vs, ds = 0, [], [], []
        for _ in range(80):
            d += rng.choice([1, 1, 1, 2, 5])
            ps.append(rng.uniform(1, 100))
            vs.append(None if rng.random() < 0.1 else rng.uniform(1, 1e6))
            ds.append(day(d))
        rows += [(asset, x, p, None, v) for x, p, v in zip(ds, ps, vs)]
        f = pd.DataFrame({"date": ds, "p": ps, "v": pd.Series(vs, dtype="float64")})
        f["ret"] = f["p"].pct_change() * 100
        f["v7"] = f["ret"].rolling(7).std()
        f["v30"] = f["ret"].rolling(30).std()
        f["vc"] = f["v"].ffill().pct_change(fill_method=None) * 100
        f["asset"] = asset
        frames.append(f.iloc[1:])
    want = pd.concat(frames)
    got = {(r["crypto_id"], r["date"]): r for r in M.build_metrics(prices_df(spark, rows)).collect()}
    assert len(got) == len(want)
    for _, w in want.iterrows():
        g = got[(w["asset"], w["date"])]
        for col, ours in (("ret", "daily_return"), ("v7", "volatility_7d"), ("v30", "volatility_30d"), ("vc", "volume_change_24h")):
            if math.isnan(w[col]):
                assert g[ours] is None, (col, w["date"])
            else:
                assert g[ours] == pytest.approx(w[col], rel=1e-9, abs=1e-12), (col, w["date"])
        assert g["market_cap_rank"] is None


def test_metrics_market_cap_rank_is_a_typed_null(spark):
    m = M.build_metrics(prices_df(spark, series("a", [1, 2, 3])))
    assert dict(m.dtypes)["market_cap_rank"] == "int"
