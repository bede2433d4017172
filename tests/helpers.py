"""Small hand-built inputs for the edge-case tests."""

from __future__ import annotations

import datetime as dt

from marketpanel import schemas

D0 = dt.date(2025, 1, 1)


def day(n: int) -> dt.date:
    return D0 + dt.timedelta(days=n)


def prices_df(spark, rows):
    """rows: (crypto_id, date, price_usd, market_cap, total_volume)."""
    return spark.createDataFrame(rows, schemas.PRICES)


def assets_df(spark, rows):
    """rows: (crypto_id, symbol, name)."""
    return spark.createDataFrame(rows, schemas.ASSETS)


def raw_df(spark, rows):
    """rows: (crypto_id, date, price, market_cap, volume, landed_at, seq)."""
    return spark.createDataFrame(rows, schemas.RAW_PRICES)


def series(crypto_id, prices, start=0, step=1, cap=1e9, volume=1e6):
    return [(crypto_id, day(start + i * step), float(p), cap, volume) for i, p in enumerate(prices)]
