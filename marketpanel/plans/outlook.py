"""Jobs that read trends out of the price history: technical indicators and volatility forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators import forecast, indicators
from marketpanel.plans.inputs import landed, latest_stored_day, prices
from marketpanel.session import new_run_dir


def technical_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Bollinger bands, RSI and MACD of every stored asset-day."""
    return indicators.technical_indicators(prices(landed(spark, folder)))


def volatility_forecast(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    """Forecasts of each asset's volatility over its next seven quoted days, for the latest ``days``.

    The model learns from what was known before those days, so the result also tests it.  The
    history is written to the shared folder once and serves both learning and forecasting.
    """
    t = landed(spark, folder)
    place = new_run_dir(spark, "volatility-history")
    forecast.volatility_history(prices(t)).write.parquet(place)
    latest = latest_stored_day(t.raw_prices) or dt.date.today()
    return forecast.forecast_volatility(spark.read.parquet(place), latest - dt.timedelta(days))
