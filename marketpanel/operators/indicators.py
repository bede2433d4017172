"""Technical indicators over the stored price table: Bollinger bands, RSI and MACD.

Bollinger bands are window aggregates.  RSI and MACD are recurrences: each value continues the one
of the day before, which no window frame expresses.  They are folded over one asset's days at a
time.  The windows and the fold share one shuffle by asset, and the fixed date span bounds what a
task holds of an asset.  Days count as rows; gaps between dates don't matter.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.operators.metrics import by_asset

INDICATORS = (
    "crypto_id string, date date, price_usd double, bollinger_middle double, bollinger_upper double, "
    "bollinger_lower double, rsi_14 double, macd double, macd_signal double, macd_histogram double"
)


def moving_average(values: pd.Series, span: int) -> pd.Series:
    """Exponential average that starts at the first value and moves 2 / (span + 1) of the way to each next one."""
    return values.ewm(span=span, adjust=False).mean()


def relative_strength(prices: pd.Series, rows: int = 14) -> pd.Series:
    """Wilder's RSI: the share of rises in the averaged rises and falls, in percent.

    The first averages are plain means of ``rows`` changes; each later change weighs 1 / ``rows``.
    NaN before that, and where the price has not moved at all.
    """
    change = prices.diff()
    averages = []
    for part in (change.clip(lower=0), -change.clip(upper=0)):
        start = pd.Series([part.iloc[1 : rows + 1].mean()], part.index[rows : rows + 1])
        averages.append(pd.concat([start, part.iloc[rows + 1 :]]).ewm(alpha=1 / rows, adjust=False).mean())
    rises, falls = averages
    return (100 * rises / (rises + falls).where(lambda total: total > 0)).reindex(prices.index)


def _with_recurrences(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("date", ignore_index=True)
    price = days["price_usd"]
    days["rsi_14"] = relative_strength(price) if len(days) > 14 else float("nan")
    days["macd"] = moving_average(price, 12) - moving_average(price, 26)
    days["macd_signal"] = moving_average(days["macd"], 9)
    days["macd_histogram"] = days["macd"] - days["macd_signal"]
    return days


def technical_indicators(prices: DataFrame, rows: int = 20, width: float = 2.0) -> DataFrame:
    """Every price row with its Bollinger bands, 14-row RSI and MACD.

    The bands lie ``width`` population deviations around the mean of the latest ``rows`` prices and
    are NULL until there are that many.
    """
    frame = by_asset().rowsBetween(1 - rows, Window.currentRow)
    full = F.count("price_usd").over(frame) == rows
    middle, deviation = F.avg("price_usd").over(frame), F.stddev_pop("price_usd").over(frame)
    bands = prices.select(
        "crypto_id", "date", "price_usd",
        F.when(full, middle).alias("bollinger_middle"),
        F.when(full, middle + width * deviation).alias("bollinger_upper"),
        F.when(full, middle - width * deviation).alias("bollinger_lower"),
    )
    found = bands.groupBy("crypto_id").applyInPandas(_with_recurrences, INDICATORS)
    # Pandas has no missing value of its own for numbers; prices are never NaN here.
    return found.select("crypto_id", "date", "price_usd", *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in found.columns[3:]])
