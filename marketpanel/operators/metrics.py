"""Per-asset time-series metrics over the stored price table.

All metrics share one window, partitioned by asset and ordered by date, so
the whole metrics table is one shuffle and one sort.  A window partition
holds one asset's deduplicated days, which the fixed date span bounds; the
raw tick feeds have already collapsed in the deduplication.

Rolling windows count rows, not calendar days, and must be full: a 7-row
deviation first appears on an asset's 8th price.  Division by a zero price
or volume gives NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions import full_window_stddev, pct_change

def by_asset():
    """The one window all metrics share: one asset's rows in date order."""
    return Window.partitionBy("crypto_id").orderBy("date")


def with_daily_return(prices: DataFrame) -> DataFrame:
    prev = F.lag("price_usd").over(by_asset())
    return prices.withColumn("daily_return", pct_change(F.col("price_usd"), prev))


def with_volatility(prices_with_return: DataFrame, rows: int, name: str) -> DataFrame:
    return prices_with_return.withColumn(name, full_window_stddev("daily_return", by_asset(), rows))


def with_volume_change(prices: DataFrame, fill: bool = True) -> DataFrame:
    """Percent change of ``total_volume`` from the previous row.

    With ``fill``, a NULL volume is replaced by the asset's latest earlier
    non-NULL volume before the change is taken, so volumes 10, NULL, 20 give
    NULL, 0, 100.  Without it any NULL volume gives a NULL change.
    """
    vol = F.col("total_volume")
    if fill:
        vol = F.last(vol, ignorenulls=True).over(
            by_asset().rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
    prices = prices.withColumn("_v", vol)
    return prices.withColumn(
        "volume_change_24h", pct_change(F.col("_v"), F.lag("_v").over(by_asset()))
    ).drop("_v")


def with_metrics(prices: DataFrame, fill: bool = True) -> DataFrame:
    """Every price row with its return, 7- and 30-row volatility and volume change."""
    df = with_daily_return(prices)
    df = with_volatility(df, 7, "volatility_7d")
    df = with_volatility(df, 30, "volatility_30d")
    return with_volume_change(df, fill=fill)


def daily_return(prices: DataFrame) -> DataFrame:
    """``(price / previous price - 1) * 100`` per row, the previous row across any gap."""
    return with_daily_return(prices).select("crypto_id", "date", "daily_return")


def volatility_7d(prices: DataFrame) -> DataFrame:
    return with_volatility(with_daily_return(prices), 7, "volatility_7d").select(
        "crypto_id", "date", "volatility_7d"
    )


def volatility_30d(prices: DataFrame) -> DataFrame:
    return with_volatility(with_daily_return(prices), 30, "volatility_30d").select(
        "crypto_id", "date", "volatility_30d"
    )


def volume_change(prices: DataFrame, fill: bool = True) -> DataFrame:
    return with_volume_change(prices, fill=fill).select("crypto_id", "date", "volume_change_24h")


METRIC_COLUMNS = (
    "crypto_id", "date", "daily_return", "volatility_7d", "volatility_30d",
    "volume_change_24h", "market_cap_rank",
)


def build_metrics(prices: DataFrame) -> DataFrame:
    """The stored metrics table.

    All metrics are computed on every row first; only then are the rows
    without a return dropped (each asset's first day, and the day after a
    zero price).  ``market_cap_rank`` is a typed NULL: the source never
    supplies a rank for past days and none is invented.
    """
    return (
        with_metrics(prices)
        .filter(F.col("daily_return").isNotNull())
        .withColumn("market_cap_rank", F.lit(None).cast("int"))
        .select(*METRIC_COLUMNS)
    )
