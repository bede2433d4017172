"""What the whole price history tells: its own changes, candles, a market index and a test of the trend signal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions import nan_to_null
from marketpanel.operators.cleaning import normalize_missing
from marketpanel.operators.metrics import by_asset

VALUES = ("price_usd", "market_cap", "total_volume")


def price_changes(raw: DataFrame, landing_day: Column) -> DataFrame:
    """What each landing day added, updated or removed in the price table.

    An asset-day first shrinks to its last quote per landing day, so a tick feed does not reach the
    window that follows its quotes from one landing day to the next.
    """
    amounts = [F.col(c).alias(v) for c, v in zip(("price", "market_cap", "volume"), VALUES)]
    quotes = normalize_missing(raw).withColumn("landing_day", landing_day)
    last = quotes.groupBy("crypto_id", "date", "landing_day").agg(F.max(F.struct("seq", *amounts)).alias("quote"))
    order = Window.partitionBy("crypto_id", "date").orderBy("landing_day")
    # The structs order by seq; rows that share one are copies.
    stands = last.withColumn("now", F.max("quote").over(order)).withColumn("before", F.lag("now").over(order))
    gone = F.col("now.price_usd").isNull()
    differs = [~F.col(f"now.{v}").eqNullSafe(F.col(f"before.{v}")) for v in VALUES]
    changed = stands.where(differs[0] | (~gone & (differs[1] | differs[2])))
    kind = F.when(gone, "removed").when(F.col("before.price_usd").isNull(), "added").otherwise("updated")
    return changed.select(
        "landing_day", "crypto_id", "date", kind.alias("change"), F.col("before.price_usd").alias("previous_price_usd"),
        *[F.when(~gone, F.col(f"now.{v}")).alias(v) for v in VALUES],
    )


def prices_after(changes: DataFrame, landing_day) -> DataFrame:
    """The price table as it stood after ``landing_day``, rebuilt from :func:`price_changes`."""
    row = F.struct("landing_day", "change", *VALUES)
    last = changes.where(F.col("landing_day") <= F.lit(landing_day)).groupBy("crypto_id", "date").agg(F.max(row).alias("row"))
    return last.where("row.change != 'removed'").select("crypto_id", "date", *[f"row.{v}" for v in VALUES])


def daily_candles(raw: DataFrame) -> DataFrame:
    """Opening, highest, lowest and closing price of every asset-day, from all of its quotes.

    A quote has a price above zero; re-deliveries of one ``seq`` count once.
    """
    # Each re-delivery equals its first copy, so only the count needs distinct numbers.
    quotes = raw.where(nan_to_null("price") > 0)
    return quotes.groupBy("crypto_id", "date").agg(
        F.min_by("price", "seq").alias("open_price"), F.max("price").alias("high_price"), F.min("price").alias("low_price"),
        F.max_by("price", "seq").alias("close_price"), F.max_by(nan_to_null("volume"), F.col("seq")).alias("volume"),
        F.count_distinct("seq").alias("quote_count"),
    )


def _quoted(assets: DataFrame, prices: DataFrame) -> DataFrame:
    return prices.where("price_usd > 0").join(assets.select("crypto_id", "symbol", "name"), "crypto_id")


def market_index(assets: DataFrame, prices: DataFrame, base: float = 100.0) -> DataFrame:
    """(date, index_value, asset_count): the market weighted by the capitalisation of the day before.

    Only assets quoted on both days move the index, so a listing or delisting alone does not.
    """
    rows = _quoted(assets, prices)
    # One row per day of the history: small enough for a window without partitions.
    days = Window.orderBy("date")
    dates = rows.select("date").distinct().withColumn("day_before", F.lag("date").over(days))
    before = rows.select(F.col("date").alias("day_before"), "crypto_id", F.col("price_usd").alias("old_price"), F.col("market_cap").alias("weight")).where("weight > 0")
    moves = rows.join(F.broadcast(dates), "date").join(before, ["crypto_id", "day_before"]).groupBy("date").agg(
        (F.sum(F.col("weight") * F.col("price_usd") / F.col("old_price")) / F.sum("weight")).alias("move"), F.count("*").alias("n")
    )
    index = F.lit(base) * F.product(F.coalesce("move", F.lit(1.0))).over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return dates.join(moves, "date", "left").select("date", index.alias("index_value"), F.coalesce("n", F.lit(0)).alias("asset_count"))


def trend_backtest(assets: DataFrame, prices: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """What 100 invested in each asset became if held throughout, and if held only while its trend was bullish.

    A day is bullish if its price is above the means of the last ``short`` and ``long`` days.
    """
    by_day = Window.partitionBy("crypto_id").orderBy(F.unix_date("date"))
    price = F.col("price_usd")
    above = [price > F.avg("price_usd").over(by_day.rangeBetween(-days, 0)) * (1 + 1e-9) for days in (short, long)]
    rows = prices.where("price_usd > 0").withColumn("bullish", above[0] & above[1]).withColumn("gain", F.lead("price_usd").over(by_asset()) / price)
    held = rows.groupBy("crypto_id").agg(
        F.count_if("bullish").alias("bullish_days"),
        (100 * F.coalesce(F.product(F.when(F.col("bullish"), F.col("gain"))), F.lit(1.0))).alias("strategy_value"),
        (100 * F.max_by("price_usd", "date") / F.min_by("price_usd", "date")).alias("hold_value"),
    )
    return held.join(assets.select("crypto_id", "symbol", "name"), "crypto_id").select("crypto_id", "symbol", "name", "bullish_days", "strategy_value", "hold_value")
