"""Summary reports and chart datasets.

The charts are delivered as the tables they plot; drawing is left to the
caller.  Several reports resemble the analytical queries but differ in
filter, bands, columns or limit, so they reuse those queries' logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions import RISK_BANDS_SHORT, band, billions
from marketpanel.operators.analytics import (
    _labels,
    _shares,
    at_latest,
    market_dominance,
    price_change,
    top_performers,
)


def top_market_cap(assets: DataFrame, prices: DataFrame, limit: int = 5) -> DataFrame:
    """The largest assets by unrounded capitalisation at ``L``."""
    return (
        at_latest(prices)
        .join(_labels(assets), "crypto_id")
        .orderBy(F.col("market_cap").desc_nulls_last(), "symbol", "name")
        .limit(limit)
        .select(
            "symbol",
            "name",
            F.round(billions("market_cap"), 2).alias("market_cap_billions"),
            F.round("price_usd", 2).alias("price"),
        )
    )


def _mean_volatility(assets: DataFrame, metrics: DataFrame, by) -> DataFrame:
    return (
        metrics.filter(F.col("volatility_30d").isNotNull())
        .join(_labels(assets), "crypto_id")
        .groupBy(*by)
        .agg(F.avg("volatility_30d").alias("_v"))
    )


def volatility_ranking(assets: DataFrame, metrics: DataFrame, by=("symbol", "name"), limit: int | None = None) -> DataFrame:
    """Labels ranked by mean 30-day volatility over the whole history."""
    by = list(by)
    out = (
        _mean_volatility(assets, metrics, by)
        .select(*by, F.round("_v", 2).alias("avg_volatility"))
        .orderBy(F.col("avg_volatility").desc_nulls_last(), *by)
    )
    return out if limit is None else out.limit(limit)


def performance_summary(assets: DataFrame, prices: DataFrame, limit: int = 5) -> DataFrame:
    """The best 30-day performers with their current price."""
    return top_performers(assets, prices, days=30, limit=limit).select(
        "symbol",
        "name",
        F.col("performance_30d_pct").alias("perf_30d"),
        F.col("current_price").alias("prix_actuel"),
    )


def volatility_summary(assets: DataFrame, metrics: DataFrame, limit: int = 5) -> DataFrame:
    """The most volatile symbols over the whole history, with three risk bands."""
    return (
        _mean_volatility(assets, metrics, ["symbol"])
        .select(
            "symbol",
            F.round("_v", 2).alias("volatilite_moy"),
            band(F.col("_v"), RISK_BANDS_SHORT).alias("categorie_risque"),
        )
        .orderBy(F.col("volatilite_moy").desc_nulls_last(), "symbol")
        .limit(limit)
    )


def dominance_summary(assets: DataFrame, prices: DataFrame, limit: int = 5) -> DataFrame:
    """The largest market shares at ``L``; shares are of the total before the limit."""
    return market_dominance(assets, prices).limit(limit).select(
        "symbol", F.col("market_cap_billions").alias("cap_milliards"), "dominance_pct"
    )


def _one_decimal(c):
    # format_number rounds the exact binary value half-to-even, as printf does;
    # the grouping commas it adds are removed.
    return F.regexp_replace(F.format_number(c, 1), ",", "")


def dominance_breakdown(assets: DataFrame, prices: DataFrame, min_label_share: float = 2.0) -> DataFrame:
    """The market-dominance chart: caps at ``L``, a share label and a legend string."""
    rows = _shares(assets, prices, require_cap=True)
    cap_b = billions("market_cap")
    return (
        rows.select(
            "symbol",
            "name",
            cap_b.alias("market_cap_billions"),
            F.when(F.col("share") > F.lit(min_label_share), F.concat(_one_decimal(F.col("share")), F.lit("%")))
            .otherwise(F.lit(""))
            .alias("share_label"),
            F.concat(
                F.col("symbol"), F.lit(": "), F.col("name"), F.lit("\n($"), _one_decimal(cap_b), F.lit("B)")
            ).alias("legend"),
            "market_cap",
        )
        .orderBy(F.col("market_cap").desc(), "symbol", "name")
        .drop("market_cap", "_total_ok")
    )


def performance_comparison(assets: DataFrame, prices: DataFrame, days: int = 30) -> DataFrame:
    """The performance chart: change over ``days`` of every eligible asset, with a gain flag."""
    perf = F.round("change", 2)
    return (
        price_change(assets, prices, days)
        .select("symbol", perf.alias(f"performance_{days}d"), F.coalesce(perf > 0, F.lit(False)).alias("gain"))
        .orderBy(F.col(f"performance_{days}d").desc_nulls_last(), "symbol")
    )


def volume_series(assets: DataFrame, prices: DataFrame) -> DataFrame:
    """The volume chart: each symbol's daily volume in billions, every symbol included."""
    return (
        prices.join(_labels(assets), "crypto_id")
        .select("symbol", "date", billions("total_volume").alias("volume_billions"), "crypto_id")
        .orderBy("date", "symbol", "crypto_id")
        .drop("crypto_id")
    )


def market_cap_evolution(assets: DataFrame, prices: DataFrame) -> DataFrame:
    """The capitalisation chart: each symbol's daily capitalisation in billions."""
    return (
        prices.join(_labels(assets), "crypto_id")
        .select("symbol", "date", billions("market_cap").alias("market_cap_billions"), "crypto_id")
        .orderBy("date", "symbol", "crypto_id")
        .drop("crypto_id")
    )


def price_index(assets: DataFrame, prices: DataFrame, base: float = 100.0) -> DataFrame:
    """Each symbol's prices rebased to ``base`` on the symbol's first day.

    Ids sharing a symbol share one base, the price of the smallest id on the
    earliest date.  The base comes from a grouped ``min`` over
    ``(date, crypto_id, price)`` that combines map-side, so a symbol shared by
    many ids never forms one window partition.
    """
    rows = prices.join(_labels(assets), "crypto_id")
    bases = rows.groupBy("symbol").agg(
        F.min(F.struct("date", "crypto_id", "price_usd")).getField("price_usd").alias("_base")
    )
    return (
        rows.join(bases, "symbol")
        .select(
            "crypto_id",
            "symbol",
            "date",
            "price_usd",
            (F.try_divide(F.col("price_usd"), F.col("_base")) * F.lit(base)).alias("price_normalized"),
        )
        .orderBy("date", "symbol", "crypto_id")
    )


def largest_assets(snapshots: DataFrame, limit: int = 5) -> DataFrame:
    """The raw snapshot rows with the largest capitalisation, history or not."""
    return (
        snapshots.filter(F.col("market_cap").isNotNull())
        .orderBy(F.col("market_cap").desc(), "symbol", "name", "id")
        .limit(limit)
        .select("name", "symbol", "current_price", "market_cap")
    )


def preview(df: DataFrame, n: int, order_by) -> DataFrame:
    """The first ``n`` rows in an explicit order (Spark has no row order of its own)."""
    keys = list(order_by) if isinstance(order_by, (list, tuple)) else [order_by]
    return df.orderBy(*keys).limit(n)


def preview_latest_quotes(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently arrived landed rows, newest first."""
    return preview(raw, n, F.col("seq").desc())


def shared_symbols(assets: DataFrame) -> DataFrame:
    """Tickers held by more than one id, with the sorted ids."""
    return (
        assets.groupBy("symbol")
        .agg(
            F.count_distinct("crypto_id").alias("id_count"),
            F.sort_array(F.collect_set("crypto_id")).alias("crypto_ids"),
        )
        .filter(F.col("id_count") >= 2)
        .orderBy("symbol")
    )


def watchlist_coverage(watchlist: DataFrame, assets: DataFrame, snapshots: DataFrame, prices: DataFrame) -> DataFrame:
    """Per tracked id: stored asset or not, snapshot rows, price days and their span.

    The watchlist is a fixed, small table, so it is broadcast and each large
    input is reduced to the tracked ids before it is aggregated.
    """
    ids = F.broadcast(watchlist.select("crypto_id").distinct())
    in_coins = assets.select("crypto_id").join(ids, "crypto_id", "left_semi").distinct().withColumn(
        "_in", F.lit(True)
    )
    snaps = (
        snapshots.select(F.col("id").alias("crypto_id"))
        .join(ids, "crypto_id", "left_semi")
        .groupBy("crypto_id")
        .agg(F.count(F.lit(1)).alias("_snaps"))
    )
    days = (
        prices.join(ids, "crypto_id", "left_semi")
        .groupBy("crypto_id")
        .agg(
            F.count(F.lit(1)).alias("_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return (
        watchlist.select("crypto_id")
        .join(in_coins, "crypto_id", "left")
        .join(snaps, "crypto_id", "left")
        .join(days, "crypto_id", "left")
        .select(
            "crypto_id",
            F.coalesce("_in", F.lit(False)).alias("in_coins"),
            F.coalesce("_snaps", F.lit(0)).cast("bigint").alias("snapshot_rows"),
            F.coalesce("_days", F.lit(0)).cast("bigint").alias("price_days"),
            "first_date",
            "last_date",
        )
        .orderBy("crypto_id")
    )


def return_distribution(assets: DataFrame, metrics: DataFrame, width: float = 1.0) -> DataFrame:
    """The return-distribution chart: a histogram of each symbol's daily returns.

    Bins are ``width`` percentage points wide, ``[bin_low, bin_low + width)``,
    over the whole history; ``share_pct`` is the bin's share of the symbol's
    days.  A grouped count per ``(symbol, bin)`` with a map-side partial step,
    so no symbol's returns are ever gathered in one place.
    """
    w = F.lit(float(width))
    binned = (
        metrics.join(_labels(assets), "crypto_id")
        .select("symbol", (F.floor(F.col("daily_return") / w) * w).alias("bin_low"))
    )
    counts = binned.groupBy("symbol", "bin_low").agg(F.count(F.lit(1)).alias("days"))
    totals = binned.groupBy("symbol").agg(F.count(F.lit(1)).alias("_all"))
    return (
        counts.join(totals, "symbol")
        .select(
            "symbol",
            F.col("bin_low").cast("double").alias("bin_low"),
            (F.col("bin_low") + w).cast("double").alias("bin_high"),
            "days",
            (F.col("days") * F.lit(100.0) / F.col("_all")).alias("share_pct"),
        )
        .orderBy("symbol", "bin_low")
    )
