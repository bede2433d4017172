"""The analysis views and analytical queries over the stored tables.

Inputs are the stored asset table (``crypto_id, symbol, name``), the price
table and the metrics table.  Conventions shared by all queries:

* ``L`` is the latest date of the whole price table, orphan ids included.
  It is a scalar subquery, so slices "at L" are plain equality filters that
  Catalyst pushes below the deduplication.
* ``as_of`` is the day lookbacks count back from (a date, ISO text, a
  Column, or None for today in UTC).  ``date >= as_of - N`` is inclusive
  and has no upper bound.
* Reports inner-join the asset table, and group by label (symbol, or
  symbol and name), so ids sharing a label merge.
* Numbers are rounded half away from zero once, at the end; bands and
  signals use the unrounded values.  Rankings append the labels as
  tie-breaks so that limits are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions import (
    MOVEMENT_BANDS,
    RATING_BANDS,
    RISK_BANDS,
    TREND_LABELS,
    as_date,
    band,
    billions,
    pct_diff,
    week_label,
)
from marketpanel.operators.metrics import with_metrics as with_metrics_columns


def latest_date(prices: DataFrame) -> Column:
    """``L``: the latest date of the price table, as a scalar subquery."""
    return prices.agg(F.max("date")).scalar()


def at_latest(prices: DataFrame) -> DataFrame:
    return prices.filter(F.col("date") == latest_date(prices))


def _labels(assets: DataFrame) -> DataFrame:
    return assets.select("crypto_id", "symbol", "name")


def _since(df: DataFrame, as_of, days: int) -> DataFrame:
    return df.filter(F.col("date") >= F.date_sub(as_date(as_of), days))


# ---------------------------------------------------------------- views


def price_analysis(assets: DataFrame, prices: DataFrame, metrics: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every stored price row with its labels, that day's return and 30-day volatility.

    Orphan ids drop at the inner join.  Days without a metrics row (each
    asset's first) keep NULL metrics.  Without a stored ``metrics`` table the
    two metrics come from the same window pass as the metrics table, which
    equals the left join to it without a second shuffle.  ``keep`` names
    further price columns to carry, such as ``crypto_id``.
    """
    if metrics is None:
        rows = with_metrics_columns(prices)
    else:
        rows = prices.join(
            metrics.select("crypto_id", "date", "daily_return", "volatility_30d"),
            ["crypto_id", "date"],
            "left",
        )
    return (
        rows.join(_labels(assets), "crypto_id")
        .select(
            *keep, "symbol", "name", "date", "price_usd", "market_cap", "total_volume",
            "daily_return", "volatility_30d", F.lit(None).cast("int").alias("market_cap_rank"),
        )
        .orderBy(F.col("date").desc(), "symbol", "name")
    )


def monthly_performance(assets: DataFrame, prices: DataFrame) -> DataFrame:
    """Per label and calendar month: low, high and mean price, range in percent, summed volume."""
    return (
        prices.join(_labels(assets), "crypto_id")
        .groupBy("symbol", "name", F.date_format("date", "yyyy-MM").alias("month"))
        .agg(
            F.min("price_usd").alias("min_price"),
            F.max("price_usd").alias("max_price"),
            F.avg("price_usd").alias("avg_price"),
            F.sum("total_volume").alias("total_volume_month"),
        )
        .withColumn("monthly_range_pct", pct_diff(F.col("max_price"), F.col("min_price")))
        .select(
            "symbol", "name", "month", "min_price", "max_price", "avg_price",
            "monthly_range_pct", "total_volume_month",
        )
        .orderBy(F.col("month").desc(), "symbol", "name")
    )


# ---------------------------------------------------------------- queries


def price_change(assets: DataFrame, prices: DataFrame, days: int) -> DataFrame:
    """Assets with a price at ``L`` and at exactly ``L - days``, with the change.

    Columns: ``crypto_id, symbol, name, before, current, market_cap, change``
    (unrounded).  An asset missing either day is absent.
    """
    last = latest_date(prices)
    now = prices.filter(F.col("date") == last).select(
        "crypto_id", F.col("price_usd").alias("current"), "market_cap"
    )
    before = prices.filter(F.col("date") == F.date_sub(last, days)).select(
        "crypto_id", F.col("price_usd").alias("before")
    )
    return (
        now.join(before, "crypto_id")
        .join(_labels(assets), "crypto_id")
        .withColumn("change", pct_diff(F.col("current"), F.col("before")))
    )


def top_performers(assets: DataFrame, prices: DataFrame, days: int = 30, limit: int | None = 10) -> DataFrame:
    """Best price change between ``L`` and exactly ``L - days``, best first."""
    perf = f"performance_{days}d_pct"
    out = price_change(assets, prices, days).select(
        "symbol",
        "name",
        F.round("change", 2).alias(perf),
        F.round("before", 2).alias(f"price_{days}d_ago"),
        F.round("current", 2).alias("current_price"),
        F.round(billions("market_cap"), 2).alias("market_cap_billions"),
    ).orderBy(F.col(perf).desc_nulls_last(), "symbol", "name")
    return out if limit is None else out.limit(limit)


def volatility_profile(assets: DataFrame, metrics: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Mean, min and max 30-day volatility per label over the lookback, with a risk band."""
    return (
        _since(metrics, as_of, days)
        .join(_labels(assets), "crypto_id")
        .groupBy("symbol", "name")
        .agg(
            F.avg("volatility_30d").alias("_avg"),
            F.min("volatility_30d").alias("_min"),
            F.max("volatility_30d").alias("_max"),
        )
        .select(
            "symbol",
            "name",
            F.round("_avg", 2).alias("avg_volatility_30d"),
            F.round("_min", 2).alias("min_volatility"),
            F.round("_max", 2).alias("max_volatility"),
            band(F.col("_avg"), RISK_BANDS).alias("risk_category"),
        )
        .orderBy(F.col("avg_volatility_30d").desc_nulls_last(), "symbol", "name")
    )


def volume_profile(assets: DataFrame, prices: DataFrame, as_of=None, days: int = 30, limit: int | None = 15) -> DataFrame:
    """Mean, max and min daily volume in billions per label over the lookback; most traded first."""
    vol = billions("total_volume")
    out = (
        _since(prices, as_of, days)
        .join(_labels(assets), "crypto_id")
        .groupBy("symbol", "name")
        .agg(
            F.round(F.avg(vol), 2).alias("avg_volume_30d_billions"),
            F.round(F.max(vol), 2).alias("max_volume_billions"),
            F.round(F.min(vol), 2).alias("min_volume_billions"),
            F.count(F.lit(1)).alias("days_tracked"),
        )
        .orderBy(F.col("avg_volume_30d_billions").desc_nulls_last(), "symbol", "name")
    )
    return out if limit is None else out.limit(limit)


def _shares(assets: DataFrame, prices: DataFrame, require_cap: bool = False) -> DataFrame:
    """Rows at ``L`` joined to the labels, with the unrounded share of the total cap."""
    rows = at_latest(prices).join(_labels(assets), "crypto_id")
    if require_cap:
        rows = rows.filter(F.col("market_cap").isNotNull())
    # The total is a scalar subquery, not a window over the whole slice
    # (which would run in a single task) nor a join to a one-row table.
    total = rows.agg(F.sum("market_cap")).scalar()
    return rows.withColumn("share", F.try_divide(F.col("market_cap"), total) * F.lit(100.0)).withColumn(
        "_total_ok", F.coalesce(total != 0, F.lit(False))
    )


def market_dominance(assets: DataFrame, prices: DataFrame) -> DataFrame:
    """Each asset's share of the total capitalisation at ``L``, largest first.

    Both the cap and the share are NULL when the cap is NULL or the total is 0.
    """
    return (
        _shares(assets, prices)
        .select(
            "symbol",
            "name",
            F.when(F.col("_total_ok"), F.round(billions("market_cap"), 2)).alias("market_cap_billions"),
            F.round("share", 2).alias("dominance_pct"),
        )
        .orderBy(F.col("dominance_pct").desc_nulls_last(), "symbol", "name")
    )


def return_profile(assets: DataFrame, metrics: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Count, mean, worst, best and share of positive daily returns per symbol."""
    r = F.col("daily_return")
    return (
        _since(metrics, as_of, days)
        .join(_labels(assets), "crypto_id")
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("days_tracked"),
            F.round(F.avg(r), 2).alias("avg_daily_return_pct"),
            F.round(F.min(r), 2).alias("worst_day_pct"),
            F.round(F.max(r), 2).alias("best_day_pct"),
            F.round(
                F.lit(100.0) * F.count_if(r > 0).cast("double") / F.count(F.lit(1)).cast("double"), 1
            ).alias("positive_days_pct"),
        )
        .orderBy(F.col("avg_daily_return_pct").desc_nulls_last(), "symbol")
    )


def weekly_trends(assets: DataFrame, prices: DataFrame, as_of=None, days: int = 60) -> DataFrame:
    """Weekly low, high, mean and range of each symbol's price over the lookback."""
    p = F.col("price_usd")
    return (
        _since(prices, as_of, days)
        .join(_labels(assets), "crypto_id")
        .groupBy("symbol", week_label("date").alias("week"))
        .agg(F.min(p).alias("_low"), F.max(p).alias("_high"), F.avg(p).alias("_avg"))
        .select(
            "symbol",
            "week",
            F.round("_low", 2).alias("week_low"),
            F.round("_high", 2).alias("week_high"),
            F.round("_avg", 2).alias("week_avg"),
            F.round(pct_diff(F.col("_high"), F.col("_low")), 2).alias("weekly_range_pct"),
        )
        .orderBy(F.col("week").desc(), "symbol")
    )


def risk_return(assets: DataFrame, metrics: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Mean daily return per unit of mean 30-day volatility per label, with a rating."""
    ratio = F.try_divide(F.col("_r"), F.col("_v"))
    return (
        _since(metrics, as_of, days)
        .join(_labels(assets), "crypto_id")
        .groupBy("symbol", "name")
        .agg(F.avg("daily_return").alias("_r"), F.avg("volatility_30d").alias("_v"))
        .filter(F.col("_v") > 0)
        .select(
            "symbol",
            "name",
            F.round("_r", 2).alias("avg_daily_return_pct"),
            F.round("_v", 2).alias("avg_volatility_pct"),
            F.round(ratio, 3).alias("risk_return_ratio"),
            band(ratio, RATING_BANDS).alias("risk_adjusted_rating"),
        )
        .orderBy(F.col("risk_return_ratio").desc_nulls_last(), "symbol", "name")
    )


def trend_signal(assets: DataFrame, prices: DataFrame, as_of=None, short: int = 7, long: int = 30) -> DataFrame:
    """Price at ``L`` against its trailing short and long mean prices, with a signal.

    The two means come from one pass over the rows of the longer lookback
    (conditional averages), not two scans.
    """
    day = as_date(as_of)
    cut_short, cut_long = F.date_sub(day, short), F.date_sub(day, long)
    means = (
        prices.filter(F.col("date") >= F.least(cut_short, cut_long))
        .groupBy("crypto_id")
        .agg(
            F.avg(F.when(F.col("date") >= cut_short, F.col("price_usd"))).alias("_ma_s"),
            F.avg(F.when(F.col("date") >= cut_long, F.col("price_usd"))).alias("_ma_l"),
        )
    )
    now = at_latest(prices).select("crypto_id", F.col("price_usd").alias("_p"))
    p, ms, ml = F.col("_p"), F.col("_ma_s"), F.col("_ma_l")
    bullish, bearish, neutral = TREND_LABELS
    signal = F.when((p > ms) & (p > ml), bullish).when((p < ms) & (p < ml), bearish).otherwise(neutral)
    return (
        now.join(_labels(assets), "crypto_id")
        .join(means, "crypto_id", "left")
        .select(
            "symbol",
            "name",
            F.round(p, 2).alias("current_price"),
            F.round(ms, 2).alias(f"ma_{short}_days"),
            F.round(ml, 2).alias(f"ma_{long}_days"),
            F.round(pct_diff(p, ms), 2).alias(f"vs_ma{short}_pct"),
            F.round(pct_diff(p, ml), 2).alias(f"vs_ma{long}_pct"),
            signal.alias("trend_signal"),
            "crypto_id",
        )
        .orderBy("symbol", "name", "crypto_id")
        .drop("crypto_id")
    )


def market_snapshot(assets: DataFrame, prices: DataFrame) -> DataFrame:
    """Market totals at ``L``; no row when nothing at ``L`` joins the asset table."""
    return (
        at_latest(prices)
        .join(_labels(assets), "crypto_id")
        .groupBy("date")
        .agg(
            F.count_distinct("crypto_id").alias("total_cryptos_tracked"),
            F.round(F.sum("market_cap") / F.lit(1e9), 2).alias("total_market_cap_billions"),
            F.round(F.sum("total_volume") / F.lit(1e9), 2).alias("total_volume_24h_billions"),
            F.round(F.avg("price_usd"), 2).alias("avg_price"),
        )
        .select(
            "total_cryptos_tracked", "total_market_cap_billions", "total_volume_24h_billions",
            "avg_price", F.col("date").alias("snapshot_date"),
        )
    )


def top_movers(assets: DataFrame, prices: DataFrame) -> DataFrame:
    """Change between ``L`` and exactly ``L - 1`` of every asset, with a movement band."""
    return (
        price_change(assets, prices, 1)
        .select(
            "symbol",
            "name",
            F.round("before", 2).alias("price_24h_ago"),
            F.round("current", 2).alias("current_price"),
            F.round("change", 2).alias("change_24h_pct"),
            band(F.col("change"), MOVEMENT_BANDS).alias("movement_indicator"),
        )
        .orderBy(F.col("change_24h_pct").desc_nulls_last(), "symbol", "name")
    )
