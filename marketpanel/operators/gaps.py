"""Filling days that the stored price table lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions import nan_to_null
from marketpanel.operators.metrics import build_metrics


def latest_points(points: DataFrame) -> DataFrame:
    """One price row per asset-day from parsed history points: that of the latest response.

    ``points`` carries ``fetched_at``.  Of responses fetched at once the larger ``payload_id`` counts,
    then the later point.  The row may lack a price.
    """
    order = F.struct("fetched_at", "payload_id", "seq")
    values = F.struct(nan_to_null("price").alias("price_usd"), nan_to_null("market_cap").alias("market_cap"), nan_to_null("volume").alias("total_volume"))
    return points.where("date is not null").groupBy("crypto_id", "date").agg(F.max_by(values, order).alias("row")).select("crypto_id", "date", "row.*")


def missing_days(prices: DataFrame, points: DataFrame) -> DataFrame:
    """Price rows for the asset-days that only ``points`` has; points without a price are passed over."""
    priced = points.where(nan_to_null("price").isNotNull())
    return latest_points(priced).join(prices.select("crypto_id", "date"), ["crypto_id", "date"], "left_anti")


def metrics_after(metrics: DataFrame, prices: DataFrame, changed: DataFrame) -> DataFrame:
    """``metrics`` brought up to date with ``prices``; only the assets in ``changed`` are computed anew."""
    touched = changed.select("crypto_id").distinct()
    fresh = build_metrics(prices.join(touched, "crypto_id", "left_semi"))
    return metrics.join(touched, "crypto_id", "left_anti").unionByName(fresh)
