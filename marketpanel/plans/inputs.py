"""The inputs every job derives from a landed folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.operators.analytics import latest_date
from marketpanel.operators.cleaning import price_table
from marketpanel.operators.metrics import build_metrics
from marketpanel.session import use_utc
from marketpanel.sources.landed import Landed


def landed(spark: SparkSession, folder: str) -> Landed:
    use_utc(spark)
    return Landed(spark, folder)


def prices(t: Landed) -> DataFrame:
    """The stored price table, derived from the landed history."""
    return price_table(t.raw_prices)


def latest_stored_day(raw: DataFrame) -> dt.date | None:
    """The latest day with a stored price, without deduplicating the whole history.

    The latest day that was ever quoted is deduplicated by itself.  If its winning quotes all lack
    a price, the quoted day before it is tried.
    """
    quoted = raw.where(F.col("price").isNotNull() & ~F.isnan("price"))
    day = quoted.agg(F.max("date")).first()[0]
    while day is not None and price_table(raw.where(F.col("date") == day)).isEmpty():
        day = quoted.where(F.col("date") < day).agg(F.max("date")).first()[0]
    return day


def recent_prices(t: Landed, days: int = 0) -> DataFrame:
    """The price table from ``days`` before the latest stored day on.

    The date filter reaches the scan, so only these days are deduplicated.
    """
    day = latest_stored_day(t.raw_prices)
    return prices(t) if day is None else price_table(t.raw_prices.where(F.col("date") >= day - dt.timedelta(days)))


def metrics(t: Landed) -> DataFrame:
    return build_metrics(prices(t))


def replay_day(p: DataFrame, as_of):
    """The day lookbacks count back from.

    Landed data is replayed long after it was quoted, so when no ``as_of`` is
    given a job counts back from the latest stored day rather than from the
    wall clock (the operators themselves default to today).
    """
    return latest_date(p) if as_of is None else as_of
