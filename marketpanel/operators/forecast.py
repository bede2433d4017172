"""Forecasts of how volatile an asset will be over its next quoted days.

A linear model predicts the logarithm of the coming volatility from that of the last 7 and 30 returns
and from the asset's own usual level.  Volatility returns to that level, so the model does better than
repeating the latest value.  Logarithms keep a few wild assets from deciding the fit.  Spark fits the
model in one distributed pass over the training rows; only sums reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.operators.metrics import by_asset, with_daily_return, with_volatility

FEATURES = ("level_7d", "level_30d", "usual_level")
#: Percent added before taking logarithms, so that an unmoved price has one.
FLOOR = 0.01


def _level(volatility: Column | str) -> Column:
    return F.log(F.col(volatility) + FLOOR)


def volatility_history(prices: DataFrame, ahead: int = 7) -> DataFrame:
    """Price rows with a 30-row volatility, their features, and what came ``ahead`` rows later.

    The features of a row use its own and earlier rows alone.  ``known_on`` is the date on which
    ``actual_volatility`` was known; both are NULL if that row does not exist yet.
    """
    rows = with_volatility(with_volatility(with_daily_return(prices), 7, "volatility_7d"), 30, "volatility_30d")
    so_far = by_asset().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(
        "crypto_id", "date", "volatility_7d", "volatility_30d",
        _level("volatility_7d").alias("level_7d"),
        _level("volatility_30d").alias("level_30d"),
        F.avg(_level("volatility_7d")).over(so_far).alias("usual_level"),
        F.lead("volatility_7d", ahead).over(by_asset()).alias("actual_volatility"),
        F.lead("date", ahead).over(by_asset()).alias("known_on"),
    )
    return rows.where(F.col("volatility_30d").isNotNull())


def forecast_volatility(history: DataFrame, split: dt.date) -> DataFrame:
    """(crypto_id, date, predicted_volatility, actual_volatility) of the rows after ``split``.

    The model learns only from rows whose actual volatility was known by then.  Without any, each
    forecast is the row's 30-row volatility.
    """
    usable = lambda rows: VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    known = history.where((F.col("known_on") <= F.lit(split)) & F.col("actual_volatility").isNotNull())
    later = history.where(F.col("date") > F.lit(split))
    if known.isEmpty():
        later = later.withColumn("predicted_volatility", F.col("volatility_30d"))
    else:
        known = usable(known.withColumn("target", _level("actual_volatility")))
        # A little regularisation settles features that are equal in all rows.
        model = LinearRegression(labelCol="target", regParam=1e-6, solver="normal").fit(known)
        forecast = F.greatest(F.exp("prediction") - FLOOR, F.lit(0.0))
        later = model.transform(usable(later)).withColumn("predicted_volatility", forecast)
    return later.select("crypto_id", "date", "predicted_volatility", "actual_volatility")
