"""Ad-hoc Spark SQL over the stored tables and the two analysis views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators.analytics import monthly_performance, price_analysis


def register_views(spark: SparkSession, assets: DataFrame, prices: DataFrame, metrics: DataFrame) -> None:
    """Register the stored tables and the analysis views as temporary views.

    Names: ``cryptocurrencies``, ``price_history``, ``metrics``,
    ``vw_price_analysis`` and ``vw_monthly_performance``.
    """
    assets.createOrReplaceTempView("cryptocurrencies")
    prices.createOrReplaceTempView("price_history")
    metrics.createOrReplaceTempView("metrics")
    price_analysis(assets, prices, metrics).createOrReplaceTempView("vw_price_analysis")
    monthly_performance(assets, prices).createOrReplaceTempView("vw_monthly_performance")


def run_sql(spark: SparkSession, assets: DataFrame, prices: DataFrame, metrics: DataFrame, sql: str) -> DataFrame:
    """Run a Spark SQL query over the stored tables and views."""
    register_views(spark, assets, prices, metrics)
    return spark.sql(sql)
