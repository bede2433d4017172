"""Reports over the tables a load stored, the production path.

``load_market_tables`` stores ``assets``, ``prices`` and ``metrics`` sorted by
date within each file.  Reading those instead of re-deriving them from the
landed history means the latest day is a scan of one column, lookback
filters prune Parquet row groups, and the deduplication and metric windows
run once per load instead of once per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpanel import schemas
from marketpanel.operators import analytics as A
from marketpanel.operators import reports as R
from marketpanel.session import use_utc
from marketpanel.sources.files import read_table


class StoredTables:
    """The stored asset, price and metrics tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")

    @property
    def assets(self) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/assets", schemas.ASSETS)

    @property
    def prices(self) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/prices", schemas.PRICES)

    @property
    def metrics(self) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/metrics", schemas.METRICS)

    def latest_day(self):
        """``L`` of the stored price table, collected once as a literal.

        A literal day lets the lookback filters reach the Parquet scan as
        pushed filters.
        """
        return self.prices.agg({"date": "max"}).first()[0]


def report(stored: StoredTables, name: str, **params) -> DataFrame:
    """Run one analytical query or report by name over the stored tables.

    Lookback reports count back from ``as_of``, by default the latest stored day.
    """
    price_based = {
        "top_performers": A.top_performers, "market_dominance": A.market_dominance,
        "market_snapshot": A.market_snapshot, "top_movers": A.top_movers,
        "monthly_performance": A.monthly_performance, "top_market_cap": R.top_market_cap,
        "performance_summary": R.performance_summary, "dominance_summary": R.dominance_summary,
        "dominance_breakdown": R.dominance_breakdown, "performance_comparison": R.performance_comparison,
        "volume_series": R.volume_series, "market_cap_evolution": R.market_cap_evolution,
        "price_index": R.price_index,
    }
    metric_based = {
        "volatility_ranking": R.volatility_ranking, "volatility_summary": R.volatility_summary,
        "return_distribution": R.return_distribution,
    }
    lookback_prices = {"volume_profile": A.volume_profile, "weekly_trends": A.weekly_trends, "trend_signal": A.trend_signal}
    lookback_metrics = {"volatility_profile": A.volatility_profile, "return_profile": A.return_profile, "risk_return": A.risk_return}
    if name in price_based:
        return price_based[name](stored.assets, stored.prices, **params)
    if name in metric_based:
        return metric_based[name](stored.assets, stored.metrics, **params)
    if name == "price_analysis":
        return A.price_analysis(stored.assets, stored.prices, stored.metrics)
    params.setdefault("as_of", stored.latest_day())
    if name in lookback_prices:
        return lookback_prices[name](stored.assets, stored.prices, **params)
    if name in lookback_metrics:
        return lookback_metrics[name](stored.assets, stored.metrics, **params)
    raise KeyError(f"no stored-table report named {name!r}")
