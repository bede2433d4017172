"""Reports over stored tables equal the same reports over freshly derived tables."""

import tempfile

import pytest
from pyspark.sql import functions as F

from marketpanel.operators.cleaning import asset_table, price_table
from marketpanel.operators.metrics import build_metrics
from marketpanel.plans.load import load_tables
from marketpanel.plans.stored import StoredTables, report
from marketpanel.sources.landed import read_landed
from tests.compare import diff, rows_of_spark

NAMES = [
    "top_performers", "market_dominance", "volume_profile", "weekly_trends", "trend_signal",
    "volatility_profile", "return_profile", "risk_return", "price_analysis", "volatility_ranking",
    "dominance_breakdown", "price_index", "return_distribution", "market_snapshot",
]


class Derived:
    """The three tables derived in memory, with the stored tables' interface."""

    def __init__(self, snapshots, raw):
        self.assets = asset_table(snapshots)
        self.prices = price_table(raw)
        self.metrics = build_metrics(self.prices)

    def latest_day(self):
        return self.prices.agg(F.max("date")).first()[0]


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    snaps, raw = read_landed(spark, folder, "coin_snapshots"), read_landed(spark, folder, "raw_prices")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    load_tables(snaps, raw, out)
    return StoredTables(spark, out), Derived(snaps, raw)


@pytest.mark.parametrize("name", NAMES)
def test_stored_reports_match_derived_tables(tables, name):
    stored, derived = tables
    got = rows_of_spark(report(stored, name))
    assert got, "an empty report proves nothing"
    problem = diff(got, rows_of_spark(report(derived, name)), ordered=True)
    assert problem is None, problem


def test_lookback_filter_reaches_the_scan(tables):
    stored, _ = tables
    plan = report(stored, "volume_profile")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date," in plan
