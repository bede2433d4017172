"""The change feed rebuilds every earlier state of the price table."""

import datetime as dt

from pyspark.sql import functions as F

from marketpanel.operators.cleaning import price_table
from marketpanel.operators.history import market_index, prices_after
from marketpanel.plans.history import price_change_feed
from marketpanel.sources.landed import read_landed
from marketpanel.streaming.ingest import landed_day
from tests.compare import diff, rows_of_spark
from tests.helpers import assets_df, prices_df, series


def test_changes_rebuild_earlier_tables(spark, data_dir, scratch):
    path = f"{data_dir}/odd"
    changes, raw = price_change_feed(spark, path, f"{scratch}/feed"), read_landed(spark, path, "raw_prices")
    assert {r[0] for r in changes.select("change").distinct().collect()} == {"added", "updated", "removed"}
    first, last = raw.agg(F.min(landed_day()), F.max(landed_day())).first()
    for day in (first, first + (last - first) / 2, last, last + dt.timedelta(9)):
        problem = diff(rows_of_spark(prices_after(changes, day)), rows_of_spark(price_table(raw.where(landed_day() <= F.lit(day)))))
        assert problem is None, f"{day}: {problem}"


def test_a_new_listing_does_not_move_the_index(spark):
    rows = series("a", [1, 2, 4, 8], cap=10.0) + series("new", [50, 50], start=2, cap=1e6)
    found = market_index(assets_df(spark, [("a", "A", "a"), ("new", "N", "n")]), prices_df(spark, rows)).orderBy("date").collect()
    assert [round(r["index_value"], 9) for r in found[:3]] == [100, 200, 400] and [r["asset_count"] for r in found] == [0, 1, 1, 2]
