"""The tables after each landing day equal those built from everything landed until then."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketpanel.operators.cleaning import price_table
from marketpanel.operators.metrics import build_metrics
from marketpanel.sources.landed import read_landed
from marketpanel.streaming import daily
from marketpanel.streaming.daily import DailyTables
from marketpanel.streaming.ingest import landed_day
from tests.compare import diff, rows_of_spark
from tests.helpers import day, raw_df


def _agree(tables, raw, after=None):
    landed = raw if after is None else raw.where(landed_day() <= F.lit(after))
    prices = price_table(landed)
    for found, want in ((tables.prices(after), prices), (tables.metrics(after), build_metrics(prices))):
        problem = diff(rows_of_spark(found), rows_of_spark(want))
        assert problem is None, f"{after}: {problem}"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_landing_day_has_its_tables(spark, data_dir, scratch, folder):
    raw = read_landed(spark, f"{data_dir}/{folder}", "raw_prices")
    first, last = raw.agg(F.min(landed_day()), F.max(landed_day())).first()
    half = first + (last - first) / 2
    tables = DailyTables(spark, scratch)
    tables.apply(raw.where(landed_day() <= F.lit(half)))
    tables.apply(raw)
    assert len(tables.tables.versions()) == 2
    for share in (0.02, 0.1, 0.5, 0.7, 1.0):
        _agree(tables, raw, first + (last - first) * share)
    tables.apply(raw)
    assert len(tables.tables.versions()) == 2


def _quote(crypto_id, date, price, landed, seq, volume=5.0):
    return crypto_id, day(date), price, 10.0, volume, dt.datetime.combine(day(landed), dt.time(3), dt.timezone.utc), seq


def test_corrections_removals_and_gaps(spark, scratch):
    nan = float("nan")
    rows = [_quote("a", i, 100.0 + i * i % 17, i, i, None if i % 4 else 5.0 + i) for i in range(80)]
    rows += [_quote("a", 10, 150.0, 60, 1000), _quote("a", 10, 1.0, 61, 900), _quote("a", 40, nan, 62, 1001), _quote("a", 40, 120.0, 64, 1002)]
    rows += [_quote("a", 50, 0.0, 65, 1003), _quote("a", 51, 7.0, 65, 1004, 0.0), _quote("late", -400, 3.0, 66, 1005), _quote("late", 5, 4.0, 67, 1006, nan)]
    rows += [_quote("gone", 1, 5.0, 2, 1007), _quote("gone", 1, None, 3, 1008)] + rows[20:40]
    raw, tables = raw_df(spark, rows), DailyTables(spark, scratch)
    tables.apply(raw)
    for after in (1, 2, 3, 29, 30, 31, 60, 61, 62, 64, 65, 66, 67, 79):
        _agree(tables, raw, day(after))


def test_rows_that_land_later_on_an_applied_day(spark, scratch):
    rows = [_quote("a", i, 100.0 + i % 5, i, i) for i in range(45)]
    tables = DailyTables(spark, scratch)
    tables.apply(raw_df(spark, rows))
    more = raw_df(spark, rows + [_quote("a", 12, 300.0, 20, 100), _quote("b", 3, 1.0, 20, 101)])
    tables.apply(more)
    _agree(tables, more)


def test_a_failed_run_changes_nothing(spark, scratch, monkeypatch):
    raw, tables = raw_df(spark, [_quote("a", i, 100.0 + i, i, i) for i in range(9)]), DailyTables(spark, scratch)
    tables.apply(raw.where(landed_day() <= F.lit(day(4))))
    create = spark.createDataFrame
    with monkeypatch.context() as patch:
        patch.setattr(spark, "createDataFrame", lambda data, schema=None, **k: 1 / 0 if "content" in str(schema) else create(data, schema, **k))
        with pytest.raises(ZeroDivisionError):
            tables.apply(raw)
    assert tables.prices().count() == 5
    tables.apply(raw)
    _agree(tables, raw)


def test_days_in_order_are_computed_together(monkeypatch):
    calls, refresh = [], daily.refresh
    monkeypatch.setattr(daily, "refresh", lambda *args: calls.append(args) or refresh(*args))
    # A thousand days, each with its own date; one of them also corrects a date of three weeks before.
    dates = np.insert(np.arange(1000), 500, 480)
    landed = np.insert(np.arange(1000), 500, 500)
    quotes = {"date": dates, "landing_day": landed, "seq": np.arange(1001)} | {name: 1.0 + np.arange(1001) % 7 for name in daily.AMOUNTS}
    *_, changes = daily.fold_days(quotes, 0, np.zeros(0, np.int64), np.zeros((len(daily.FIELDS), 0)))
    assert len(calls) == 2
    found = {(day, date) for days, dates, _ in changes for day, date in zip(days.tolist(), dates.tolist())}
    assert {(i, i) for i in range(1000)} | {(500, 480)} <= found and {day for day, date in found if day != date} == {500}


def test_nothing_landed(spark, scratch):
    tables = DailyTables(spark, scratch)
    tables.apply(raw_df(spark, []))
    assert tables.prices().isEmpty() and tables.metrics().isEmpty()
