"""Technical indicators against a plain loop, and volatility forecasts against repeating the latest value."""

import math
import random

import pytest
from pyspark.sql import functions as F

from marketpanel.operators.forecast import forecast_volatility, volatility_history
from marketpanel.operators.indicators import technical_indicators
from marketpanel.plans import outlook
from marketpanel.plans.inputs import landed
from marketpanel.plans.inputs import prices as price_table_of
from tests.helpers import day, prices_df, series


def indicators_by_loop(prices):
    """One tuple per price, computed step by step."""
    rows, fast, slow, signal, gain, loss = [], None, None, None, 0.0, 0.0
    for i, p in enumerate(prices):
        middle = upper = lower = rsi = None
        if i >= 19:
            last = prices[i - 19 : i + 1]
            middle = sum(last) / 20
            deviation = math.sqrt(sum((x - middle) ** 2 for x in last) / 20)
            upper, lower = middle + 2 * deviation, middle - 2 * deviation
        if i:
            up, down = max(p - prices[i - 1], 0.0), max(prices[i - 1] - p, 0.0)
            gain, loss = (gain + up / 14, loss + down / 14) if i <= 14 else ((13 * gain + up) / 14, (13 * loss + down) / 14)
        if i >= 14 and gain + loss:
            rsi = 100 * gain / (gain + loss)
        fast = p if fast is None else fast + 2 / 13 * (p - fast)
        slow = p if slow is None else slow + 2 / 27 * (p - slow)
        signal = fast - slow if signal is None else signal + 2 / 10 * (fast - slow - signal)
        rows.append((p, middle, upper, lower, rsi, fast - slow, signal, fast - slow - signal))
    return rows


def test_indicators_equal_a_loop(spark):
    rng = random.Random(5)
    walks = {f"walk-{n}": [100 * math.exp(rng.gauss(0, 0.5)) for _ in range(n)] for n in (1, 2, 14, 15, 16, 19, 20, 21, 400)}
    walks |= {"flat": [1.0] * 40, "zero": [0.0] * 20 + [3.0, 0.0] * 10, "rising": [float(i) for i in range(1, 40)], "tiny": [1e-9 * rng.random() for _ in range(60)]}
    rows = [r for name, walk in walks.items() for r in series(name, walk, step=rng.choice([1, 3]))]
    rng.shuffle(rows)
    found = {}
    for r in technical_indicators(prices_df(spark, rows)).orderBy("date").collect():
        found.setdefault(r["crypto_id"], []).append(tuple(r)[2:])
    assert set(found) == set(walks)
    for name, walk in walks.items():
        for got, want in zip(found[name], indicators_by_loop(walk), strict=True):
            assert [x is None for x in got] == [x is None for x in want], name
            assert all(g is None or g == pytest.approx(w, rel=1e-7, abs=1e-9 * walk[0] + 1e-12) for g, w in zip(got, want)), name


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_the_latest_volatility(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    found = outlook.volatility_forecast(spark, path).cache()
    rows = volatility_history(price_table_of(landed(spark, path))).where(F.col("date") > F.date_sub(F.lit(price_table_of(landed(spark, path)).agg(F.max("date")).first()[0]), 90))
    assert found.count() == rows.count() > 0
    assert found.where("predicted_volatility is null or isnan(predicted_volatility) or predicted_volatility < 0").isEmpty()
    errors = found.join(rows.select("crypto_id", "date", "volatility_7d"), ["crypto_id", "date"]).where("actual_volatility is not null")
    ours, latest = errors.agg(F.avg(F.abs(F.expr("predicted_volatility - actual_volatility"))), F.avg(F.abs(F.expr("volatility_7d - actual_volatility")))).first()
    assert ours < latest


def _walks(n=200):
    rng, rows = random.Random(8), []
    for name, scale in (("calm", 0.01), ("wild", 0.2), ("odd", 0.05)):
        p = [100.0]
        for _ in range(n):
            p.append(p[-1] * math.exp(rng.gauss(0, scale)))
        rows += series(name, p)
    return rows


def test_forecasts_ignore_what_comes_later(spark):
    rows, split, until = _walks(), day(150), day(170)
    changed = [(name, date, price * 50 if date > until else price, cap, volume) for name, date, price, cap, volume in rows]
    first, second = (
        {(r["crypto_id"], r["date"]): r["predicted_volatility"] for r in forecast_volatility(volatility_history(prices_df(spark, x)), split).where(F.col("date") <= until).collect()}
        for x in (rows, changed)
    )
    assert len(first) == 60 and first == pytest.approx(second, rel=1e-9)


def test_forecasts_without_anything_to_learn_from(spark):
    short = volatility_history(prices_df(spark, series("a", [100 + i % 3 for i in range(36)])))
    rows = forecast_volatility(short, day(-10)).collect()
    assert len(rows) == 6 and all(r["predicted_volatility"] > 0 and r["actual_volatility"] is None for r in rows)
    assert forecast_volatility(short.limit(0), day(0)).isEmpty()
