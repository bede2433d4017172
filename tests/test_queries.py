"""Analytical queries and reports on hand-built rows: clocks, exact dates, bands, ties."""

import pytest
from pyspark.sql import functions as F

from marketpanel.operators import analytics as A
from marketpanel.operators import correlation as C
from marketpanel.operators import reports as R
from marketpanel.operators.metrics import build_metrics
from tests.helpers import assets_df, day, prices_df, series


@pytest.fixture()
def assets(spark):
    return assets_df(spark, [("a", "AAA", "Alpha"), ("b", "BBB", "Beta"), ("c", "CCC", "Gamma"), ("d", "AAA", "Alpha")])


def test_lookbacks_far_after_the_data_are_empty(spark, assets):
    p = prices_df(spark, series("a", range(1, 60)) + series("b", range(2, 61)))
    m = build_metrics(p)
    later = day(59 + 365)
    assert A.volatility_profile(assets, m, as_of=later).count() == 0
    assert A.volume_profile(assets, p, as_of=later).count() == 0
    assert A.return_profile(assets, m, as_of=later).count() == 0
    assert A.weekly_trends(assets, p, as_of=later).count() == 0
    assert A.risk_return(assets, m, as_of=later).count() == 0
    rows = A.trend_signal(assets, p, as_of=later).collect()
    assert rows and all(r["ma_7_days"] is None and r["trend_signal"] == "Neutre" for r in rows)


def test_lookback_is_inclusive_without_upper_bound(spark, assets):
    as_of = day(20)
    p = prices_df(
        spark,
        [("a", day(12), 1.0, 1.0, 1.0), ("a", day(13), 2.0, 1.0, 1.0), ("a", day(21), 4.0, 1.0, 1.0)],
    )
    row = A.trend_signal(assets, p, as_of=as_of).first()
    assert row["ma_7_days"] == 3.0  # days 13 and 21, not 12
    assert row["current_price"] == 4.0 and row["trend_signal"] == "Bullish"


def test_price_change_needs_both_exact_dates(spark, assets):
    p = prices_df(
        spark,
        [("a", day(30), 2.0, 10.0, 1.0), ("a", day(0), 1.0, 5.0, 1.0),
         ("b", day(30), 3.0, 10.0, 1.0), ("b", day(1), 1.0, 5.0, 1.0)],
    )
    top = A.top_performers(assets, p).collect()
    assert [r["symbol"] for r in top] == ["AAA"] and top[0]["performance_30d_pct"] == 100.0
    assert {r["symbol"] for r in A.market_dominance(assets, p).collect()} == {"AAA", "BBB"}


def test_latest_day_counts_orphans(spark, assets):
    # the orphan "z" sets L to day 5, where no tracked asset is quoted
    p = prices_df(spark, [("a", day(4), 1.0, 1.0, 1.0), ("z", day(5), 1.0, 1.0, 1.0)])
    assert A.market_snapshot(assets, p).count() == 0
    assert A.market_dominance(assets, p).count() == 0


def test_movement_bands_are_strict(spark, assets):
    p = prices_df(
        spark,
        [("a", day(0), 100.0, 1.0, 1.0), ("a", day(1), 105.0, 1.0, 1.0),
         ("b", day(0), 100.0, 1.0, 1.0), ("b", day(1), 95.0, 1.0, 1.0),
         ("c", day(0), 0.0, 1.0, 1.0), ("c", day(1), 1.0, 1.0, 1.0)],
    )
    got = {r["symbol"]: (r["change_24h_pct"], r["movement_indicator"]) for r in A.top_movers(assets, p).collect()}
    assert got["AAA"] == (5.0, "➡️ Stable")
    assert got["BBB"] == (-5.0, "📉 Down")
    assert got["CCC"] == (None, "💥 Strong Down")
    assert [r["symbol"] for r in A.top_movers(assets, p).collect()][-1] == "CCC"


def test_ties_at_a_limit_are_broken_by_symbol(spark):
    assets = assets_df(spark, [(f"id{i}", f"S{9 - i}", "n") for i in range(8)])
    p = prices_df(spark, [(f"id{i}", day(0), 1.0, 1e9, 1.0) for i in range(8)])
    assert [r["symbol"] for r in R.top_market_cap(assets, p).collect()] == ["S2", "S3", "S4", "S5", "S6"]


def test_short_histories_read_as_low_volatility(spark, assets):
    p = prices_df(spark, series("a", [1, 2, 3, 4, 5]))
    rows = A.volatility_profile(assets, build_metrics(p), as_of=day(0)).collect()
    assert rows[0]["avg_volatility_30d"] is None and rows[0]["risk_category"] == "Peu volatile"
    assert A.risk_return(assets, build_metrics(p), as_of=day(0)).count() == 0


def test_ids_sharing_a_label_merge(spark, assets):
    p = prices_df(spark, series("a", [1, 2]) + series("d", [10, 20]))
    rows = A.return_profile(assets, build_metrics(p), as_of=day(0)).collect()
    assert len(rows) == 1 and rows[0]["days_tracked"] == 2


def test_shares_sum_to_100_and_index_starts_at_base(spark, assets):
    p = prices_df(spark, series("a", [1, 2], cap=3e9) + series("b", [4, 5], cap=1e9) + series("d", [7, 9], cap=None))
    shares = [r["dominance_pct"] for r in A.market_dominance(assets, p).collect()]
    assert sum(s for s in shares if s is not None) == pytest.approx(100.0, abs=0.02)
    idx = R.price_index(assets, p).filter(F.col("date") == day(0)).collect()
    base = {r["crypto_id"]: r["price_normalized"] for r in idx}
    # a and d share AAA; the smallest id ("a") sets the base
    assert base["a"] == 100.0 and base["d"] == 700.0 and base["b"] == 100.0


def test_dominance_breakdown_labels(spark, assets):
    p = prices_df(spark, [("a", day(0), 1.0, 98.7e9, 1.0), ("b", day(0), 1.0, 1.3e9, 1.0), ("c", day(0), 1.0, None, 1.0)])
    rows = R.dominance_breakdown(assets, p).collect()
    assert [r["symbol"] for r in rows] == ["AAA", "BBB"]
    assert rows[0]["share_label"] == "98.7%" and rows[1]["share_label"] == ""
    assert rows[0]["legend"] == "AAA: Alpha\n($98.7B)"


def test_week_trends_use_monday_weeks(spark, assets):
    import datetime as dt

    p = prices_df(spark, [("a", dt.date(2024, 12, 30), 1.0, 1.0, 1.0), ("a", dt.date(2025, 1, 1), 2.0, 1.0, 1.0)])
    weeks = {r["week"] for r in A.weekly_trends(assets, p, as_of=dt.date(2024, 12, 1)).collect()}
    assert weeks == {"2024-W53", "2025-W00"}


def test_correlation_rules(spark):
    assets = assets_df(spark, [("x", "X", "x"), ("y", "Y", "y"), ("k", "K", "k"), ("late", "L", "l")])
    watch = spark.createDataFrame([("x", 90), ("y", 90), ("k", 90), ("late", 90), ("ghost", 90)], "crypto_id string, days_of_history int")
    xs = [1, 2, 4, 3, 5, 6, 5, 7]
    rows = series("x", xs) + series("y", [2 * v for v in xs]) + series("k", [3.0] * 8)
    rows += [r for r in series("late", [1, 2, 1, 2, 1, 2, 1, 2]) if r[1] >= day(2)]
    p = prices_df(spark, rows)
    aligned = C.aligned_returns(watch, assets, p)
    assert min(r["date"] for r in aligned.collect()) == day(3)  # youngest asset's first day drops
    corr = {(r["symbol_a"], r["symbol_b"]): r["correlation"] for r in C.return_correlation(watch, assets, p).collect()}
    assert len(corr) == 16
    assert corr[("X", "X")] == 1.0 and corr[("X", "Y")] == pytest.approx(1.0)
    assert corr[("K", "X")] is None and corr[("K", "K")] is None
    assert all(corr[(a, b)] == corr[(b, a)] for a, b in corr)


def test_gaps_carry_forward_as_zero_returns(spark):
    assets = assets_df(spark, [("x", "X", "x"), ("y", "Y", "y")])
    watch = spark.createDataFrame([("x", 90), ("y", 90)], "crypto_id string, days_of_history int")
    p = prices_df(spark, series("x", [1, 2, 3]) + [("y", day(0), 1.0, 1.0, 1.0), ("y", day(2), 2.0, 1.0, 1.0)])
    got = {(r["date"], r["symbol"]): r["asset_return"] for r in C.aligned_returns(watch, assets, p).collect()}
    assert got[(day(1), "Y")] == 0.0 and got[(day(2), "Y")] == 1.0


def test_shared_tracked_symbols_are_refused(spark):
    assets = assets_df(spark, [("x", "S", "x"), ("y", "S", "y")])
    watch = spark.createDataFrame([("x", 90), ("y", 90)], "crypto_id string, days_of_history int")
    p = prices_df(spark, series("x", [1, 2]) + series("y", [1, 2]))
    for op in (C.price_matrix, C.aligned_returns, C.return_correlation):
        with pytest.raises(C.SharedSymbolError, match="S"):
            op(watch, assets, p)


def test_price_analysis_keeps_first_days_with_null_metrics(spark, assets):
    p = prices_df(spark, series("a", [1, 2, 3]) + series("z", [1, 2]))
    rows = A.price_analysis(assets, p).collect()
    assert len(rows) == 3 and rows[-1]["daily_return"] is None
    joined = A.price_analysis(assets, p, metrics=build_metrics(p)).collect()
    assert rows == joined


def test_zero_total_cap_gives_null_shares_and_caps(spark, assets):
    p = prices_df(spark, [("a", day(0), 1.0, 0.0, 1.0), ("b", day(0), 1.0, None, 1.0)])
    rows = A.market_dominance(assets, p).collect()
    assert len(rows) == 2 and all(r["market_cap_billions"] is None and r["dominance_pct"] is None for r in rows)


def test_run_sql_sees_tables_and_views(spark, assets):
    from marketpanel.sources.sql import run_sql

    p = prices_df(spark, series("a", [1, 2, 3]))
    out = run_sql(spark, assets, p, build_metrics(p), "SELECT count(*) AS n FROM vw_price_analysis WHERE daily_return IS NOT NULL")
    assert out.first()["n"] == 2


def test_price_gaps(spark):
    from marketpanel.operators.quality import price_gaps

    p = prices_df(
        spark,
        [("a", day(0), 1.0, None, None), ("a", day(1), 1.0, None, None), ("a", day(5), 1.0, None, None),
         ("a", day(7), 1.0, None, None), ("b", day(3), 1.0, None, None)],
    )
    got = [tuple(r) for r in price_gaps(p).collect()]
    assert got == [("a", day(0), day(7), 4, 4, 3), ("b", day(3), day(3), 1, 0, 0)]
