"""Analysis jobs: views, analytical queries, reports and chart datasets.

Every job derives the stored tables from the landed folder: the price table
from the landed history, the metrics from the price table, and the asset
table ``coins``.  Lookbacks count back from ``as_of``, by default the latest
stored day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.operators import analytics as A
from marketpanel.operators import correlation as C
from marketpanel.operators import reports as R
from marketpanel.operators.cleaning import price_table
from marketpanel.plans.inputs import landed, metrics, prices, recent_prices, replay_day
from marketpanel.plans.sql_common import LATEST, METRICS, PRICES, r

JOINED = "P JOIN coins c USING (crypto_id)"
JOINED_M = "M JOIN coins c USING (crypto_id)"
AT_L = f"P.date = {LATEST}"


def price_analysis(spark: SparkSession, folder: str) -> DataFrame:
    t = landed(spark, folder)
    return A.price_analysis(t.coins, prices(t))


PRICE_ANALYSIS_SQL = f"""WITH {METRICS}
SELECT c.symbol, c.name, P.date, P.price_usd, P.market_cap, P.total_volume,
       M.daily_return, M.volatility_30d, CAST(NULL AS INTEGER) AS market_cap_rank
FROM P JOIN coins c USING (crypto_id) LEFT JOIN M USING (crypto_id, date)
ORDER BY P.date DESC, c.symbol, c.name"""


def monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = landed(spark, folder)
    return A.monthly_performance(t.coins, prices(t))


MONTHLY_PERFORMANCE_SQL = f"""WITH {PRICES}
SELECT symbol, name, strftime(date, '%Y-%m') AS month,
       min(price_usd) AS min_price, max(price_usd) AS max_price, avg(price_usd) AS avg_price,
       (max(price_usd) - min(price_usd)) / NULLIF(min(price_usd), 0) * 100 AS monthly_range_pct,
       sum(total_volume) AS total_volume_month
FROM {JOINED}
GROUP BY symbol, name, month
ORDER BY month DESC, symbol, name"""


def _performers_sql(days: int, limit: int | None) -> str:
    lim = "" if limit is None else f"\nLIMIT {limit}"
    return f"""WITH {PRICES},
now AS (SELECT crypto_id, price_usd AS cur, market_cap FROM P WHERE date = {LATEST}),
before AS (SELECT crypto_id, price_usd AS old FROM P WHERE date = {LATEST} - INTERVAL {days} DAY)
SELECT c.symbol, c.name,
       {r("(cur - old) / NULLIF(old, 0) * 100")} AS performance_{days}d_pct,
       {r("old")} AS price_{days}d_ago,
       {r("cur")} AS current_price,
       {r("market_cap / 1e9")} AS market_cap_billions
FROM now JOIN before USING (crypto_id) JOIN coins c USING (crypto_id)
ORDER BY performance_{days}d_pct DESC NULLS LAST, c.symbol, c.name{lim}"""


def top_performers(spark: SparkSession, folder: str, days: int = 30, limit: int | None = 10) -> DataFrame:
    t = landed(spark, folder)
    return A.top_performers(t.coins, recent_prices(t, days), days=days, limit=limit)


TOP_PERFORMERS_SQL = _performers_sql(30, 10)


def top_performers_90d(spark: SparkSession, folder: str) -> DataFrame:
    """The 90-day variant of the top performers."""
    return top_performers(spark, folder, days=90, limit=10)


TOP_PERFORMERS_90D_SQL = _performers_sql(90, 10)


def volatility_profile(spark: SparkSession, folder: str, as_of=None, days: int = 90) -> DataFrame:
    t = landed(spark, folder)
    p = prices(t)
    return A.volatility_profile(t.coins, metrics(t), as_of=replay_day(p, as_of), days=days)


VOLATILITY_PROFILE_SQL = f"""WITH {METRICS},
g AS (
  SELECT symbol, name, avg(volatility_30d) AS a, min(volatility_30d) AS lo, max(volatility_30d) AS hi
  FROM {JOINED_M} WHERE M.date >= {LATEST} - INTERVAL 90 DAY
  GROUP BY symbol, name
)
SELECT symbol, name, {r("a")} AS avg_volatility_30d, {r("lo")} AS min_volatility, {r("hi")} AS max_volatility,
       CASE WHEN a > 5 THEN 'Très volatile' WHEN a > 3 THEN 'Volatile'
            WHEN a > 1.5 THEN 'Modérément volatile' ELSE 'Peu volatile' END AS risk_category
FROM g
ORDER BY avg_volatility_30d DESC NULLS LAST, symbol, name"""


def volume_profile(spark: SparkSession, folder: str, as_of=None, days: int = 30, limit: int = 15) -> DataFrame:
    t = landed(spark, folder)
    p = recent_prices(t, days) if as_of is None else prices(t)
    return A.volume_profile(t.coins, p, as_of=replay_day(p, as_of), days=days, limit=limit)


VOLUME_PROFILE_SQL = f"""WITH {PRICES}
SELECT symbol, name,
       {r("avg(total_volume / 1e9)")} AS avg_volume_30d_billions,
       {r("max(total_volume / 1e9)")} AS max_volume_billions,
       {r("min(total_volume / 1e9)")} AS min_volume_billions,
       count(*) AS days_tracked
FROM {JOINED} WHERE P.date >= {LATEST} - INTERVAL 30 DAY
GROUP BY symbol, name
ORDER BY avg_volume_30d_billions DESC NULLS LAST, symbol, name
LIMIT 15"""


def market_dominance(spark: SparkSession, folder: str) -> DataFrame:
    t = landed(spark, folder)
    return A.market_dominance(t.coins, recent_prices(t))


_SHARES = f"""rows_at_l AS (SELECT c.symbol, c.name, P.* FROM {JOINED} WHERE {AT_L}),
shares AS (
  SELECT *, market_cap / NULLIF((SELECT sum(market_cap) FROM rows_at_l), 0) * 100 AS share FROM rows_at_l
)"""

MARKET_DOMINANCE_SQL = f"""WITH {PRICES}, {_SHARES}
SELECT symbol, name,
       CASE WHEN (SELECT sum(market_cap) FROM rows_at_l) <> 0 THEN {r("market_cap / 1e9")} END AS market_cap_billions,
       {r("share")} AS dominance_pct
FROM shares
ORDER BY dominance_pct DESC NULLS LAST, symbol, name"""


def return_profile(spark: SparkSession, folder: str, as_of=None, days: int = 90) -> DataFrame:
    t = landed(spark, folder)
    p = prices(t)
    return A.return_profile(t.coins, metrics(t), as_of=replay_day(p, as_of), days=days)


RETURN_PROFILE_SQL = f"""WITH {METRICS}
SELECT symbol, count(*) AS days_tracked,
       {r("avg(daily_return)")} AS avg_daily_return_pct,
       {r("min(daily_return)")} AS worst_day_pct,
       {r("max(daily_return)")} AS best_day_pct,
       {r("100.0 * count(*) FILTER (WHERE daily_return > 0) / count(*)", 1)} AS positive_days_pct
FROM {JOINED_M} WHERE M.date >= {LATEST} - INTERVAL 90 DAY
GROUP BY symbol
ORDER BY avg_daily_return_pct DESC NULLS LAST, symbol"""


def weekly_trends(spark: SparkSession, folder: str, as_of=None, days: int = 60) -> DataFrame:
    t = landed(spark, folder)
    p = recent_prices(t, days) if as_of is None else prices(t)
    return A.weekly_trends(t.coins, p, as_of=replay_day(p, as_of), days=days)


WEEKLY_TRENDS_SQL = f"""WITH {PRICES},
g AS (
  SELECT symbol, strftime(P.date, '%Y') || '-W' || strftime(P.date, '%W') AS week,
         min(price_usd) AS lo, max(price_usd) AS hi, avg(price_usd) AS a
  FROM {JOINED} WHERE P.date >= {LATEST} - INTERVAL 60 DAY
  GROUP BY symbol, week
)
SELECT symbol, week, {r("lo")} AS week_low, {r("hi")} AS week_high, {r("a")} AS week_avg,
       {r("(hi - lo) / NULLIF(lo, 0) * 100")} AS weekly_range_pct
FROM g
ORDER BY week DESC, symbol"""


def risk_return(spark: SparkSession, folder: str, as_of=None, days: int = 90) -> DataFrame:
    t = landed(spark, folder)
    p = prices(t)
    return A.risk_return(t.coins, metrics(t), as_of=replay_day(p, as_of), days=days)


RISK_RETURN_SQL = f"""WITH {METRICS},
g AS (
  SELECT symbol, name, avg(daily_return) AS ret, avg(volatility_30d) AS vol
  FROM {JOINED_M} WHERE M.date >= {LATEST} - INTERVAL 90 DAY
  GROUP BY symbol, name
  HAVING avg(volatility_30d) > 0
)
SELECT symbol, name, {r("ret")} AS avg_daily_return_pct, {r("vol")} AS avg_volatility_pct,
       {r("ret / vol", 3)} AS risk_return_ratio,
       CASE WHEN ret / vol > 0.5 THEN 'Excellent' WHEN ret / vol > 0.2 THEN 'Bon'
            WHEN ret / vol > 0 THEN 'Moyen' ELSE 'Faible' END AS risk_adjusted_rating
FROM g
ORDER BY risk_return_ratio DESC NULLS LAST, symbol, name"""


def trend_signal(spark: SparkSession, folder: str, as_of=None, short: int = 7, long: int = 30) -> DataFrame:
    t = landed(spark, folder)
    p = recent_prices(t, max(short, long)) if as_of is None else prices(t)
    return A.trend_signal(t.coins, p, as_of=replay_day(p, as_of), short=short, long=long)


TREND_SIGNAL_SQL = f"""WITH {PRICES},
means AS (
  SELECT crypto_id,
         avg(price_usd) FILTER (WHERE date >= {LATEST} - INTERVAL 7 DAY) AS ma7,
         avg(price_usd) FILTER (WHERE date >= {LATEST} - INTERVAL 30 DAY) AS ma30
  FROM P GROUP BY crypto_id
),
cur AS (SELECT crypto_id, price_usd AS p FROM P WHERE {AT_L})
SELECT c.symbol, c.name, {r("p")} AS current_price, {r("ma7")} AS ma_7_days, {r("ma30")} AS ma_30_days,
       {r("(p - ma7) / NULLIF(ma7, 0) * 100")} AS vs_ma7_pct,
       {r("(p - ma30) / NULLIF(ma30, 0) * 100")} AS vs_ma30_pct,
       CASE WHEN p > ma7 AND p > ma30 THEN 'Bullish' WHEN p < ma7 AND p < ma30 THEN 'Bearish'
            ELSE 'Neutre' END AS trend_signal
FROM cur JOIN coins c USING (crypto_id) LEFT JOIN means USING (crypto_id)
ORDER BY c.symbol, c.name, crypto_id"""


def market_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    t = landed(spark, folder)
    return A.market_snapshot(t.coins, recent_prices(t))


MARKET_SNAPSHOT_SQL = f"""WITH {PRICES}
SELECT count(DISTINCT crypto_id) AS total_cryptos_tracked,
       {r("sum(market_cap) / 1e9")} AS total_market_cap_billions,
       {r("sum(total_volume) / 1e9")} AS total_volume_24h_billions,
       {r("avg(price_usd)")} AS avg_price,
       P.date AS snapshot_date
FROM {JOINED} WHERE {AT_L}
GROUP BY P.date"""


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    t = landed(spark, folder)
    return A.top_movers(t.coins, recent_prices(t, 1))


TOP_MOVERS_SQL = f"""WITH {PRICES},
now AS (SELECT crypto_id, price_usd AS cur FROM P WHERE date = {LATEST}),
before AS (SELECT crypto_id, price_usd AS old FROM P WHERE date = {LATEST} - INTERVAL 1 DAY),
ch AS (
  SELECT c.symbol, c.name, old, cur, (cur - old) / NULLIF(old, 0) * 100 AS change
  FROM now JOIN before USING (crypto_id) JOIN coins c USING (crypto_id)
)
SELECT symbol, name, {r("old")} AS price_24h_ago, {r("cur")} AS current_price, {r("change")} AS change_24h_pct,
       CASE WHEN change > 10 THEN '🚀 Strong Up' WHEN change > 5 THEN '📈 Up'
            WHEN change > -5 THEN '➡️ Stable' WHEN change > -10 THEN '📉 Down'
            ELSE '💥 Strong Down' END AS movement_indicator
FROM ch
ORDER BY change_24h_pct DESC NULLS LAST, symbol, name"""


def top_market_cap(spark: SparkSession, folder: str, limit: int = 5) -> DataFrame:
    t = landed(spark, folder)
    return R.top_market_cap(t.coins, recent_prices(t), limit=limit)


TOP_MARKET_CAP_SQL = f"""WITH {PRICES}
SELECT c.symbol, c.name, {r("market_cap / 1e9")} AS market_cap_billions, {r("price_usd")} AS price
FROM {JOINED} WHERE {AT_L}
ORDER BY market_cap DESC NULLS LAST, c.symbol, c.name
LIMIT 5"""


def volatility_ranking(spark: SparkSession, folder: str, by=("symbol", "name"), limit: int | None = None) -> DataFrame:
    t = landed(spark, folder)
    return R.volatility_ranking(t.coins, metrics(t), by=by, limit=limit)


VOLATILITY_RANKING_SQL = f"""WITH {METRICS}
SELECT symbol, name, {r("avg(volatility_30d)")} AS avg_volatility
FROM {JOINED_M} WHERE volatility_30d IS NOT NULL
GROUP BY symbol, name
ORDER BY avg_volatility DESC NULLS LAST, symbol, name"""


def performance_summary(spark: SparkSession, folder: str, limit: int = 5) -> DataFrame:
    t = landed(spark, folder)
    return R.performance_summary(t.coins, recent_prices(t, 30), limit=limit)


PERFORMANCE_SUMMARY_SQL = f"""SELECT symbol, name, performance_30d_pct AS perf_30d, current_price AS prix_actuel
FROM ({_performers_sql(30, 5)})"""


def volatility_summary(spark: SparkSession, folder: str, limit: int = 5) -> DataFrame:
    t = landed(spark, folder)
    return R.volatility_summary(t.coins, metrics(t), limit=limit)


VOLATILITY_SUMMARY_SQL = f"""WITH {METRICS},
g AS (SELECT symbol, avg(volatility_30d) AS v FROM {JOINED_M} WHERE volatility_30d IS NOT NULL GROUP BY symbol)
SELECT symbol, {r("v")} AS volatilite_moy,
       CASE WHEN v > 5 THEN 'Très volatile' WHEN v > 3 THEN 'Volatile' ELSE 'Modéré' END AS categorie_risque
FROM g
ORDER BY volatilite_moy DESC NULLS LAST, symbol
LIMIT 5"""


def dominance_summary(spark: SparkSession, folder: str, limit: int = 5) -> DataFrame:
    t = landed(spark, folder)
    return R.dominance_summary(t.coins, recent_prices(t), limit=limit)


DOMINANCE_SUMMARY_SQL = f"""SELECT symbol, market_cap_billions AS cap_milliards, dominance_pct
FROM ({MARKET_DOMINANCE_SQL})
LIMIT 5"""


def dominance_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    t = landed(spark, folder)
    return R.dominance_breakdown(t.coins, recent_prices(t))


DOMINANCE_BREAKDOWN_SQL = f"""WITH {PRICES},
rows_at_l AS (SELECT c.symbol, c.name, P.* FROM {JOINED} WHERE {AT_L} AND P.market_cap IS NOT NULL),
shares AS (
  SELECT *, market_cap / NULLIF((SELECT sum(market_cap) FROM rows_at_l), 0) * 100 AS share FROM rows_at_l
)
SELECT symbol, name, market_cap / 1e9 AS market_cap_billions,
       CASE WHEN share > 2 THEN printf('%.1f', share) || '%' ELSE '' END AS share_label,
       symbol || ': ' || name || chr(10) || '($' || printf('%.1f', market_cap / 1e9) || 'B)' AS legend
FROM shares
ORDER BY market_cap DESC, symbol, name"""


def performance_comparison(spark: SparkSession, folder: str) -> DataFrame:
    t = landed(spark, folder)
    return R.performance_comparison(t.coins, recent_prices(t, 30))


PERFORMANCE_COMPARISON_SQL = f"""SELECT symbol, performance_30d_pct AS performance_30d,
       coalesce(performance_30d_pct > 0, false) AS gain
FROM ({_performers_sql(30, None)})
ORDER BY performance_30d DESC NULLS LAST, symbol"""


def volume_series(spark: SparkSession, folder: str) -> DataFrame:
    t = landed(spark, folder)
    return R.volume_series(t.coins, prices(t))


VOLUME_SERIES_SQL = f"""WITH {PRICES}
SELECT c.symbol, P.date, P.total_volume / 1e9 AS volume_billions
FROM {JOINED}
ORDER BY P.date, c.symbol, crypto_id"""


def market_cap_evolution(spark: SparkSession, folder: str) -> DataFrame:
    t = landed(spark, folder)
    return R.market_cap_evolution(t.coins, prices(t))


MARKET_CAP_EVOLUTION_SQL = f"""WITH {PRICES}
SELECT c.symbol, P.date, P.market_cap / 1e9 AS market_cap_billions
FROM {JOINED}
ORDER BY P.date, c.symbol, crypto_id"""


def price_index(spark: SparkSession, folder: str) -> DataFrame:
    t = landed(spark, folder)
    return R.price_index(t.coins, prices(t))


PRICE_INDEX_SQL = f"""WITH {PRICES},
j AS (SELECT crypto_id, c.symbol, P.date, P.price_usd FROM {JOINED}),
base AS (SELECT symbol, arg_min(price_usd, (date, crypto_id)) AS b FROM j GROUP BY symbol)
SELECT crypto_id, symbol, date, price_usd, price_usd / NULLIF(b, 0) * 100 AS price_normalized
FROM j JOIN base USING (symbol)
ORDER BY date, symbol, crypto_id"""


def largest_assets(spark: SparkSession, folder: str, limit: int = 5) -> DataFrame:
    t = landed(spark, folder)
    return R.largest_assets(t.coin_snapshots, limit=limit)


LARGEST_ASSETS_SQL = """SELECT name, symbol, current_price, market_cap
FROM coin_snapshots WHERE market_cap IS NOT NULL
ORDER BY market_cap DESC, symbol, name, id
LIMIT 5"""


def preview_latest_quotes(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    t = landed(spark, folder)
    return R.preview_latest_quotes(t.raw_prices, n=n)


PREVIEW_LATEST_QUOTES_SQL = """SELECT * FROM raw_prices ORDER BY seq DESC LIMIT 10"""


def shared_symbols(spark: SparkSession, folder: str) -> DataFrame:
    t = landed(spark, folder)
    return R.shared_symbols(t.coins)


SHARED_SYMBOLS_SQL = """SELECT symbol, count(DISTINCT crypto_id) AS id_count,
       list_sort(list(DISTINCT crypto_id)) AS crypto_ids
FROM coins GROUP BY symbol HAVING count(DISTINCT crypto_id) >= 2
ORDER BY symbol"""


def watchlist_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = landed(spark, folder)
    return R.watchlist_coverage(t.watchlist, t.coins, t.coin_snapshots, prices(t))


WATCHLIST_COVERAGE_SQL = f"""WITH {PRICES}
SELECT w.crypto_id,
       EXISTS (SELECT 1 FROM coins c WHERE c.crypto_id = w.crypto_id) AS in_coins,
       (SELECT count(*) FROM coin_snapshots s WHERE s.id = w.crypto_id) AS snapshot_rows,
       (SELECT count(*) FROM P WHERE P.crypto_id = w.crypto_id) AS price_days,
       (SELECT min(date) FROM P WHERE P.crypto_id = w.crypto_id) AS first_date,
       (SELECT max(date) FROM P WHERE P.crypto_id = w.crypto_id) AS last_date
FROM watchlist w
ORDER BY w.crypto_id"""


def _tracked_prices(t) -> DataFrame:
    # Only watchlist ids can be tracked, so the landed history is reduced to
    # them before it is deduplicated (the watchlist is a fixed, small table).
    ids = F.broadcast(t.watchlist.select("crypto_id").distinct())
    return price_table(t.raw_prices.join(ids, "crypto_id", "left_semi"))


def price_matrix(spark: SparkSession, folder: str) -> DataFrame:
    t = landed(spark, folder)
    return C.price_matrix(t.watchlist, t.coins, _tracked_prices(t))


_TRACKED = f"""tracked AS (
  SELECT c.crypto_id, c.symbol FROM coins c
  WHERE c.crypto_id IN (SELECT crypto_id FROM watchlist) AND c.crypto_id IN (SELECT crypto_id FROM P)
),
axis AS (SELECT DISTINCT date FROM P WHERE crypto_id IN (SELECT crypto_id FROM tracked)),
matrix AS (
  SELECT a.date, t.symbol, P.price_usd
  FROM axis a CROSS JOIN tracked t LEFT JOIN P ON P.crypto_id = t.crypto_id AND P.date = a.date
)"""

PRICE_MATRIX_SQL = f"""WITH {PRICES}, {_TRACKED}
SELECT date, symbol, price_usd FROM matrix ORDER BY date, symbol"""


def aligned_returns(spark: SparkSession, folder: str) -> DataFrame:
    t = landed(spark, folder)
    return C.aligned_returns(t.watchlist, t.coins, _tracked_prices(t))


_ALIGNED = f"""{_TRACKED},
carried AS (
  SELECT date, symbol,
         last_value(price_usd IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
  FROM matrix
),
rets AS (
  SELECT date, symbol, p / NULLIF(lag(p) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS asset_return
  FROM carried
),
aligned AS (
  SELECT * FROM rets
  WHERE date IN (SELECT date FROM rets GROUP BY date
                 HAVING count(asset_return) = (SELECT count(*) FROM tracked))
)"""

ALIGNED_RETURNS_SQL = f"""WITH {PRICES}, {_ALIGNED}
SELECT date, symbol, asset_return FROM aligned ORDER BY date, symbol"""


def return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    t = landed(spark, folder)
    return C.return_correlation(t.watchlist, t.coins, _tracked_prices(t))


RETURN_CORRELATION_SQL = f"""WITH {PRICES}, {_ALIGNED},
sd AS (SELECT symbol, stddev_samp(asset_return) AS s FROM aligned GROUP BY symbol),
pairs AS (
  SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, covar_samp(a.asset_return, b.asset_return) AS cv
  FROM aligned a JOIN aligned b ON a.date = b.date
  GROUP BY a.symbol, b.symbol
)
SELECT symbol_a, symbol_b,
       CASE WHEN symbol_a = symbol_b THEN CASE WHEN sa.s > 0 THEN 1.0 END
            WHEN sa.s * sb.s > 0 THEN greatest(-1.0, least(1.0, cv / (sa.s * sb.s))) END AS correlation
FROM pairs JOIN sd sa ON sa.symbol = symbol_a JOIN sd sb ON sb.symbol = symbol_b
ORDER BY symbol_a, symbol_b"""


def return_distribution(spark: SparkSession, folder: str, width: float = 1.0) -> DataFrame:
    t = landed(spark, folder)
    return R.return_distribution(t.coins, metrics(t), width=width)


RETURN_DISTRIBUTION_SQL = f"""WITH {METRICS},
b AS (SELECT symbol, floor(daily_return / 1.0) * 1.0 AS bin_low FROM {JOINED_M})
SELECT symbol, CAST(bin_low AS DOUBLE) AS bin_low, CAST(bin_low + 1.0 AS DOUBLE) AS bin_high, count(*) AS days,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY symbol) AS share_pct
FROM b GROUP BY symbol, bin_low
ORDER BY symbol, bin_low"""
