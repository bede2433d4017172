"""Jobs over the whole price history, each with the SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators import history as H
from marketpanel.operators.peers import correlated_peers as _peers
from marketpanel.plans.inputs import landed, metrics, prices
from marketpanel.plans.sql_common import METRICS, PRICES
from marketpanel.session import new_run_dir
from marketpanel.streaming.ingest import landed_day


def price_change_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store what each landing day changed in the price table; returns the stored feed.

    ``operators.history.prices_after`` rebuilds the table after any landing day from it.
    """
    out = out or new_run_dir(spark, "changes")
    H.price_changes(landed(spark, folder).raw_prices, landed_day()).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


PRICE_CHANGE_FEED_SQL = """WITH amounts AS (
  SELECT CAST(landed_at AS DATE) AS landing_day, crypto_id, date, seq, CASE WHEN NOT isnan(price) THEN price END AS p,
         CASE WHEN NOT isnan(market_cap) THEN market_cap END AS c, CASE WHEN NOT isnan(volume) THEN volume END AS v
  FROM raw_prices
),
last AS (SELECT * FROM amounts QUALIFY row_number() OVER (PARTITION BY crypto_id, date, landing_day ORDER BY seq DESC) = 1),
stands AS (
  SELECT landing_day, crypto_id, date, arg_max({'p': p, 'c': c, 'v': v}, seq) OVER (PARTITION BY crypto_id, date ORDER BY landing_day) AS now FROM last
),
steps AS (SELECT *, lag(now) OVER (PARTITION BY crypto_id, date ORDER BY landing_day) AS was FROM stands)
SELECT landing_day, crypto_id, date,
       CASE WHEN now.p IS NULL THEN 'removed' WHEN was.p IS NULL THEN 'added' ELSE 'updated' END AS change,
       was.p AS previous_price_usd, now.p AS price_usd,
       CASE WHEN now.p IS NOT NULL THEN now.c END AS market_cap, CASE WHEN now.p IS NOT NULL THEN now.v END AS total_volume
FROM steps
WHERE now.p IS DISTINCT FROM was.p OR now.p IS NOT NULL AND (now.c IS DISTINCT FROM was.c OR now.v IS DISTINCT FROM was.v)"""


def daily_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Candlestick data of every asset-day, from all landed quotes."""
    return H.daily_candles(landed(spark, folder).raw_prices)


DAILY_CANDLES_SQL = """SELECT crypto_id, date, arg_min(price, seq) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, seq) AS close_price,
       arg_max({'v': CASE WHEN NOT isnan(volume) THEN volume END}, seq).v AS volume, count(DISTINCT seq) AS quote_count
FROM raw_prices WHERE price > 0 AND NOT isnan(price) GROUP BY crypto_id, date"""


def market_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index of the whole market, weighted by capitalisation, 100 on the first day."""
    t = landed(spark, folder)
    return H.market_index(t.coins, prices(t))


MARKET_INDEX_SQL = f"""WITH {PRICES},
q AS (SELECT P.* FROM P JOIN coins USING (crypto_id) WHERE price_usd > 0),
dates AS (SELECT date, lag(date) OVER (ORDER BY date) AS day_before FROM (SELECT DISTINCT date FROM q)),
moves AS (
  SELECT q.date, sum(b.market_cap * q.price_usd / b.price_usd) / sum(b.market_cap) AS move, count(*) AS n
  FROM q JOIN dates USING (date) JOIN q b ON b.crypto_id = q.crypto_id AND b.date = day_before
  WHERE b.market_cap > 0 GROUP BY q.date
)
SELECT date, 100 * product(coalesce(move, 1)) OVER (ORDER BY date) AS index_value, coalesce(n, 0) AS asset_count
FROM dates LEFT JOIN moves USING (date)"""


def trend_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Returns of holding each asset only while its trend was bullish, against holding it throughout."""
    t = landed(spark, folder)
    return H.trend_backtest(t.coins, prices(t))


TREND_BACKTEST_SQL = f"""WITH {PRICES},
q AS (
  SELECT crypto_id, date, price_usd AS p, lead(price_usd) OVER (PARTITION BY crypto_id ORDER BY date) / price_usd AS gain,
         avg(price_usd) OVER (PARTITION BY crypto_id ORDER BY date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW) AS short,
         avg(price_usd) OVER (PARTITION BY crypto_id ORDER BY date RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW) AS long
  FROM P WHERE price_usd > 0
),
b AS (SELECT *, p > short * (1 + 1e-9) AND p > long * (1 + 1e-9) AS bullish FROM q)
SELECT crypto_id, symbol, name, count(*) FILTER (bullish) AS bullish_days,
       100 * coalesce(product(gain) FILTER (bullish AND gain IS NOT NULL), 1) AS strategy_value, 100 * arg_max(p, date) / arg_min(p, date) AS hold_value
FROM b JOIN coins USING (crypto_id) GROUP BY crypto_id, symbol, name"""


def correlated_peers(spark: SparkSession, folder: str) -> DataFrame:
    """For each asset of the market, the ten others whose daily returns move most closely with its own."""
    t = landed(spark, folder)
    returns = metrics(t).select("crypto_id", "date", "daily_return").join(t.coins.select("crypto_id"), "crypto_id", "left_semi")
    place = new_run_dir(spark, "returns")
    returns.write.parquet(place)
    return _peers(spark.read.parquet(place))


CORRELATED_PEERS_SQL = f"""WITH {METRICS},
own AS (SELECT crypto_id, date, daily_return AS r FROM M SEMI JOIN coins USING (crypto_id)),
pairs AS (
  SELECT a.crypto_id, b.crypto_id AS peer_id, corr(a.r, b.r) AS correlation
  FROM own a JOIN own b ON a.date = b.date AND a.crypto_id <> b.crypto_id
  GROUP BY a.crypto_id, b.crypto_id
  HAVING count(*) >= 30 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT crypto_id, CAST(row_number() OVER (PARTITION BY crypto_id ORDER BY round(correlation, 4) DESC, peer_id) AS INTEGER) AS peer_rank, peer_id, correlation
FROM pairs QUALIFY peer_rank <= 10"""
