"""Cleaning, constraint and metric jobs over a landed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators import cleaning, metrics as Mx, quality as Q
from marketpanel.plans.inputs import landed, prices
from marketpanel.plans.sql_common import METRICS, PRICES, WINNERS

_RAW = "crypto_id, date, price, market_cap, volume, landed_at, seq"


def dedupe_prices(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedupe_prices(landed(spark, folder).raw_prices)


DEDUPE_PRICES_SQL = f"""SELECT {_RAW} FROM raw_prices
QUALIFY row_number() OVER (PARTITION BY crypto_id, date ORDER BY seq DESC) = 1"""


def normalize_missing(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalize_missing(landed(spark, folder).raw_prices)


NORMALIZE_MISSING_SQL = """SELECT crypto_id, date,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END AS market_cap,
       CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
       landed_at, seq
FROM raw_prices"""


def daily_return(spark: SparkSession, folder: str) -> DataFrame:
    return Mx.daily_return(prices(landed(spark, folder)))


DAILY_RETURN_SQL = f"""WITH {METRICS}
SELECT crypto_id, date, daily_return FROM with_volume"""


def volatility_7d(spark: SparkSession, folder: str) -> DataFrame:
    return Mx.volatility_7d(prices(landed(spark, folder)))


VOLATILITY_7D_SQL = f"""WITH {METRICS}
SELECT crypto_id, date, volatility_7d FROM with_volume"""


def volatility_30d(spark: SparkSession, folder: str) -> DataFrame:
    return Mx.volatility_30d(prices(landed(spark, folder)))


VOLATILITY_30D_SQL = f"""WITH {METRICS}
SELECT crypto_id, date, volatility_30d FROM with_volume"""


def volume_change(spark: SparkSession, folder: str, fill: bool = True) -> DataFrame:
    return Mx.volume_change(prices(landed(spark, folder)), fill=fill)


VOLUME_CHANGE_SQL = f"""WITH {METRICS}
SELECT crypto_id, date, volume_change_24h FROM with_volume"""


def build_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return Mx.build_metrics(prices(landed(spark, folder)))


BUILD_METRICS_SQL = f"""WITH {METRICS}
SELECT * FROM M"""


def null_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = landed(spark, folder)
    return Q.null_violations(t.coin_snapshots, t.raw_prices)


NULL_VIOLATIONS_SQL = f"""WITH {WINNERS}
SELECT 'assets' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_count FROM coin_snapshots
UNION ALL SELECT 'assets', 'symbol', count(*) FILTER (WHERE symbol IS NULL) FROM coin_snapshots
UNION ALL SELECT 'assets', 'name', count(*) FILTER (WHERE name IS NULL) FROM coin_snapshots
UNION ALL SELECT 'prices', 'crypto_id', count(*) FILTER (WHERE crypto_id IS NULL) FROM winners
UNION ALL SELECT 'prices', 'date', count(*) FILTER (WHERE date IS NULL) FROM winners
UNION ALL SELECT 'prices', 'price', count(*) FILTER (WHERE price IS NULL) FROM winners"""


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = landed(spark, folder)
    return Q.key_violations(t.coin_snapshots, t.raw_prices)


KEY_VIOLATIONS_SQL = """SELECT 'assets' AS table_name, id AS key_value, count(*) AS occurrences
FROM coin_snapshots GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'raw_prices', crypto_id || '|' || strftime(date, '%Y-%m-%d'), count(*)
FROM raw_prices GROUP BY crypto_id, date HAVING count(*) > 1"""


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = landed(spark, folder)
    return Q.orphan_rows(t.raw_prices, t.coins)


ORPHAN_ROWS_SQL = f"""SELECT {_RAW} FROM ({DEDUPE_PRICES_SQL}) d
WHERE NOT EXISTS (SELECT 1 FROM coins c WHERE c.crypto_id = d.crypto_id)"""


def constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    t = landed(spark, folder)
    return Q.constraint_report(t.coin_snapshots, t.raw_prices)


CONSTRAINT_REPORT_SQL = f"""WITH {WINNERS},
ids AS (SELECT id, count(*) AS n FROM coin_snapshots GROUP BY id),
keys AS (SELECT crypto_id, date, count(*) AS n FROM winners GROUP BY crypto_id, date)
SELECT 'assets' AS table_name, 'not_null' AS rule, 'symbol' AS column_name,
       count(*) FILTER (WHERE symbol IS NULL) AS violations FROM coin_snapshots
UNION ALL SELECT 'assets', 'not_null', 'name', count(*) FILTER (WHERE name IS NULL) FROM coin_snapshots
UNION ALL SELECT 'assets', 'unique', 'id', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM ids
UNION ALL SELECT 'prices', 'not_null', 'price', count(*) FILTER (WHERE price IS NULL) FROM winners
UNION ALL SELECT 'prices', 'unique', 'crypto_id,date', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM keys
UNION ALL SELECT 'prices', 'foreign_key', 'crypto_id', count(*) FROM winners w
  WHERE NOT EXISTS (SELECT 1 FROM coin_snapshots s WHERE s.id = w.crypto_id)"""


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = landed(spark, folder)
    return Q.table_counts(t.coins, prices(t))


TABLE_COUNTS_SQL = f"""WITH {METRICS}
SELECT 'assets' AS table_name, count(*) AS row_count FROM coins
UNION ALL SELECT 'prices', count(*) FROM P
UNION ALL SELECT 'metrics', count(*) FROM M"""


def date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return Q.date_coverage(prices(landed(spark, folder)))


DATE_COVERAGE_SQL = f"""WITH {PRICES}
SELECT min(date) AS min_date, max(date) AS max_date FROM P"""


def price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return Q.price_gaps(prices(landed(spark, folder)))


PRICE_GAPS_SQL = f"""WITH {PRICES},
g AS (SELECT crypto_id, date, date_diff('day', lag(date) OVER (PARTITION BY crypto_id ORDER BY date), date) - 1 AS gap
      FROM P)
SELECT crypto_id, min(date) AS first_date, max(date) AS last_date, count(*) AS days_quoted,
       date_diff('day', min(date), max(date)) + 1 - count(*) AS days_missing,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days
FROM g GROUP BY crypto_id
ORDER BY days_missing DESC, crypto_id"""
