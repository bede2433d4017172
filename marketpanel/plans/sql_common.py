"""Shared pieces of the expected-result SQL that states what the jobs return.

The expected-result SQL is plain DuckDB-dialect SQL over the landed tables
registered as views under their names.  The tests run it next to the Spark
jobs and compare the results.  Rounding goes through the decimal text of
the double, which rounds halves away from zero exactly as Spark's ``round``.
"""


def r(expr: str, digits: int = 2) -> str:
    """Round half away from zero on the shortest decimal form of a double."""
    return f"round(({expr})::varchar::decimal(38,18), {digits})::double"


# NaN as NULL, the latest seq per asset-day, then the stored price table P.
WINNERS = """
winners AS (
  SELECT crypto_id, date,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END AS market_cap,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         landed_at, seq
  FROM raw_prices
  QUALIFY row_number() OVER (PARTITION BY crypto_id, date ORDER BY seq DESC) = 1
)"""

PRICES = WINNERS + """,
P AS (
  SELECT crypto_id, date, price AS price_usd, market_cap, volume AS total_volume
  FROM winners WHERE price IS NOT NULL
)"""

_W = "PARTITION BY crypto_id ORDER BY date"

# build_metrics over P, with every metric computed on all rows before the
# rows without a return are dropped.
METRICS = PRICES + f""",
with_return AS (
  SELECT *, (price_usd / NULLIF(lag(price_usd) OVER ({_W}), 0) - 1) * 100 AS daily_return
  FROM P
),
with_all AS (
  SELECT *,
    CASE WHEN count(daily_return) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
         THEN stddev_samp(daily_return) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END
      AS volatility_7d,
    CASE WHEN count(daily_return) OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30
         THEN stddev_samp(daily_return) OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END
      AS volatility_30d,
    last_value(total_volume IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      AS filled_volume
  FROM with_return
),
with_volume AS (
  SELECT *, (filled_volume / NULLIF(lag(filled_volume) OVER ({_W}), 0) - 1) * 100 AS volume_change_24h
  FROM with_all
),
M AS (
  SELECT crypto_id, date, daily_return, volatility_7d, volatility_30d, volume_change_24h,
         CAST(NULL AS INTEGER) AS market_cap_rank
  FROM with_volume WHERE daily_return IS NOT NULL
)"""

# The latest stored day, also the replay day lookbacks count back from.
LATEST = "(SELECT max(date) FROM P)"
