"""Explicit schemas of the landed inputs and the stored tables.

Nothing is inferred: every reader passes one of these, so a file whose
columns drift fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

COINS = T.StructType([
    T.StructField("crypto_id", T.StringType(), False),
    T.StructField("symbol", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("created_at", T.TimestampType(), True),
])

COIN_SNAPSHOTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("market_cap_rank", T.IntegerType()),
    T.StructField("current_price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("total_volume", T.DoubleType()),
])

COIN_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("crypto_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

CHART_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("crypto_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("days_requested", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

RAW_PRICES = T.StructType([
    T.StructField("crypto_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])

WATCHLIST = T.StructType([
    T.StructField("crypto_id", T.StringType()),
    T.StructField("days_of_history", T.IntegerType()),
])

LANDED = {
    "coins": COINS,
    "coin_snapshots": COIN_SNAPSHOTS,
    "coin_payloads": COIN_PAYLOADS,
    "chart_payloads": CHART_PAYLOADS,
    "raw_prices": RAW_PRICES,
    "watchlist": WATCHLIST,
}

# Raw history as written to and read back from CSV: the landed columns
# without the landing time, keeping the arrival order.
HISTORY_CSV = T.StructType([
    T.StructField("crypto_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("seq", T.LongType()),
])

# Stored tables.
ASSETS = T.StructType([
    T.StructField("crypto_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
])

PRICES = T.StructType([
    T.StructField("crypto_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("total_volume", T.DoubleType()),
])

METRICS = T.StructType([
    T.StructField("crypto_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("daily_return", T.DoubleType()),
    T.StructField("volatility_7d", T.DoubleType()),
    T.StructField("volatility_30d", T.DoubleType()),
    T.StructField("volume_change_24h", T.DoubleType()),
    T.StructField("market_cap_rank", T.IntegerType()),
])

# Parsed payload shapes.  Only the fields the parsers read are declared;
# everything else in the JSON is ignored by from_json.
ASSET_PAYLOAD_JSON = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("market_cap_rank", T.IntegerType()),
    T.StructField("market_data", T.StructType([
        T.StructField("current_price", T.MapType(T.StringType(), T.StringType())),
        T.StructField("market_cap", T.MapType(T.StringType(), T.StringType())),
        T.StructField("total_volume", T.MapType(T.StringType(), T.StringType())),
    ])),
])

_POINTS = T.ArrayType(T.ArrayType(T.DoubleType()))

CHART_PAYLOAD_JSON = T.StructType([
    T.StructField("prices", _POINTS),
    T.StructField("market_caps", _POINTS),
    T.StructField("total_volumes", _POINTS),
])
