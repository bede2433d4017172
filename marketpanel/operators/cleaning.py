"""Load-boundary cleaning of the landed history.

The landed history repeats asset-days: intraday re-quotes, corrections that
land weeks later, tick feeds and exact re-deliveries.  The stored price
table keeps, per ``(crypto_id, date)``, the row that arrived last (largest
``seq``).

Deduplication is a grouped aggregate of ``max_by(column, seq)`` rather than
a ``row_number`` window: ``max_by`` over primitive columns runs in a
code-generated hash aggregate with a map-side partial step, so a tick feed
of thousands of quotes per asset-day collapses before the shuffle, and the
shuffle key ``(crypto_id, date)`` spreads even the hottest asset over all
of its days.  Rows sharing a ``seq`` are identical, so the columns picked
independently all come from the same row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions import nan_to_null

AMOUNTS = ("price", "market_cap", "volume")
RAW_COLUMNS = ("crypto_id", "date", "price", "market_cap", "volume", "landed_at", "seq")
PRICE_COLUMNS = ("crypto_id", "date", "price_usd", "market_cap", "total_volume")


def normalize_missing(raw: DataFrame, columns=AMOUNTS) -> DataFrame:
    """Turn NaN amounts into NULL; every row and every other value is kept."""
    return raw.withColumns({c: nan_to_null(c) for c in columns})


def dedupe_prices(raw: DataFrame, keys=("crypto_id", "date"), order_by: str = "seq") -> DataFrame:
    """One row per key: the row with the largest ``order_by``, all columns unchanged.

    NULL and NaN values are kept as they are, so a NULL price wins when it is
    the latest quote.  The result does not depend on file or row order.
    """
    others = [c for c in raw.columns if c not in keys and c != order_by]
    aggs = [F.max_by(c, order_by).alias(c) for c in others] + [F.max(order_by).alias(order_by)]
    return raw.groupBy(*keys).agg(*aggs).select(*raw.columns)


def latest_quotes(raw: DataFrame) -> DataFrame:
    """Deduplicated landed history with NaN as NULL: the winners of every asset-day."""
    return normalize_missing(dedupe_prices(raw))


def price_table(raw: DataFrame) -> DataFrame:
    """The stored price table: winners with a price, in the stored column names.

    A winning row whose price is NULL removes its day from the table (it is
    quarantined by :func:`price_quarantine`); the load goes on.
    """
    return to_price_table(latest_quotes(raw))


def to_price_table(winners: DataFrame) -> DataFrame:
    """Stored price rows from already deduplicated winners."""
    return winners.filter(F.col("price").isNotNull()).select(
        "crypto_id",
        "date",
        F.col("price").alias("price_usd"),
        "market_cap",
        F.col("volume").alias("total_volume"),
    )


def price_quarantine(raw: DataFrame) -> DataFrame:
    """Winning rows that break the NOT NULL rule on the price, with a reason."""
    return (
        latest_quotes(raw)
        .filter(F.col("price").isNull())
        .withColumn("reason", F.lit("null_price"))
    )


def asset_table(snapshots: DataFrame) -> DataFrame:
    """The stored asset table from raw snapshot rows.

    Keeps the rows whose id occurs exactly once and whose symbol and name are
    set, renaming ``id`` to ``crypto_id``; symbol and name are kept as they
    are.  Repeated ids are not applied at all, because no row can be chosen
    between them; :func:`asset_quarantine` reports them.
    """
    return (
        _with_id_count(snapshots)
        .filter(
            (F.col("_id_rows") == 1)
            & F.col("id").isNotNull()
            & F.col("symbol").isNotNull()
            & F.col("name").isNotNull()
        )
        .select(F.col("id").alias("crypto_id"), "symbol", "name")
    )


def asset_quarantine(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows kept out of the asset table, each with its first failing rule."""
    reason = (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("_id_rows") > 1, F.lit("duplicate_id"))
        .when(F.col("symbol").isNull(), F.lit("null_symbol"))
        .when(F.col("name").isNull(), F.lit("null_name"))
    )
    return (
        _with_id_count(snapshots)
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .drop("_id_rows")
    )


def _with_id_count(snapshots: DataFrame) -> DataFrame:
    # An aggregate joined back on the id instead of a count window: the
    # aggregate combines map-side, so a heavily repeated id never lands in one
    # task as a whole window partition.
    counts = snapshots.groupBy("id").agg(F.count(F.lit(1)).alias("_id_rows"))
    return snapshots.join(counts, snapshots["id"].eqNullSafe(counts["id"]), "left").select(
        snapshots["*"], counts["_id_rows"]
    )
