"""Cross-asset price matrix, aligned returns and their correlation matrix.

These work on the tracked assets only: the watchlist ids found in the asset
table that have prices.  The watchlist is a fixed table of a few dozen ids,
so the tracked symbols are a bounded list and may be broadcast or used as
pivot values.  Two tracked ids with one symbol would silently merge in a
symbol-keyed matrix, so the operators refuse such input.

The carry-forward runs in long form, partitioned by symbol along the date
axis.  The matrix, the completeness test and the correlation use one row
per date with a column per tracked symbol; the correlation matrix is one
aggregate pass over those rows, computing every pair's covariance in the
same partial/final aggregate, so no pairs of rows are ever emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class SharedSymbolError(ValueError):
    """Tracked ids share a symbol, so a symbol-keyed matrix is ambiguous."""


def tracked_assets(watchlist: DataFrame, assets: DataFrame, prices: DataFrame) -> DataFrame:
    """Watchlist ids in the asset table that have rows in the price table."""
    ids = F.broadcast(watchlist.select("crypto_id").distinct())
    with_prices = prices.select("crypto_id").join(ids, "crypto_id", "left_semi").distinct()
    return (
        assets.select("crypto_id", "symbol")
        .join(ids, "crypto_id", "left_semi")
        .join(with_prices, "crypto_id", "left_semi")
    )


def tracked_symbols(watchlist: DataFrame, assets: DataFrame, prices: DataFrame) -> list[tuple[str, str]]:
    """Sorted ``(symbol, crypto_id)`` pairs of the tracked assets; fails on a shared symbol.

    The list is bounded by the watchlist, so it is collected to the driver.
    """
    rows = sorted((r["symbol"], r["crypto_id"]) for r in tracked_assets(watchlist, assets, prices).collect())
    seen: dict[str, str] = {}
    for symbol, crypto_id in rows:
        if symbol in seen:
            raise SharedSymbolError(
                f"tracked ids {seen[symbol]!r} and {crypto_id!r} share the symbol {symbol!r}"
            )
        seen[symbol] = crypto_id
    return rows


def _tracked_prices(tracked: list[tuple[str, str]], prices: DataFrame) -> DataFrame:
    spark = prices.sparkSession
    ids = F.broadcast(spark.createDataFrame(tracked, "symbol string, crypto_id string"))
    # The semi join is pushed below the price table's deduplication, so only
    # the tracked assets' landed rows are shuffled.
    return (
        prices.join(ids.select("crypto_id"), "crypto_id", "left_semi")
        .join(ids, "crypto_id")
        .select("date", "symbol", "price_usd")
    )


def _wide(long: DataFrame, value: str, symbols: list[str]) -> DataFrame:
    """One row per date with one column ``c<i>`` per tracked symbol.

    Each (date, symbol) cell holds at most one value, so one conditional
    aggregate per symbol builds the row in a single partial/final
    aggregation; the symbol list is bounded by the watchlist.
    """
    return long.groupBy("date").agg(
        *[F.max(F.when(F.col("symbol") == F.lit(s), F.col(value))).alias(f"c{i}") for i, s in enumerate(symbols)]
    )


def _long(wide: DataFrame, value: str, symbols: list[str]) -> DataFrame:
    """Back from one column per symbol to ``(date, symbol, value)`` rows, NULL cells kept."""
    cells = ", ".join(f"{_sql_text(s)}, c{i}" for i, s in enumerate(symbols))
    return wide.selectExpr("date", f"stack({len(symbols)}, {cells}) AS (symbol, {value})")


def _matrix(tracked: list[tuple[str, str]], prices: DataFrame) -> DataFrame:
    symbols = [s for s, _ in tracked]
    long = _tracked_prices(tracked, prices)
    if not symbols:
        return long.select("date", "symbol", "price_usd").limit(0)
    return _long(_wide(long, "price_usd", symbols), "price_usd", symbols)


def _complete_returns(tracked: list[tuple[str, str]], prices: DataFrame) -> DataFrame:
    """Wide returns (``date, c0..``) on the axis dates where every symbol has one."""
    symbols = [s for s, _ in tracked]
    by_symbol = Window.partitionBy("symbol").orderBy("date")
    carried = F.last("price_usd", ignorenulls=True).over(
        by_symbol.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rets = (
        _matrix(tracked, prices)
        .withColumn("_p", carried)
        .withColumn("asset_return", F.try_divide(F.col("_p"), F.lag("_p").over(by_symbol)) - F.lit(1.0))
    )
    wide = _wide(rets, "asset_return", symbols)
    every = F.lit(True)
    for i in range(len(symbols)):
        every = every & F.col(f"c{i}").isNotNull()
    return wide.filter(every)


def _aligned(tracked: list[tuple[str, str]], prices: DataFrame) -> DataFrame:
    symbols = [s for s, _ in tracked]
    if not symbols:
        return _tracked_prices(tracked, prices).select(
            "date", "symbol", F.lit(None).cast("double").alias("asset_return")
        ).limit(0)
    return _long(_complete_returns(tracked, prices), "asset_return", symbols)


def price_matrix(watchlist: DataFrame, assets: DataFrame, prices: DataFrame) -> DataFrame:
    """Long date × symbol price table of the tracked assets; absent cells are NULL.

    The axis is every date on which some tracked asset has a price.  The
    cells are filled by one row per date holding a column per tracked symbol,
    then turned back into rows, which keeps the empty cells without a cross
    join.
    """
    return _matrix(tracked_symbols(watchlist, assets, prices), prices)


def aligned_returns(watchlist: DataFrame, assets: DataFrame, prices: DataFrame) -> DataFrame:
    """Fractional returns on the shared date axis, on dates where every tracked symbol has one.

    Each symbol's price is carried forward along the axis, so a gap gives a
    0 return; the first axis date, and the dates before the youngest asset's
    second price, never survive.  The completeness test is a filter on the
    one-row-per-date form, with no extra shuffle.
    """
    return _aligned(tracked_symbols(watchlist, assets, prices), prices)


def return_correlation(watchlist: DataFrame, assets: DataFrame, prices: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of tracked symbols, diagonal included.

    ``covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b))`` over the kept
    dates: NULL for a constant series or fewer than two dates.  Each
    unordered pair is computed once and mirrored, so the matrix is exactly
    symmetric, and the diagonal is exactly 1 where defined.
    """
    tracked = tracked_symbols(watchlist, assets, prices)
    symbols = [s for s, _ in tracked]
    if not symbols:
        return prices.sparkSession.createDataFrame([], "symbol_a string, symbol_b string, correlation double")
    k = len(symbols)
    # The expressions are SQL text: a few hundred pair aggregates parse in one
    # call each instead of dozens of client round trips per matrix cell.
    aggs = [F.expr(f"stddev_samp(c{i})").alias(f"sd{i}") for i in range(k)]
    aggs += [F.expr(f"covar_samp(c{i}, c{j})").alias(f"cv{i}_{j}") for i in range(k) for j in range(i + 1, k)]
    stats = _complete_returns(tracked, prices).agg(*aggs)

    def corr(i: int, j: int) -> str:
        if i == j:
            return f"CASE WHEN sd{i} > 0 THEN 1.0D END"
        a, b = min(i, j), max(i, j)
        return (
            f"CASE WHEN sd{a} * sd{b} > 0 "
            f"THEN greatest(-1.0D, least(1.0D, cv{a}_{b} / (sd{a} * sd{b}))) END"
        )

    cells = ", ".join(
        f"{_sql_text(symbols[i])}, {_sql_text(symbols[j])}, {corr(i, j)}" for i in range(k) for j in range(k)
    )
    return stats.selectExpr(f"stack({k * k}, {cells}) AS (symbol_a, symbol_b, correlation)")


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
