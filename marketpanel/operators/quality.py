"""Constraint checks and load verification.

The stored tables declare NOT NULL, unique-key and foreign-key rules.  These
reports evaluate the rules over the load inputs, each as one aggregate pass,
so a load can quarantine the breaking rows instead of aborting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.operators.cleaning import dedupe_prices, latest_quotes, normalize_missing
from marketpanel.operators.metrics import with_metrics


def _null_counts(df: DataFrame, table: str, columns) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_count").select(
        F.lit(table).alias("table_name"), "column_name", F.col("null_count").cast("bigint")
    )


def null_violations(snapshots: DataFrame, raw: DataFrame) -> DataFrame:
    """NULL count of every required column of the load inputs, zeros included."""
    prices = dedupe_prices(normalize_missing(raw))
    return _null_counts(snapshots, "assets", ["id", "symbol", "name"]).unionByName(
        _null_counts(prices, "prices", ["crypto_id", "date", "price"])
    )


def key_violations(snapshots: DataFrame, raw: DataFrame) -> DataFrame:
    """Key values occurring more than once: snapshot ids and raw asset-days."""
    ids = (
        snapshots.groupBy("id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit("assets").alias("table_name"), F.col("id").alias("key_value"), "occurrences")
    )
    days = (
        raw.groupBy("crypto_id", "date")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(
            F.lit("raw_prices").alias("table_name"),
            F.concat(F.col("crypto_id"), F.lit("|"), F.date_format("date", "yyyy-MM-dd")).alias("key_value"),
            "occurrences",
        )
    )
    return ids.unionByName(days)


def orphan_rows(raw: DataFrame, assets: DataFrame) -> DataFrame:
    """Deduplicated price rows whose id is not in the asset table (reported, still loaded)."""
    return dedupe_prices(raw).join(assets.select("crypto_id"), "crypto_id", "left_anti").select(*raw.columns)


def constraint_report(snapshots: DataFrame, raw: DataFrame) -> DataFrame:
    """Breaches per table and rule over the load inputs, six rows, zeros included.

    The price rules come from one pass over the deduplicated history: the
    per-key count reuses the deduplication's partitioning (no new shuffle),
    and the known ids are joined once.
    """
    id_rows = snapshots.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    assets = snapshots.agg(
        F.count_if(F.col("symbol").isNull()).alias("not_null|symbol"),
        F.count_if(F.col("name").isNull()).alias("not_null|name"),
    ).withColumn(
        "unique|id", id_rows.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))).scalar()
    )
    per_key = latest_quotes(raw).groupBy("crypto_id", "date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("price").isNull()).alias("nulls")
    )
    known = (
        snapshots.select(F.col("id").alias("crypto_id"))
        .filter(F.col("crypto_id").isNotNull())
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    prices = per_key.join(known, "crypto_id", "left").agg(
        F.coalesce(F.sum("nulls"), F.lit(0)).alias("not_null|price"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("unique|crypto_id,date"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("n"))), F.lit(0)).alias("foreign_key|crypto_id"),
    )

    def rows(df: DataFrame, table: str) -> DataFrame:
        long = df.unpivot([], df.columns, "_rule", "violations")
        parts = F.split(F.col("_rule"), r"\|", 2)
        return long.select(
            F.lit(table).alias("table_name"),
            parts.getItem(0).alias("rule"),
            parts.getItem(1).alias("column_name"),
            F.col("violations").cast("bigint"),
        )

    return rows(assets, "assets").unionByName(rows(prices, "prices"))


def _price_and_metric_counts(prices: DataFrame, metrics: DataFrame | None) -> DataFrame:
    """One row: price rows, metrics rows, first and last day.

    Without a stored metrics table the metrics rows are counted in the same
    window pass that would build them (a row has metrics when it has a
    return), so the price table is derived once.
    """
    if metrics is None:
        return with_metrics(prices).agg(
            F.count(F.lit(1)).alias("prices_count"),
            F.count("daily_return").alias("metrics_count"),
            F.min("date").alias("min_date"),
            F.max("date").alias("max_date"),
        )
    return prices.agg(
        F.count(F.lit(1)).alias("prices_count"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    ).withColumn("metrics_count", metrics.agg(F.count(F.lit(1))).scalar())


def table_counts(assets: DataFrame, prices: DataFrame, metrics: DataFrame | None = None) -> DataFrame:
    """Row count of each stored table: three rows."""
    counts = _price_and_metric_counts(prices, metrics).withColumn(
        "assets", assets.agg(F.count(F.lit(1))).scalar()
    )
    return counts.select(
        F.col("assets"), F.col("prices_count").alias("prices"), F.col("metrics_count").alias("metrics")
    ).unpivot([], ["assets", "prices", "metrics"], "table_name", "row_count").select(
        "table_name", F.col("row_count").cast("bigint")
    )


def date_coverage(prices: DataFrame) -> DataFrame:
    """First and last day of the price table: one row, NULLs when it is empty."""
    return prices.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def verify_load(assets: DataFrame, prices: DataFrame, metrics: DataFrame | None = None) -> DataFrame:
    """Counts of the three stored tables and the date range, in exactly one row."""
    return _price_and_metric_counts(prices, metrics).select(
        assets.agg(F.count(F.lit(1))).scalar().alias("assets_count"),
        "prices_count",
        "metrics_count",
        "min_date",
        "max_date",
    )


__all__ = [
    "constraint_report", "date_coverage", "key_violations", "null_violations",
    "orphan_rows", "price_gaps", "table_counts", "verify_load",
]


def price_gaps(prices: DataFrame) -> DataFrame:
    """Missing days per asset in the price table, orphan ids included.

    Returns and rolling windows step over gaps (the previous row, however
    many days back), so this report shows where that happens: the span
    from the first to the last stored day, the days quoted, the days
    missing inside the span and the longest run of missing days.  One
    window per asset (bounded by the date span), then one aggregate.
    """
    by_asset = Window.partitionBy("crypto_id").orderBy("date")
    gaps = prices.select(
        "crypto_id",
        "date",
        (F.datediff(F.col("date"), F.lag("date").over(by_asset)) - F.lit(1)).alias("_gap"),
    )
    return (
        gaps.groupBy("crypto_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("days_quoted"),
            F.coalesce(F.max("_gap"), F.lit(0)).alias("longest_gap_days"),
        )
        .withColumn(
            "days_missing",
            (F.datediff(F.col("last_date"), F.col("first_date")) + F.lit(1) - F.col("days_quoted")).cast("bigint"),
        )
        .select(
            "crypto_id", "first_date", "last_date", "days_quoted", "days_missing",
            F.col("longest_gap_days").cast("int").alias("longest_gap_days"),
        )
        .orderBy(F.col("days_missing").desc(), "crypto_id")
    )
