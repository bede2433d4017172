"""CSV files of a collection run and the stored Parquet tables.

CSV is the hand-off format of a collection run: a snapshot folder and a
history folder, each with a header and no index column, each replaced as a
whole.  Writes keep leading and trailing spaces (Spark trims them by
default) and quote text, so names with commas, quotes or accents read back
unchanged.  Reads always pass an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpanel import schemas
from marketpanel.functions import nan_to_null

_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "escape": '"',
    # Empty text stays apart from NULL, and a line break inside a name stays in its field.
    "nullValue": "\\N",
    "multiLine": "true",
}

HISTORY_COLUMNS = ("crypto_id", "date", "price", "market_cap", "volume", "seq")


def write_csv(df: DataFrame, path: str) -> bool:
    """Replace the CSV folder at ``path`` with ``df``; write nothing when it is empty.

    Returns whether a write happened.  NaN amounts are written as empty
    fields, so they read back as NULL like the missing values.
    """
    if df.isEmpty():
        return False
    doubles = [f.name for f in df.schema.fields if f.dataType.typeName() == "double"]
    out = df.withColumns({c: nan_to_null(c) for c in doubles}) if doubles else df
    out.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return True


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.options(**_CSV_OPTIONS).schema(schema).csv(path)


def write_raw_csv(history: DataFrame, snapshots: DataFrame, folder: str) -> dict[str, bool]:
    """Write the history and snapshot CSV folders under ``folder``.

    Each replaces its earlier contents; an empty input leaves its earlier
    files in place.
    """
    folder = folder.rstrip("/")
    return {
        "history": write_csv(history.select(*HISTORY_COLUMNS), f"{folder}/history"),
        "snapshots": write_csv(snapshots.select(*schemas.COIN_SNAPSHOTS.names), f"{folder}/snapshots"),
    }


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, schemas.HISTORY_CSV)


def read_assets(spark: SparkSession, path: str) -> DataFrame:
    """The asset dimension from a snapshot CSV: ``id`` as ``crypto_id``, symbol, name.

    No trimming, case change or deduplication; repeated ids stay.
    """
    return asset_columns(read_csv(spark, path, schemas.COIN_SNAPSHOTS))


def asset_columns(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(F.col("id").alias("crypto_id"), "symbol", "name")


def price_columns(history: DataFrame) -> DataFrame:
    """Landed history rows in the stored column names, with the arrival order; NaN stays."""
    return history.select(
        "crypto_id",
        "date",
        F.col("price").alias("price_usd"),
        "market_cap",
        F.col("volume").alias("total_volume"),
        "seq",
    )


def read_prices(spark: SparkSession, path: str, arrival: str = "column") -> DataFrame:
    """History rows from CSV in the stored column names, with the arrival order.

    The files written by :func:`write_raw_csv` carry ``seq``, the arrival
    order, as a column (``arrival="column"``): Spark has no row order of its
    own, and a rewrite may reorder rows, so the order must travel as data.
    For history files without it (``arrival="file"``) the order is the file
    order: rows are numbered by file path, block offset and position in the
    block, captured at the scan, through a range-partitioned sort, so no
    single task numbers every row.  NaN is left for the cleaning step.
    """
    if arrival == "column":
        df = read_history_csv(spark, path)
    elif arrival == "file":
        schema = T.StructType([f for f in schemas.HISTORY_CSV.fields if f.name != "seq"])
        df = (
            read_csv(spark, path, schema)
            .select(
                "*",
                F.col("_metadata.file_path").alias("_file"),
                F.col("_metadata.file_block_start").alias("_block"),
                F.monotonically_increasing_id().alias("_pos"),
            )
            .orderBy("_file", "_block", "_pos")
            .withColumn("seq", F.monotonically_increasing_id())
        )
    else:
        raise ValueError(f"arrival must be 'column' or 'file', not {arrival!r}")
    return price_columns(df)


def write_table(df: DataFrame, path: str, sort_by=("date", "crypto_id")) -> None:
    """Replace the Parquet table at ``path``, stamping ``created_at`` on every row.

    Rows are sorted by date within each file so that the Parquet row-group
    statistics prune the date filters of the reports.
    """
    stamped = df.withColumn("created_at", F.current_timestamp())
    present = [c for c in sort_by if c in df.columns]
    if present:
        stamped = stamped.sortWithinPartitions(*present)
    stamped.write.mode("overwrite").parquet(path)


def write_tables(assets: DataFrame, prices: DataFrame, metrics: DataFrame, folder: str) -> dict[str, str]:
    """Full refresh of the three stored tables under ``folder``."""
    folder = folder.rstrip("/")
    paths = {name: f"{folder}/{name}" for name in ("assets", "prices", "metrics")}
    write_table(assets, paths["assets"], sort_by=("crypto_id",))
    write_table(prices, paths["prices"])
    write_table(metrics, paths["metrics"])
    return paths


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stored table with its declared columns (``created_at`` dropped)."""
    df = spark.read.parquet(path)
    return df.select(*schema.names)


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Write the one-row run manifest as a single JSON object."""
    manifest.coalesce(1).write.mode("overwrite").json(path)
