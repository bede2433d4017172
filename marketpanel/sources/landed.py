"""Readers of the landed tables.

A landed folder holds one Parquet dataset per table (``coins``,
``coin_snapshots``, ``coin_payloads``, ``chart_payloads``, ``raw_prices``,
``watchlist``).  Each is read with its declared schema's column list, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpanel import schemas


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``folder`` with its declared columns."""
    schema = schemas.LANDED[name]
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def stream_landed(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 200) -> DataFrame:
    """Landed table ``name`` of ``folder`` as a stream of its files, whether it is one file or a directory."""
    place, glob = f"{folder.rstrip('/')}/{name}.parquet", None
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(place)
    if not found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(found).isDirectory():
        # A stream reads directories, so a single file is picked from the one that holds it.
        place, glob = folder.rstrip("/"), f"{name}.parquet"
    reader = spark.readStream.schema(schemas.LANDED[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.option("pathGlobFilter", glob) if glob else reader).parquet(place)


class Landed:
    """Lazy accessors for the landed tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.LANDED:
            return read_landed(self.spark, self.folder, name)
        raise AttributeError(name)
