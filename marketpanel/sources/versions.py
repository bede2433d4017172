"""Several stored tables that change together, version by version.

A version's tables are written to a folder of their own.  Recording the version is the last step
and a single small file, so readers see all of its tables or none: while it is written, and after a
failure, they go on reading the version before it in full.  One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECORD = "number long, folder string, tables array<string>"


class Version:
    """Tables of one version.  In a ``with`` block it is recorded at the end, unless that raises."""

    def __init__(self, store: VersionedTables, number: int, folder: str, tables: list[str]):
        self.store, self.number, self.folder, self.tables = store, number, folder, tables

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Store ``table`` under ``name``; returns it as stored."""
        table.write.parquet(f"{self.store.path}/{self.folder}/{name}")
        self.tables.append(name)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise KeyError(f"version {self.number} has no table named {name!r}")
        return self.store.spark.read.parquet(f"{self.store.path}/{self.folder}/{name}")

    def __enter__(self) -> Version:
        return self

    def __exit__(self, error, *_) -> None:
        if error is None:
            record = self.store.spark.createDataFrame([(self.number, self.folder, self.tables)], RECORD)
            record.coalesce(1).write.mode("append").parquet(f"{self.store.path}/versions")


class VersionedTables:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def versions(self) -> list[Version]:
        """All complete versions, oldest first."""
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/versions")
        if not place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(place):
            return []
        return [Version(self, *record) for record in sorted(self.spark.read.schema(RECORD).parquet(f"{self.path}/versions").collect())]

    def latest(self) -> Version | None:
        return (self.versions() or [None])[-1]

    def read(self, name: str) -> DataFrame:
        """A table of the latest complete version."""
        latest = self.latest()
        if latest is None:
            raise KeyError(f"no version of {name!r} is stored in {self.path}")
        return latest.read(name)

    def read_all(self, name: str) -> DataFrame:
        """A table's rows of all complete versions together, for stores to which each version only adds."""
        places = [f"{self.path}/{version.folder}/{name}" for version in self.versions()]
        if not places:
            raise KeyError(f"no version of {name!r} is stored in {self.path}")
        return self.spark.read.parquet(*places)

    def next(self, number: int | None = None) -> Version:
        """The version to write now; by default its number follows the latest one's."""
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 1
        return Version(self, number, f"data-{uuid.uuid4().hex}", [])
