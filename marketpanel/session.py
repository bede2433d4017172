"""Session settings the jobs rely on."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Payload timestamps are epoch milliseconds that must map to UTC calendar
    days, and the default ``as_of`` is the UTC date, so every job calls this.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def pass_small_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Hand rows to Python functions in batches of about ``size`` bytes at most.

    Spark counts rows, of which ten thousand may be long texts.  A batch is held several times over:
    by Spark, by the Python worker, and as the strings made of it.  Smaller limits of the session stay.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    number, unit = re.match(r"(-?\d+)\s*([kmgtp]?)", spark.conf.get(name).lower()).groups()
    if not 0 < int(number) << 10 * " kmgtp".index(unit or " ") <= size:
        spark.conf.set(name, str(size))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their stored tables, commit logs and streaming checkpoints under
    this folder so that any executor (and a restarted driver) sees them.  It
    must be set when the session starts; without it a job that stores tables
    raises an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("start the session with spark.checkpoint.dir set to a folder that the driver and all executors share")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
