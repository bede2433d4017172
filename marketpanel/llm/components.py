"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.session import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for each node in a link; ``root`` is the smallest node of its component.

    ``links`` has two columns of one orderable type.  Each pass hangs every node's larger
    neighbours, then its smaller ones, under the smallest node it knows of, until nothing changes.
    The number of passes grows with the logarithm of the longest path.  No component is gathered
    in one place, and each pass is written to the shared folder.
    """
    spark = links.sparkSession
    folder, done, state = new_run_dir(spark, "components"), 0, None
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    while True:
        edges.write.parquet(f"{folder}/{done}")
        edges = spark.read.parquet(f"{folder}/{done}")
        before, state = state, tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if state == before:
            roots = edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("root"))
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = smaller.unionByName(least.withColumnRenamed("m", "v")).distinct()
        done += 1
