"""Exact search for the vectors with the largest inner products, by branch and bound over columns.

Candidates lie in cells of some thousand vectors, one array per dimension.  A query adds up its
products block of dimensions by block.  What the remaining dimensions can still add is at most the
product of the two vectors' remaining lengths.  Candidates that cannot reach the k best even so are
dropped, and the arrays are packed together before the next block is read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.llm.vectors import as_long, comparable, matrix, usable

#: Dimensions that are added up between two looks at the bounds.
BLOCK = 8


def remaining_lengths(vectors: np.ndarray) -> np.ndarray:
    """For each block of dimensions (rows) the length of each vector from that block on; ends with zeros."""
    squares = vectors.astype(np.float64) ** 2
    sums = np.add.reduceat(squares, np.arange(0, vectors.shape[1], BLOCK), axis=1)
    left = np.cumsum(sums[:, ::-1], axis=1)[:, ::-1]
    return np.vstack([np.sqrt(left).T, np.zeros(len(vectors))])


def best_products(query: np.ndarray, query_left: np.ndarray, columns: np.ndarray, left: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, scores) of all candidates that may be among the k best, ties included."""
    at, score = np.arange(columns.shape[1]), np.zeros(columns.shape[1], columns.dtype)
    for block, begin in enumerate(range(0, len(query), BLOCK)):
        score = score + query[begin : begin + BLOCK] @ columns[:BLOCK]
        columns, left = columns[BLOCK:], left[1:]
        if len(at) <= k:
            continue
        # The margin covers the rounding of the lengths.
        reach = query_left[block + 1] * left[0] * (1 + 1e-9)
        keep = score + reach >= np.partition(score - reach, -k)[-k]
        if not len(columns) or 2 * np.count_nonzero(keep) < len(at):
            at, score, columns, left = at[keep], score[keep], columns[:, keep], left[:, keep]
    return at, score


def _search(k: int):
    def search(cell: pa.Table, asked: pa.Table) -> pa.Table:
        rows, queries = comparable(matrix(cell["vector"]), matrix(asked["sought"]))
        ids, own = cell["vec_id"].to_numpy(), asked["query_id"].to_numpy()
        columns, left, queries_left = np.ascontiguousarray(rows.T), remaining_lengths(rows), remaining_lengths(queries)
        numbers, found, scores = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, query in enumerate(queries if len(rows) else []):
            at, score = best_products(query, queries_left[:, i], columns, left, k + np.count_nonzero(ids == own[i]))
            at, score = at[ids[at] != own[i]], score[ids[at] != own[i]]
            first = np.lexsort((ids[at], -score))[:k]
            numbers.append(np.full(len(first), i))
            found.append(ids[at[first]])
            scores.append(as_long(score[first]))
        of = asked.select(["query", "query_id"]).take(pa.array(np.concatenate([np.zeros(0, np.int64), *numbers])))
        return pa.table([*of.columns, pa.array(np.concatenate(found)), pa.array(np.concatenate(scores))], ["query", "query_id", "vec_id", "score"])

    return search


def dealt(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """``rows`` with the number of a part of about ``size`` rows as column ``name``, and the number of parts.

    Rows are dealt in turn, so a key that holds many of them is spread like any other.
    """
    parts = max(1, -(-rows.count() // size))
    return rows.withColumn(name, F.monotonically_increasing_id() % parts), parts


def for_each(rows: DataFrame, parts: int, name: str) -> DataFrame:
    """``rows`` once for each part of another table."""
    return rows.withColumn(name, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))


def top_products(vectors: DataFrame, asked: Column, k: int = 10, cell: int = 8192, group: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that is ``asked``, the k others with the largest inner products.

    ``vectors`` has a long ``vec_id`` and a ``vector`` of whole numbers; other columns serve
    ``asked`` alone.  Ties go to the smaller ``vec_id``.  Rows without an id, without a vector or
    with a component that is null take no part; shorter vectors end in zeros.  Rows that carry the
    query's own ``vec_id`` are not compared with it.  Repeated rows count one by one, as queries
    and as candidates.
    """
    rows = vectors.select("vec_id", "vector", F.coalesce(asked, F.lit(False)).alias("asked")).where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    # Under names of their own, so that Spark keeps both sides' columns apart when it drops unused ones.
    queries = rows.where("asked").select(F.monotonically_increasing_id().alias("query"), F.col("vec_id").alias("query_id"), F.col("vector").alias("sought"))
    # Each group of queries meets each cell of candidates in a task of its own.
    (candidates, cells), (queries, groups) = dealt(rows.drop("asked"), cell, "cell"), dealt(queries, group, "group")
    near = for_each(candidates, groups, "group").groupBy("cell", "group").cogroup(for_each(queries, cells, "cell").groupBy("cell", "group"))
    near = near.applyInArrow(_search(k), "query long, query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
