"""Vectors of whole numbers in tables and in NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def in_steps(vector: Column, steps: int) -> Column:
    """Each component as a whole number of ``steps`` to the unit, rounded down; null if the vector is not usable."""
    return F.when(usable(vector), F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """One row of 64-bit integers per vector; shorter vectors end in zeros."""
    sizes = pc.list_value_length(column).to_numpy()
    rows = np.zeros((len(sizes), max(sizes, default=0)), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = pc.list_flatten(column).to_numpy()
    return rows


def comparable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with the same width, in numbers that give exact inner products between them.

    These are 64-bit floats, or Python's unbounded integers where sums could pass 53 bits.
    """
    width = max(a.shape[1], b.shape[1])
    sums = [float(np.abs(x.astype(np.float64)).max(initial=1)) for x in (a, b)]
    kind = np.float64 if width * sums[0] * sums[1] < 2**53 else object
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))).astype(kind) for x in (a, b))


def as_long(scores: np.ndarray) -> np.ndarray:
    """Scores as 64-bit integers; what lies beyond their range becomes the nearest of them."""
    return np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64) if scores.dtype == object else scores.astype(np.int64)
