"""Each asset's closest peers by return correlation, over the whole market.

Every pair of assets counts, so the work is a matrix product.  Assets are dealt into blocks, which are
stored once, and each pair of blocks meets in a Cartesian product that reads them from there: no series
is shuffled once per block.  Sums over the dates that two assets share come from products of the
blocks' returns and of the masks that say where there is one.  No pair leaves a task unless it is
among an asset's best there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.session import new_run_dir

BLOCK = "block long, ids array<string>, days binary, returns binary"
PAIR = pa.schema({"crypto_id": pa.string(), "peer_id": pa.string(), "correlation": pa.float64(), "rounded": pa.float64()})


def pair_correlations(a: np.ndarray, b: np.ndarray, least: int) -> np.ndarray:
    """Pearson correlation of each row of ``a`` with each row of ``b`` over the columns where both have a value.

    NaN for pairs with fewer than ``least`` such columns, or where one of the two has equal values in all of them.
    """
    masks = [(~np.isnan(x)).astype(np.float64) for x in (a, b)]
    # Around its own mean and in units of its own spread, a series loses no digits in the sums.
    series = []
    for x, mask in zip((a, b), masks):
        n = np.maximum(mask.sum(axis=1, keepdims=True), 1)
        x = np.where(mask > 0, x - np.nansum(x, axis=1, keepdims=True) / n, 0)
        spread = np.sqrt((x**2).sum(axis=1, keepdims=True) / n)
        series.append(x / np.where(spread > 0, spread, 1))
    (x, y), (mx, my) = series, masks
    n = mx @ my.T
    with np.errstate(all="ignore"):
        sx, sy = x @ my.T, mx @ y.T
        vx, vy = (x**2) @ my.T - sx**2 / n, mx @ (y**2).T - sy**2 / n
        found = (x @ y.T - sx * sy / n) / np.sqrt(vx * vy)
    found[n < least] = np.nan
    # Little spread on the shared dates: the sums have lost digits, so these pairs are computed directly.
    for i, j in np.argwhere((n >= least) & ~((vx > 1e-4 * n) & (vy > 1e-4 * n))):
        both = (mx[i] > 0) & (my[j] > 0)
        p, q = a[i, both], b[j, both]
        found[i, j] = np.nan
        if p.min() < p.max() and q.min() < q.max():
            p, q = p - p.mean(), q - q.mean()
            found[i, j] = p @ q / np.sqrt((p @ p) * (q @ q))
    return np.clip(found, -1, 1)


def _pack(rows: pa.Table) -> pa.Table:
    """A block's returns as one matrix, with a row per asset and a column per day that has any."""
    asset, ids = pd.factorize(rows["crypto_id"].to_pandas(), sort=True)
    days, column = np.unique(rows["day"].to_numpy(), return_inverse=True)
    table = np.full((len(ids), len(days)), np.nan)
    table[asset, column] = rows["daily_return"].to_numpy()
    columns = [rows["block"][:1], pa.array([ids.tolist()], pa.list_(pa.string())), pa.array([days.tobytes()]), pa.array([table.tobytes()])]
    return pa.table(columns, ["block", "ids", "days", "returns"])


def _best(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` largest values; ties go to the smaller column, and NaN is left out."""
    found = np.argsort(np.where(np.isnan(values), np.inf, -values), axis=1, kind="stable")[:, :k]
    rows = np.repeat(np.arange(len(values)), found.shape[1])
    there = ~np.isnan(values[rows, found.ravel()])
    return rows[there], found.ravel()[there]


def _best_pairs(k: int, least: int):
    def pairs(met: dict) -> Iterator[pd.DataFrame]:
        days, ids = ([np.frombuffer(met[f"days{side}"], np.int32) for side in "ab"], [np.array(met[f"ids{side}"], object) for side in "ab"])
        _, *shared = np.intersect1d(*days, assume_unique=True, return_indices=True)
        a, b = (np.frombuffer(met[f"returns{side}"]).reshape(len(own), -1)[:, at] for side, own, at in zip("ab", ids, shared))
        found = pair_correlations(a, b, least)
        same = met["blocka"] == met["blockb"]
        if same:
            # Within a block each pair appears twice; one of them serves both directions.
            found = np.where(np.tri(len(a), dtype=bool), np.nan, found)
            found = np.where(np.isnan(found), found.T, found)
        for own, others, matrix in [(*ids, found)] + ([] if same else [(*ids[::-1], found.T)]):
            rounded = np.floor(matrix * 10_000 + 0.5)
            i, j = _best(rounded, k)
            yield pd.DataFrame({"crypto_id": own[i], "peer_id": others[j], "correlation": matrix[i, j], "rounded": rounded[i, j]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, new = [], 0
        for met in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            found = list(pairs(met))
            kept, new = kept + found, new + sum(map(len, found))
            if new > 300_000:
                kept, new = [_closest(kept, k)], 0
        if kept:
            yield from pa.Table.from_pandas(_closest(kept, k), PAIR, preserve_index=False).to_batches(max_chunksize=100_000)

    return search


def _closest(found: list[pd.DataFrame], k: int) -> pd.DataFrame:
    """Each asset's ``k`` best pairs."""
    table = pd.concat(found).sort_values(["rounded", "peer_id"], ascending=[False, True])
    return table.groupby("crypto_id", sort=False).head(k)


def correlated_peers(returns: DataFrame, peers: int = 10, least: int = 30, block: int = 512) -> DataFrame:
    """(crypto_id, peer_rank, peer_id, correlation): the ``peers`` assets whose returns move most closely with each one's.

    ``returns`` has one row (crypto_id, date, daily_return) per asset and day.  Two assets form a
    pair if they share ``least`` dates and neither's returns are all equal on them.  Correlations
    are compared by four decimals; ties go to the smaller id.  A task holds two blocks of about
    ``block`` assets.
    """
    spark = returns.sparkSession
    blocks = max(1, -(-returns.select("crypto_id").distinct().count() // block))
    dealt = returns.where("daily_return is not null").select(F.pmod(F.xxhash64("crypto_id"), F.lit(blocks)).alias("block"), "crypto_id", F.unix_date("date").alias("day"), "daily_return")
    place = new_run_dir(spark, "blocks")
    # With a file for each block, Spark can deal them evenly to the tasks that read them.
    dealt.groupBy("block").applyInArrow(_pack, BLOCK).write.option("maxRecordsPerFile", 1).parquet(place)
    a, b = (spark.read.schema(BLOCK).parquet(place).select(*[F.col(c).alias(c + side) for c in ("block", "ids", "days", "returns")]) for side in "ab")
    met = a.hint("shuffle_replicate_nl").join(b, F.col("blocka") <= F.col("blockb"))
    best = met.mapInArrow(_best_pairs(peers, least), "crypto_id string, peer_id string, correlation double, rounded double")
    rank = F.row_number().over(Window.partitionBy("crypto_id").orderBy(F.desc("rounded"), "peer_id"))
    return best.withColumn("peer_rank", rank).where(F.col("peer_rank") <= peers).select("crypto_id", "peer_rank", "peer_id", "correlation")
