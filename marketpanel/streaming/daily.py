"""Prices and metrics as they stood after each landing day.

Every landing day is a batch of its own.  An asset carries its state from day to day: per quoted date
the winning quote and its metrics.  A batch changes the dates it quotes, and metrics are computed anew
from the earliest of them on, with the 31 rows before it.  What differs from the state is written as
changes of that landing day.  So the work of a day follows from its quotes and not from the length of
the history, and a backlog of many days is one Spark job that still gives every day's tables.

An asset's state is bounded by the span of dates, whatever the number of its quotes.  Each run is
stored as one version, so a stop leaves the last complete run.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel import schemas
from marketpanel.operators.cleaning import normalize_missing
from marketpanel.operators.metrics import METRIC_COLUMNS
from marketpanel.sources.versions import VersionedTables
from marketpanel.streaming.ingest import landed_day, pending_batches

AMOUNTS = ("price_usd", "market_cap", "total_volume")
METRICS = ("daily_return", "volatility_7d", "volatility_30d", "volume_change_24h")
#: A date's winning quote and metrics, as rows of an array with one column per date.
FIELDS = (*AMOUNTS, *METRICS)
#: Rows before a changed date that its metrics depend on.
CONTEXT = 31
FOLDED = "crypto_id string, landing_day date, date date, " + ", ".join(f"{name} double" for name in FIELDS) + ", first_day int, seqs binary, state binary"


def _change(values: np.ndarray) -> np.ndarray:
    """Percent change from the value before; NaN after a zero or a missing value."""
    before = values[:-1]
    found = np.full(len(values), np.nan)
    np.divide(values[1:], before, out=found[1:], where=before != 0)
    return (found - 1) * 100


def _deviation(returns: np.ndarray, rows: int) -> np.ndarray:
    """Sample deviation of each ``rows`` returns in a row; NaN unless all are there."""
    found = np.full(len(returns), np.nan)
    if len(returns) >= rows:
        found[rows - 1 :] = np.lib.stride_tricks.sliding_window_view(returns, rows).std(axis=1, ddof=1)
    return found


def refresh(state: np.ndarray, first: int, end: int) -> None:
    """Computes the metrics of the columns from ``first`` to ``end``, the last quoted one, anew."""
    quoted = ~np.isnan(state[0, :end])
    before, rows = np.flatnonzero(quoted[max(0, first - 4 * CONTEXT) : first]) + max(0, first - 4 * CONTEXT), np.flatnonzero(quoted[first:]) + first
    if len(before) < CONTEXT:  # many days are missing
        before = np.flatnonzero(quoted[:first])
    state[len(AMOUNTS) :, first:end] = np.nan
    if not len(rows):
        return
    before = before[-CONTEXT:]
    rows = np.concatenate([before, rows])
    price, volume = state[0, rows], state[2, rows]
    missing = np.isnan(volume)
    if missing.any():
        if missing[0]:
            earlier = np.flatnonzero(quoted[: rows[0]] & ~np.isnan(state[2, : rows[0]]))
            volume[0] = state[2, earlier[-1]] if len(earlier) else np.nan
        volume = volume[np.maximum.accumulate(np.where(missing, 0, np.arange(len(volume))))]
    returns, fresh = _change(price), rows[len(before) :]
    for row, found in enumerate((returns, _deviation(returns, 7), _deviation(returns, 30), _change(volume)), len(AMOUNTS)):
        state[row, fresh] = found[len(before) :]


def _winners(date: np.ndarray, seq: np.ndarray) -> np.ndarray:
    """Which quotes, in order of arrival, have a larger ``seq`` than all quotes of their date before them."""
    order = np.argsort(date, kind="stable")
    rank = np.unique(seq, return_inverse=True)[1][order] + np.cumsum(np.diff(date[order], prepend=date[order[0]]) > 0) * len(seq)
    newer = np.empty(len(seq), bool)
    newer[order] = np.diff(np.maximum.accumulate(rank), prepend=-1) > 0
    return newer


def fold_days(quotes: dict[str, np.ndarray], first_day: int, seqs: np.ndarray, state: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, list]:
    """Applies an asset's quotes, sorted by landing day, to its state.

    Returns the new state and arrays (landing days, dates, values) of what the days changed.  Metrics
    look only backward, so days that do no more than add later dates are computed together with the
    day before them.
    """
    low, high = int(quotes["date"].min()), int(quotes["date"].max()) + 1
    start, end = (min(first_day, low), max(first_day + len(seqs), high)) if len(seqs) else (low, high)
    own = slice(first_day - start, first_day - start + len(seqs)) if len(seqs) else slice(0, 0)
    wider, newest = np.full((len(FIELDS), end - start), np.nan), np.full(end - start, np.iinfo(np.int64).min)
    wider[:, own], newest[own] = state, seqs
    state, changes = wider, []
    newer = _winners(quotes["date"], quotes["seq"]) & (quotes["seq"] > newest[quotes["date"] - start])
    if not newer.any():
        return start, newest, state, changes
    quotes = {name: values[newer] for name, values in quotes.items()}
    at, amounts = quotes["date"] - start, np.stack([quotes[name] for name in AMOUNTS])
    # A quote without a price keeps its date out of the table.
    amounts[:, np.isnan(amounts[0])] = np.nan
    days, begins = np.unique(quotes["landing_day"], return_index=True)
    firsts, reaches = np.minimum.reduceat(at, begins), np.maximum(np.maximum.accumulate(np.maximum.reduceat(at, begins) + 1), own.stop)
    heads = np.flatnonzero(firsts < np.concatenate([[end], reaches[:-1]]))
    begins = np.append(begins, len(at))
    for head, until in zip(heads, [*heads[1:], len(days)]):
        rows, first, reach = slice(begins[head], begins[until]), firsts[head], reaches[until - 1]
        before = state[:, first:reach].copy()
        newest[at[rows]], state[: len(AMOUNTS), at[rows]] = quotes["seq"][rows], amounts[:, rows]
        refresh(state, first, reach)
        now = state[:, first:reach]
        differs = np.flatnonzero(((now != before) & ~(np.isnan(now) & np.isnan(before))).any(axis=0))
        if len(differs):
            landed = days[head + np.searchsorted(reaches[head:until], differs + first, side="right")]
            changes.append((landed, differs + first + start, now[:, differs]))
    return start, newest, state, changes


def _fold(quotes: pa.Table, carried: pa.Table) -> pa.Table:
    first_day, seqs, state = 0, np.zeros(0, np.int64), np.zeros((len(FIELDS), 0))
    if len(carried):
        kept = carried.to_pylist()[0]
        first_day, seqs = kept["first_day"], np.frombuffer(kept["seqs"], np.int64)
        state = np.frombuffer(kept["state"]).reshape(len(FIELDS), -1)
    changes = []
    if len(quotes):
        quotes = quotes.sort_by("landing_day")
        first_day, seqs, state, changes = fold_days({name: quotes[name].to_numpy() for name in quotes.column_names if name != "crypto_id"}, first_day, seqs, state)
    n = sum(len(dates) for _, dates, _ in changes)
    days = [np.concatenate([np.zeros(0, int), *x]).astype(np.int32) for x in ([landed for landed, _, _ in changes], [dates for _, dates, _ in changes])]
    values = np.concatenate([np.zeros((len(FIELDS), 0)), *[x for _, _, x in changes]], axis=1)
    # The last row carries the state.
    own = (carried if len(carried) else quotes)["crypto_id"][0].as_py()
    columns = [pa.array([own] * (n + 1), pa.string())]
    columns += [pa.array([*x.tolist(), None], pa.int32()).cast(pa.date32()) for x in days]
    columns += [pa.array(np.append(x, np.nan), from_pandas=True) for x in values]
    columns += [pa.array([None] * n + [x], kind) for x, kind in ((first_day, pa.int32()), (seqs.tobytes(), pa.binary()), (state.tobytes(), pa.binary()))]
    return pa.table(columns, ["crypto_id", "landing_day", "date", *FIELDS, "first_day", "seqs", "state"])


class DailyTables:
    """The price and metrics tables after each landing day, in one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.tables = spark, VersionedTables(spark, path)

    def commits(self) -> set:
        """(landing day, content) of each batch applied so far."""
        return {(r["day"], r["content"]) for r in self.tables.read_all("days").collect()} if self.tables.latest() else set()

    def apply(self, raw: DataFrame) -> None:
        """Apply the landing days of ``raw`` that are new, or have got more rows since they were applied.

        A day's rows may be repeated or land again at any time: of all quotes of an asset-day, the
        one with the largest ``seq`` counts.  Quotes without a price are also set aside in ``quarantine``.
        """
        pending = pending_batches(raw, self)
        if not pending:
            return
        start = dt.datetime.combine(min(pending), dt.time(), dt.timezone.utc)
        # One row per landing day, so this is small whatever the table's size.
        days = F.broadcast(self.spark.createDataFrame([(day,) for day in pending], "landing_day date"))
        quotes = normalize_missing(raw.where(F.col("landed_at") >= F.lit(start))).withColumn("landing_day", landed_day()).join(days, "landing_day")
        amounts = [F.col(c).alias(name) for c, name in zip(("price", "market_cap", "volume"), AMOUNTS)]
        last = quotes.groupBy("crypto_id", "date", "landing_day").agg(F.max(F.struct("seq", *amounts)).alias("quote"))
        last = last.select("crypto_id", F.unix_date("landing_day").alias("landing_day"), F.unix_date("date").alias("date"), "quote.*")
        # Folding takes long for its few bytes, so Spark must not merge these partitions.
        last = last.repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")), "crypto_id")
        latest = self.tables.latest()
        carried = latest.read("folded") if latest else self.spark.createDataFrame([], FOLDED)
        carried = carried.where("date is null").select("crypto_id", "first_day", "seqs", "state")
        with self.tables.next() as run:
            run.write("folded", last.groupBy("crypto_id").cogroup(carried.groupBy("crypto_id")).applyInArrow(_fold, FOLDED).withColumn("run", F.lit(run.number)))
            run.write("quarantine", quotes.where("price is null").withColumn("reason", F.lit("null_price")))
            run.write("days", self.spark.createDataFrame([(day.isoformat(), content) for day, content in pending.items()], "day string, content string"))

    def changes(self) -> DataFrame:
        """What each landing day changed: one row per asset-day with its new values, all NULL if it was removed."""
        if self.tables.latest() is None:
            return self.spark.createDataFrame([], FOLDED + ", run long").drop("first_day", "seqs", "state")
        return self.tables.read_all("folded").where("date is not null").drop("first_day", "seqs", "state")

    def _after(self, landing_day: dt.date | None) -> DataFrame:
        changes = self.changes()
        if landing_day is not None:
            changes = changes.where(F.col("landing_day") <= F.lit(landing_day))
        last = changes.groupBy("crypto_id", "date").agg(F.max(F.struct("run", "landing_day", *FIELDS)).alias("row"))
        return last.select("crypto_id", "date", *[f"row.{name}" for name in FIELDS]).where("price_usd is not null")

    def prices(self, landing_day: dt.date | None = None) -> DataFrame:
        """The price table now, or as it stood after ``landing_day``."""
        return self._after(landing_day).select(*schemas.PRICES.names)

    def metrics(self, landing_day: dt.date | None = None) -> DataFrame:
        """The metrics table now, or as it stood after ``landing_day``."""
        rows = self._after(landing_day).where("daily_return is not null")
        return rows.withColumn("market_cap_rank", F.lit(None).cast("int")).select(*METRIC_COLUMNS)
