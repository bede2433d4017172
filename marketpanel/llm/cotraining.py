"""Quality classification by co-training on two views of a document.

One classifier sees the words of the text, the other its metadata: source, language, size and
layout.  Both learn from the labelled sample.  In each round, each of them labels the unlabelled
documents it is surest of, and the other learns from those that it does not contradict.  A held-out part of the labelled
sample calibrates both views and weighs them against each other; the result scores every document.

All unlabelled documents take part, whatever their number: they are scored where they lie, and only
the number of good and bad ones for each slot is gathered.  These counts give a view its first
weights, which the labelled sample, which is bounded, then corrects.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.hashing import SubstringHashes, text_buffers
from marketpanel.session import new_run_dir

SLOTS = 1 << 18
META_SLOTS = 1 << 14
VIEWS = "struct<words: array<int>, metadata: array<int>>"
RESULT = "struct<text_score: double, metadata_score: double, score: double>"
_FOLD = np.full(256, 32, np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[48:58] = 48  # digits count as one
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)


def word_slots(data: np.ndarray) -> np.ndarray:
    """A slot for each distinct word of a text, in lower case."""
    text = np.concatenate([[np.uint8(32)], _FOLD[data], [np.uint8(32)]])
    letter = text != 32
    begin, end = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1, np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    return np.unique(SubstringHashes(text).of(begin, end) % np.uint64(SLOTS)).astype(np.int32) if len(begin) else np.zeros(0, np.int32)


def metadata_slots(data: np.ndarray, source: str | None, lang: str | None) -> np.ndarray:
    """Slots for the source, the language and the ranges that size and layout fall in."""
    count = np.bincount(data, minlength=256)
    n = max(len(data), 1)
    letters = max(int(count[65:91].sum() + count[97:123].sum()), 1)
    shares = (
        count[65:91].sum() / letters,  # capitals
        (count[33:48].sum() + count[58:65].sum() + count[91:97].sum() + count[123:127].sum()) / n,  # punctuation
        count[48:58].sum() / n,
        count[[35, 36, 37, 38, 42, 124]].sum() / n,  # the symbols #$%&*|
        (count[32] + 1) / n,
    )
    values = [f"size {int(np.log2(n))}", f"lines {int(np.log2(n / (count[10] + 1) + 1))}", f"source {source}", f"lang {lang}"]
    values += [f"share {k} {int(np.log2(x + 2e-3) * 2)}" for k, x in enumerate(shares)]
    joined = np.frombuffer("".join(values).encode(), np.uint8)
    ends = np.cumsum([len(x.encode()) for x in values])
    return np.unique(SubstringHashes(joined).of(np.append(0, ends[:-1]), ends) % np.uint64(META_SLOTS)).astype(np.int32)


def both_views(text: pa.Array, source: pa.Array, lang: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
    offsets, data = text_buffers(text)
    rows = [data[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return [word_slots(x) for x in rows], [metadata_slots(*x) for x in zip(rows, source.to_pylist(), lang.to_pylist(), strict=True)]


def _view_rows(text: pa.Array, source: pa.Array, lang: pa.Array) -> pa.Array:
    slots = pa.list_(pa.int32())
    return pa.StructArray.from_arrays([pa.array(view, slots) for view in both_views(text, source, lang)], ["words", "metadata"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sums(weights: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    sizes = np.array([len(x) for x in rows], int)
    at = np.repeat(np.arange(len(rows)), sizes)
    return np.bincount(at, weights[np.concatenate([*rows, np.zeros(0, np.int32)])], len(rows))


def _telling(n: float, held: np.ndarray, good: float, both: np.ndarray, evidence: float) -> np.ndarray:
    """Slots whose chi-squared statistic exceeds ``evidence``, from the counts of documents."""
    spread = held * (n - held) * good * (n - good)
    return (held >= 3) & (n * (n * both - held * good) ** 2 > evidence * np.maximum(spread, 1))


def weights_of_counts(bad: np.ndarray, fine: np.ndarray, evidence: float = 15.0) -> np.ndarray:
    """Log odds of each slot that tells good from bad; the last count is that of all documents."""
    n_bad, n_fine = float(bad[-1]), float(fine[-1])
    bad, fine = bad[:-1].astype(float), fine[:-1].astype(float)
    odds = np.log((fine + 1) / (n_fine + 2)) - np.log((bad + 1) / (n_bad + 2))
    return np.where(_telling(n_bad + n_fine, bad + fine, n_fine, fine, evidence), odds, 0.0)


def fit_linear(
    rows: list[np.ndarray], target: np.ndarray, slots: int, first: np.ndarray | None = None, steps: int = 80, rate: float = 0.3, decay: float = 1e-4, evidence: float = 15.0
) -> tuple[np.ndarray, float]:
    """Logistic regression on the presence of slots: (weights, bias).

    Only slots whose chi-squared statistic with the target exceeds ``evidence`` get a weight.  The
    many words that say nothing would otherwise drown the few that do.  ``first`` are weights to
    start from; they are scaled to fit the rows and then corrected.
    """
    base, base_bias = np.zeros(slots), 0.0
    if first is not None and first.any():
        sums = _sums(first, rows)
        spread = max(float(sums.std()), 1e-9)
        scale, base_bias = _fit_dense(sums[:, None] / spread, target)
        base = first * max(scale, 0.0) / spread
    known = _sums(base, rows) + base_bias
    at, flat = np.repeat(np.arange(len(rows)), [len(x) for x in rows]), np.concatenate(rows)
    n, held, both = len(rows), np.bincount(flat, minlength=slots), np.bincount(flat, target[at], slots)
    seen = _telling(n, held, target.sum(), both, evidence)
    at, flat = at[seen[flat]], flat[seen[flat]]
    share = np.clip(target.mean(), 1e-3, 1 - 1e-3)
    importance = np.where(target > 0.5, 0.5 / share, 0.5 / (1 - share))
    weights, bias, squares, bias_square = np.zeros(slots), 0.0, np.full(slots, 1e-2), 1e-2
    for _ in range(steps):
        error = importance * (target - _sigmoid(known + np.bincount(at, weights[flat], len(rows)) + bias))
        step = np.bincount(flat, error[at], slots) - decay * len(rows) * weights
        squares += step**2
        weights += rate * step / np.sqrt(squares)
        bias_square += error.sum() ** 2
        bias += rate * error.sum() / np.sqrt(bias_square)
    return base + weights, base_bias + bias


def _fit_dense(x: np.ndarray, target: np.ndarray, steps: int = 25) -> np.ndarray:
    """Logistic regression on a few columns by Newton's method, with a last column for the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _sigmoid(x @ w)
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w)), x.T @ (target - p) - 1e-2 * w)
    return w


def _together(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Both views' sums and the lower one: a document that either view finds bad is bad."""
    a, b = np.clip(a, -6, 6), np.clip(b, -6, 6)
    return np.column_stack([a, b, np.minimum(a, b)])


@dataclass
class CoTrained:
    """Both views' weights and the calibration that combines them."""

    text: tuple[np.ndarray, float]
    metadata: tuple[np.ndarray, float]
    text_scale: np.ndarray
    metadata_scale: np.ndarray
    combined: np.ndarray

    def scores(self, words: list[np.ndarray], metadata: list[np.ndarray]) -> np.ndarray:
        """Probabilities by the text, by the metadata and by both: three columns."""
        a, b = _sums(self.text[0], words) + self.text[1], _sums(self.metadata[0], metadata) + self.metadata[1]
        columns = [a * self.text_scale[0] + self.text_scale[1], b * self.metadata_scale[0] + self.metadata_scale[1], _together(a, b) @ self.combined[:-1] + self.combined[-1]]
        return _sigmoid(np.column_stack(columns))


def _sample(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows; each copy of a text is drawn by itself, so many copies do not come together."""
    share = min(1.0, most / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(1_000_000)) < int(share * 1e6) + 1)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, slot) of every slot in a column of lists."""
    return np.repeat(np.arange(len(column)), column.value_lengths().to_numpy()), column.flatten().to_numpy()


def _by_view(fitted: dict[str, tuple[np.ndarray, float]]):
    def sums(*columns: pa.Array) -> pa.Array:
        found = []
        for (weights, bias), column in zip(fitted.values(), columns, strict=True):
            row, slot = _flat(column)
            found.append(pa.array(np.bincount(row, weights[slot], len(column)) + bias))
        return pa.StructArray.from_arrays(found, [*fitted])

    return sums


def _count_passed(fitted: dict[str, tuple[np.ndarray, float]], limits: dict[str, tuple[float, float]]):
    """Documents by slot of the receiving view and by label; slot -1 counts them all."""
    sums = _by_view(fitted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {(name, label): np.zeros(len(fitted[name][0]) + 1, np.int64) for name in fitted for label in (0, 1)}
        for batch in batches:
            text, metadata = (x.to_numpy() for x in sums(*batch.columns).flatten())
            for name, own, giver, other, column in (("text", text, "metadata", metadata, 0), ("metadata", metadata, "text", text, 1)):
                row, slot = _flat(batch.column(column))
                # The receiver does not object.
                for label, passed in enumerate(((other <= limits[giver][0]) & (own < 1), (other >= limits[giver][1]) & (own > -0.5))):
                    total[name, label][:-1] += np.bincount(slot[passed[row]], minlength=len(fitted[name][0]))
                    total[name, label][-1] += passed.sum()
        for (name, label), counts in total.items():
            counts = np.append(counts[-1], counts[:-1])
            used = np.flatnonzero(counts)
            columns = [pa.array([name] * len(used), pa.string()), pa.array(np.full(len(used), label, np.int32)), pa.array((used - 1).astype(np.int32)), pa.array(counts[used])]
            yield pa.RecordBatch.from_arrays(columns, ["view", "label", "slot", "n"])

    return count


def pass_labels(pool: DataFrame, fitted: dict[str, tuple[np.ndarray, float]], each: float, share: float) -> dict[str, np.ndarray]:
    """First weights for each view, from the documents of ``pool`` (words, metadata) that the other is surest of."""
    sums = pool.select(F.arrow_udf(_by_view(fitted), "struct<text: double, metadata: double>")("words", "metadata").alias("sums"))
    ends = [each * (1 - share), 1 - each * share]
    found = sums.agg(*[F.percentile_approx(f"sums.{name}", ends, 10_000).alias(name) for name in fitted]).first()
    if found["text"] is None:
        return {}
    limits = {name: tuple(found[name]) for name in fitted}
    counts = pool.mapInArrow(_count_passed(fitted, limits), "view string, label int, slot int, n long").groupBy("view", "label", "slot").agg(F.sum("n").alias("n")).toArrow()
    view, label, slot, n = (counts[name].to_numpy() for name in ("view", "label", "slot", "n"))
    first = {}
    for name, (weights, _) in fitted.items():
        total = np.zeros((2, len(weights) + 1), np.int64)
        own = view == name
        total[label[own], slot[own]] = n[own]  # -1 is the last
        first[name] = weights_of_counts(*total)
    return first


def co_train(texts: DataFrame, good: Column, labelled: int = 12_000, rounds: int = 3, each: float = 0.05) -> CoTrained:
    """Learns from ``texts`` (text, source, lang) where ``good`` is true or false; null is unlabelled.

    ``labelled`` bounds the labelled sample.  Whole texts are turned into slots where they lie; only
    the slots, at most ``SLOTS`` for a text of any length, are gathered, and of unlabelled texts only
    counts.  In each round a view passes on the ``each`` share of unlabelled texts it is surest of, in
    the proportion of good and bad among the labels.  Without any label, all scores are 0.5.
    """
    rows = texts.where("text is not null").select("text", F.col("source").cast("string"), F.col("lang").cast("string"), good.alias("good"))
    views = F.arrow_udf(_view_rows, VIEWS)("text", "source", "lang")
    drawn = _sample(rows.where("good is not null"), labelled).select(F.xxhash64("text").alias("key"), "good", views.alias("views"))
    found = drawn.select("key", "good", "views.*").toArrow().combine_chunks().sort_by([("key", "ascending"), ("good", "ascending")])
    if not len(found):
        return CoTrained((np.zeros(SLOTS), 0.0), (np.zeros(META_SLOTS), 0.0), np.zeros(2), np.zeros(2), np.zeros(4))
    folder = new_run_dir(texts.sparkSession, "unlabelled")
    rows.where("good is null").select(views.alias("views")).select("views.*").write.parquet(folder)
    pool = texts.sparkSession.read.schema("words array<int>, metadata array<int>").parquet(folder)
    words, metadata = ([row.values.to_numpy() for row in found[name]] for name in ("words", "metadata"))
    label = np.array([float(x) for x in found["good"].to_pylist()])
    pick = lambda view, at: [view[i] for i in at]
    order = np.random.default_rng(1).permutation(len(label))
    held, train = order[: len(label) // 4], np.sort(order[len(label) // 4 :])
    views = {"text": (words, SLOTS), "metadata": (metadata, META_SLOTS)}
    first: dict[str, np.ndarray] = {}
    for number in range(rounds + 1):
        fitted = {name: fit_linear(pick(view, train), label[train], slots, first.get(name)) for name, (view, slots) in views.items()}
        if number < rounds:
            first = pass_labels(pool, fitted, each * (number + 1), label[train].mean())
    a, b = (_sums(fitted[name][0], pick(view, held)) + fitted[name][1] for name, (view, _) in views.items())
    target = label[held]
    return CoTrained(fitted["text"], fitted["metadata"], _fit_dense(a[:, None], target), _fit_dense(b[:, None], target), _fit_dense(_together(a, b), target))


def score_quality(texts: DataFrame, model: CoTrained, least: float = 0.5) -> DataFrame:
    """``texts`` (text, source, lang and others) with text_score, metadata_score, score and kept.

    Scores are probabilities that the document is good.  A null text counts as empty and is never
    kept, nor is an empty one.
    """

    def score(text: pa.Array, source: pa.Array, lang: pa.Array) -> pa.Array:
        found = model.scores(*both_views(text, source, lang))
        return pa.StructArray.from_arrays([pa.array(x) for x in found.T], ["text_score", "metadata_score", "score"])

    scored = texts.withColumn("_found", F.arrow_udf(score, RESULT)("text", F.col("source").cast("string"), F.col("lang").cast("string")))
    scored = scored.withColumns({name: F.col(f"_found.{name}") for name in ("text_score", "metadata_score", "score")}).drop("_found")
    return scored.withColumn("kept", (F.col("score") >= least) & (F.length(F.coalesce("text", F.lit(""))) > 0))
