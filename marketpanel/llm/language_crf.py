"""Language identification that labels every word with a linear-chain conditional random field.

A word's features are its byte n-grams, those that touch its ends (affixes) among them, and the
word itself (lexicon).  Learned transitions between neighbouring words' languages let a text switch
between them.  Forward-backward gives each word's probabilities; a text's language is the one with
the largest mean.

Training uses a bounded sample.  Its lines are joined into texts that switch between languages, as
single-language lines alone would teach that languages never mix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.hashing import SubstringHashes
from marketpanel.session import pass_small_batches

#: Feature weights are kept in a table per n-gram order and one for whole words.
ORDERS = (2, 3, 4)
SLOTS = 1 << 16
#: Bytes whose features are computed at once, which bounds memory for any text length.
SLICE = 1 << 16
#: Words scored at once; a row of weights is held for each of their bytes.
SCORED = 1 << 14
#: Texts scanned together hold about so many bytes, or are one longer text.
BATCH = 1 << 20
#: Words that one step of the scan covers in each of the chunks it runs side by side.
CHUNK = 256
RESULT = "struct<lang_pred: string, score: double, certainty: double, runs: array<struct<lang: string, words: int>>>"

#: Lower-case letters and all bytes beyond ASCII stay; everything else separates words.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)


@dataclass
class Features:
    """Of the words in a buffer: where they begin, and the table slots of their features."""

    begin: np.ndarray
    first: np.ndarray  # of each word, its first such position
    slots: list[np.ndarray]  # by n-gram order, one for each position
    whole: np.ndarray  # one for each word


def word_features(data: np.ndarray) -> Features:
    """``data`` is one slice of text in UTF-8."""
    text = np.concatenate([[np.uint8(32)], _LETTERS[data], np.full(4, 32, np.uint8)])
    letter = text != 32
    begin, end = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1, np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    used = np.flatnonzero(letter[:-4] | letter[1:-3])  # n-grams may start at the space before a word
    wide = text.astype(np.uint32)
    value, slots = wide[used], []
    for order in range(2, max(ORDERS) + 1):
        value = value * np.uint32(0x01000193) ^ wide[used + order - 1]
        if order in ORDERS:
            slots.append(((value * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16))
    first = np.searchsorted(used, begin - 1)
    whole = (SubstringHashes(text).of(begin, end) >> np.uint64(48)).astype(np.uint16) if len(begin) else np.zeros(0, np.uint16)
    return Features(begin - 1, first, slots, whole)


def line_features(lines: list[bytes]) -> Features:
    """Features of lines laid end to end, computed for some of them at a time."""
    ends = np.cumsum([len(x) for x in lines])
    groups = np.flatnonzero(np.diff(ends // SLICE, prepend=-1))
    parts, at, positions = [], 0, 0
    for a, b in zip(groups, [*groups[1:], len(lines)]):
        data = np.frombuffer(b"".join(lines[a:b]), np.uint8)
        part = word_features(data)
        parts.append(Features(part.begin + at, part.first + positions, part.slots, part.whole))
        at, positions = at + len(data), positions + len(part.slots[0])
    join = lambda arrays: np.concatenate(list(arrays))
    slots = [join(p.slots[i] for p in parts) for i in range(len(ORDERS))]
    return Features(join(p.begin for p in parts), join(p.first for p in parts), slots, join(p.whole for p in parts))


def _normal(x: np.ndarray) -> np.ndarray:
    return x / x.sum(-1, keepdims=True)


def marginals(emission: np.ndarray, starts: np.ndarray, transition: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over texts laid end to end: (probabilities of each word, forward values).

    ``emission``: positive, a row per word.  ``starts``: true for the first word of a text.  All
    chunks of ``CHUNK`` words are run side by side, first as transfer matrices between their ends,
    which are then chained, so a very long text takes no longer than many short ones.
    """
    n, k = emission.shape
    chunks = -(-n // CHUNK)
    e = np.ones((chunks * CHUNK, k))
    e[:n] = emission / emission.max(1, keepdims=True)
    e = e.reshape(chunks, CHUNK, k).transpose(1, 0, 2).copy()
    new = np.zeros(chunks * CHUNK, bool)
    new[:n] = starts
    new[n : n + 1] = True  # the words that fill the last chunk are a text of their own
    new = new.reshape(chunks, CHUNK).T
    fresh = [np.flatnonzero(x) for x in new]

    carry = np.tile(np.eye(k), (chunks, 1, 1))
    for t in range(CHUNK):
        moved = (carry.reshape(-1, k) @ transition).reshape(chunks, k, k)
        if len(at := fresh[t]):
            moved[at] = carry[at].sum(2, keepdims=True) * prior
        moved *= e[t][:, None]
        carry = moved / moved.sum((1, 2), keepdims=True)
    left, right = np.empty((chunks, k)), np.ones((chunks, k))
    left[0] = prior
    for c in range(1, chunks):
        left[c] = _normal(left[c - 1] @ carry[c - 1])
    for c in range(chunks - 1, 0, -1):
        right[c - 1] = _normal(carry[c] @ right[c])

    forward = np.empty_like(e)
    now = left
    for t in range(CHUNK):
        moved = now @ transition
        if len(at := fresh[t]):
            moved[at] = prior
        forward[t] = now = _normal(moved * e[t])
    found = np.empty_like(e)
    now = right
    for t in range(CHUNK - 1, -1, -1):
        found[t] = _normal(forward[t] * now)
        ahead = now * e[t]
        now = ahead @ transition.T
        if len(at := fresh[t]):
            now[at] = 1  # what comes before a text's first word does not depend on it
        now = _normal(now)
    flat = lambda x: x.transpose(1, 0, 2).reshape(-1, k)[:n]
    return flat(found), flat(forward)


class LanguageTagger:
    """The weights of a trained field."""

    def __init__(self, languages: list[str]):
        k = len(languages)
        self.languages = languages
        self.grams = np.zeros((len(ORDERS), SLOTS, k), np.float32)
        self.words = np.zeros((SLOTS, k), np.float32)
        self.switch = np.zeros((k, k))
        self.prior = np.full(k, 1 / k)

    def _scores(self, f: Features) -> np.ndarray:
        if not len(f.begin):
            return np.zeros((0, len(self.languages)), np.float32)
        found, bounds = self.words.take(f.whole, axis=0), np.append(f.first, len(f.slots[0]))
        for at in range(0, len(f.first), SCORED):
            first = f.first[at : at + SCORED]
            part = slice(first[0], bounds[at + len(first)])
            total = self.grams[0].take(f.slots[0][part], axis=0)
            for table, slots in zip(self.grams[1:], f.slots[1:], strict=True):
                total += table.take(slots[part], axis=0)
            found[at : at + SCORED] += np.add.reduceat(total, first - first[0], axis=0)
        return found

    def _transition(self) -> np.ndarray:
        return np.exp(self.switch - self.switch.max())

    def fit(self, texts: list[list[tuple[int, str]]], rounds: int = 40, rate: float = 0.3) -> None:
        """``texts``: each a list of (language index, line).  Ascends the likelihood of all labels."""
        lines = [(language, f"{line}\n".encode(), i == 0) for text in texts for i, (language, line) in enumerate(text)]
        f = line_features([x[1] for x in lines])
        line = np.searchsorted(np.cumsum([len(x[1]) for x in lines]), f.begin, side="right")
        gold = np.eye(len(self.languages))[np.array([x[0] for x in lines])[line]]
        text = np.cumsum([x[2] for x in lines])[line]
        starts = np.append(True, text[1:] != text[:-1])
        inner = np.flatnonzero(~starts)
        word = np.repeat(np.arange(len(gold)), np.diff(np.append(f.first, len(f.slots[0]))))
        squares = [np.full_like(x, 1e-2) for x in (self.grams, self.words, self.switch)]
        for _ in range(rounds):
            score = self._scores(f).astype(np.float64)
            emission, transition = np.exp(np.maximum(score - score.max(1, keepdims=True), -30)), self._transition()
            found, forward = marginals(emission, starts, transition, self.prior)
            # The joint probability of neighbours, from forward values and what the rest adds.
            ahead = found[inner] / np.maximum(forward[inner - 1] @ transition, 1e-300)
            pairs = transition * (forward[inner - 1].T @ ahead)
            change = (gold - found).astype(np.float32)
            columns = range(len(self.languages))
            steps = (
                np.stack([np.stack([np.bincount(slots, change[word, c], SLOTS) for c in columns], 1) for slots in f.slots]),
                np.stack([np.bincount(f.whole, change[:, c], SLOTS) for c in columns], 1),
                gold[inner - 1].T @ gold[inner] - pairs,
            )
            for weights, step, square in zip((self.grams, self.words, self.switch), steps, squares, strict=True):
                square += step**2
                weights += rate * step / np.sqrt(square)

    def word_probabilities(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(text, probabilities) of each word."""
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        begin, score, at = [], [], 0
        while at < len(data):
            end = min(at + SLICE, len(data))
            if end < len(data):  # cut where a word ends, if one does
                gap = np.flatnonzero(_LETTERS[data[at:end]] == 32)
                end = at + int(gap[-1]) + 1 if len(gap) else end
            f = word_features(data[at:end])
            begin.append(f.begin + at)
            score.append(self._scores(f))
            at = end
        text = np.searchsorted(np.cumsum([len(x) + 1 for x in texts]), np.concatenate(begin), side="right")
        score = np.concatenate(score)
        if not len(text):
            return text, score
        emission = np.exp(np.maximum(score - score.max(1, keepdims=True), -30)).astype(np.float64)
        return text, marginals(emission, np.append(True, text[1:] != text[:-1]), self._transition(), self.prior)[0]

    def label(self, column: pa.Array, with_runs: bool) -> pa.Array:
        """A struct of ``RESULT`` for each text."""
        texts, parts, first, size = column.to_pylist(), [], 0, 0
        for i, text in enumerate(texts):
            size += len(text or "")
            if size > BATCH or i == len(texts) - 1:
                parts.append(self._label(texts[first : i + 1], with_runs))
                first, size = i + 1, 0
        return pa.concat_arrays(parts) if parts else self._label([], with_runs)

    def _label(self, texts: list[str | None], with_runs: bool) -> pa.Array:
        usable = [any(map(str.isalpha, text or "")) for text in texts]
        text, found = self.word_probabilities([t.encode() if ok else b"" for t, ok in zip(texts, usable, strict=True)])
        k, n = len(self.languages), np.maximum(np.bincount(text, minlength=len(texts)), 1)
        mean = np.stack([np.bincount(text, found[:, c], len(texts)) for c in range(k)], 1) / n[:, None]
        best = mean.argmax(1)
        names = np.array([*self.languages, "und"], object)
        pred = names[np.where(usable, best, k)]
        score = np.where(usable, np.minimum(mean[np.arange(len(texts)), best], 1.0), 0.0)
        certainty = np.where(usable, np.minimum(np.bincount(text, found.max(1), len(texts)) / n, 1.0), 0.0)
        if with_runs and len(text):
            label = found.argmax(1)
            head = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (label[1:] != label[:-1])))
            offsets = np.searchsorted(text[head], np.arange(len(texts) + 1))
            lang, size = names[label[head]], np.diff(np.append(head, len(text)))
        else:
            offsets, lang, size = np.zeros(len(texts) + 1, int), np.array([], object), np.array([], int)
        runs = pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(size, pa.int32())], ["lang", "words"])
        return pa.StructArray.from_arrays(
            [pa.array(pred, pa.string()), pa.array(score, pa.float64()), pa.array(certainty, pa.float64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs)],
            ["lang_pred", "score", "certainty", "runs"],
        )


def train_tagger(labelled: DataFrame, lines_per_language: int = 1500, characters: int = 1000, seed: int = 11) -> LanguageTagger:
    """Learns from the columns text and lang; rows where either is null are left out.

    One line is drawn from each of about ``lines_per_language`` texts of each language, and at most
    ``characters`` of it are used.  That bounds what reaches the driver, whatever the corpus holds.
    With no such row, every text will be ``und``.
    """
    rows = labelled.where("text is not null and lang is not null and trim(text) != ''").select("text", F.col("lang").cast("string").alias("lang"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageTagger(["und"])
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000))
    share = F.lit(0)
    for language, count in counts.items():
        share = F.when(F.col("lang") == language, int(1e6 * min(1, lines_per_language / count)) + 1).otherwise(share)
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(line) > 20)
    lines = F.when(F.size(lines) > 0, lines).otherwise(F.array("text"))
    chosen = rows.where(draw < share).select("lang", lines.alias("lines"), draw.alias("draw"))
    sample = chosen.select("lang", F.substring(F.get("lines", F.pmod("draw", F.size("lines")).cast("int")), 1, characters).alias("line")).distinct()
    tagger = LanguageTagger(sorted(counts))
    found = sorted((tagger.languages.index(r["lang"]), r["line"]) for r in sample.collect())
    order = np.random.default_rng(seed).permutation(len(found))
    tagger.fit([[found[i] for i in order[at : at + 4]] for at in range(0, len(order), 4)])
    return tagger


def identify_language(texts: DataFrame, tagger: LanguageTagger, with_runs: bool = True) -> DataFrame:
    """``texts`` with the columns lang_pred, score, certainty and, if asked for, runs.

    ``lang_pred``: a learned language, or ``und`` for a text that is null or has no letter, whose
    score is 0.  ``score``: the mean probability of that language over the words.  ``certainty``: the
    mean probability of each word's own language, which is high for a clear text in several languages
    too.  ``runs``: array of (lang, words), the languages in reading order with the number of words in
    a row.
    """

    def label(text: pa.Array) -> pa.Array:
        return tagger.label(text, with_runs)

    pass_small_batches(texts.sparkSession)
    # Spark copies a deterministic function into each filter on its result, and would label texts twice.
    found = texts.withColumn("_found", F.arrow_udf(label, RESULT).asNondeterministic()("text"))
    names = ("lang_pred", "score", "certainty", "runs") if with_runs else ("lang_pred", "score", "certainty")
    return found.withColumns({name: F.col(f"_found.{name}") for name in names}).drop("_found")
