"""Phrases whose words occur together more often than apart, mined as relations of occurrences.

The texts of a language are stored in blocks.  A block's relation says which phrase begins at which
place, by number, sorted by place, with a gap between pieces of text that a phrase must not span.
The phrases of one more word come from merging the relation with itself at adjacent places.  Only
occurrences of frequent phrases go on to the next length, since a phrase cannot be more frequent than
its parts.

Blocks send each phrase and its count to the part of its language that it belongs to.  The part adds
them up and answers with a number for each frequent phrase, the same for all blocks.  Only words are
sent as text: two numbers of shorter phrases stand exactly for a longer one.  The texts of frequent
phrases are put together from those numbers at the end, once for each phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.llm.hashing import SubstringHashes, mix, text_buffers
from marketpanel.session import new_run_dir

#: A-Z count as lower case.  Blanks separate words; punctuation and line ends separate pieces.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] = np.arange(97, 123)
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\v\f\r")] = 2

#: ``groups``: the number of the phrase at each place, 0 for none.  Blocks' own words have numbers of their own.
RELATION = "lang string, block long, parts long, groups binary"
#: A row for each block, with the numbers of its phrases, and one for each frequent phrase.
ANSWER = "lang string, part long, block long, often binary, numbers binary, number long, first long, second long, phrase string, f long"


def words_in_place(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """The word at each place, by its number from 1 on in the second result; 0 between pieces.

    A line end follows each word.
    """
    data = _FOLD[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
    kind = _KIND[data]
    letter = kind == 0
    edges = np.flatnonzero(np.diff(letter.view(np.int8), prepend=0))
    begin, end = edges[::2], edges[1::2]
    gaps = np.cumsum(np.diff(np.searchsorted(np.flatnonzero(kind == 2), begin), prepend=0) > 0)
    data[end], letter[end] = 10, True
    words = lines(data[letter], np.cumsum(end - begin + 1)).dictionary_encode()
    groups = np.zeros(len(begin) + int(gaps.max(initial=0)), np.uint32)
    groups[np.arange(len(begin)) + gaps] = words.indices.to_numpy() + 1
    return groups, words.dictionary


def lines(data: np.ndarray, ends: np.ndarray | None = None) -> pa.Array:
    """The lines in ``data``, each with its line end."""
    offsets = np.append(0, np.flatnonzero(data == 10) + 1 if ends is None else ends).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def pack(numbers: np.ndarray) -> bytes:
    """Unsigned numbers byte plane by byte plane, so that the many small ones compress well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes()


def unpack(planes: bytes, kind: type = np.uint32) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _joined(arrays: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *arrays])


def _blocks(size: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        done = TaskContext.get().partitionId() << 32

        def block(lang: str) -> pa.RecordBatch:
            groups, words = words_in_place(held.pop(lang))
            columns = [pa.array([x]) for x in (lang, done, np.count_nonzero(groups), pack(groups), text_buffers(words)[1].tobytes())]
            return pa.RecordBatch.from_arrays(columns, ["lang", "block", "n_words", "groups", "words"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.setdefault(lang, []).append(text.as_py())
                sizes[lang] = sizes.get(lang, 0) + len(held[lang][-1])
                if sum(sizes.values()) > size:
                    largest = max(sizes, key=sizes.get)
                    sizes.pop(largest)
                    yield block(largest)
                    done += 1
        while held:
            yield block(next(iter(held)))
            done += 1

    return blocks


class Phrases:
    """The phrases that can be formed from a block's relation: its own words, or pairs of adjacent phrases."""

    def __init__(self, row: dict):
        self.row, groups = row, unpack(row["groups"])
        self.length = len(groups)
        if "words" in row:
            self.places = np.flatnonzero(groups)
            self.local = groups[self.places] - 1
            self.keys = lines(np.frombuffer(row["words"], np.uint8))
            ends = text_buffers(self.keys)[0]
            hashes = SubstringHashes(np.frombuffer(row["words"], np.uint8)).of(ends[:-1], ends[1:])
            order = np.arange(len(self.keys))
        else:
            self.places = np.flatnonzero((groups[:-1] > 0) & (groups[1:] > 0))
            pairs = groups[self.places].astype(np.uint64) << np.uint64(32) | groups[self.places + 1]
            self.local, self.keys = pd.factorize(pairs)
            hashes, order = mix(self.keys), np.argsort(self.keys)
        part = (hashes % np.uint64(row["parts"])).astype(np.min_scalar_type(row["parts"]))
        #: The phrases as they are sent: by part, pairs in rising order.
        self.order = order[np.argsort(part[order], kind="stable")]
        self.part = part[self.order]

    def sent(self) -> pa.RecordBatch:
        own, begin = np.unique(self.part, return_index=True)
        ends = [*begin[1:], len(self.part)]
        counts = np.bincount(self.local, minlength=len(self.keys)).astype(np.uint32)[self.order]
        if "words" in self.row:
            offsets, data = text_buffers(self.keys.take(pa.array(self.order)))
            keys = [data[offsets[a] : offsets[b]].tobytes() for a, b in zip(begin, ends)]
        else:
            ordered = self.keys[self.order]
            keys = [pack(ordered[a:b]) for a, b in zip(begin, ends)]
        same = [pa.repeat(self.row[name], len(own)).cast(kind) for name, kind in (("lang", pa.string()), ("parts", pa.int64()), ("block", pa.int64()))]
        columns = [*same, pa.array(own.astype(np.int64)), pa.array(keys, pa.binary()), pa.array([pack(counts[a:b]) for a, b in zip(begin, ends)], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "parts", "block", "part", "keys", "counts"])

    def numbered(self, numbers: np.ndarray) -> np.ndarray:
        """The relation of these phrases, given their numbers in the order in which they were sent."""
        named, groups = np.zeros(len(self.keys), np.uint32), np.zeros(self.length, np.uint32)
        named[self.order] = numbers
        groups[self.places] = named[self.local]
        return groups


def _send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            yield Phrases(batch.slice(i, 1).to_pylist()[0]).sent()


def _answer(words: bool, least: int):
    """Counts the phrases of one part and numbers the frequent ones, the most frequent first."""

    def answer(part: pa.Table) -> pa.Table:
        lang, parts, own = (part[name][0].as_py() for name in ("lang", "parts", "part"))
        counts = [unpack(x) for x in part["counts"].to_pylist()]
        if words:
            found = lines(np.frombuffer(b"".join(part["keys"].to_pylist()), np.uint8)).dictionary_encode()
            codes, keys = found.indices.to_numpy(), found.dictionary
        else:
            codes, keys = pd.factorize(np.concatenate([unpack(x, np.uint64) for x in part["keys"].to_pylist()]))
        f = np.bincount(codes, np.concatenate(counts), len(keys)).astype(np.int64)
        often = np.flatnonzero(f >= least)
        often = often[np.argsort(-f[often], kind="stable")]
        number = np.zeros(len(keys), np.uint32)
        number[often] = np.arange(len(often)) * parts + own + 1
        sent = np.split(number[codes], np.cumsum([len(x) for x in counts])[:-1])
        phrases = {"lang": pa.repeat(lang, len(often)), "number": number[often].astype(np.int64), "f": f[often]}
        if words:
            phrases["phrase"] = pa.array([x[:-1].decode() for x in keys.take(pa.array(often)).to_pylist()], pa.string())
        else:
            phrases |= {"first": (keys[often] >> np.uint64(32)).astype(np.int64), "second": (keys[often] & np.uint64(0xFFFFFFFF)).astype(np.int64)}
        answers = {"lang": part["lang"], "part": part["part"], "block": part["block"]}
        answers |= {"often": pa.array([np.packbits(x > 0).tobytes() for x in sent], pa.binary()), "numbers": pa.array([pack(x[x > 0]) for x in sent], pa.binary())}
        fields = {name: {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind] for name, kind in (x.split() for x in ANSWER.split(", "))}
        whole = lambda columns, n: pa.table({name: columns.get(name, pa.nulls(n, kind)) for name, kind in fields.items()})
        return pa.concat_tables([whole(answers, len(part)), whole(phrases, len(often))])

    return answer


def _keep(relation: pa.Table, answers: pa.Table) -> pa.Table:
    """A block's relation of its frequent phrases."""
    row = relation.to_pylist()[0]
    phrases, numbers = Phrases(row), []
    sizes = dict(zip(*(x.tolist() for x in np.unique(phrases.part, return_counts=True))))
    for answer in answers.sort_by("part").to_pylist():
        often = np.unpackbits(np.frombuffer(answer["often"], np.uint8), count=sizes[answer["part"]]).astype(np.uint32)
        often[often > 0] = unpack(answer["numbers"])
        numbers.append(often)
    groups = phrases.numbered(_joined(numbers, np.uint32))
    return pa.table({"lang": [row["lang"]], "block": [row["block"]], "parts": [row["parts"]], "groups": [pack(groups)]})


def frequent_phrases(texts: DataFrame, longest: int = 4, least: int = 30, block: int = 8_000_000) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times or more in a language, and the languages' words.

    Returns (lang, phrase, size, f) and (lang, n).  ``texts`` has the columns lang and text.  A task
    holds about ``block`` bytes of text at a time, or the longest text.
    """
    spark = texts.sparkSession
    folder = new_run_dir(spark, "phrases")
    stored = lambda name, table: table.write.parquet(f"{folder}/{name}") or spark.read.parquet(f"{folder}/{name}")
    texts = texts.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    relation = stored("words", texts.mapInArrow(_blocks(block), "lang string, block long, n_words long, groups binary, words binary"))
    totals = relation.groupBy("lang").agg(F.sum("n_words").alias("n"))
    # The phrases sent to one part take about as much memory as a block.
    parts = totals.select("lang", F.expr(f"1 + 4 * n div {block}").alias("parts"))
    relation = relation.join(F.broadcast(parts), "lang").drop("n_words")
    found = []
    for size in range(1, longest + 1):
        sent = relation.mapInArrow(_send, "lang string, parts long, block long, part long, keys binary, counts binary")
        answers = stored(f"answers-{size}", sent.groupBy("lang", "part").applyInArrow(_answer(size == 1, least), ANSWER))
        phrases = answers.where("block is null")
        if size > 1:
            first, second = (found[-1].select("lang", F.col("number").alias(name), F.col("phrase").alias(f"{name}_phrase")) for name in ("first", "second"))
            text = F.concat_ws(" ", "first_phrase", F.substring_index("second_phrase", " ", -1))
            phrases = phrases.drop("phrase").join(first, ["lang", "first"]).join(second, ["lang", "second"]).withColumn("phrase", text)
        found.append(stored(f"frequent-{size}", phrases.select("lang", "number", "phrase", F.lit(size).alias("size"), "f")))
        if size < longest:
            own = answers.where("block is not null").select("block", "part", "often", "numbers")
            relation = stored(f"relation-{size}", relation.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(_keep, RELATION))
    phrases = found[0]
    for longer in found[1:]:
        phrases = phrases.unionByName(longer)
    return phrases.drop("number"), totals


def collocations(texts: DataFrame, longest: int = 4, least: int = 30, top: int = 2000, covered: int = 80, block: int = 8_000_000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language whose words belong together.

    ``a`` counts a phrase, ``l`` and ``r`` its two parts at the cut where they belong together
    least, ``n`` all words of the language.  The score is 2,000,000 * a / (l + r), rounded down: a
    million if the parts never occur apart.  A phrase goes if a longer one that contains it occurs
    in ``covered`` percent of its places or more.  Ties go to the more frequent phrase, then to the
    first by its bytes.  A null text is empty; a null language is ``und``.
    """
    phrases, totals = frequent_phrases(texts, longest, least, block)
    whole = lambda column: F.col(column).cast("decimal(19,0)")
    parts = phrases.select("lang", "phrase", "f")
    candidates = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))
    joined = lambda begin, length: F.array_join(F.slice("words", begin, length), " ")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("f").alias("a"), "k", joined(F.lit(1), F.col("k")).alias("first"), joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    cuts = cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
    cuts = cuts.withColumns({"a_": whole("a"), "l_": whole("l"), "r_": whole("r")}).withColumn("score", F.expr("(2000000 * a_) div (l_ + r_)"))
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")

    inner = candidates.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("begin", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    inner = inner.select("lang", joined(F.col("begin"), F.col("length")).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    alone = weakest.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * whole("longer") < covered * whole("a")))

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = alone.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
