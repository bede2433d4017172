"""Removal of long passages that occur more than once anywhere in a corpus.

A byte is removed if a string of ``length`` bytes that covers it also starts elsewhere, in the
same text or in another.  The strings are judged on the input, so every copy of a passage goes.

How the work is split: each string of ``length`` bytes is assigned to its anchor, the substring
of a third of that length with the smallest hash.  Copies of a string share the anchor and its
offset, so strings only need comparing within one anchor.  Neighbouring strings with one anchor
form a block.

* Anchors that occur once are dropped: nothing there repeats.
* Blocks that occur in full elsewhere are repeats as they stand.
* What is left are the edges of passages.  Their text goes to shards by anchor, and each shard
  builds a run-length compressed suffix index (``run_index``) to find where the match ends.
* An anchor with more than ``shard_bytes`` of such text is not held in one task.  The strings of
  its blocks are hashed and counted by Spark instead, which gives the same answer.

Nulls and texts shorter than ``length`` have no repeats.  Rows are told apart by their text, not
by an id, so repeated rows and null ids are fine; equal texts count as repeats of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.hashing import SubstringHashes, text_buffers
from marketpanel.llm.run_index import long_repeats
from marketpanel.llm.texts import text_key
from marketpanel.session import new_run_dir

#: Texts are scanned in pieces of so many strings, so that a position fits the low bits below.
PIECE = 1 << 20
#: Bytes in one suffix index; sorting is fastest while it fits the processor's cache.
INDEX_BYTES = 200_000

KEY = ["key", "check"]
BLOCKS = "key long, check int, anchor long, block long, begin int, end int"
SPANS = "key long, check int, begin int, end int"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[: n - width + 1], before[width - 1 : n])


def text_blocks(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(anchor hash, block hash, begin, end) of a text's blocks.

    ``[begin, end)`` are the start positions of the strings in the block.
    """
    size = max(1, length // 3)
    width = length - size + 1
    found = []
    for start in range(0, len(data) - length + 1, PIECE):
        hashes = SubstringHashes(data[start : start + PIECE + length - 1])
        anchors = hashes.every(size)
        low = np.uint64((1 << 21) - 1)
        # The position in the low bits makes the leftmost of equal anchors the smallest.
        chosen = _sliding_min(anchors & ~low | np.arange(len(anchors), dtype=np.uint64), width) & low
        begin = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
        end = np.append(begin[1:], len(chosen))
        blocks = hashes.of(begin, end + length - 1)
        found.append((anchors[chosen[begin].astype(np.int64)].view(np.int64), blocks.view(np.int64), begin + start, end + start))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _find_blocks(length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_buffers(batch.column(2))
            keys, checks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            rows, parts, held = [], [], 0
            for i in np.flatnonzero(np.diff(offsets) >= length):
                parts.append(text_blocks(data[offsets[i] : offsets[i + 1]], length))
                rows.append((i, len(parts[-1][0])))
                held += rows[-1][1]
                if held > 200_000:
                    yield _block_batch(keys, checks, rows, parts)
                    rows, parts, held = [], [], 0
            if rows:
                yield _block_batch(keys, checks, rows, parts)

    return scan


def _block_batch(keys, checks, rows, parts) -> pa.RecordBatch:
    at = np.repeat(*(np.array(x) for x in zip(*rows, strict=True)))
    anchor, block, begin, end = (np.concatenate(x) for x in zip(*parts, strict=True))
    columns = [keys[at], checks[at], anchor, block, begin.astype(np.int32), end.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "check", "anchor", "block", "begin", "end"])


def _cut_blocks(length: int):
    """Cuts the listed blocks out of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_buffers(batch.column(0))
            wanted = batch.column(1)
            fields = wanted.flatten()
            row = np.repeat(np.arange(len(batch)), np.diff(wanted.offsets.to_numpy()))
            anchor, block, begin, end = (fields.field(k) for k in range(4))
            first = offsets[row] + begin.to_numpy()
            last = offsets[row] + end.to_numpy() + length - 1
            pieces = [data[a:b].tobytes() for a, b in zip(first, last, strict=True)]
            yield pa.RecordBatch.from_arrays([anchor, block, pa.array(pieces, pa.binary())], ["anchor", "block", "piece"])

    return cut


def _match_shard(length: int):
    """Start positions, within their block, of the strings that other blocks of the anchor hold too.

    Rows come sorted by anchor; whole anchors are gathered up to the size of one index.
    """

    def found(anchors: list, blocks: list, pieces: list) -> pa.RecordBatch:
        piece, begin, end = long_repeats(pieces, length)
        at = pa.array(piece)
        columns = [pa.array(anchors, pa.int64()).take(at), pa.array(blocks, pa.int64()).take(at), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, ["anchor", "block", "first", "last"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, blocks, pieces, held = [], [], [], 0
        for batch in batches:
            for anchor, block, piece in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if held > INDEX_BYTES and anchor != anchors[-1]:
                    yield found(anchors, blocks, pieces)
                    anchors, blocks, pieces, held = [], [], [], 0
                anchors.append(anchor)
                blocks.append(block)
                pieces.append(piece)
                held += len(piece)
        if pieces:
            yield found(anchors, blocks, pieces)

    return match


def _hash_strings(length: int):
    """One row per string of a block: its hash and its start position within the block."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, block, piece in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                hashes = SubstringHashes(np.frombuffer(piece, np.uint8)).every(length).view(np.int64)
                n = len(hashes)
                columns = [np.full(n, anchor), np.full(n, block), hashes, np.arange(n, dtype=np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor", "block", "string", "first"])

    return strings


def repeated_spans(texts: DataFrame, text: str = "text", length: int = 400, shard_bytes: int = 4_000_000) -> DataFrame:
    """Byte ranges ``[begin, end)`` to remove, by text (``key``, ``check``); ranges may overlap."""
    spark = texts.sparkSession
    keyed = texts.select(text_key(F.col(text)).alias("of"), F.col(text).alias("text")).select("of.*", "text")
    folder = new_run_dir(spark, "repeats")
    keyed.mapInArrow(_find_blocks(length), BLOCKS).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    anchors = blocks.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("block") != F.max("block")).alias("mixed")).where("n > 1")
    # Stored first: both sides of the join are then plain shuffles, and Spark can split a hot anchor.
    anchors.drop("n").write.parquet(f"{folder}/anchors")
    blocks.join(spark.read.parquet(f"{folder}/anchors"), "anchor").write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")
    whole = repeated.where("not mixed").select(*KEY, "begin", "end")

    one = F.min(F.struct(*KEY, "begin", "end")).alias("one")
    mixed = repeated.where("mixed").groupBy("anchor", "block").agg(F.count("*").alias("n"), one)
    mixed.select("anchor", "block", "n", "one.*").write.parquet(f"{folder}/mixed")
    mixed = spark.read.parquet(f"{folder}/mixed")
    copied = repeated.where("mixed").join(mixed.where("n > 1").select("anchor", "block"), ["anchor", "block"]).select(*KEY, "begin", "end")

    wanted = mixed.groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "block", "begin", "end")).alias("wanted"))
    cut = keyed.join(wanted, KEY).select("text", "wanted").mapInArrow(_cut_blocks(length), "anchor long, block long, piece binary")
    cut.groupBy("anchor", "block").agg(F.first("piece").alias("piece")).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    large = pieces.groupBy("anchor").agg(F.sum(F.octet_length("piece")).alias("size")).where(F.col("size") > shard_bytes).select("anchor")
    shards = pieces.join(large, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    matched = shards.mapInArrow(_match_shard(length), "anchor long, block long, first int, last int")
    strings = pieces.join(large, "anchor", "left_semi").mapInArrow(_hash_strings(length), "anchor long, block long, string long, first int")
    shared = strings.groupBy("anchor", "string").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    counted = strings.join(shared, ["anchor", "string"]).select("anchor", "block", "first", (F.col("first") + 1).alias("last"))
    edges = (
        matched.unionByName(counted)
        .join(mixed.where("n = 1"), ["anchor", "block"])
        .select(*KEY, (F.col("begin") + F.col("first")).alias("begin"), (F.col("begin") + F.col("last")).alias("end"))
    )
    return whole.unionByName(copied).unionByName(edges).distinct().withColumn("end", F.col("end") + (length - 1))


def _merge(spans: pd.Series) -> pd.Series:
    """Sorted, disjoint ranges as begin, end, begin, end ..., from ranges given the same way."""

    def merge(flat: np.ndarray) -> np.ndarray:
        begin, end = flat[0::2], flat[1::2]
        order = np.argsort(begin, kind="stable")
        begin, reach = begin[order], np.maximum.accumulate(end[order])
        fresh = np.append(True, begin[1:] > reach[:-1])
        return np.column_stack([begin[fresh], reach[np.append(fresh[1:], True)]]).ravel()

    return spans.map(merge)


def remove_repeats(texts: DataFrame, text: str = "text", length: int = 400, shard_bytes: int = 4_000_000) -> DataFrame:
    """``texts`` with two more columns, ``removed`` and ``remaining``.

    ``removed``: array of structs (begin, end), the removed byte ranges in order, empty if none.
    ``remaining``: the other bytes of the UTF-8 text, as binary; empty for a null text.  A range
    may begin or end inside a character.  Columns of ``texts`` with these names are replaced.
    """
    spans = repeated_spans(texts, text, length, shard_bytes)
    flat = spans.groupBy(*KEY).agg(F.flatten(F.collect_list(F.array("begin", "end"))).alias("flat"))
    merged = flat.select(F.struct(*KEY).alias("_text"), F.pandas_udf(_merge, "array<int>")("flat").alias("_flat"))
    data = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    pairs = F.sequence(F.lit(0), F.expr("cast(size(_flat) / 2 as int) - 1"))
    removed = F.transform(pairs, lambda i: F.struct(F.get("_flat", 2 * i).alias("begin"), F.get("_flat", 2 * i + 1).alias("end")))
    none = F.expr("cast(array() as array<struct<begin: int, end: int>>)")
    # What remains lies before the first range, between ranges and after the last.
    bounds = F.concat(F.array(F.lit(0)), F.col("_flat"), F.array(F.octet_length(data)))
    gaps = F.transform(F.sequence(F.lit(0), F.expr("cast(size(_flat) / 2 as int)")), lambda i: F.struct(F.get(bounds, 2 * i).alias("a"), F.get(bounds, 2 * i + 1).alias("b")))
    kept = F.aggregate(gaps, F.lit(b""), lambda done, g: F.concat(done, F.substring(data, g["a"] + 1, g["b"] - g["a"])))
    joined = texts.withColumn("_text", text_key(F.col(text))).join(merged, "_text", "left")
    return joined.withColumns({
        "removed": F.when(F.col("_flat").isNull(), none).otherwise(removed),
        "remaining": F.when(F.col("_flat").isNull(), data).otherwise(kept),
    }).drop("_text", "_flat")
