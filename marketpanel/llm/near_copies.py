"""Near-duplicate documents by Order MinHash, verified by banded alignment.

A text's shingles are its runs of five words, each labelled with how often it occurred before.
For each of ``SKETCHES`` hash functions, the three smallest shingles are taken and kept in text
order, so texts share a sketch if they share content in the same order.  Texts with a common
sketch are compared with one of them, the bucket's hub.  Those that do not end up in its group
choose another hub among themselves in the next round.

Texts that share a template or long passages meet in the same buckets without being near copies, so
a few hubs do not settle them.  All texts of buckets that still hold several groups are therefore
joined exactly.  Before that, each of them is compared with a few members of the large groups it shares
rare shingles with.  Most stragglers of a large group join it there, and never meet its other members.  With shingles ordered from rare to common, two texts that match share one among
the first fifth of the longer text and the first ninth of the shorter one (for 0.8), which leaves
out the template.  Any order gives the same matches; a good one gives few pairs to compare.

Two texts match if the words that align in order make up 0.8 or more of all their words.  Shared
shingles that keep their order pin the alignment down; between them, words align at the shift of the
shingles on either side.  The alignment looks only at a band of shifts; no match leaves it.  A changed
word spoils five shingles but only itself, so light edits all over a text do not hide a copy.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.components import connected_components
from marketpanel.llm.hashing import SubstringHashes, mix, text_buffers
from marketpanel.llm.texts import text_key
from marketpanel.session import new_run_dir, pass_small_batches

WORDS = 5
SKETCHES = 16
MINIMA = 3
#: Shingles hashed by all functions at once, which bounds memory for any text length.
BLOCK = 1 << 15
#: Counters that tell common shingles from rare ones, each for all shingles with the same low bits.
COUNTERS = 1 << 18
#: Members of a large group that a text is compared with before it meets all that share a rare shingle.
MEMBERS = 4
#: So many text keys, about 40 MB, are sent to all tasks to pick their texts; more are joined.
KEYS = 500_000
_FACTORS = np.random.default_rng(5).integers(0, 2**63, (SKETCHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: White space separates words; A-Z count as lower case.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[9:14] = 32


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each word."""
    text = np.concatenate([[np.uint8(32)], _FOLD[data], [np.uint8(32)]])
    letter = text != 32
    begin, end = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1, np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    return SubstringHashes(text).of(begin, end) if len(begin) else np.zeros(0, np.uint64)


def labelled_shingles(data: np.ndarray) -> np.ndarray:
    """A hash for each run of five words and the number of equal runs before it."""
    return shingles_of(word_hashes(data))


def shingles_of(word: np.ndarray) -> np.ndarray:
    if len(word) < WORDS:
        return np.zeros(0, np.uint64)
    n = len(word) - WORDS + 1
    run = word[:n].copy()
    for k in range(1, WORDS):
        run = run * np.uint64(0xD6E8FEB86659FD93) + word[k : k + n]
    run = mix(run)
    order = np.argsort(run, kind="stable")
    ordered = run[order]
    head = np.append(True, ordered[1:] != ordered[:-1])
    if head.all():
        return run
    place = np.arange(n)
    earlier = place - np.maximum.accumulate(np.where(head, place, 0))
    run[order] = mix(ordered + earlier.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return run


def order_sketches(shingles: np.ndarray) -> np.ndarray:
    """One hash for each function: its smallest shingles, in text order."""
    best = np.zeros((SKETCHES, 0), np.int64)
    for start in range(0, len(shingles), BLOCK):
        places = np.concatenate([best, np.tile(np.arange(start, min(start + BLOCK, len(shingles))), (SKETCHES, 1))], axis=1)
        values = shingles[places] * _FACTORS
        least = min(MINIMA, values.shape[1]) - 1
        chosen = np.argpartition(values, least, axis=1)[:, : least + 1]
        best = np.take_along_axis(places, chosen, axis=1)
    found = np.arange(SKETCHES, dtype=np.uint64)
    for column in np.sort(best, axis=1).T:
        found = mix(found * np.uint64(0xD6E8FEB86659FD93) + shingles[column])
    return found


def rising(values: list[int]) -> list[int]:
    """The places of a longest rising sequence."""
    ends, tails, before = [], [], []
    for at, value in enumerate(values):
        k = bisect_left(ends, value)
        before.append(tails[k - 1] if k else -1)
        ends[k : k + 1], tails[k : k + 1] = [value], [at]
    found, at = [], tails[-1] if tails else -1
    while at >= 0:
        found.append(at)
        at = before[at]
    return found[::-1]


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float, shingles: tuple[np.ndarray, np.ndarray] | None = None) -> float:
    """Words that align in order, as a share of all words of both texts; 0 if that is surely below ``least``.

    ``a`` and ``b`` are word hashes; their ``shingles`` are computed if they are not given.
    """
    total = len(a) + len(b)
    need = least * total / (1 + least)  # that many must align
    if min(len(a), len(b)) < max(need - 1e-9, WORDS):
        return 0.0
    x, y = shingles or (shingles_of(a), shingles_of(b))
    order = np.argsort(y)
    partner = order[np.minimum(np.searchsorted(y, x, sorter=order), len(y) - 1)]
    at = np.flatnonzero((y[partner] == x) & (np.abs(partner - np.arange(len(x))) <= total - 2 * need + 1e-9))
    partner = partner[at]
    if (partner[1:] < partner[:-1]).any():
        kept = rising(partner.tolist())
        at, partner = at[kept], partner[kept]
    if not len(at):
        return 0.0
    # Each word lies after one shared shingle and before the next; it aligns at the shift of either.
    place, shift = np.arange(len(a)), partner - at
    last = np.searchsorted(at, place, side="right") - 1
    after, before = place + shift[np.maximum(last, 0)], place + shift[np.minimum(last + 1, len(at) - 1)]
    same = [(to >= 0) & (to < len(b)) & (b[np.clip(to, 0, len(b) - 1)] == a) for to in (after, before)]
    to = np.where(same[0], after, before)[same[0] | same[1]]
    aligned = np.count_nonzero(to[1:] > np.maximum.accumulate(to)[:-1]) + 1
    return aligned / (total - aligned)


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets, data = text_buffers(batch.column(1))
        rows, found = [], []
        for i in range(len(batch)):
            shingles = labelled_shingles(data[offsets[i] : offsets[i + 1]])
            if len(shingles):
                rows.append(i)
                found.append(order_sketches(shingles))
        if rows:
            of = batch.column(0).take(pa.array(np.repeat(rows, SKETCHES)))
            yield pa.RecordBatch.from_arrays([of, pa.array(np.concatenate(found).view(np.int64))], ["of", "sketch"])


def _matching(least: float):
    def matching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_words, hub_shingles = None, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        for batch in batches:
            (starts, texts), (hub_starts, hub_texts) = text_buffers(batch.column(2)), text_buffers(batch.column(3))
            hubs, kept = batch.column(1).to_pylist(), []
            for i in range(len(batch)):
                if hubs[i] != hub:
                    hub, hub_words = hubs[i], word_hashes(hub_texts[hub_starts[i] : hub_starts[i + 1]])
                    hub_shingles = shingles_of(hub_words)
                own = word_hashes(texts[starts[i] : starts[i + 1]])
                if aligned_similarity(own, hub_words, least, (shingles_of(own), hub_shingles)) >= least - 1e-9:
                    kept.append(i)
            yield batch.select([0, 1]).take(pa.array(kept, pa.int64()))

    return matching


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        offsets, data = text_buffers(batch.column(2))
        for i in range(len(batch)):
            slots = labelled_shingles(data[offsets[i] : offsets[i + 1]]) & np.uint64(COUNTERS - 1)
            np.add.at(total, slots.astype(np.int64), 1)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])


def rare_shingles(shingles: np.ndarray, common: np.ndarray, least: float) -> tuple[np.ndarray, int]:
    """The rarest shingles in order, and how many of them count if the other text is no shorter.

    Two texts match only if the first shingle they share, in this order, is among these of both.
    """
    order = np.lexsort((shingles, common[(shingles & np.uint64(COUNTERS - 1)).astype(np.int64)]))
    n = len(shingles)
    longer, shorter = (int(n * (1 - share) + 1e-6) + 1 for share in (least, 2 * least / (1 + least)))
    return shingles[order[:longer]], min(shorter, n)


def _rare_rows(common: np.ndarray, least: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_buffers(batch.column(2))
            found, place, size, first = [np.zeros(0, np.uint64)], [np.zeros(0, int)], np.zeros(len(batch), int), np.zeros(len(batch), int)
            for i in range(len(batch)):
                shingles = labelled_shingles(data[offsets[i] : offsets[i + 1]])
                rare, first[i] = rare_shingles(shingles, common, least)
                found.append(rare)
                place.append(np.arange(len(rare)))
                size[i] = len(shingles)
            at, place = np.repeat(np.arange(len(batch)), [len(x) for x in found[1:]]), np.concatenate(place)
            columns = [batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)), pa.array(np.concatenate(found).view(np.int64))]
            columns += [pa.array(x.astype(np.int32)) for x in (size[at], place)] + [pa.array(place < first[at])]
            yield pa.RecordBatch.from_arrays(columns, ["of", "home", "shingle", "size", "place", "early"])

    return rows


def _rare_shingles(texts: DataFrame, stored, least: float) -> DataFrame:
    """The rare shingles of ``texts`` (of, home, text) that texts of several homes share."""
    counts = texts.mapInArrow(_count_shingles, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(COUNTERS, np.int64)
    common[counts["slot"].to_numpy()] = counts["n"].to_numpy()
    schema = "of struct<key: long, check: int>, home long, shingle long, size int, place int, early boolean"
    rare = stored("rare", texts.mapInArrow(_rare_rows(common, least), schema))
    mixed = rare.groupBy("shingle").agg(F.min("home").alias("a"), F.max("home").alias("b"), F.max(F.col("early").cast("int")).alias("early"))
    mixed = stored("mixed", mixed.where("a != b and early = 1").select("shingle"))
    return stored("shared", rare.join(mixed, "shingle"))


def _outside_largest(rare: DataFrame) -> DataFrame:
    """Rows of texts outside their shingle's largest home, with that home and its first member there, ``hub``."""
    homes = rare.groupBy("shingle", "home").agg(F.count("*").alias("n"), F.min("of").alias("hub"))
    largest = homes.groupBy("shingle").agg(F.max_by(F.struct("home", "hub"), F.struct("n", "home")).alias("most"))
    found = rare.join(largest.select("shingle", F.col("most.home").alias("largest"), "most.hub"), "shingle")
    return found.where("home != largest")


def _join_large_homes(rare: DataFrame, stored, matches) -> tuple[DataFrame, DataFrame]:
    """``rare`` with one home for those that a few comparisons link, and these links.

    Each text meets up to ``MEMBERS`` of a home, so the pairs grow with the texts, not with the homes.
    """
    few = F.slice(F.array_sort(F.collect_set("hub")), 1, MEMBERS)
    met = _outside_largest(rare).groupBy("of", "home", "largest").agg(few.alias("hubs"))
    met = stored("pairs-near", met.select("of", "home", "largest", F.explode("hubs").alias("hub")))
    links = matches("near", met.select("of", "hub"))
    # Texts with one new home are all linked to it, or in it from the start.
    moved = met.join(links, ["of", "hub"]).groupBy("home").agg(F.min("largest").alias("to"))
    joined = rare.join(moved, "home", "left").withColumn("home", F.coalesce("to", "home")).drop("to")
    return stored("joined", joined), links


def _open_pairs(rare: DataFrame, stored, least: float) -> DataFrame:
    """(of, hub): all pairs of texts in ``rare`` with different homes that may match."""
    # One of each pair is outside the shingle's largest group, so that group never meets itself.
    others = stored("others", _outside_largest(rare))
    a, b = others.alias("a"), rare.alias("b")
    need = (F.col("a.size") + F.col("b.size")) * (least / (1 + least)) - 1e-6
    left = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    role = F.when(F.col("a.size") < F.col("b.size"), F.col("a.early")).when(F.col("a.size") > F.col("b.size"), F.col("b.early")).otherwise(F.col("a.early") & F.col("b.early"))
    # Two texts outside the largest group would meet twice.
    once = (F.col("b.home") == F.col("a.largest")) | (F.col("a.of") < F.col("b.of"))
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.home") != F.col("b.home")) & once & role & (left >= need))
    return met.select(F.least("a.of", "b.of").alias("of"), F.greatest("a.of", "b.of").alias("hub")).distinct()


def near_copy_roots(texts: DataFrame, similarity: float = 0.8, rounds: int = 2) -> DataFrame:
    """(node, root): the texts, by text key, that have a near copy, and the group they belong to.

    ``rounds`` of comparing with hubs come before the exact join; they only save it work.
    """
    spark = texts.sparkSession
    pass_small_batches(spark)
    folder = new_run_dir(spark, "near-copies")
    stored = lambda name, table: table.write.parquet(f"{folder}/{name}") or spark.read.parquet(f"{folder}/{name}")
    keyed = texts.select(text_key(F.col("text")).alias("of"), "text").where("text is not null")
    sketches = members = stored("members-0", keyed.mapInArrow(_sketch_rows, "of struct<key: long, check: int>, sketch long").distinct())

    def texts_of(keys: DataFrame) -> DataFrame:
        """One row (of, text) for each key; other texts stay where they lie, unless there are too many keys."""
        return keyed.join(F.broadcast(keys) if keys.count() <= KEYS else keys, "of", "left_semi").dropDuplicates(["of"])

    def matches(name: str, pairs: DataFrame) -> DataFrame:
        needed = stored(f"needed-{name}", pairs.select("of").unionByName(pairs.select(F.col("hub").alias("of"))).distinct())
        found = stored(f"texts-{name}", texts_of(needed))
        both = pairs.join(found, "of").join(found.select(F.col("of").alias("hub"), F.col("text").alias("hub_text")), "hub")
        both = both.select("of", "hub", "text", "hub_text")
        return stored(f"links-{name}", both.mapInArrow(_matching(similarity), "of struct<key: long, check: int>, hub struct<key: long, check: int>"))

    links = spark.createDataFrame([], "of struct<key: long, check: int>, hub struct<key: long, check: int>")
    for number in range(rounds):
        # Two kinds of hub, so that a text that just misses one may still match the other.
        hub = F.when(F.col("sketch") % 2 == 0, F.min("of")).otherwise(F.max("of"))
        # Stored first: both sides of the join are then plain shuffles, and Spark can split a hot sketch.
        hubs = stored(f"hubs-{number}", members.groupBy("sketch").agg(hub.alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n"))
        rest = stored(f"rest-{number}", members.join(hubs, "sketch").where("of != hub"))
        pairs = stored(f"pairs-{number}", rest.select("of", "hub").distinct())
        found = matches(str(number), pairs)
        links = links.unionByName(found)
        if number < rounds - 1:
            # Texts that do not match their hub meet again without it.
            members = stored(f"members-{number + 1}", rest.join(found, ["of", "hub"], "left_anti").select("of", "sketch"))

    roots = connected_components(links)
    home = F.xxhash64(F.coalesce("root", "of")).alias("home")
    placed = stored("placed", sketches.join(roots.withColumnRenamed("node", "of"), "of", "left").select("of", "sketch", home))
    several = stored("several", placed.groupBy("sketch").agg(F.min("home").alias("a"), F.max("home").alias("b")).where("a != b").select("sketch"))
    open_ = stored("open", placed.join(several, "sketch").select("of", "home").distinct())
    unsettled = stored("unsettled", texts_of(open_.select("of")).join(open_, "of").select("of", "home", "text"))
    rare, near = _join_large_homes(_rare_shingles(unsettled, stored, similarity), stored, matches)
    found = near.unionByName(matches("open", stored("pairs-open", _open_pairs(rare, stored, similarity))))
    # The groups so far stand for the links they came from.
    return connected_components(roots.toDF("of", "hub").unionByName(found))


def _rooted(texts: DataFrame, similarity: float, *columns: Column) -> DataFrame:
    """``columns`` of each row, its text key ``_of`` and its group's ``_root``."""
    roots = near_copy_roots(texts, similarity).select(F.col("node").alias("_of"), F.col("root").alias("_root"))
    return texts.select(text_key(F.col("text")).alias("_of"), *columns).join(roots, "_of", "left").withColumn("_root", F.coalesce("_root", "_of"))


def near_copy_groups(texts: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``texts`` (doc_id, text and any others) with the columns group_key and group_id.

    Equal texts are always one group; texts of fewer than five words have no other partners.  All
    null texts are one group.  ``group_key`` names the group; ``group_id`` is its smallest doc_id,
    null only if all of them are.
    """
    rows = _rooted(texts, similarity, F.col("doc_id")).groupBy("_of", "_root").agg(F.min("doc_id").alias("_id"))
    ids = rows.groupBy("_root").agg(F.min("_id").alias("group_id"))
    groups = rows.join(ids, "_root").select("_of", "group_id", F.concat_ws("-", F.hex("_root.key"), F.hex("_root.check")).alias("group_key"))
    # The texts themselves move once, to meet what was found out from their keys.
    return texts.drop("group_id", "group_key").withColumn("_of", text_key(F.col("text"))).join(groups.hint("merge"), "_of").drop("_of")


def keep_one_of_each_group(texts: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row of each group of near copies: that with the smallest doc_id, a null one only if there is no other."""
    row = F.struct(F.xxhash64("text", "doc_id").alias("key"), F.hash("text", "doc_id").alias("check"))
    rows = _rooted(texts, similarity, F.col("doc_id"), row.alias("_row"))
    first = rows.groupBy("_root").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row")).alias("first"))
    # Rows with equal keys already lie together after the join, so the texts move only once.
    chosen = texts.withColumn("_row", row).join(first.select("first._row").hint("merge"), "_row", "left_semi")
    return chosen.dropDuplicates(["_row"]).drop("_row")
