"""Benchmark decontamination with a positional inverted index over the training texts.

An item is any text to look for.  Its windows are its runs of ``window`` words; an item of fewer
words is one window.  The index stores the postings (text, position) of the items' rarest terms,
by their count in the corpus.  Subtracting a term's offset within the item from its positions
gives the places where the item would have to start.  A place that the lists of a window's rarest
terms share is compared word by word; a window is found only if all of its words agree.

Null texts and texts without words have no words and are never hit; null or empty items are never
found.  Repeated texts and repeated items give repeated results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.llm.texts import ascii_words, text_key
from marketpanel.session import new_run_dir

#: The items' distinct terms are broadcast up to this many (some tens of MB), and joined beyond it.
BROADCAST_TERMS = 1_000_000
RANGES = "array<struct<begin: int, end: int>>"


def _small(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if rows <= BROADCAST_TERMS else table


def item_terms(items: DataFrame, counts: DataFrame, window: int, rarest: int) -> DataFrame:
    """(item, term, offset) of the ``rarest`` terms of each window; ties go to the earlier word."""
    each = items.select("item", "n", F.posexplode("words").alias("offset", "term")).join(counts, "term", "left")
    ahead = Window.partitionBy("item").orderBy("offset").rowsBetween(0, window - 1)
    ranked = F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "term")).over(ahead))
    starts = each.withColumn("rare", F.slice(ranked, 1, rarest)).where(F.col("offset") <= F.greatest(F.col("n") - window, F.lit(0)))
    return starts.select("item", F.explode("rare").alias("rare")).select("item", "rare.term", "rare.offset").distinct()


def _ranges(words: Column, start: Column, item: Column, need: Column) -> Column:
    """Ranges of positions in ``words`` where at least ``need`` words in a row agree with the item."""
    n = F.size(item)
    differ = F.filter(F.sequence(F.lit(0), n - 1), lambda i: ~F.coalesce(F.get(words, start + i) == F.get(item, i), F.lit(False)))
    bounds = F.concat(F.array(F.lit(-1)), differ, F.array(n))
    runs = F.transform(
        F.sequence(F.lit(0), F.size(bounds) - 2),
        lambda i: F.struct((start + F.get(bounds, i) + 1).alias("begin"), (start + F.get(bounds, i + 1)).alias("end")),
    )
    return F.filter(runs, lambda r: r["end"] - r["begin"] >= need)


def covered(ranges: Column) -> Column:
    """Number of positions in any of the ranges."""
    start = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("total"))
    step = lambda done, r: F.struct(
        F.greatest(done["reach"], r["end"]).alias("reach"),
        (done["total"] + F.greatest(r["end"] - F.greatest(r["begin"], done["reach"]), F.lit(0))).alias("total"),
    )
    return F.aggregate(F.array_sort(ranges), start, step, lambda done: done["total"])


def find_items(texts: DataFrame, items: DataFrame, window: int = 13, rarest: int = 2, slack: int = 5) -> DataFrame:
    """``texts`` with the columns ``n_words``, ``hits``, ``items`` and ``near_items``.

    ``texts`` has a column text; ``items`` has item_id and text.  ``hits``: ranges (begin, end)
    of word positions inside found windows; they may overlap.  ``items``: ids, as strings, of the
    items with a found window, sorted.  ``near_items``: ids of the items whose rarest terms, three
    or all of them, lie within ``slack`` words of where one occurrence of the item would have
    them; exact matches are among them.  A null item_id counts as an empty string.
    """
    spark = texts.sparkSession
    folder = new_run_dir(spark, "phrases")
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = items.select(item_id.alias("item_id"), ascii_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = items.distinct().select(F.xxhash64("item_id", "words").alias("item"), "item_id", "words", F.size("words").alias("n"))
    items.write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")

    keyed = texts.select(text_key(F.col("text")).alias("of"), ascii_words(F.col("text")).alias("words"))
    terms = items.select(F.explode("words").alias("term")).distinct()
    counts = keyed.select(F.explode("words").alias("term")).join(_small(terms, terms.count()), "term").groupBy("term").count()
    item_terms(items, counts, window, rarest).write.parquet(f"{folder}/terms")
    rare = spark.read.parquet(f"{folder}/terms")

    lists = rare.select("term").distinct()
    postings = keyed.select("of", F.posexplode("words").alias("position", "term")).join(_small(lists, lists.count()), "term")
    postings.distinct().write.parquet(f"{folder}/postings")
    aligned = spark.read.parquet(f"{folder}/postings").join(rare, "term").withColumn("start", F.col("position") - F.col("offset"))

    # A window needs all of its rarest terms; an item shorter than that has fewer.
    agreed = aligned.groupBy("item", "of", "start").agg(F.count("*").alias("agree")).join(items.select("item", "n"), "item").where(F.col("agree") >= F.least(F.lit(rarest), "n"))
    agreed.select("item", "of", "start").write.parquet(f"{folder}/agreed")
    agreed = spark.read.parquet(f"{folder}/agreed")
    # Only the texts that may hold an item are moved to meet it.
    held_by = agreed.select("of").distinct()
    keyed, shared = keyed.join(_small(held_by, held_by.count()), "of", "left_semi"), agreed.join(items, "item")
    places = shared.select("of", "item_id", "start", F.col("words").alias("item_words"), F.least(F.lit(window), "n").alias("need"))
    found = keyed.join(places, "of").select("of", "item_id", _ranges(F.col("words"), F.col("start"), F.col("item_words"), F.col("need")).alias("ranges"))
    exact = found.where(F.size("ranges") > 0).distinct().groupBy("of").agg(
        F.flatten(F.collect_list("ranges")).alias("hits"), F.array_sort(F.collect_set("item_id")).alias("items")
    )

    # Every two starts at most slack apart share one of two overlapping rows of bins.
    bins = F.explode(F.array(F.floor(F.col("start") / (2 * slack)) * 2, F.floor((F.col("start") + slack) / (2 * slack)) * 2 + 1))
    held = rare.groupBy("item").agg(F.count("*").alias("terms")).join(items.select("item", "item_id"), "item")
    close = aligned.withColumn("bin", bins).groupBy("item", "of", "bin").agg(F.count_distinct("offset").alias("close")).join(held, "item")
    near = close.where(F.col("close") >= F.least(F.lit(3), "terms")).groupBy("of").agg(F.array_sort(F.collect_set("item_id")).alias("near_items"))

    none = F.expr("cast(array() as array<string>)")
    joined = texts.drop("hits", "items", "near_items", "n_words").withColumns({"_of": text_key(F.col("text")), "n_words": F.size(ascii_words(F.col("text")))})
    return joined.join(exact.withColumnRenamed("of", "_of"), "_of", "left").join(near.withColumnRenamed("of", "_of"), "_of", "left").drop("_of").withColumns({
        "hits": F.coalesce("hits", F.expr(f"cast(array() as {RANGES})")),
        "items": F.coalesce("items", none),
        "near_items": F.coalesce("near_items", none),
    })
