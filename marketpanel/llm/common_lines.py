"""Quality rules for text: repetition within a document, and lines that many documents share.

Menus, notices and other boilerplate show up as lines that recur across the documents of one
host.  Lines are normalised and hashed, the distinct documents that hold each line are counted
per host, lines above the host's limit are removed, and a document that loses most of its words
is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.session import new_run_dir

#: White space between words: the ASCII characters space, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8


def words(text: Column) -> Column:
    """Runs of anything but ASCII white space; a null text has none."""
    return F.coalesce(F.array_remove(F.split(text, SPACE), ""), F.expr("cast(array() as array<string>)"))


def with_text_statistics(texts: DataFrame, text: str = "text") -> DataFrame:
    """``texts`` with counts of its words, their characters, symbols and repetitions, all long.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``, words
    inside a run of eight words that occurs at least twice in the text.  All are 0 for a null text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\f\r"))) > 0)
    starts = F.when(F.size("_words") >= WINDOW, F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1))).otherwise(F.expr("cast(array() as array<int>)"))
    counted = texts.withColumns({"_words": words(whole), "_lines": lines}).withColumns({
        "_runs": F.transform(starts, lambda i: F.xxhash64(F.slice("_words", i, WINDOW))),
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.aggregate("_words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)),
        "n_symbols": F.size(F.split(whole, "[#*$%&|<>]")).cast("long") - 1,
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    }).drop("_words", "_lines")
    # Most texts repeat no run, so only the others are sorted: equal runs then stand side by side.
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    ordered = F.when(repeats, F.array_sort(F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at")))))
    counted = counted.withColumn("_runs", ordered)
    same = lambda run, i: F.coalesce(run["run"] == F.get("_runs", i - 1)["run"], F.lit(False)) | F.coalesce(run["run"] == F.get("_runs", i + 1)["run"], F.lit(False))
    found = F.array_sort(F.transform(F.filter("_runs", same), lambda run: run["at"]))
    start = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("n"))
    step = lambda done, at: F.struct((at + WINDOW).alias("reach"), (done["n"] + at + WINDOW - F.greatest(done["reach"], at)).alias("n"))
    return counted.withColumn("n_repeat_words", F.coalesce(F.aggregate(found, start, step, lambda done: done["n"]), F.lit(0).cast("long"))).drop("_runs")


def remove_common_lines(
    texts: DataFrame, text: str = "text", host: str = "source", most_documents: int = 20, most_share: float = 0.002, least_words: int = 5, least_left: float = 0.3
) -> DataFrame:
    """``texts`` with the columns ``removed_words``, ``removed_lines``, ``depleted`` and ``remaining``.

    A line is removed if more than ``most_documents`` documents of its host hold it, and more than
    ``most_share`` of them.  Lines are compared in lower case, with every digit as 0 and white space
    as one space.  Equal texts of a host count as one document: which copies stay is for
    deduplication to decide.  ``depleted`` is true if fewer than ``least_words`` words remain, or
    less than ``least_left`` of them.  ``remaining``: the other lines, joined by line feeds.
    A null text stays null and counts as depleted; null hosts form one host.
    """
    spark, texts = texts.sparkSession, texts.drop("removed_words", "removed_lines", "depleted", "remaining")
    name = F.coalesce(F.col(host).cast("string"), F.lit(""))
    key = F.struct(F.xxhash64(name, text).alias("key"), F.hash(name, text).alias("check"))
    plain = F.lower(F.btrim(F.regexp_replace(F.regexp_replace("line", "[0-9]", "0"), SPACE, " "), F.lit(" ")))
    lines = texts.select(name.alias("host"), key.alias("_of"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    lines = lines.select("host", "_of", "at", F.size(words(F.col("line"))).alias("n"), F.when(plain != "", F.xxhash64(plain)).alias("line")).distinct()
    folder = new_run_dir(spark, "lines")
    lines.write.parquet(folder)
    lines = spark.read.parquet(folder)

    sizes = lines.select("host", "_of").distinct().groupBy("host").agg(F.count("*").alias("documents"))
    holders = lines.where(F.col("line").isNotNull()).select("host", "line", "_of").distinct().groupBy("host", "line").agg(F.count("*").alias("holders"))
    common = holders.where(F.col("holders") > most_documents).join(sizes, "host").where(F.col("holders") > most_share * F.col("documents"))
    marked = lines.join(common.select("host", "line", F.lit(True).alias("common")), ["host", "line"], "left")
    flags = marked.groupBy("_of").agg(
        F.sum("n").alias("_all"),
        F.coalesce(F.sum(F.when(F.col("common"), F.col("n"))), F.lit(0).cast("long")).alias("removed_words"),
        F.count("common").alias("removed_lines"),
        F.transform(F.array_sort(F.collect_list(F.struct("at", F.col("common").isNotNull().alias("common")))), lambda x: x["common"]).alias("_common"),
    )
    left = F.col("_all") - F.col("removed_words")
    return (
        texts.withColumn("_of", key)
        .join(flags, "_of", "left")
        .withColumns({
            "removed_words": F.coalesce("removed_words", F.lit(0).cast("long")),
            "removed_lines": F.coalesce("removed_lines", F.lit(0).cast("long")),
            "depleted": F.coalesce((left < least_words) | (left < least_left * F.col("_all")), F.lit(True)),
            "remaining": F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.get("_common", i)), "\n"),
        })
        .drop("_of", "_all", "_common")
    )
