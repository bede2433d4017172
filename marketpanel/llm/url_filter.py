"""URL filtering with a cascade of Bloom filters that answers exactly.

The keys of all URLs in the corpus are known, so a list of unwanted keys can be stored without
error: the first filter holds the listed keys, the second the other keys of the corpus that pass
the first by mistake, the third the listed keys that pass the second, and so on until none is
left.  The first filter that a key fails tells whether it is listed.  Pages are then judged by a
few bit tests, without a join, while the filters fit the size limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.texts import lower_ascii
from marketpanel.session import new_run_dir

BITS_PER_KEY = 10
HASHES = 7
#: 32 MB: what a level may take when it is sent to every task.
MOST_BITS = 1 << 28


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): empty for a null URL or one without ``://``.

    The host ends at the first of ``/?#`` and is lower-cased in A-Z; the path ends at ``?`` or ``#``.
    """
    begin = F.locate("://", url)
    rest = F.when(begin > 0, F.substring(url, begin + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    pattern = "^([^/?#]*)([^?#]*)"
    return lower_ascii(F.regexp_extract(rest, pattern, 1)), F.regexp_extract(rest, pattern, 2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as written, else null.

    A rule is a domain and a path, such as ``example.net/en/``.  It fits the domain and its
    subdomains where the path starts with the rule's.  Equally long rules: the first by name.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def _places(key: Column, size: int, level: int) -> list[Column]:
    """The bits of a key in a filter of ``size`` bits."""
    first, step = F.xxhash64(key, F.lit(2 * level)), F.xxhash64(key, F.lit(2 * level + 1))
    return [F.pmod(F.shiftrightunsigned(first, 2) + i * F.shiftrightunsigned(step, 8), F.lit(size)) for i in range(HASHES)]


def _filter_bits(keys: DataFrame, size: int, level: int) -> DataFrame:
    """One row, one array of longs: the filter that holds ``keys``."""
    bits = keys.select(F.explode(F.array(*_places(F.col("key"), size, level))).alias("bit"))
    used = bits.select(F.shiftright("bit", 6).alias("word"), F.expr("shiftleft(1L, cast(bit % 64 as int))").alias("bits"))
    every = keys.sparkSession.range(size // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = used.unionByName(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return words.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"]).alias("bits"))


class FilterCascade:
    """Exact membership in a set of keys, for every key of a known universe."""

    def __init__(self, universe: DataFrame, most_bits: int = MOST_BITS):
        """``universe``: the columns key (string, distinct, not null) and listed (boolean)."""
        spark = universe.sparkSession
        folder = new_run_dir(spark, "urls")
        universe.write.parquet(f"{folder}/keys")
        self.keys = spark.read.parquet(f"{folder}/keys")
        self.levels: list[tuple[Column, int]] = []
        self.exact = False
        rest = self.keys
        while count := (held := rest.where(F.col("listed") == (len(self.levels) % 2 == 0))).count():
            level, size = len(self.levels), -(-count * BITS_PER_KEY // 64) * 64
            if size > most_bits:
                self.exact = True  # too large to send to every task: look listed keys up by a join
                return
            _filter_bits(held, size, level).write.parquet(f"{folder}/level-{level}")
            self.levels.append((spark.read.parquet(f"{folder}/level-{level}").scalar(), size))
            rest = rest.where(self._passes(F.col("key"), level))

    def _passes(self, key: Column, level: int) -> Column:
        bits, size = self.levels[level]
        passes = F.lit(True)
        for place in _places(key, size, level):
            passes = passes & (F.getbit(F.get(bits, F.shiftright(place, 6).cast("int")), place % 64) == 1)
        return passes

    def mark(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """``rows`` with the boolean column ``name``: whether the key, one of the universe, is listed."""
        if self.exact:
            listed = self.keys.where("listed").select(F.col("key").alias("_key"), F.lit(True).alias(name))
            return rows.join(listed, F.col(key) == F.col("_key"), "left").drop("_key").withColumn(name, F.coalesce(name, F.lit(False)))
        found = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            found = F.when(self._passes(F.col(key), level), found).otherwise(level % 2 == 1)
        return rows.withColumn(name, found)


def filter_urls(pages: DataFrame, rules: dict[str, str], listed: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict (``allow`` or ``block``).

    The longest rule that fits decides.  Where none fits, a page is blocked if its host and path are
    those of a URL in ``listed`` (url).  Pages without a usable URL are allowed.
    """
    host, path = url_parts(F.col("url"))
    judged = pages.withColumns({"host": host, "path": path}).withColumn("_key", F.concat("host", "path"))
    unwanted = listed.select(F.concat(host, path).alias("key"), F.lit(True).alias("listed")).where("key != ''").distinct()
    universe = judged.select(F.col("_key").alias("key")).distinct().join(unwanted, "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed"))
    marked = FilterCascade(universe, most_bits).mark(judged, "_key", "_listed").withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    return marked.withColumn("verdict", F.coalesce(by_rule, F.when(F.col("_listed"), "block").otherwise("allow"))).drop("_key", "_listed")


def thin_pages(pages: DataFrame, least_words: int = 50) -> DataFrame:
    """(url) of the pages (url, html) with fewer words than that outside their markup, scripts and styles."""
    text = F.regexp_replace(F.coalesce("html", F.lit("")), r"(?is)<(script|style)\b.*?</\1\s*>|<[^<>]*>", " ")
    return pages.where(F.size(F.array_remove(F.split(text, r"\s+"), "")) < least_words).select("url")
