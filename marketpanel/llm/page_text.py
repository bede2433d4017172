"""Main text of web pages, from the container that a host's pages agree on.

Pages report how much of their text stands directly at each generalised path, such as
``html/body/div.story/article``.  Over all pages of a host, text that says the same on many of them
or consists of links is boilerplate, whatever its name.  Each container is then scored by the running
text inside it, less the boilerplate, and the best one is the host's winning path.  Each page is read
again there.  A page that has clearly more running text elsewhere, as on a host with several layouts,
uses its own best container.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.url_filter import url_parts
from marketpanel.session import new_run_dir

#: Hosts' paths are broadcast up to so many characters, and joined beyond it.
BROADCAST_CHARACTERS = 32_000_000
#: Share of a page's running text that its host's winning path must hold to be used.
ENOUGH = 0.8
#: Text is boilerplate if no more than half of so many different pages, or more, have their own there.
LEAST_PAGES = 3
#: Containers nested deeper share the path of the one at this depth.
DEEPEST = 60

#: Comments, declarations, elements whose content is not markup, and tags.  A tag ends before the next
#: ``<``, so that one without an end is not searched for through the rest of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|object)\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^<>]*+>"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""(?<![a-z-])([a-z-]++)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Tags that run along inside a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same group closes.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements, and words of class, id and role names, that mark what is not part of the article.
ASIDE_TAGS = frozenset("nav footer aside form button select dialog menu head audio video canvas".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer login menu modal "
    "nav navbar navigation newsletter notice notices pager pagination popup promo promotion recommended related replies search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
#: These hold a page's content whatever their class says.
CONTENT_TAGS = frozenset("html body main article".split())


def _is_aside(tag: str, names: str, in_article: bool) -> bool:
    if tag in ASIDE_TAGS or tag == "header" and not in_article:
        return True
    words = {w for name in names.lower().split() if not name.startswith(("has-", "with-", "no-")) for w in re.split("[^a-z]+", name)}
    if tag in CONTENT_TAGS:
        return tag == "article" and bool(words & {"comment", "comments"})
    return bool(words & ASIDE_WORDS) or "header" in words and not in_article


class Page:
    """The containers of a page and its blocks of text, in page order."""

    def __init__(self, html: str):
        self.paths, self.parents, self.aside = [""], [0], [False]
        #: Container, text and how many of its characters are links.
        self.blocks: list[tuple[int, str, int]] = []
        stack: list[tuple[str, int]] = []
        text: list[str] = []
        depth, is_open = [0], Counter()
        linked = at = 0
        in_link = False

        def flush() -> None:
            nonlocal linked, in_link
            if text and (words := unescape("".join(text)).split()):
                self.blocks.append((stack[-1][1] if stack else 0, " ".join(words), linked))
            text.clear()
            linked, in_link = 0, False

        def close(tag: str) -> None:
            while True:
                name, _ = stack.pop()
                is_open[name] -= 1
                if name == tag:
                    return

        def open_(tag: str, container: int) -> None:
            stack.append((tag, container))
            is_open[tag] += 1

        for found in MARKUP.finditer(html):
            text.append(html[at : found.start()])
            linked += len(text[-1].strip()) if in_link else 0
            at = found.end()
            tag = (found[3] or "").lower()
            if tag == "a":
                in_link = not found[2]
            if not tag or tag in INLINE:
                continue
            flush()
            if found[2]:
                if is_open[tag]:
                    close(tag)
                continue
            if tag in EMPTY:
                continue
            # A paragraph ends where any other block begins.
            while stack and (stack[-1][0] == "p" or stack[-1][0] in CLOSES.get(tag, ())):
                close(stack[-1][0])
            attributes = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(found[4])} if "=" in found[4] else {}
            names = " ".join(attributes.get(k, "") for k in ("class", "id", "role"))
            parent = stack[-1][1] if stack else 0
            aside = self.aside[parent] or _is_aside(tag, names, is_open["article"] > 0) or attributes.get("aria-hidden") == "true"
            if tag == "p" and aside == self.aside[parent]:
                open_(tag, parent)  # a paragraph is text of its container
                continue
            classes = sorted({re.sub("[0-9/]+", "", c) for c in attributes.get("class", "").lower().split()} - {""})
            path = self.paths[parent]
            self.paths.append(path if depth[parent] == DEEPEST else "/".join(filter(None, [path, ".".join([tag, *classes])])))
            depth.append(min(depth[parent] + 1, DEEPEST))
            self.parents.append(parent)
            self.aside.append(aside)
            open_(tag, len(self.paths) - 1)
        text.append(html[at:])
        flush()

    def own_texts(self) -> list[dict]:
        """By path: what stands directly there, asides left out."""
        found: dict[str, list[tuple[str, int]]] = defaultdict(list)
        for at, text, linked in self.blocks:
            if not self.aside[at]:
                found[self.paths[at]].append((text, linked))
        size = {path: sum(len(text) for text, _ in own) for path, own in found.items()}
        every, page = sum(size.values()), _digest(text for own in found.values() for text, _ in own)
        return [
            {"path": path, "share": size[path] / every, "linked": sum(n for _, n in own) / every, "text": _digest(text for text, _ in own), "page": page}
            for path, own in found.items()
        ]

    def scores(self, boilerplate: Collection[str] = ()) -> dict[str, tuple[float, float]]:
        """By path: the share of the page's running text inside, and its share of all text there.

        A page that has nothing but boilerplate keeps it as its running text.
        """
        good, every = [0] * len(self.paths), [0] * len(self.paths)
        for at, text, _ in self.blocks:
            every[at] += len(text)
            good[at] += 0 if self.aside[at] or self.paths[at] in boilerplate else len(text)
        for at in range(len(self.paths) - 1, 0, -1):
            good[self.parents[at]] += good[at]
            every[self.parents[at]] += every[at]
        if boilerplate and not good[0]:
            return self.scores()
        found: dict[str, tuple[int, int]] = {}
        for at, path in enumerate(self.paths):
            # Containers inside one of the same path are part of it.
            if good[at] and (at == 0 or self.paths[self.parents[at]] != path):
                own, total = found.get(path, (0, 0))
                found[path] = own + good[at], total + every[at]
        # Of containers with equal content, the innermost is the better description.
        return {path: (own / good[0], own / total + 1e-6 * path.count("/")) for path, (own, total) in found.items()}

    def text(self, path: str) -> str:
        """The text inside all containers at ``path``, without what is not part of the article."""
        inside = [False] * len(self.paths)
        for at, own in enumerate(self.paths):
            inside[at] = own == path or at > 0 and inside[self.parents[at]]
        return " ".join(text for at, text, _ in self.blocks if inside[at] and not self.aside[at])


def _digest(texts) -> int:
    """64 bits that stand for some texts."""
    found = blake2b(digest_size=8)
    for text in texts:
        found.update(text.encode("utf-8", "replace") + b"\n")
    return int.from_bytes(found.digest(), signed=True)


def _own_texts(html: pd.Series) -> pd.Series:
    return html.map(lambda page: Page(page or "").own_texts())


def _read(html: pd.Series, path: pd.Series, boilerplate: pd.Series) -> pd.Series:
    def read(page: str | None, path: str | None, boilerplate: Collection[str] | None) -> str:
        parsed = Page(page or "")
        scores = parsed.scores(frozenset(boilerplate if boilerplate is not None else ()))
        if path in scores and scores[path][0] >= ENOUGH:
            return parsed.text(path)
        return parsed.text(max(scores, key=lambda k: (scores[k], k))) if scores else ""

    return pd.Series([read(*x) for x in zip(html, path, boilerplate, strict=True)], dtype=object)


def host_paths(pages: DataFrame) -> DataFrame:
    """(_host, path, boilerplate): each host's winning path, and the paths of its boilerplate.

    ``pages`` has the columns _host and html.  Boilerplate is text at a path where at most half of the
    host's different pages have a text of their own, or where most of it is links.  Main headings are
    never boilerplate, nor is text that makes up half of the pages it stands on.
    """
    spark = pages.sparkSession
    own = F.pandas_udf(_own_texts, "array<struct<path: string, share: double, linked: double, text: long, page: long>>")
    at = pages.select("_host", F.explode(own("html")).alias("own")).select("_host", "own.*")
    summed = at.groupBy("_host", "path").agg(
        F.round(F.sum("share"), 6).alias("share"), F.round(F.sum("linked"), 6).alias("linked"), F.count("*").alias("n"),
        F.approx_count_distinct("text").alias("texts"), F.approx_count_distinct("page").alias("different"),
    )
    repeated = (F.col("different") >= LEAST_PAGES) & (2 * F.col("texts") <= F.col("different"))
    is_heading = F.col("path").rlike(r"(^|/)h1(\.[^/]*)?$")
    boilerplate = (repeated | (2 * F.col("linked") > F.col("share"))) & (2 * F.col("share") < F.col("n")) & ~is_heading
    folder = new_run_dir(spark, "page-paths")
    summed.select("_host", "path", "share", boilerplate.alias("boilerplate")).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    steps = F.split("path", "/")
    inside = F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/")))
    value = F.when(F.col("boilerplate"), -F.col("share")).otherwise(F.col("share"))
    scored = texts.select("_host", F.explode(inside).alias("path"), value.alias("value")).groupBy("_host", "path").agg(F.round(F.sum("value"), 4).alias("value"))
    # Of containers with equal scores, the innermost is the better description.
    best = scored.groupBy("_host").agg(F.max_by("path", F.struct("value", F.size(F.split("path", "/")), "path")).alias("path"))
    named = texts.where("boilerplate").groupBy("_host").agg(F.collect_set("path").alias("boilerplate"))
    best.join(named, "_host", "left").write.parquet(f"{folder}/winners")
    return spark.read.parquet(f"{folder}/winners")


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and any other columns) with the column ``text``.

    References are decoded, white space inside a block becomes one space, and blocks are joined in
    page order by one space.  ``text`` is empty for a null or empty page and where there is no
    article.  Pages without a usable URL vote as one host.
    """
    hosted = pages.withColumn("_host", url_parts(F.col("url"))[0])
    winners = host_paths(hosted.select("_host", "html")).select("_host", F.col("path").alias("_path"), F.col("boilerplate").alias("_boilerplate"))
    size = F.length("_host") + F.length("_path") + F.coalesce(F.length(F.array_join("_boilerplate", "/")), F.lit(0)) + 50
    if (winners.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_CHARACTERS:
        winners = F.broadcast(winners)
    text = F.pandas_udf(_read, "string")("html", "_path", "_boilerplate")
    return hosted.join(winners, "_host", "left").withColumn("text", text).drop("_host", "_path", "_boilerplate")
