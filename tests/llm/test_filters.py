"""Quality rules, URL rules, page text and language, against brute-force versions on small rows."""

import itertools
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from marketpanel.llm.common_lines import remove_common_lines, with_text_statistics
from marketpanel.llm.cotraining import co_train, metadata_slots, score_quality
from marketpanel.llm.language_crf import identify_language, marginals, train_tagger
from marketpanel.llm.page_text import Page, extract_text
from marketpanel.llm.url_filter import FilterCascade, filter_urls, thin_pages

WORD = re.compile("[^\x20\x09-\x0d]+")
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_statistics(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics_equal_a_plain_count(spark):
    rng = np.random.default_rng(1)
    texts = [None, "", "\n\n", " a\x0b b c \n a\x0b b c \n", "a " * 40, "😀 b\n😀 b", "é# x"] + [" ".join(rng.choice(["a", "b"], n)) for n in range(0, 60, 3)]
    rows = with_text_statistics(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).select("id", *STATISTICS).collect()
    assert {r.id: tuple(r)[1:] for r in rows} == {i: text_statistics(t) for i, t in enumerate(texts)}


def test_lines_that_many_documents_share_are_removed(spark):
    menu = "Home About Contact 12"
    rows = [(i, "a", f"{menu.replace('12', str(i % 90 + 10))}\nown words of document {'x' * i} are here to stay") for i in range(30)]
    rows += [(100, "a", menu), (101, "b", menu), (102, None, None), (103, "a", "")] + [(200 + i, "c", "one text\nin many copies") for i in range(30)]
    found = remove_common_lines(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    by_id = {r.doc_id: r for r in found.collect()}
    assert len(by_id) == len(rows)
    assert by_id[3].remaining == "own words of document xxx are here to stay" and by_id[3].removed_words == 4 and not by_id[3].depleted
    assert by_id[100].depleted and by_id[101].removed_lines == 0 and by_id[102].depleted and by_id[102].remaining is None
    assert by_id[200].removed_lines == 0  # copies of one text count as one document


@pytest.mark.parametrize("most_bits", [1 << 28, 1000])
def test_cascade_is_exact_for_every_key(spark, most_bits):
    keys = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = FilterCascade(keys, most_bits)
    assert cascade.exact == (most_bits == 1000)
    assert cascade.mark(keys, "key", "found").where("found != listed").count() == 0


def test_url_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = ["http://A.Example.NET/en/x?y", "http://example.net", "https://xnet/a", None, "no url", "http://q.net/#a", "http://casino-x.org/", "http://net/en/"]
    listed = spark.createDataFrame([("http://casino-x.org/?a",), ("http://A.example.net/en/x",), ("ftp://elsewhere/",), (None,)], "url string")
    found = filter_urls(spark.createDataFrame(list(enumerate(urls)), "id int, url string"), rules, listed).orderBy("id").select("host", "path", "rule", "verdict").collect()
    assert [tuple(r) for r in found] == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"), ("example.net", "", None, "allow"), ("xnet", "/a", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("q.net", "/", "net/", "block"), ("casino-x.org", "/", None, "block"), ("net", "/en/", "net/", "block"),
    ]


def test_thin_pages(spark):
    pages = [("a", f"<p>{'w ' * 50}</p>"), ("b", f"<p>{'w ' * 49}</p><script>{'w ' * 9}</script>"), ("c", None), ("d", "")]
    assert {r.url for r in thin_pages(spark.createDataFrame(pages, "url string, html string")).collect()} == {"b", "c", "d"}


def test_page_text_is_the_article(spark):
    page = """<html><body class="has-sidebar"><header><h1>Site</h1></header><div id=cookie-notice>Cookies</div><div class="story s7"><h2>Ti&amp;tle</h2>
      <p>One <b>bo</b>ld  a < b<p>two<br>three<ul><li>i1<li>i2</ul><div class="share">Share</div></div><section class="comments"><p>nice!</p></section>
      <aside>side</aside><form>f</form><script>var t = "</p>";</script><footer>foot"""
    pages = [(1, "http://h/1", page), (2, "http://h/2", "<p>plain<!-- no --> text"), (3, None, None), (4, "http://h/4", ""), (5, "http://h/5", "<nav>menu</nav>")]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert found == {1: "Ti&tle One bold a < b two three i1 i2", 2: "plain text", 3: "", 4: "", 5: ""}


def test_page_text_keeps_titles_and_second_layouts(spark):
    story = "<p>" + "long story " * 30 + "</p>"
    first = f"<main><h1>Title</h1><div class=body>{story}</div><div class=related>{'more ' * 15}</div></main>"
    second = f"<main><p>By A. Writer</p></main><div class=text>{story}</div>"
    pages = [(i, f"http://h/{i}", f"<html><body>{second if i == 9 else first}</body></html>") for i in range(10)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    story = ("long story " * 30).strip()
    assert found == {i: f"Title {story}" for i in range(9)} | {9: f"By A. Writer {story}"}


def test_boilerplate_without_a_name_goes_by_the_votes_of_its_host(spark):
    story = lambda i: f"<h1>Title {i}</h1><p>" + f"story number {i} " * 20 + "</p>"
    latest = "<div class=latest>Other stories of the week</div><div class=x1><a href=/a>One thing</a> <a href=/b>Another thing</a></div>"
    page = lambda i: f"<html><body>{latest}<div class=text>{story(i)}</div></body></html>"
    pages = [(i, f"http://h/{i}", page(i)) for i in range(5)] + [(9, "http://alone/", page(9).replace("<a href=/a>", "").replace("<a href=/b>", ""))]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    text = lambda i: f"Title {i} " + (f"story number {i} " * 20).strip()
    assert found == {i: text(i) for i in range(5)} | {9: f"Other stories of the week One thing Another thing {text(9)}"}


@pytest.mark.parametrize("part", ["<div a ", "<div>", "<!", "a-", "<a '\"", "<div><p>x</section>", "<script "])
def test_broken_pages_take_linear_time(part):
    begin = time.perf_counter()
    page = Page(f"<p {part * (1_000_000 // len(part))}" if part == "a-" else part * (1_000_000 // len(part)))
    page.own_texts(), page.scores()
    assert time.perf_counter() - begin < 20


def test_forward_backward_equals_summing_over_all_paths():
    rng = np.random.default_rng(0)
    emission, transition, prior = rng.random((6, 3)) + 0.1, rng.random((3, 3)) + 0.1, np.full(3, 1 / 3)
    starts = np.array([True, False, False, True, False, False])
    expected = np.zeros((6, 3))
    for path in itertools.product(range(3), repeat=6):
        weight = np.prod([emission[t, s] * (prior[s] if starts[t] else transition[path[t - 1], s]) for t, s in enumerate(path)])
        expected[np.arange(6), path] += weight
    assert np.allclose(marginals(emission, starts, transition, prior)[0], expected / expected.sum(1, keepdims=True))


def test_languages_of_held_out_and_mixed_texts(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    tagger = train_tagger(documents.where("doc_id % 4 != 2"))
    held = identify_language(documents.where("doc_id % 4 = 2"), tagger)
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count()
    english, french = ("the that and with thereing of the in and", "de la et que les une pour dans le des")
    rows = identify_language(spark.createDataFrame([(f"{english} {french}",), (None,), ("12 !",)], "text string"), tagger).collect()
    assert {r.lang for r in rows[0].runs} == {"en", "fr"} and [r.lang_pred for r in rows[1:]] == ["und", "und"]
    assert identify_language(documents.limit(3), train_tagger(documents.limit(0))).where("lang_pred = 'und'").count() == 3


def test_texts_in_many_languages_are_kept(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    parts = documents.where("lang is not null and n_chars > 2000").groupBy("lang").agg(F.min_by("text", "doc_id").alias("text")).collect()
    mixed = "\n".join(" ".join(r.text.split()[:100]) for r in parts)
    row = documents.limit(1).withColumns({"doc_id": F.lit(-1).cast("long"), "text": F.lit(mixed), "lang": F.lit(None).cast("string")})
    assert len(parts) > 2 and keep_known_languages(spark, documents.unionByName(row), data_dir).where("doc_id = -1").count() == 1


def test_co_trained_quality_on_held_out_labels(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").join(labels, "doc_id", "left").withColumn("good", F.expr("quality = 1 and toxic = 0"))
    model = co_train(rows, F.when(F.col("doc_id") % 5 != 0, F.col("good")))
    held = score_quality(rows.where("doc_id % 5 = 0 and good is not null"), model)
    right = held.agg(F.avg(F.when(F.col("good"), F.col("kept").cast("int"))), F.avg(F.when(~F.col("good"), F.col("kept").cast("int")))).first()
    assert right[0] > 0.95 and right[1] < 0.25
    empty = spark.createDataFrame([(None, None, None)], "text string, source string, lang string")
    assert score_quality(empty, co_train(empty, F.lit(None).cast("boolean"))).first().kept is False


def test_rare_sources_get_labels_in_a_large_corpus(spark):
    # Made-up texts: the labelled ones never name the rare source, and 40 of 60,000 others do.
    text = F.concat_ws(" ", F.when(F.col("id") % 2 == 0, "calm clear prose number").otherwise("cheap pills buy now"), F.col("id") + 100_000)
    source = F.when(F.expr("id > 400 and id % 3000 in (1, 3)"), "rare").otherwise(F.concat(F.lit("s"), F.col("id") % 5))
    rows = spark.range(60_400).select("id", text.alias("text"), source.alias("source"), F.lit("en").alias("lang"))
    model = co_train(rows, F.when(F.col("id") < 400, F.col("id") % 2 == 0))
    slot = lambda name: np.setdiff1d(metadata_slots(np.zeros(0, np.uint8), name, "en"), metadata_slots(np.zeros(0, np.uint8), "none", "en"))
    assert model.metadata[0][slot("rare")].item() < -0.1
