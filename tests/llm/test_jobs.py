"""The jobs over a folder of tables: their columns, and their numbers against plain versions on made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest

from marketpanel.llm import jobs

RNG = random.Random(5)
PASSAGE = " ".join(RNG.choices(["alpha", "beta", "gamma", "delta", "été"], k=90))
ITEM = " ".join(f"item{i}" for i in range(20))
TEXTS = [
    None, "", "short", f"one {PASSAGE} end", f"{PASSAGE}", f"two {PASSAGE[:450]}", f"Some words, then {ITEM.upper()}!", f"{'other words ' * 300}{ITEM}",
    "seven tiny words", "x" * 900, " ".join(f"w{i}" for i in range(60)),
]
ITEMS = [(1, ITEM), (2, "tiny words"), (10, "seven tiny"), (3, None), (4, "absent phrase")]
PAGES = [
    (1, "http://A.example.com/de/x?q", f"<p>{'word ' * 300}</p>"), (2, "https://b.org/fr/", f"<p>{'word ' * 300}</p>"), (3, "http://c.net/#f", "<p>few</p>"),
    (4, None, None), (5, "http://d.io/p", "<p>few</p>"), (6, "http://e.io/", f"<p>{'text ' * 60}</p>"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    documents = [(i, text, ("en", "fr")[i % 2], "web", len(text or "")) for i, text in enumerate(TEXTS)]
    vectors = [(i, i % 3, [RNG.gauss(0, 1) for _ in range(8)]) for i in range(300)] + [(300, 1, None), (400, 1, [float("nan")] * 8)]
    tables = {
        "documents": (documents, "doc_id long, text string, lang string, source string, n_chars long"), "benchmark": (ITEMS, "item_id long, text string"),
        "pages": (PAGES, "page_id long, url string, html string"), "embeddings": (vectors, "vec_id long, label int, embedding array<float>"),
        "labels": ([(i, i % 2, 0) for i in range(8)], "doc_id long, quality int, toxic int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def rows_of(found, key, types):
    """Rows by key, once the named columns have been found to be of the given types."""
    assert {name: dict(found.dtypes).get(name) for name in types} == types
    return {r[key]: tuple(r[name] for name in types if name != key) for r in found.collect()}


def test_repeat_removal(spark, folder):
    data = [(text or "").encode() for text in TEXTS]
    seen = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    expected = {}
    for k, d in enumerate(data):
        gone = {j for i in range(len(d) - 399) if seen[d[i : i + 400]] > 1 for j in range(i, i + 400)}
        expected[k] = len(d), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(bytes(b for i, b in enumerate(d) if i not in gone)).hexdigest()
    types = {"doc_id": "bigint", "n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "kept_sha256": "string"}
    assert rows_of(jobs.repeat_removal(spark, folder), "doc_id", types) == expected


def test_benchmark_hits(spark, folder):
    split = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    expected = {}
    for k, words in enumerate(map(split, TEXTS)):
        hit, items = set(), set()
        for item, own in ((i, split(text)) for i, text in ITEMS):
            n = min(13, len(own))
            windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
            at = [i for i in range(len(words) - n + 1) if tuple(words[i : i + n]) in windows]
            hit |= {j for i in at for j in range(i, i + n)}
            items |= {str(item)} if at else set()
        expected[k] = len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), len(hit) > 0 and 20 * len(hit) >= len(words)
    types = {"doc_id": "bigint", "n_words": "bigint", "n_hit": "bigint", "n_items": "bigint", "items_sha256": "string", "contaminated": "boolean"}
    assert rows_of(jobs.benchmark_hits(spark, folder), "doc_id", types) == expected


def test_url_verdicts(spark, folder):
    types = {"page_id": "bigint", "host": "string", "path": "string", "rule": "string", "verdict": "string"}
    assert rows_of(jobs.url_verdicts(spark, folder), "page_id", types) == {
        1: ("a.example.com", "/de/x", "example.com/de/", "block"), 2: ("b.org", "/fr/", "org/fr/", "allow"), 3: ("c.net", "/", "net/", "block"),
        4: ("", "", None, "allow"), 5: ("d.io", "/p", None, "block"), 6: ("e.io", "/", None, "allow"),
    }


def test_archived_pages(spark, folder):
    types = {"page_id": "bigint", "payload_bytes": "bigint", "payload_digest": "string", "record_type": "string", "refers_to": "bigint"}
    assert rows_of(jobs.archived_pages(spark, folder), "page_id", types) == {
        page: (len(html or ""), hashlib.sha1((html or "").encode()).hexdigest(), "revisit" if page == 1 else "response", 2 if page == 1 else None) for page, _, html in PAGES
    }


def test_page_texts(spark, folder):
    types = {"page_id": "bigint", "url": "string", "text": "string", "n_chars": "bigint"}
    text = {page: re.sub("</?p>", "", html or "").strip() for page, _, html in PAGES}
    assert rows_of(jobs.page_texts(spark, folder), "page_id", types) == {page: (url, text[page], len(text[page])) for page, url, _ in PAGES}


@pytest.mark.parametrize(
    ("job", "types"),
    [
        (jobs.line_frequency_rules, dict.fromkeys(["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"], "bigint") | {"base_failed": "boolean", "kept": "boolean"}),
        (jobs.languages, {"doc_id": "bigint", "held_out": "boolean", "lang_pred": "string", "score": "double"}),
        (jobs.nearest_vectors, {"query_id": "bigint", "rank": "int", "vec_id": "bigint", "score": "bigint"}),
        (jobs.training_negatives, dict.fromkeys(["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"], "bigint") | {"rank": "int"}),
        (jobs.phrases, dict.fromkeys(["rank", "a", "l", "r", "n", "score"], "bigint") | {"lang": "string", "phrase": "string"}),
    ],
)
def test_columns(spark, folder, job, types):
    found = job(spark, folder)
    assert {name: dict(found.dtypes).get(name) for name in types} == types
    if "doc_id" in types:
        assert found.count() == len(TEXTS)


def test_every_document_gets_tokens(spark, folder):
    assert os.environ["TOKENIZER_DIR"]
    found = {r.doc_id: (r.n_tokens, len(r.ids), r.exact) for r in jobs.piece_tokens(spark, folder).collect()}
    assert len(found) == len(TEXTS) and all(n == size and exact and (n > 0) == bool(TEXTS[k]) for k, (n, size, exact) in found.items())
