"""Repeats, near copies, phrases, archives and tokens, against brute force or an exact round trip."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketpanel.llm import near_copies
from marketpanel.llm.near_copies import aligned_similarity, keep_one_of_each_group, labelled_shingles, near_copy_groups
from marketpanel.llm.phrase_index import covered, find_items
from marketpanel.llm.piece_tokens import Pieces, decode_texts, encode_texts, states
from marketpanel.llm.repeats import remove_repeats
from marketpanel.llm.run_index import long_repeats
from marketpanel.llm.web_archive import Archive


def test_run_index_finds_all_long_repeats():
    rng = random.Random(1)
    for _ in range(150):
        letters = rng.choice([b"a", b"ab", b"abcd", bytes(range(60, 90))])
        base = bytes(rng.choices(letters, k=60))
        pieces = [base[rng.randint(0, 50) :] + bytes(rng.choices(letters, k=rng.randint(0, 20))) + base[: rng.randint(0, 50)] for _ in range(rng.randint(1, 8))]
        length = rng.choice([1, 3, 8, 15])
        count = Counter(p[i : i + length] for p in pieces for i in range(len(p) - length + 1))
        expected = {(k, i) for k, p in enumerate(pieces) for i in range(len(p) - length + 1) if count[p[i : i + length]] > 1}
        assert {(k, i) for k, a, b in zip(*long_repeats(pieces, length), strict=True) for i in range(a, b)} == expected


def without_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(x[i : i + length] for x in data for i in range(len(x) - length + 1))
    found = []
    for x in data:
        gone = {i + k for i in range(len(x) - length + 1) if count[x[i : i + length]] > 1 for k in range(length)}
        found.append(bytes(b for i, b in enumerate(x) if i not in gone))
    return found


@pytest.mark.parametrize("shard_bytes", [16_000_000, 300])
def test_repeats_are_removed_exactly(spark, shard_bytes):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    some = lambda n: " ".join(rng.choices(words, k=n))
    passages = [some(rng.randint(5, 40)) for _ in range(15)] + [""]
    texts = [None, "", "a" * 300, "ab" * 100] + [some(rng.randint(0, 60)) + rng.choice(passages) + some(rng.randint(0, 60)) for _ in range(60)]
    texts += texts[:10]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: bytes(r.remaining) for r in remove_repeats(rows, length=40, shard_bytes=shard_bytes).collect()}
    assert [found[i] for i in range(len(texts))] == without_repeats(texts, 40)


def test_near_copies_share_a_group(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(2000)]
    texts = [rng.choices(words, k=200) for _ in range(10)]
    copies = [[*t[:90], "changed", *t[91:]] for t in texts]
    shuffled = [t[100:] + t[:100] for t in texts]  # the same content in another order is no near copy
    rows = [(i, " ".join(t)) for i, t in enumerate([*texts, *copies, *shuffled, texts[0]])] + [(90, None), (91, None), (92, "a b"), (None, "a b"), (94, "")]
    found = {r.doc_id: r.group_id for r in near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == found[i + 10] == i and found[i + 20] == i + 20 for i in range(10)) and found[30] == 0
    assert (found[90], found[91], found[92], found[None], found[94]) == (90, 90, 92, 92, 94)
    a = np.arange(100, dtype=np.uint64)
    assert aligned_similarity(a, a, 0.8) == 1 and aligned_similarity(a, a[::-1].copy(), 0.8) < 0.8 and math.isclose(aligned_similarity(a, a[5:], 0.8), 0.95)


def test_near_copies_among_texts_of_one_template(spark):
    rng, fresh = random.Random(6), iter(range(10**6))
    new = lambda n: [f"w{next(fresh)}" for _ in range(n)]
    template = new(440)
    texts = []
    for _ in range(150):  # pairs at about 0.83, all others at about 0.7
        own = new(50)
        texts += [[*template, *own, *new(45)] for _ in range(2)]
    rng.shuffle(texts)
    shingles = [labelled_shingles(np.frombuffer(" ".join(t).encode(), np.uint8)) for t in texts]
    near = {(i, k) for i, a in enumerate(shingles) for k, b in enumerate(shingles[:i]) if aligned_similarity(a, b, 0.8) >= 0.8}
    assert len(near) == 150
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.group_id for r in near_copy_groups(rows).collect()}
    assert found == {i: i for i in range(300)} | {i: k for i, k in near}


def test_stragglers_of_a_large_group_meet_few_of_its_members(spark):
    rng, fresh = random.Random(8), iter(range(10**6))
    base = [f"w{next(fresh)}" for _ in range(600)]
    # Each copy changes 30 words, in a few places, so that two copies are about 0.82 alike and share few sketches.
    texts = []
    for _ in range(250):
        text = list(base)
        for at in rng.sample(range(0, 600, 10), 5):
            text[at : at + 6] = [f"w{next(fresh)}" for _ in range(6)]
        texts.append(" ".join(text))
    folder = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(folder))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.group_id for r in near_copy_groups(rows).collect()} == {0}
    (run,) = (x for x in set(os.listdir(folder)) - before if x.startswith("near-copies"))
    assert spark.read.parquet(f"{folder}/{run}/pairs-open").count() < len(texts)


def plan_of(table):
    mode = table.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return table._jdf.queryExecution().explainString(mode)


def test_texts_move_once_to_meet_their_group(spark, monkeypatch):
    key = "struct<key: long, check: int>"
    monkeypatch.setattr(near_copies, "near_copy_roots", lambda texts, similarity: spark.createDataFrame([], f"node {key}, root {key}"))
    rows = spark.createDataFrame([(3, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (None, "x"), (2, None), (None, None)], "doc_id long, text string")
    for found in (near_copy_groups(rows), keep_one_of_each_group(rows)):
        moves = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_of(found))
        assert moves and sum("text#" in columns for columns in moves) == 1
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "a b c d e f"), (2, None), (None, "x")]


def test_phrases_equal_a_plain_search(spark):
    rng, word = random.Random(5), re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    words = lambda t: word.findall("".join(c.lower() if c.isascii() else c for c in t or ""))
    vocabulary = ["a", "The", "of", "É", "é", "x1"] + ["".join(rng.choices("abcdé", k=3)) for _ in range(50)]
    some = lambda n: rng.choice([" ", ". ", ", "]).join(rng.choices(vocabulary, k=n))
    items = [(i, some(rng.choice([1, 2, 5, 13, 14, 30]))) for i in range(20)] + [(90, None), (91, ""), (92, "a " * 16), (3, some(15))]
    texts = [None, "", "...", "a " * 40] + [f"{some(rng.randint(0, 40))} {rng.choice(items)[1]} {some(5)}" for _ in range(50)]
    windows = [(i, w[s : s + 13]) for i, t in items if (w := words(t)) for s in range(max(1, len(w) - 12))]
    expected = {}
    for d, text in enumerate(texts):
        own = words(text)
        found = [(i, p, len(q)) for i, q in windows for p in range(len(own) - len(q) + 1) if own[p : p + len(q)] == q]
        expected[d] = len(own), len({p + k for _, p, n in found for k in range(n)}), sorted({str(i) for i, _, _ in found})
    rows = find_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.hit, r["items"]) for r in rows.withColumn("hit", covered(F.col("hits"))).collect()} == expected


def test_archived_pages_are_found_and_read_back(spark):
    long = "x" * 1200 + "é"
    pages = [(1, "http://a.b/1", "hi"), (2, "http://a.b/1", long), (3, None, long), (4, None, None), (5, "http://b.a/?", long), (6, "http://c/", "hi"), (7, "no url", "\r\n\r\n")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    archive = Archive.write(rows)
    found = {int(r.record_id): r for r in archive.find(rows).collect()}
    assert {k: (r.url, r.record_type, r.refers_to) for k, r in found.items()} == {
        p: (url, "revisit" if p in (2, 3) else "response", "5" if p in (2, 3) else None) for p, url, _ in pages
    }
    assert all(found[p].payload is None or bytes(found[p].payload) == (html or "").encode() for p, _, html in pages)
    assert archive.find(rows.where("page_id = 6")).count() == 1


@pytest.fixture(scope="module")
def pieces():
    return Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_chunks_give_the_best_path_of_the_whole_text(pieces):
    rng, spelled = random.Random(2), set(pieces.byte_ids)
    score = lambda ids: sum(pieces.byte_score if i in spelled else pieces.scores[i] for i in ids)
    for _ in range(100):
        text = "".join(rng.choices("the in  a\né😀ou", k=rng.randint(1, 90)))
        best = pieces.paths(f" {text}", 0, len(text) + 1)[0][len(text) + 1]
        size = rng.choice([3, 7, 20, 40])
        chunks = [(f" {text}"[i : i + size + pieces.longest], min(size, len(text) + 1 - i)) for i in range(0, len(text) + 1, size)]
        ends = states([pieces.transfer(*c) for c in chunks])
        ids = np.frombuffer(b"".join(pieces.encode_chunk(*c, ends[k], ends[k + 1]) for k, c in enumerate(chunks)), np.int32)
        assert pieces.decode(ids) == text and math.isclose(score(ids.tolist()), best) and math.isclose(score(pieces.encode(text).tolist()), best)


def test_tokens_round_trip_at_any_chunk_size(spark, pieces):
    rng = random.Random(1)
    texts = [None, "", "▁ ▁"] + ["".join(rng.choices("the in  a\né😀ou▁", k=n)) for n in (1, 50, 90, 400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    whole, chunked = ({r.doc_id: (r.exact, len(r.ids)) for r in encode_texts(rows, pieces, **k).collect()} for k in ({}, {"chunk": 50}))
    assert whole == chunked and all(exact for exact, _ in whole.values()) and whole[0] == (True, 0)
    decoded = {r.doc_id: r.text for r in decode_texts(encode_texts(rows, pieces, chunk=50).drop("text"), pieces).collect()}
    assert decoded == {i: text or "" for i, text in enumerate(texts)}
