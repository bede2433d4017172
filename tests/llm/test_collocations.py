"""Collocations against plain counting."""

import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketpanel.llm.collocations import collocations, frequent_phrases


def counted(rows, longest, least, top, covered):
    """The same result from dictionaries of all phrases."""
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", folded):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {}
    candidates = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    for (lang, words), a in candidates.items():
        longer = (b for (other, more), b in candidates.items() if other == lang and len(more) > len(words) and any(more[i : i + len(words)] == words for i in range(len(more))))
        if all(100 * b < covered * a for b in longer):
            cuts = ((f[lang, words[:k]], f[lang, words[k:]], k) for k in range(1, len(words)))
            score, _, left, right = min((2000000 * a // (x + y), k, x, y) for x, y, k in cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return [
        (lang, i + 1, phrase.decode(), -a, left, right, n[lang], -score)
        for lang, all_ in found.items() for i, (score, a, phrase, left, right) in enumerate(sorted(all_)[:top])
    ]


@pytest.mark.parametrize("block", [200, 16_000_000])
def test_equals_plain_counting(spark, block):
    rng = np.random.default_rng(4)
    vocabulary = ["The", "the", "New", "york", "ÉCOLE", "école", " x", "a", "b", "c-d", "(e)", "ß"]
    marks = [" ", " ", " ", "  ", "\t", " ", ". ", ",", "\n", "\r\n", "!?", " "]
    text = lambda: "".join(vocabulary[int(rng.zipf(1.4)) % 12] + marks[rng.integers(0, 12)] for _ in range(int(rng.integers(0, 60))))
    rows = [(lang, text()) for lang in ["en", "en", "de", None, ""] for _ in range(60)]
    rows += [("en", "of the people by the people")] * 12 + [("en", None), (None, None), ("fr", " . "), ("long", "x y " * 3000)]
    table = spark.createDataFrame([(*r, 1, "mine") for r in rows], "lang string, text string, block int, phrase string").repartition(7)
    found = [tuple(r) for r in collocations(table, longest=4, least=5, top=25, covered=80, block=block).collect()]
    want = counted(rows, 4, 5, 25, 80)
    assert len({r[0] for r in want}) >= 4 and sorted(found) == sorted(want)


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_blocks_hold_long_phrases_as_numbers(spark):
    rng, kept = np.random.default_rng(8), Path(spark.conf.get("spark.checkpoint.dir"))
    words = ["".join(rng.choice(list("abcdefgh"), 500)) for _ in range(4)]
    table = spark.createDataFrame([("en", " ".join(words))] * 40, "lang string, text string").repartition(1)
    before = set(kept.glob("phrases-*"))
    phrases, _ = frequent_phrases(table, least=30, block=1000)
    assert {r.phrase: r.f for r in phrases.collect()} == {" ".join(words[a:b]): 40 for a in range(4) for b in range(a + 1, 5)}
    (folder,) = set(kept.glob("phrases-*")) - before
    stored = spark.read.parquet(f"{folder}/relation-2")
    assert stored.count() == 40 and stored.agg(F.max(F.length(F.to_json(F.struct("*"))))).first()[0] < 500
