"""Empty tables, and tables whose further columns have the names that the operators use."""

import os

import pytest

from marketpanel.llm.common_lines import remove_common_lines, with_text_statistics
from marketpanel.llm.cotraining import co_train, score_quality
from marketpanel.llm.language_crf import identify_language, train_tagger
from marketpanel.llm.near_copies import near_copy_groups
from marketpanel.llm.page_text import extract_text
from marketpanel.llm.phrase_index import find_items
from marketpanel.llm.piece_tokens import Pieces, encode_texts
from marketpanel.llm.repeats import remove_repeats
from marketpanel.llm.url_filter import filter_urls
from marketpanel.llm.web_archive import Archive

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = ["of", "key", "check", "block", "anchor", "sketch", "root", "term", "item", "line", "at", "host_name", "n"]

OPERATORS = {
    "lines": lambda d: remove_common_lines(with_text_statistics(d)),
    "repeats": lambda d: remove_repeats(d, length=20),
    "near copies": near_copy_groups,
    "phrases": lambda d: find_items(d, d.selectExpr("doc_id as item_id", "text")),
    "language": lambda d: identify_language(d, train_tagger(d)),
    "quality": lambda d: score_quality(d, co_train(d, (d["doc_id"] % 2 == 0))),
    "tokens": lambda d: encode_texts(d, Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_documents(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], COLUMNS)).count() == 0
    rows = [(1, "some text that is here twice over and over", "en", "a", 3)] * 2 + [(2, None, None, None, None), (None, "", "en", "a", 0)]
    wide = spark.createDataFrame(rows, COLUMNS).selectExpr("*", *(f"'mine' as {c}" for c in CLASHING))
    found = OPERATORS[name](wide).collect()
    assert len(found) == 4 and all(r[c] == "mine" for r in found for c in CLASHING)


def test_pages(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_text(empty).count() == 0 and filter_urls(empty, {"net/": "block"}, empty).count() == 0
    assert Archive.write(empty).find(empty).count() == 0
