"""Long texts reach Python functions a few at a time."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from marketpanel.llm.language_crf import RESULT, LanguageTagger, identify_language, line_features


def test_long_texts_are_labelled_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    kind = spark.createDataFrame([], f"found {RESULT}").select("found").toArrow().schema.field("found").type

    def batch_size(texts, with_runs):
        return pa.array([{"lang_pred": "en", "score": texts.nbytes, "certainty": 1.0, "runs": []}] * len(texts), kind)

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 1000).alias("text"))
    largest = identify_language(texts, SimpleNamespace(label=batch_size)).agg(F.max("score")).first()[0]
    assert 1e6 < largest < 6e6


def test_words_are_scored_without_a_row_for_every_byte_at_once():
    rng = np.random.default_rng(2)
    tagger = LanguageTagger(["de", "en", "es", "fr", "zh"])
    tagger.grams += rng.random(tagger.grams.shape, np.float32)
    features = line_features([b"some words of a line\n"] * 50_000)
    tracemalloc.start()
    found = tagger._scores(features)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * 5 * len(features.slots[0])
    # The end of a line's last word depends on what follows.
    lines, alone = found.reshape(-1, 5, 5), tagger._scores(line_features([b"some words of a line\n"]))
    assert np.allclose(lines[:, :4], alone[:4])
