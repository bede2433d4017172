"""The stages of the corpus pipeline, each on its own and together."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")


def test_language_stage_labels_each_text_once(spark, docs):
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert kept.where("lang is null").isEmpty() and kept.count() > 0.9 * docs.count()


def test_a_corpus_without_languages_is_kept(spark, docs):
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    assert pipeline.keep_known_languages(spark, unnamed, "").count() == docs.count()


def test_texts_without_letters_go(spark, docs):
    odd = spark.createDataFrame([(-1, "½ ²", "en", "a", 3), (-2, None, "en", "a", 0)], docs.schema)
    assert pipeline.keep_known_languages(spark, docs.unionByName(odd), "").where("doc_id < 0").isEmpty()


@pytest.mark.parametrize("name", [name for name, _ in pipeline.STAGES[:-1]])
def test_stages_keep_columns_of_any_name(spark, data_dir, docs, name):
    clashing = ["score", "certainty", "n_words", "removed", "remaining", "items", "hits", "group_id", "group_key", "lang_pred"]
    wide = docs.withColumns({column: F.concat(F.lit(column), F.col("doc_id").cast("string")) for column in clashing})
    found = dict(pipeline.STAGES)[name](spark, wide, f"{data_dir}/sf0.001")
    assert found.columns == wide.columns and found.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    rows = found.collect()
    assert rows and all(r[column] == f"{column}{r['doc_id']}" for r in rows for column in clashing)


def test_short_words_repeat_as_passages_too(spark, docs):
    # Made-up texts: fifty words of one letter in two places, and forty-nine in two others.
    shared, fewer = " ".join("abcdefghij"[i * i % 7 + i % 3] for i in range(50)), " ".join("klmnopqrst"[i * i % 7 + i % 3] for i in range(49))
    texts = [f"first one\n{shared}  goes on", f"second {shared}", f"third {fewer} end", f"fourth {fewer}", shared, None, ""]
    found = pipeline.cut_repeated_passages(spark, spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], docs.schema), "")
    assert {r.doc_id: r.text for r in found.collect()} == {0: "first one\ngoes on", 1: "second ", 2: texts[2], 3: texts[3], 5: None, 6: ""}


def test_whole_run(spark, data_dir, docs):
    found = pipeline.run(spark, f"{data_dir}/sf0.001")
    assert {"ids", "exact", *docs.columns} == set(found.columns) and found.where("not exact").isEmpty()
    assert 0.3 * docs.count() < found.count() < docs.count() and found.select("text").distinct().count() == found.count()
    assert os.environ["TOKENIZER_DIR"] and found.where("size(ids) = 0").isEmpty()
