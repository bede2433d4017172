"""From collected documents to training tokens, in five stages.

Each stage takes what the one before kept.  All but the last return the columns of ``documents``;
``n_chars`` follows the text where a stage changes it.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm.jobs import spoiled
from marketpanel.llm.language_crf import identify_language, train_tagger
from marketpanel.llm.near_copies import keep_one_of_each_group
from marketpanel.llm.phrase_index import covered, find_items
from marketpanel.llm.piece_tokens import Pieces, encode_texts
from marketpanel.llm.repeats import remove_repeats
from marketpanel.session import new_run_dir, use_utc

#: Words of the shortest passage that counts as repeated.
PASSAGE = 50
#: Characters that stand for a word while passages are compared.
CODE = 6
WORD = "[^\\x20\\x09-\\x0D]+"


#: The columns that stages work on.  Others are set aside under another name, as operators add columns.
USED = ("doc_id", "text", "lang")


def _aside(name: str) -> str:
    return name if name in USED else f"_own_{name}"


def _set_aside(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.col(name).alias(_aside(name)) for name in docs.columns])


def _restore(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select(*[F.col(_aside(name)).alias(name) for name in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without a language: no letters, or words that fit no language.

    Texts that mix languages stay, however many they mix.  A missing ``lang`` is filled in.  If no
    document says its language, there is nothing to learn from, and all stay as they are.
    """
    tagger = train_tagger(docs)
    if tagger.languages == ["und"]:
        return docs
    found = identify_language(_set_aside(docs), tagger, with_runs=False).where("lang_pred != 'und' and certainty >= 0.4")
    return _restore(found.withColumn("lang", F.coalesce("lang", "lang_pred")), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near copies."""
    return _restore(keep_one_of_each_group(_set_aside(docs)), docs)


def _word_codes(text: Column) -> Column:
    """Every word as ``CODE`` characters, so that equal runs of words are equal strings of a known length."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    return F.array_join(F.transform(words, lambda word: F.lpad(F.hex(F.xxhash64(word)), CODE, "0")), "")


def _without_words(text: pa.Array, removed: pa.Array) -> pa.Array:
    """Each text without the words whose codes lie in the ranges (begin, end); the other words keep their white space."""
    found = []
    for whole, spans in zip(text.to_pylist(), removed.to_pylist(), strict=True):
        if spans:
            starts = [m.start() for m in re.finditer(WORD, whole)] + [len(whole)]
            ends = [0, *(starts[x] for span in spans for x in (-(-span["begin"] // CODE), span["end"] // CODE)), len(whole)]
            whole = "".join(whole[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True))
        found.append(whole)
    return pa.array(found, pa.string())


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages of ``PASSAGE`` words or more that occur more than once, and documents of which nothing is left."""
    found = remove_repeats(_set_aside(docs).withColumn("_words", _word_codes(F.col("text"))), "_words", CODE * PASSAGE)
    changed = F.size("removed") > 0
    found = found.withColumn("text", F.arrow_udf(_without_words, "string")("text", "removed"))
    kept = _restore(found.where(~changed | F.col("text").rlike(WORD)), docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    found = find_items(_set_aside(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _restore(found.withColumn("n_hit", covered(F.col("hits"))).where(~spoiled()), docs)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the tokens of each text."""
    return encode_texts(docs, Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark texts", drop_benchmark_texts),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents; each result is stored before the next stage."""
    use_utc(spark)
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
