"""Each training-text operator applied to a folder of landed tables.

A job takes a Spark session and a folder with ``documents.parquet``, ``pages.parquet``,
``benchmark.parquet``, ``labels.parquet`` and ``embeddings.parquet``, and works on every row.  Jobs on
documents or pages return one row for each of them; searches and phrase lists return their finds.
Long outputs such as texts are returned as counts and digests; the operators give them in full.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm.collocations import collocations
from marketpanel.llm.common_lines import remove_common_lines, with_text_statistics
from marketpanel.llm.cotraining import co_train, score_quality
from marketpanel.llm.hard_negatives import hard_negatives
from marketpanel.llm.language_crf import identify_language, train_tagger
from marketpanel.llm.near_copies import near_copy_groups
from marketpanel.llm.page_text import extract_text
from marketpanel.llm.phrase_index import covered, find_items
from marketpanel.llm.piece_tokens import Pieces, encode_texts
from marketpanel.llm.repeats import remove_repeats
from marketpanel.llm.top_products import top_products
from marketpanel.llm.url_filter import filter_urls, thin_pages
from marketpanel.llm.vectors import in_steps
from marketpanel.llm.web_archive import Archive
from marketpanel.session import use_utc

#: Domains and paths to block or allow; the longest rule that fits a URL decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_frequency_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document, and whether the quality rules keep it."""
    found = remove_common_lines(with_text_statistics(_table(spark, folder, "documents")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.col("depleted")).alias("kept"), "removed_lines", "removed_words",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return extract_text(_table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more that occur again."""
    found = remove_repeats(_table(spark, folder, "documents"), length=400)
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return found.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("remaining", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str, labelled: int = 12_000) -> DataFrame:
    """Quality of each document, learned from about ``labelled`` of the labels; toxic documents count as bad.

    The labels are drawn first, so that few enough go to every task and no text is moved to meet
    them.  All other documents take part as unlabelled ones.
    """
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg((F.min("quality") == 1).alias("fine"), (F.max("toxic") == 0).alias("harmless"))
    share = min(1.0, labelled / max(labels.count(), 1))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1e6) + 1)
    documents = _table(spark, folder, "documents")
    model = co_train(documents.join(F.broadcast(drawn), "doc_id", "left"), F.col("fine") & F.col("harmless"))
    return score_quality(documents, model).select("doc_id", "text_score", "metadata_score", "score", "kept")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that decided; URLs of nearly empty pages are unwanted."""
    pages = _table(spark, folder, "pages")
    return filter_urls(pages, URL_RULES, thin_pages(pages)).select("page_id", "host", "path", "rule", "verdict")


def piece_tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Tokens of each document; ``model`` defaults to the byte-fallback model in ``TOKENIZER_DIR``."""
    pieces = Pieces.load(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), pieces).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "exact")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages, then finds each of them through the index and reads its record back."""
    pages = _table(spark, folder, "pages")
    return Archive.write(pages).find(pages).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest doc_id."""
    return near_copy_groups(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "group_id")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a quarter of them is held out from learning."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    documents = _table(spark, folder, "documents").withColumn("held_out", F.coalesce(part == 2, F.lit(False)))
    model = train_tagger(documents.where(part != 2))
    return identify_language(documents, model, with_runs=False).select("doc_id", "held_out", "lang_pred", "score")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that belong to benchmark passages, and whether they spoil it."""
    found = find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).withColumn("n_hit", covered(F.col("hits")))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), spoiled().alias("contaminated"), F.size("near_items").alias("n_near_items"),
    )


def spoiled():
    """At least a twentieth of the words are benchmark text."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def _scaled_vectors(spark: SparkSession, folder: str, steps: int) -> DataFrame:
    return _table(spark, folder, "embeddings").select("vec_id", "label", in_steps(F.col("embedding"), steps).alias("vector"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the largest inner products with each hundredth one."""
    found = top_products(_scaled_vectors(spark, folder, 1024), F.col("vec_id") % 100 == 0)
    return found.select("query_id", "rank", "vec_id", "score")


def training_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for five positives of each hundredth vector; the label of each seventh one is shifted first."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(_scaled_vectors(spark, folder, 256).withColumn("label", label), F.col("vec_id") % 100 == 0)


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of two to four words in each language."""
    return collocations(_table(spark, folder, "documents")).withColumn("rank", F.col("rank").cast("long"))
