"""The operators applied to the tables of a folder.

Each function takes (spark, tables_dir) and reads ``documents``, ``pages``,
``embeddings``, ``benchmark`` or ``labels`` there, whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.llm import (grading, language, mixing, packing, personal, quality, repeats, resampling, shingles, toxicity,
                            vectors, wrapper)
from presswatch.sources.tables import read_table

# Toxicity categories in chain order: text that is junk is seldom an insult.
CATEGORIES = {"junk": "quality = 0", "toxic": "toxic = 1"}
# Clean texts score far below this; short texts with a single insult score little above.
TOXIC_FROM = 0.2


def is_held_out() -> Column:
    """Whether a document is kept from training, so that predictions can be tested on it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 takes from every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs).select("doc.doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return (wrapper.extract(pages)
            .select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned on two thirds of those whose language is known."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = is_held_out()
    found = language.detect_language(docs.select("doc_id", "text"), docs.where(~held_out))
    return (found.select("doc.doc_id", "lang_pred", "score").withColumn("held_out", held_out)
            .select("doc_id", "held_out", "lang_pred", "score"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document, as counts and spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return (personal.personal_data(docs)
            .select("doc.doc_id", "found.n_email", "found.n_ip", "found.n_card", "found.n_phone", "found.base_sha256",
                    "found.spans", "found.n_other"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return (quality.judge(docs, read_table(spark, tables_dir, "labels"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 1,024."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.98 or more."""
    return vectors.near_vectors(read_table(spark, tables_dir, "embeddings"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is junk or toxic, and whether it counts as toxic."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, read_table(spark, tables_dir, "labels"), CATEGORIES)
    return scored.select("doc.doc_id", F.col("junk").alias("p_junk"), F.col("toxic").alias("p_toxic"),
                         (F.col("toxic") >= TOXIC_FROM).alias("toxic"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90 percent of their three-word shingles."""
    return shingles.similar_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), 3, 90)


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    return repeats.repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarter of the documents that is drawn for its likeness to the benchmark texts."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return resampling.importance(docs, read_table(spark, tables_dir, "benchmark"))


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is good, learned on two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality").where(~is_held_out())
    return (grading.grade(docs, labels)
            .select("doc.doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
            .select("doc_id", is_held_out().alias("held_out"), "score", "predicted"))
