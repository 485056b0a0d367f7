"""Turn a table of documents into packed training sequences.

Toxic texts go, one text of each group of near-duplicates stays, personal data is masked, sources
are mixed to their weights, and the tokens are packed.  Every stage's result is
written to the shared work folder and read back as the next one's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.llm import mixing, packing, personal, shingles, toxicity
from presswatch.llm.queries import CATEGORIES, TOXIC_FROM
from presswatch.session import apply_runtime_settings, scratch_path
from presswatch.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that do not count as toxic; null and empty texts stay."""
    apply_runtime_settings(spark)
    scored = toxicity.score_toxicity(docs, read_table(spark, tables_dir, "labels"), CATEGORIES)
    return scored.where(F.col("toxic") < TOXIC_FROM).select("doc.*")


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group that shares 80 percent of its five-word shingles; null and empty texts stay."""
    apply_runtime_settings(spark)
    return shingles.first_of_each(docs, 5, 80)


def masked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; null texts stay null."""
    apply_runtime_settings(spark)
    return personal.without_personal_data(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them; texts without words give nothing and go."""
    apply_runtime_settings(spark)
    return mixing.mixed_texts(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens as pieces of sequences."""
    apply_runtime_settings(spark)
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("drop toxic documents", without_toxic),
    ("keep one of each near-duplicate group", one_of_each),
    ("mask personal data", masked),
    ("mix sources to target weights", mixed),
    ("pack into sequences", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
