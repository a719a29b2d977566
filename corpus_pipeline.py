"""Turn raw documents into packed training sequences, stage by stage.

Every stage reads what the one before it wrote, so a run that stops can go on
from the last finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import decontamination, language_id, near_duplicates, packing, secrets
from lakeshore.llm.common import free_name, stored
from lakeshore.session import table_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language: those without a letter, or unlike all labelled ones."""
    return language_id.keep_known(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that give away a benchmark item."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    leaks = free_name(docs, "_leaks")
    return decontamination.find_leaks(docs, items, leaks).filter(F.size(leaks) == 0).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of secret in place of each secret; ``n_chars`` follows the new text."""
    spans = free_name(docs, "_secrets")
    found = secrets.scan(docs, spans)
    clean = found.withColumn("text", secrets.redact(F.col("text"), F.col(spans)))
    length = F.when(F.size(spans) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result is written before the next one reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
