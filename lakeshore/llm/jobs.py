"""Jobs over a folder of Parquet tables: each applies one corpus operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import (class_model, collocations, decontamination, language_id, near_duplicates, packing, quality_rules,
                           resampling, secrets, sharding, toxicity, warc)
from lakeshore.llm.common import crc_split, stored
from lakeshore.session import table_path


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document from its text alone.

    A quarter of the documents, chosen by a checksum of the id, is held out of
    training so that accuracy can be measured on it.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = crc_split(F.col("doc_id"), 4, 2)
    model = language_id.train(docs.filter(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose sets of three-word shingles overlap by 85 % or more."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return near_duplicates.group(docs, shingle=3, percent=85)


def leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each document and benchmark item that the document gives away, with the tiles that show it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = decontamination.find_leaks(docs.select("doc_id", "text"), items)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def packing_job(spark: SparkSession, data_dir: str, tokenizer: str | None = None, size: int = 2048) -> DataFrame:
    """Pack all documents into training sequences.

    The default tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return packing.pack(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), size)


def sharding_job(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Deal all documents over shards of nearly equal bytes, close in source, language and length."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = docs.select("doc_id", "source", "lang", "n_chars", (F.length(data) + 8).cast("long").alias("size"),
                        F.crc32(data).alias("text_crc32"))
    placed = sharding.assign(sized, ["source", "lang", "n_chars"], "size", shards, ["doc_id", "text_crc32"])
    return sharding.number_in_shards(placed, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and place the secrets in every document; the checksum covers the three base kinds."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = secrets.scan(docs.select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["rank"] < len(secrets.BASE_RULES))
    counts = [secrets.count("secrets", r.kind).alias(f"n_{r.kind}") for r in secrets.BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(secrets.written(base), 256).alias("base_sha256"),
                        secrets.written(F.col("secrets")).alias("spans"))


def archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives and report the records read back from them."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return warc.round_trip(pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    judged = quality_rules.judge(docs.select("doc_id", "text"))
    first = [*quality_rules.COUNTS, "base_failed", "kept", "ratio", "least_chunk", "most_chunk"]
    return judged.select("doc_id", *[F.col(f"quality.{c}") for c in first])


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class-based language model.

    A seventh of the documents, chosen by a checksum of the id, is held out of
    training so that the scores can be compared on new text.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = crc_split(F.col("doc_id"), 7, 2)
    model = class_model.train(docs.filter(~held_out).select("text"))
    return class_model.score(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lm.*")


def resampling_job(spark: SparkSession, data_dir: str, max_target: int = 50_000) -> DataFrame:
    """Draw the documents that most resemble those labelled as good.

    The target model is fitted on at most about ``max_target`` labelled documents, and
    as large a share of all documents is kept as is good among the labelled ones.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    good, labelled = labels.agg(F.sum("quality"), F.count("quality")).first()
    picked = labels.filter("quality = 1").select("doc_id").distinct().filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * min(1, max_target / max(good or 1, 1)))
    weighted = resampling.weigh(docs, docs.join(F.broadcast(picked), "doc_id", "left_semi"))
    share = good / labelled if labelled else 1.0
    return resampling.resample(stored(weighted.drop("text"), "weights"), share, ["doc_id"])


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together best, from all documents."""
    return collocations.mine(spark.read.parquet(table_path(data_dir, "documents")))


def toxicity_job(spark: SparkSession, data_dir: str, max_texts: int = 30_000) -> DataFrame:
    """Score every document for toxicity.

    A third of the documents, chosen by a checksum of the id, is held out of
    training so that the scores can be judged on it. The model is fitted on at most about
    ``max_texts`` labelled documents; their ids and labels are few enough to go to every task.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter("toxic is not null").select("doc_id", "toxic")
    held_out = crc_split(F.col("doc_id"), 3, 1)
    usable = labels.filter(~held_out)
    share = min(1, max_texts / max(usable.count(), 1))
    picked = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)
    model = toxicity.train(docs.join(F.broadcast(picked), "doc_id"), max_texts=max_texts)
    return toxicity.score(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
