"""The text jobs over a folder of tables, as functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import language, mixing, ngram_join, packing, phrases, pii, quality, sharding, topk, toxicity
from ridelake.llm.tables import read, split_by_checksum

# The key under which pseudonyms of this corpus are linked; a deployment sets its own.
PSEUDONYM_KEY = "corpus"


def token_ranks() -> str:
    """The rank file of the 50k byte-level vocabulary in the folder of tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    return packing.pack(read(spark, tables_dir, "documents"), token_ranks())


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of all sources takes."""
    return mixing.mix_report(read(spark, tables_dir, "documents"))


def private_data_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by format-preserving pseudonyms."""
    docs = read(spark, tables_dir, "documents")
    return pii.pseudonymize(docs, PSEUDONYM_KEY)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    held_out = split_by_checksum("doc_id", 3, 1)
    profiles = language.learn_profiles(docs.filter(~held_out))
    found = language.identify(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score of every document, learned from three quarters of the labelled ones."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held_out = split_by_checksum("doc_id", 4, 2)
    model = quality.learn(docs.filter(~held_out),
                          labels.filter(~held_out).select("doc_id", F.col("quality").alias("label")))
    return quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score of every document, learned from two thirds of the labelled ones."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held_out = split_by_checksum("doc_id", 3, 1)
    model = toxicity.learn(docs.filter(~held_out),
                           labels.filter(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "spans")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    vectors = read(spark, tables_dir, "embeddings")
    return topk.top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return ngram_join.similar_documents(read(spark, tables_dir, "documents"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, 24 shards of nearly equal bytes, and its place there."""
    docs = sharding.into_shards(read(spark, tables_dir, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", sharding.record_size(F.col("text")).alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
                       "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in every language."""
    return phrases.common_phrases(read(spark, tables_dir, "documents"))
