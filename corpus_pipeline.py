"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir), works on everything its predecessor kept, and is
written as a table that the next one reads. All stages but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import language, mixing, ngram_join, packing, pii
from ridelake.llm.queries import PSEUDONYM_KEY, token_ranks
from ridelake.llm.tables import only, read, saved, temporary


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language; name that of the others where it is missing."""
    profiles = language.learn_profiles(docs)
    found = saved(language.identify(docs, profiles), "identified")
    return (found.filter(~F.col("lang_pred").eqNullSafe(language.UNDETERMINED)
                         & (F.col("lang_score") >= language.least_score(found)))
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the one of smallest id, of every group of near copies."""
    groups = ngram_join.similar_documents(docs)
    return only(docs, saved(groups.filter("doc_id != component_id").select("doc_id"), "copies"),
                keep=False).select(*docs.columns)


def without_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    return pii.pseudonymize(docs, PSEUDONYM_KEY).withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents until every source meets its target weight."""
    return mixing.mix(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where every piece of the mixed corpus lies in training sequences."""
    return packing.pack(docs, token_ranks())


STAGES = [
    ("language", known_languages),
    ("near_duplicates", distinct_documents),
    ("private_data", without_private_data),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again.

    Tables that a stage needs only on the way are deleted once its result is written.
    """
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        with temporary(spark):
            docs = saved(stage(spark, docs, tables_dir), name, lasting=True)
    return docs
