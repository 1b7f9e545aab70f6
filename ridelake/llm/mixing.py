"""Mixing document sources to target weights by capped water-filling.

Every source has a weight and a size in words. The whole budget is shared by weight, but
no source may be repeated more than ``max_epochs`` times: what exceeds that is shared
again among the other sources by weight, until no target is above its cap.

A source's target is then met with whole repetitions of all its documents plus one more,
partial round. That round takes documents in a seeded hash order until the target is
reached, and of the last one only the words still needed, so every source meets its target
to the word and every run takes the same documents.

Only the boundary of that order is looked for row by row, inside one of ``BUCKETS`` hash
ranges per source, so a source that holds most of the corpus is never sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.tables import WORD, saved

BUCKETS = 1024


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A never-null join key, distinct for a null source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def ordinal_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1 to ``cycle``, repeating over the sources by code point, null last.

    ``sources`` has one row per source, so the single ordered pass is small.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((rank - 1) % cycle + 1).cast("double"))


def water_fill(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to rows of (key, source_size, weight), one per source.

    Sources are ordered by how soon they reach their cap as the common level rises. A
    source is capped when the level that the sources from it on could still reach is at
    least its own limit; the others share what the capped ones leave, at the level of the
    first of them, which is the highest. Targets add up to the
    sum of all sizes. A source without words gets 0.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    by_limit = Window.orderBy(cap / F.col("weight"), "key")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = sources.withColumn("_level", left / weights).withColumn(
        "_capped", F.col("_level") * F.col("weight") >= cap)
    level = F.max(F.when(~F.col("_capped"), F.col("_level"))).over(everything)
    return (levels.withColumn("target", F.when(F.col("_capped"), cap)
                              .otherwise(F.least(cap, level * F.col("weight"))))
            .drop("_level", "_capped"))


def hash_order(doc_id: Column, seed: int) -> Column:
    """A non-negative 63-bit position of a document in the seeded order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 1)


def _bucket(order: Column) -> Column:
    return F.shiftright(order, 53)


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size) of every document, counted once and kept."""
    return saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")


def repetition_plan(sizes: DataFrame, seed: int = 17, max_epochs: float = 3.0) -> DataFrame:
    """One row per source: how often all its documents repeat, and where the last round ends.

    Columns: key, source_size, target, whole; then the document at which the last, partial
    round reaches the target (``last_bucket``, ``last_order``, ``last_id``) and the words
    taken of it (``last_words``), null where the whole repetitions suffice.
    """
    rows = sizes.select("doc_id", "source", "size", source_key(F.col("source")).alias("key"),
                        hash_order(F.col("doc_id"), seed).alias("order"))
    rows = rows.withColumn("bucket", _bucket(F.col("order")))
    ranges = saved(rows.groupBy("key", "bucket").agg(F.first("source").alias("source"),
                                                     F.sum("size").alias("words")), "ranges")
    sources = ranges.groupBy("key").agg(F.first("source").alias("source"),
                                        F.sum("words").alias("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = saved(water_fill(ordinal_weights(sources), max_epochs)
                 .withColumn("whole", F.floor(epochs).cast("int"))
                 .withColumn("needed", F.round(F.col("target") - F.col("whole")
                                               * F.col("source_size")).cast("long"))
                 .drop("source", "weight"), "targets")
    before = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    boundary = (ranges.select("key", "bucket", "words",
                              F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"))
                .join(plan.select("key", "needed"), "key")
                .filter((F.col("before") < F.col("needed"))
                        & (F.col("needed") <= F.col("before") + F.col("words"))))
    earlier = (Window.partitionBy("key", "bucket").orderBy("order", "doc_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    last = (rows.join(boundary, ["key", "bucket"])
            .withColumn("left", F.col("needed") - F.col("before")
                        - F.coalesce(F.sum("size").over(earlier), F.lit(0)))
            .filter((F.col("left") > 0) & (F.col("left") <= F.col("size")))
            .select("key", F.col("bucket").alias("last_bucket"), F.col("order").alias("last_order"),
                    F.col("doc_id").alias("last_id"), F.col("left").alias("last_words")))
    return plan.drop("needed").join(last, "key", "left")


def repetitions(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` with ``_mix``: (source_size, target, whole, part).

    ``whole`` counts the full repetitions of a document; ``part`` is the number of words
    taken once more from its start, null for none. The plan has one row per source; Spark
    broadcasts it while its file is small and splits hot sources in a shuffle join beyond.
    """
    here = F.struct(hash_order(F.col("doc_id"), seed).alias("o"), F.col("doc_id").alias("i"))
    last = F.struct(F.col("p.last_order").alias("o"), F.col("p.last_id").alias("i"))
    more = F.coalesce(F.col("p.last_id").isNotNull() & (here < last), F.lit(False))
    part = F.when(F.col("p.last_id") == F.col("doc_id"), F.col("p.last_words"))
    return (docs.alias("d").join(plan.alias("p"), source_key(F.col("d.source")) == F.col("p.key"))
            .select("d.*", F.struct(F.col("p.source_size"), F.col("p.target"),
                                    (F.col("p.whole") + more.cast("int")).alias("whole"),
                                    part.alias("part")).alias("_mix")))


def first_words(text: Column, count: Column) -> Column:
    """The start of a text up to the end of its ``count``-th word, white space kept."""
    ends = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(ends, F.lit(1), count.cast("int")), "")


def mix(docs: DataFrame, seed: int = 17, max_epochs: float = 3.0) -> DataFrame:
    """The mixed corpus: each document as many times as its source's target asks for.

    ``docs`` needs doc_id, text and source; other columns pass through. The one document per
    source at which the target is reached gives only its first words to the last round.
    Null and empty texts have no words: they follow their source's repetitions and change no
    target. A null source is a source of its own. An empty table gives an empty table.
    """
    plan = saved(repetition_plan(document_sizes(docs), seed, max_epochs), "mix")
    mixed = repetitions(docs, plan, seed)
    part = F.when(F.col("_mix.part").isNotNull(), F.array(first_words(F.col("text"), F.col("_mix.part"))))
    texts = F.concat(F.array_repeat(F.col("text"), F.col("_mix.whole")),
                     F.coalesce(part, F.array().cast("array<string>")))
    return mixed.withColumn("text", F.explode(texts)).drop("_mix")


def mix_report(docs: DataFrame, seed: int = 17, max_epochs: float = 3.0) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes."""
    sizes = document_sizes(docs)
    mixed = repetitions(sizes, saved(repetition_plan(sizes, seed, max_epochs), "mix"), seed)
    return mixed.select("doc_id", "size", F.col("_mix.source_size").alias("source_size"),
                        F.col("_mix.target").alias("target"),
                        (F.col("size") * F.col("_mix.whole")
                         + F.coalesce(F.col("_mix.part"), F.lit(0))).alias("taken"))
