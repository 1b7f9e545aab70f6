"""Reading and keeping the tables that the text jobs share."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import scratch_path

# One word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


# Rows that Spark hands to a Python function at once; texts may be long.
TEXTS_PER_BATCH = 1000


def prepare(spark: SparkSession) -> None:
    """Set up a session for functions over texts: small batches, and workers that can import
    this package from where it is."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder."""
    prepare(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def temporary(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``saved`` writes within the block at its end.

    What is computed from them must be written by then.
    """
    paths: list[str] = []
    outer = _made.set(paths)
    try:
        yield
    finally:
        _made.reset(outer)
        for path in paths:
            where = spark._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


def saved(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and read it back.

    The written files replace the lineage, so a lost executor costs a re-read only. They stay
    unless written within ``temporary``, and with ``lasting`` also then.
    """
    spark = df.sparkSession
    prepare(spark)
    path = scratch_path(spark, name)
    made = _made.get()
    if made is not None and not lasting:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def split_by_checksum(key: str, parts: int, part: int) -> Column:
    """True for the rows whose key, written as text, has this CRC-32 remainder."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part


# Ids that may be sent to every executor at once; longer lists are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def only(docs: DataFrame, ids: DataFrame, keep: bool = True) -> DataFrame:
    """The rows of ``docs`` whose doc_id is among ``ids``, or with ``keep`` false the others."""
    small = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if small else ids, "doc_id", "left_semi" if keep else "left_anti")
