"""Relational databases through Spark's JDBC source: appends and parallel reads.

Reads split the table with one predicate per shard (``MOD(id, n) = k``, with the
negative remainders and NULL ids folded into the right shards), so ``n`` tasks
read disjoint parts that together cover every row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def append_jdbc(df: DataFrame, url: str, table: str,
                properties: Mapping[str, str] | None = None) -> None:
    """Append ``df`` to a database table (created by Spark when absent)."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))


def shard_predicates(key: str, shards: int) -> list[str]:
    """One WHERE clause per shard of ``key mod shards``; NULL keys go to shard 0.

    ``MOD`` of a negative key is negative in most databases, so ``k`` and
    ``k - shards`` both belong to shard ``k``.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    preds = []
    for k in range(shards):
        cond = f"MOD({key}, {shards}) = {k}"
        if k:
            cond += f" OR MOD({key}, {shards}) = {k - shards}"
        else:
            cond += f" OR {key} IS NULL"
        preds.append(f"({cond})")
    return preds


def read_jdbc_sharded(spark: SparkSession, url: str, table: str, key: str, shards: int,
                      properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a database table in ``shards`` parallel partitions split by ``key mod shards``."""
    return spark.read.jdbc(url, table, predicates=shard_predicates(key, shards),
                           properties=dict(properties or {}))
