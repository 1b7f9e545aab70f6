"""Finding the columns that identify a row.

Column sets are tried by size. A set that no two distinct rows share a value of is a key, and
larger sets that contain it are not tried. Most sets are no keys, and a small share of their
values, chosen by hash, already shows it; only sets that pass are counted over all rows.

Each column is first reduced to two 64-bit hashes, so long texts travel once. Values are told
apart by these 128 bits; NULL is a value like any other.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.session import scratch_path

FIRST_LOOK = 64  # one of so many key values is looked at first


def _digests(df: DataFrame) -> DataFrame:
    """Distinct rows as a pair of hashes ``d<i>`` per column and the NULL columns as ``nulls``."""
    columns = [F.array(*[F.xxhash64(F.lit(seed), F.col(f"`{c}`").isNull(), F.col(f"`{c}`")) for seed in (1, 2)])
               .alias(f"d{i}") for i, c in enumerate(df.columns)]
    nulls = F.array(*[F.col(f"`{c}`").isNull() for c in df.columns]).alias("nulls")
    path = scratch_path(df.sparkSession, "row-digests")
    df.select(*columns, nulls).distinct().write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _shared(rows: DataFrame, sets: list[tuple[int, ...]], every: int) -> set[int]:
    """Which of the column sets some rows agree in, looking at one in ``every`` values."""
    def value(seed: int, members: tuple[int, ...]) -> Column:
        return F.xxhash64(*[F.col(f"d{i}")[seed] for i in members])

    values = F.inline(F.array(*[F.struct(F.lit(at).alias("at"), value(0, members).alias("a"), value(1, members).alias("b"))
                                for at, members in enumerate(sets)]))
    found = (rows.select(values).where(F.pmod("a", F.lit(every)) == 0).groupBy("at", "a", "b").count()
             .where("count > 1").select("at").distinct())
    return {r["at"] for r in found.collect()}


def candidate_keys(df: DataFrame, largest: int | None = None) -> list[tuple[list[str], int]]:
    """Every smallest set of columns that identifies a distinct row of ``df``, with the number
    of distinct rows that have a NULL in it.

    Exact repeats count as one row. ``largest`` limits the size of the sets tried. A table
    without rows has no keys.
    """
    rows = _digests(df)
    if rows.isEmpty():
        return []
    keys: list[tuple[int, ...]] = []
    for size in range(1, (largest or len(df.columns)) + 1):
        sets = [s for s in combinations(range(len(df.columns)), size) if not any(set(k) <= set(s) for k in keys)]
        for every in (FIRST_LOOK, 1):
            shared = _shared(rows, sets, every) if sets else set()
            sets = [s for at, s in enumerate(sets) if at not in shared]
        keys += sets
    nulls = rows.agg(*[F.count_if(F.exists(F.array(*[F.col("nulls")[i] for i in key]), lambda is_null: is_null))
                       for key in keys]).first() if keys else ()
    return [([df.columns[i] for i in key], n) for key, n in zip(keys, nulls)]


def key_report(tables: Iterable[tuple[str, DataFrame]], largest: int | None = None) -> DataFrame:
    """``(table_name, key_cols, null_rows)`` for every key of every table."""
    tables = list(tables)
    rows = [(name, ",".join(key), nulls) for name, df in tables for key, nulls in candidate_keys(df, largest)]
    return tables[0][1].sparkSession.createDataFrame(rows, "table_name string, key_cols string, null_rows long")
