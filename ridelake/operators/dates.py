"""Date spines and date chunks on the real calendar.

Both replace per-date loops with one Spark job: the spine or chunk table is
built with ``sequence`` (its size is bounded by the date range, never by the
facts), facts are pre-aggregated per day, and the two are joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine(facts: DataFrame, key: str, date_col: str = "created_at") -> DataFrame:
    """``(key, day, rows)`` for every day from each key's first to last date.

    Days without rows appear with 0; NULL dates are ignored; NULL is an
    ordinary key value. Keys are carried as (value-or-empty, is-null) pairs so
    the join stays a plain equi-join.
    """
    k, k_null = "_k", "_k_null"
    dated = facts.where(F.col(date_col).isNotNull()).select(
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias(k),
        F.col(key).isNull().alias(k_null),
        F.col(date_col).alias("day"),
        F.col(key).alias("_key"))
    daily = dated.groupBy(k, k_null, "day").agg(F.count(F.lit(1)).alias("rows"),
                                                F.first("_key").alias("_key"))
    bounds = daily.groupBy(k, k_null).agg(F.min("day").alias("lo"), F.max("day").alias("hi"),
                                          F.first("_key").alias("_key"))
    spine = bounds.select(k, k_null, "_key", F.explode(F.sequence("lo", "hi")).alias("day"))
    out = spine.join(daily.drop("_key"), [k, k_null, "day"], "left")
    return out.select(F.col("_key").alias(key), "day",
                      F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def date_chunks(spark: SparkSession, start: dt.date | str, end: dt.date | str,
                step: int) -> DataFrame:
    """``(chunk_start, chunk_end)``: consecutive ``step``-day ranges, the last one clipped."""
    if step < 1:
        raise ValueError("step must be at least one day")
    first, last = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    if first > last:
        return spark.createDataFrame([], "chunk_start date, chunk_end date")
    n = (last - first).days // step + 1
    starts = spark.range(n).select(
        F.date_add(F.lit(first), (F.col("id") * step).cast("int")).alias("chunk_start"))
    return starts.select("chunk_start",
                         F.least(F.date_add("chunk_start", step - 1), F.lit(last)).alias("chunk_end"))


def count_by_chunk(facts: DataFrame, spark: SparkSession, start: dt.date | str,
                   end: dt.date | str, step: int, date_col: str = "created_at") -> DataFrame:
    """Rows per chunk, empty chunks included; dates outside the range count nowhere."""
    first, last = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    chunks = date_chunks(spark, first, last, step)
    offset = F.datediff(F.col(date_col), F.lit(first))
    counted = (facts.where(F.col(date_col).between(F.lit(first), F.lit(last)))
               .groupBy(F.date_add(F.lit(first), (F.floor(offset / step) * step).cast("int"))
                        .alias("chunk_start"))
               .agg(F.count(F.lit(1)).alias("rows")))
    return (chunks.join(counted, "chunk_start", "left")
            .select("chunk_start", "chunk_end",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
