"""Load reports and load jobs over a tables folder.

Selections (``load_sharded``, ``load_capped``, ``load_filter``, ``load_reconcile``,
``parameterized_query``) return DataFrames. Jobs append into catalog tables named
by the caller and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.predicates import load_filter as build_load_filter
from ridelake.operators import loads, windows
from ridelake.sources.tables import read_table

# The per-country parallel load: the heavy country in id shards, the others capped.
HEAVY_COUNTRY = {"IN": (6, 1000)}
CAPPED_COUNTRIES = {"ID": 100, "HK": 100, "PK": 100, "PH": 100, "MY": 100, "DE2": 100}
LOAD_ORDER = ["id", "created_at", "amount"]

# The stored, parameterised SELECT: table, date and country are bound, never pasted.
STORED_QUERY = "SELECT * FROM IDENTIFIER(:t) WHERE created_at = :aod AND country = :cc"


def load_sharded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IN rows of huge_table in six id shards, each cut to its 1,000 lowest ids."""
    return loads.sharded_and_capped(read_table(spark, tables_dir, "huge_table"),
                                    HEAVY_COUNTRY, {}, order=LOAD_ORDER)


def load_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most the 100 lowest-id rows of each listed country, in one pass."""
    return loads.sharded_and_capped(read_table(spark, tables_dir, "huge_table"),
                                    {}, CAPPED_COUNTRIES, order=LOAD_ORDER).drop("shard")


def parallel_load_rows(huge: DataFrame) -> DataFrame:
    """Rows the per-country parallel load copies: sharded IN plus the capped countries."""
    return loads.sharded_and_capped(huge, HEAVY_COUNTRY, CAPPED_COUNTRIES,
                                    order=LOAD_ORDER).drop("shard")


def load_filter(spark: SparkSession, tables_dir: str,
                free_predicate: str = "country = 'IN' OR country = 'in'",
                key_values=None) -> DataFrame:
    """huge_table rows passing ``(free predicate) AND key = value``."""
    keys = {"created_at": "DATE '2025-03-10'"} if key_values is None else key_values
    return read_table(spark, tables_dir, "huge_table").where(
        build_load_filter(free_predicate, keys))


def load_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows against rows the parallel load copies, per listed country."""
    huge = read_table(spark, tables_dir, "huge_table")
    countries = list(HEAVY_COUNTRY) + list(CAPPED_COUNTRIES)
    shard = F.lit(0)
    cap = F.lit(0)
    for k, (n, c) in HEAVY_COUNTRY.items():
        shard = F.when(F.col("country") == k, loads.shard_of(F.col("id"), n)).otherwise(shard)
        cap = F.when(F.col("country") == k, F.lit(c)).otherwise(cap)
    for k, c in CAPPED_COUNTRIES.items():
        cap = F.when(F.col("country") == k, F.lit(c)).otherwise(cap)
    per_shard = (huge.where(F.col("country").isin(countries))
                 .groupBy("country", shard.alias("shard"))
                 .agg(F.count(F.lit(1)).alias("n"), F.first(cap).alias("cap")))
    per_country = per_shard.groupBy("country").agg(
        F.sum("n").alias("source_rows"), F.sum(F.least("n", "cap")).alias("loaded_rows"))
    listed = spark.createDataFrame([(c,) for c in countries], "country string")
    out = listed.join(per_country, "country", "left")
    src = F.coalesce("source_rows", F.lit(0)).cast("long")
    loaded = F.coalesce("loaded_rows", F.lit(0)).cast("long")
    return out.select("country", src.alias("source_rows"), loaded.alias("loaded_rows"),
                      (loaded < src).alias("cap_hit"))


def run_stored_query(spark: SparkSession, query: str, args: dict) -> DataFrame:
    """Run a stored SELECT with named parameters bound by Spark (values never pasted)."""
    return spark.sql(query, args=args)


def parameterized_query(spark: SparkSession, tables_dir: str, table: str = "huge_table",
                        aod=dt.date(2025, 3, 10), cc: str = "IN") -> DataFrame:
    """The stored SELECT over a named table, bound to a run date and a country."""
    read_table(spark, tables_dir, table).createOrReplaceTempView(table)
    return run_stored_query(spark, STORED_QUERY, {"t": table, "aod": aod, "cc": cc})


# ---- jobs writing into catalog tables ---------------------------------------------


def country_parallel_load_job(spark: SparkSession, tables_dir: str, target: str) -> int:
    """Copy the sharded IN slice and the capped country slices into ``target`` in one pass."""
    return loads.append(spark, parallel_load_rows(read_table(spark, tables_dir, "huge_table")),
                        target)


def templated_load_job(spark: SparkSession, tables_dir: str, target: str, ds=dt.date(2025, 3, 12),
                       delta: int = 2) -> list[int]:
    """The three templated appends of one run date into ``target``.

    (1) the 10 lowest-id rows of ``ds - delta``; (2) a query load restricted to
    that date by a key filter; (3) a one-step load of the whole source query.
    Each append commits on its own; nothing is deleted.
    """
    huge = read_table(spark, tables_dir, "huge_table")
    huge.createOrReplaceTempView("huge_table")
    aod = ds - dt.timedelta(days=delta)
    capped = windows.lowest_rows(windows.relative_day(huge, ds, delta), 10, ["id", "country", "amount"])
    first = loads.append(spark, capped, target)
    second = loads.append_query(spark, "select * from huge_table", target,
                                key_values={"created_at": f"cast('{aod.isoformat()}' as date)"})
    third = loads.run_steps(spark, [loads.LoadStep(target=target,
                                                   source_query="select * from huge_table")])
    return [first, second, third[0][2]]


def session_copy_job(spark: SparkSession, source: DataFrame, target: str) -> int:
    """Append every source row into ``target`` by an explicit column list, descending session id.

    Unlisted target columns (``inserted_dt``) take the target's default.
    """
    return loads.append_ordered(spark, source, target, ["id", "data", "expiry", "session_id"],
                                [F.col("session_id").desc_nulls_first()])


# Sharded IN load in DuckDB SQL.
LOAD_SHARDED_SQL = """
SELECT id, country, created_at, amount, shard FROM (
  SELECT *, row_number() OVER (PARTITION BY shard ORDER BY id NULLS LAST, created_at NULLS LAST,
                                amount NULLS LAST) AS r
  FROM (SELECT *, CAST(coalesce(((id % 6) + 6) % 6, 0) AS INTEGER) AS shard
        FROM huge_table WHERE country = 'IN'))
WHERE r <= 1000
"""

# Capped per-country load in DuckDB SQL.
LOAD_CAPPED_SQL = """
SELECT id, country, created_at, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY id NULLS LAST, created_at NULLS LAST,
                                amount NULLS LAST) AS r
  FROM huge_table WHERE country IN ('ID', 'HK', 'PK', 'PH', 'MY', 'DE2'))
WHERE r <= 100
"""

# Free predicate AND key filter.
LOAD_FILTER_SQL = """
SELECT * FROM huge_table WHERE (country = 'IN' OR country = 'in') AND created_at = DATE '2025-03-10'
"""

# Reconciliation of the parallel load.
LOAD_RECONCILE_SQL = """
WITH l(country) AS (VALUES ('IN'), ('ID'), ('HK'), ('PK'), ('PH'), ('MY'), ('DE2')),
s AS (SELECT country, CASE WHEN country = 'IN' THEN coalesce(((id % 6) + 6) % 6, 0) ELSE 0 END AS shard,
             count(*) AS n FROM huge_table GROUP BY 1, 2),
c AS (SELECT country, sum(n) AS src, sum(least(n, CASE WHEN country = 'IN' THEN 1000 ELSE 100 END)) AS loaded
      FROM s GROUP BY country)
SELECT l.country, CAST(coalesce(src, 0) AS BIGINT) AS source_rows,
       CAST(coalesce(loaded, 0) AS BIGINT) AS loaded_rows, coalesce(loaded, 0) < coalesce(src, 0) AS cap_hit
FROM l LEFT JOIN c ON l.country = c.country
"""

# Stored query with its bindings.
PARAMETERIZED_QUERY_SQL = "SELECT * FROM huge_table WHERE created_at = DATE '2025-03-10' AND country = 'IN'"
