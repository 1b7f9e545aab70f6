"""The history of repeated session loads, and loads of only what changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import history
from ridelake.operators.loads import append_ordered, replace_table
from ridelake.plans.reports import SESSION_TGT_DEDUP_SQL
from ridelake.sources.tables import read_table

SESSION_COLUMNS = ["id", "data", "expiry", "session_id", "inserted_dt"]


def session_history_job(spark: SparkSession, tables_dir: str, table: str, new_location: str) -> None:
    """Write what session_tgt said about each id over time, replacing the earlier history."""
    replace_table(history.load_history(read_table(spark, tables_dir, "session_tgt")), table, new_location)


def session_delta_load_job(spark: SparkSession, source: DataFrame, target: str, run_date: dt.date,
                           changes_path: str) -> DataFrame:
    """Append new and changed ids of ``source`` to the table ``target``; returns them with the reason.

    They are written to ``changes_path`` first, so that the append doesn't read its own target.
    """
    history.changes_since_load(source, spark.table(target), run_date).write.parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    append_ordered(spark, changes, target, SESSION_COLUMNS, [F.col("id")])
    return changes


# Versions as runs of equal content in order of load date.
SESSION_HISTORY_SQL = """
WITH loads AS (SELECT DISTINCT id, inserted_dt, data, expiry, session_id FROM session_tgt),
marked AS (
  SELECT *, row_number() OVER w AS r,
         CASE WHEN row_number() OVER w = 1 OR data IS DISTINCT FROM lag(data) OVER w
                OR expiry IS DISTINCT FROM lag(expiry) OVER w
                OR session_id IS DISTINCT FROM lag(session_id) OVER w THEN 1 ELSE 0 END AS new
  FROM loads WINDOW w AS (PARTITION BY id ORDER BY inserted_dt NULLS FIRST)),
versions AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY r) AS v FROM marked),
grouped AS (SELECT id, v, any_value(data) AS data, any_value(expiry) AS expiry, any_value(session_id) AS session_id,
                   arg_min(coalesce(inserted_dt, DATE '0001-01-01'), r) AS first_load, count(*) AS loads
            FROM versions GROUP BY id, v)
SELECT id, data, expiry, session_id, nullif(first_load, DATE '0001-01-01') AS valid_from,
       lead(first_load) OVER (PARTITION BY id ORDER BY v) AS valid_to, loads
FROM grouped
"""

# Current ids against their latest load.
SESSION_DELTA_LOAD_SQL = f"""
SELECT s.id, s.data, s.expiry, s.session_id, DATE '2025-07-01' AS inserted_dt,
       CASE WHEN t.id IS NULL THEN 'new' ELSE 'changed' END AS reason
FROM (SELECT DISTINCT * FROM session_src) s LEFT JOIN ({SESSION_TGT_DEDUP_SQL}) t ON t.id = s.id
WHERE t.id IS NULL OR s.data IS DISTINCT FROM t.data OR s.expiry IS DISTINCT FROM t.expiry
   OR s.session_id IS DISTINCT FROM t.session_id
"""
