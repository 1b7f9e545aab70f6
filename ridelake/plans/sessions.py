"""Session reports over a tables folder holding the raw ``booking_data`` export.

Each function takes ``(spark, tables_dir)`` plus optional parameters and returns
a lazy DataFrame. The SQL constants state the same results in DuckDB SQL over
views named like the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import cleaning, sessions
from ridelake.sources.tables import read_table


def typed_booking_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.type_bookings(read_table(spark, tables_dir, "booking_data"))


def typed_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The booking export with parsed creation and close timestamps added."""
    return typed_booking_table(spark, tables_dir)


def booking_sessions(spark: SparkSession, tables_dir: str,
                     gap_seconds: int = sessions.DEFAULT_GAP_SECONDS) -> DataFrame:
    """Session id per booking; a new session starts after a gap over five minutes."""
    return sessions.booking_sessions(typed_booking_table(spark, tables_dir), gap_seconds)


def booking_sessions_reset(spark: SparkSession, tables_dir: str,
                           gap_seconds: int = sessions.DEFAULT_GAP_SECONDS) -> DataFrame:
    """Session id per booking under the resetting counter (a zero gap restarts at 0)."""
    return sessions.booking_sessions(typed_booking_table(spark, tables_dir), gap_seconds,
                                     reset_on_zero_gap=True)


def booking_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous booking time of the same passenger and the gap to it in minutes."""
    return sessions.booking_gaps(typed_booking_table(spark, tables_dir))


def session_rule_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings whose session id differs between the gap rule and the resetting rule."""
    return sessions.session_rule_diff(typed_booking_table(spark, tables_dir))


# Parsed booking times in DuckDB SQL: trimmed text of the accepted shape, cast as UTC.
TYPED_BOOKINGS_SQL = r"""
SELECT id, id_passenger, date_created, date_close,
  CASE WHEN regexp_full_match(trim(date_created),
         '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?)?')
       THEN try_cast(regexp_replace(trim(date_created), 'Z$', '') AS TIMESTAMP) END
    AS ts_date_created,
  CASE WHEN regexp_full_match(trim(date_close),
         '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?)?')
       THEN try_cast(regexp_replace(trim(date_close), 'Z$', '') AS TIMESTAMP) END
    AS ts_date_close
FROM booking_data
"""

# Per-passenger whole-second gaps and both counters, as a DuckDB CTE prefix.
_COUNTERS_SQL = r"""
WITH t AS (""" + TYPED_BOOKINGS_SQL + r"""),
g AS (
  SELECT id, id_passenger, ts_date_created AS ts,
    lag(ts_date_created) OVER w AS prev_ts,
    floor(epoch(ts_date_created))::BIGINT
      - floor(epoch(lag(ts_date_created) OVER w))::BIGINT AS gap_s
  FROM t WHERE ts_date_created IS NOT NULL
  WINDOW w AS (PARTITION BY id_passenger ORDER BY ts_date_created, id)),
c AS (
  SELECT *, CAST(sum(CASE WHEN gap_s > 300 THEN 1 ELSE 0 END) OVER w AS BIGINT) AS n_gap
  FROM g WINDOW w AS (PARTITION BY id_passenger ORDER BY ts, id ROWS UNBOUNDED PRECEDING)),
r AS (
  SELECT *, n_gap - max(CASE WHEN coalesce(gap_s, 0) = 0 THEN n_gap END) OVER w AS n_reset
  FROM c WINDOW w AS (PARTITION BY id_passenger ORDER BY ts, id ROWS UNBOUNDED PRECEDING))
"""

# Gap-rule session id per booking.
BOOKING_SESSIONS_SQL = _COUNTERS_SQL + r"""
SELECT id AS id_booking, id_passenger, concat_ws('_', id_passenger, n_gap::VARCHAR) AS id_session
FROM r
UNION ALL
SELECT id, id_passenger, NULL FROM t WHERE ts_date_created IS NULL
"""

# Resetting-rule session id per booking.
BOOKING_SESSIONS_RESET_SQL = _COUNTERS_SQL + r"""
SELECT id AS id_booking, id_passenger, concat_ws('_', id_passenger, n_reset::VARCHAR) AS id_session
FROM r
UNION ALL
SELECT id, id_passenger, NULL FROM t WHERE ts_date_created IS NULL
"""

# Previous booking time and whole-second gap in minutes.
BOOKING_GAPS_SQL = _COUNTERS_SQL + r"""
SELECT id AS id_booking, id_passenger, ts AS ts_date_created,
  coalesce(prev_ts, ts) AS lag_ts_date_created, coalesce(gap_s, 0) / 60.0 AS diff_min
FROM r
UNION ALL
SELECT id, id_passenger, NULL, NULL, NULL FROM t WHERE ts_date_created IS NULL
"""

# Bookings whose two session ids differ.
SESSION_RULE_DIFF_SQL = _COUNTERS_SQL + r"""
SELECT id AS id_booking, id_passenger,
  concat_ws('_', id_passenger, n_gap::VARCHAR) AS id_session_gap,
  concat_ws('_', id_passenger, n_reset::VARCHAR) AS id_session_reset
FROM r WHERE n_gap <> n_reset
"""
