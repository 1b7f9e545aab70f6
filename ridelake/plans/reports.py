"""Hygiene and session reports over a tables folder (``booking_data``, ``passenger_data``,
``session_tgt``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import hygiene, reports
from ridelake.operators.cleaning import type_bookings
from ridelake.operators.sessions import booking_session_counters
from ridelake.plans.sessions import _COUNTERS_SQL, TYPED_BOOKINGS_SQL
from ridelake.sources.tables import read_table


def _bookings(spark, tables_dir):
    return read_table(spark, tables_dir, "booking_data")


def _passengers(spark, tables_dir):
    return read_table(spark, tables_dir, "passenger_data")


def _counted(spark, tables_dir):
    return booking_session_counters(type_bookings(_bookings(spark, tables_dir)))


def booking_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw booking with the first validation rule it breaks (NULL when clean)."""
    return hygiene.quarantine_reason(_bookings(spark, tables_dir))


def booking_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per booking id, a closed version superseding an open one."""
    return hygiene.latest_bookings(_bookings(spark, tables_dir))


def passenger_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger ids exported with conflicting rows, with versions, rows and country codes."""
    return hygiene.passenger_conflicts(_passengers(spark, tables_dir))


def session_tgt_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """session_tgt reduced to each id's most recent load."""
    return hygiene.latest_load_per_id(read_table(spark, tables_dir, "session_tgt"))


def country_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw country-code spellings with their normalised code and row count."""
    return hygiene.country_code_variants(_passengers(spark, tables_dir))


def booking_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per passenger id missing from the passenger export."""
    return hygiene.booking_orphans(_bookings(spark, tables_dir), _passengers(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger, first and last booking time and size of every session."""
    return reports.session_summary(_counted(spark, tables_dir))


def passenger_session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, sessions and largest session per passenger."""
    return reports.passenger_session_stats(_counted(spark, tables_dir))


def country_session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers, sessions and bookings per passenger country of origin."""
    return reports.country_session_stats(_counted(spark, tables_dir), _passengers(spark, tables_dir))


def daily_bookings_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings and distinct passengers per UTC day and passenger country."""
    return reports.daily_bookings_by_country(type_bookings(_bookings(spark, tables_dir)),
                                             _passengers(spark, tables_dir))


def daily_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions started and bookings made per UTC day."""
    return reports.daily_sessions(_counted(spark, tables_dir))


def top_passengers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten passengers with the most bookings."""
    return reports.top_passengers(_bookings(spark, tables_dir), n)


def approx_daily_active_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct passengers per UTC day."""
    return reports.approx_daily_active_passengers(type_bookings(_bookings(spark, tables_dir)))


def approx_gap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of the gap between a passenger's bookings."""
    return reports.approx_gap_quantiles(_counted(spark, tables_dir))


_TS = r"""CASE WHEN regexp_full_match(trim({c}),
         '\d{{4}}-\d{{2}}-\d{{2}}([ T]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?Z?)?')
       THEN try_cast(regexp_replace(trim({c}), 'Z$', '') AS TIMESTAMP) END"""

# First broken validation rule per booking, in DuckDB SQL.
BOOKING_QUARANTINE_SQL = r"""
SELECT id, id_passenger, date_created, date_close,
  CASE WHEN id_passenger IS NULL OR regexp_full_match(id_passenger, '\s*') THEN 'missing_passenger'
       WHEN """ + _TS.format(c="date_created") + r""" IS NULL THEN 'bad_created'
       WHEN date_close IS NOT NULL AND """ + _TS.format(c="date_close") + r""" IS NULL THEN 'bad_close'
       WHEN """ + _TS.format(c="date_close") + " < " + _TS.format(c="date_created") + r"""
         THEN 'close_before_created' END AS reason
FROM booking_data
"""

# Winning version per booking id, in DuckDB SQL.
BOOKING_UPSERT_SQL = r"""
SELECT id, id_passenger, date_created, date_close,
  """ + _TS.format(c="date_created") + r""" AS ts_date_created,
  """ + _TS.format(c="date_close") + r""" AS ts_date_close
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY (date_close IS NOT NULL) DESC,
        date_close DESC NULLS LAST, date_created DESC NULLS LAST, id_passenger DESC NULLS LAST) AS r
      FROM booking_data) WHERE r = 1
"""

# Conflicting passenger ids, in DuckDB SQL.
PASSENGER_CONFLICTS_SQL = """
SELECT id, count(*) AS versions, sum(n)::BIGINT AS rows,
       list_sort(list_distinct(list(country_code) FILTER (WHERE country_code IS NOT NULL))) AS country_codes
FROM (SELECT id, date_registered, country_code, count(*) AS n FROM passenger_data GROUP BY ALL)
GROUP BY id HAVING count(*) >= 2
"""

# Latest load per id, in DuckDB SQL.
SESSION_TGT_DEDUP_SQL = """
SELECT id, data, expiry, session_id, inserted_dt FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY inserted_dt DESC NULLS LAST) AS r FROM session_tgt)
WHERE r = 1
"""

# Raw country spellings, in DuckDB SQL.
COUNTRY_CODE_VARIANTS_SQL = r"""
SELECT country_code, upper(regexp_replace(country_code, '^\s+|\s+$', '', 'g')) AS normalized, count(*) AS rows
FROM passenger_data GROUP BY country_code
"""

# Orphan bookings, in DuckDB SQL.
BOOKING_ORPHANS_SQL = """
SELECT id_passenger, count(*) AS bookings FROM booking_data
WHERE id_passenger IS NOT NULL AND id_passenger NOT IN (SELECT id FROM passenger_data)
GROUP BY id_passenger
"""

# Top ten passengers, in DuckDB SQL.
TOP_PASSENGERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY bookings DESC, id_passenger) AS INTEGER) AS rank, id_passenger, bookings
FROM (SELECT id_passenger, count(*) AS bookings FROM booking_data WHERE id_passenger IS NOT NULL
      GROUP BY id_passenger ORDER BY bookings DESC, id_passenger LIMIT 10)
"""

# Session-derived reports in DuckDB SQL, on the shared per-booking counters.

# Per-session summary.
SESSION_SUMMARY_SQL = _COUNTERS_SQL + """
SELECT concat_ws('_', id_passenger, n_gap::VARCHAR) AS id_session, id_passenger,
       min(ts) AS session_start, max(ts) AS session_end, count(*) AS bookings
FROM r GROUP BY 1, 2
"""

# Per-passenger session statistics.
PASSENGER_SESSION_STATS_SQL = _COUNTERS_SQL + """
SELECT id_passenger, sum(n)::BIGINT AS bookings, count(*) AS sessions, max(n) AS max_session_bookings
FROM (SELECT id_passenger, n_gap, count(*) AS n FROM r GROUP BY 1, 2) GROUP BY id_passenger
"""

# Per-country session statistics.
COUNTRY_SESSION_STATS_SQL = _COUNTERS_SQL + """,
pc AS (SELECT DISTINCT id, coalesce(country_code, 'OTHER') AS country_code FROM passenger_data)
SELECT pc.country_code, count(DISTINCT r.id_passenger) AS passengers,
       count(DISTINCT concat_ws('_', r.id_passenger, n_gap::VARCHAR)) AS sessions, count(*) AS bookings
FROM r JOIN pc ON r.id_passenger = pc.id GROUP BY pc.country_code
"""

# Sessions started and bookings per UTC day.
DAILY_SESSIONS_SQL = _COUNTERS_SQL + """,
s AS (SELECT id_passenger, n_gap, min(ts) AS st FROM r GROUP BY 1, 2),
b AS (SELECT CAST(ts AS DATE) AS day, count(*) AS bookings FROM r GROUP BY 1),
ss AS (SELECT CAST(st AS DATE) AS day, count(*) AS n FROM s GROUP BY 1)
SELECT b.day, coalesce(ss.n, 0) AS sessions_started, b.bookings FROM b LEFT JOIN ss ON b.day = ss.day
"""

# Bookings and passengers per UTC day and passenger country.
DAILY_BOOKINGS_BY_COUNTRY_SQL = """
WITH t AS (""" + TYPED_BOOKINGS_SQL + """),
pc AS (SELECT DISTINCT id, coalesce(country_code, 'OTHER') AS country_code FROM passenger_data)
SELECT CAST(ts_date_created AS DATE) AS day, coalesce(pc.country_code, 'UNKNOWN') AS country_code,
       count(*) AS bookings, count(DISTINCT t.id_passenger) AS passengers
FROM t LEFT JOIN pc ON t.id_passenger = pc.id
WHERE ts_date_created IS NOT NULL GROUP BY 1, 2
"""
