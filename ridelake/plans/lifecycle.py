"""Passenger and booking reports over time, and checked publishing, for a tables folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import cleaning, hygiene, lifecycle, reach, sessions
from ridelake.operators.loads import replace_table
from ridelake.plans.cohorts import TYPED_PASSENGERS_SQL
from ridelake.plans.reports import BOOKING_QUARANTINE_SQL, BOOKING_UPSERT_SQL
from ridelake.plans.sessions import BOOKING_SESSIONS_SQL, TYPED_BOOKINGS_SQL
from ridelake.sources.tables import read_table

FIRST_DAY, LAST_DAY = dt.date(2024, 7, 1), dt.date(2025, 6, 30)  # for which bookings are recorded


def _typed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed passengers and bookings."""
    return (cleaning.type_passengers(read_table(spark, tables_dir, "passenger_data")),
            cleaning.type_bookings(read_table(spark, tables_dir, "booking_data")))


def passenger_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many passengers of each registration month still book in each later month."""
    return lifecycle.passenger_retention(
        cleaning.type_passengers(read_table(spark, tables_dir, "passenger_data")),
        cleaning.type_bookings(read_table(spark, tables_dir, "booking_data")))


def passenger_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per passenger with registration, country and booking history."""
    bookings = cleaning.type_bookings(read_table(spark, tables_dir, "booking_data"))
    return lifecycle.passenger_profiles(
        cleaning.type_passengers(read_table(spark, tables_dir, "passenger_data")),
        sessions.booking_session_counters(bookings))


def passenger_profile_job(spark: SparkSession, tables_dir: str, table: str, new_location: str) -> None:
    """Write the passenger table to a new location, replacing the earlier one once it is complete."""
    replace_table(passenger_profiles(spark, tables_dir), table, new_location)


def booking_fact_job(spark: SparkSession, tables_dir: str, facts: str, quarantine: str, new_location: str) -> None:
    """Write the booking table that analysts query, and every invalid row with its reason."""
    passengers, _ = _typed(spark, tables_dir)
    bookings = read_table(spark, tables_dir, "booking_data")
    invalid = hygiene.quarantine_reason(bookings).where("reason IS NOT NULL")
    replace_table(invalid, quarantine, f"{new_location}/quarantine")
    replace_table(lifecycle.booking_facts(bookings, lifecycle.passenger_registry(passengers)), facts,
                  f"{new_location}/facts")


def daily_peak_open_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most bookings open at one moment of every day, and when."""
    return lifecycle.daily_peak_open(hygiene.latest_bookings(read_table(spark, tables_dir, "booking_data")))


def first_booking_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of passengers still without a booking so many days after registering."""
    return lifecycle.first_booking_wait(*_typed(spark, tables_dir), FIRST_DAY, LAST_DAY)


def passenger_open_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For how long each passenger had at least one booking open."""
    return lifecycle.open_time(hygiene.latest_bookings(read_table(spark, tables_dir, "booking_data")))


def passenger_reach_job(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Store a sketch of each day's passengers per country; the reach of 1, 7 and 30 days from these."""
    passengers, bookings = _typed(spark, tables_dir)
    reach.daily_sketches(bookings, lifecycle.passenger_registry(passengers)).write.saveAsTable(table)
    return reach.trailing_reach(spark.table(table))


# Registration date per passenger, then the product over all waits that ended in a booking.
FIRST_BOOKING_WAIT_SQL = f"""
WITH people AS (
  SELECT id, min(dt_date_registered) AS registered FROM ({TYPED_PASSENGERS_SQL}) GROUP BY id
  HAVING registered BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}'),
typed AS ({TYPED_BOOKINGS_SQL}),
waits AS (
  SELECT p.id, date_diff('day', p.registered, coalesce(min(CAST(b.ts_date_created AS DATE)), DATE '{LAST_DAY}')) AS days,
         count(b.id) > 0 AS booked
  FROM people p LEFT JOIN typed b ON b.id_passenger = p.id
   AND CAST(b.ts_date_created AS DATE) BETWEEN p.registered AND DATE '{LAST_DAY}'
  GROUP BY p.id, p.registered),
ended AS (SELECT days, count(*) AS booked FROM waits WHERE booked GROUP BY days),
risk AS (SELECT days, (SELECT count(*) FROM waits w WHERE w.days >= e.days) AS at_risk, booked FROM ended e)
SELECT CAST(days AS INTEGER), at_risk, booked, product(1 - booked / at_risk) OVER (ORDER BY days) AS share_waiting
FROM risk
"""

# Bookings in order of creation, each compared with the latest close before it.
PASSENGER_OPEN_TIME_SQL = f"""
WITH latest AS ({BOOKING_UPSERT_SQL}),
seen AS (
  SELECT id_passenger, epoch_us(ts_date_created) AS s, epoch_us(ts_date_close) AS e,
         max(epoch_us(ts_date_close)) OVER (PARTITION BY id_passenger ORDER BY ts_date_created, ts_date_close
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until
  FROM latest WHERE id_passenger IS NOT NULL AND ts_date_close > ts_date_created)
SELECT id_passenger, count(*) AS bookings, count(*) FILTER (WHERE until IS NULL OR s > until) AS open_periods,
       sum(greatest(0, e - greatest(s, coalesce(until, s)))) / 1e6 AS open_seconds
FROM seen GROUP BY id_passenger
"""

# One row per passenger id, with the first usable country code.
_REGISTRY_SQL = rf"""
SELECT id, min(dt_date_registered) AS registered,
       coalesce(min(upper(trim(country_code, E' \t\n\r'))) FILTER (
         WHERE upper(trim(country_code, E' \t\n\r')) NOT IN ('', 'OTHER')), 'OTHER') AS country_code
FROM ({TYPED_PASSENGERS_SQL}) GROUP BY id
"""

# Valid rows first, then the version of each id, then sessions over what is left.
BOOKING_FACT_SQL = f"""
WITH valid AS (SELECT * FROM ({BOOKING_QUARANTINE_SQL}) WHERE reason IS NULL),
latest AS ({BOOKING_UPSERT_SQL.replace("FROM booking_data", "FROM valid")}),
numbered AS ({BOOKING_SESSIONS_SQL.replace("FROM booking_data", "FROM latest")}),
people AS ({_REGISTRY_SQL})
SELECT b.id, b.id_passenger, CAST(b.ts_date_created AS DATE) AS day, b.ts_date_created, b.ts_date_close, n.id_session,
       coalesce(p.country_code, 'UNKNOWN') AS country_code,
       coalesce(date_diff('day', p.registered, CAST(b.ts_date_created AS DATE)) < 90, false) AS new_passenger
FROM latest b JOIN numbered n ON n.id_booking = b.id LEFT JOIN people p ON p.id = b.id_passenger
"""

# The exact numbers that the reach report estimates.
EXACT_REACH_SQL = f"""
WITH people AS ({_REGISTRY_SQL}),
booked AS (SELECT DISTINCT CAST(b.ts_date_created AS DATE) AS day, b.id_passenger, coalesce(p.country_code, 'UNKNOWN') AS country_code
           FROM ({TYPED_BOOKINGS_SQL}) b LEFT JOIN people p ON p.id = b.id_passenger
           WHERE b.ts_date_created IS NOT NULL AND b.id_passenger IS NOT NULL),
ends AS (SELECT day, p AS period_days FROM (SELECT DISTINCT day FROM booked), unnest([1, 7, 30]) t(p))
SELECT e.day, e.period_days, b.country_code, count(DISTINCT b.id_passenger) AS passengers
FROM ends e JOIN booked b ON b.day BETWEEN e.day - e.period_days + 1 AND e.day
GROUP BY GROUPING SETS ((e.day, e.period_days, b.country_code), (e.day, e.period_days))
"""
