"""Cohort reports over a tables folder holding ``passenger_data`` and ``booking_data``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import cleaning, cohorts
from ridelake.sources.tables import read_table

# The as-of date of the standard cohort run: the last day of the booking year.
STANDARD_AS_OF = dt.date(2025, 6, 30)


def typed_passenger_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.type_passengers(read_table(spark, tables_dir, "passenger_data"))


def typed_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passenger export with registration timestamp and date; NULL country as OTHER."""
    return typed_passenger_table(spark, tables_dir)


def recent_passengers(spark: SparkSession, tables_dir: str, as_of=STANDARD_AS_OF,
                      days: int = cohorts.DEFAULT_DAYS) -> DataFrame:
    """Passengers registered within ``days`` days before ``as_of``, future dates included."""
    return cohorts.recent_passengers(typed_passenger_table(spark, tables_dir), as_of, days)


def new_passengers_by_country(spark: SparkSession, tables_dir: str, as_of=STANDARD_AS_OF,
                              days: int = cohorts.DEFAULT_DAYS) -> DataFrame:
    """Recently registered passengers per country of origin."""
    return cohorts.new_passengers_by_country(typed_passenger_table(spark, tables_dir), as_of, days)


def new_passenger_bookings(spark: SparkSession, tables_dir: str, as_of=STANDARD_AS_OF,
                           days: int = cohorts.DEFAULT_DAYS) -> DataFrame:
    """Bookings made by the recent-registration cohort, per country of origin."""
    return cohorts.new_passenger_bookings(typed_passenger_table(spark, tables_dir),
                                          read_table(spark, tables_dir, "booking_data"),
                                          as_of, days)


def new_passengers_backfill(spark: SparkSession, tables_dir: str,
                            first_as_of=dt.date(2025, 6, 1), last_as_of=STANDARD_AS_OF,
                            days: int = cohorts.DEFAULT_DAYS) -> DataFrame:
    """The cohort count re-run for every as-of date of a range, in one job."""
    return cohorts.new_passengers_backfill(typed_passenger_table(spark, tables_dir),
                                           first_as_of, last_as_of, days)


# Typed passengers in DuckDB SQL.
TYPED_PASSENGERS_SQL = r"""
SELECT id, date_registered, coalesce(country_code, 'OTHER') AS country_code,
  CASE WHEN regexp_full_match(trim(date_registered),
         '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?)?')
       THEN try_cast(regexp_replace(trim(date_registered), 'Z$', '') AS TIMESTAMP) END
    AS ts_date_registered,
  CASE WHEN regexp_full_match(trim(date_registered), '\d{4}-\d{2}-\d{2}([ T].*)?', 's')
       THEN try_cast(substr(trim(date_registered), 1, 10) AS DATE) END AS dt_date_registered
FROM passenger_data
"""

# Cohort of 2025-06-30 over 90 days: registrations from 2025-04-02 on.
RECENT_PASSENGERS_SQL = """
SELECT id, date_registered, country_code, dt_date_registered
FROM (""" + TYPED_PASSENGERS_SQL + """) p
WHERE dt_date_registered >= DATE '2025-04-02'
"""

# Cohort rows per country code.
NEW_PASSENGERS_BY_COUNTRY_SQL = """
SELECT country_code, count(*) AS Total_newBooking
FROM (""" + RECENT_PASSENGERS_SQL + """) r
GROUP BY country_code
"""

# Cohort bookings per country code.
NEW_PASSENGER_BOOKINGS_SQL = """
WITH pairs AS (SELECT DISTINCT id, country_code FROM (""" + RECENT_PASSENGERS_SQL + """) r),
b AS (SELECT id_passenger, count(*) AS n FROM booking_data GROUP BY id_passenger)
SELECT country_code, count(*) AS passengers, CAST(coalesce(sum(n), 0) AS BIGINT) AS bookings
FROM pairs LEFT JOIN b ON pairs.id = b.id_passenger
GROUP BY country_code
"""

# Cohort counts for every as-of date of June 2025.
NEW_PASSENGERS_BACKFILL_SQL = """
WITH p AS (""" + TYPED_PASSENGERS_SQL + """),
d AS (SELECT CAST(unnest(generate_series(DATE '2025-06-01', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS as_of)
SELECT as_of, country_code, count(*) AS Total_newBooking
FROM d JOIN p ON p.dt_date_registered > d.as_of - 90
GROUP BY as_of, country_code
"""
