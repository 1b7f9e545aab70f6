"""Retention, passenger profiles, open bookings and slice publishing."""

from __future__ import annotations

import datetime as dt
import uuid

from ridelake.operators import lifecycle
from ridelake.operators.cleaning import type_bookings, type_passengers
from ridelake.operators.hygiene import latest_bookings
from ridelake.operators.publishing import publish_slices
from ridelake.operators.sessions import booking_session_counters

D = dt.date
BOOKING = "id string, id_passenger string, date_created string, date_close string"
PASSENGER = "id string, date_registered string, country_code string"


def test_retention_counts_distinct_passengers_per_month(spark):
    people = spark.createDataFrame([("a", "2024-01-31", "RO"), ("a", "2024-02-02", "RO"), ("b", "2024-01-01", None),
                                    ("c", "N/A", "RO"), ("d", "2024-03-05", "RO")], PASSENGER)
    rows = [("1", "a", "2024-01-31 23:59:59", None), ("1", "a", "2024-01-31 23:59:59", None),
            ("2", "a", "2025-01-01 00:00:00", None), ("3", "b", "2024-01-02 00:00:00", None),
            ("4", "b", "2023-12-31 23:00:00", None), ("5", "c", "2024-02-01 00:00:00", None), ("6", None, "bad", None)]
    got = lifecycle.passenger_retention(type_passengers(people), type_bookings(spark.createDataFrame(rows, BOOKING)))
    assert sorted(tuple(r) for r in got.collect()) == [(D(2024, 1, 1), 0, 2, 2, 1.0), (D(2024, 1, 1), 12, 2, 1, 0.5)]


def test_profiles_resolve_conflicting_rows(spark):
    people = spark.createDataFrame([("a", "2024-02-01", " ro "), ("a", "2024-01-01", "DE"), ("b", None, "OTHER"),
                                    ("b", "x", " ")], PASSENGER)
    rows = [("1", "a", "2024-01-01 10:00:00", None), ("1", "a", "2024-01-01 10:00:00", None),
            ("2", "a", "2024-01-01 11:00:00", None), ("3", "a", "bad", None), ("4", "z", "2024-01-01 10:00:00", None)]
    counted = booking_session_counters(type_bookings(spark.createDataFrame(rows, BOOKING)))
    got = {r["id"]: r for r in lifecycle.passenger_profiles(type_passengers(people), counted).collect()}
    assert set(got) == {"a", "b"}
    assert tuple(got["a"])[1:5] == (D(2024, 1, 1), "DE", 3, 2)
    assert tuple(got["b"])[1:] == (None, "OTHER", 0, 0, None, None)


def test_peak_of_open_bookings(spark):
    rows = [("1", "a", "2024-01-01 23:00:00", "2024-01-02 01:00:00"), ("2", "a", "2024-01-01 23:30:00", "2024-01-02 02:00:00"),
            ("3", "a", "2024-01-02 01:00:00", "2024-01-02 03:00:00"), ("4", "a", "2024-01-03 10:00:00", "2024-01-03 10:00:00"),
            ("5", "a", "2024-01-04 10:00:00", None), ("6", "a", "2024-01-05 00:00:00", "2024-01-05 00:00:00.5")]
    got = lifecycle.daily_peak_open(latest_bookings(spark.createDataFrame(rows + rows[:2], BOOKING)))
    got = got.selectExpr("day", "created", "peak_open", "date_format(peak_at, 'HH:mm')").collect()
    assert sorted(tuple(r) for r in got) == [(D(2024, 1, 1), 2, 2, "23:30"), (D(2024, 1, 2), 1, 2, "00:00"),
                                             (D(2024, 1, 5), 1, 1, "00:00")]


def test_slices_are_published_whole_or_not_at_all(spark, tmp_path):
    db = f"p_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path}/db'")
    for table in ("open", "held"):
        spark.sql(f"CREATE TABLE {db}.{table} (amount DOUBLE, id BIGINT, country STRING, created_at DATE) USING parquet")
    day = D(2024, 1, 1)
    rows = [(1, "IN", day, 1.0), (1, "RO", day, 1.0), (2, None, day, 1.0), (None, "DE", day, 1.0), (None, "DE", day, 2.0),
            (5, "DE", day, 1.0), (6, "IN", None, 1.0)]
    df = spark.createDataFrame(rows, "id bigint, country string, created_at date, amount double")
    for _ in range(2):
        publish_slices(spark, df, f"{db}.open", f"{db}.held")
    assert sorted(r["country"] or "" for r in spark.table(f"{db}.open").collect()) == ["", "IN", "RO"]
    assert spark.table(f"{db}.held").count() == 4
