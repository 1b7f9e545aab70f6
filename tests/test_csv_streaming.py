"""CSV round trips and the continuous / incremental maintenance of sessions and cohorts."""

from __future__ import annotations

import datetime as dt
import os
import threading
import uuid

import pytest
from pyspark.errors import AnalysisException

from ridelake.operators.cleaning import type_bookings
from ridelake.operators.reports import session_summary, utc_day
from ridelake.operators.sessions import booking_session_counters, booking_sessions
from ridelake.streaming import cohorts as cohort_stream
from ridelake.streaming import incremental
from ridelake.streaming import sessions as session_stream
from ridelake.streaming.window_report import SessionWindowReport

SCHEMA = "id string, id_passenger string, date_created string, date_close string"


# Bookings of two passengers; the last two arrive late and split/merge earlier sessions.
ROWS = [("1", "a", "2024-01-01 10:00:00", None), ("2", "a", "2024-01-01 10:20:00", None),
        ("3", "b", "2024-01-01 10:00:00", None), ("4", "a", "2024-01-01 10:40:00", None),
        ("5", "a", "2024-01-01 10:16:00", None), ("6", "a", "2024-01-01 10:10:00", None),
        ("7", None, "2024-01-02 09:00:00", None), ("8", "b", "bad", None)]


def _expected(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    return sorted(tuple(r) for r in booking_sessions(type_bookings(df)).collect())


def test_session_stream_resumes_to_batch_result(spark, tmp_path):
    source, state, ckpt = (str(tmp_path / n) for n in ("src", "state", "ckpt"))
    for chunk in (ROWS[:3], ROWS[3:5]):
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.mode("append").parquet(source)
    session_stream.start_session_stream(spark, source, state, ckpt).awaitTermination()
    spark.createDataFrame(ROWS[5:], SCHEMA).coalesce(1).write.mode("append").parquet(source)
    session_stream.start_session_stream(spark, source, state, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in session_stream.read_session_table(spark, state)
                 .select("id_booking", "id_passenger", "id_session").collect())
    assert got == _expected(spark)


def test_incremental_batches_equal_one_full_run(spark, tmp_path):
    batches = str(tmp_path / "batches")
    df = spark.createDataFrame(ROWS, SCHEMA)
    typed = type_bookings(df).withColumn("batch_day", utc_day("ts_date_created"))
    typed.select(*df.columns, "batch_day").write.partitionBy("batch_day").parquet(batches)
    out = incremental.run_daily_batches(spark, batches, str(tmp_path / "state"))
    assert sorted(tuple(r) for r in out.collect()) == _expected(spark)


def test_window_report_equals_one_run_over_everything(spark, tmp_path):
    report = SessionWindowReport(spark, str(tmp_path / "state"), dt.date(2024, 1, 9), days=9)
    old = [("0", "a", "2023-12-31 23:58:00", None), ("9", "b", "2024-01-10 00:00:00", None)]
    for batch, rows in enumerate((old + ROWS[:3], ROWS[3:5], ROWS[5:], ROWS[5:])):
        report.update(spark.createDataFrame(rows, SCHEMA), min(batch, 2))
    typed = type_bookings(spark.createDataFrame(old + ROWS, SCHEMA)).where("ts_date_created < '2024-01-10'")
    want = [tuple(r) for r in session_summary(booking_session_counters(typed)).collect()
            if r["session_start"] >= dt.datetime(2024, 1, 1)]
    assert sorted(tuple(r) for r in report.read().collect()) == sorted(want) and len(want) > 3


def test_running_a_day_again_gives_the_same_table(spark, tmp_path):
    batches, state = str(tmp_path / "batches"), str(tmp_path / "state")
    df = spark.createDataFrame(ROWS, SCHEMA)
    typed = type_bookings(df).withColumn("batch_day", utc_day("ts_date_created"))
    typed.select(*df.columns, "batch_day").write.partitionBy("batch_day").parquet(batches)
    incremental.run_daily_batches(spark, batches, state)
    runner = incremental.IncrementalSessions(spark, state)
    # A day that failed half-way: other content and no success mark.
    runner.process(df.limit(1), "2024-01-01")
    os.remove(f"{state}/days/day=2024-01-01/_SUCCESS")
    out = incremental.run_daily_batches(spark, batches, state, again=["2024-01-02"])
    assert sorted(tuple(r) for r in out.collect()) == _expected(spark)


def test_days_are_numbered_at_the_same_time(spark, tmp_path, monkeypatch):
    batches = str(tmp_path / "batches")
    rows = [(str(i), "a", f"2024-01-0{i} 10:00:00", None) for i in range(1, 5)]
    df = spark.createDataFrame(rows, SCHEMA)
    typed_rows = type_bookings(df).withColumn("batch_day", utc_day("ts_date_created"))
    typed_rows.select(*df.columns, "batch_day").write.partitionBy("batch_day").parquet(batches)
    two = threading.Barrier(2)  # lets days pass in pairs only

    def typed(batch):
        two.wait(30)
        return type_bookings(batch)

    monkeypatch.setattr(incremental, "type_bookings", typed)
    out = incremental.run_daily_batches(spark, batches, str(tmp_path / "state"))
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in booking_sessions(type_bookings(df)).collect())


def test_days_after_a_failed_one_stay_out_of_the_table(spark, tmp_path):
    runner = incremental.IncrementalSessions(spark, str(tmp_path / "state"))
    days = {str(i): spark.createDataFrame([(str(i), "a", f"2024-01-0{i} 10:00:00", None)], SCHEMA) for i in range(1, 5)}
    with pytest.raises(AnalysisException):
        runner.process_all({**days, "3": days["3"].drop("id")})
    assert sorted(r["id_booking"] for r in runner.session_table().collect()) == ["1", "2"]
    runner.process_all({day: batch for day, batch in days.items() if not runner.is_finished(day)})
    assert sorted(r["id_booking"] for r in runner.session_table().collect()) == ["1", "2", "3", "4"]


def test_cohort_stream_restart_neither_loses_nor_double_counts(spark, tmp_path):
    source, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    rows = [("1", "2025-06-01", "RO"), ("2", "2025-06-02", None), ("2", "2025-06-02", None),
            ("3", "2024-01-01", "RO"), ("4", "garbage", "DE"), ("5", "2025-09-01", "ro")]
    schema = "id string, date_registered string, country_code string"
    spark.createDataFrame(rows[:3], schema).coalesce(1).write.mode("append").parquet(source)
    cohort_stream.start_cohort_stream(spark, source, out, ckpt, as_of=dt.date(2025, 6, 30)).awaitTermination()
    spark.createDataFrame(rows[3:], schema).coalesce(1).write.mode("append").parquet(source)
    cohort_stream.start_cohort_stream(spark, source, out, ckpt, as_of=dt.date(2025, 6, 30)).awaitTermination()
    got = sorted(tuple(r) for r in cohort_stream.read_count_table(spark, out).collect())
    assert got == [("OTHER", 2), ("RO", 1), ("ro", 1)]


def test_rerun_of_a_micro_batch_changes_nothing(spark, tmp_path):
    state = str(tmp_path / "state")
    updater = session_stream.SessionTableUpdater(state)
    first, second = spark.createDataFrame(ROWS[:4], SCHEMA), spark.createDataFrame(ROWS[4:], SCHEMA)
    updater(first, 0)
    updater(second, 1)
    updater(second, 1)  # the same batch again, as after a failure before its commit
    got = sorted(tuple(r) for r in session_stream.read_session_table(spark, state).collect())
    assert got == _expected(spark)


def test_stop_during_a_write_keeps_the_previous_table(spark, tmp_path):
    state = str(tmp_path / "state")
    updater = session_stream.SessionTableUpdater(state)
    first, second = spark.createDataFrame(ROWS[:4], SCHEMA), spark.createDataFrame(ROWS[4:], SCHEMA)
    os.makedirs(f"{state}/sessions/batch=0/day=2024-01-01")  # stopped during the first write
    assert session_stream.read_session_table(spark, state).count() == 0
    updater(first, 0)
    before = sorted(tuple(r) for r in session_stream.read_session_table(spark, state).collect())
    updater(second, 1)
    os.remove(f"{state}/sessions/batch=1/_SUCCESS")  # stopped before the second was complete
    assert sorted(tuple(r) for r in session_stream.read_session_table(spark, state).collect()) == before
    updater(second, 1)
    got = sorted(tuple(r) for r in session_stream.read_session_table(spark, state).collect())
    assert got == _expected(spark)


def test_quarantine_split_puts_every_row_in_one_table(spark, tmp_path):
    from ridelake.operators import hygiene
    # Made-up bookings: clean, missing passenger, bad times, close before creation.
    rows = [("1", "p", "2024-01-01 10:00:00", None), ("2", " ", "2024-01-01 10:00:00", None),
            ("3", "p", "N/A", None), ("4", "p", "2024-01-01 10:00:00", "later"),
            ("5", "p", "2024-01-01 10:00:00", "2024-01-01 09:00:00"), ("1", "p", "2024-01-01 10:00:00", None)]
    db = f"q_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path}/db'")
    hygiene.write_quarantine(hygiene.quarantine_reason(spark.createDataFrame(rows, SCHEMA)),
                             str(tmp_path / "validated"), f"{db}.clean", f"{db}.held")
    clean = sorted(r.id for r in spark.table(f"{db}.clean").collect())
    held = sorted((r.id, r.reason) for r in spark.table(f"{db}.held").collect())
    assert clean == ["1", "1"]
    assert held == [("2", "missing_passenger"), ("3", "bad_created"), ("4", "bad_close"),
                    ("5", "close_before_created")]


def test_finished_sessions_are_reported_once_while_bookings_arrive(spark, tmp_path):
    from ridelake.streaming.finished_sessions import read_finished_sessions, start_finished_sessions
    source, state = str(tmp_path / "src"), str(tmp_path / "state")
    # Made-up arrivals: the second batch joins two sessions of the first, within the allowed delay.
    batches = [[("1", "a", "2024-01-01 10:00:00", None), ("2", "a", "2024-01-01 10:08:00.5", None), ("3", None, "2024-01-01 10:00:00", None),
                ("4", "b", "bad", None)],
               [("5", "a", "2024-01-01 10:04:00", None), ("5", "a", "2024-01-01 10:04:00", None), ("6", "a", "2024-01-04 10:13:02", None)],
               [("7", "a", "2024-01-03 00:00:00", None), ("8", "b", "2024-01-08 00:00:00", None)]]
    seen = []
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        start_finished_sessions(spark, source, state)
        seen.append(sorted((r["id_session"], r["bookings"]) for r in read_finished_sessions(spark, state).collect()))
    assert seen == [[], [("0", 1), ("a_0", 4)], [("0", 1), ("a_0", 4), ("a_1", 1), ("a_2", 1)]]
    start_finished_sessions(spark, source, state)
    assert read_finished_sessions(spark, state).count() == 4


def test_window_report_moves_with_the_run_date(spark, tmp_path):
    late = [("20", "a", "2024-01-09 23:58:00", None), ("21", "a", "2024-01-10 00:02:00", None), ("22", "c", "2024-01-11 09:00:00", None),
            ("23", "c", "2024-01-12 09:00:00", None)]
    rows = ROWS + late
    SessionWindowReport(spark, str(tmp_path / "state"), dt.date(2024, 1, 9)).update(spark.createDataFrame(rows, SCHEMA), 0)
    moved = SessionWindowReport(spark, str(tmp_path / "state"), dt.date(2024, 1, 11))
    moved.update(spark.createDataFrame([("30", "d", "2024-01-05 00:00:00", None)], SCHEMA), 1)
    typed = type_bookings(spark.createDataFrame([*rows, ("30", "d", "2024-01-05 00:00:00", None)], SCHEMA))
    want = [tuple(r) for r in session_summary(booking_session_counters(typed.where("ts_date_created < '2024-01-12'"))).collect()
            if r["session_start"] >= dt.datetime(2024, 1, 3)]
    assert sorted(tuple(r) for r in moved.read().collect()) == sorted(want) and len(want) == 3


def test_session_stream_in_another_time_zone(spark, tmp_path):
    updater = session_stream.SessionTableUpdater(str(tmp_path / "state"))
    # Made-up bookings around a UTC month's end, which lies in the middle of a local day.
    rows = [("1", "a", "2024-01-31 18:20:00", None), ("2", "a", "2024-01-31 18:31:00", None), ("3", "a", "2024-01-31 23:59:00", None)]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        for batch, row in enumerate(rows):
            updater(spark.createDataFrame([row], SCHEMA), batch)
        found = session_stream.read_session_table(spark, str(tmp_path / "state")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(r["id_session"] for r in found) == ["a_0", "a_1", "a_2"]


def test_numbers_of_finished_sessions_go_on_from_summaries(spark, tmp_path, monkeypatch):
    from ridelake.streaming import finished_sessions as finished
    monkeypatch.setattr(finished, "MERGED", 2)
    source, state = str(tmp_path / "src"), str(tmp_path / "state")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    for day in (1, 11, 21):
        rows = [(str(day), "a", f"2024-01-{day:02} 10:00:00", None), (str(day), None, f"2024-01-{day:02} 10:00:00", None)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        query = finished.start_finished_sessions(spark, source, state, state_partitions=3)
        assert {o["numShufflePartitions"] for p in query.recentProgress for o in p["stateOperators"]} == {3}
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions
    assert sorted(r["id_session"] for r in finished.read_finished_sessions(spark, state).collect()) == ["0", "1", "a_0", "a_1"]


def test_files_that_arrive_together_rewrite_their_days_once(spark, tmp_path):
    source, state = str(tmp_path / "src"), str(tmp_path / "state")
    spark.createDataFrame(ROWS, SCHEMA).repartition(4).write.parquet(source)
    session_stream.start_session_stream(spark, source, state, str(tmp_path / "ckpt")).awaitTermination()
    assert [name for name in os.listdir(f"{state}/sessions") if name.startswith("batch=")] == ["batch=0"]
    assert sorted(tuple(r) for r in session_stream.read_session_table(spark, state).collect()) == _expected(spark)
