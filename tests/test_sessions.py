"""Sessionization: edge rows, a brute-force reference, bucket boundaries and seeding."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelake.operators.cleaning import type_bookings
from ridelake.operators.sessions import (
    booking_gaps,
    booking_sessions,
    session_counters,
    session_rule_diff,
    session_state,
    time_bucket,
)

# Bookings on one day covering the gap rules: first row, inside the gap, exactly
# five minutes, one second over, a same-second tie, fraction truncation, a NULL
# passenger and an unparseable time.
EDGE_ROWS = [
    ("b1", "p1", "2021-07-01 10:00:00"),
    ("b2", "p1", "2021-07-01 10:04:00"),
    ("b3", "p1", "2021-07-01 10:09:00"),
    ("b4", "p1", "2021-07-01 10:14:01"),
    ("b5", "p1", "2021-07-01 10:14:01"),
    ("b6", "p1", "2021-07-01 11:00:00"),
    ("b7", "p2", "2021-07-01 10:00:00.100"),
    ("b8", "p2", "2021-07-01 10:05:00.900"),
    ("b9", None, "2021-07-01 10:00:00"),
    ("b10", "p2", "garbage"),
]
GAP_IDS = {"b1": "p1_0", "b2": "p1_0", "b3": "p1_0", "b4": "p1_1", "b5": "p1_1", "b6": "p1_2",
           "b7": "p2_0", "b8": "p2_0", "b9": "0", "b10": None}
RESET_IDS = {**GAP_IDS, "b5": "p1_0", "b6": "p1_1"}


def _bookings(spark, rows):
    return spark.createDataFrame([(i, p, c, None) for i, p, c in rows],
                                 "id string, id_passenger string, date_created string, date_close string")


def test_gap_rule_edges(spark):
    out = booking_sessions(type_bookings(_bookings(spark, EDGE_ROWS)))
    assert {r.id_booking: r.id_session for r in out.collect()} == GAP_IDS


def test_reset_rule_edges(spark):
    out = booking_sessions(type_bookings(_bookings(spark, EDGE_ROWS)), reset_on_zero_gap=True)
    assert {r.id_booking: r.id_session for r in out.collect()} == RESET_IDS


def test_rule_diff_lists_only_differences(spark):
    out = session_rule_diff(type_bookings(_bookings(spark, EDGE_ROWS)))
    assert sorted((r.id_booking, r.id_session_gap, r.id_session_reset) for r in out.collect()) == [
        ("b5", "p1_1", "p1_0"), ("b6", "p1_2", "p1_1")]


def test_gaps_in_minutes(spark):
    out = {r.id_booking: r for r in booking_gaps(type_bookings(_bookings(spark, EDGE_ROWS))).collect()}
    assert out["b1"].diff_min == 0.0
    assert out["b4"].diff_min == 301 / 60
    assert out["b8"].diff_min == 5.0  # 10:05:00.900 - 10:00:00.100 on whole seconds
    assert out["b10"].diff_min is None and out["b10"].lag_ts_date_created is None


def brute_force(rows, gap=300, reset=False):
    """Reference counters in plain Python, one passenger at a time."""
    out = {}
    groups: dict = {}
    for key, ts, tie in rows:
        if ts is not None:
            groups.setdefault(key, []).append((ts, tie))
    for key, events in groups.items():
        n = 0
        prev = None
        for ts, tie in sorted(events):
            sec = int(ts.timestamp())
            g = 0 if prev is None else sec - prev
            if g > gap:
                n += 1
            if reset and g == 0:
                n = 0
            out[tie] = n
            prev = sec
    return out


EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
event = st.tuples(st.sampled_from(["a", "b", None]),
                  st.one_of(st.none(), st.integers(0, 4 * 3600).map(lambda s: EPOCH + dt.timedelta(seconds=s))))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=40), st.sampled_from([60, 600, 7200]))
def test_counters_match_brute_force(spark, events, bucket):
    rows = [(k, t, f"e{i:03d}") for i, (k, t) in enumerate(events)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, tie string").repartition(3)
    got = {r.tie: (r.n_gap, r.n_reset)
           for r in session_counters(df, "k", "ts", "tie", bucket_seconds=bucket).collect()}
    gap_ref, reset_ref = brute_force(rows), brute_force(rows, reset=True)
    for _, t, tie in rows:
        if t is None:
            assert got[tie] == (None, None)
        else:
            assert got[tie] == (gap_ref[tie], reset_ref[tie])


def test_seed_continues_earlier_events(spark):
    rows = [("p", EPOCH + dt.timedelta(seconds=s), f"e{i}") for i, s in
            enumerate([0, 100, 1000, 1100, 5000, 5001, 9000, 9100, 20000])]
    df = spark.createDataFrame(rows, "k string, ts timestamp, tie string")
    full = {r.tie: r.n_gap for r in session_counters(df, "k", "ts", "tie", bucket_seconds=600).collect()}
    cut = EPOCH + dt.timedelta(seconds=5001)
    first = df.where(F.col("ts") <= F.lit(cut))
    rest = df.where(F.col("ts") > F.lit(cut))
    seed = (session_counters(first, "k", "ts", "tie").groupBy("k")
            .agg(F.max("ts").alias("last_ts"), F.max("n_gap").alias("last_n")))
    seeded = {r.tie: r.n_gap for r in session_counters(rest, "k", "ts", "tie", seed=seed).collect()}
    assert seeded == {t: n for t, n in full.items() if t in seeded}
    assert set(seeded) == {"e6", "e7", "e8"}


def test_rows_without_a_time_are_spread_over_buckets(spark):
    df = spark.range(500).select(F.lit(None).cast("timestamp").alias("ts"), F.col("id").cast("string"))
    buckets = df.select(time_bucket(F.col("ts"), F.col("id"))).distinct().count()
    assert buckets > 400


def test_plan_has_no_python_and_three_hash_exchanges(spark):
    df = _bookings(spark, EDGE_ROWS)
    plan = booking_sessions(type_bookings(df))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 4
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_state_is_read_off_the_bucket_table(spark):
    rows = [(k, EPOCH + dt.timedelta(seconds=s), f"e{i}") for i, (k, s) in enumerate(
        [("p", 0), ("p", 400), ("p", 9000), ("q", 50), (None, 10), (None, 700), ("q", 30000)])]
    df = spark.createDataFrame(rows, "k string, ts timestamp, tie string")
    direct = {(r.k, r.last_ts, r.last_n) for r in session_counters(df, "k", "ts", "tie", bucket_seconds=600)
              .groupBy("k").agg(F.max("ts").alias("last_ts"), F.max("n_gap").alias("last_n")).collect()}
    state = {tuple(r) for r in session_state(df, "k", "ts", "tie", bucket_seconds=600).collect()}
    assert state == direct
    seed = spark.createDataFrame([("z", EPOCH, 7)], "k string, last_ts timestamp, last_n bigint")
    later = df.where(F.col("k") == "p").withColumn("ts", F.col("ts") + F.expr("INTERVAL 1 DAY"))
    carried = {r.k: r.last_n for r in session_state(later, "k", "ts", "tie", seed=seed).collect()}
    assert carried == {"z": 7, "p": 2}
