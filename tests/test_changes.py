"""Loads of what changed, histories of loads, keys, reach and open times on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import uuid

import pytest

from ridelake.operators import history, keys, lifecycle, quality, reach
from ridelake.operators.changed_slices import SliceCopy
from ridelake.operators.cleaning import type_bookings, type_passengers
from ridelake.operators.hygiene import latest_bookings
from ridelake.operators.loads import replace_table
from ridelake.plans import lifecycle as plans

D = dt.date
BOOKING = "id string, id_passenger string, date_created string, date_close string"
FACT = "id long, country string, created_at date, amount double"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_only_changed_slices_are_loaded(spark, tmp_path):
    one, two = D(2024, 1, 1), D(2024, 1, 2)
    rows = [(1, "RO", one, 1.0), (1, "RO", one, 1.0), (2, "ro", one, None), (None, None, one, 2.0), (3, "RO", None, 3.0),
            (4, "", two, 4.0)]
    copy = SliceCopy(spark, str(tmp_path / "copy"), FACT, ["created_at", "country"])
    assert copy.read().count() == 0
    assert copy.load(spark.createDataFrame(rows, FACT), 1) == 5
    assert copy.load(spark.createDataFrame(rows[::-1], FACT).repartition(3), 2) == 0
    # One repeat less, a value moved to another column, a slice gone and a new one.
    now = [rows[0], rows[2], (2, None, one, None), rows[4], (5, "DE", two, 4.0)]
    assert copy.load(spark.createDataFrame(now, FACT), 3) == 3
    want = sorted([(*r, run) for r, run in zip(now, (3, 1, 3, 1, 3))], key=repr)
    assert rows_of(copy.read()) == want
    assert copy.load(spark.createDataFrame(now[:1], FACT), 3) == 1  # the same run again, after a failure
    assert copy.load(spark.createDataFrame([], FACT), 4) == 0 and copy.read().count() == 0


def test_a_run_counts_only_once_its_ledger_is_complete(spark, tmp_path):
    rows = [(1, "RO", D(2024, 1, 1), 1.0)]
    copy = SliceCopy(spark, str(tmp_path / "copy"), FACT, ["created_at", "country"])
    copy.load(spark.createDataFrame(rows, FACT), 1)
    copy.load(spark.createDataFrame([(2, *rows[0][1:])], FACT), 2)
    (tmp_path / "copy/ledger/run=2/_SUCCESS").unlink()  # stopped during the write
    assert rows_of(copy.read()) == [(*rows[0], 1)]


def test_history_of_loads(spark):
    schema = "id long, data string, session_id string, inserted_dt date"
    one, two, three, four = (D(2024, 1, d) for d in (1, 2, 3, 4))
    loads = [(1, "a", None, None), (1, "a", None, one), (1, "b", None, two), (1, "b", None, two), (1, "a", None, four),
             (2, None, "s", three)]
    versions = history.load_history(spark.createDataFrame(loads, schema))
    assert rows_of(versions) == sorted([(1, "a", None, None, two, 2), (1, "b", None, two, four, 1), (1, "a", None, four, None, 1),
                                        (2, None, "s", three, None, 1)], key=repr)
    said = rows_of(history.state_on(versions, [one, three, four]))
    assert said == sorted([(one, 1, "a", None), (three, 1, "b", None), (four, 1, "a", None), (three, 2, None, "s"),
                           (four, 2, None, "s")], key=repr)
    source = spark.createDataFrame([(1, "b", None), (1, "b", None), (2, None, "s"), (3, None, None)],
                                   "id long, data string, session_id string")
    assert rows_of(history.changes_since_load(source, spark.createDataFrame(loads, schema), D(2024, 2, 1))) == [
        (1, "b", None, D(2024, 2, 1), "changed"), (3, None, None, D(2024, 2, 1), "new")]


def test_replaced_tables_keep_their_rows_on_failure(spark, tmp_path):
    db = f"r_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path}/db'")
    replace_table(spark.range(3), f"{db}.t", str(tmp_path / "one"))
    with pytest.raises(Exception):
        replace_table(spark.range(9).selectExpr("raise_error('stop') AS id"), f"{db}.t", str(tmp_path / "two"))
    assert spark.table(f"{db}.t").count() == 3
    replace_table(spark.range(5), f"{db}.t", str(tmp_path / "three"))
    assert spark.table(f"{db}.t").count() == 5


def test_keys_equal_trying_all_sets(spark):
    draw = random.Random(3)
    schema = "a long, b string, c long, `d e` string"
    for size in (2, 12, 40):
        rows = [(draw.randrange(4), draw.choice(["x", "X", "x ", None]), draw.choice([None, 1, 2]), str(draw.randrange(9)))
                for _ in range(size)]
        rows = list(dict.fromkeys(rows))
        found = []
        for n in range(1, 5):
            for members in itertools.combinations(range(4), n):
                if len({tuple(r[i] for i in members) for r in rows}) == len(rows) and not any(k <= set(members) for k, _ in found):
                    found.append((set(members), sum(any(r[i] is None for i in members) for r in rows)))
        got = keys.candidate_keys(spark.createDataFrame(rows + rows[:5], schema))
        assert [(set(map(["a", "b", "c", "d e"].index, key)), nulls) for key, nulls in got] == found
    assert keys.candidate_keys(spark.createDataFrame([], schema)) == []
    # Values may not slip from one column into the next.
    assert [k for k, _ in keys.candidate_keys(spark.createDataFrame([(1, None), (None, 1)], "a long, b long"))] == [["a"], ["b"]]


def test_volume_bounds_come_from_earlier_days_only(spark):
    start = D(2024, 1, 1)
    counts = {"RO": [10] * 28 + [10, 90, 0], None: [1] * 28 + [7, 6, 1]}
    rows = [(i, key, start + dt.timedelta(days=day), 1.0) for key, per_day in counts.items()
            for day, n in enumerate(per_day) for i in range(n)]
    got = quality.volume_checks(spark.createDataFrame(rows, FACT), "created_at", "country", start, D(2024, 1, 31))
    status = {(r["country"], r["created_at"].day): r["status"] for r in got.collect()}
    assert status == {("RO", 29): "pass", ("RO", 30): "fail", ("RO", 31): "fail",
                      (None, 29): "fail", (None, 30): "pass", (None, 31): "pass"}


def test_every_check_gets_its_own_verdict(spark):
    checks = [{"metric_name": "RCountCheck", "table_name": "missing"}, {"check_id": 1, "metric_name": "RCountCheck", "table_name": "t"},
              {"check_id": 1, "metric_name": "RCountCheck", "table_name": "t", "threshold": {"lower": 9}},
              {"check_id": None, "metric_name": "Other", "table_name": "t"}]
    results = quality.evaluate_checks(quality.specs_from_dictionary(checks), {"t": spark.range(3)}.get)
    assert [(r.spec.check_id, r.status) for r in results] == [(2, "error"), (1, "pass"), (1, "fail"), (3, "error")]


def test_open_time_counts_overlaps_once(spark):
    draw = random.Random(4)
    first = dt.datetime(2024, 1, 1)
    spans = [(draw.choice("ab"), draw.randrange(200_000), draw.choice([0, 60, 5000, 90_000])) for _ in range(60)]
    spans += [("c", 0, 100), ("c", 100, 50), ("c", 151, 1)]
    rows = [(str(i), p, str(first + dt.timedelta(seconds=s)), str(first + dt.timedelta(seconds=s + n)))
            for i, (p, s, n) in enumerate(spans)] + [("900", None, str(first), str(first)), ("901", "d", str(first), None)]
    want = []
    for passenger in "abc":
        own = [(s, s + n) for p, s, n in spans if p == passenger and n]
        covered = {t for s, e in own for t in range(s, e)}
        want.append((passenger, len(own), sum(t - 1 not in covered for t in covered), float(len(covered))))
    got = lifecycle.open_time(latest_bookings(spark.createDataFrame(rows + rows[:4], BOOKING)), bucket_seconds=3600)
    assert rows_of(got) == want


def test_waits_count_recent_passengers_while_observed(spark):
    people = spark.createDataFrame([("a", "2024-01-01", None), ("b", "2024-01-01", None), ("c", "2024-01-09", None),
                                    ("d", "2023-12-31", None), ("e", "N/A", None)], "id string, date_registered string, country_code string")
    rows = [("1", "a", "2024-01-03 10:00:00", None), ("2", "a", "2023-12-31 10:00:00", None), ("3", "b", "2024-01-06 00:00:00", None),
            ("3", "b", "2024-01-06 00:00:00", None), ("4", "c", "2024-01-11 00:00:00", None)]
    got = lifecycle.first_booking_wait(type_passengers(people), type_bookings(spark.createDataFrame(rows, BOOKING)),
                                       D(2024, 1, 1), D(2024, 1, 10))
    assert [tuple(r) for r in got.orderBy("days").collect()] == [(2, 2, 1, pytest.approx(0.5)), (5, 1, 1, 0.0)]


def test_reach_is_close_to_exact_counts(spark, tmp_path, data_root):
    from conftest import TABLES, duckdb_rows, rows_of_spark
    tables = f"{data_root}/sf0.1"
    db = f"s_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path}/db'")
    got = rows_of_spark(plans.passenger_reach_job(spark, tables, f"{db}.daily"))
    exact = duckdb_rows(tables, plans.EXACT_REACH_SQL, TABLES)
    assert [r[:3] for r in got] == [r[:3] for r in exact]
    assert max(abs(g[3] / e[3] - 1) for g, e in zip(got, exact)) < 0.05
    asked = reach.passengers_between(spark.table(f"{db}.daily"), D(2025, 1, 1), D(2025, 1, 30)).first()[0]
    assert [asked] == [pytest.approx(r[3], rel=0.01) for r in got if r[:3] == ("2025-01-30", 30, None)]
    assert reach.passengers_between(spark.table(f"{db}.daily"), D(2025, 1, 1), D(2025, 1, 30), []).first()[0] == 0
