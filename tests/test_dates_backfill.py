"""Date spines, chunks, request expansion, slice replacement and purges."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from ridelake.operators import dates, windows
from ridelake.operators.loads import LoadError

D = dt.date


@pytest.fixture
def db(spark, tmp_path):
    name = f"b_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/db'")
    return name


def test_spine_crosses_leap_day(spark):
    df = spark.createDataFrame([("x", D(2024, 2, 28)), ("x", D(2024, 3, 1)), (None, D(2024, 3, 1)),
                                ("y", None)], "k string, created_at date")
    got = sorted((r.k or "", r.day, r.rows) for r in dates.date_spine(df, "k").collect())
    assert got == [("", D(2024, 3, 1), 1), ("x", D(2024, 2, 28), 1), ("x", D(2024, 2, 29), 0),
                   ("x", D(2024, 3, 1), 1)]


def test_chunks_clip_and_refuse_bad_steps(spark):
    got = [(r.chunk_start, r.chunk_end) for r in
           dates.date_chunks(spark, D(2025, 1, 1), D(2025, 1, 10), 4).orderBy("chunk_start").collect()]
    assert got == [(D(2025, 1, 1), D(2025, 1, 4)), (D(2025, 1, 5), D(2025, 1, 8)), (D(2025, 1, 9), D(2025, 1, 10))]
    assert dates.date_chunks(spark, D(2025, 1, 10), D(2025, 1, 1), 4).count() == 0
    with pytest.raises(ValueError):
        dates.date_chunks(spark, D(2025, 1, 1), D(2025, 1, 10), 0)


def test_override_last_position_wins_alone(spark):
    params = spark.createDataFrame([("p", ["IN"], 1, 1)],
                                   "pipeline_name string, cc_list array<string>, aod_start_range int, aod_end_range int")
    overrides = spark.createDataFrame(
        [("p", 1, "2025-03-10", "2025-01-01", "2025-01-31", None, None),
         ("p", 2, "2025-03-10", None, "2025-01-15", None, None)],
        "pipeline_name string, position int, execution_time string, aod_start string, aod_end string, "
        "aod string, cc_list array<string>")
    w = windows.effective_windows(params, overrides, D(2025, 3, 10), D(2025, 3, 10)).first()
    assert (w.aod_start, w.aod_end, w.load_type) == (D(2025, 3, 9), D(2025, 1, 15), "historical")


def _slices_table(spark, db):
    rows = [(1, "A", 1.0, D(2025, 1, 1)), (2, "B", 2.0, D(2025, 1, 2)), (3, "A", 3.0, D(2025, 1, 3))]
    spark.createDataFrame(rows, "id bigint, country string, amount double, created_at date") \
        .write.partitionBy("created_at").saveAsTable(f"{db}.t")
    return f"{db}.t"
