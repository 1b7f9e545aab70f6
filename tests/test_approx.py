"""Approximate reports stay within their stated relative error of the exact values."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from ridelake.operators.cleaning import type_bookings
from ridelake.operators.reports import utc_day
from ridelake.operators.sessions import booking_session_counters
from ridelake.plans import reports
from ridelake.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_active_passengers_within_five_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    typed = type_bookings(read_table(spark, tables, "booking_data"))
    exact = {r.day: r.n for r in typed.where(F.col("ts_date_created").isNotNull()
                                             & F.col("id_passenger").isNotNull())
             .groupBy(utc_day("ts_date_created").alias("day"))
             .agg(F.count_distinct("id_passenger").alias("n")).collect()}
    approx = {r.day: r.passengers_approx for r in reports.approx_daily_active_passengers(spark, tables).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def exact_quantile(values: list[int], q: float) -> int:
    """The smallest value with at least a fraction q of the values at or below it."""
    ordered = sorted(values)
    return ordered[max(math.ceil(q * len(ordered)) - 1, 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gap_quantiles_within_five_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    counted = booking_session_counters(type_bookings(read_table(spark, tables, "booking_data")))
    gaps = [r.g for r in counted.where(F.col("prev_ts").isNotNull()).select(
        (F.unix_seconds("ts_date_created") - F.unix_seconds("prev_ts")).alias("g")).collect()]
    got = {r.q: r.gap_s for r in reports.approx_gap_quantiles(spark, tables).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, value in got.items():
        want = exact_quantile(gaps, q)
        assert abs(value - want) <= 0.05 * max(want, 1)
