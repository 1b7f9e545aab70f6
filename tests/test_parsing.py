"""Text-to-time parsing of raw export values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridelake.functions.parsing import normalize_code, parse_leading_date, parse_utc_timestamp

UTC = dt.timezone.utc

CASES = [
    ("2024-07-01 10:00:00", dt.datetime(2024, 7, 1, 10, 0, tzinfo=UTC)),
    ("2024-07-01T10:00:00Z", dt.datetime(2024, 7, 1, 10, 0, tzinfo=UTC)),
    ("  2024-07-01 10:00:00.123456  ", dt.datetime(2024, 7, 1, 10, 0, 0, 123456, tzinfo=UTC)),
    ("2024-07-01 10:00:00.5", dt.datetime(2024, 7, 1, 10, 0, 0, 500000, tzinfo=UTC)),
    ("2024-07-01", dt.datetime(2024, 7, 1, tzinfo=UTC)),
    ("2024-02-29 00:00:00", dt.datetime(2024, 2, 29, tzinfo=UTC)),
    ("2024-02-30 10:00:00", None),
    ("31/12/2024 10:00", None),
    ("N/A", None),
    ("garbage", None),
    (" ", None),
    ("", None),
    (None, None),
    ("2024-07-01 10:00", None),
    ("2024-07-01 25:00:00", None),
    ("2024-07-01 10:00:00.1234567", None),
]


def test_parse_utc_timestamp(spark):
    df = spark.createDataFrame([(s,) for s, _ in CASES], "s string")
    got = [r.t for r in df.select(parse_utc_timestamp("s").alias("t")).collect()]
    want = [None if w is None else w.astimezone(UTC) for _, w in CASES]
    assert [g if g is None else g.replace(tzinfo=None) for g in got] == \
        [w if w is None else w.astimezone().replace(tzinfo=None) for w in want]


def test_parse_is_independent_of_session_zone(spark):
    df = spark.createDataFrame([("2024-07-01 10:00:00",)], "s string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        secs = df.select(F.unix_seconds(parse_utc_timestamp("s"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert secs == int(dt.datetime(2024, 7, 1, 10, tzinfo=UTC).timestamp())


def test_parse_leading_date(spark):
    values = ["2024-07-01", "2024-07-01 anything", "2024-07-01T10:00", " 2024-07-01 ", "2024-07-01x",
              "2023-02-29", "yesterday", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(parse_leading_date("s").alias("d")).collect()]
    d = dt.date(2024, 7, 1)
    assert got == [d, d, d, d, None, None, None, None]


def test_normalize_code(spark):
    df = spark.createDataFrame([(" ro",), ("Ro ",), ("RO",), (None,)], "c string")
    assert [r.n for r in df.select(normalize_code("c").alias("n")).collect()] == ["RO", "RO", "RO", None]
