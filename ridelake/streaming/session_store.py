"""Booking sessions stored so that new bookings rewrite only the time they fall in.

A session number counts all earlier breaks of the passenger, so a new booking would renumber
everything after it. The store keeps numbers that depend on less: within a few hours of one
passenger (a time bucket), each booking has the number of breaks since the bucket's start,
and the bucket's last booking is marked. New bookings change only their own buckets.

Reading adds what the buckets before carry in: the marked rows are one small row per
passenger and bucket, a running sum over them gives each bucket's first number, and a join
puts it on the bookings. The result equals one sessionization of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.sessions import DEFAULT_BUCKET_SECONDS, DEFAULT_GAP_SECONDS, session_id, time_bucket

STORED = ("id_booking string, id_passenger string, ts timestamp, bucket bigint, n bigint, "
          "first_ts timestamp, closes boolean")


def _breaks(later: Column, earlier: Column, gap_seconds: int) -> Column:
    """1 when the whole seconds between two times exceed the gap, else 0."""
    return F.coalesce((F.unix_seconds(later) - F.unix_seconds(earlier) > gap_seconds).cast("long"), F.lit(0))


def stored_rows(bookings: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS, together: bool = False) -> DataFrame:
    """Number (id_booking, id_passenger, ts) rows within their buckets, in one shuffle.

    Every bucket must be complete: all of its bookings are in ``bookings``. Rows without a
    time keep a NULL number. With ``together``, one task has all passengers of a time bucket,
    so that many days can be written at once in few files each.
    """
    order = Window.partitionBy("id_passenger", "bucket").orderBy("ts", "id_booking")
    timed = F.col("ts").isNotNull()
    rows = bookings.select("id_booking", "id_passenger", "ts",
                           time_bucket(F.col("ts"), F.col("id_booking"), bucket_seconds).alias("bucket"))
    if together:
        rows = rows.repartition("bucket")
    return (rows.withColumn("new", _breaks(F.col("ts"), F.lag("ts").over(order), gap_seconds))
            .select("id_booking", "id_passenger", "ts", "bucket",
                    F.when(timed, F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))).alias("n"),
                    F.first("ts").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("first_ts"),
                    (timed & F.lead("ts").over(order).isNull()).alias("closes")))


def resolved_sessions(stored: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """``(id_booking, id_passenger, id_session, ts)`` of all stored rows."""
    order = Window.partitionBy("id_passenger").orderBy("bucket")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    buckets = (stored.filter("closes")
               .withColumn("opens", _breaks(F.col("first_ts"), F.lag("ts").over(order), gap_seconds))
               .select(F.col("id_passenger").alias("owner"), F.col("bucket").alias("of"),
                       (F.coalesce(F.sum(F.col("opens") + F.col("n")).over(before), F.lit(0))
                        + F.col("opens")).alias("base")))
    same = F.col("id_passenger").eqNullSafe(F.col("owner")) & (F.col("bucket") == F.col("of"))
    return stored.join(buckets, same, "left").select(
        "id_booking", "id_passenger", session_id("id_passenger", F.col("base") + F.col("n")).alias("id_session"), "ts")
