"""Passengers and bookings over time: profiles, retention and load.

Repeated export rows change nothing: passengers are reduced to one row per id and bookings
to distinct values per passenger before anything is counted or joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.hygiene import latest_bookings, quarantine_reason
from ridelake.operators.reports import utc_day
from ridelake.operators.sessions import DEFAULT_BUCKET_SECONDS, booking_session_counters, session_id

SWEEP_BUCKET_SECONDS = 3600


def _month(day: Column) -> Column:
    return F.trunc(day, "MM")


def passenger_retention(typed_passengers: DataFrame, typed_bookings: DataFrame) -> DataFrame:
    """``(cohort_month, month_number, passengers, active, retention)``.

    A cohort is everyone first registered in a month; month ``m`` counts those of them who
    booked in the ``m``-th calendar month after it.
    """
    cohorts = (typed_passengers.groupBy("id").agg(_month(F.min("dt_date_registered")).alias("cohort_month"))
               .where(F.col("cohort_month").isNotNull()))
    months = (typed_bookings.where(F.col("ts_date_created").isNotNull() & F.col("id_passenger").isNotNull())
              .select(F.col("id_passenger").alias("id"), _month(utc_day("ts_date_created")).alias("month")).distinct())
    number = (12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month"))
    active = (cohorts.join(months, "id").withColumn("month_number", number.cast("int"))
              .where(F.col("month_number") >= 0)
              .groupBy("cohort_month", "month_number").agg(F.count("id").alias("active")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("id").alias("passengers"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "month_number", "passengers", "active",
        (F.col("active") / F.col("passengers")).alias("retention"))


def passenger_registry(typed_passengers: DataFrame) -> DataFrame:
    """``(id, registered, country_code)``, one row per passenger id.

    The earliest registration date counts. Of several country codes the first in code point
    order is kept, after removing white space around it and upper-casing; ``OTHER`` if none
    is left.
    """
    code = F.upper(F.regexp_replace("code_given", r"^\s+|\s+$", ""))
    return typed_passengers.withColumnRenamed("country_code", "code_given").groupBy("id").agg(
        F.min("dt_date_registered").alias("registered"),
        F.coalesce(F.min(F.when(~code.isin("", "OTHER"), code)), F.lit("OTHER")).alias("country_code"))


def passenger_profiles(typed_passengers: DataFrame, counted_bookings: DataFrame) -> DataFrame:
    """One row per passenger id: registration, country and booking history.

    ``counted_bookings`` come from ``booking_session_counters``, whose numbers run from 0
    without gaps, so the largest one tells the number of sessions.
    """
    people = passenger_registry(typed_passengers)
    history = (counted_bookings.where(F.col("id_passenger").isNotNull())
               .groupBy(F.col("id_passenger").alias("id_of")).agg(
        F.count_distinct("id").alias("bookings"), (F.max("n_gap") + 1).alias("sessions"),
        F.min("ts_date_created").alias("first_booking"), F.max("ts_date_created").alias("last_booking")))
    return people.join(history, people["id"] == history["id_of"], "left").select(
        "id", "registered", "country_code", F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"),
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"), "first_booking", "last_booking")


def daily_peak_open(bookings: DataFrame, bucket_seconds: int = SWEEP_BUCKET_SECONDS) -> DataFrame:
    """``(day, created, peak_open, peak_at)``: the most bookings open at one moment of a day.

    ``bookings`` are typed, one row per id.
    Openings and closings are changes of +1 and -1, summed per moment and then in time order
    within short buckets of time. What was open when a bucket starts comes from a running sum
    over one row per bucket, so no task sorts more than one bucket's moments.
    """
    created, closed = F.col("ts_date_created"), F.col("ts_date_close")
    counted = bookings.where(closed > created)
    midnight = F.timestamp_seconds(F.floor(F.unix_seconds(created) / 86400) * 86400)
    changes = counted.select(F.inline(F.array(
        F.struct(created.alias("at"), F.lit(1).alias("change"), F.lit(1).alias("new")),
        F.struct(closed.alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("new")),
        F.struct(midnight.alias("at"), F.lit(0).alias("change"), F.lit(0).alias("new")))))
    moments = changes.groupBy("at").agg(F.sum("change").alias("change"), F.sum("new").alias("new")).withColumn(
        "bucket", F.floor(F.unix_seconds("at") / bucket_seconds))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (moments.groupBy("bucket").agg(F.sum("change").alias("change"))
              .select("bucket", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("open_before")))
    so_far = Window.partitionBy("bucket").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    opened = (moments.withColumn("within", F.sum("change").over(so_far)).join(starts, "bucket")
              .withColumn("open", F.col("open_before") + F.col("within")))
    peak = F.max(F.struct("open", (-F.unix_micros("at")).alias("earliest")))
    return (opened.groupBy(utc_day("at").alias("day")).agg(F.sum("new").alias("created"), peak.alias("peak"))
            .where(F.col("created") > 0)
            .select("day", "created", F.col("peak.open").alias("peak_open"),
                    F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at")))


def booking_facts(bookings: DataFrame, registry: DataFrame, new_days: int = 90) -> DataFrame:
    """One row per valid booking id, with day, session, country of origin and ``new_passenger``.

    Rows that break a validation rule are left out before versions of an id are compared and
    sessions are counted. A passenger is new for ``new_days`` from registration on, and before
    it; those without a date, or not in ``registry``, are not.
    """
    valid = quarantine_reason(bookings).where(F.col("reason").isNull()).drop("reason")
    counted = booking_session_counters(latest_bookings(valid))
    people = registry.withColumnRenamed("id", "known_id")
    day = utc_day("ts_date_created")
    return counted.join(people, F.col("id_passenger") == F.col("known_id"), "left").select(
        "id", "id_passenger", day.alias("day"), "ts_date_created", "ts_date_close",
        session_id("id_passenger", "n_gap").alias("id_session"),
        F.coalesce("country_code", F.lit("UNKNOWN")).alias("country_code"),
        F.coalesce(F.datediff(day, "registered") < new_days, F.lit(False)).alias("new_passenger"))


def first_booking_wait(typed_passengers: DataFrame, typed_bookings: DataFrame, start: dt.date,
                       end: dt.date) -> DataFrame:
    """``(days, at_risk, booked, share_waiting)``: who still has no booking after so many days.

    Passengers registered in ``start..end`` are observed until their first booking or ``end``.
    Those without a booking count among the waiting for as long as they were observed, so
    recent passengers are part of the estimate (the product-limit estimator). There is one row
    per wait that ended in a booking.
    """
    people = passenger_registry(typed_passengers).where(
        F.col("registered").between(F.lit(start), F.lit(end))).select("id", "registered")
    # One row per passenger and day keeps the busiest passengers small in the join.
    booked_on = (typed_bookings.where(F.col("id_passenger").isNotNull())
                 .select(F.col("id_passenger").alias("id"), utc_day("ts_date_created").alias("day"))
                 .where(F.col("day").between(F.lit(start), F.lit(end))).distinct())
    first = (people.join(booked_on, "id").where(F.col("day") >= F.col("registered"))
             .groupBy("id").agg(F.min("day").alias("first")))
    waits = (people.join(first, "id", "left")
             .groupBy(F.datediff(F.coalesce("first", F.lit(end)), "registered").alias("days"))
             .agg(F.count("id").alias("left"), F.count("first").alias("booked")))
    # At most one row per day of the period is left here.
    later = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    stays = 1 - F.col("booked") / F.col("at_risk")
    # A wait that all remaining passengers end leaves nobody, which a logarithm can't tell.
    product = F.when(F.min(stays).over(so_far) > 0, F.exp(F.sum(F.log(F.when(stays > 0, stays))).over(so_far)))
    return (waits.withColumn("at_risk", F.sum("left").over(later)).where(F.col("booked") > 0)
            .select("days", "at_risk", "booked", F.coalesce(product, F.lit(0.0)).alias("share_waiting")))


def open_time(bookings: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``(id_passenger, bookings, open_periods, open_seconds)``: time with a booking open.

    ``bookings`` are typed, one row per id.
    In order of creation, a booking adds the time after the latest close before it, and starts
    a new period if it was created after that close. The latest close is found within short
    buckets of time; what buckets before it carry in comes from one row per passenger and
    bucket, so no task holds all bookings of a busy passenger.
    """
    created, closed = F.unix_micros("ts_date_created"), F.unix_micros("ts_date_close")
    rows = bookings.where(F.col("id_passenger").isNotNull()).select(
        "id_passenger", created.alias("start"), closed.alias("end"),
        F.floor(created / (bucket_seconds * 1_000_000)).alias("bucket")).where("end > start")
    within = Window.partitionBy("id_passenger", "bucket").orderBy("start", "end").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("id_passenger").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("id_passenger", "bucket").agg(F.max("end").alias("last"))
               .select("id_passenger", "bucket", F.max("last").over(earlier).alias("carried")))
    seen = (rows.withColumn("last", F.max("end").over(within)).join(carried, ["id_passenger", "bucket"])
            .withColumn("open_until", F.greatest("last", "carried")))
    added = F.greatest(F.lit(0), F.col("end") - F.greatest("start", "open_until"))
    return seen.groupBy("id_passenger").agg(
        F.count("start").alias("bookings"),
        F.count_if(F.col("open_until").isNull() | (F.col("start") > F.col("open_until"))).alias("open_periods"),
        (F.sum(added) / 1_000_000).alias("open_seconds"))
