"""Reports built on booking sessions and passenger countries.

Every report pre-aggregates to one row per passenger or per session before
joining to passenger countries, so the busiest passenger never travels as raw
rows through a join. Exact distinct counts use two-level aggregation; the
approximate reports use HyperLogLog++ and the Greenwald-Khanna quantile sketch,
both mergeable partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.hygiene import passenger_countries
from ridelake.operators.sessions import DEFAULT_GAP_SECONDS, session_id


def utc_day(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def sessioned(counted: DataFrame) -> DataFrame:
    """Counted bookings (see ``booking_session_counters``) with ``id_session`` and ``day``."""
    return counted.withColumns({
        "id_session": session_id("id_passenger", "n_gap"),
        "day": utc_day("ts_date_created"),
    })


def session_summary(counted: DataFrame) -> DataFrame:
    """One row per session: passenger, first and last booking time, bookings."""
    return (sessioned(counted).where(F.col("id_session").isNotNull())
            .groupBy("id_session", "id_passenger")
            .agg(F.min("ts_date_created").alias("session_start"),
                 F.max("ts_date_created").alias("session_end"),
                 F.count(F.lit(1)).alias("bookings"))
            .select("id_session", "id_passenger", "session_start", "session_end", "bookings"))


def _per_session(counted: DataFrame) -> DataFrame:
    return (sessioned(counted).where(F.col("id_session").isNotNull())
            .groupBy("id_passenger", "id_session").agg(F.count(F.lit(1)).alias("_n")))


def passenger_session_stats(counted: DataFrame) -> DataFrame:
    """Per passenger: bookings, sessions and the size of the largest session."""
    return (_per_session(counted).groupBy("id_passenger")
            .agg(F.sum("_n").cast("long").alias("bookings"),
                 F.count(F.lit(1)).alias("sessions"),
                 F.max("_n").cast("long").alias("max_session_bookings")))


def country_session_stats(counted: DataFrame, passengers: DataFrame) -> DataFrame:
    """Passengers, sessions and bookings per passenger country of origin.

    A booking counts under every code its passenger carries; bookings of NULL
    or unknown passengers are left out.
    """
    per_passenger = passenger_session_stats(counted).where(F.col("id_passenger").isNotNull())
    pairs = passenger_countries(passengers)
    joined = per_passenger.join(pairs, per_passenger["id_passenger"] == pairs["id"], "inner")
    return (joined.groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("passengers"),
                 F.sum("sessions").cast("long").alias("sessions"),
                 F.sum("bookings").cast("long").alias("bookings")))


def daily_bookings_by_country(typed_bookings: DataFrame, passengers: DataFrame) -> DataFrame:
    """Bookings and distinct passengers per UTC day and passenger country.

    Bookings of NULL or unknown passengers fall under ``UNKNOWN``.
    """
    per_day = (typed_bookings.where(F.col("ts_date_created").isNotNull())
               .groupBy(utc_day("ts_date_created").alias("day"), "id_passenger")
               .agg(F.count(F.lit(1)).alias("_n")))
    pairs = passenger_countries(passengers)
    joined = per_day.join(pairs, per_day["id_passenger"] == pairs["id"], "left")
    return (joined.groupBy("day", F.coalesce("country_code", F.lit("UNKNOWN")).alias("country_code"))
            .agg(F.sum("_n").cast("long").alias("bookings"),
                 F.count_distinct("id_passenger").alias("passengers")))


def daily_sessions(counted: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Sessions started and bookings made per UTC day.

    A booking starts a session when its passenger has no earlier one or the gap is too long.
    """
    gap = F.unix_seconds("ts_date_created") - F.unix_seconds("prev_ts")
    starts = F.col("prev_ts").isNull() | (gap > gap_seconds)
    return (counted.where(F.col("ts_date_created").isNotNull())
            .groupBy(utc_day("ts_date_created").alias("day"))
            .agg(F.count_if(starts).cast("long").alias("sessions_started"),
                 F.count(F.lit(1)).alias("bookings")))


def top_passengers(bookings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` passengers with most bookings, ties by id text; rank 1 to n."""
    counts = (bookings.where(F.col("id_passenger").isNotNull())
              .groupBy("id_passenger").agg(F.count(F.lit(1)).alias("bookings")))
    top = counts.orderBy(F.col("bookings").desc(), F.col("id_passenger").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("bookings").desc(), F.col("id_passenger").asc()))
    return top.select(rank.cast("int").alias("rank"), "id_passenger", "bookings")


def approx_daily_active_passengers(typed_bookings: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct passengers per UTC day (HyperLogLog++, relative s.d. ``rsd``).

    At ``rsd`` 0.005 each day's sketch has 65,536 registers (about 48 KB), so
    register collisions stay rare even for days with a few dozen passengers,
    where a single collision is already a few percent of the count.
    """
    return (typed_bookings
            .where(F.col("ts_date_created").isNotNull() & F.col("id_passenger").isNotNull())
            .groupBy(utc_day("ts_date_created").alias("day"))
            .agg(F.approx_count_distinct("id_passenger", rsd).cast("double").alias("passengers_approx")))


def approx_gap_quantiles(counted: DataFrame, quantiles=(0.5, 0.9, 0.99),
                         accuracy: int = 100_000) -> DataFrame:
    """Estimated quantiles of the whole-second gap between consecutive bookings."""
    gaps = (counted.where(F.col("prev_ts").isNotNull())
            .select((F.unix_seconds("ts_date_created") - F.unix_seconds("prev_ts")).alias("gap_s")))
    sketch = gaps.agg(F.percentile_approx("gap_s", list(quantiles), accuracy).alias("_q"))
    return sketch.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"),
        F.col("_q").cast("array<double>").alias("gap_s"))))
