"""Recent-registration cohorts of passengers.

A passenger belongs to the cohort of an as-of date when it registered less than
``days`` days before that date (``as_of - registered < days``). Registrations
after the as-of date are in; missing or unparseable dates are out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_DAYS = 90


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def cohort_start(as_of: dt.date | str, days: int = DEFAULT_DAYS) -> dt.date:
    """Earliest registration date inside the cohort of ``as_of``."""
    return _as_date(as_of) - dt.timedelta(days=days - 1)


def recent_passengers(typed_passengers: DataFrame, as_of: dt.date | str,
                      days: int = DEFAULT_DAYS) -> DataFrame:
    """Passengers registered within ``days`` days before ``as_of``, future dates included.

    The bound is a literal, so the comparison stays a simple range predicate.
    """
    start = cohort_start(as_of, days)
    return (typed_passengers
            .where(F.col("dt_date_registered") >= F.lit(start))
            .select("id", "date_registered", "country_code", "dt_date_registered"))


def new_passengers_by_country(typed_passengers: DataFrame, as_of: dt.date | str,
                              days: int = DEFAULT_DAYS) -> DataFrame:
    """``(country_code, Total_newBooking)``: cohort rows per country of origin.

    Every row counts, repeats included; codes are grouped exactly as given after
    a missing code became ``OTHER``. Partial aggregation runs before the shuffle.
    """
    return (recent_passengers(typed_passengers, as_of, days)
            .groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("Total_newBooking")))


def new_passengers_backfill(typed_passengers: DataFrame, first_as_of: dt.date | str,
                            last_as_of: dt.date | str, days: int = DEFAULT_DAYS) -> DataFrame:
    """``(as_of, country_code, Total_newBooking)`` for every as-of date in a range.

    Registrations are first counted per day and country. Each of these counts is then
    expanded to the as-of dates whose cohort contains its day (at most ``days`` of them,
    bounded by the range) and summed, so passenger rows are never multiplied.
    """
    first, last = _as_date(first_as_of), _as_date(last_as_of)
    if first > last:
        raise ValueError("first_as_of must not be after last_as_of")
    d = F.col("dt_date_registered")
    # A registration on day d belongs to as_of when as_of < d + days, i.e. as_of <= d + days - 1.
    lo = F.lit(first)
    hi = F.least(F.lit(last), F.date_add(d, days - 1))
    per_day = (typed_passengers.where(d.isNotNull() & (F.date_add(d, days - 1) >= lo))
               .groupBy("dt_date_registered", "country_code").agg(F.count(F.lit(1)).alias("_n")))
    expanded = per_day.select(F.explode(F.sequence(lo, hi)).alias("as_of"), "country_code", "_n")
    return (expanded.groupBy("as_of", "country_code")
            .agg(F.sum("_n").cast("long").alias("Total_newBooking")))


def new_passenger_bookings(typed_passengers: DataFrame, bookings: DataFrame,
                           as_of: dt.date | str, days: int = DEFAULT_DAYS) -> DataFrame:
    """``(country_code, passengers, bookings)`` for the cohort of ``as_of``.

    Bookings are first counted per passenger (map-side partial aggregation
    collapses even the busiest passenger to one row), then joined to the
    distinct ``(id, country_code)`` cohort pairs and summed per country.
    """
    pairs = recent_passengers(typed_passengers, as_of, days).select("id", "country_code").distinct()
    per_passenger = (bookings.where(F.col("id_passenger").isNotNull())
                     .groupBy("id_passenger").agg(F.count(F.lit(1)).alias("_n")))
    joined = pairs.join(per_passenger, pairs["id"] == per_passenger["id_passenger"], "left")
    return (joined.groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("passengers"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("bookings")))
