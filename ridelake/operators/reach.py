"""How many different passengers booked, for any range of days and set of countries.

Every day and country has a stored sketch of its passengers (HyperLogLog, about 0.8 % standard
error). Sketches can be merged, and a passenger in several of them still counts once, so
questions about longer periods never go back to the bookings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.reports import utc_day

SKETCH_SIZE = 14  # as a power of two
UNKNOWN = "UNKNOWN"


def daily_sketches(typed_bookings: DataFrame, registry: DataFrame) -> DataFrame:
    """``(day, country_code, passengers)``: a sketch of who booked, per day and country of origin.

    ``registry`` has one country per passenger id; passengers it lacks are in ``UNKNOWN``.
    """
    booked = (typed_bookings.where(F.col("ts_date_created").isNotNull() & F.col("id_passenger").isNotNull())
              .select(utc_day("ts_date_created").alias("day"), "id_passenger").distinct())
    known = registry.select(F.col("id").alias("id_passenger"), "country_code")
    return (booked.join(known, "id_passenger", "left")
            .groupBy("day", F.coalesce("country_code", F.lit(UNKNOWN)).alias("country_code"))
            .agg(F.hll_sketch_agg("id_passenger", SKETCH_SIZE).alias("passengers")))


def passengers_between(sketches: DataFrame, first: dt.date, last: dt.date,
                       countries: Iterable[str] | None = None) -> DataFrame:
    """One row, ``passengers_approx``: who booked from ``first`` to ``last`` in these countries, or any."""
    wanted = sketches.where(F.col("day").between(F.lit(first), F.lit(last)))
    if countries is not None:
        wanted = wanted.where(F.col("country_code").isin(list(countries)))
    return wanted.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("passengers")), F.lit(0))
                      .cast("double").alias("passengers_approx"))


def _with_earlier(sketches: DataFrame, shift: int) -> DataFrame:
    """Merge each day's sketch with the one ``shift`` days before."""
    days = F.explode(F.array("day", F.date_add("day", shift))).alias("day")
    return (sketches.select(days, "country_code", "passengers").groupBy("day", "country_code")
            .agg(F.hll_union_agg("passengers").alias("passengers")))


def trailing_reach(sketches: DataFrame, periods: Iterable[int] = (1, 7, 30)) -> DataFrame:
    """``(day, period_days, country_code, passengers_approx)`` for periods ending on each day.

    Days are those with a booking. A NULL country stands for all countries together. Merging
    twice does no harm, so a period is put together from two shorter ones that overlap, whose
    length doubles from step to step.
    """
    periods = sorted(periods)
    everywhere = sketches.groupBy("day").agg(F.hll_union_agg("passengers").alias("passengers"))
    level = sketches.unionByName(everywhere.withColumn("country_code", F.lit(None).cast("string")))
    width, found = 1, None
    for period in periods:
        while 2 * width <= period:
            level, width = _with_earlier(level, width), 2 * width
        whole = level if period == width else _with_earlier(level, period - width)
        rows = whole.select("day", F.lit(period).alias("period_days"), "country_code",
                            F.hll_sketch_estimate("passengers").cast("double").alias("passengers_approx"))
        found = rows if found is None else found.unionByName(rows)
    return found.join(everywhere.select("day"), "day", "left_semi")
