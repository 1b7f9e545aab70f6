"""Typing of the raw booking and passenger exports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridelake.functions.parsing import country_or_other, parse_leading_date, parse_utc_timestamp


def type_bookings(bookings: DataFrame) -> DataFrame:
    """Add ``ts_date_created`` and ``ts_date_close`` next to the original text columns.

    One row per input row; unparseable or missing times become NULL.
    """
    return bookings.withColumns({
        "ts_date_created": parse_utc_timestamp("date_created"),
        "ts_date_close": parse_utc_timestamp("date_close"),
    })


def type_passengers(passengers: DataFrame) -> DataFrame:
    """Add registration timestamp and date; a missing country of origin becomes ``OTHER``.

    ``id`` and ``date_registered`` stay as given; other country codes keep their
    case and spaces (normalising them is a separate, explicit step).
    """
    return passengers.select(
        "id",
        "date_registered",
        country_or_other("country_code").alias("country_code"),
        parse_utc_timestamp("date_registered").alias("ts_date_registered"),
        parse_leading_date("date_registered").alias("dt_date_registered"),
    )
