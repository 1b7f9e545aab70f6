"""Load windows: which dates and countries a daily run, an override or a backfill covers.

A pipeline's daily window on as-of date ``aod`` runs from ``aod - aod_start_range``
to ``aod - aod_end_range`` inclusive (empty when the start is after the end) over
the countries in ``cc_list`` (every country, NULL included, when the list is NULL).

Historical overrides dated ``today`` replace the window field by field: of the
matching overrides of a pipeline the highest ``position`` wins alone, its non-NULL
fields replace the daily values and its NULL fields keep them.

Selecting fact rows for many pipelines is an equi-join: each window is expanded to
its dates (a small table: pipelines × window days) and joined on the fact date,
broadcast behind a size check, with the date range pushed into the fact scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest expanded window table (pipelines × window days), in rows, that is broadcast.
BROADCAST_ROW_LIMIT = 200_000


def daily_windows(params: DataFrame, aod: dt.date | str) -> DataFrame:
    """``(pipeline_name, aod, aod_start, aod_end, cc_list, load_type='daily')`` per pipeline."""
    aod_lit = F.lit(aod).cast("date")
    return params.select(
        "pipeline_name",
        aod_lit.alias("aod"),
        F.date_sub(aod_lit, F.col("aod_start_range")).alias("aod_start"),
        F.date_sub(aod_lit, F.col("aod_end_range")).alias("aod_end"),
        "cc_list",
        F.lit("daily").alias("load_type"),
    )


def winning_overrides(overrides: DataFrame, today: dt.date | str) -> DataFrame:
    """The override that applies to each pipeline today: the highest position alone."""
    today_text = F.date_format(F.lit(today).cast("date"), "yyyy-MM-dd")
    fields = F.struct(
        F.col("aod_start").try_cast("date").alias("aod_start"),
        F.col("aod_end").try_cast("date").alias("aod_end"),
        F.col("aod").try_cast("date").alias("aod"),
        F.col("cc_list").alias("cc_list"),
    )
    return (overrides.where(F.col("execution_time") == today_text)
            .groupBy("pipeline_name")
            .agg(F.max_by(fields, F.col("position")).alias("ovr")))


def effective_windows(params: DataFrame, overrides: DataFrame | None,
                      aod: dt.date | str, today: dt.date | str) -> DataFrame:
    """Daily windows with today's winning override applied field by field.

    Overriding ``aod`` does not move the range. Overrides of pipelines missing
    from ``params`` are ignored.
    """
    daily = daily_windows(params, aod)
    if overrides is None:
        return daily
    win = winning_overrides(overrides, today)
    joined = daily.join(win, "pipeline_name", "left")
    has = F.col("ovr").isNotNull()
    return joined.select(
        "pipeline_name",
        F.coalesce(F.col("ovr.aod"), F.col("aod")).alias("aod"),
        F.coalesce(F.col("ovr.aod_start"), F.col("aod_start")).alias("aod_start"),
        F.coalesce(F.col("ovr.aod_end"), F.col("aod_end")).alias("aod_end"),
        F.coalesce(F.col("ovr.cc_list"), F.col("cc_list")).alias("cc_list"),
        F.when(has, F.lit("historical")).otherwise(F.col("load_type")).alias("load_type"),
    )


def window_dates(windows: DataFrame) -> DataFrame:
    """One row per (window, date) from ``aod_start`` to ``aod_end``; none when reversed."""
    days = F.when(F.col("aod_start") <= F.col("aod_end"),
                  F.sequence(F.col("aod_start"), F.col("aod_end")))
    return windows.select("*", F.explode(days).alias("window_date"))


def country_selected(cc_list: Column, country: Column) -> Column:
    """A NULL list selects every row (NULL country included); otherwise exact membership."""
    return cc_list.isNull() | F.coalesce(F.array_contains(cc_list, country), F.lit(False))


def select_windows(facts: DataFrame, windows: DataFrame, date_col: str = "created_at",
                   country_col: str = "country", keep: list[str] | None = None,
                   row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Fact rows inside each window: one output row per (window, matching fact row).

    The window table is tiny; it is sized once (rows and date bounds in one
    aggregate), the fact scan gets the overall date range as a pushed filter,
    and the expanded window dates are broadcast when within ``row_limit``.
    """
    keep = keep or ["pipeline_name"]
    dated = window_dates(windows).select(*keep, "cc_list", "window_date")
    size = dated.agg(F.count(F.lit(1)).alias("n"), F.min("window_date").alias("lo"),
                     F.max("window_date").alias("hi")).first()
    if size["n"] == 0:
        return facts.limit(0).select(*[F.lit(None).cast("string").alias(k) for k in keep], *facts.columns)
    scoped = facts.where(F.col(date_col).between(F.lit(size["lo"]), F.lit(size["hi"])))
    side = F.broadcast(dated) if size["n"] <= row_limit else dated
    joined = scoped.join(side, scoped[date_col] == side["window_date"], "inner")
    return (joined.where(country_selected(F.col("cc_list"), F.col(country_col)))
            .select(*keep, *[scoped[c] for c in facts.columns]))


def run_dates(windows: DataFrame) -> DataFrame:
    """Dates a run processes: every day of a historical window, the as-of date of a daily one."""
    days = F.when(F.col("load_type") == "historical",
                  F.when(F.col("aod_start") <= F.col("aod_end"),
                         F.sequence(F.col("aod_start"), F.col("aod_end")))
                  .otherwise(F.array().cast("array<date>"))
                  ).otherwise(F.array(F.col("aod")))
    return windows.select("pipeline_name", F.explode(days).alias("run_date"),
                          "aod", "aod_start", "aod_end", "cc_list", "load_type")


def relative_day(facts: DataFrame, ds: dt.date | str, k: int, date_col: str = "created_at") -> DataFrame:
    """Rows of the single day ``ds - k`` (a literal, so it is pushed into the scan)."""
    day = dt.date.fromisoformat(str(ds)) - dt.timedelta(days=k)
    return facts.where(F.col(date_col) == F.lit(day))


def trailing_days(facts: DataFrame, ds: dt.date | str, days: int = 9,
                  date_col: str = "created_at") -> DataFrame:
    """Rows of the ``days`` days up to ``ds`` with their day offset (0 = ``ds``)."""
    end = dt.date.fromisoformat(str(ds))
    start = end - dt.timedelta(days=days - 1)
    return (facts.where(F.col(date_col).between(F.lit(start), F.lit(end)))
            .withColumn("offset_days", F.datediff(F.lit(end), F.col(date_col)).cast("int")))


def lowest_rows(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The ``n`` rows first in ``order`` (ascending, NULLs last): a distributed top-k."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)
