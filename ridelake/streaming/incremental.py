"""Booking sessions maintained in daily batches.

Batches arrive one UTC creation day at a time, followed by one batch of rows without a usable
creation time. Each batch is one pass over the day's bookings and one write of the day's
folder; earlier days are neither read nor rewritten (see
:mod:`ridelake.streaming.session_store`). A finished day is marked by Spark's success file.
A run goes on after the finished days; running a day again replaces exactly its folder.

One day seldom fills a cluster, so several days are numbered at the same time, each in a folder
beside the table. They are moved into the table one by one in day order: at any moment it holds
all new days up to some day and none after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.cleaning import type_bookings
from ridelake.operators.sessions import DEFAULT_GAP_SECONDS
from ridelake.sources.tables import move_folder, path_exists
from ridelake.streaming.session_store import STORED, resolved_sessions, stored_rows

UNPARSED = "unparsed"
DAYS_AT_ONCE = 4


class IncrementalSessions:
    """The numbered bookings of every processed day under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str, gap_seconds: int = DEFAULT_GAP_SECONDS):
        self.spark = spark
        self.days_dir = f"{state_dir.rstrip('/')}/days"
        self.ahead_dir = f"{state_dir.rstrip('/')}/ahead"
        self.gap_seconds = gap_seconds

    def _day_dir(self, day: str) -> str:
        return f"{self.days_dir}/day={day}"

    def is_finished(self, day: str) -> bool:
        return path_exists(self.spark, f"{self._day_dir(day)}/_SUCCESS")

    def _numbered(self, batch: DataFrame) -> DataFrame:
        typed = type_bookings(batch).select(F.col("id").alias("id_booking"), "id_passenger",
                                            F.col("ts_date_created").alias("ts"))
        return stored_rows(typed, self.gap_seconds)

    def process(self, batch: DataFrame, day: str) -> None:
        """Number one day's bookings and replace the day's folder."""
        self._numbered(batch).write.mode("overwrite").parquet(self._day_dir(day))

    def process_all(self, batches: dict[str, DataFrame]) -> None:
        """Process days in the given order, several at the same time.

        A day that has a folder already is replaced when its turn comes. If a day fails, the
        days after it stay out of the table.
        """
        def number(day: str) -> str | None:
            if path_exists(self.spark, self._day_dir(day)):
                return None
            folder = f"{self.ahead_dir}/{day}-{uuid.uuid4().hex[:12]}"
            self._numbered(batches[day]).write.parquet(folder)
            return folder

        with ThreadPoolExecutor(DAYS_AT_ONCE) as pool:
            for day, folder in zip(batches, pool.map(number, batches)):
                if folder is None:
                    self.process(batches[day], day)
                else:
                    move_folder(self.spark, folder, self._day_dir(day))

    def session_table(self) -> DataFrame:
        """``(id_booking, id_passenger, id_session)`` over every processed batch."""
        stored = self.spark.read.schema(f"{STORED}, day string").parquet(self.days_dir).drop("day")
        return resolved_sessions(stored, self.gap_seconds).drop("ts")


def run_daily_batches(spark: SparkSession, batches_dir: str, state_dir: str,
                      day_column: str = "batch_day", again: Iterable[str] = ()) -> DataFrame:
    """Process a folder of daily batches (partitioned by ``day_column``) in day order.

    Days that an earlier run finished are left alone unless named in ``again``. The batch
    whose day is NULL holds rows without a parsed creation time and runs last. Only the list
    of days reaches the driver; each batch is read with partition pruning.
    """
    runner = IncrementalSessions(spark, state_dir)
    source = spark.read.parquet(batches_dir)
    days = sorted((r[0] for r in source.select(day_column).distinct().collect()),
                  key=lambda day: (day is None, day))
    batches = {UNPARSED if day is None else str(day):
               source.where(F.col(day_column).eqNullSafe(F.lit(day))).drop(day_column) for day in days}
    runner.process_all({name: batch for name, batch in batches.items()
                        if name in again or not runner.is_finished(name)})
    return runner.session_table()
