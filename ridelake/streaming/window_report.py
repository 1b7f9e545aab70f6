"""A report of recent booking sessions, kept current batch by batch.

The report has one row per session that starts within the last days before the run date. A
batch can only change the sessions of passengers it has bookings of, so only these
passengers are numbered again, from the maintained session table; the other rows are carried
over, less the sessions that have left the window. Every batch writes a new version of the
report in a folder of its own, which counts once it is complete, so running a batch again
changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.reports import utc_day
from ridelake.sources.tables import matching_paths
from ridelake.streaming.session_store import resolved_sessions
from ridelake.streaming.sessions import SessionTableUpdater

REPORT = ("id_session string, id_passenger string, session_start timestamp, session_end timestamp, "
          "bookings bigint")


class SessionWindowReport:
    """The report and the session table behind it, under ``state_dir``.

    ``run_date`` is the window's last day; later runs may move it forward.
    """

    def __init__(self, spark: SparkSession, state_dir: str, run_date: dt.date, days: int = 9):
        self.spark = spark
        self.sessions = SessionTableUpdater(state_dir)
        self.report_dir = f"{state_dir.rstrip('/')}/report"
        self.run_date, self.first_day = run_date, run_date - dt.timedelta(days=days - 1)

    def _newest(self, before: int | None = None) -> tuple[int, str] | None:
        """Batch and last day of the newest complete report, or of the newest before a batch."""
        done = []
        for path in matching_paths(self.spark, f"{self.report_dir}/until=*/batch=*/_SUCCESS"):
            until, batch = path.split("/until=")[1].split("/batch=")
            done.append((int(batch.split("/")[0]), until))
        return max((d for d in done if before is None or d[0] < before), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """The newest complete report, or the newest before a batch."""
        newest = self._newest(before)
        if newest is None:
            return self.spark.createDataFrame([], REPORT)
        return self.spark.read.schema(REPORT).parquet(f"{self.report_dir}/until={newest[1]}/batch={newest[0]}")

    def update(self, bookings: DataFrame, batch_id: int) -> None:
        """Take in a batch of raw bookings. Batches are numbered in the order they arrive.

        Passengers are numbered again if the batch has bookings of them, or if they have stored
        bookings on days that the report before did not reach.
        """
        self.sessions(bookings, batch_id)
        folders = self.sessions.current_days(self.spark)
        newest = self._newest(before=batch_id)
        reached = newest[1] if newest else ""
        added = self.sessions.stored(self.spark, [
            folder for day, folder in folders.items()
            if max(reached, str(self.first_day - dt.timedelta(days=1))) < day <= str(self.run_date)])
        touched = (bookings.select(F.col("id_passenger").alias("touched"))
                   .union(added.select("id_passenger")).distinct())
        day = utc_day("ts")
        # Only passengers with bookings in the window have sessions there. Before it, the last
        # booking of each stored bucket is enough: it carries the session numbers on, and shows
        # which session had begun already. Buckets never cross midnight, so cutting at a day's
        # end leaves them whole.
        reported = self.sessions.stored(self.spark, [
            folder for day, folder in folders.items() if str(self.first_day) <= day <= str(self.run_date)])
        present = reported.select(F.col("id_passenger").alias("present")).distinct()
        anew_of = touched.join(present, F.col("touched").eqNullSafe(F.col("present")), "left_semi")
        stored = self.sessions.stored(self.spark, [folder for day, folder in folders.items() if day <= str(self.run_date)]).where(
            F.col("closes") | (day >= F.lit(self.first_day)))
        is_touched = F.col("id_passenger").eqNullSafe(F.col("touched"))
        anew = (resolved_sessions(stored.join(anew_of, is_touched, "left_semi")).groupBy("id_session", "id_passenger")
                .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                     F.count(F.lit(1)).alias("bookings")))
        kept = self.read(before=batch_id).join(touched, is_touched, "left_anti")
        (kept.unionByName(anew).where(utc_day("session_start") >= F.lit(self.first_day))
         .write.mode("overwrite").parquet(f"{self.report_dir}/until={self.run_date}/batch={batch_id}"))
