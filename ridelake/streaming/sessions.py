"""Continuously maintained booking sessions.

Bookings arrive as a stream of files in arrival order, some of them hours or days after
their creation time. The session table is kept by UTC day of creation, in the form of
:mod:`ridelake.streaming.session_store`, so a micro-batch rewrites only the days that its
bookings fall in; later days stay as they are even when their session numbers change.

Each micro-batch writes its days to a folder of its own, and the folder counts once Spark
has marked it complete. Readers take every day from the newest complete folder that has
it. A stop at any moment therefore leaves the previous table in place, and running a
micro-batch again replaces its own folder only: no row is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.operators.cleaning import type_bookings
from ridelake.operators.reports import utc_day
from ridelake.operators.sessions import DEFAULT_GAP_SECONDS
from ridelake.sources.tables import matching_paths
from ridelake.streaming.session_store import STORED, resolved_sessions, stored_rows

UNTIMED = "none"


class SessionTableUpdater:
    """The ``foreachBatch`` function keeping a session table current."""

    def __init__(self, state_dir: str, gap_seconds: int = DEFAULT_GAP_SECONDS):
        self.table_dir = f"{state_dir.rstrip('/')}/sessions"
        self.gap_seconds = gap_seconds

    def current_days(self, spark: SparkSession, before: int | None = None) -> dict[str, str]:
        """The folder of every day as of all complete batches, or those before one."""
        complete = {path.split("/batch=")[1].split("/")[0]
                    for path in matching_paths(spark, f"{self.table_dir}/batch=*/_SUCCESS")}
        newest: dict[str, tuple[int, str]] = {}
        for path in matching_paths(spark, f"{self.table_dir}/batch=*/day=*"):
            batch, day = path.split("/batch=")[1].split("/day=")
            if batch in complete and (before is None or int(batch) < before):
                newest[day] = max(newest.get(day, (-1, "")), (int(batch), path))
        return {day: path for day, (_, path) in newest.items()}

    def stored(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], STORED)
        return spark.read.schema(STORED).parquet(*folders)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.coalesce(utc_day("ts").cast("string"), F.lit(UNTIMED))
        arrived = type_bookings(batch).select(F.col("id").alias("id_booking"), "id_passenger",
                                              F.col("ts_date_created").alias("ts"))
        touched = [r[0] for r in arrived.select(day).distinct().collect()]
        current = self.current_days(spark, before=batch_id)
        earlier = self.stored(spark, [current[d] for d in touched if d in current])
        rows = earlier.select(*arrived.columns).unionByName(arrived)
        (stored_rows(rows, self.gap_seconds, together=True).withColumn("day", day)
         .write.mode("overwrite").partitionBy("day").parquet(f"{self.table_dir}/batch={batch_id}"))


def start_session_stream(spark: SparkSession, source_dir: str, state_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream over a folder of booking files (text columns).

    All files that have arrived form one micro-batch, unless ``max_files_per_trigger`` limits
    them: each micro-batch rewrites the days that it has bookings of.
    """
    reader = spark.readStream.schema(
        "id string, id_passenger string, date_created string, date_close string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = (stream.writeStream.foreachBatch(SessionTableUpdater(state_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_session_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained session table: ``(id_booking, id_passenger, id_session)``."""
    table = SessionTableUpdater(state_dir)
    return resolved_sessions(table.stored(spark, list(table.current_days(spark).values()))).drop("ts")
