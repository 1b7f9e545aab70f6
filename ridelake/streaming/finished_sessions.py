"""Every booking session reported once, as soon as no late booking can change it.

Bookings are grouped into session windows per passenger. The watermark trails the latest
creation time by the longest delay of a booking; when it has passed a session by more than
the gap, Spark hands the session over and forgets its state. A passenger's bookings are merged
within each input partition first, so even the busiest one sends few rows through the shuffle.

Finished sessions are numbered per passenger. All earlier sessions of a passenger were finished
before or with it, so a number never changes: it goes on from the last one reported. Every
micro-batch writes its sessions to a folder of its own, which counts once it is complete, and
every ``MERGED`` batches the last numbers are summed up in a table, so that a batch looks at few
folders. A restart from the checkpoint neither loses nor repeats a session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.operators.cleaning import type_bookings
from ridelake.operators.sessions import DEFAULT_GAP_SECONDS, session_id
from ridelake.sources.tables import matching_paths

BOOKING = "id string, id_passenger string, date_created string, date_close string"
REPORTED = "id_session string, id_passenger string, session_start timestamp, session_end timestamp, bookings long"
NUMBERED = "id_passenger string, number long"
MERGED = 10

MERGE_FIRST = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
PARTITIONS = "spark.sql.shuffle.partitions"


def session_windows(bookings: DataFrame, delay: str = "72 hours", gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """The finished sessions of a stream of raw bookings; those without a creation time are ignored.

    Gaps are measured on whole seconds and may last ``gap_seconds``. A window ends where a
    booking would no longer join, so its length is half a second more.
    """
    timed = (type_bookings(bookings).where(F.col("ts_date_created").isNotNull())
             .withColumn("second", F.timestamp_seconds(F.unix_seconds("ts_date_created")))
             .withWatermark("second", delay))
    window = F.session_window("second", f"{gap_seconds * 1000 + 500} milliseconds")
    return timed.groupBy("id_passenger", window).agg(
        F.min("ts_date_created").alias("session_start"), F.max("ts_date_created").alias("session_end"),
        F.count(F.lit(1)).alias("bookings")).drop("session_window")


class FinishedSessionWriter:
    """The ``foreachBatch`` function that numbers finished sessions and reports them."""

    def __init__(self, state_dir: str):
        self.reported_dir, self.numbers_dir = f"{state_dir}/reported", f"{state_dir}/numbers"

    def last_numbers(self, spark: SparkSession, since: int, before: int) -> DataFrame:
        """(id_passenger, number): the last number of every passenger before a batch, from the
        summary made at batch ``since`` and what was reported from then on."""
        folders = [f"{self.reported_dir}/batch={batch}" for batch in range(since, before)]
        if since:
            folders.append(f"{self.numbers_dir}/batch={since}")
        if not folders:
            return spark.createDataFrame([], NUMBERED)
        return spark.read.schema(NUMBERED).parquet(*folders).groupBy("id_passenger").agg(F.max("number").alias("number"))

    def __call__(self, finished: DataFrame, batch_id: int) -> None:
        spark = finished.sparkSession
        since = batch_id - batch_id % MERGED
        if since and since == batch_id:
            (self.last_numbers(spark, since - MERGED, since)
             .write.mode("overwrite").parquet(f"{self.numbers_dir}/batch={since}"))
        last = self.last_numbers(spark, since, batch_id).toDF("owner", "last")
        place = F.row_number().over(Window.partitionBy("id_passenger").orderBy("session_start"))
        (finished.withColumn("place", place)
         .join(last, F.col("id_passenger").eqNullSafe(F.col("owner")), "left")
         .withColumn("number", F.coalesce("last", F.lit(-1)) + F.col("place"))
         .select(session_id("id_passenger", "number").alias("id_session"), *finished.columns, "number")
         .write.mode("overwrite").parquet(f"{self.reported_dir}/batch={batch_id}"))


def start_finished_sessions(spark: SparkSession, source_dir: str, state_dir: str, delay: str = "72 hours",
                            available_now: bool = True, state_partitions: int = 24) -> StreamingQuery:
    """Start the stream over a folder of booking files (text columns).

    With ``available_now`` it takes in what is there and ends; otherwise it keeps running. Every
    micro-batch loads and stores the state of each of ``state_partitions``, however small, so
    there should be a few for each core; a checkpoint keeps the number it began with.
    """
    writer = (session_windows(spark.readStream.schema(BOOKING).parquet(source_dir), delay)
              .writeStream.outputMode("append").foreachBatch(FinishedSessionWriter(state_dir))
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    settings = {MERGE_FIRST: "true", PARTITIONS: str(state_partitions)}
    before = {name: spark.conf.get(name) for name in settings}
    try:  # A stream keeps the settings that it starts with.
        for name, value in settings.items():
            spark.conf.set(name, value)
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    if available_now:
        query.awaitTermination()
    return query


def read_finished_sessions(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(id_session, id_passenger, session_start, session_end, bookings)`` reported so far."""
    folders = [path.rsplit("/", 1)[0] for path in matching_paths(spark, f"{state_dir}/reported/batch=*/_SUCCESS")]
    return spark.read.schema(REPORTED).parquet(*folders) if folders else spark.createDataFrame([], REPORTED)
