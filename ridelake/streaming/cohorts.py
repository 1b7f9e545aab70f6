"""Continuously maintained count of recently registered passengers per country.

The passenger export arrives as a stream of files. The cohort filter uses a
fixed as-of date, so the per-country counts are an ordinary streaming
aggregation: Spark keeps the running counts in its checkpointed state store,
and a restart neither loses nor double-counts rows. Every micro-batch replaces
the small result table (one row per country) with the current counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridelake.operators import cohorts
from ridelake.operators.cleaning import type_passengers


class CountTableWriter:
    """``foreachBatch`` sink replacing the result folder with the complete counts."""

    def __init__(self, output_dir: str):
        self.output_dir = output_dir

    def __call__(self, counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(self.output_dir)


def start_cohort_stream(spark: SparkSession, source_dir: str, output_dir: str,
                        checkpoint_dir: str, as_of=None, days: int = cohorts.DEFAULT_DAYS,
                        max_files_per_trigger: int | None = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Start the cohort count stream over a folder of passenger files (text columns)."""
    if as_of is None:
        raise ValueError("as_of is required: the cohort needs a fixed as-of date")
    reader = spark.readStream.schema("id string, date_registered string, country_code string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = cohorts.new_passengers_by_country(type_passengers(reader.parquet(source_dir)), as_of, days)
    writer = (counts.writeStream.outputMode("complete")
              .foreachBatch(CountTableWriter(output_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_count_table(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir)
