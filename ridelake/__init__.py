"""ridelake: batch analytics and table loading for ride bookings on Apache Spark.

The package is a set of plain functions from DataFrames to DataFrames, grouped as

* ``functions``  – column expressions: text-to-time parsing, filter specifications.
* ``sources``    – readers and writers: Parquet tables, CSV exports, JDBC.
* ``operators``  – the data work: sessions, cohorts, quality checks, loads,
  load windows, date spines, backfills, hygiene and reporting.
* ``plans``      – runnable jobs and reports over a folder of tables.
* ``streaming``  – continuous and incremental versions of the session and cohort jobs.

Everything runs as Spark DataFrame / SQL plans; no row-at-a-time Python UDF is used.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
