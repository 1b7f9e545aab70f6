"""Hygiene of the raw exports: validation with quarantine, merges, conflicts, dedup.

All of these are aggregations or row-wise rules; repeated keys are collapsed by
map-side partial aggregation before any shuffle, so a key repeated across a
third of the table still costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.parsing import country_or_other, normalize_code, parse_utc_timestamp
from ridelake.operators.cleaning import type_bookings
from ridelake.operators.loads import repoint_table

# Quarantine rules, in the order they are checked.
QUARANTINE_RULES = ("missing_passenger", "bad_created", "bad_close", "close_before_created")


def quarantine_reason(bookings: DataFrame) -> DataFrame:
    """The raw booking columns plus ``reason``: the first rule a row breaks, NULL when clean."""
    created = parse_utc_timestamp("date_created")
    close = parse_utc_timestamp("date_close")
    reason = (F.when(F.col("id_passenger").isNull() | F.col("id_passenger").rlike(r"^\s*$"),
                     F.lit("missing_passenger"))
              .when(created.isNull(), F.lit("bad_created"))
              .when(F.col("date_close").isNotNull() & close.isNull(), F.lit("bad_close"))
              .when(close < created, F.lit("close_before_created")))
    return bookings.select("id", "id_passenger", "date_created", "date_close", reason.alias("reason"))


def write_quarantine(tagged: DataFrame, path: str, clean_table: str, quarantined_table: str) -> None:
    """Write clean rows to one table and quarantined rows, with their reason, to another.

    One pass writes both as folders under ``path``, so the export is scanned and parsed once
    and every row lands in exactly one of them; each folder is then registered as its table.
    """
    spark = tagged.sparkSession
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
    tagged.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(path)
    for table, folder, columns in ((clean_table, "clean", tagged.drop("reason")),
                                   (quarantined_table, "quarantined", tagged)):
        spark.catalog.createTable(table, f"{path}/outcome={folder}", "parquet", columns.schema)


def latest_bookings(bookings: DataFrame) -> DataFrame:
    """One row per booking id: a closed version beats an open one.

    Remaining ties go to the largest close text, then creation text, then
    passenger text, NULLs lowest; exact repeats collapse. Typed times are added.
    """
    version = F.struct(F.col("date_close").isNotNull().alias("closed"),
                       F.col("date_close"), F.col("date_created"), F.col("id_passenger"))
    winners = bookings.groupBy("id").agg(F.max(version).alias("_v"))
    return type_bookings(winners.select(
        "id", F.col("_v.id_passenger").alias("id_passenger"),
        F.col("_v.date_created").alias("date_created"), F.col("_v.date_close").alias("date_close")))


def merge_bookings(spark: SparkSession, table: str, export: DataFrame, new_location: str) -> int:
    """Merge an export into a booking table keyed by id (update matched ids, insert new ones).

    The current table and the export are reduced together by the same
    preference rule, so merging the same export again changes nothing. The
    result is written to ``new_location`` and the table is pointed there.
    Returns the table's row count afterwards.
    """
    current = spark.table(table).select("id", "id_passenger", "date_created", "date_close")
    incoming = export.select("id", "id_passenger", "date_created", "date_close")
    merged = latest_bookings(current.unionByName(incoming))
    return repoint_table(spark, table, merged, new_location)


def passenger_conflicts(passengers: DataFrame) -> DataFrame:
    """Passenger ids exported with at least two distinct rows.

    ``versions`` = distinct rows (NULL equal to NULL), ``rows`` = all rows,
    ``country_codes`` = distinct non-NULL codes as given, sorted by code point.
    """
    per_version = passengers.groupBy("id", "date_registered", "country_code").agg(
        F.count(F.lit(1)).alias("_n"))
    per_id = per_version.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_n").cast("long").alias("rows"),
        F.array_sort(F.collect_set("country_code")).alias("country_codes"))
    return per_id.where(F.col("versions") >= 2)


def latest_load_per_id(rows: DataFrame, id_col: str = "id", load_col: str = "inserted_dt") -> DataFrame:
    """One row per id: the most recent load (a NULL load date is older than any date)."""
    others = [c for c in rows.columns if c not in (id_col, load_col)]
    version = F.struct(F.col(load_col).alias(load_col), *[F.col(c) for c in others])
    best = rows.groupBy(id_col).agg(F.max(version).alias("_v"))
    return best.select(*[F.col(id_col) if c == id_col else F.col(f"_v.{c}").alias(c)
                         for c in rows.columns])


def country_code_variants(passengers: DataFrame) -> DataFrame:
    """Each raw country spelling (NULL included), its normalised code and its row count."""
    return (passengers.groupBy("country_code").agg(F.count(F.lit(1)).alias("rows"))
            .select("country_code", normalize_code("country_code").alias("normalized"), "rows"))


def passenger_countries(passengers: DataFrame) -> DataFrame:
    """Distinct ``(id, country_code)`` pairs, a missing code reported as OTHER."""
    return passengers.select("id", country_or_other("country_code").alias("country_code")).distinct()


def booking_orphans(bookings: DataFrame, passengers: DataFrame) -> DataFrame:
    """Bookings per passenger id that the passenger export does not know."""
    per_passenger = (bookings.where(F.col("id_passenger").isNotNull())
                     .groupBy("id_passenger").agg(F.count(F.lit(1)).alias("bookings")))
    known = passengers.select(F.col("id").alias("id_passenger")).distinct()
    return per_passenger.join(known, "id_passenger", "left_anti")
