"""Publishing a load slice by slice, only after every slice has been checked."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.loads import align_to_target, target_schema
from ridelake.session import scratch_path


def faulty_slices(df: DataFrame, slice_cols: Sequence[str], id_col: str) -> DataFrame:
    """The slices in which some id, NULL being one value, is in more than one row.

    Counting per slice and id first spreads even the largest slice.
    """
    return (df.groupBy(*slice_cols, id_col).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
            .select(*slice_cols).distinct())


def publish_slices(spark: SparkSession, source: DataFrame, target: str, held: str,
                   slice_cols: Sequence[str] = ("created_at", "country"), id_col: str = "id") -> None:
    """Publish faultless slices of ``source`` to ``target`` and write all other rows to ``held``.

    A slice goes to one of the two tables as a whole. Rows without a value in the first slice
    column belong to no slice and are held. All slices are checked, and the verdicts written,
    before any row is published. Both tables are replaced, so a second run changes nothing.
    """
    path = scratch_path(spark, "faulty-slices")
    faulty_slices(source, slice_cols, id_col).write.parquet(path)
    faulty = spark.read.parquet(path).alias("f")
    same = reduce(and_, [F.col(f"s.{c}").eqNullSafe(F.col(f"f.{c}")) for c in slice_cols])
    dated = F.col(slice_cols[0]).isNotNull()
    passed = source.where(dated).alias("s").join(faulty, same, "left_anti")
    failed = source.where(dated).alias("s").join(faulty, same, "left_semi").unionByName(source.where(~dated))
    for rows, table in ((passed, target), (failed, held)):
        align_to_target(rows, target_schema(spark, table)).write.insertInto(table, overwrite=True)
