"""Keeping a copy of a table current by loading only the slices that changed.

A ledger holds one row per slice: how many rows it had when it was last loaded, a checksum of
them that doesn't depend on their order, and the run that loaded it. A run sums up the source's
slices in one aggregation, compares them with the ledger and copies the rows of changed slices
only, into a folder of its own. Rows are read from the run that the ledger names for their
slice, so slices that did not change are neither read nor written, whatever their size.

A run counts once its ledger is complete. Before that readers see the copy as it was, and a
run that is repeated after a failure replaces its own folders only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.backfill import null_safe_keys
from ridelake.sources.tables import matching_paths


def slice_states(df: DataFrame, slice_cols: Sequence[str]) -> DataFrame:
    """``(slice columns, rows, checksum)``: equal for the same rows, repeats counted, in any order."""
    row = F.xxhash64(*[c for name in df.columns for c in (F.col(name).isNull(), F.col(name))])
    return df.groupBy(*slice_cols).agg(F.count(F.lit(1)).alias("rows"),
                                       F.sum(row.cast("decimal(20,0)")).alias("checksum"))


class SliceCopy:
    """A copy of a table under ``folder``, with the slices that ``slice_cols`` tell apart."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, slice_cols: Sequence[str]):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.slice_cols = list(slice_cols)

    def ledger(self, before: int | None = None) -> DataFrame | None:
        """The state of every slice after the last complete run, or the last one before a run."""
        runs = [int(path.split("/run=")[1].split("/")[0])
                for path in matching_paths(self.spark, f"{self.folder}/ledger/run=*/_SUCCESS")]
        runs = [run for run in runs if before is None or run < before]
        return self.spark.read.parquet(f"{self.folder}/ledger/run={max(runs)}") if runs else None

    def load(self, source: DataFrame, run: int) -> int:
        """Bring the copy up to date with ``source``; returns the number of slices loaded.

        Runs are numbered upwards. Slices that the source no longer has leave the copy.
        """
        now = slice_states(source, self.slice_cols).alias("n")
        known = self.ledger(before=run)
        loaded: Column = F.lit(run)
        if known is not None:
            known = known.alias("k")
            same = null_safe_keys(now, known, self.slice_cols) & (F.col("n.rows") == F.col("k.rows")) & (
                F.col("n.checksum") == F.col("k.checksum"))
            now, loaded = now.join(known, same, "left"), F.coalesce("k.loaded_run", F.lit(run))
        ledger = f"{self.folder}/ledger/run={run}"
        states = f"{self.folder}/states/run={run}"
        now.select("n.*", loaded.alias("loaded_run")).write.mode("overwrite").parquet(states)
        compared = self.spark.read.parquet(states)
        changed = compared.where(F.col("loaded_run") == run).select(*self.slice_cols)
        count = changed.count()
        if count:
            rows = source.join(changed, null_safe_keys(source, changed, self.slice_cols), "left_semi")
            rows.write.mode("overwrite").parquet(f"{self.folder}/rows/run={run}")
        compared.write.mode("overwrite").parquet(ledger)
        return count

    def read(self) -> DataFrame:
        """The rows of the copy, with ``loaded_run``, the run that last loaded their slice."""
        ledger = self.ledger()
        if ledger is None:
            return self.spark.createDataFrame([], f"{self.schema}, loaded_run int")
        runs = [r[0] for r in ledger.select("loaded_run").distinct().collect()]
        if not runs:
            return self.spark.createDataFrame([], f"{self.schema}, loaded_run int")
        rows = (self.spark.read.schema(f"{self.schema}, run int").option("basePath", f"{self.folder}/rows")
                .parquet(*[f"{self.folder}/rows/run={run}" for run in runs]))
        current = null_safe_keys(rows, ledger, self.slice_cols) & (rows["run"] == ledger["loaded_run"])
        return rows.join(ledger, current, "left_semi").withColumnRenamed("run", "loaded_run")
