"""Table loads: schema-aligned appends, query loads, multi-step loads, sharded and
capped copies, ordered appends, generated keys and table statistics.

Every load appends the *target's* columns, matched by name from the source:
extra source columns are dropped, and a missing target or a source lacking a
target column is an error raised before anything is written. Loads never delete;
replacing slices is the separate job in :mod:`ridelake.operators.backfill`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ridelake.functions.predicates import load_filter


class LoadError(RuntimeError):
    """A load could not start (missing target, columns that do not line up, bad batch)."""


class LoadStepError(RuntimeError):
    """A step of a multi-step load failed; earlier steps stay written."""

    def __init__(self, message: str, step: int, completed: list[tuple[int, str, int]]):
        super().__init__(message)
        self.step = step
        self.completed = completed


def target_schema(spark: SparkSession, target: str) -> T.StructType:
    try:
        return spark.table(target).schema
    except AnalysisException as exc:
        raise LoadError(f"target table {target!r} does not exist") from exc


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def repoint_table(spark: SparkSession, table: str, content: DataFrame, new_location: str) -> int:
    """Replace an unpartitioned table's content: write it to a new location, then point the
    table there. Partitions keep their own locations, so partitioned tables are refused.
    Returns the rows written."""
    if partition_columns(spark, table):
        raise LoadError(f"{table} is partitioned; replace or drop its partitions instead")
    observation = Observation()
    (content.select(*spark.table(table).columns).observe(observation, F.count(F.lit(1)).alias("rows"))
     .write.parquet(new_location))
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_location}'")
    spark.catalog.refreshTable(table)
    return int(observation.get["rows"])


def replace_table(content: DataFrame, table: str, new_location: str) -> None:
    """Create a table, or replace the rows of an unpartitioned one.

    The rows are written first, so a failure leaves the table as it was.
    """
    spark = content.sparkSession
    if spark.catalog.tableExists(table):
        repoint_table(spark, table, content, new_location)
    else:
        content.write.parquet(new_location)
        spark.catalog.createTable(table, new_location, "parquet")


def align_to_target(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the target's columns, in the target's order, by name from ``df``."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise LoadError(f"source lacks target columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append(spark: SparkSession, df: DataFrame, target: str,
           predicate: Column | None = None) -> int:
    """Append ``df`` (optionally filtered) to ``target``; returns the rows appended.

    The count is observed on the written rows themselves, so it stays correct
    even when the source reads the target it appends to.
    """
    schema = target_schema(spark, target)
    source = df if predicate is None else df.where(predicate)
    aligned = align_to_target(source, schema)
    observation = Observation()
    aligned.observe(observation, F.count(F.lit(1)).alias("rows")).write.insertInto(target)
    return int(observation.get["rows"])


def append_query(spark: SparkSession, source_query: str, target: str,
                 free_predicate: str | None = None,
                 key_values: Mapping[str, Any] | None = None,
                 args: Mapping[str, Any] | None = None) -> int:
    """Append the result of a SELECT, restricted by a load filter, to ``target``."""
    source = spark.sql(source_query, args=dict(args) if args else None)
    return append(spark, source, target, load_filter(free_predicate, key_values))


@dataclass
class LoadStep:
    """One step of a multi-step load: a source table or query, an optional filter."""

    target: str
    source: str | None = None
    source_query: str | None = None
    custom_filter: str | None = None
    key_values: Mapping[str, Any] | None = None
    params: Mapping[str, Any] | None = None


def run_steps(spark: SparkSession, steps: Sequence[LoadStep]) -> list[tuple[int, str, int]]:
    """Run steps in order, each committing alone; the first failure stops the rest.

    Each step's own filter and parameters apply. A later step sees earlier
    writes. Returns ``(step, target, rows_written)`` per completed step.
    """
    if not steps:
        raise LoadError("a multi-step load needs at least one step")
    done: list[tuple[int, str, int]] = []
    for number, step in enumerate(steps, start=1):
        try:
            if step.source_query:
                rows = append_query(spark, step.source_query, step.target, step.custom_filter,
                                    step.key_values, step.params)
            elif step.source:
                rows = append(spark, spark.table(step.source), step.target,
                              load_filter(step.custom_filter, step.key_values))
            else:
                raise LoadError("a step needs a source table or a source query")
        except Exception as exc:
            raise LoadStepError(f"step {number} into {step.target!r} failed: {exc}",
                                number, done) from exc
        done.append((number, step.target, rows))
    return done


def steps_frame(spark: SparkSession, done: Sequence[tuple[int, str, int]]) -> DataFrame:
    return spark.createDataFrame(list(done), "step int, target string, rows_written bigint")


def lowest_per_group(df: DataFrame, groups: Sequence[Column | str], order: Sequence[str],
                     cap: Column | int, max_cap: int, salts: int = 64) -> DataFrame:
    """At most ``cap`` rows per group, those first in ``order`` (ascending, NULLs last).

    Exact top-k in two rounds, so no group lands whole in one task. The salt is
    the input partition's index modulo ``salts``: every map task sends all its
    rows of a group to one salt, so the partial cut Spark applies before the
    shuffle (the bound is a literal) leaves at most ``cap`` rows per group and
    task. Each (group, salt) then keeps its ``cap`` first rows, and the
    survivors — at most ``cap × salts`` per group — are ranked once more. Any
    salt assignment gives the same result; the salt only spreads the work.
    """
    if max_cap < 0:
        raise ValueError("max_cap must be non-negative")
    cap_col = F.lit(cap) if isinstance(cap, int) else cap
    group_cols = [F.col(g) if isinstance(g, str) else g for g in groups]
    ordering = [F.col(c).asc_nulls_last() for c in order]
    keyed = df.withColumns({f"_g{i}": g for i, g in enumerate(group_cols)})
    gnames = [f"_g{i}" for i in range(len(group_cols))]
    keyed = keyed.withColumns({"_cap": cap_col,
                               "_salt": F.pmod(F.spark_partition_id(), F.lit(salts))})
    w1 = Window.partitionBy(*gnames, "_salt").orderBy(*ordering)
    first = (keyed.withColumn("_r", F.row_number().over(w1))
             .where((F.col("_r") <= F.col("_cap")) & (F.col("_r") <= max_cap)))
    w2 = Window.partitionBy(*gnames).orderBy(*ordering)
    second = (first.withColumn("_r", F.row_number().over(w2))
              .where((F.col("_r") <= F.col("_cap")) & (F.col("_r") <= max_cap)))
    return second.drop("_r", "_cap", "_salt", *gnames)


def shard_of(id_col: Column, shards: int) -> Column:
    """Non-negative ``id mod shards``; a NULL id goes to shard 0."""
    return F.coalesce(F.pmod(id_col, F.lit(shards)), F.lit(0)).cast("int")


def sharded_and_capped(df: DataFrame, heavy: Mapping[str, tuple[int, int]],
                       capped: Mapping[str, int], key: str = "country", id_col: str = "id",
                       order: Sequence[str] = ("id", "created_at", "amount")) -> DataFrame:
    """One pass over the table for every per-key load.

    ``heavy`` maps a key to ``(shards, cap per shard)``: its rows are split by
    ``id mod shards`` and each shard keeps its ``cap`` lowest-id rows.
    ``capped`` maps a key to its cap. Keys match exactly. Adds ``shard``.
    """
    keys = list(heavy) + [k for k in capped if k not in heavy]
    shard = F.lit(0)
    cap = F.lit(0)
    for k, (n, c) in heavy.items():
        shard = F.when(F.col(key) == k, shard_of(F.col(id_col), n)).otherwise(shard)
        cap = F.when(F.col(key) == k, F.lit(c)).otherwise(cap)
    for k, c in capped.items():
        if k not in heavy:
            cap = F.when(F.col(key) == k, F.lit(c)).otherwise(cap)
    max_cap = max([c for _, c in heavy.values()] + list(capped.values()) + [0])
    scoped = df.where(F.col(key).isin(keys)).withColumn("shard", shard.cast("int"))
    return lowest_per_group(scoped, [key, "shard"], list(order), cap, max_cap)


def append_ordered(spark: SparkSession, df: DataFrame, target: str, columns: Sequence[str],
                   order: Sequence[Column]) -> int:
    """``INSERT INTO target (columns) SELECT … ORDER BY …``: unlisted columns take their default."""
    schema = target_schema(spark, target)
    names = {f.name: f for f in schema.fields}
    unknown = [c for c in columns if c not in names]
    if unknown:
        raise LoadError(f"target {target!r} has no columns {unknown}")
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise LoadError(f"source lacks columns {missing}")
    view = f"_ridelake_src_{abs(hash((target, tuple(columns)))) % 10**9}"
    source = df.select(*[F.col(c).cast(names[c].dataType).alias(c) for c in columns]).orderBy(*order)
    observation = Observation()
    source.observe(observation, F.count(F.lit(1)).alias("rows")).createOrReplaceTempView(view)
    try:
        cols = ", ".join(f"`{c}`" for c in columns)
        spark.sql(f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    return int(observation.get["rows"])


def ensure_key_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the generated-key table if absent: id, name NOT NULL, created_at defaulting to now."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (id BIGINT, name STRING NOT NULL, "
              f"created_at TIMESTAMP DEFAULT current_timestamp()) USING parquet{where}")


def with_generated_keys(batch: DataFrame, start_after: int, key: str = "id") -> DataFrame:
    """Give each row a distinct key ``start_after + 1 … start_after + n`` without a single task.

    The batch must be stable under recomputation (checkpointed): its partition
    sizes give per-partition offsets (one small row per partition), and each
    row adds its position inside the partition.
    """
    pid, pos = "_pid", "_pos"
    positioned = batch.withColumns({pid: F.spark_partition_id(),
                                    pos: F.monotonically_increasing_id()})
    # monotonically_increasing_id = partition index << 33 | position in the partition.
    positioned = positioned.withColumn(pos, F.col(pos).bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = positioned.groupBy(pid).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    keyed = positioned.join(F.broadcast(offsets.select(pid, "_offset")), pid)
    return keyed.withColumn(key, (F.lit(start_after) + F.col("_offset") + F.col(pos) + 1)
                            .cast("long")).drop(pid, pos, "_offset")


def append_with_generated_keys(spark: SparkSession, names: DataFrame, table: str,
                               clock: dt.datetime | None = None,
                               location: str | None = None) -> int:
    """Append names with keys after the table's current maximum; reject NULL names.

    The whole batch is refused when any name is NULL (the NOT NULL rule is not
    enforced by Parquet, so it is checked here). ``clock`` fixes the creation
    time; without it the column default (the current time) applies.
    """
    ensure_key_table(spark, table, location)
    batch = names.select(F.col(names.columns[0]).cast("string").alias("name")).checkpoint()
    if batch.where(F.col("name").isNull()).limit(1).count():
        raise LoadError("batch rejected: a name is NULL")
    top = spark.table(table).agg(F.max("id").alias("m")).first()["m"] or 0
    keyed = with_generated_keys(batch, int(top))
    if clock is not None:
        rows = keyed.select("id", "name", F.lit(clock).cast("timestamp").alias("created_at"))
        return append(spark, rows, table)
    return append_ordered(spark, keyed, table, ["id", "name"], [F.col("id")])


def table_profile(df: DataFrame) -> DataFrame:
    """``(column_name, rows, nulls, distinct_values, min_value, max_value)`` in one scan.

    Minimum and maximum use the column type's own order and are rendered as text.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                 F.count_distinct(F.col(c)).alias(f"{c}__distinct"),
                 F.min(c).cast("string").alias(f"{c}__min"),
                 F.max(c).cast("string").alias(f"{c}__max")]
    wide = df.agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col("_rows").cast("long").alias("rows"),
                 F.col(f"{c}__nulls").cast("long").alias("nulls"),
                 F.col(f"{c}__distinct").cast("long").alias("distinct_values"),
                 F.col(f"{c}__min").alias("min_value"),
                 F.col(f"{c}__max").alias("max_value"))
        for c in df.columns]))
    return wide.select(stacked)


def analyze_table(spark: SparkSession, table: str) -> DataFrame:
    """Store planner statistics with the table, then return its column profile."""
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
    return table_profile(spark.table(table))
