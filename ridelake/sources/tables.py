"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a tables folder, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, on whatever file system Spark resolves it to."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def path_exists(spark: SparkSession, path: str) -> bool:
    return bool(matching_paths(spark, path))


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a place that is still free, within one file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(target).getParent())
    if fs.exists(path(target)) or not fs.rename(path(source), path(target)):
        raise OSError(f"cannot move {source} to {target}")


def table_exists(spark: SparkSession, tables_dir: str, name: str) -> bool:
    """Whether a tables folder holds the named table."""
    return path_exists(spark, table_path(tables_dir, name))
