"""Data-quality metrics, verdicts and check suites.

Metrics
  * row count: rows of a table matching a filter specification;
  * duplicate count: distinct key values (NULL being a value) that occur in more
    than one matching row. It counts duplicated values, not surplus rows.

A verdict compares a metric with inclusive bounds: ``pass`` when
``lower <= observed <= upper`` (a NULL upper bound means no bound), otherwise
``fail`` for a critical check and ``warn`` for a non-critical one. A check that
cannot run (missing table or column, unknown metric, duplicate check without key
columns, bad filter) reports ``error`` with a NULL metric.

A suite evaluates every check first and only then judges: the report is
complete before :func:`gate` raises for failures. Row-count checks on the same
table share one scan (one ``count_if`` per check); duplicate checks use a
grouped aggregation whose map-side partial aggregation keeps hot keys cheap.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.predicates import FilterSpecError, spec_predicate

ROW_COUNT_METRICS = ("RCountCheck", "RcountCheck")
DUPLICATE_METRIC = "DuplicateCheck"

REPORT_SCHEMA = T.StructType([
    T.StructField("check_id", T.IntegerType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("observed", T.LongType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
    T.StructField("critical", T.BooleanType()),
    T.StructField("status", T.StringType()),
])


class QualityGateError(RuntimeError):
    """Raised after a complete report when a check failed or a critical check could not run."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


@dataclass(frozen=True)
class CheckSpec:
    """One quality check: metric, table, filter, key columns, bounds and criticality."""

    check_id: int
    metric_name: str
    table_name: str
    key_by_val: Any = None
    key_cols: tuple[str, ...] | None = None
    lower: float | None = None
    upper: float | None = None
    critical: bool | None = None
    default_lower: float = 0.0
    default_upper: float | None = None

    @property
    def lower_bound(self) -> float:
        return self.default_lower if self.lower is None else float(self.lower)

    @property
    def upper_bound(self) -> float | None:
        return self.default_upper if self.upper is None else float(self.upper)

    @property
    def is_critical(self) -> bool:
        return True if self.critical is None else bool(self.critical)


@dataclass
class CheckResult:
    spec: CheckSpec
    observed: int | None
    problem: str | None = None
    status: str = field(default="")


def row_count(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """One row, ``observed``: the rows matching ``predicate``."""
    filtered = df if predicate is None else df.where(predicate)
    return filtered.agg(F.count(F.lit(1)).alias("observed"))


def duplicate_groups(df: DataFrame, keys: Sequence[str],
                     predicate: Column | None = None) -> DataFrame:
    """``(keys..., duplicate_count)`` for every key combination in more than one row."""
    if not keys:
        raise ValueError("a duplicate check needs at least one key column")
    filtered = df if predicate is None else df.where(predicate)
    return (filtered.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("duplicate_count"))
            .where(F.col("duplicate_count") > 1))


def duplicate_count(df: DataFrame, keys: Sequence[str],
                    predicate: Column | None = None) -> DataFrame:
    """One row, ``observed``: the number of duplicated key combinations."""
    return duplicate_groups(df, keys, predicate).agg(F.count(F.lit(1)).alias("observed"))


def verdict(observed: Column, lower: Column, upper: Column, critical: Column) -> Column:
    """``pass`` / ``fail`` / ``warn`` / ``error`` as a column expression."""
    in_bounds = (observed >= lower) & (upper.isNull() | (observed <= upper))
    return (F.when(observed.isNull(), F.lit("error"))
            .when(in_bounds, F.lit("pass"))
            .when(critical, F.lit("fail"))
            .otherwise(F.lit("warn")))


def _status(spec: CheckSpec, observed: int | None) -> str:
    if observed is None:
        return "error"
    upper = spec.upper_bound
    if spec.lower_bound <= observed and (upper is None or observed <= upper):
        return "pass"
    return "fail" if spec.is_critical else "warn"


def _row_counts(df: DataFrame, predicates: list[Column]) -> list[int]:
    wanted = reduce(or_, predicates)
    row = df.where(wanted).agg(*[F.count_if(p).alias(f"c{i}") for i, p in enumerate(predicates)]).first()
    return [int(n) for n in row]


def _row_count_or_problem(df: DataFrame, predicate: Column) -> int | str:
    try:
        return _row_counts(df, [predicate])[0]
    except Exception as exc:  # surfaced in the report as an error
        return str(exc).splitlines()[0]


def _together(metrics: list[DataFrame]) -> list[int | str]:
    """The ``observed`` value of every one-row metric, or what kept it from running."""
    if not metrics:
        return []
    try:
        numbered = [m.withColumn("at", F.lit(i)) for i, m in enumerate(metrics)]
        return [int(r["observed"]) for r in sorted(reduce(DataFrame.union, numbered).collect(), key=lambda r: r["at"])]
    except Exception as exc:  # surfaced in the report as an error
        if len(metrics) == 1:
            return [str(exc).splitlines()[0]]
        return [_together([m])[0] for m in metrics]


def evaluate_checks(specs: Iterable[CheckSpec],
                    resolve: Callable[[str], DataFrame | None]) -> list[CheckResult]:
    """Evaluate every check; nothing is judged until all metrics are known.

    ``resolve`` maps a table name to a DataFrame, or ``None`` when it is missing.
    """
    specs = list(specs)
    results: dict[int, CheckResult] = {}  # by position: ids may repeat
    tables: dict[str, DataFrame | None] = {}
    count_jobs: dict[str, list[tuple[int, Column]]] = {}
    duplicate_jobs: list[tuple[int, DataFrame]] = []

    def table(name: str) -> DataFrame | None:
        if name not in tables:
            try:
                tables[name] = resolve(name)
            except Exception:  # an unreadable table is reported like a missing one
                tables[name] = None
        return tables[name]

    for at, spec in enumerate(specs):
        df = table(spec.table_name)
        if spec.metric_name not in ROW_COUNT_METRICS + (DUPLICATE_METRIC,):
            results[at] = CheckResult(spec, None, f"unsupported metric {spec.metric_name!r}")
            continue
        if df is None:
            results[at] = CheckResult(spec, None, f"table {spec.table_name!r} not found")
            continue
        try:
            predicate = spec_predicate(df, spec.key_by_val)
        except (FilterSpecError, ValueError) as exc:
            results[at] = CheckResult(spec, None, str(exc))
            continue
        if spec.metric_name in ROW_COUNT_METRICS:
            count_jobs.setdefault(spec.table_name, []).append((at, predicate))
            continue
        keys = list(spec.key_cols or [])
        missing = [k for k in keys if k not in df.columns]
        if not keys or missing:
            problem = "duplicate check without key columns" if not keys else f"unknown key columns {missing}"
            results[at] = CheckResult(spec, None, problem)
            continue
        duplicate_jobs.append((at, duplicate_count(df, keys, predicate)))

    # Duplicate counts: one job for all, each check alone if one of them cannot run.
    for (at, _), count in zip(duplicate_jobs, _together([metric for _, metric in duplicate_jobs])):
        problem = count if isinstance(count, str) else None
        results[at] = CheckResult(specs[at], None if problem else count, problem)

    # Row counts: one scan per table, limited to rows that some check wants.
    for name, jobs in count_jobs.items():
        try:
            counts = _row_counts(tables[name], [p for _, p in jobs])
        except Exception:  # some check cannot run: count each alone, so that only it fails
            counts = [_row_count_or_problem(tables[name], p) for _, p in jobs]
        for (at, _), count in zip(jobs, counts):
            problem = count if isinstance(count, str) else None
            results[at] = CheckResult(specs[at], None if problem else count, problem)

    ordered = [results[at] for at in range(len(specs))]
    for result in ordered:
        result.status = _status(result.spec, result.observed)
    return ordered


def report_frame(spark: SparkSession, results: Sequence[CheckResult]) -> DataFrame:
    """The report as a DataFrame (one row per check; bounded by the number of checks)."""
    rows = [(r.spec.check_id, r.spec.metric_name, r.spec.table_name, r.observed,
             r.spec.lower_bound, r.spec.upper_bound, r.spec.is_critical, r.status)
            for r in results]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def gate(results: Sequence[CheckResult], report: DataFrame) -> None:
    """Raise once the report is complete: a failed check, or a critical check that could not run."""
    failed = [r.spec.check_id for r in results if r.status == "fail"]
    broken = [r.spec.check_id for r in results if r.status == "error" and r.spec.is_critical]
    if failed or broken:
        raise QualityGateError(
            f"quality gate: failed checks {failed}, critical checks that could not run {broken}",
            report)


def specs_from_rows(rows: Iterable[Any]) -> list[CheckSpec]:
    """Check specifications from table rows or dictionaries; every entry but the metric and
    the table may be absent. Checks without an id get the lowest ids that no other check has."""
    specs = []
    checks = [row.asDict(recursive=True) if hasattr(row, "asDict") else row for row in rows]
    given = {int(check["check_id"]) for check in checks if check.get("check_id") is not None}
    free = (number for number in itertools.count(1) if number not in given)
    for check in checks:
        threshold = check.get("threshold") or {}
        keys = check.get("key_cols", check.get("key_col"))
        specs.append(CheckSpec(
            check_id=next(free) if check.get("check_id") is None else int(check["check_id"]),
            metric_name=check["metric_name"],
            table_name=check["table_name"] if "table_name" in check else check["tableName"],
            key_by_val=check.get("key_by_val"),
            key_cols=(keys,) if isinstance(keys, str) else tuple(keys) if keys is not None else None,
            lower=threshold.get("lower"),
            upper=threshold.get("upper"),
            critical=check.get("criticality"),
        ))
    return specs


def specs_from_dictionary(checks: Mapping[str, Mapping[str, Any]] | Iterable[Mapping[str, Any]]) -> list[CheckSpec]:
    """Specifications given as a list of checks, or as checks keyed by their metric's name."""
    if isinstance(checks, Mapping):
        checks = [{"metric_name": name, **check} for name, check in checks.items()]
    return specs_from_rows(checks)


def volume_checks(df: DataFrame, date_col: str, key_col: str, start: dt.date, end: dt.date,
                  history_days: int = 28, tolerance: float = 5.0) -> DataFrame:
    """Daily row counts per key against bounds learned from the days before.

    One row per key found in ``start..end`` and day from ``start + history_days`` on, days
    without rows included. The expected count is the median of the ``history_days`` counts
    before a day, and the spread the median of their distances from it, but at least 1. A day
    fails when its count is more than ``tolerance`` spreads away. The counts are one row per
    key and day, however many rows a key has.
    """
    days = df.where(F.col(date_col).between(F.lit(start), F.lit(end)))
    counts = days.groupBy(key_col, date_col).agg(F.count(F.lit(1)).alias("rows"))
    spine = counts.select(key_col).distinct().withColumn(
        date_col, F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))))
    same = spine[key_col].eqNullSafe(counts[key_col]) & (spine[date_col] == counts[date_col])
    filled = spine.join(counts, same, "left").select(
        spine[date_col], spine[key_col], F.coalesce("rows", F.lit(0)).alias("observed"))
    before = Window.partitionBy(key_col).orderBy(date_col).rowsBetween(-history_days, -1)

    def median(values: Column) -> Column:
        ordered = F.array_sort(values)
        return (ordered[(history_days - 1) // 2] + ordered[history_days // 2]) / F.lit(2.0)

    learned = (filled.withColumn("history", F.collect_list("observed").over(before))
               .where(F.col(date_col) >= F.lit(start + dt.timedelta(days=history_days)))
               .withColumn("expected", median(F.col("history")))
               .withColumn("spread", F.greatest(F.lit(1.0), median(F.transform(
                   "history", lambda n: F.abs(n - F.col("expected"))))))
               .withColumn("lower", F.greatest(F.lit(0.0), F.col("expected") - tolerance * F.col("spread")))
               .withColumn("upper", F.col("expected") + tolerance * F.col("spread")))
    return learned.select(date_col, key_col, "observed", "expected", "spread", "lower", "upper",
                          verdict(F.col("observed"), F.col("lower"), F.col("upper"), F.lit(True)).alias("status"))


def slice_checks(df: DataFrame, date_col: str, key_cols: Sequence[str], id_col: str,
                 start, end, row_lower: int = 1, dup_upper: int = 0) -> DataFrame:
    """Row-count and duplicate-id checks for every (date, keys...) slice in ``[start, end]``.

    Two aggregations: rows per (slice, id) — which splits even the hottest slice
    by id — then per slice the row total and the number of ids seen twice.
    """
    slice_cols = [date_col, *key_cols]
    scoped = df.where(F.col(date_col).between(F.lit(start), F.lit(end)))
    per_id = scoped.groupBy(*slice_cols, id_col).agg(F.count(F.lit(1)).alias("_n"))
    per_slice = per_id.groupBy(*slice_cols).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count_if(F.col("_n") > 1).cast("long").alias("dups"))
    checks = per_slice.select(*slice_cols, F.inline(F.array(
        F.struct(F.lit("row_count").alias("check_name"), F.col("rows").alias("observed"),
                 F.lit(row_lower).cast("long").alias("lower"), F.lit(None).cast("long").alias("upper")),
        F.struct(F.lit("duplicate_ids").alias("check_name"), F.col("dups").alias("observed"),
                 F.lit(0).cast("long").alias("lower"), F.lit(dup_upper).cast("long").alias("upper")),
    )))
    status = verdict(F.col("observed"), F.col("lower"), F.col("upper"), F.lit(True))
    return checks.select(*slice_cols, "check_name", "observed", status.alias("status"))
