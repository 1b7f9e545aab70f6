"""Quality reports and the check-suite job over a tables folder."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.predicates import spec_predicate
from ridelake.operators import keys, quality
from ridelake.sources.tables import read_table, table_exists

# Filter of the standard row-count metric: IN rows of the first half of January 2025.
ROW_COUNT_SPEC = {"created_at": {"gte": "2025-01-01", "lt": "2025-01-15"}, "country": "IN"}
# Filter of the standard duplicate metric: session rows loaded in January 2025.
JANUARY_LOADS_SPEC = {"inserted_dt": {"gte": "2025-01-01", "lt": "2025-02-01"}}

# The filter specifications counted by ``filter_spec``.
FILTER_SPECS = {
    "s1": {"inserted_dt": {"gte": "2025-01-01", "lt": "2025-02-01"}, "data": "data1"},
    "s2": {"expiry": {"gt": "2025-06-01"}},
    "s3": {"data": None},
    "s4": {},
    "s5": {"inserted_dt": {"lte": "2025-01-31"}, "session_id": {"gte": "f"}},
}


def dq_row_count(spark: SparkSession, tables_dir: str, spec=None) -> DataFrame:
    """Row-count metric of huge_table under a date-range and country filter."""
    df = read_table(spark, tables_dir, "huge_table")
    return quality.row_count(df, spec_predicate(df, ROW_COUNT_SPEC if spec is None else spec))


def dq_duplicate_count(spark: SparkSession, tables_dir: str, spec=None,
                       keys=("data",)) -> DataFrame:
    """Duplicate metric: distinct ``data`` values repeated among January session loads."""
    df = read_table(spark, tables_dir, "session_tgt")
    return quality.duplicate_count(df, list(keys),
                                   spec_predicate(df, JANUARY_LOADS_SPEC if spec is None else spec))


def dq_duplicate_keys(spark: SparkSession, tables_dir: str, keys=("id", "country")) -> DataFrame:
    """Every (id, country) combination of huge_table found in more than one row."""
    return quality.duplicate_groups(read_table(spark, tables_dir, "huge_table"), list(keys))


def filter_spec(spark: SparkSession, tables_dir: str, specs=None) -> DataFrame:
    """Rows of session_tgt selected by each filter specification, in one scan."""
    df = read_table(spark, tables_dir, "session_tgt")
    specs = FILTER_SPECS if specs is None else specs
    counts = df.agg(*[F.count_if(spec_predicate(df, s)).alias(k) for k, s in specs.items()])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(k).alias("spec_id"), F.col(k).cast("long").alias("rows")) for k in specs]))
    return counts.select(stacked)


def suite_specs() -> list[quality.CheckSpec]:
    """The two critical checks on January's session loads."""
    return [
        quality.CheckSpec(1, "RCountCheck", "session_tgt",
                          {**JANUARY_LOADS_SPEC, "data": "data1"}, lower=1, critical=True),
        quality.CheckSpec(2, "DuplicateCheck", "session_tgt", JANUARY_LOADS_SPEC,
                          key_cols=("data",), lower=0, upper=0, critical=True),
    ]


def _resolver(spark: SparkSession, tables_dir: str):
    def resolve(name: str):
        if not table_exists(spark, tables_dir, name):
            return None
        return read_table(spark, tables_dir, name)
    return resolve


def dq_suite_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both verdicts of the January suite, evaluated before any judgement."""
    results = quality.evaluate_checks(suite_specs(), _resolver(spark, tables_dir))
    return quality.report_frame(spark, results).select(
        "check_id", "metric_name", "observed", "lower", "upper", "status")


def dq_suite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The January suite as a job: report, then raise when a check failed."""
    results = quality.evaluate_checks(suite_specs(), _resolver(spark, tables_dir))
    report = quality.report_frame(spark, results)
    quality.gate(results, report)
    return report


# The January checks as callers write them: a list of checks, or checks keyed by metric.
JANUARY_CHECKS = {
    "list": [
        {"metric_name": "RCountCheck", "table_name": "session_tgt",
         "key_by_val": {**JANUARY_LOADS_SPEC, "data": "data1"}, "threshold": {"lower": 1}, "criticality": True},
        {"metric_name": "DuplicateCheck", "table_name": "session_tgt", "key_by_val": JANUARY_LOADS_SPEC,
         "key_cols": ["data"], "threshold": {"upper": 0}, "criticality": True},
    ],
    "keyed": {
        "RcountCheck": {"tableName": "session_tgt", "key_by_val": {**JANUARY_LOADS_SPEC, "data": "data1"},
                        "threshold": {"lower": 1}, "criticality": True},
        "DuplicateCheck": {"tableName": "session_tgt", "key_by_val": JANUARY_LOADS_SPEC, "key_col": "data",
                           "threshold": {"upper": 0}, "criticality": True},
    },
}


def _dictionary_results(spark: SparkSession, tables_dir: str, checks) -> list[quality.CheckResult]:
    return quality.evaluate_checks(quality.specs_from_dictionary(checks), _resolver(spark, tables_dir))


def dq_dictionary_report(spark: SparkSession, tables_dir: str, shapes=None) -> DataFrame:
    """One verdict per check for checks passed as dictionaries, in every given shape."""
    reports = [quality.report_frame(spark, _dictionary_results(spark, tables_dir, checks))
               .select(F.lit(shape).alias("shape"), "metric_name", "table_name", "observed", "lower",
                       "upper", "critical", "status")
               for shape, checks in (shapes or JANUARY_CHECKS).items()]
    return reduce(DataFrame.unionByName, reports)


def dq_dictionary_job(spark: SparkSession, tables_dir: str, checks) -> DataFrame:
    """Run checks passed as a dictionary or list: report, then raise when one failed."""
    results = _dictionary_results(spark, tables_dir, checks)
    report = quality.report_frame(spark, results)
    quality.gate(results, report)
    return report


def load_check_specs(spark: SparkSession, tables_dir: str) -> list[quality.CheckSpec]:
    """The rows of the ``dq_checks`` configuration table (small, bounded) as specs."""
    return quality.specs_from_rows(read_table(spark, tables_dir, "dq_checks").collect())


def dq_checks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per configured check, every check evaluated before judging."""
    results = quality.evaluate_checks(load_check_specs(spark, tables_dir),
                                      _resolver(spark, tables_dir))
    return quality.report_frame(spark, results)


def dq_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every configured check, report, then fail the run if any check failed."""
    results = quality.evaluate_checks(load_check_specs(spark, tables_dir),
                                      _resolver(spark, tables_dir))
    report = quality.report_frame(spark, results)
    quality.gate(results, report)
    return report


def dq_slice_checks(spark: SparkSession, tables_dir: str, start=dt.date(2025, 1, 1),
                    end=dt.date(2025, 1, 31)) -> DataFrame:
    """Row-count and duplicate-id verdicts for every (date, country) slice of a period."""
    return quality.slice_checks(read_table(spark, tables_dir, "huge_table"), "created_at",
                                ["country"], "id", start, end)


def slice_volume_checks(spark: SparkSession, tables_dir: str, start=dt.date(2024, 7, 1),
                        end=dt.date(2025, 6, 30)) -> DataFrame:
    """Days on which a country delivered far more or fewer rows than in the four weeks before."""
    return quality.volume_checks(read_table(spark, tables_dir, "huge_table"), "created_at", "country", start, end)


def candidate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest column sets that identify a row of each data table."""
    names = ("huge_table", "booking_data", "passenger_data", "session_src", "session_tgt")
    return keys.key_report((name, read_table(spark, tables_dir, name)) for name in names)


# Row-count metric in DuckDB SQL.
DQ_ROW_COUNT_SQL = """
SELECT count(*) AS observed FROM huge_table
WHERE created_at >= DATE '2025-01-01' AND created_at < DATE '2025-01-15' AND country = 'IN'
"""

# Duplicate metric in DuckDB SQL.
DQ_DUPLICATE_COUNT_SQL = """
SELECT count(*) AS observed FROM (
  SELECT data FROM session_tgt
  WHERE inserted_dt >= DATE '2025-01-01' AND inserted_dt < DATE '2025-02-01'
  GROUP BY data HAVING count(*) > 1) d
"""

# Duplicated (id, country) keys in DuckDB SQL.
DQ_DUPLICATE_KEYS_SQL = """
SELECT id, country, count(*) AS duplicate_count FROM huge_table
GROUP BY id, country HAVING count(*) > 1
"""

# Rows selected by each filter specification.
FILTER_SPEC_SQL = """
SELECT 's1' AS spec_id, count(*) FILTER (WHERE inserted_dt >= DATE '2025-01-01'
         AND inserted_dt < DATE '2025-02-01' AND data = 'data1') AS rows FROM session_tgt
UNION ALL SELECT 's2', count(*) FILTER (WHERE expiry > TIMESTAMPTZ '2025-06-01 00:00:00+00') FROM session_tgt
UNION ALL SELECT 's3', 0
UNION ALL SELECT 's4', count(*) FROM session_tgt
UNION ALL SELECT 's5', count(*) FILTER (WHERE inserted_dt <= DATE '2025-01-31' AND session_id >= 'f')
  FROM session_tgt
"""

# The January suite's two verdicts.
DQ_SUITE_SQL = """
WITH c1 AS (SELECT count(*) AS n FROM session_tgt
            WHERE inserted_dt >= DATE '2025-01-01' AND inserted_dt < DATE '2025-02-01' AND data = 'data1'),
c2 AS (SELECT count(*) AS n FROM (SELECT data FROM session_tgt
            WHERE inserted_dt >= DATE '2025-01-01' AND inserted_dt < DATE '2025-02-01'
            GROUP BY data HAVING count(*) > 1) d)
SELECT 1 AS check_id, 'RCountCheck' AS metric_name, n AS observed, 1.0 AS lower, NULL::DOUBLE AS upper,
       CASE WHEN n >= 1 THEN 'pass' ELSE 'fail' END AS status FROM c1
UNION ALL
SELECT 2, 'DuplicateCheck', n, 0.0, 0.0, CASE WHEN n = 0 THEN 'pass' ELSE 'fail' END FROM c2
"""

# Slice verdicts for January 2025.
DQ_SLICE_CHECKS_SQL = """
WITH per_id AS (
  SELECT created_at, country, id, count(*) AS n FROM huge_table
  WHERE created_at BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
  GROUP BY created_at, country, id),
s AS (SELECT created_at, country, sum(n)::BIGINT AS rows, count(*) FILTER (WHERE n > 1) AS dups
      FROM per_id GROUP BY created_at, country)
SELECT created_at, country, 'row_count' AS check_name, rows AS observed,
       CASE WHEN rows >= 1 THEN 'pass' ELSE 'fail' END AS status FROM s
UNION ALL
SELECT created_at, country, 'duplicate_ids', dups, CASE WHEN dups = 0 THEN 'pass' ELSE 'fail' END FROM s
"""

# Every country's daily counts, and medians over the 28 days before each day.
SLICE_VOLUME_CHECKS_SQL = """
WITH counts AS (SELECT country, created_at, count(*) AS n FROM huge_table
                WHERE created_at BETWEEN DATE '2024-07-01' AND DATE '2025-06-30' GROUP BY ALL),
spine AS (SELECT country, CAST(d AS DATE) AS created_at FROM (SELECT DISTINCT country FROM counts),
          generate_series(DATE '2024-07-01', DATE '2025-06-30', INTERVAL 1 DAY) t(d)),
filled AS (SELECT s.created_at, s.country, coalesce(n, 0) AS observed FROM spine s LEFT JOIN counts c
           ON c.created_at = s.created_at AND c.country IS NOT DISTINCT FROM s.country),
history AS (SELECT *, list(observed) OVER w AS before, median(observed) OVER w AS expected FROM filled
            WINDOW w AS (PARTITION BY country ORDER BY created_at ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
bounds AS (SELECT *, greatest(1.0, list_median(list_transform(before, lambda x: abs(x - expected)))) AS spread
           FROM history WHERE created_at >= DATE '2024-07-29')
SELECT created_at, country, observed, expected, spread, greatest(0, expected - 5 * spread) AS lower,
       expected + 5 * spread AS upper,
       CASE WHEN observed BETWEEN greatest(0, expected - 5 * spread) AND expected + 5 * spread
            THEN 'pass' ELSE 'fail' END AS status
FROM bounds
"""
