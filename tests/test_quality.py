"""Filter specifications, metrics, verdicts and the check suite."""

from __future__ import annotations

import datetime as dt

import pytest

from ridelake.functions.predicates import FilterSpecError, load_filter, spec_predicate
from ridelake.operators import quality
from ridelake.plans import quality as quality_plans

# One text column holding a, a, a, b, NULL, NULL.
DATA = [("a",), ("a",), ("a",), ("b",), (None,), (None,)]


@pytest.fixture
def table(spark):
    return spark.createDataFrame(DATA, "data string")


def _run(table, specs):
    return {r.spec.check_id: r for r in quality.evaluate_checks(specs, lambda n: table if n == "t" else None)}


def test_verdicts(table):
    results = _run(table, [
        quality.CheckSpec(1, "RCountCheck", "t", {}, lower=6, upper=6),
        quality.CheckSpec(2, "RcountCheck", "t", {"data": "z"}, lower=1, critical=True),
        quality.CheckSpec(3, "DuplicateCheck", "t", {}, key_cols=("data",), upper=0, critical=False),
        quality.CheckSpec(4, "DuplicateCheck", "t", {}, key_cols=("data",)),
        quality.CheckSpec(5, "RCountCheck", "t", {"missing": 1}, critical=False),
        quality.CheckSpec(6, "RCountCheck", "nowhere", {}, critical=False),
        quality.CheckSpec(7, "NullCheck", "t", {}, critical=False),
        quality.CheckSpec(8, "DuplicateCheck", "t", {}, critical=False),
    ])
    assert [(i, results[i].observed, results[i].status) for i in sorted(results)] == [
        (1, 6, "pass"), (2, 0, "fail"), (3, 2, "warn"), (4, 2, "pass"),
        (5, None, "error"), (6, None, "error"), (7, None, "error"), (8, None, "error")]


def test_gate_raises_after_complete_report(spark, table):
    specs = [quality.CheckSpec(1, "RCountCheck", "t", {"data": "z"}, lower=1),
             quality.CheckSpec(2, "RCountCheck", "t", {}, lower=1)]
    results = quality.evaluate_checks(specs, lambda n: table)
    report = quality.report_frame(spark, results)
    with pytest.raises(quality.QualityGateError) as err:
        quality.gate(results, report)
    assert err.value.report.count() == 2


def test_critical_check_that_cannot_run_fails_the_gate(spark, table):
    specs = [quality.CheckSpec(1, "RCountCheck", "nowhere", {})]
    results = quality.evaluate_checks(specs, lambda n: None)
    with pytest.raises(quality.QualityGateError):
        quality.gate(results, quality.report_frame(spark, results))


def test_spec_operators(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "x int")
    def count(spec):
        return df.where(spec_predicate(df, spec)).count()

    assert count({"x": {"gt": 1}}) == 2
    assert count({"x": {"gte": 1, "lt": 3}}) == 2
    assert count({"x": {"lte": 2}}) == 2
    assert count({"x": None}) == 0
    assert count({}) == 4
    assert count('{"x": 2}') == 1
    with pytest.raises(FilterSpecError):
        spec_predicate(df, {"x": {"like": 1}})
    with pytest.raises(FilterSpecError):
        spec_predicate(df, {"y": 1})


def test_load_filter_keeps_or_inside_parentheses(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 4), (5, 3)], "x int, k int")
    out = df.where(load_filter("x = 1 OR x = 2", {"k": "3"}))
    assert sorted(tuple(r) for r in out.collect()) == [(1, 3), (2, 3)]


def test_dq_checks_report_covers_every_spec(spark, sf_medium):
    report = {r.check_id: r for r in quality_plans.dq_checks_report(spark, sf_medium).collect()}
    assert len(report) == 12
    assert report[7].status == "error"   # table missing, non-critical
    assert report[11].status == "error"  # unsupported metric
    assert report[8].observed == 0 and report[8].critical is True
    assert report[9].upper is None and report[9].lower == 0.0


def test_job_raises_after_the_report_when_a_check_fails(spark, sf_small):
    never = [{"metric_name": "RCountCheck", "table_name": "session_tgt", "threshold": {"upper": 0}}]
    with pytest.raises(quality.QualityGateError):
        quality_plans.dq_dictionary_job(spark, sf_small, never)
    always = {"RCountCheck": {"tableName": "session_tgt"}}
    assert [r.status for r in quality_plans.dq_dictionary_job(spark, sf_small, always).collect()] == ["pass"]


def test_both_dictionary_shapes_give_the_same_verdicts(spark, sf_medium):
    rows = quality_plans.dq_dictionary_report(spark, sf_medium).collect()
    by_shape = {shape: [(r.observed, r.lower, r.upper, r.status) for r in rows if r["shape"] == shape]
                for shape in ("list", "keyed")}
    assert len(rows) == 4 and by_shape["list"] == by_shape["keyed"]


def test_one_bad_value_leaves_other_checks_alone(spark):
    df = spark.createDataFrame([(1, dt.date(2025, 1, 1)), (2, None)], "id int, created_at date")
    specs = quality.specs_from_dictionary([
        {"metric_name": "RCountCheck", "table_name": "t", "key_by_val": {"created_at": "2025-01-01"}},
        {"metric_name": "RCountCheck", "table_name": "t", "key_by_val": {"created_at": "not a date"},
         "criticality": False},
        {"metric_name": "RCountCheck", "table_name": "t"}])
    results = quality.evaluate_checks(specs, lambda name: df)
    assert [(r.observed, r.status) for r in results] == [(1, "pass"), (None, "error"), (2, "pass")]


def test_an_existing_table_is_found_by_any_kind_of_path(spark, sf_small):
    from ridelake.sources.tables import table_exists
    for folder in (sf_small, f"file:{sf_small}", f"file://{sf_small}"):
        assert table_exists(spark, folder, "session_tgt") and not table_exists(spark, folder, "nothing")


def test_jdbc_shard_predicates_cover_every_key():
    from ridelake.sources.jdbc import shard_predicates
    preds = shard_predicates("id", 6)
    assert len(preds) == 6
    assert preds[0] == "(MOD(id, 6) = 0 OR id IS NULL)"
    assert preds[5] == "(MOD(id, 6) = 5 OR MOD(id, 6) = -1)"
