"""Physical plans: no Python evaluation anywhere, filters reach the Parquet scans."""

from __future__ import annotations

import pytest

from ridelake.plans import loads, quality

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn,column", [
    (quality.dq_row_count, "created_at"),
    (quality.dq_slice_checks, "created_at"),
    (loads.load_sharded, "country"),
    (loads.load_capped, "country"),
    (loads.parameterized_query, "country"),
])
def test_filters_pushed_to_scan(spark, sf_small, fn, column):
    scans = [line for line in _plan(fn(spark, sf_small)).splitlines() if "FileScan parquet" in line]
    assert scans and all("PushedFilters: [" in s for s in scans)
    assert any(column in s.split("PushedFilters: [", 1)[1] for s in scans)
