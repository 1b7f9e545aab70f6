"""Every report equals its DuckDB statement of the same result, on clean and odd tables."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from ridelake.plans import history, lifecycle, loads, sessions
from ridelake.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_written_tables_equal_sql(spark, compare, data_root, folder, tmp_path):
    tables, db = os.path.join(data_root, folder), f"w_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path}/db'")
    for _ in range(2):
        lifecycle.booking_fact_job(spark, tables, f"{db}.facts", f"{db}.held", str(tmp_path / uuid.uuid4().hex))
        history.session_history_job(spark, tables, f"{db}.history", str(tmp_path / uuid.uuid4().hex))
    compare(spark.table(f"{db}.facts"), tables, lifecycle.BOOKING_FACT_SQL)
    compare(spark.table(f"{db}.history"), tables, history.SESSION_HISTORY_SQL)
    read_table(spark, tables, "session_tgt").write.saveAsTable(f"{db}.sessions")
    loaded = history.session_delta_load_job(spark, read_table(spark, tables, "session_src"), f"{db}.sessions",
                                            dt.date(2025, 7, 1), str(tmp_path / "changes"))
    compare(loaded, tables, history.SESSION_DELTA_LOAD_SQL)
