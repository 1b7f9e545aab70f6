"""The backfill job: carry out re-run and delete requests on per-pipeline tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import backfill
from ridelake.operators.windows import country_selected


def requested_dates(row) -> list[dt.date]:
    """Dates of one request: listed dates plus the inclusive range, de-duplicated, ascending."""
    return sorted(row["dates"] or [])


def backfill_rerun(spark: SparkSession, requests: DataFrame, params: DataFrame,
                   source: DataFrame, tables: Mapping[str, str],
                   date_col: str = "created_at", country_col: str = "country") -> DataFrame:
    """Run every request in ``request_id`` order against the pipelines' date-partitioned tables.

    A re-run request replaces, for each requested date, the pipeline table's
    slice with the source rows of that date in the pipeline's countries (all
    countries when its list is NULL). A delete-only request empties those
    slices. Pipelines without configuration are skipped; dates not requested
    are never touched, and running the job twice gives the same tables.

    Requests and pipeline settings are configuration (a handful of rows) and
    are read on the driver; the rows themselves move only inside Spark.
    """
    countries = {r["pipeline_name"]: r["cc_list"] for r in params.select("pipeline_name", "cc_list").collect()}
    todo = backfill.request_dates(requests).orderBy("request_id").collect()
    for request in todo:
        dates = requested_dates(request)
        if not dates:
            continue
        for pipeline in request["dags_to_run"] or []:
            if pipeline not in countries or pipeline not in tables:
                continue
            table = tables[pipeline]
            if request["only_delete_dagrun"]:
                backfill.clear_date_slices(spark, table, date_col, dates)
                continue
            cc = countries[pipeline]
            cc_col = F.lit(None).cast("array<string>") if cc is None else F.array(*[F.lit(c) for c in cc])
            rows = source.where(country_selected(cc_col, F.col(country_col)))
            backfill.replace_date_slices(spark, table, rows, date_col, dates)
    frames = [spark.table(t).select(F.lit(p).alias("pipeline_name"), *source.columns)
              for p, t in tables.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
