"""What a table said, read from repeated loads of the same ids.

Every load of an id repeats its content, changed or not. A version is an unbroken run of loads
with the same content; it holds from its first load to the first load of the next version. An
id has at most one load per day, so its loads are few however often rows were repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.hygiene import latest_load_per_id


def load_history(loads: DataFrame, id_col: str = "id", load_col: str = "inserted_dt") -> DataFrame:
    """Each id's versions: its content, ``valid_from``, ``valid_to`` (excluded) and ``loads``.

    A NULL load date lies before every date, and leaves ``valid_from`` open. ``valid_to`` is
    NULL for the latest version. Should an id have several contents on one day, the largest
    counts.
    """
    content = [c for c in loads.columns if c not in (id_col, load_col)]
    daily = loads.groupBy(id_col, load_col).agg(F.max(F.struct(*content)).alias("content"))
    in_order = Window.partitionBy(id_col).orderBy(F.asc_nulls_first(load_col))
    numbered = (daily.withColumns({"number": F.row_number().over(in_order), "before": F.lag("content").over(in_order),
                                   "all_loads": F.count(F.lit(1)).over(Window.partitionBy(id_col))})
                .where((F.col("number") == 1) | ~F.col("content").eqNullSafe(F.col("before"))))
    following = F.coalesce(F.lead("number").over(in_order), F.col("all_loads") + 1)
    return numbered.select(
        id_col, *[F.col("content")[c].alias(c) for c in content], F.col(load_col).alias("valid_from"),
        F.lead(load_col).over(in_order).alias("valid_to"), (following - F.col("number")).cast("long").alias("loads"))


def state_on(history: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """What the table said about every id on each of the given days, as ``day`` and the content.

    Ids not loaded by then have no row.
    """
    wanted = F.array(*[F.lit(d) for d in days]).cast("array<date>")
    holds = F.filter(wanted, lambda d: F.coalesce(F.col("valid_from") <= d, F.lit(True))
                     & F.coalesce(d < F.col("valid_to"), F.lit(True)))
    return history.select(F.explode(holds).alias("day"), *history.columns).drop("valid_from", "valid_to", "loads")


def changes_since_load(source: DataFrame, target: DataFrame, run_date: dt.date, id_col: str = "id",
                       load_col: str = "inserted_dt") -> DataFrame:
    """The rows of ``source`` to append to ``target``: ids it lacks and ids whose content changed.

    ``source`` is compared with each id's latest load. Adds the load date and a ``reason``,
    ``new`` or ``changed``. Appending the result makes a second comparison empty, unless the
    target has loads dated on or after ``run_date``.
    """
    content = [c for c in source.columns if c != id_col]
    now = source.groupBy(id_col).agg(F.max(F.struct(*content)).alias("now"))
    held = latest_load_per_id(target, id_col, load_col).select(
        F.col(id_col).alias("held_id"), F.struct(*content).alias("held"))
    reason = F.when(F.col("held_id").isNull(), F.lit("new")).when(~F.col("now").eqNullSafe(F.col("held")), F.lit("changed"))
    return (now.join(held, F.col(id_col) == F.col("held_id"), "left").withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select(id_col, "now.*", F.lit(run_date).alias(load_col), "reason"))
