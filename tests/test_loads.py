"""Table loads: alignment, steps, shards and caps, generated keys, ordered appends, stats."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from ridelake.operators import loads


@pytest.fixture
def db(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/db'")
    return name


def test_append_aligns_by_name_and_drops_extra(spark, db):
    spark.sql(f"CREATE TABLE {db}.t (a INT, b STRING) USING parquet")
    src = spark.createDataFrame([("x", 9, 1)], "b string, extra int, a int")
    assert loads.append(spark, src, f"{db}.t") == 1
    assert [tuple(r) for r in spark.table(f"{db}.t").collect()] == [(1, "x")]


def test_append_refuses_missing_columns_and_targets(spark, db):
    spark.sql(f"CREATE TABLE {db}.t (a INT, b STRING) USING parquet")
    with pytest.raises(loads.LoadError):
        loads.append(spark, spark.createDataFrame([(1,)], "a int"), f"{db}.t")
    with pytest.raises(loads.LoadError):
        loads.append(spark, spark.createDataFrame([(1,)], "a int"), f"{db}.missing")
    assert spark.table(f"{db}.t").count() == 0


def test_steps_stop_at_first_failure(spark, db):
    spark.sql(f"CREATE TABLE {db}.t (a INT) USING parquet")
    spark.createDataFrame([(1,), (2,)], "a int").createOrReplaceTempView("src_rows")
    steps = [loads.LoadStep(target=f"{db}.t", source="src_rows"),
             loads.LoadStep(target=f"{db}.t", source_query="select no_such_column from src_rows"),
             loads.LoadStep(target=f"{db}.t", source="src_rows")]
    with pytest.raises(loads.LoadStepError) as err:
        loads.run_steps(spark, steps)
    assert err.value.step == 2 and err.value.completed == [(1, f"{db}.t", 2)]
    assert spark.table(f"{db}.t").count() == 2
    with pytest.raises(loads.LoadError):
        loads.run_steps(spark, [])


def test_later_steps_see_earlier_writes(spark, db):
    spark.sql(f"CREATE TABLE {db}.t (a INT) USING parquet")
    spark.createDataFrame([(1,), (60,), (70,)], "a int").createOrReplaceTempView("src_rows")
    done = loads.run_steps(spark, [loads.LoadStep(target=f"{db}.t", source="src_rows"),
                                   loads.LoadStep(target=f"{db}.t", source=f"{db}.t", custom_filter="a > 50")])
    assert [d[2] for d in done] == [3, 2]
    assert spark.table(f"{db}.t").count() == 5


def test_shards(spark):
    df = spark.createDataFrame([(-7,), (0,), (5,), (6,), (None,)], "id bigint")
    got = [r.s for r in df.select(loads.shard_of(F.col("id"), 6).alias("s")).collect()]
    assert got == [5, 0, 5, 0, 0]


def test_lowest_per_group_matches_sorting(spark):
    rows = [(g, i if i % 7 else None, float(i % 3)) for g in ("x", "y", "z") for i in range(300)]
    rows += [("x", 3, 0.0)] * 5  # repeated rows are separate rows
    df = spark.createDataFrame(rows, "g string, id bigint, amount double")
    caps = {"x": 40, "y": 7}
    cap = F.when(F.col("g") == "x", 40).when(F.col("g") == "y", 7).otherwise(0)
    got = loads.lowest_per_group(df, ["g"], ["id", "amount"], cap, 40, salts=4)
    def key(r):
        return (r[1] is None, r[1] or 0, r[2])
    for g, n in caps.items():
        want = sorted([r for r in rows if r[0] == g], key=key)[:n]
        have = sorted([tuple(r) for r in got.where(F.col("g") == g).collect()], key=key)
        assert have == want
    assert got.where(F.col("g") == "z").count() == 0


def test_generated_keys_and_not_null_rule(spark, db):
    table = f"{db}.example_table"
    loads.ensure_key_table(spark, table)
    spark.range(1, 11).select("id", F.concat(F.lit("seed_"), F.col("id").cast("string")).alias("name"),
                              F.current_timestamp().alias("created_at")).write.insertInto(table)
    names = spark.createDataFrame([(f"n{i}",) for i in range(25)], "name string").repartition(4)
    clock = dt.datetime(2025, 3, 10, 12, tzinfo=dt.timezone.utc)
    assert loads.append_with_generated_keys(spark, names, table, clock=clock) == 25
    ids = sorted(r.id for r in spark.table(table).collect())
    assert ids == list(range(1, 36))
    with pytest.raises(loads.LoadError):
        loads.append_with_generated_keys(spark, spark.createDataFrame([("a",), (None,)], "name string"), table)
    assert spark.table(table).count() == 35


def test_ordered_append_leaves_default(spark, db):
    spark.sql(f"CREATE TABLE {db}.t (id BIGINT, s STRING, d DATE DEFAULT DATE'2025-01-01') USING parquet")
    src = spark.createDataFrame([(1, "b"), (2, None), (3, "a")], "id bigint, s string")
    assert loads.append_ordered(spark, src, f"{db}.t", ["id", "s"], [F.col("s").desc_nulls_first()]) == 3
    assert sorted((r.id, r.d) for r in spark.table(f"{db}.t").collect()) == [
        (1, dt.date(2025, 1, 1)), (2, dt.date(2025, 1, 1)), (3, dt.date(2025, 1, 1))]


def test_table_profile(spark, db):
    df = spark.createDataFrame([(1, "b"), (None, "B"), (3, None), (3, "b")], "x int, s string")
    df.write.saveAsTable(f"{db}.p")
    prof = {r.column_name: r for r in loads.analyze_table(spark, f"{db}.p").collect()}
    assert (prof["x"].rows, prof["x"].nulls, prof["x"].distinct_values, prof["x"].min_value,
            prof["x"].max_value) == (4, 1, 2, "1", "3")
    assert (prof["s"].distinct_values, prof["s"].min_value, prof["s"].max_value) == (2, "B", "b")
