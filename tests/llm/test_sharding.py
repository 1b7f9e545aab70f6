"""Sharding on small made-up rows."""

from __future__ import annotations

import collections

import numpy as np
import pytest

from ridelake.llm import sharding


def shards_of(df, shards):
    """Every row by shard; slots of each shard are checked to be gapless."""
    found = collections.defaultdict(list)
    for r in df.collect():
        found[r["shard"]].append(r)
    assert all(0 <= s < shards for s in found)
    for rows in found.values():
        assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    return found


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "x" * int(n) + str(i)) for i, n in enumerate(rng.integers(0, 400, 3000))]
    rows += [(i, "the same" * 10) for i in range(5000, 5060)] + [(i, "a hot text" * 20) for i in range(6000, 7500)]
    rows += [(8000, None), (8001, ""), (8002, "é" * 10_000), (8003, "twice"), (8003, "twice")]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'old' as shard", "1 as key", "2 as range", "3 as size").repartition(5)


def test_shards_are_even_whole_and_repeatable(docs):
    rows = docs.collect()
    result = sharding.into_shards(docs, 6)
    found = shards_of(result, 6)
    assert sorted((r["doc_id"], r["text"] or "") for own in found.values() for r in own) == sorted(
        (r["doc_id"], r["text"] or "") for r in rows)
    sizes = [sum(len((r["text"] or "").encode()) + 8 for r in own) for own in found.values()]
    assert len(sizes) == 6 and max(sizes) <= 1.02 * min(sizes)
    # A text that fills more than a shard is spread; copies of any other text stay together.
    where = collections.defaultdict(set)
    for shard, own in found.items():
        for r in own:
            where[r["text"] or ""].add(shard)
    assert [t[:10] for t, s in where.items() if len(s) > 1] == ["a hot text"]
    again = sharding.into_shards(docs.repartition(3), 6)
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in again.collect()} == {
        (r["doc_id"], r["shard"], r["slot"]) for own in found.values() for r in own}


def test_poor_samples_are_mended(docs, monkeypatch):
    monkeypatch.setattr(sharding, "SAMPLES_PER_RANGE", 0.1)
    sizes = [sum(r["size"] for r in own) for own in shards_of(
        sharding.into_shards(docs, 6).withColumn("size", sharding.record_size("text")), 6).values()]
    assert max(sizes) <= 1.1 * min(sizes)


def test_shards_of_few_records(spark, docs):
    few = spark.createDataFrame([(1, "a"), (2, None), (3, "b" * 999)], "doc_id long, text string")
    found = shards_of(sharding.into_shards(few, 4), 4)
    assert sorted(r["doc_id"] for own in found.values() for r in own) == [1, 2, 3] and len(found) == 3
    empty = sharding.into_shards(docs.limit(0), 4)
    assert empty.count() == 0 and empty.columns == ["doc_id", "text", "key", "range", "size", "shard", "slot"]


def test_written_shards_are_read_back(spark, docs, tmp_path):
    sharding.write_shards(sharding.into_shards(docs, 6), str(tmp_path / "out"))
    assert len(shards_of(spark.read.parquet(str(tmp_path / "out")), 6)) == 6
