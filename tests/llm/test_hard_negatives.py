"""Hard negatives on small made-up vectors, against scoring all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ridelake.llm import hard_negatives as mining

ROW = "vec_id long, label int, embedding array<double>"


def all_pairs(rows, every, positives, negatives):
    """The definition in plain loops over (id, label, vector) rows; scores are whole numbers."""
    whole = [(i, label, np.floor(256 * np.array(v))) for i, label, v in rows]
    found = []
    for i, label, v in whole:
        if i % every:
            continue
        ranked = sorted((-int(v @ w), j, other) for j, other, w in whole if j != i)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            hard = [r for r in ranked if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score]
            found += [(i, positive, rank + 1, j, -score, -s) for rank, (s, j, _) in enumerate(hard[:negatives])]
    return sorted(found)


def test_equals_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(mining, "VECTORS_PER_BLOCK", 150)
    monkeypatch.setattr(mining, "SEARCHES_PER_BLOCK", 40)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 37))
    rows = [(i, int(rng.integers(0, 4)), (centres[rng.integers(12)] + 0.4 * rng.normal(size=37)).tolist())
            for i in range(700)]
    rows += [(i, i % 3, rows[5][2]) for i in range(800, 860)] + [(900, 77, [0.0] * 37), (910, 1, [1.0])]
    odd = [(1000, None, [1.0] * 37), (1010, 1, None), (1020, 1, [float("nan")] * 37), (1030, 1, [None] * 37),
           (1040, 2, [float("inf")] * 37), rows[0], rows[0], rows[3]]
    df = spark.createDataFrame(rows + odd, ROW).selectExpr("*", "1 as block", "2 as low", "3 as score")
    got = mining.hard_negatives(df, F.col("vec_id") % 10 == 0, positives=4, negatives=3)
    padded = [(i, label, v + [0.0] * (37 - len(v))) for i, label, v in rows]
    assert sorted(tuple(r) for r in got.collect()) == all_pairs(padded, 10, 4, 3)
    assert mining.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_blocks_are_not_gathered_to_be_broadcast(spark, capsys):
    rows = spark.range(40).selectExpr("id AS vec_id", "id % 2 AS label", "array(1D * id) AS embedding")
    held = mining.packed(rows, 16, 10, 1.0)
    asked = mining.packed(rows.selectExpr("vec_id", "0L AS positive_id", "label", "-100L AS low", "1000L AS high", "embedding"), 16, 20, 1.0)
    found = mining.best_within(asked, held, True, 3)
    assert found.count() == 40 * 3
    capsys.readouterr()
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_scores_beyond_64_bits(spark):
    df = spark.createDataFrame([(0, 1, [1e30]), (1, 1, [1e30]), (2, 2, [9e29]), (3, 2, [-1.0])], ROW)
    row, = mining.hard_negatives(df, F.col("vec_id") == 0).collect()
    assert tuple(row) == (0, 1, 1, 2, (1 << 63) - 1, (1 << 63) - 1)


def test_segments_bound_scores():
    rng = np.random.default_rng(3)
    a, b = np.floor(rng.normal(size=(2, 48, 300)) * 100)
    one, other = mining.summaries(a), mining.summaries(b)
    exact, row = (a * b).sum(axis=0), 0
    for count in mining.SEGMENTS:
        middle = (one[row:row + count] * other[row:row + count]).sum(axis=0)
        spread = (one[row + count:row + 2 * count] * other[row + count:row + 2 * count]).sum(axis=0)
        assert (abs(exact - middle) <= spread + 1e-6).all()
        row += 2 * count
