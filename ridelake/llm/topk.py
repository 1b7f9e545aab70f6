"""Exact nearest vectors by inner product: columnar branch and bound.

Vectors are packed into blocks that hold one dimension after the other. For each query the
products are summed a few dimensions at a time over all vectors of a block. After each step
a vector can gain at most the product of the lengths of what is left of it and of the query
(Cauchy-Schwarz); those that can no longer reach the best ``k`` so far are dropped, and the
next dimensions are read for the survivors only. Nothing is approximated.

A given set of queries meets all vectors block by block: every block of queries is joined
with every block of vectors on the pair's number, and the best of each pair are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 8192, 2048
DIMENSIONS_PER_STEP = 16
FIRST_LOOK = 256

BLOCK = "ids binary, width int, columns binary"
_EXACT = float(1 << 53)


def packed(vectors: DataFrame, blocks: int, scale: float) -> DataFrame:
    """Vectors with components floor(scale * x) in so many blocks, numbered by ``block``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts = [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            parts += [np.asarray(v, np.float64) for v in batch.column(1).to_pylist()]
        if not ids:
            return
        matrix = np.zeros((max(map(len, parts)), len(ids)))
        order = np.argsort(np.array(ids, np.int64), kind="stable")
        for at, row in enumerate(order):
            matrix[:len(parts[row]), at] = np.floor(scale * parts[row])
        yield pa.RecordBatch.from_arrays(
            [pa.array([np.array(ids, np.int64)[order].tobytes()], pa.binary()),
             pa.array([len(matrix)], pa.int32()), pa.array([matrix.tobytes()], pa.binary())],
            names=["ids", "width", "columns"])

    return (vectors.repartition(blocks).mapInArrow(pack, BLOCK)
            .withColumn("block", F.spark_partition_id()))


def unpacked(ids: bytes, width: int, columns: bytes) -> tuple[np.ndarray, np.ndarray]:
    names = np.frombuffer(ids, np.int64)
    return names, np.frombuffer(columns, np.float64).reshape(width, len(names))


def best(query: np.ndarray, columns: np.ndarray, left: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best columns, ties to the first; ``left[s]`` holds the
    length of what remains of each column from step ``s`` on."""
    alive = np.arange(columns.shape[1])
    limit = -np.inf
    if len(alive) > FIRST_LOOK >= k:
        limit = np.partition(query @ columns[:, :FIRST_LOOK], FIRST_LOOK - k)[FIRST_LOOK - k]
    total = np.zeros(len(alive), columns.dtype)
    for step, start in enumerate(range(0, len(query), DIMENSIONS_PER_STEP)):
        part = slice(start, start + DIMENSIONS_PER_STEP)
        total = total + query[part] @ (columns[part] if len(alive) == columns.shape[1]
                                       else columns[part][:, alive])
        rest = query[part.stop:].astype(np.float64)
        reach = np.sqrt(rest @ rest) * left[step + 1][alive] * (1 + 1e-9)
        if len(alive) > k:
            surely = (total - reach).astype(np.float64)
            limit = max(limit, np.partition(surely, len(surely) - k)[len(surely) - k])
        kept = total + reach >= limit
        alive, total = alive[kept], total[kept]
    order = np.lexsort((alive, -total))[:k]
    return alive[order], total[order]


def search_block(queries: tuple[np.ndarray, np.ndarray], vectors: tuple[np.ndarray, np.ndarray],
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, vector ids, scores) of every query's ``k`` best in a block, itself left out."""
    (names, asked), (ids, columns) = queries, vectors
    width = max(len(asked), len(columns))
    asked, columns = (np.pad(m, ((0, width - len(m)), (0, 0))) for m in (asked, columns))
    steps = range(0, width + DIMENSIONS_PER_STEP, DIMENSIONS_PER_STEP)
    left = [np.sqrt((columns[s:] ** 2).sum(axis=0)) for s in steps]
    if width * np.abs(asked).max(initial=0) * np.abs(columns).max(initial=0) >= _EXACT:
        asked, columns = (np.vectorize(int, otypes=[object])(m) for m in (asked, columns))
    for name, query in zip(names, asked.T):
        at, scores = best(query, columns, left, k + 1)
        other = ids[at] != name
        yield int(name), ids[at][other][:k], scores[other][:k]


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20, scale: float = 64.0) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` highest inner products per query.

    Both tables have vec_id and embedding. Vectors that are null or hold a null or non-finite
    component take no part; shorter vectors count as padded with 0. A query never finds its
    own id. Ties go to the smaller vec_id. Scores beyond 64 bits are cut to the largest long.
    """
    def usable(df: DataFrame) -> DataFrame:
        odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return df.select("vec_id", "embedding").filter(F.col("embedding").isNotNull() & ~odd)

    asked, held = usable(queries), usable(vectors)
    asked_blocks = max(1, -(-asked.count() // QUERIES_PER_BLOCK))
    held_blocks = max(1, -(-held.count() // VECTORS_PER_BLOCK))

    def beside(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")

    pairs = (packed(asked, asked_blocks, scale).select("*", beside(held_blocks)).alias("q")
             .join(packed(held, held_blocks, scale).select("*", beside(asked_blocks)).alias("v"),
                   (F.col("q.block") == F.col("v.other")) & (F.col("q.other") == F.col("v.block"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = list(search_block(unpacked(row["qi"], row["qw"], row["qc"]),
                                          unpacked(row["vi"], row["vw"], row["vc"]), k))
                top = (1 << 63) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]), pa.int64()),
                     pa.array(np.concatenate([f[1] for f in found]), pa.int64()),
                     pa.array([max(-top - 1, min(top, int(s))) for f in found for s in f[2]], pa.int64())],
                    names=["query_id", "vec_id", "score"])

    sides = [F.col(f"{side}.{name}").alias(side + name[0]) for side in "qv" for name in ("ids", "width", "columns")]
    found = pairs.select(*sides).mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
