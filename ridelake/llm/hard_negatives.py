"""Hard negatives by summaries of vector segments.

For an anchor and each of its nearest vectors of the same label, the positives, the hard
negatives are the vectors of other labels that score nearly as high as the positive, but no
higher. Scores are inner products.

Each vector is cut into segments, and each segment is summed up by its mean and its deviation
(the length of what is left without the mean). Over a segment of n components, the product of
two vectors is n times the product of their means, give or take the product of their
deviations. The sums of these are bounds on the score: what cannot reach the wanted range of
scores, or surely lies above it, is dropped; the others are looked at again in shorter
segments, and only what is left is scored exactly. Nothing is approximated.

Vectors are packed into blocks of bounded size, with their summaries. Every block of searches
meets every block of vectors, once for the positives and once for the negatives, and only the
best of each meeting are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.tables import saved

VECTORS_PER_BLOCK, SEARCHES_PER_BLOCK = 8192, 8192
SEGMENTS = (4, 16)  # of a vector, from the first look to the last before exact scores
SEARCHES_AT_ONCE = 256

_EXACT = float(1 << 53)
_LONG = (1 << 63) - 1

SEARCH = ("anchor_id", "positive_id", "label", "low", "high")


def components(column: pa.Array, width: int, scale: float) -> np.ndarray:
    """floor(scale * x) of every component, one vector per column; short vectors end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * matrix).T


def summaries(vectors: np.ndarray) -> np.ndarray:
    """Means, scaled so that their products add up to scores, and deviations of all segments.

    Rows are the means and then the deviations of one number of segments after the other.
    """
    found = []
    for count in SEGMENTS:
        cut = vectors.reshape(count, -1, vectors.shape[1])
        mean = cut.mean(axis=1)
        found += [mean * np.sqrt(cut.shape[1]), np.sqrt(((cut - mean[:, None]) ** 2).sum(axis=1))]
    return np.concatenate(found)


def packed(rows: DataFrame, width: int, per_block: int, scale: float) -> DataFrame:
    """Blocks of rows that have long columns and, last, an embedding."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, vectors = [], []
        for batch in batches:
            numbers.append(np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns[:-1]], np.int64))
            vectors.append(components(batch.columns[-1], width, scale))
        if sum(v.shape[1] for v in vectors):
            matrix = np.concatenate(vectors, axis=1)
            parts = [np.concatenate(numbers, axis=1), matrix, summaries(matrix)]
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts],
                                             names=["numbers", "vectors", "segments"])

    blocks = max(1, -(-rows.count() // per_block))
    return saved(rows.repartition(blocks).mapInArrow(pack, "numbers binary, vectors binary, segments binary")
                 .withColumn("block", F.spark_partition_id()).withColumn("blocks", F.lit(blocks)), "vectors")


def unpacked(numbers: bytes, vectors: bytes, segments: bytes, fields: int) -> tuple[np.ndarray, ...]:
    held = np.frombuffer(numbers, np.int64).reshape(fields, -1)
    return held, *(np.frombuffer(b, np.float64).reshape(-1, held.shape[1]) for b in (vectors, segments))


def scores(asked: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, in Python's own numbers where others would round."""
    if len(asked) * np.abs(asked).max(initial=0) * np.abs(vectors).max(initial=0) < _EXACT:
        return (asked.T @ vectors).astype(np.int64)
    if not vectors.size:
        return np.empty((asked.shape[1], 0), np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(asked.T) @ whole(vectors), -_LONG - 1, _LONG).astype(np.int64)


def search_block(searches: tuple[np.ndarray, ...], held: tuple[np.ndarray, ...], same_label: bool,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(search, places, scores) of the ``k`` best vectors of a block for every search.

    Many searches look at the block together, and each finer look only at the vectors that may
    still serve one of them.
    """
    (anchor, _, label, low, high), asked, asked_segments = searches
    (ids, labels), vectors, segments = held
    # An end at the last long is open: larger scores count as it.
    bottom = np.where(low <= -_LONG, -np.inf, low)
    top = np.where(high == _LONG, np.inf, high)
    # Scores are whole numbers, so half of one covers the rounding of bounds.
    lengths = np.sqrt((asked ** 2).sum(axis=0)) * np.sqrt((vectors ** 2).sum(axis=0).max(initial=0))
    slack = 0.5 + 1e-12 * lengths
    for start in range(0, len(anchor), SEARCHES_AT_ONCE):
        part = slice(start, start + SEARCHES_AT_ONCE)
        left, least, most = np.arange(len(ids)), bottom[part, None], top[part, None]
        alive = ((labels == label[part, None]) == same_label) & (ids != anchor[part, None])
        row = 0
        for count in SEGMENTS:
            means, rest = slice(row, row + count), slice(row + count, row + 2 * count)
            middle = asked_segments[means, part].T @ segments[means][:, left]
            spread = asked_segments[rest, part].T @ segments[rest][:, left] + slack[part, None]
            row += 2 * count
            if len(left) > k:
                # Nothing below the k-th best of what is surely within the ends is wanted.
                sure = np.where(alive & (middle + spread <= most), middle - spread, -np.inf)
                least = np.maximum(least, np.partition(sure, len(left) - k, axis=1)[:, len(left) - k, None])
            alive &= (middle + spread >= least) & (middle - spread <= most)
            serves = alive.any(axis=0)
            left, alive = left[serves], alive[:, serves]
        kept = vectors[:, left]
        exact = scores(asked[:, part], kept)
        for i in range(len(alive)):
            at = np.flatnonzero(alive[i])
            found = exact[i, at]
            fits = (found >= low[start + i]) & (found <= high[start + i])
            at, found = left[at[fits]], found[fits]
            best = np.lexsort((ids[at], -found))[:k]
            yield start + i, at[best], found[best]


def best_within(searches: DataFrame, vectors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """(anchor_id, positive_id, rank, vec_id, score): the ``k`` best vectors of every search.

    Both are packed. A search wants scores from ``low`` to ``high`` of vectors with its own
    label, or of those with another one.
    """
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                asked = unpacked(row["a"], row["b"], row["c"], len(SEARCH))
                held = unpacked(row["x"], row["y"], row["z"], 2)
                found = list(search_block(asked, held, same_label, k))
                by = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
                at = np.concatenate([f[1] for f in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked[0][0][by]), pa.array(asked[0][1][by]), pa.array(held[0][0][at]),
                     pa.array(np.concatenate([f[2] for f in found]))],
                    names=["anchor_id", "positive_id", "vec_id", "score"])

    def beside(packs: DataFrame, other: DataFrame, names: str) -> DataFrame:
        """A copy of every block for each block of the other side."""
        blocks = other.agg(F.coalesce(F.max("blocks"), F.lit(1))).first()[0]
        return packs.select(*[F.col(c).alias(n) for c, n in zip(("numbers", "vectors", "segments", "block"), names)],
                            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))

    # Merged, as a broadcast would gather all copies of one side's blocks on the driver.
    pairs = beside(searches, vectors, "abcd").alias("s").hint("merge").join(
        beside(vectors, searches, "xyzw").alias("v"),
        (F.col("s.d") == F.col("v.other")) & (F.col("s.other") == F.col("v.w")))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.select(*"abcxyz").mapInArrow(meet, "anchor_id long, positive_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   percent: int = 80, scale: float = 256.0) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and embedding, and ``is_anchor`` is a condition on these;
    other columns are not read. Rows without a
    label, or whose embedding is null or holds a null or non-finite component, take no part.
    A component counts as floor(scale * x), and shorter vectors as padded with 0. An anchor's
    positives are the best other rows of its label, and each one's negatives the best rows of
    other labels that score at least ``percent`` of the positive and no more than it. Ties go
    to the smaller vec_id. Of several rows with one vec_id only the smallest, by label and
    embedding, counts. Scores beyond 64 bits are cut to the nearest long. Anchors without
    positives have no rows, and neither has an empty table.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (vectors.filter(F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~odd)
              .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
              .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("row"))
              .select("vec_id", "row.*"))
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = -(-longest // SEGMENTS[-1]) * SEGMENTS[-1]
    held = packed(usable, width, VECTORS_PER_BLOCK, scale)
    anchors = usable.filter(is_anchor).withColumnRenamed("vec_id", "anchor_id")

    def search(rows: DataFrame, positive: Column, low: Column, high: Column) -> DataFrame:
        wanted = {"positive_id": positive, "low": low, "high": high}
        return packed(rows.withColumns({n: c.cast("long") for n, c in wanted.items()}).select(*SEARCH, "embedding"),
                      width, SEARCHES_PER_BLOCK, scale)

    near = saved(best_within(search(anchors, F.lit(0), F.lit(-_LONG), F.lit(_LONG)), held, True, positives)
                 .select("anchor_id", F.col("vec_id").alias("found_id"), "score"), "positives")
    score = F.col("score").cast("decimal(38,0)")
    least = F.ceil(score * percent / 100)
    hard = best_within(search(anchors.join(near, "anchor_id"), F.col("found_id"), least, F.col("score")),
                       held, False, negatives)
    return hard.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(
        near.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")),
        ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
