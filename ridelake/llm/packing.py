"""Packing documents into fixed-length training sequences by best fit over lengths.

The plan is made from a histogram, not from documents: how many pieces there are of each
length up to the capacity. Best fit, longest first, then works on counts: all sequences with
the same free room are one entry, and one step places as many equal pieces as fit. The plan
says, for ranks within a length, which sequences and offsets they take. Its size depends on
the capacity only, so it is made on the driver and broadcast.

Pieces then find their places by joining on their rank within their length. Ranks are
counted in hash ranges that are added up afterwards, so a length that most pieces share is
not ordered in one task.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.tables import saved
from ridelake.llm.tokens import token_ids

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN = "length long, first_rank long, count long, first_sequence long, offset long"
ROWS_PER_RANGE = 100_000


def pieces(docs: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 2,
           keep_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those above the capacity.

    All pieces of a cut document but the first are full. A null text counts as empty and
    gives one piece holding ``end_id``. With ``keep_ids`` the ids come along.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(token_ids(text or "", ranks_path), np.uint32(end_id)).astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    part = ids[start:end]
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(part.tobytes()),
                                 *([part.astype("int32")] if keep_ids else [])))
                    start = end
            columns = list(zip(*rows)) or [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [
        pa.list_(pa.int32())] * keep_ids
    schema = PIECES + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``histogram[length]`` pieces of each length, as rows of ``PLAN``.

    ``room`` maps free room to the runs of consecutive sequences that have it.
    """
    plan = []
    room: dict[int, list[tuple[int, int]]] = {}
    free: list[int] = []  # the keys of room, sorted
    sequences = 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect.bisect_left(free, length)
            if at < len(free):  # the tightest sequences that still have room
                space = free[at]
                first, count = room[space].pop()
                if not room[space]:
                    del room[space], free[at]
            else:
                space, first, count = capacity, sequences, -(-left // (capacity // length))
                sequences += count
            each = min(space // length, left)  # equal pieces go on filling the same sequence
            filled = min(count, left // each)
            for i in range(each):
                plan.append((length, rank, filled, first, capacity - space + i * length))
                rank += filled
            left -= each * filled
            for rest, run in ((space - each * length, (first, filled)),
                              (space, (first + filled, count - filled))):
                if rest and run[1]:
                    if rest not in room:
                        room[rest] = []
                        bisect.insort(free, rest)
                    room[rest].append(run)
    return plan


def ranked(cut: DataFrame, total: int) -> DataFrame:
    """Add ``rank``, from 0 within each length, counted in hash ranges."""
    ranges = max(256, total // ROWS_PER_RANGE)
    rows = cut.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(ranges)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("length", "part").count()
               .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0))
                       .alias("before")))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    return (rows.withColumn("within", within).join(offsets, ["length", "part"])
            .withColumn("rank", F.col("before") + F.col("within") - 1)
            .drop("part", "within", "before"))


def pack(docs: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 2,
         keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``.

    ``docs`` needs doc_id and text; other columns are not read. Repeated rows are packed as
    often as they occur. Sequences are filled from offset 0 without gaps. An empty table
    gives an empty table.
    """
    cut = saved(pieces(docs, ranks_path, capacity, end_id, keep_ids), "pieces")
    histogram = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    plan = docs.sparkSession.createDataFrame(best_fit(histogram, capacity), PLAN)
    place = ((F.col("c.length") == F.col("p.length")) & (F.col("rank") >= F.col("first_rank"))
             & (F.col("rank") < F.col("first_rank") + F.col("count")))
    return (ranked(cut, sum(histogram.values())).alias("c")
            .join(F.broadcast(plan).alias("p"), place)
            .select(*[F.col(f"c.{name}") for name in cut.columns],
                    (F.col("first_sequence") + F.col("rank") - F.col("first_rank"))
                    .alias("sequence_id"), "offset"))
