"""Shards of nearly equal size by sampled splitters.

Records are ordered by a hash of their text, so equal texts lie side by side. A sample whose
chances grow with a record's size gives the quantiles at which that order is cut into ranges,
``RANGES_PER_SHARD`` times as many as there are shards. The ranges are then measured, and
those that hold far more than their share are sampled and cut again. Whole ranges are dealt
to the shards, the largest first, each to the shard that has least.

Equal texts stay in one shard. Only where that would leave the shards unequal, as with a text
that fills more than one shard, its ranges are dealt one by one.

The driver sees a sample of bounded size and one row per range. Records move once, to the
task of their range, where they are numbered.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.tables import saved

RANGES_PER_SHARD = 128
SAMPLES_PER_RANGE = 32
OVERFULL = 2.0  # times its share that a range may hold

_FIRST = np.iinfo(np.int64).min


def record_size(text: Column | str) -> Column:
    """Bytes of a text as UTF-8 and 8 for the record itself; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def place(cuts: np.ndarray, keys: np.ndarray, ties: np.ndarray) -> np.ndarray:
    """The number of (key, tie) cuts, given in order, that lie at or before each record."""
    found = np.searchsorted(cuts[:, 0], keys, "left")
    last = np.searchsorted(cuts[:, 0], keys, "right")
    for at in np.unique(found[last > found]):
        own = (found == at) & (last > at)
        end = last[own][0]
        found[own] = at + np.searchsorted(cuts[at:end, 1], ties[own], "right")
    return found


def whole_texts(cuts: np.ndarray) -> np.ndarray:
    """Move a lone cut within copies of a text before them; fence off texts with several cuts."""
    keys, count = np.unique(cuts[:, 0], return_counts=True)
    starts = np.stack([keys, np.full(len(keys), _FIRST)], 1)
    many = keys[(count > 1) & (keys < np.iinfo(np.int64).max)]
    ends = np.stack([many + 1, np.full(len(many), _FIRST)], 1)
    return np.unique(np.concatenate([starts, ends, cuts[np.isin(cuts[:, 0], many)]]), axis=0)


def deal(sizes: np.ndarray, texts: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every range. Ranges of one text, named in ``texts``, stay together unless
    shards would differ by more than a range or two; 0 marks ranges of several texts."""
    names, text, count = np.unique(texts, return_inverse=True, return_counts=True)
    whole = {t: np.flatnonzero(text == t) for t in np.flatnonzero((names != 0) & (count > 1))}
    limit = max(sizes.sum() / shards * (1 + 1 / RANGES_PER_SHARD), sizes.max())
    while True:
        single = np.setdiff1d(np.arange(len(sizes)), np.concatenate([*whole.values(), np.empty(0, int)]))
        units = sorted([*whole.values(), *single[:, None]], key=lambda u: -sizes[u].sum())
        loads, shard = [(0, s) for s in range(shards)], np.zeros(len(sizes), np.int64)
        for unit in units:
            load, least = loads[0]
            shard[unit] = least
            heapq.heapreplace(loads, (load + int(sizes[unit].sum()), least))
        if not whole or max(loads)[0] <= limit:
            return shard
        del whole[max(whole, key=lambda t: sizes[whole[t]].sum())]


def _sample(keys: DataFrame, share: Column, wanted: int, turn: int) -> pd.DataFrame:
    """(key, tie, weight) rows in order, about ``wanted`` of them, drawn by their share."""
    draw = F.pmod(F.xxhash64(F.lit(turn), "key", "tie"), F.lit(1 << 30)) / float(1 << 30)
    chance = F.least(F.lit(1.0), share * wanted)
    rows = keys.filter(draw < chance).select("key", "tie", (share / chance).alias("weight")).toPandas()
    return rows.sort_values(["key", "tie"])


def _quantiles(rows: pd.DataFrame, each: float) -> np.ndarray:
    """The sampled records at which another ``each`` of the weight begins."""
    step = np.floor(np.cumsum(rows["weight"].to_numpy()) / each)
    return rows[["key", "tie"]].to_numpy(np.int64).reshape(-1, 2)[np.diff(step, prepend=0) > 0]


def _numbered(keys: DataFrame, cuts: np.ndarray) -> DataFrame:
    @F.pandas_udf("long")
    def number(key: pd.Series, tie: pd.Series) -> pd.Series:
        return pd.Series(place(cuts, key.to_numpy(np.int64), tie.to_numpy(np.int64)))

    return keys.withColumn("range", number("key", "tie"))


def into_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All records with their ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    The shards' sizes, as ``record_size`` measures them, are nearly equal, as far as single
    records allow. Null and empty texts are equal texts. Repeated rows are kept, each in a
    slot of its own. Columns of ``docs`` named shard or slot are replaced; an empty table
    gives an empty table.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key, tie = F.xxhash64(text), F.xxhash64(F.lit(1), F.col(id_col))
    docs = docs.drop("shard", "slot")
    keys = saved(docs.select(key.alias("key"), tie.alias("tie"), record_size(text).alias("size")), "keys")
    total, rows = keys.agg(F.sum("size"), F.count("key")).first()
    if not rows:
        return docs.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})

    # Half of a record's share is by size and half by number, so no range has too many rows.
    share = F.col("size") / (2.0 * total) + 1 / (2.0 * rows)
    each = 1 / (shards * RANGES_PER_SHARD)
    drawn = _quantiles(_sample(keys, share, int(SAMPLES_PER_RANGE / each), 0), each)
    turn, known = 0, -1
    while len(drawn) > known:
        turn, known = turn + 1, len(drawn)
        cuts = whole_texts(drawn)
        ranged = _numbered(keys, cuts)
        measured = ranged.groupBy("range").agg(
            F.sum("size").alias("size"), F.count("key").alias("rows"), F.min("key").alias("low"),
            F.max("key").alias("high"), (F.sum(share) - F.max(share)).alias("share")).toPandas().sort_values("range")
        over = measured[measured["share"] > OVERFULL * each]
        if len(over):
            again = _sample(ranged.filter(F.col("range").isin(over["range"].tolist())), share,
                            int(4 * SAMPLES_PER_RANGE / each), turn)
            drawn = np.unique(np.concatenate([drawn, _quantiles(again, each / 2)]), axis=0)

    one_text = np.where(measured["low"] == measured["high"], measured["low"], 0)
    measured["shard"] = deal(measured["size"].to_numpy(), one_text, shards)
    measured["before"] = measured.groupby("shard")["rows"].cumsum() - measured["rows"]
    plan = docs.sparkSession.createDataFrame(
        measured[["range", "shard", "before"]], "range long, shard int, before long")
    order = Window.partitionBy("range").orderBy("key", "tie")
    ranged = _numbered(docs.select(F.struct("*").alias("doc"), key.alias("key"), tie.alias("tie")), cuts)
    return (ranged.withColumn("place", F.row_number().over(order) - 1).join(F.broadcast(plan), "range")
            .select("doc.*", "shard", (F.col("before") + F.col("place")).alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``into_shards`` rows as one folder per shard, each file in the order of slots."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
