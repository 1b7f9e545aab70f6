"""Exact near-duplicate join on word shingles by parity sketches.

A document is the set of its distinct five-word shingles. Two documents are linked when
``100 * shared >= 75 * all`` of their shingles.

**Sketches.** Shingles are dealt by hash to the blocks of a sketch, and each block holds the
exclusive or of its shingles' hashes. A shingle that only one of two documents has changes
one block, so the number of blocks in which two sketches differ is at most the number of
shingles in which the sets differ. Linked sets of sizes m and n differ in at most
``(m + n) / 7`` shingles.

**Pigeonhole join.** Sizes are put in bands, each with its own number of blocks; a document
near the lower end of a band is also in the band below, so linked documents always share
one. A document writes its first blocks, as many as can differ and ``surplus`` more. Linked
documents then have at least ``surplus`` equal written blocks. Documents are joined on equal
blocks; blocks travel packed, many to a row.

**Crowds.** When few documents share a block, all of their pairs are counted, and a pair
with at least half of the surplus is verified. Blocks shared by many documents (boilerplate,
large families of copies) are set aside. A link that misses its count above must have the
other half of the surplus in such blocks, so only documents with that many are looked at
further. They are compared with the block's first document, which joins most of a family of
copies.

If a block still holds several components, its documents are joined once more, on all of their
blocks and the rarest first. A document of m shingles differs from any it is linked to in at
most m / 3 blocks, so the rarest block that two linked documents share is among the first
m / 3 + 1 of each, and only these are joined. Documents that have a passage in common but are
otherwise different meet a few others each on blocks of their own, however many they are. Only
where a document consists of common passages almost wholly do its first blocks belong to
crowds; there, those outside a block's main component are compared with the others.

Equal sets are one class from the start. Before whole sets are fetched, a pair must pass a
small sketch of one bit per block that travels with each document: the sizes must fit, and
no more bits may differ than linked sets allow. What remains is verified on whole shingle
sets, so nothing is approximated beyond the equality of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.components import connected_components
from ridelake.llm.tables import only, saved
from ridelake.llm.words import byte_values, mixed, text_chunks, word_hashes

WORDS = 5
CROWD = 8  # documents that may share a block with all of their pairs counted
KEYS_PER_GROUP = 250_000
KEYS_PER_SEND = 250_000
BAND_BITS = np.uint64(63)
SKETCH_BITS = 1024

_VALUES = byte_values(b" \t\n\v\f\r")
_FACTORS = mixed(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_OTHER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    A text of fewer than five words has them all as one shingle; an empty one has none.
    """
    for _, text, bounds in text_chunks(column):
        words, _, first = word_hashes(text, bounds, _VALUES)
        count = max(0, len(words) - WORDS + 1)
        hashes = np.zeros(count, np.uint64)
        for i, factor in enumerate(_FACTORS):
            hashes += words[i:i + count] * factor
        hashes = mixed(hashes)
        for a, b in zip(first.tolist(), first[1:].tolist()):
            if b - a >= WORDS:
                own = np.sort(hashes[a:b - WORDS + 1])
                yield own[np.append(True, own[1:] != own[:-1])]
            else:
                yield mixed((words[a:b] * _FACTORS[:b - a]).sum(keepdims=True) + _OTHER)[:b - a]


def class_id(shingles: np.ndarray) -> np.uint64:
    return np.bitwise_xor.reduce(mixed(shingles ^ _OTHER)) if len(shingles) else np.uint64(0)


def surplus(band: int) -> int:
    """Equal written blocks that linked documents of a band have at least."""
    return 1 + 4 ** band // (2 if band < 3 else 4)


def bands(size: int) -> list[int]:
    """The band of a set's size, and the one below if a linked smaller set may be there."""
    own = (size.bit_length() - 1) // 2
    return [own] if own == 0 or 3 * size >= 4 * 4 ** own else [own, own - 1]


def written_blocks(shingles: np.ndarray, every: bool = False) -> np.ndarray:
    """Keys of the blocks that a document is joined on, each with its band in the low bits.

    These are as many as linked documents may differ in and the surplus, or every one. Small bands have so many blocks that two shingles of a set practically never share one.
    """
    keys = []
    for band in bands(len(shingles)):
        blocks = np.uint64(4 * 4 ** band if band >= 3 else 1 << 16)
        largest = min(4 * len(shingles) // 3, (4 * 4 ** (band + 1) - 1) // 3)
        wanted = (len(shingles) + largest) // 7 + surplus(band)
        block = ((shingles >> np.uint64(32)) * blocks) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        if len(starts) > wanted and not every:
            shingles_used, starts = shingles[:starts[wanted]], starts[:wanted]
        else:
            shingles_used = shingles
        parity = np.bitwise_xor.reduceat(mixed(shingles_used), starts)
        keys.append((mixed(parity + block[starts] * _OTHER) & ~BAND_BITS) | np.uint64(band))
    return np.concatenate(keys)


def bit_sketch(shingles: np.ndarray) -> np.ndarray:
    """One parity bit per block of shingles."""
    block = (shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
    return np.packbits(np.bincount(block, minlength=SKETCH_BITS) & 1).view(np.int64)


def document_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, class_a, class_b, sketch): equal for documents with equal sets."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), class_id(s), s.sum(dtype=np.uint64), bit_sketch(s))
                     for s in shingle_sets(batch.column(1))]
            columns = [np.array([f[i] for f in found], np.uint64).view(np.int64) for i in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns), pa.array([f[3] for f in found], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "class_a", "class_b", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sets, "doc_id long, n_shingles long, class_a long, class_b long, sketch array<long>")


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs of equal values."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, int)
    return starts, np.diff(starts, append=len(keys))


def given_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Shingle sets from their bytes."""
    return (np.frombuffer(value.as_buffer(), np.uint64) for value in column)


def sent_blocks(column: DataFrame, groups: int, every: bool = False) -> DataFrame:
    """Blocks of all documents as packed (group, keys, classes) rows, grouped by key.

    ``column`` holds texts, or with ``every`` the shingle sets of documents all of whose
    blocks are wanted.

    Of a block that a crowd shares within one task, just enough entries go to the key's own
    group to show it as a crowd; the rest are spread over as many groups again.
    """
    def pack(keys: list[np.ndarray], classes: list[np.uint64]) -> pa.RecordBatch:
        owner = np.repeat(np.array(classes, np.uint64), [len(k) for k in keys])
        key = np.concatenate(keys)
        order = np.argsort(key, kind="stable")
        key, owner = key[order], owner[order]
        starts, lengths = _runs(key)
        spare = np.arange(len(key)) - np.repeat(starts, lengths) > CROWD
        group = ((key >> np.uint64(6)) % np.uint64(groups)).astype(np.int64)
        group[spare] = groups + (mixed(key[spare] ^ owner[spare]) % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        starts, lengths = _runs(group[order])
        parts = [order[s:s + n] for s, n in zip(starts, lengths)]
        return pa.RecordBatch.from_arrays(
            [pa.array(group[order][starts], pa.int64()),
             pa.array([key[p].tobytes() for p in parts], pa.binary()),
             pa.array([owner[p].tobytes() for p in parts], pa.binary())],
            names=["group", "keys", "classes"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, classes, held, seen = [], [], 0, set()
        for batch in batches:
            for shingles in given_sets(batch.column(0)) if every else shingle_sets(batch.column(0)):
                name = class_id(shingles)
                if not len(shingles) or name in seen:
                    continue
                seen.add(name)
                classes.append(name)
                keys.append(written_blocks(shingles, every))
                held += len(keys[-1])
                if held > KEYS_PER_SEND:
                    yield pack(keys, classes)
                    keys, classes, held = [], [], 0
        if keys:
            yield pack(keys, classes)

    return column.mapInArrow(send, "group long, keys binary, classes binary")


def meetings(sent: DataFrame, groups: int) -> DataFrame:
    """Rows (band, a, b, n): classes a < b that share n blocks, or with n = 0 a crowd's
    block ``a`` and one of its classes ``b``."""
    def meet(table: pa.Table) -> pa.Table:
        key, owner = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint64)
                      for c in ("keys", "classes"))
        if table.column("group")[0].as_py() >= groups:
            return rows([(key & BAND_BITS, key, owner, np.zeros(len(key), np.int64))])
        order = np.lexsort((owner, key))
        key, owner = key[order], owner[order]
        fresh = np.append(True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))
        key, owner = key[fresh], owner[fresh]
        starts, lengths = _runs(key)
        crowd = np.repeat(lengths > CROWD, lengths)
        found = [(key[crowd] & BAND_BITS, key[crowd], owner[crowd], np.zeros(crowd.sum(), np.int64))]
        pairs = []
        for size in range(2, CROWD + 1):
            at = starts[lengths == size]
            pairs += [np.stack([key[at] & BAND_BITS, owner[at + i], owner[at + j]])
                      for i in range(size) for j in range(i + 1, size)]
        if pairs:
            pair = np.concatenate(pairs, axis=1)
            pair = pair[:, np.lexsort(pair)]
            new = np.append(True, (pair[:, 1:] != pair[:, :-1]).any(axis=0))[:pair.shape[1]]
            first = np.flatnonzero(new)
            found.append((*pair[:, first], np.diff(first, append=pair.shape[1])))
        return rows(found)

    def rows(found: list[tuple]) -> pa.Table:
        return pa.table({name: np.concatenate([f[i] for f in found]).astype(np.uint64).view(np.int64)
                         for i, name in enumerate(("band", "a", "b", "n"))})

    return sent.groupBy("group").applyInArrow(meet, "band long, a long, b long, n long")


def key_groups(documents: DataFrame, blocks: Column) -> int:
    """How many groups to deal the blocks of some documents to."""
    return max(64, int(documents.agg(F.sum(blocks)).first()[0] or 0) // KEYS_PER_GROUP)


def block_counts(sets: DataFrame) -> DataFrame:
    """(id, band, blocks): in how many blocks of each of its bands a document has shingles."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(name, int(band), int(n)) for name, shingles in zip(batch.column(0).to_pylist(), given_sets(batch.column(1)))
                     for band, n in zip(*np.unique(written_blocks(shingles, True) & BAND_BITS, return_counts=True))]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)],
                                             names=["id", "band", "blocks"])

    return sets.select("doc_id", "shingles").mapInArrow(count, "id long, band long, blocks long")


def half_surplus(band: Column) -> Column:
    """Half of ``surplus``, rounded up."""
    lowest = F.pow(F.lit(4.0), band)
    return F.floor((F.floor(lowest / F.when(band < 3, 2).otherwise(4)) + 2) / 2)


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches of two documents allow a link.

    A shingle of one set only changes one bit, so sketches differ in no more bits than the
    sets do in shingles.
    """
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    bits = reduce(add, [F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i]))
                        for i in range(SKETCH_BITS // 64)])
    return (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)) & (7 * bits <= n_a + n_b)


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs of documents whose shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (one, other))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    of = [sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"of_{side}")) for side in "ab"]
    return (pairs.join(of[0], "a").join(of[1], "b").select("a", "b", "of_a", "of_b")
            .mapInArrow(compare, "a long, b long"))


def whole_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the documents in ``ids``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in shingle_sets(batch.column(1))], pa.binary())],
                names=["doc_id", "shingles"])

    return only(docs.select(F.col("doc_id").cast("long"), "text"), ids).mapInArrow(
        sets, "doc_id long, shingles binary")


def _pairs(rows: DataFrame, a: str, b: str, percent: int) -> DataFrame:
    """Distinct (a, b) ids of the described documents in two columns that may be linked."""
    ids = F.col(f"{a}.id"), F.col(f"{b}.id")
    return (rows.filter((ids[0] != ids[1]) & may_link(a, b, percent))
            .select(F.least(*ids).alias("a"), F.greatest(*ids).alias("b")).distinct())


def similar_documents(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents reachable by links share a component.

    A component is named by its smallest doc_id. ``docs`` needs a unique doc_id and text;
    other columns are not read. Documents without words, null texts included, are linked
    with nothing. An empty table gives an empty table. ``percent`` is at least 75, which the
    number of written blocks is made for.
    """
    if percent < 75:
        raise ValueError("similarities below 75 percent are not supported")
    own = saved(document_classes(docs), "classes")
    words = own.filter(F.col("n_shingles") > 0)
    classes = saved(words.groupBy("class_a", "class_b").agg(F.min(F.struct(
        F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "sketch")).alias("doc")), "firsts")
    groups = key_groups(classes, F.col("doc.n") / 2)
    met = saved(meetings(sent_blocks(docs.select("text"), groups), groups), "met")

    def described(rows: DataFrame, column: str) -> DataFrame:
        """Replace a class by its first document's id, size and sketch."""
        return (rows.withColumnRenamed(column, "class_a").join(classes.select("class_a", "doc"), "class_a")
                .drop("class_a").withColumnRenamed("doc", column))

    enough = F.col("n") >= half_surplus(F.col("band"))
    pairs = met.filter("n > 0").groupBy("band", "a", "b").agg(F.sum("n").alias("n")).filter(enough)
    crowd = met.filter("n = 0").select("band", F.col("a").alias("key"), F.col("b").alias("doc"))
    in_crowds = saved(crowd.groupBy("band", "doc").agg(F.count("key").alias("n")).filter(enough).drop("n"), "members")
    crowd = saved(described(crowd.join(in_crowds, ["band", "doc"]).select("key", "doc"), "doc"), "crowd")
    heads = saved(crowd.groupBy("key").agg(F.min("doc").alias("head")), "heads")
    candidates = saved(_pairs(described(described(pairs.select("a", "b"), "a"), "b"), "a", "b", percent).union(
        _pairs(crowd.join(heads, "key"), "head", "doc", percent)).distinct(), "pairs")
    ids = candidates.select(F.col("a").alias("doc_id")).union(candidates.select("b")).union(crowd.select("doc.id"))
    sets = saved(whole_sets(docs, saved(ids.distinct(), "ids")), "sets")
    links = saved(linked(candidates, sets, percent), "links")
    found = saved(connected_components(links), "components")

    def in_parts(rows: DataFrame) -> DataFrame:
        """(key, doc) rows of blocks that hold several components, with the part and the main one."""
        parts = saved(rows.join(found, F.col("doc.id") == F.col("node"), "left").select(
            "key", "doc", F.coalesce("component", "doc.id").alias("part")), "parts")
        main = (parts.groupBy("key", "part").agg(F.count("doc").alias("size")).groupBy("key")
                .agg(F.max(F.struct("size", "part")).alias("largest"), F.count("part").alias("parts"))
                .filter("parts > 1").select("key", F.col("largest.part").alias("main")))
        return saved(parts.join(main, "key"), "parts")

    mixed_ids = in_parts(crowd).select(F.col("doc.id").alias("doc_id")).distinct()
    mixed_sets = saved(sets.join(mixed_ids, "doc_id"), "mixed")
    groups = key_groups(mixed_sets, F.length("shingles") / 4)
    met = saved(meetings(sent_blocks(mixed_sets.select("shingles"), groups, every=True), groups), "met")
    more = _pairs(described(described(met.filter("n > 0").select("a", "b").distinct(), "a"), "b"), "a", "b", percent)

    # Blocks of crowds come after a document's others, so most documents need none of them.
    common = described(met.filter("n = 0").select("band", F.col("a").alias("key"), F.col("b").alias("doc")), "doc")
    of_document = Window.partitionBy("band", F.col("doc.id"))
    first_blocks = (common.join(common.groupBy("key").agg(F.count("doc").alias("holders")), "key")
                    .join(block_counts(mixed_sets).withColumnRenamed("band", "of"),
                          (F.col("doc.id") == F.col("id")) & (F.col("band") == F.col("of")))
                    .withColumn("before", F.col("blocks") - F.count("key").over(of_document))
                    .withColumn("place", F.col("before") + F.row_number().over(of_document.orderBy("holders", "key")))
                    .filter(F.col("place") <= F.floor(F.col("doc.n") / 3) + 1).select("key", "doc"))
    left = in_parts(first_blocks)
    outside = left.filter(F.col("part") != F.col("main")).select(
        "key", F.col("doc").alias("head"), F.col("part").alias("head_part"))
    more = saved(linked(saved(more.union(_pairs(left.join(outside, "key").filter(F.col("part") != F.col("head_part")),
                                                "head", "doc", percent)).distinct(), "more"), sets, percent), "links")
    if not more.isEmpty():
        found = saved(connected_components(links.union(more)), "components")

    first = words.join(classes.select("class_a", "class_b", "doc.id"), ["class_a", "class_b"]).select(
        "doc_id", "n_shingles", F.col("id").alias("node")).unionByName(
        own.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("node")))
    return first.join(found, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
