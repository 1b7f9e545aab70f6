"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams (one to three letters,
word ends included), most frequent first. A document is compared to every profile by the
out-of-place distance: for each of the document's own most frequent n-grams, how many ranks
it is away from its rank in the profile, or the profile's length if it is missing there.

Profiles are learned from all labelled documents, and every document is identified from its
whole text.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tables import saved

PROFILE = 400
GRAMS_HELD = 1 << 22  # by a task, before it adds up their counts
UNDETERMINED = "und"

_SHIFT = np.int64(21)  # a code point has at most 21 bits, so three fit in one key
_SPACE = np.int64(32)


@functools.lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool)


def grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram keys of a text and their counts, both empty without letters."""
    chars = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    is_letter = letters()[chars]
    if not is_letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    padded = np.concatenate([[_SPACE], np.where(is_letter, chars, _SPACE), [_SPACE]]).astype(np.int64)
    one = padded[np.append(True, (padded[1:] != _SPACE) | (padded[:-1] != _SPACE))]
    two = (one[:-1] << _SHIFT) | one[1:]
    keys = np.sort(np.concatenate([one[one != _SPACE], two, (two[:-1] << _SHIFT) | one[2:]]))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.diff(starts, append=len(keys))


def ranked_grams(text: str | None, size: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams of a text, ties by key."""
    keys, counts = grams(text)
    return keys[np.argsort(-counts, kind="stable")[:size]]


def added_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sums of their counts."""
    names, place = np.unique(np.concatenate(keys), return_inverse=True)
    return names, np.bincount(place, np.concatenate(counts), len(names)).astype(np.int64)


def learn_profiles(labelled: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """Profiles of the languages in ``lang``, from all (text, lang) rows.

    Rows without a language are left out. The result has ``size`` numbers per language.
    """
    rows = labelled.filter(F.col("lang").isNotNull()).select("text", "lang")

    def sums(held: dict[str, list]) -> Iterator[pa.RecordBatch]:
        for lang, found in held.items():
            keys, counts = added_up(*zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(counts)],
                                             names=["lang", "gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size_held = {}, 0
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                found = grams(text.as_py())
                held.setdefault(lang.as_py(), []).append(found)
                size_held += len(found[0])
                if size_held > GRAMS_HELD:
                    yield from sums(held)
                    held, size_held = {}, 0
        yield from sums(held)

    counts = saved(rows.mapInArrow(count, "lang string, gram long, n long")
                   .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams")
    found = [r["lang"] for r in counts.select("lang").distinct().collect()]
    if not found:
        return {}
    top = [counts.filter(F.col("lang") == lang).orderBy(F.desc("n"), "gram").limit(size)
           for lang in sorted(found)]
    rows_by_lang: dict[str, list] = {lang: [] for lang in sorted(found)}
    for r in functools.reduce(DataFrame.union, top).collect():
        rows_by_lang[r["lang"]].append((-r["n"], r["gram"]))
    return {lang: np.array([g for _, g in sorted(rs)], np.int64) for lang, rs in rows_by_lang.items() if rs}


class Profiles:
    """All profiles as one table of ranks, for comparing a document with every language."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE):
        self.langs, self.size = list(profiles), size
        self.keys = np.unique(np.concatenate(list(profiles.values())))
        self.ranks = np.full((len(self.langs), len(self.keys)), -1)
        for row, keys in zip(self.ranks, profiles.values()):
            row[np.searchsorted(self.keys, keys)] = np.arange(len(keys))

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and 1 minus its distance as a share of the largest possible."""
        own = ranked_grams(text, self.size)
        if not len(own):
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.keys, own), len(self.keys) - 1)
        ranks = np.where(self.keys[at] == own, self.ranks[:, at], -1)
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(np.argmin(apart))
        return self.langs[best], 1.0 - float(apart[best]) / (self.size * len(own))


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), from ``text`` alone.

    Texts that are null or have no letter get ``und`` and 0. When no language was learned,
    the others get null and 0. Columns of these two names are replaced; all others pass
    through.
    """
    names = [f.name for f in docs.schema if f.name not in ("lang_pred", "lang_score")]
    table = Profiles(profiles, size) if profiles else None

    def language(text: str | None) -> tuple[str | None, float]:
        if table:
            return table.identify(text)
        return (None if len(grams(text)[0]) else UNDETERMINED), 0.0

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [language(text.as_py()) for text in batch.column(names.index("text"))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())],
                names=[*names, "lang_pred", "lang_score"])

    kept = docs.select(*names)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(mark, f"{fields}, lang_pred string, lang_score double")


def least_score(identified: DataFrame) -> float:
    """The ``lang_score`` below which a text is in none of the learned languages.

    It is a third of the median of all labelled documents, with scores taken to four digits.
    Texts in a learned language, short ones included, lie well above it; texts in another
    script score near 0. Without labelled documents nothing can be told, and it is 0.
    """
    labelled = identified.filter(F.col("lang").isNotNull() & (F.col("lang_pred") != UNDETERMINED))
    scores = labelled.groupBy(F.round("lang_score", 4).alias("score")).agg(F.count(F.lit(1)).alias("documents"))
    return (scores.agg(F.percentile("score", 0.5, F.col("documents"))).first()[0] or 0.0) / 3
