"""Document fingerprints by winnowing.

Every run of ``GRAM`` code points has a rolling hash. Of each ``WINDOW`` consecutive hashes
the smallest is kept, the rightmost one on ties, with its position. Two texts that share any
passage of ``GRAM + WINDOW - 1`` code points therefore share a kept hash, at positions that
tell where the passage is.

A fingerprint is written as base64 of all kept hashes (little-endian, 4 bytes each) followed
by the distance of each position from the one before (1 byte each, as it never exceeds the
window).
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

GRAM, WINDOW = 16, 48

_BASE = 0x9E3779B97F4A7C15
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_LOW = np.uint64(0xFFFFFFFF)


def gram_hashes(chars: np.ndarray, gram: int) -> np.ndarray:
    """Polynomial hashes of all runs of ``gram`` values, joined from runs of halved length."""
    if gram == 1:
        return (chars.astype(np.uint64) + np.uint64(1)) * _SPREAD
    left = gram // 2
    low = gram_hashes(chars, left)
    high = low if gram == 2 * left else gram_hashes(chars, gram - left)
    count = len(chars) - gram + 1
    return low[:count] * np.uint64(pow(_BASE, gram - left, 1 << 64)) + high[left:left + count]


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept 32-bit hashes and their positions, by position.

    A text shorter than ``gram`` is one gram as a whole; a null or empty text has none.
    """
    if not text:
        return np.empty(0, "<u4"), np.empty(0, np.int64)
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    hashes = gram_hashes(chars, min(gram, len(chars)))
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _SPREAD
    # Smallest hash first, then the largest position.
    lowest = (hashes & ~_LOW) | (_LOW - np.arange(len(hashes), dtype=np.uint64))
    width, size = min(window, len(lowest)), 1
    while 2 * size <= width:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    if size < width:
        lowest = np.minimum(lowest[:size - width], lowest[width - size:])
    kept = lowest[np.append(True, lowest[1:] != lowest[:-1])]
    return (kept >> np.uint64(32)).astype("<u4"), (_LOW - (kept & _LOW)).astype(np.int64)


def encode(hashes: np.ndarray, positions: np.ndarray) -> str:
    gaps = np.diff(positions, prepend=0).astype(np.uint8)
    return base64.b64encode(hashes.tobytes() + gaps.tobytes()).decode()


def decode(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes and positions of a written fingerprint."""
    raw = base64.b64decode(fingerprint)
    count = len(raw) // 5
    return np.frombuffer(raw, "<u4", count), np.cumsum(np.frombuffer(raw, np.uint8, -1, 4 * count))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared hashes over all distinct hashes of two sorted sets; 1 for two empty ones."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.sort(np.concatenate([a, b]))
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return shared / (len(both) - shared)


def fingerprint_versions(df: DataFrame, keep: list[str], texts: list[str]) -> DataFrame:
    """Fingerprint text columns and compare each with the first.

    Returns the columns ``keep``, then ``<text>_fingerprint`` for every text and
    ``<text>_likeness`` for all but the first. Other columns are not read. Null texts count
    as empty; an empty table gives an empty table.
    """
    names = [f"{t}_fingerprint" for t in texts] + [f"{t}_likeness" for t in texts[1:]]
    kept = df.select(*keep).schema
    fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                       + [f"`{n}` {'double' if n.endswith('_likeness') else 'string'}" for n in names])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, sets = [], []
            for column in batch.columns[len(keep):]:
                kept_grams = [winnow(text.as_py()) for text in column]
                prints.append(pa.array([encode(*w) for w in kept_grams], pa.string()))
                sets.append([np.unique(w[0]) for w in kept_grams])
            near = [pa.array([likeness(a, b) for a, b in zip(sets[0], other)], pa.float64())
                    for other in sets[1:]]
            yield pa.RecordBatch.from_arrays(batch.columns[:len(keep)] + prints + near,
                                             names=keep + names)

    return df.select(*keep, *texts).mapInArrow(mark, fields)
