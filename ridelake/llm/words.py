"""Hashes of the words of many texts at once, straight from Arrow's text buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_RANDOM_VALUES = np.random.default_rng(20240229).integers(1, 1 << 64, 256, np.uint64) | np.uint64(1)
_POWERS = np.cumprod(np.full(1 << 12, 0x9E3779B97F4A7C15, np.uint64))


def byte_values(separators: bytes) -> np.ndarray:
    """A random odd number per byte, equal for A-Z and a-z, and 0 for ``separators``."""
    values = _RANDOM_VALUES.copy()
    values[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = values[list(b"abcdefghijklmnopqrstuvwxyz")]
    values[list(separators)] = 0
    return values


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that all of their bits look random."""
    h = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, bounds) of runs of texts of about ``CHUNK_BYTES``; nulls are empty.

    ``bounds`` has one number more than the run has texts. No text is cut.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    text = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1)
        yield first, text[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_hashes(text: np.ndarray, bounds: np.ndarray,
                values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and starts of all words, and for each text the number of words before it.

    A word is a run of bytes whose value is not 0; it never crosses two texts.
    """
    value = values[text]
    inside = value != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(text)]
    opens[edges] = inside[edges]
    starts = np.flatnonzero(opens)
    first = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.empty(0, np.uint64), starts, first
    place = np.arange(starts[0], len(text)) - np.repeat(starts, np.diff(starts, append=len(text)))
    value[starts[0]:] *= _POWERS[place % len(_POWERS)]
    turn = place // len(_POWERS)
    if turn.any():  # longer words take another factor each time the first ones repeat
        value[starts[0]:] *= mixed(turn.astype(np.uint64) * _POWERS[0]) | np.uint64(1)
    return mixed(np.add.reduceat(value, starts)), starts, first
