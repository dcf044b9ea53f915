"""Hashes of the words and word windows of many texts at once, computed with numpy inside Spark tasks.

A word is a run of ASCII letters, digits and bytes outside ASCII; case is folded for ASCII and Latin-1 letters.
Texts are read straight from Arrow's buffers, a few at a time, so that the arrays stay in the processor's cache.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_WORD = _DIGIT | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_STOP = np.isin(_BYTES, list(b".!?\n\r"))
_FOLDED = (_BYTES + 32 * _UPPER).astype(np.uint8)

_BASE = 0x100000001B3
_POWERS: list[np.ndarray] = []


class Words(NamedTuple):
    """The words of consecutive texts; text i holds the words from bounds[i] up to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray
    is_number: np.ndarray  # starts with a digit
    is_capital: np.ndarray  # starts with a capital letter
    opens: np.ndarray  # first of its text or sentence


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def parts(columns: Iterator[pa.Array], rows: int = 500) -> Iterator[list]:
    """The values of successive Arrow columns, a few rows at a time, so that few exist as Python objects at once."""
    for column in columns:
        for start in range(0, len(column), rows):
            yield column.slice(start, rows).to_pylist()
        del column
        pa.default_memory_pool().release_unused()


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, boundaries) of consecutive rows of a string column, about CHUNK_BYTES at a time."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def read_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """The words of texts that lie one after another in `data`, split at `bounds`."""
    size = len(data)
    inside = _WORD[data]
    first = np.zeros(size + 1, bool)
    first[bounds] = True  # a word never runs on into the next text
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:size]
    starts = np.flatnonzero(begins)
    if not len(starts):
        none = np.zeros(0, bool)
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64), none, none, none)
    lasts = inside.copy()
    lasts[:-1] &= ~inside[1:] | first[1:size]
    lasts = np.flatnonzero(lasts)
    folded = _FOLDED[data]
    latin = np.flatnonzero(data[:-1] == 0xC3) + 1
    latin = latin[(data[latin] >= 0x80) & (data[latin] <= 0x9E)]
    folded[latin] += 32
    powers, inverses = _powers(size)
    terms = (folded.astype(np.uint64) + np.uint64(1)) * powers[:size]
    sums = np.cumsum(terms)
    hashes = mix((sums[lasts] - sums[starts] + terms[starts]) * inverses[starts])
    capital = _UPPER[data[starts]]
    capital |= np.isin(starts + 1, latin, assume_unique=True)
    stops = np.cumsum(_STOP[data] | first[:size])
    opens = np.ones(len(starts), bool)
    opens[1:] = stops[starts[1:]] > stops[lasts[:-1]]
    return Words(hashes, np.searchsorted(starts, bounds), _DIGIT[data[starts]], capital, opens)


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the `size` words from each word on, and the number of words that were there to hash.

    At the start of a text shorter than `size` the hash covers the whole text; elsewhere it counts only where the
    number equals `size`.
    """
    counts = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(hashes))
    rolled = np.zeros(len(hashes), np.uint64)
    for step in range(min(size, len(hashes))):
        there = slice(0, len(hashes) - step)
        grown = mix(rolled[there] + np.uint64(step + 1)) + hashes[step:]
        rolled[there] = np.where(counts[there] > step, grown, rolled[there])
    return mix(rolled), np.minimum(counts, size)


def windows_opened_by(first: np.ndarray, hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """What `windows` gives for the words from each of `at` on if the first one's hash comes from `first`."""
    rolled = mix(np.ones(len(at), np.uint64)) + first[at]
    for step in range(1, size):
        rolled = mix(rolled + np.uint64(step + 1)) + hashes[at + step]
    return mix(rolled)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, kept between calls and grown for longer texts."""
    if not _POWERS or len(_POWERS[0]) < size:
        length = max(size, 2 * CHUNK_BYTES)
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(length, base, np.uint64)
            factors[0] = 1
            made.append(np.cumprod(factors))
        _POWERS[:] = made
    return _POWERS[0], _POWERS[1]
