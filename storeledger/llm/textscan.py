"""Finding and hashing words in Arrow string arrays with numpy.

Words are maximal runs of bytes of a class.  The classes used here contain
every byte from 0x80 up, so they never cut a UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that are scanned at once; a longer text is scanned alone.
PIECE_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))


def byte_class(spaces: bytes) -> np.ndarray:
    """Per byte value, whether it belongs to a word: all but ``spaces``."""
    table = np.ones(256, dtype=bool)
    table[list(spaces)] = False
    return table


#: Everything but space, tab, line feed, vertical tab, form feed, carriage return.
NON_SPACE = byte_class(b" \t\n\x0b\x0c\r")
#: Lower-case letters, digits and everything outside ASCII (texts are folded first).
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


class Words(NamedTuple):
    """The words of some texts, in order; byte offsets count from the first text's start."""

    row: np.ndarray  # index of the text
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray  # 64-bit hash of the bytes


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit integers."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(PIECE_BYTES, length) + 1
    if size not in _powers:
        tables = []
        for base in (_MULTIPLIER, _INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if size > PIECE_BYTES + 1:
            return tables[0], tables[1]
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


def string_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and each text's offsets in them; NULL is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _scan(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray, hashed: bool) -> Words:
    inside = is_word[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    after = before[1:].copy()
    after[:-1] = inside[1:]
    after[-1:] = False
    full = bounds[:-1] < bounds[1:]
    before[bounds[:-1][full]] = False
    after[bounds[1:][full] - 1] = False
    start = np.flatnonzero(inside & ~before[:-1])
    end = np.flatnonzero(inside & ~after) + 1
    row = np.searchsorted(bounds, start, side="right") - 1
    if not hashed:
        return Words(row, start, end, np.zeros(0, np.uint64))
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return Words(row, start, end, mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64)))


def pieces(bounds: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold ``limit`` bytes at most, or one longer text."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        yield first, last
        first = last


def find_words(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray = NON_SPACE, hashed: bool = True) -> Words:
    """All words of the texts that ``bounds`` marks in ``data``."""
    found = []
    for first, last in pieces(bounds):
        base = bounds[first]
        part = _scan(data[base : bounds[last]], bounds[first : last + 1] - base, is_word, hashed)
        found.append(Words(part.row + first, part.start + base, part.end + base, part.code))
    if not found:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    return Words(*(np.concatenate(column) for column in zip(*found)))


def sliced(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices whose texts hold ``limit`` bytes at most, or one row."""
    for batch in batches:
        if batch.num_rows:
            _, bounds = string_buffer(batch.column(column))
            for first, last in pieces(bounds, limit):
                yield batch.slice(first, last - first)


def strings_at(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """A string array of the given stretches of ``data``."""
    lengths = end - start
    offsets = np.zeros(len(start) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    take = np.repeat(start - offsets[:-1], lengths) + np.arange(offsets[-1])
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data[take])))


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``length`` words within one text.

    A text with fewer words, but not none, gives one run of them all.
    """
    n = len(words.row)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    firsts = np.flatnonzero(np.r_[True, words.row[1:] != words.row[:-1]])
    counts = np.diff(np.r_[firsts, n])
    left = np.repeat(firsts + counts, counts) - np.arange(n)  # words from here to the text's end
    begin = np.flatnonzero((left >= length) | (np.repeat(counts, counts) < length) & (left == np.repeat(counts, counts)))
    code = np.full(len(begin), 0x5851F42D4C957F2D, dtype=np.uint64)
    for k in range(length):
        here = k < left[begin]
        code = np.where(here, mix(code * np.uint64(3) + words.code[np.minimum(begin + k, n - 1)]), code)
    return begin, code
