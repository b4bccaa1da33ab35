"""Figures about the make-up of texts: characters, words, lines and repetition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from storeledger.llm.textscan import Words, byte_class, find_words, string_buffer, windows

SYMBOLS = b"#*$%&|<>"

CHARACTER_CLASSES = ["space", "lower", "upper", "digit", "punctuation", "symbol", "wide"]
_CLASS = np.full(256, 6, np.uint8)
_CLASS[:128] = [
    0 if chr(b).isspace() else 1 if chr(b).islower() else 2 if chr(b).isupper() else 3 if chr(b).isdigit() else 4 if chr(b) in ".,;:!?'\"()-" else 5
    for b in range(128)
]
_CLASS[128:192] = 7  # later bytes of a character
_IS_SYMBOL = ~byte_class(SYMBOLS)
_LINES = byte_class(b"\n")


def _per_row(bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def character_histogram(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Characters of each class in each text; a character outside ASCII is wide."""
    kinds = _CLASS[data]
    return np.stack([_per_row(bounds, kinds == k) for k in range(len(CHARACTER_CLASSES))], axis=1)


def _earlier(row: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per entry, whether an equal one stands before it in its text, and whether it has any equal."""
    order = np.lexsort((code, row))
    same = np.append(False, (row[order][1:] == row[order][:-1]) & (code[order][1:] == code[order][:-1]))[: len(order)]
    later, any_equal = np.zeros(len(order), bool), np.zeros(len(order), bool)
    later[order] = same
    any_equal[order] = same | np.append(same[1:], False)[: len(order)]
    return later, any_equal


def repeated_words(words: Words, rows: int, length: int = 5) -> np.ndarray:
    """Words of each text that lie in a run of ``length`` words found twice or more in it."""
    begin, code = windows(words, length)
    full = words.row[np.minimum(begin + length - 1, len(words.row) - 1)] == words.row[begin] if len(begin) else np.zeros(0, bool)
    full &= begin + length <= len(words.row)
    begin, code = begin[full], code[full]
    _, twice = _earlier(words.row[begin], code)
    cover = np.zeros(len(words.row) + 1, np.int64)
    np.add.at(cover, begin[twice], 1)
    np.add.at(cover, begin[twice] + length, -1)
    return np.bincount(words.row, weights=np.cumsum(cover)[:-1] > 0, minlength=rows).astype(np.int64)


def text_statistics(texts: pa.Array) -> tuple[dict[str, np.ndarray], Words, np.ndarray, np.ndarray]:
    """Per text: counts by name; and the words, bytes and offsets they come from.

    ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` words in five-word runs found twice or more.
    """
    data, bounds = string_buffer(texts)
    words, rows = find_words(data, bounds), len(texts)
    characters = character_histogram(data, bounds)
    lines = find_words(data, bounds, _LINES)
    at = np.searchsorted(words.start, lines.start)
    filled = np.append(words.start, len(data) + 1)[at] < lines.end
    again, _ = _earlier(lines.row[filled], lines.code[filled])
    word_sizes = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_CLASS[data] != 7, out=word_sizes[1:])
    order = np.lexsort((words.code, words.row))
    new = np.append(True, (words.code[order][1:] != words.code[order][:-1]) | (words.row[order][1:] != words.row[order][:-1]))[: len(order)]
    return {
        "n_words": np.bincount(words.row, minlength=rows).astype(np.int64),
        "word_chars": np.bincount(words.row, weights=word_sizes[words.end] - word_sizes[words.start], minlength=rows).astype(np.int64),
        "n_symbols": _per_row(bounds, _IS_SYMBOL[data]),
        "n_lines": np.bincount(lines.row[filled], minlength=rows).astype(np.int64),
        "n_dup_lines": np.bincount(lines.row[filled], weights=again, minlength=rows).astype(np.int64),
        "n_repeat_words": repeated_words(words, rows),
        "n_distinct_words": np.bincount(words.row[order][new], minlength=rows).astype(np.int64),
        **dict(zip(CHARACTER_CLASSES, characters.T)),
    }, words, data, bounds
