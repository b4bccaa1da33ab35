"""Removing passages that repeat within and across documents, with a count-min sketch before the exact search.

A window is a run of words of fixed length.  Each window is represented in the
sketch by its least shingle, half as long, which neighbouring windows share,
so that the sketch holds about one entry for every six words.  Equal windows
have equal least shingles at different places.  A cell that is counted once
therefore proves that its windows occur once; only the others are grouped
exactly.

The sketch has a fixed size.  It is merged segment by segment in the tasks and
then sent to all of them.  On far more text than it is made for, it lets more
windows through to the exact search, and never loses one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.scratch import map_batches
from storeledger.llm.textscan import PIECE_BYTES, Words, find_words, mix, sliced, string_buffer

#: Cells of the sketch, a bit each when it is sent, and cells that are merged in one piece.
CELL_BITS, SEGMENT_BITS = 29, 22
#: Text that is searched for repeated windows before they are shuffled.
SLICE_BYTES = 4 * PIECE_BYTES

_FACTOR = 0x9E3779B97F4A7C15
_START_MASK = (1 << 32) - 1
WINDOWS = "shingle bigint, window bigint, id bigint, place bigint, known int"


def run_codes(code: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` codes from each place on, built from runs of 1, 2, 4 ... codes."""
    if len(code) < length:
        return np.zeros(0, np.uint64)
    found, size, run, step = None, 0, code, 1
    while step <= length:
        factor = np.uint64(pow(_FACTOR, step, 1 << 64))
        if length & step:
            rest = run[size:]
            found = rest if found is None else found[: len(rest)] * factor + rest[: len(found)]
            size += step
        run, step = run[:-step] * factor + run[step:], 2 * step
    return found[: len(code) - length + 1]


def least_places(values: np.ndarray, span: int) -> np.ndarray:
    """For each of the places with ``span`` values from there on, the first place of the least of them."""
    places, size = np.arange(len(values)), 1
    while size < span:
        step = min(size, span - size)
        left, right = places[:-step], places[step:]
        places, size = np.where(values[right] < values[left], right, left), size + step
    return places


def repeatable_windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each window within one text, the place of its least shingle, and all shingles."""
    size = length // 2
    shingles = mix(run_codes(words.code, size))
    starts = np.arange(max(0, len(words.row) - length + 1))
    inside = words.row[starts] == words.row[starts + length - 1]
    return starts[inside], least_places(shingles, length - size + 1)[: len(starts)][inside], shingles


def _cells(shingles: np.ndarray) -> np.ndarray:
    return mix(shingles) >> np.uint64(64 - CELL_BITS)


def _sketch(length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", SLICE_BYTES):
            _, least, shingles = repeatable_windows(find_words(*string_buffer(batch.column("text"))), length)
            chosen = np.zeros(len(shingles), bool)
            chosen[least] = True
            cells = np.sort(_cells(shingles[chosen]))
            segments, first = np.unique(cells >> np.uint64(SEGMENT_BITS), return_index=True)
            ends = pa.py_buffer((4 * np.append(first, len(cells))).astype(np.int32))
            data = pa.py_buffer((cells & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.uint32))
            yield pa.record_batch({"segment": segments.astype(np.int32), "cells": pa.BinaryArray.from_buffers(pa.binary(), len(segments), [None, ends, data])})

    return scan


def _merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells of each segment that are counted twice or more, as bits; rows come sorted by segment."""
    now, once, twice = None, np.zeros(0, bool), np.zeros(0, bool)
    bits = lambda: pa.record_batch({"segment": pa.array([now], pa.int32()), "cells": pa.array([np.packbits(twice, bitorder="little").tobytes()])})
    for batch in batches:
        for segment, cells in zip(batch.column("segment").to_pylist(), batch.column("cells").to_pylist()):
            if segment != now:
                if now is not None:
                    yield bits()
                now, once, twice = segment, np.zeros(1 << SEGMENT_BITS, bool), np.zeros(1 << SEGMENT_BITS, bool)
            cells = np.frombuffer(cells, np.uint32)
            twice[cells[once[cells]]] = True
            twice[cells[1:][cells[1:] == cells[:-1]]] = True
            once[cells] = True
    if now is not None:
        yield bits()


def repeated_cells(docs: DataFrame, length: int) -> np.ndarray:
    """A bit for each cell of the sketch: whether windows of ``docs`` may occur twice or more there."""
    partial = map_batches(docs.select("text"), _sketch(length), "segment int, cells binary")
    merged = map_batches(partial.repartition("segment").sortWithinPartitions("segment"), _merge_sketches, "segment int, cells binary")
    bits = np.zeros((1 << (CELL_BITS - SEGMENT_BITS), 1 << (SEGMENT_BITS - 3)), np.uint8)
    for row in merged.toLocalIterator():  # one row for each segment
        bits[row["segment"]] = np.frombuffer(row["cells"], np.uint8)
    return bits.ravel()


def _runs(id: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Windows that start at successive words, as one row each: id, first place and number of windows."""
    order = np.lexsort((place, id))
    id, place = id[order], place[order]
    first = np.flatnonzero(np.append(True, (id[1:] != id[:-1]) | (place[1:] > place[:-1] + 1))[: len(id)])
    last = np.append(first[1:], len(id))[: len(first)] - 1
    return pa.record_batch({"id": id[first], "place": place[first], "known": (place[last] - place[first] + 1).astype(np.int32)})


def _after_first(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Of windows sorted by all columns: the first of each group of equal ones, and which lie after it."""
    shingle, window, id, place = columns
    new = np.append(True, (shingle[1:] != shingle[:-1]) | (window[1:] != window[:-1]))[: len(id)]
    head = np.maximum.accumulate(np.where(new, np.arange(len(id)), 0))
    return head, (id != id[head]) | (place != place[head])


def _candidates(length: int, shared):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = shared.value
        for batch in sliced(batches, "text", SLICE_BYTES):
            words = find_words(*string_buffer(batch.column("text")))
            starts, least, shingles = repeatable_windows(words, length)
            cells = _cells(shingles)
            maybe = (repeated[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)[least]
            starts, least = starts[maybe], least[maybe]
            row = words.row[starts]
            place = batch.column("version").to_numpy()[row] + starts - np.searchsorted(words.row, row)
            columns = [shingles[least].view(np.int64), run_codes(words.code, length)[starts].view(np.int64), batch.column("id").to_numpy()[row], place]
            order = np.lexsort(columns[::-1])
            columns = [column[order] for column in columns]
            head, later = _after_first(columns)
            first = head == np.arange(len(head))
            yield pa.record_batch([*(column[first] for column in columns), np.zeros(first.sum(), np.int32)], ["shingle", "window", "id", "place", "known"])
            runs = _runs(columns[2][later], columns[3][later])
            yield pa.record_batch([runs["id"], np.zeros(len(runs), np.int64), *runs.columns], ["shingle", "window", "id", "place", "known"])

    return scan


def _later_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that have an equal one before them; rows come sorted by all columns."""
    held = [np.zeros(0, np.int64)] * 4  # the first window of the last group so far
    for batch in batches:
        known = batch.column("known").to_numpy() > 0
        yield batch.select(["id", "place", "known"]).filter(pa.array(known))
        columns = [np.append(old, column.to_numpy()[~known]) for old, column in zip(held, batch.columns)]
        if len(columns[0]):
            head, later = _after_first(columns)
            held = [column[head[-1:]] for column in columns]
            yield _runs(columns[2][later], columns[3][later])


def _without_spans(length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", PIECE_BYTES):
            data, bounds = string_buffer(batch.column("text"))
            words, rows = find_words(data, bounds, hashed=False), np.arange(batch.num_rows + 1)
            begins = np.searchsorted(words.row, rows)
            spans = pc.list_flatten(batch.column("spans"))
            start = begins[pc.list_parent_indices(batch.column("spans")).to_numpy()] + pc.struct_field(spans, "start").to_numpy()
            change = np.bincount(start, minlength=len(words.row) + 1) - np.bincount(start + pc.struct_field(spans, "known").to_numpy() + length - 1, minlength=len(words.row) + 1)
            kept = np.cumsum(change)[:-1] == 0
            row, start, size = words.row[kept], words.start[kept], (words.end - words.start)[kept]
            ends = np.cumsum(size + np.append(False, row[1:] == row[:-1])[: len(row)])  # a space between words of one text
            text = np.full(ends[-1] if len(ends) else 0, ord(" "), np.uint8)
            inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            text[np.repeat(ends - size, size) + inner] = data[np.repeat(start, size) + inner]
            offsets = np.append(0, ends)[np.searchsorted(row, rows)].astype(np.int32)
            n_words = np.diff(begins)
            yield pa.record_batch({
                "id": batch.column("id"), "n_words": n_words, "n_removed": n_words - np.bincount(row, minlength=batch.num_rows),
                "text": pa.StringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets), pa.py_buffer(text)),
            })

    return scan


def remove_repeated_passages(docs: DataFrame, length: int = 20, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_words, n_removed, text): every document without passages that stand earlier already.

    A word goes if a window of ``length`` words around it also starts earlier:
    in a document with a smaller id, or further up in the same one.  Windows
    are compared as the texts come in, not as they are left.  The kept words
    are joined by single spaces.

    ``id`` must be an integer.  NULL, empty and shorter texts lose nothing.
    Rows that share id and text are one document and lose the same words; of
    texts that share an id, any may count as the earlier one, but always the
    same.  Rows without an id stay whole and count for nothing.  Other columns
    are ignored.
    """
    # Above the number of the first word, a place holds a part of the text's hash, for ids that repeat.
    version = F.shiftleft(F.xxhash64("text").bitwiseAND(0x7FFFFFFF), 32)
    docs = docs.select(F.col(id).cast("bigint").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("version", version)
    named = docs.where(F.col("id").isNotNull())
    shared = docs.sparkSession.sparkContext.broadcast(repeated_cells(named, length))
    candidates = map_batches(named, _candidates(length, shared), WINDOWS)
    in_groups = candidates.repartition("shingle").sortWithinPartitions("shingle", "window", "id", "place")
    later = map_batches(in_groups, _later_windows, "id bigint, place bigint, known int")
    start = F.col("place").bitwiseAND(_START_MASK)
    spans = later.groupBy("id", (F.col("place") - start).alias("version")).agg(F.collect_list(F.struct(start.alias("start"), "known")).alias("spans"))
    marked = docs.join(spans, ["id", "version"], "left").select("id", "text", "spans")
    return map_batches(marked, _without_spans(length), "id bigint, n_words bigint, n_removed bigint, text string").withColumnRenamed("id", id).withColumnRenamed("text", text)
