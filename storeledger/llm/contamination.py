"""Finding test passages in training documents with suffix arrays.

Each slice of documents is one shard.  Its suffix array holds the places whose
first words occur together in the tests, sorted by the words that follow.
Every suffix of every test item is binary-searched in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeledger.llm.scratch import map_batches, written
from storeledger.llm.textscan import ALPHANUMERIC, FOLD, PIECE_BYTES, Words, find_words, sliced, string_buffer

#: Bytes of test texts that are sent to every task at once; more tests take more passes.
TEST_BYTES = 32 << 20


class TestSuffixes(NamedTuple):
    """The distinct windows of some test items, as rows of word numbers."""

    words: np.ndarray  # sorted hashes of all test words; a word's number is its place here, from 2
    pairs: np.ndarray  # sorted: two numbers with which a window begins, the second 0 if it has one word
    low: np.ndarray  # each window as sortable bytes, padded with the smallest number
    high: np.ndarray  # the same, padded with the largest
    size: np.ndarray  # words in the window
    items: list[np.ndarray]  # the items that hold the window


def _keys(numbers: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings in the same order."""
    return np.ascontiguousarray(numbers.astype(">u4")).view(f"S{4 * numbers.shape[1]}").ravel()


def _rows(words: Words, numbers: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` word numbers from each place on; 1 beyond the text's end."""
    steps = at[:, None] + np.arange(length)
    inside = steps < len(numbers)
    steps = np.minimum(steps, len(numbers) - 1)
    return np.where(inside & (words.row[steps] == words.row[at][:, None]), numbers[steps], 1)


def _folded_words(texts: pa.Array) -> Words:
    data, bounds = string_buffer(texts)
    return find_words(FOLD[data], bounds, ALPHANUMERIC)


def test_suffixes(texts: pa.Array, length: int) -> TestSuffixes:
    """All windows of ``length`` words; a shorter text is one window."""
    words = _folded_words(texts)
    vocabulary = np.unique(words.code)
    numbers = np.searchsorted(vocabulary, words.code) + 2
    counts = np.bincount(words.row, minlength=len(texts))
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(numbers))
    own = counts[words.row]
    at = np.flatnonzero((left >= length) | ((own < length) & (left == own)))
    rows = _rows(words, numbers, at, length) if len(at) else np.zeros((0, length), np.int64)
    size = np.minimum(own[at], length)
    keys, first, group = np.unique(_keys(np.where(np.arange(length) < size[:, None], rows, 0)), return_index=True, return_inverse=True)
    order = np.argsort(group, kind="stable")
    items = np.split(words.row[at][order], np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []
    rows, size = rows[first], size[first]
    pairs = np.unique(rows[:, 0] << 32 | np.where(size > 1, rows[:, 1] if length > 1 else 0, 0))
    high = _keys(np.where(np.arange(length) < size[:, None], rows, 0xFFFFFFFF))
    return TestSuffixes(vocabulary, pairs, keys, high, size, [np.unique(x) for x in items])


def _member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def search(words: Words, tests: TestSuffixes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, window) of every occurrence of a test window, and per word whether one covers it."""
    n = len(words.row)
    hit = np.zeros(n + 1, np.int64)
    none = np.zeros(0, np.int64)
    if not n or not len(tests.size):
        return none, none, hit[:n] > 0
    at = np.minimum(np.searchsorted(tests.words, words.code), len(tests.words) - 1)
    numbers = np.where(tests.words[at] == words.code, at + 2, 1)
    second = np.append(np.where(words.row[1:] == words.row[:-1], numbers[1:], 1), 1)
    places = np.flatnonzero(_member(numbers << 32 | second, tests.pairs) | _member(numbers << 32, tests.pairs))
    if not len(places):
        return none, none, hit[:n] > 0
    suffixes = _keys(_rows(words, numbers, places, length))
    order = np.argsort(suffixes, kind="stable")
    suffixes = suffixes[order]
    low, high = np.searchsorted(suffixes, tests.low, "left"), np.searchsorted(suffixes, tests.high, "right")
    counts = high - low
    window = np.repeat(np.arange(len(counts)), counts)
    found = places[order[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)]]
    np.add.at(hit, found, 1)
    np.add.at(hit, found + tests.size[window], -1)
    return found, window, np.cumsum(hit)[:n] > 0


def _runs(hit: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one word of each unbroken stretch of hit words in one text."""
    same = np.append(False, row[1:] == row[:-1])[: len(row)]
    begins = hit & ~(np.append(False, hit[:-1])[: len(hit)] & same)
    ends = hit & ~np.append(hit[1:] & same[1:], False)[: len(hit)]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def find_test_passages(docs: DataFrame, tests: DataFrame, length: int = 13, id: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """(id, n_words, n_hit, matches, items) per document.

    A word is hit if it lies in ``length`` consecutive words that a test item
    holds too, or in a whole item of fewer words.  Words are runs of letters,
    digits and characters outside ASCII, with A-Z in lower case.  ``matches``
    has the longest stretches of hit words, first and last-but-one word, and
    ``items`` the ids of the items found, sorted.  NULL texts have no words,
    and items without words match nothing.  Repeated rows are judged one by one; other
    columns are ignored.  Tests over ``TEST_BYTES`` are searched in parts, a
    pass over the documents each.
    """
    spark = docs.sparkSession
    tests = tests.select(F.col(item).alias("item"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // TEST_BYTES + 1
    item_kind = tests.schema["item"].dataType.simpleString()
    spans = "array<struct<first:int,last:int>>"
    found = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.array().cast(spans).alias("matches"), F.array().cast(f"array<{item_kind}>").alias("items"))
    for part in range(parts):
        table = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow().combine_chunks()
        names, texts = (pa.concat_arrays(table[column].chunks) if len(table) else pa.array([], table.schema.field(column).type) for column in ("item", "text"))
        shared = spark.sparkContext.broadcast((test_suffixes(texts, length), names))
        last = part == parts - 1
        found = _searched(found, shared, length, found.select("id", "matches", "items", F.lit(0).cast("bigint").alias("n_words") if last else "text").schema)
        found = found if last else written(found, "searched")
    hits = F.aggregate("matches", F.lit(0).cast("bigint"), lambda total, x: total + x["last"] - x["first"])
    return found.select(F.col("id").alias(id), "n_words", hits.alias("n_hit"), "matches", F.array_sort(F.array_distinct("items")).alias("items"))


def _searched(docs: DataFrame, shared: Broadcast, length: int, schema: StructType) -> DataFrame:
    """The documents with the matches and items of one part of the tests added."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes, names = shared.value
        for batch in sliced(batches, "text", 2 * PIECE_BYTES):
            words, rows = _folded_words(batch.column("text")), batch.num_rows
            starts = np.searchsorted(words.row, np.arange(rows))
            found, window, hit = search(words, suffixes, length)
            before = batch.column("matches")
            for row, spans in enumerate(before.to_pylist() if len(before.flatten()) else ()):
                for span in spans:
                    hit[starts[row] + span["first"] : starts[row] + span["last"]] = True
            first, last = _runs(hit, words.row)
            owner = words.row[first]
            bounds = pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32))
            items = [set() for _ in range(rows)]
            for row, at in set(zip(words.row[found].tolist(), window.tolist())):
                items[row].update(suffixes.items[at].tolist())
            added = [old + [names[k].as_py() for k in sorted(new)] for old, new in zip(batch.column("items").to_pylist(), items)]
            columns = {
                "id": batch.column("id"),
                "matches": pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays([pa.array((edge - starts[owner]).astype(np.int32)) for edge in (first, last)], ["first", "last"])),
                "items": pa.array(added, pa.list_(names.type)),
            }
            rest = batch.column("text") if "text" in schema.names else pa.array(np.bincount(words.row, minlength=rows).astype(np.int64))
            yield pa.record_batch([*columns.values(), rest], [*columns, schema.names[-1]])

    return map_batches(docs, scan, schema)
