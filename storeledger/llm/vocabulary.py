"""Counting the distinct words of a corpus, and looking frequent ones up in tasks.

A word's count decides how it travels.  Words that make up at least one part
in ``FREQUENT_PARTS`` of the corpus, at most ``FREQUENT_PARTS`` words by
construction, are sent to every task.  All others are joined by shuffle, where
no key can be hot any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.scratch import map_batches
from storeledger.llm.textscan import FOLD, PIECE_BYTES, find_words, sliced, string_buffer, strings_at

FREQUENT_PARTS = 1_000_000


def count_words(docs: DataFrame, text: str = "text", fold: bool = False) -> DataFrame:
    """(word, n): how often each distinct word occurs in all texts, ends of words at white space."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", 8 * PIECE_BYTES):
            data, bounds = string_buffer(batch.column("text"))
            data = FOLD[data] if fold else data
            words = find_words(data, bounds)
            _, first, counts = np.unique(words.code, return_index=True, return_counts=True)
            yield pa.record_batch({"word": strings_at(data, words.start[first], words.end[first]), "n": counts.astype(np.int64)})

    return map_batches(docs.select(F.col(text).alias("text")), scan, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def frequent(vocabulary: DataFrame, total: int) -> pa.Table:
    """The rows of words that make up at least one part in ``FREQUENT_PARTS`` of ``total``."""
    return vocabulary.where(F.col("n") * FREQUENT_PARTS >= F.lit(total)).toArrow()


def codes_of(strings: pa.Array) -> np.ndarray:
    """The hash under which ``find_words`` finds each of these words."""
    return find_words(*string_buffer(pc.cast(strings, pa.string()))).code


class Lookup:
    """Positions of word hashes in a table of at most ``FREQUENT_PARTS`` rows."""

    def __init__(self, words: pa.ChunkedArray):
        codes = codes_of(pa.concat_arrays(words.chunks)) if words.num_chunks else np.zeros(0, np.uint64)
        self.order = np.argsort(codes)
        self.codes = codes[self.order]

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Row of each hash, or -1."""
        if not len(self.codes):
            return np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.order[at], -1)
