"""Dropping lines that repeat across documents, with levelled runs of line hashes.

Batches of documents come in descending order of id.  A run is a written table
of line keys with the number of documents that hold each and the largest such
id.  A new batch leaves out the keys that the runs have settled already, and
adds the rest as a run of its own.  When a level holds ``FAN_OUT`` runs, they
are merged into one run of the next level, so every key is rewritten a
logarithmic number of times.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.llm.scratch import map_batches, written

FAN_OUT = 4
WHITE_SPACE = " \t\n\x0b\f\r"

#: 128 bits of hash stand for a line.
KEY = ["key_a", "key_b"]


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


class LineRuns:
    """Runs of (key, n_docs, keeper), sorted by key, by level."""

    def __init__(self, min_docs: int):
        self.min_docs = min_docs
        self.levels: list[list[DataFrame]] = []

    def merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionAll, runs).groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))

    def settled(self) -> DataFrame | None:
        """Keys already found in enough documents; a later batch can't change their keeper."""
        runs = [run for level in self.levels for run in level]
        return self.merged(runs).where(F.col("n_docs") >= self.min_docs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Take in the (id, key) pairs of the next batch, all ids below those before."""
        settled = self.settled()
        if settled is not None:
            lines = lines.join(settled.select(*KEY), KEY, "left_anti")
        counts = lines.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"), F.max("id").alias("keeper"))
        self._push(written(counts.sortWithinPartitions(*KEY), "line-run"), 0)

    def _push(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == FAN_OUT:
            merged = written(self.merged(self.levels[level]).sortWithinPartitions(*KEY), "line-run")
            self.levels[level] = []
            self._push(merged, level + 1)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, dropped = [], []
        for text, drop in zip(batch.column("text").to_pylist(), batch.column("drop").to_pylist()):
            gone = set(drop or ())
            kept.append("\n".join(line for at, line in enumerate((text or "").split("\n")) if at not in gone) if gone else text or "")
            dropped.append(len(gone))
        yield pa.record_batch({
            "id": batch.column("id"), "n_lines": batch.column("n_lines"), "n_dropped": pa.array(dropped, pa.int64()), "text": pa.array(kept, pa.string()),
        })


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 5, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_lines, n_dropped, text): every document without its repeated lines.

    Lines whose key (see ``line_key``) has ``min_chars`` code points and stands
    in ``min_docs`` documents stay only in the document with the largest id.
    ``id`` must be a number.  NULL and empty texts have one empty line.  Rows
    that share id and text are one document and lose the same lines; rows with
    a NULL id stay whole and count for nothing.  Other columns are ignored.
    """
    docs = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    lines = F.split("text", "\n", -1)
    long_lines = (
        docs.where(F.col("id").isNotNull())
        .select("id", F.xxhash64("text").alias("text_hash"), F.posexplode(lines).alias("at", "line"))
        .where(F.char_length("line") >= min_chars)
        .withColumn("line", line_key(F.col("line")))
        .where(F.char_length("line") >= min_chars)
        .select("id", "text_hash", "at", F.xxhash64("line").alias("key_a"), F.xxhash64(F.lit(1), "line").alias("key_b"))
    )
    long_lines = written(long_lines, "lines")
    bounds = long_lines.approxQuantile("id", [k / batches for k in range(1, batches)], 0.01)
    edges = [None, *sorted(set(bounds)), None]
    runs = LineRuns(min_docs)
    for low, high in reversed(list(zip(edges, edges[1:]))):
        batch = long_lines if low is None else long_lines.where(F.col("id") > low)
        batch = batch if high is None else batch.where(F.col("id") <= high)
        runs.add(batch.select("id", *KEY).distinct())
    repeated = written(runs.settled(), "repeated-lines")
    drop = (
        long_lines.join(repeated, KEY)
        .where(F.col("id") != F.col("keeper"))
        .groupBy("id", "text_hash")
        .agg(F.collect_set("at").alias("drop"))
    )
    marked = docs.withColumn("text_hash", F.xxhash64("text")).join(drop, ["id", "text_hash"], "left").select("id", F.size(lines).cast("bigint").alias("n_lines"), "text", "drop")
    kind = docs.schema["id"].dataType.simpleString()
    return map_batches(marked, _without, f"id {kind}, n_lines bigint, n_dropped bigint, text string").withColumnRenamed("id", id).withColumnRenamed("text", text)
