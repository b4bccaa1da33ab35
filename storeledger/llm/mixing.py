"""Mixing sources to target weights, in blocks of words.

The words of each source, document after document, are packed into blocks of
fixed length.  Each output shard draws how many blocks it takes from each
source.  A source's draws are numbered through all shards, and a pseudorandom
permutation of the source's blocks, a new one for each round through them,
says which block a draw takes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm.scratch import map_batches, written
from storeledger.llm.textscan import PIECE_BYTES, find_words, mix, sliced, string_buffer

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source are numbered in groups of about so many.
GROUP_DOCS = 10_000
#: The driver deals the draws to so many spans of shards at most; tasks deal those of a span to its shards.
SPANS = 1024
#: A task fills about so many slots, or one span.
TASK_SLOTS = 1 << 18


def targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Shares of ``total`` by weight, none above ``most`` times its size; the excess is shared again."""
    limit, target, open_ = most * sizes, np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        share = (total - target[~open_].sum()) * weights / weights[open_].sum()
        over = open_ & (share > limit)
        if not over.any():
            target[open_] = share[open_]
            break
        target[over], open_ = limit[over], open_ & ~over
    return target


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Where each index below ``size`` goes in the permutation that ``seed`` names.

    Four Feistel rounds permute the next power of four; what falls outside
    goes through them again.
    """
    half = (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2)
    low = (np.uint64(1) << half) - np.uint64(1)
    out, outside = index.astype(np.uint64), np.ones(len(index), bool)
    while outside.any():
        left, right = out[outside] >> half[outside], out[outside] & low[outside]
        for turn in range(4):
            left, right = right, left ^ (mix(right + seed[outside] * np.uint64(4) + np.uint64(turn)) & low[outside])
        out[outside] = left << half[outside] | right
        outside = out >= size.astype(np.uint64)
    return out.astype(np.int64)


def _draws(slots: np.ndarray, shard_slots: int, seed: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each shard, every source's first draw and number of draws: multinomial by what each has left to give."""
    rng, left = np.random.default_rng(seed), slots.copy()
    while left.any():
        taken = np.zeros(len(left), np.int64)
        while missing := min(shard_slots, int(left.sum())) - int(taken.sum()):
            rest = left - taken
            taken += np.minimum(rng.multinomial(missing, rest / rest.sum()), rest)
        yield slots - left, taken
        left -= taken


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5, most: float = 2.0, block_words: int = 128, shard_blocks: int = 8192, seed: int = 7,
    id: str = "doc_id", text: str = "text", source: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of all sources; returns its documents and its pieces.

    Documents: (id, size, source_size, target), in words.  Pieces: (id, shard,
    slot, round, first, n_words), one for each stretch of a document that a
    slot of an output shard holds; words count from 0.  Sources take
    ``weights`` in turn, by code point and NULL last, and share
    ``total_share`` of all words, none more than ``most`` times its own.  The
    table of sources, a row each, passes through Spark's driver.  NULL and
    empty texts have size 0 and no pieces; rows that share an id and a size
    should not occur twice, or their pieces are counted together.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col(id).alias("id"), F.col(source).cast("string").alias("source"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    sized = written(sized, "sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    found.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    sizes = np.array([row["size"] for row in found], float)
    goal = targets(sizes, np.array(list(itertools.islice(itertools.cycle(weights), len(found))), float), total_share * sizes.sum(), most)
    blocks = np.ceil(sizes / block_words).astype(np.int64)
    slots = np.minimum(np.rint(goal / np.maximum(sizes, 1) * blocks), np.floor(most) * blocks).astype(np.int64)
    table = spark.createDataFrame(
        [(row["source"], k, int(sizes[k]), float(goal[k])) for k, row in enumerate(found)], "source string, source_id int, source_size bigint, target double"
    )
    groups = max(1, sum(row["n"] for row in found) // GROUP_DOCS)
    placed = (
        sized.withColumnRenamed("source", "own").join(F.broadcast(table), F.col("own").eqNullSafe(F.col("source"))).drop("own")  # a row for each source
        .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)))
    )
    parts = placed.groupBy("source_id", "part").agg(F.sum("size").alias("part_size"))
    parts = parts.select("source_id", "part", (F.sum("part_size").over(Window.partitionBy("source_id").orderBy("part")) - F.col("part_size")).alias("part_start"))
    inside = Window.partitionBy("source_id", "part").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("end", F.sum("size").over(inside)).join(parts, ["source_id", "part"]).withColumn("start", F.col("part_start") + F.col("end") - F.col("size"))
    spans = (
        placed.where("size > 0")
        .select("id", "source_id", "start", "size", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")).alias("block"))
        .withColumn("first", F.greatest(F.lit(0), F.col("block") * block_words - F.col("start")))
        .select("id", "source_id", "block", "first", (F.least("size", (F.col("block") + 1) * block_words - F.col("start")) - F.col("first")).alias("n_words"))
    )

    total_slots = int(slots.sum())
    span_shards = max(1, -(-total_slots // (shard_blocks * SPANS)))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span, start, given in zip(*(column.to_pylist() for column in batch.columns)):
                for shard, (before, taken) in enumerate(_draws(np.array(given, np.int64), shard_blocks, [seed, span]), span * span_shards):
                    for one in np.flatnonzero(taken):
                        count = int(taken[one])
                        draw = start[one] + before[one] + np.arange(count)
                        turn, index = np.divmod(draw, blocks[one])
                        names = mix((turn * len(blocks) + one + 1).astype(np.uint64) + np.uint64(seed << 32))
                        yield pa.record_batch({
                            "shard": np.full(count, shard), "slot": draw, "source_id": np.full(count, one, np.int32), "round": turn,
                            "block": permuted(index, np.full(count, blocks[one]), names),
                        })

    dealt = [(span, start.tolist(), given.tolist()) for span, (start, given) in enumerate(_draws(slots, shard_blocks * span_shards, [seed]))]
    # A fixed number of partitions: these rows are small, but what comes of them isn't.
    plan = spark.createDataFrame(dealt, "span bigint, start array<bigint>, given array<bigint>").repartition(max(1, min(len(dealt), total_slots // TASK_SLOTS)), "span")
    filled = map_batches(plan, fill, "shard bigint, slot bigint, source_id int, round bigint, block bigint")
    # Spark sizes the slots by the few rows they are dealt from, and would broadcast them all.
    pieces = spans.join(filled.hint("merge"), ["source_id", "block"]).select(F.col("id").alias(id), "shard", "slot", "round", "first", "n_words")
    return placed.select(F.col("id").alias(id), "size", "source_size", "target"), pieces


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text", 2 * PIECE_BYTES):
        data, bounds = string_buffer(batch.column("text"))
        words = find_words(data, bounds, hashed=False)
        starts = np.searchsorted(words.row, np.arange(batch.num_rows))
        texts = []
        for row, pieces in enumerate(batch.column("pieces").to_pylist()):
            parts: list[list[int]] = []
            for piece in pieces:
                if parts and parts[-1][0] == piece["round"] and parts[-1][2] == piece["first"]:
                    parts[-1][2] += piece["n_words"]
                else:
                    parts.append([piece["round"], piece["first"], piece["first"] + piece["n_words"]])
            texts.append("\n".join(data[words.start[starts[row] + a] : words.end[starts[row] + b - 1]].tobytes().decode() for _, a, b in parts))
        yield pa.record_batch({"text": pa.array(texts, pa.string()), "others": batch.column("others")})


def mixed_documents(docs: DataFrame, pieces: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents as the mix takes them: each text holds its taken words, as often as they are taken.

    Documents of which nothing is taken are left out.  Other columns stay as
    they are, whatever their names; ids must be unique.
    """
    taken = pieces.groupBy(F.col(id).alias("id")).agg(F.array_sort(F.collect_list(F.struct("round", "first", "n_words"))).alias("pieces"))
    others = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != text)).alias("others")
    joined = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), others).join(taken, "id").select("text", "others", "pieces")
    mixed = map_batches(joined, _cut, joined.drop("pieces").schema)
    return mixed.select(*(F.col("text").alias(text) if name == text else F.col(f"others.`{name}`") for name in docs.columns))
