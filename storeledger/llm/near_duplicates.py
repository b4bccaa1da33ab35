"""Near-duplicate documents: MinHash signatures joined within a Hamming distance.

A signature has 64 MinHash values of a text's five-word shingles.  Two texts of
similarity 0.75 differ in 16 of them on average and in more than 31 once in
thirty thousand cases.  The values are split into 16 chunks of four.  Of any two
signatures that differ in at most 31 places, one chunk differs in one place at
most, so each chunk is entered four times, without one of its values each:
every pair within the distance meets in a bucket.

Within buckets, signatures are tied together where they lie within the
distance; within the groups that this gives, links are confirmed on the whole
shingle sets.  Both searches drop a text from further comparison once it is
tied, and emit one link per text, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.components import connected_components
from storeledger.llm.scratch import map_batches, written
from storeledger.llm.textscan import FOLD, PIECE_BYTES, find_words, mix, sliced, string_buffer, windows

HASHES, CHUNK = 64, 4
MAX_DISTANCE = 2 * (HASHES // CHUNK) - 1
#: Texts of a bucket or group that are compared in one piece; larger ones are cut, and every two cuts compared.
GROUP_ROWS = 4096
#: Bits of the filter that picks the texts to compare.
FILTER_BITS = 1 << 24

_FLIP = mix(np.arange(1, HASHES + 1, dtype=np.uint64))
_TIMES = mix(np.arange(101, HASHES + 101, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one after another, and each text's bounds in them."""
    data, bounds = string_buffer(texts)
    words = find_words(FOLD[data], bounds)
    begin, code = windows(words, length)
    row = words.row[begin]
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    new = np.append(True, (row[1:] != row[:-1]) | (code[1:] != code[:-1]))[: len(row)]
    return code[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def _signatures(length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", PIECE_BYTES):
            code, bounds = shingle_sets(batch.column("text"), length)
            full = np.flatnonzero(bounds[1:] > bounds[:-1])
            least = np.zeros((len(full), HASHES), np.uint64)
            names = np.zeros((2, batch.num_rows), np.uint64)
            if len(full):
                for k in range(HASHES):
                    least[:, k] = np.minimum.reduceat((code ^ _FLIP[k]) * _TIMES[k], bounds[full])
                for k in range(2):
                    names[k, full] = np.add.reduceat(mix(code + np.uint64(k)), bounds[full])
            chunks = mix(least).reshape(len(full), HASHES // CHUNK, CHUNK)
            keys = np.zeros((len(full), HASHES // CHUNK, CHUNK), np.uint64)
            for left_out in range(CHUNK):
                key = np.uint64(left_out) + np.arange(0, HASHES, CHUNK, dtype=np.uint64)[None, :]
                for k in range(CHUNK):
                    if k != left_out:
                        key = mix(key * np.uint64(3) + chunks[:, :, k])
                keys[:, :, left_out] = key
            sizes = np.zeros(batch.num_rows, np.int64)
            sizes[full] = HASHES
            ends = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
            marks = iter((mix(least) & np.uint64(255)).astype(np.uint8))
            yield pa.record_batch({
                "id": batch.column("id"), "n_shingles": np.diff(bounds), "set_a": names[0].view(np.int64), "set_b": names[1].view(np.int64),
                "signature": pa.array([next(marks).tobytes() if size else None for size in sizes], pa.binary()), "keys": pa.ListArray.from_arrays(ends, pa.array(keys.ravel().view(np.int64))),
            })

    return scan


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, those whose key occurs more than once."""
    held = (np.zeros(0, np.int64), np.zeros(0, np.int64), False)  # the last row so far, and whether it is known to be shared
    for batch in batches:
        key, id = (np.concatenate([old, column.to_numpy()]) for old, column in zip(held, batch.columns))
        if len(key):
            next_too = key[1:] == key[:-1]
            shared = np.append(held[2], next_too) | np.append(next_too, False)
            yield pa.record_batch({"key": key[:-1][shared[:-1]], "id": id[:-1][shared[:-1]]})
            held = key[-1:], id[-1:], bool(shared[-1])
    if held[2]:
        yield pa.record_batch({"key": held[0], "id": held[1]})


def in_cuts(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with a column ``cut``, so that any two rows of a key meet under one (key, cut).

    Keys of up to ``GROUP_ROWS`` rows have one cut.  The rows of larger keys
    are dealt to cuts, and copied for each pair of them.
    """
    large = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > GROUP_ROWS).select(key, F.ceil(F.col("n") / (GROUP_ROWS // 2)).cast("int").alias("cuts"))
    own = F.pmod(F.xxhash64("id"), F.col("cuts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("cuts") - 1), lambda other: F.least(own, other) * F.col("cuts") + F.greatest(own, other))
    return rows.join(large, key, "left").withColumn("cut", F.explode(F.when(F.col("cuts").isNull(), F.array(F.lit(0))).otherwise(pairs))).drop("cuts")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole (key, cut) groups of rows sorted by them, many small ones together."""
    held: list[pa.RecordBatch] = []
    group = lambda batch, row: (batch.column("key")[row].as_py(), batch.column("cut")[row].as_py())
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and group(held[-1], -1) != group(batch, 0):
            yield pa.Table.from_batches(held)
            held = []
        key, cut = batch.column("key").to_numpy(), batch.column("cut").to_numpy()
        other = np.flatnonzero((key != key[-1]) | (cut != cut[-1]))
        if len(other):
            yield pa.Table.from_batches([*held, batch.slice(0, other[-1] + 1)])
            held, batch = [], batch.slice(other[-1] + 1)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def spanning_links(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect just what ``near`` connects; ``near(x, others)`` tells which of them x is linked with.

    What has been reached is not compared again, so a group of copies costs
    about one comparison each.
    """
    links, rest = [], np.arange(size)
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            x = reached.pop()
            linked = near(x, rest)
            links += [(x, int(y)) for y in rest[linked]]
            reached += rest[linked].tolist()
            rest = rest[~linked]
    return links


def _tie_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _groups(batches):
        key, cut, id = (table[x].to_numpy() for x in ("key", "cut", "id"))
        marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
        first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (cut[1:] != cut[:-1])))
        sizes = np.diff(np.append(first, len(key)))
        head = np.repeat(first, sizes)
        tied = np.count_nonzero(marks != marks[head], axis=1) <= MAX_DISTANCE
        a, b = [id[head[tied]]], [id[tied]]
        for at in np.flatnonzero(~np.logical_and.reduceat(tied, first)):
            own = marks[first[at] : first[at] + sizes[at]]
            links = spanning_links(len(own), lambda x, others: np.count_nonzero(own[others] != own[x], axis=1) <= MAX_DISTANCE)
            if links:
                x, y = np.array(links).T + first[at]
                a.append(id[x])
                b.append(id[y])
        a, b = np.concatenate(a), np.concatenate(b)
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)])[:, a != b], axis=1)
        yield pa.record_batch({"a": pairs[0], "b": pairs[1]})


def _confirm(percent: int):
    def links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
        sizes = np.array([len(x) for x in sets])
        codes, place = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(place, kind="stable")]
        ends = np.cumsum(np.bincount(place, minlength=len(codes)))
        starts, own = np.append(0, ends[:-1]), np.split(place, np.cumsum(sizes)[:-1])

        def near(x: int, others: np.ndarray) -> np.ndarray:
            low, count = starts[own[x]], ends[own[x]] - starts[own[x]]
            holders = owner[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
            common = np.bincount(holders, minlength=len(sets))[others]
            return 100 * common >= percent * (sizes[x] + sizes[others] - common)

        return spanning_links(len(sets), near)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            key, cut, id = (table[x].to_numpy() for x in ("key", "cut", "id"))
            edges = np.append(np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (cut[1:] != cut[:-1]))), len(key))
            shingles = table["shingles"].combine_chunks()
            shingles = pa.concat_arrays(shingles.chunks) if isinstance(shingles, pa.ChunkedArray) else shingles
            bounds, codes = shingles.offsets.to_numpy(), shingles.values.to_numpy()
            found = [(first + x, first + y) for first, last in zip(edges, edges[1:]) for x, y in links([codes[bounds[k] : bounds[k + 1]] for k in range(first, last)])]
            pairs = id[np.array(found, np.int64).reshape(-1, 2)]
            yield pa.record_batch({"a": pairs[:, 0], "b": pairs[:, 1]})

    return scan


def _sets(length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", 4 * PIECE_BYTES):
            code, bounds = shingle_sets(batch.column("text"), length)
            yield pa.record_batch({"key": batch.column("key"), "id": batch.column("id"), "shingles": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(code.view(np.int64)))})

    return scan


def near_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id may be among ``ids``, so that few texts are shuffled to be joined with them.

    Each id sets a bit of ``FILTER_BITS``.  The bits are sent to all tasks in
    words of 32, so their number is bounded.  More ids let more rows through.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    word, bit = F.shiftright(place, 5).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(id), {FILTER_BITS}) % 32 as int))")
    bits = ids.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    return docs.withColumn("word", word).join(F.broadcast(bits), "word").where(F.col("bits").bitwiseAND(bit) != 0).select(*docs.columns)


def group_near_duplicates(docs: DataFrame, percent: int = 75, length: int = 5, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) per document; ``id`` must be an integer.

    Documents are linked if their shingle sets have ``percent`` of their union
    in common, 75 or more; a component is what links connect, named by its
    smallest id.  A shingle is ``length`` words with A-Z in lower case, or all
    words of a shorter text.  Texts without words, NULL ones too, are linked
    with nothing.  Rows that share an id are taken for one document, linked
    with all that any of them is linked with; rows without an id are linked
    with nothing.  Other columns are ignored.
    """
    if percent < 75:
        raise ValueError("the signatures guarantee links from 75 percent up")
    docs = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    scanned = written(map_batches(docs, _signatures(length), "id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature binary, keys array<bigint>"), "signatures")
    linkable = scanned.where("n_shingles > 0 and id is not null")
    # Equal sets are named by the smallest id that has them; only that one is compared.
    same = written(linkable.groupBy("set_a", "set_b").agg(F.min("id").alias("first")), "equal-sets")
    firsts = written(linkable.select("id", "set_a", "set_b").join(same, ["set_a", "set_b"]).select("id", "first").distinct(), "first-ids")
    unique = linkable.join(same.select(F.col("first").alias("id"), "set_a", "set_b"), ["id", "set_a", "set_b"], "left_semi")
    keys = unique.select(F.explode("keys").alias("key"), "id").repartition("key").sortWithinPartitions("key")
    shared = map_batches(keys, _shared_keys, "key bigint, id bigint")
    buckets = in_cuts(written(shared.join(unique.select("id", "signature"), "id"), "buckets"), "key")
    tied = map_batches(buckets.select("key", "cut", "id", "signature").repartition("key", "cut").sortWithinPartitions("key", "cut"), _tie_signatures, "a bigint, b bigint")
    groups = connected_components(tied).select("id", F.col("component").alias("key"))
    texts = near_ids(docs, groups).join(groups, "id").select("key", "id", "text")
    sets = written(map_batches(texts, _sets(length), "key bigint, id bigint, shingles array<bigint>"), "shingle-sets")
    cuts = in_cuts(sets, "key").select("key", "cut", "id", "shingles").repartition("key", "cut").sortWithinPartitions("key", "cut")
    links = map_batches(cuts, _confirm(percent), "a bigint, b bigint")
    # An id with several texts ties their sets together.
    named = firsts.groupBy("id").agg(F.min("first").alias("first"))
    repeated = firsts.join(named.withColumnRenamed("first", "a"), "id").where("first != a").select("a", F.col("first").alias("b"))
    components = connected_components(links.unionAll(repeated)).select(F.col("id").alias("first"), F.col("component").alias("component_id"))
    components = named.join(components, "first", "left").select("id", F.coalesce("component_id", "first").alias("component_id"))
    return scanned.select("id", "n_shingles").join(components, "id", "left").select(F.col("id").alias(id), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
