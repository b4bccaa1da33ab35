"""Token ids of a corpus as succinct shards: one wavelet matrix per shard.

The shards are the rows of a Parquet table in ascending order of document id,
written by Spark, so a lost executor leaves no half-written shard behind.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm import tokenizers
from storeledger.llm.scratch import map_batches
from storeledger.llm.textscan import PIECE_BYTES, sliced
from storeledger.llm.wavelet import WaveletMatrix

#: A shard is closed by the document with which it reaches so many ids.
SHARD_TOKENS = 1 << 20
#: Distinct words whose ids a worker remembers.
REMEMBERED_WORDS = 700_000
#: New words that the tokenizer gets as one text.
JOINED_WORDS = 1000

_SPACE_BEFORE_SPACE = re.compile(r" (?:\s|\Z)")
_WORD_START = re.compile(r" (?=\S)")


class _Encoder:
    """Ids, as bytes, of texts by a byte-level tokenizer that sees each word once.

    Such a tokenizer never merges across a space that a non-space follows, so
    these spaces cut a text into parts with ids of their own.  Texts that hold
    a special token are left to the tokenizer whole.
    """

    def __init__(self, content: str):
        self.tokenizer = tokenizers.load(content)
        self.kind = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.begins = np.zeros(self.tokenizer.get_vocab_size(), bool)  # per id, whether it begins with a space, which the vocabulary writes as \u0120
        self.begins[[id for token, id in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [array(self.kind, found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _parts(self, text: str) -> list[str]:
        """Words without the space before them; the first, which has none, is marked by one more."""
        if any(token in text for token in self.special):
            return []
        parts = _WORD_START.split(text) if _SPACE_BEFORE_SPACE.search(text) else text.split(" ")
        parts[0] = " " + parts[0]
        return parts

    def _new(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words, many at once: in a text of words without spaces, each id with a space begins the next word."""
        plain = [word for word in words if word and " " not in word and not word[0].isspace()]
        groups = [plain[k : k + JOINED_WORDS] for k in range(0, len(plain), JOINED_WORDS)]
        found: dict[str, bytes] = {}
        for group, ids in zip(groups, self._whole(["".join([" " + word for word in group]) for group in groups])):
            width = array(self.kind).itemsize
            starts = (np.flatnonzero(self.begins[np.frombuffer(ids, self.kind)]) * width).tolist()
            if len(starts) == len(group):
                found.update(zip(group, map(ids.__getitem__, map(slice, starts, [*starts[1:], len(ids)]))))
        rest = [word for word in words if word not in found]
        return found | dict(zip(rest, self._whole([word[1:] if word[:1] == " " else " " + word for word in rest])))

    def encode(self, texts: list[str], remembered: int = REMEMBERED_WORDS) -> list[bytes]:
        cut = [self._parts(text) for text in texts]
        new = list(set().union(*cut).difference(self.known))
        found = self._new(new)
        if len(self.known) + len(found) <= remembered:
            self.known.update(found)
            found = {}
        known = self.known
        return [b"".join([known.get(word) or found.get(word, b"") for word in parts]) if parts else self._whole([text])[0] for text, parts in zip(texts, cut)]


@lru_cache(maxsize=1)
def _encoder(content: str) -> _Encoder:
    return _Encoder(content)


def _shard_rows(tokenizer: str, end_id: int, kind: pa.DataType, remembered: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(tokenizer)
    dtype = np.dtype(encoder.kind)
    end, part = np.array([end_id], dtype).tobytes(), TaskContext.get().partitionId()
    ids, sizes, texts, held, shard = [], [], [], 0, 0

    def closed() -> pa.RecordBatch:
        matrix = WaveletMatrix.build(np.frombuffer(b"".join(texts), dtype))
        alphabet, planes = matrix.dump()
        return pa.record_batch({
            "part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()), "n_tokens": pa.array([matrix.size], pa.int64()),
            "ids": pa.array([ids], pa.list_(kind)), "sizes": pa.array([sizes], pa.list_(pa.int64())),
            "alphabet": pa.array([alphabet], pa.binary()), "planes": pa.array([planes], pa.binary()),
        })

    for batch in sliced(batches, "text", 4 * PIECE_BYTES):
        found = encoder.encode([text or "" for text in batch.column("text").to_pylist()], remembered)
        for id, text in zip(batch.column("id").to_pylist(), found):
            ids.append(id)
            texts.append(text + end)
            sizes.append(len(texts[-1]) // dtype.itemsize)
            held += sizes[-1]
            if held >= SHARD_TOKENS:
                yield closed()
                ids, sizes, texts, held, shard = [], [], [], 0, shard + 1
    if ids:
        yield closed()


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, id: str = "doc_id", text: str = "text", remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """Encode all texts and write them to ``path``; returns the shards as read back.

    ``tokenizer`` is the content of a byte-level tokenizer file; ``end_id``
    closes each document.  NULL texts are empty.  Documents stand in ascending
    order of id, NULL first, and of text where ids repeat.  Other columns are
    ignored.  An existing ``path`` is an error.

    Each Python worker keeps the ids of up to ``remembered`` words, a few
    hundred bytes each, for as long as it lives.  Give fewer where other jobs follow in
    the same session; the result is the same.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = docs.schema["id"].dataType
    shared = spark.sparkContext.broadcast(tokenizer)
    arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind.simpleString()]
    ordered = docs.repartitionByRange("id").sortWithinPartitions("id", "text")
    rows = map_batches(
        ordered,
        lambda batches: _shard_rows(shared.value, end_id, arrow, remembered, batches),
        f"part int, shard int, n_tokens bigint, ids array<{kind.simpleString()}>, sizes array<bigint>, alphabet binary, planes binary",
    )
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def document_digests(shards: DataFrame, id: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids_crc32) per document, decoded from the shards.

    ``start`` counts the ids of all documents before this one; the checksum
    covers the ids as little-endian unsigned 32-bit integers.
    """
    kind = shards.schema["ids"].dataType.elementType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                matrix = WaveletMatrix.load(row.column("alphabet")[0].as_py(), row.column("planes")[0].as_py(), row.column("n_tokens")[0].as_py())
                ids, sizes = matrix.ids(), row.column("sizes")[0].values.to_numpy()
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[end - size : end]) for size, end in zip(sizes, ends)]
                yield pa.record_batch({
                    "part": pa.array(np.full(len(sizes), row.column("part")[0].as_py(), np.int32)), "shard": pa.array(np.full(len(sizes), row.column("shard")[0].as_py(), np.int32)),
                    "id": row.column("ids")[0].values, "start": pa.array(ends - sizes), "n_tokens": pa.array(sizes), "ids_crc32": pa.array(sums, pa.int64()),
                })

    found = map_batches(shards.select("part", "shard", "n_tokens", "ids", "sizes", "alphabet", "planes"), digest, f"part int, shard int, id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")
    sizes = shards.select("part", "shard", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))  # a row for each written partition
    before = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    starts = sizes.withColumn("before", before).join(parts, "part").select("part", "shard", (F.col("before") + F.col("before_part")).alias("before"))
    return found.join(starts, ["part", "shard"]).select(F.col("id").alias(id), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
