"""Token counts per document without token ids.

The pieces of each distinct pre-token are counted once and joined to the
frequencies of pre-tokens per document.  A pre-token is here what stands
between white space: the tokenizer must not merge across white space, which
``count_tokens`` verifies on a probe.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm import tokenizers
from storeledger.llm.scratch import map_batches, written
from storeledger.llm.textscan import PIECE_BYTES, find_words, sliced, string_buffer, strings_at
from storeledger.llm.vocabulary import Lookup, count_words, frequent


def _check_splits(content: str) -> None:
    encode = lambda text: tokenizers.load(content).encode(text, add_special_tokens=False).ids
    if encode(" one\n two, 3 ") != encode("one") + encode("two,") + encode("3"):
        raise ValueError("this tokenizer keeps or merges white space; its pre-tokens can't be counted apart")


def _pieces(content: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                found = tokenizers.load(content).encode_batch_fast(part.column("word").to_pylist(), add_special_tokens=False)
                yield pa.record_batch({"word": part.column("word"), "n": part.column("n"), "pieces": pa.array([len(x) for x in found], pa.int32())})

    return count


def count_tokens(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) per document; ``tokenizer`` is the content of a tokenizer file.

    NULL and empty texts have no tokens.  Rows that share an id, NULL included,
    count as one document, with their sums.  Other columns are ignored.
    """
    _check_splits(tokenizer)
    spark = docs.sparkSession
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    shared = spark.sparkContext.broadcast(tokenizer)
    vocabulary = written(map_batches(count_words(docs), lambda b: _pieces(shared.value)(b), "word string, n bigint, pieces int"), "pieces")
    total = vocabulary.agg(F.sum("n")).first()[0] or 0
    common = spark.sparkContext.broadcast(frequent(vocabulary, total))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, pieces = Lookup(common.value["word"]), np.append(common.value["pieces"].to_numpy(), 0)
        for batch in sliced(batches, "text", 8 * PIECE_BYTES):
            data, bounds = string_buffer(batch.column("text"))
            words, rows = find_words(data, bounds), batch.num_rows
            at = lookup.find(words.code)
            known = np.bincount(words.row, weights=pieces[at], minlength=rows).astype(np.int64)
            rare = np.flatnonzero(at < 0)
            rare = rare[np.lexsort((words.code[rare], words.row[rare]))]
            new = np.r_[True, (words.code[rare][1:] != words.code[rare][:-1]) | (words.row[rare][1:] != words.row[rare][:-1])][: len(rare)]
            times = np.diff(np.r_[np.flatnonzero(new), len(rare)])
            rare = rare[new]
            # A word holds no space, so these rows match nothing; the number spreads them.
            own = pc.binary_join_element_wise(" ", pc.cast(pa.array(np.arange(rows)), pa.string()), "")
            yield pa.record_batch({
                "id": pa.concat_arrays([batch.column("id"), batch.column("id").take(pa.array(words.row[rare]))]),
                "word": pa.concat_arrays([own, strings_at(data, words.start[rare], words.end[rare])]),
                "times": pa.array(np.r_[np.zeros(rows, np.int32), times.astype(np.int32)]),
                "n_tokens": pa.array(np.r_[known, np.zeros(len(rare), np.int64)]),
                "n_bytes": pa.array(np.r_[np.diff(bounds), np.zeros(len(rare), np.int64)]),
            })

    kind = docs.schema["id"].dataType.simpleString()
    found = map_batches(docs, scan, f"id {kind}, word string, times int, n_tokens bigint, n_bytes bigint")
    return (
        found.join(vocabulary.select("word", "pieces"), "word", "left")
        .groupBy("id")
        .agg(F.sum("n_bytes").alias("n_bytes"), F.sum(F.col("n_tokens") + F.coalesce(F.col("times") * F.col("pieces"), F.lit(0))).alias("n_tokens"))
        .withColumnRenamed("id", id)
    )
