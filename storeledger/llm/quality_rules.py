"""Quality rules by distribution: is a text made up like others of its language?

The character classes and the common words of each document are compared with
those of all documents of its language by Jensen-Shannon distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.scratch import map_batches, written
from storeledger.llm.statistics import CHARACTER_CLASSES, character_histogram, text_statistics
from storeledger.llm.textscan import FOLD, PIECE_BYTES, find_words, sliced, string_buffer, strings_at
from storeledger.llm.vocabulary import codes_of

#: A word is common if it makes up one part in so many of a language; so there are at most as many.
COMMON_PARTS = 500
#: Texts are judged beside others of about their length, as the words of short ones scatter more: so many classes each time the length doubles.
LENGTH_CLASSES = 2


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, kind, name, n): characters by class, and words, of each language."""
    for batch in sliced(batches, "text", 4 * PIECE_BYTES):
        data, bounds = string_buffer(batch.column("text"))
        langs = batch.column("lang").dictionary_encode()
        lang = langs.indices.to_numpy()
        words = find_words(FOLD[data], bounds)
        keys = np.stack([lang[words.row].astype(np.uint64), words.code])
        order = np.lexsort(keys[::-1])
        new = np.append(True, (keys[:, order][:, 1:] != keys[:, order][:, :-1]).any(axis=0))[: len(order)]
        first = order[new]
        counts = np.diff(np.append(np.flatnonzero(new), len(order)))
        characters = np.zeros((len(langs.dictionary), len(CHARACTER_CLASSES)), np.int64)
        np.add.at(characters, lang, character_histogram(data, bounds))
        each, kinds = characters.shape
        yield pa.record_batch({
            "lang": pa.concat_arrays([langs.dictionary.take(pa.array(np.repeat(np.arange(each), kinds))), langs.dictionary.take(pa.array(lang[words.row[first]]))]),
            "is_word": pa.array(np.r_[np.zeros(each * kinds, bool), np.ones(len(first), bool)]),
            "name": pa.concat_arrays([pa.array(CHARACTER_CLASSES * each, pa.string()), strings_at(FOLD[data], words.start[first], words.end[first])]),
            "n": pa.array(np.r_[characters.ravel(), counts]),
        })


def language_references(docs: DataFrame) -> DataFrame:
    """(lang, is_word, name, n, share) of character classes and common words, over all ``docs`` (lang, text)."""
    counts = map_batches(docs, _language_counts, "lang string, is_word boolean, name string, n bigint").groupBy("lang", "is_word", "name").agg(F.sum("n").alias("n"))
    counts = written(counts, "language-counts")
    totals = counts.groupBy("lang", "is_word").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), ["lang", "is_word"]).withColumn("share", F.col("n") / F.col("total"))  # a row or two for each language
    return shares.where(~F.col("is_word") | (F.col("n") * COMMON_PARTS >= F.col("total"))).select("lang", "is_word", "name", "n", "share")


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, 0 to 1, between rows of histograms; an empty row is at 0."""
    p = p / np.maximum(p.sum(axis=-1, keepdims=True), 1e-300)
    q = q / np.maximum(q.sum(axis=-1, keepdims=True), 1e-300)
    middle = (p + q) / 2
    gain = lambda x: np.sum(np.where(x > 0, x * np.log2(np.maximum(x, 1e-300) / np.maximum(middle, 1e-300)), 0), axis=-1)
    return np.where(p.sum(axis=-1) > 0, np.sqrt(np.clip((gain(p) + gain(q)) / 2, 0, 1)), 0.0)


def judge_by_distribution(
    docs: DataFrame, max_char_distance: float = 0.25, word_spreads: float = 6.0, least_margin: float = 0.05, min_chars: int = 200, min_words: int = 50, id: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """(id, statistics, char_distance, word_distance, unlike) per document.

    ``unlike`` is true if the character classes of a text lie further than
    allowed from those of its language, or its common words further than is
    usual there: the median distance of texts of the language and of about this
    length, and ``word_spreads`` times what lies between it and the first
    quartile, ``least_margin`` at least.  Too short texts are
    never unlike: histograms of a few characters or words mean nothing.
    Documents without a language are compared with each other.  NULL and
    empty texts have zero counts.  Repeated rows are judged one by one; other
    columns are ignored.
    """
    docs = docs.select(F.col(id).alias("id"), F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(language_references(docs.select("lang", "text")).toArrow().to_pylist())
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        references = {}
        for row in shared.value:
            characters, words = references.setdefault(row["lang"], ({}, {}))
            (words if row["is_word"] else characters)[row["name"]] = row["share"]
        known = {}
        for name, (characters, words) in references.items():
            codes = codes_of(pa.array(list(words), pa.string()))
            order = np.argsort(codes)
            shares = np.array(list(words.values()), float)[order]
            known[name] = np.array([characters.get(x, 0) for x in CHARACTER_CLASSES]), codes[order], np.append(shares, max(0, 1 - shares.sum()))
        for batch in sliced(batches, "text", 2 * PIECE_BYTES):
            figures, _, data, bounds = text_statistics(batch.column("text"))
            words = find_words(FOLD[data], bounds)
            characters = np.stack([figures[x] for x in CHARACTER_CLASSES], axis=1)
            far = np.zeros((2, batch.num_rows))
            langs = batch.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy()
            for k, name in enumerate(langs.dictionary.to_pylist()):
                expected, codes, shares = known[name]
                rows = np.flatnonzero(lang == k)
                far[0, rows] = js_distance(characters[rows], expected)
                here = lang[words.row] == k
                at = np.minimum(np.searchsorted(codes, words.code[here]), max(len(codes) - 1, 0))
                at = np.where(codes[at] == words.code[here], at, len(codes)) if len(codes) else at
                place = np.searchsorted(rows, words.row[here])
                found = np.bincount(place * len(shares) + at, minlength=len(rows) * len(shares)).reshape(len(rows), -1)
                far[1, rows] = js_distance(found, shares)
            unlike = (far[0] > max_char_distance) & (characters.sum(axis=1) >= min_chars)
            length = np.where(figures["n_words"] >= min_words, LENGTH_CLASSES * np.log2(np.maximum(figures["n_words"], 1)), -1).astype(np.int32)
            yield pa.record_batch({
                "id": batch.column("id"), **{x: pa.array(figures[x]) for x in names}, "char_distance": far[0], "word_distance": far[1], "unlike": unlike,
                "lang": batch.column("lang"), "length": length,
            })

    kind = docs.schema["id"].dataType.simpleString()
    columns = ", ".join(f"{x} bigint" for x in names)
    judged = written(map_batches(docs, scan, f"id {kind}, {columns}, char_distance double, word_distance double, unlike boolean, lang string, length int"), "distances")
    usual = judged.where("length >= 0").groupBy("lang", "length").agg(F.percentile_approx("word_distance", [0.25, 0.5]).alias("usual"))
    low, middle = F.get("usual", F.lit(0)), F.get("usual", F.lit(1))
    limits = usual.select("lang", "length", (middle + F.greatest(word_spreads * (middle - low), F.lit(least_margin))).alias("limit"))
    joined = judged.join(F.broadcast(limits), ["lang", "length"], "left")  # some dozens of rows for each language
    unlike = F.col("unlike") | F.coalesce(F.col("word_distance") > F.col("limit"), F.lit(False))
    return joined.select(F.col("id").alias(id), *names, "char_distance", "word_distance", unlike.alias("unlike"))
