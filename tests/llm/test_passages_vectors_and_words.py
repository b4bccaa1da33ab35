"""Passage removal, hard negatives and spelling variants against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeledger.llm import hard_negatives, repeated_passages, reports, spelling

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def without_repeats(texts, length):
    """Kept words of each (id, text), in the order of ids."""
    seen, kept = set(), {}
    for id, text in sorted(texts.items()):
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - length + 1):
            window = tuple(words[k : k + length])
            if window in seen:
                gone.update(range(k, k + length))
            seen.add(window)
        kept[id] = len(words), len(gone), " ".join(word for k, word in enumerate(words) if k not in gone)
    return kept


@pytest.mark.parametrize("slice_bytes", [4 << 20, 3000])
def test_repeated_passages(spark, data_root, slice_bytes, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", slice_bytes)
    docs = spark.read.parquet(str(data_root / "odd" / "documents.parquet"))
    texts = {row["doc_id"]: row["text"] for row in docs.select("doc_id", "text").collect()}
    found = {row["doc_id"]: tuple(row)[1:] for row in repeated_passages.remove_repeated_passages(docs).collect()}
    assert found == without_repeats(texts, 20)


@pytest.mark.parametrize("length", [2, 5, 20, 21])
def test_passages_that_overlap_themselves(spark, length):
    # Made up: texts of few different words, which repeat at many distances.
    rng = np.random.default_rng(length)
    texts = {k: " ".join(rng.choice(["a", "b"], rng.integers(0, 70), p=[0.95, 0.05])) for k in range(-20, 40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
    found = {row["doc_id"]: tuple(row)[1:] for row in repeated_passages.remove_repeated_passages(docs, length).collect()}
    assert found == without_repeats(texts, length)


def test_a_full_sketch_loses_nothing(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "_cells", lambda shingles: shingles * np.uint64(0))
    texts = {k: " ".join(f"w{j}" for j in range(k, k + 40)) for k in range(0, 100, 10)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert {row["doc_id"]: tuple(row)[1:] for row in repeated_passages.remove_repeated_passages(docs).collect()} == without_repeats(texts, 20)


def test_passages_of_odd_rows(spark):
    # Made up: NULLs, ids that are missing or repeat, an endless text, and columns named like results.
    long = " ".join(f"w{k}" for k in range(30))
    rows = [(1, None, 1, "x"), (2, "", 1, "x"), (3, long, 1, "x"), (3, long, 1, "x"), (None, long, None, None), (4, f"other\n{long} ", 1, "x"), (5, "y " * 100_000, 1, "x"), (6, "z" * 300_000, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_words int, version string")
    found = Counter((row["doc_id"], row["n_words"], row["n_removed"]) for row in repeated_passages.remove_repeated_passages(docs).collect())
    assert found == Counter({(3, 30, 0): 2, (1, 0, 0): 1, (2, 0, 0): 1, (None, 30, 0): 1, (4, 31, 30): 1, (5, 100_000, 99_999): 1, (6, 1, 0): 1})
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_digest_of_kept_words(spark, tmp_path):
    spark.createDataFrame([(1, " a \n b ")], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    row = reports.repeated_passage_removal(spark, str(tmp_path)).first()
    assert tuple(row) == (1, 2, 0, "c8687a08aa5d6ed2044328fa6a697ab8e96dc34291e8c2034ae8c38e6fcc6d65")


def mined(rows, positives=5, negatives=3):
    """Hard negatives of every third of the (id, label, vector) rows, by comparing it with all."""
    score = lambda a, b: int(np.floor(256 * np.array(a[2])) @ np.floor(256 * np.array(b[2])))
    for a in rows:
        if a[0] % 3 == 0:
            ranked = sorted((-score(a, b), b[0], b[1]) for b in rows if b[0] != a[0])
            for p, positive, _ in [x for x in ranked if x[2] == a[1]][:positives]:
                fits = [x for x in ranked if x[2] != a[1] and 50 * -p <= 100 * -x[0] <= 95 * -p]
                yield from ((a[0], positive, k + 1, id, -p, -n) for k, (n, id, _) in enumerate(fits[:negatives]))


@pytest.mark.parametrize("members, listed, step", [(2048, 4096, 256), (10, 40, 7)])
def test_hard_negatives(spark, members, listed, step, monkeypatch):
    for name, value in (("MEMBERS", members), ("LISTED", listed), ("STEP", step)):
        monkeypatch.setattr(hard_negatives, name, value)
    # Made up: vectors near a few directions, of different lengths and with many equal ones.
    rng = np.random.default_rng(1)
    around = rng.normal(size=(4, 6))
    rows = [(k, int(rng.integers(3)), (np.round(4 * (around[k % 4] + 0.5 * rng.normal(size=6))) / 4 * rng.choice([0.5, 1, 3])).tolist()) for k in range(200)]
    odd = [(300, None, [1.0] * 6), (303, 1, None), (306, 1, [1.0, None]), (309, 1, [float("nan")] * 6), (312, 1, [float("inf")] * 6), (None, 1, [1.0] * 6), (315, 1, []), rows[3]]
    vectors = spark.createDataFrame([(*row, 1) for row in rows + odd], "vec_id bigint, label int, embedding array<double>, score int")
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 3 == 0)
    assert {tuple(row) for row in found.collect()} == set(mined(rows))
    assert found.count() == len(set(mined(rows)))
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_vectors_of_different_lengths_and_sizes(spark):
    rows = [(0, 1, [1.0, 1.0]), (1, 1, [1.0]), (2, 2, [0.75, 0.0, 9.0]), (3, 2, [1e300]), (4, 1, [0.0, 0.0])]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>"), F.col("vec_id") == 0)
    assert [tuple(row) for row in found.collect()] == [(0, 1, 1, 2, 65536, 49152)]


def spelt(texts, times=5):
    counts = Counter(re.sub("[A-Z]", lambda m: m.group().lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    holders, near = defaultdict(set), defaultdict(set)
    for word in counts:
        for k in range(len(word)):
            holders[word[:k], word[k + 1 :]].add(word)  # replaced
            if (shorter := word[:k] + word[k + 1 :]) in counts:
                near[word].add(shorter)
                near[shorter].add(word)
    for group in holders.values():
        for word in group:
            near[word] |= group - {word}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= times * n else None
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, n, len(near[word]), counts.get(form[word])


def test_spelling_variants(spark, data_root):
    docs = spark.read.parquet(str(data_root / "odd" / "documents.parquet"))
    found = {tuple(row) for row in spelling.group_spellings(docs).collect()}
    assert found == set(spelt([row["text"] for row in docs.select("text").collect()]))
    assert any(row[1] and row[2] != row[1] for row in found)


def test_long_ways_and_odd_words(spark):
    # Made up: each word is one letter from the next, which is twice as frequent; letters with marks; a very long word.
    chain = ["aaaaaa", "aaaaab", "aaaabb", "aaabbb", "aabbbb", "abbbbb", "bbbbbb", "bbbbbbé", "bbbbbÉé", "×÷bbbbÿ"]
    texts = [" ".join([word] * (5 * 2**k)) for k, word in enumerate(chain)] + [None, "", "ABBBBB"]
    endless = "x" * 100_000
    docs = spark.createDataFrame([(text, 1, "y") for text in [*texts, *[endless] * 5]], "text string, n int, word string")
    found = {tuple(row) for row in spelling.group_spellings(docs, times=2).collect()}
    assert found == {*spelt(texts, 2), (endless, None, endless, 5, 0, None)}
    assert spelling.group_spellings(docs.limit(0)).count() == 0


def test_the_driver_holds_no_signatures(spark):
    words = spelling.written(spark.range(1000).select(F.concat(F.lit("word"), F.col("id").cast("string")).alias("word"), F.lit(5).cast("bigint").alias("n")), "words")
    near = spelling.near_words(words, 6)
    assert near.count() > 0
    assert "Broadcast" not in near._jdf.queryExecution().toString()
