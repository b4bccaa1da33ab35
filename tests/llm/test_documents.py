"""Each operator against a plain Python version, over the table of odd documents and rows made up here."""

from __future__ import annotations

import hashlib
import math
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storeledger.llm import contamination, language_model, line_dedup, mixing, near_duplicates, privacy, quality_model, quality_rules, reports, token_counts, token_shards, tokenizers
from storeledger.llm.scratch import shared_folder
from storeledger.llm.wavelet import WaveletMatrix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_words int, word string"


def fold(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def shingles(text):
    words = WORD.findall(fold(text))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return spark.read.parquet(str(data_root / "odd" / "documents.parquet"))


@pytest.fixture(scope="module")
def texts(docs):
    return {row["doc_id"]: row["text"] for row in docs.select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Made up: NULLs, empty and endless texts, repeated rows, and columns named like results."""
    rows = [(1, None, None, None, 1, "a"), (2, "", "en", "s", 1, "a"), (3, "same text\nhere  ", "en", "s", 1, "a"), (3, "same text\nhere  ", "en", "s", 1, "a"),
            (None, "no id", None, "s", None, None), (4, "x" * 300_000, "en", None, 1, "a"), (5, "w " * 60_000, "en", "s", 1, "a"), (6, " \n\t ", "en", "s", 1, "a")]
    return spark.createDataFrame(rows, SCHEMA)


def test_token_counts(docs, texts):
    content = tokenizers.tokenizer_file("word_bpe_49k.json")
    encode = tokenizers.load(content).encode
    for row in token_counts.count_tokens(docs, content).collect():
        text = texts[row["doc_id"]] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(encode(text, add_special_tokens=False).ids))


@pytest.mark.parametrize("remembered", [0, 700_000])
def test_token_shards(spark, docs, texts, remembered):
    content = tokenizers.tokenizer_file("byte_bpe_50k.json")
    found = token_shards.document_digests(token_shards.write_token_shards(docs, shared_folder(spark, "test"), content, 0, remembered=remembered)).orderBy("doc_id").collect()
    start = 0
    for row, id in zip(found, sorted(texts), strict=True):
        ids = np.array([*tokenizers.load(content).encode(texts[id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(row) == (id, start, len(ids), zlib.crc32(ids))
        start += len(ids)


@pytest.mark.parametrize("text", ["a   b", "a \n b", "\n\n  x  ", "<|endoftext|> a  <|endoftext|>", "", " lead", "a  b \x1c c  \x85 d", "don't  can't", "x \t\ty\t z "])
def test_word_by_word_encoding(text):
    content = tokenizers.tokenizer_file("byte_bpe_50k.json")
    encoder = token_shards._encoder(content)
    assert np.frombuffer(encoder.encode([text])[0], encoder.kind).tolist() == tokenizers.load(content).encode(text, add_special_tokens=False).ids


def test_many_new_words_are_encoded_as_within_their_texts():
    encoder = token_shards._Encoder(tokenizers.tokenizer_file("byte_bpe_50k.json"))
    # Made up: more distinct words than are joined at once, some with white space of other kinds inside.
    rng = np.random.default_rng(1)
    texts = [" ".join("".join(rng.choice(list("abé漢1',\n\t\u3000\u0120"), 6)) for _ in range(60)) for _ in range(50)]
    assert encoder.encode(texts) == encoder._whole(texts)


@pytest.mark.parametrize("ids", [[], [7], [7, 7, 7], np.arange(512) % 5, np.random.default_rng(2).integers(0, 90, 1003) ** 2])
def test_wavelet_matrix_answers_in_place(ids):
    ids = np.array(ids, np.uint16)
    built = WaveletMatrix.build(ids)
    matrix = WaveletMatrix.load(*built.dump(), built.size)
    assert matrix.ids().tolist() == matrix.access(np.arange(len(ids))).tolist() == ids.tolist()
    for id in {*ids.tolist(), 3}:
        assert matrix.locate(id).tolist() == np.flatnonzero(ids == id).tolist()
        assert [matrix.count(id, end) for end in (0, len(ids) // 2, len(ids))] == [(ids[:end] == id).sum() for end in (0, len(ids) // 2, len(ids))]


def test_line_dedup(docs, texts):
    key = lambda line: fold(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for id, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(id)
    repeated = lambda line, id: len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and id != max(holders[key(line)])
    for row in line_dedup.drop_repeated_lines(docs).collect():
        lines = (texts[row["doc_id"]] or "").split("\n")
        kept = [line for line in lines if not repeated(line, row["doc_id"])]
        assert tuple(row)[1:] == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_mix_meets_targets(docs):
    mixed, pieces = mixing.mix_sources(docs)
    taken = {row[0]: row[1] for row in pieces.groupBy("doc_id").agg(F.sum("n_words")).collect()}
    by_source = defaultdict(lambda: [0, 0.0])
    for row in mixed.join(docs.select("doc_id", "source"), "doc_id").collect():
        assert taken.get(row["doc_id"], 0) <= 2 * row["size"]
        by_source[row["source"]][0] += taken.get(row["doc_id"], 0)
        by_source[row["source"]][1] = row["target"]
    assert all(abs(words - target) <= 0.02 * target + 128 for words, target in by_source.values())
    again = {row[0]: row[1] for row in mixing.mix_sources(docs)[1].groupBy("doc_id").agg(F.sum("n_words")).collect()}
    assert taken == again


def test_mix_fills_every_shard(docs, monkeypatch):
    monkeypatch.setattr(mixing, "SPANS", 3)
    monkeypatch.setattr(mixing, "TASK_SLOTS", 50)
    pieces = mixing.mix_sources(docs, shard_blocks=16)[1].join(docs.select("doc_id", "source"), "doc_id")
    slots = [row[1] for row in pieces.groupBy("shard").agg(F.count_distinct(F.struct("source", "slot"))).orderBy("shard").collect()]
    assert len(slots) > 6 and set(slots[:-1]) == {16} and slots[-1] <= 16


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 5, 64, 1000):
        assert sorted(mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 9, np.uint64))) == list(range(size))


def test_personal_data_spans(spark):
    # Made-up addresses and numbers.
    text = "a@b.c+d@e.f @x.y q@r 1.2.3.4.5.6.7.8 000255.1.1.1 256.1.1.1 card 4111 1111 1111 1111 é\U0001f600 +49 (0)30 1234567 x"
    row = reports.personal_data_report(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    spans = [(kind, text[int(a) : int(b)]) for kind, a, b in (span.split(":") for span in row["spans"].split(","))]
    assert spans == [("email", "a@b.c"), ("email", "+d@e.f"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("ip", "000255.1.1.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (0)30 1234567")]
    assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()


def test_disclosing_words_are_removed(spark):
    # Made up: one name stands by one address in every text, in different surroundings.
    rows = [(k, f"word{'abcdefgh'[k]} asks Zebulon at zeb@mail.example today") for k in range(4)] + [(k, "somebody asks about the weather at noon today") for k in range(4, 60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    clean = {row["doc_id"]: row["text"] for row in privacy.sanitised(docs, privacy.find_disclosures(docs)).collect()}
    assert "Zebulon" not in clean[0] and "[email]" in clean[0] and "asks" in clean[0]
    assert clean[10] == rows[10][1]


def test_disclosing_words_are_removed_everywhere(spark):
    # Made up: each address occurs once; a name stands far from those of one domain, and in a text without any.
    far = " and so on" * 20
    rows = [(k, f"Zebulon{far} write to {'abcdefgh'[k]}{k}@zeb.example {'stuvwxyz'[k]}") for k in range(6)] + [(6, f"Ask zebulon{far}"), (None, f"Or Zebulon{far}")]
    rows += [(k, f"somebody may write to us{far}") for k in range(10, 100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    spans = {row["doc_id"]: [span["value"] for span in row["disclosing"]] for row in privacy.find_disclosures(docs).collect()}
    assert {id: found for id, found in spans.items() if found} == {**dict.fromkeys([*range(6), None], ["Zebulon"]), 6: ["zebulon"]}


@pytest.mark.parametrize("cut", [4096, 8])
def test_near_duplicates(docs, texts, cut, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_ROWS", cut)
    sets = {id: shingles(text) for id, text in texts.items()}
    holders, name = defaultdict(list), {id: id for id in sets}

    def root(id):
        while name[id] != id:
            id = name[id]
        return id

    for id, own in sets.items():
        for other, common in Counter(x for part in own for x in holders[part]).items():
            if 100 * common >= 75 * (len(own) + len(sets[other]) - common):
                a, b = sorted((root(id), root(other)))
                name[b] = a
        for part in own:
            holders[part].append(id)
    for row in near_duplicates.group_near_duplicates(docs).collect():
        assert tuple(row) == (row["doc_id"], len(sets[row["doc_id"]]), root(row["doc_id"]))


@pytest.mark.parametrize("test_bytes", [32 << 20, 3000])
def test_contamination(spark, docs, texts, data_root, test_bytes, monkeypatch):
    monkeypatch.setattr(contamination, "TEST_BYTES", test_bytes)
    items = spark.read.parquet(str(data_root / "odd" / "benchmark.parquet"))
    word, passages = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), defaultdict(set)
    for row in items.collect():
        words = word.findall(fold(row["text"]))
        for k in range(max(1, len(words) - 12)) if words else ():
            passages[tuple(words[k : k + 13])].add(row["item_id"])
    for row in contamination.find_test_passages(docs, items).collect():
        words, hit, found = word.findall(fold(texts[row["doc_id"]])), set(), set()
        for size in {len(passage) for passage in passages}:
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in passages:
                    hit.update(range(k, k + size))
                    found |= passages[tuple(words[k : k + size])]
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(found))


def test_language_model(docs, texts):
    taught = lambda id: zlib.crc32(str(id).encode()) % 7 != 2
    tokens = {id: [*WORD.findall(fold(text)), ""] for id, text in texts.items()}
    counts = Counter(word for id, words in tokens.items() if taught(id) for word in words)
    total, base, score = sum(counts.values()), 0, 0
    for row in language_model.score_texts(docs, ~reports.held_out("doc_id", 7, 2)).collect():
        words = tokens[row["doc_id"]]
        expected = sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in words)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(word in counts for word in words), total)
        assert row["base_score"] == pytest.approx(expected)
        if not taught(row["doc_id"]):
            base, score = base + expected, score + row["score"]
    assert score > base


def test_every_word_is_a_context(spark):
    # Made up: sixty words that are equally frequent, each always followed by the same one.
    rng = np.random.default_rng(3)
    text = lambda: " ".join(f"a{k} b{k}" for k in rng.permutation(60))
    rows = [(id, text()) for id in range(40)] + [(100, "a7 b7"), (101, "a7 b8"), (102, "a59 b59"), (103, "a59 b7")]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") < 100)
    score = {row["doc_id"]: row["score"] for row in found.collect()}
    assert score[100] > score[101] + 1 and score[102] > score[103] + 1


def test_probabilities_sum_to_one():
    counts = np.array([[5, 0], [1, 2], [0, 1]])
    tables, root = np.minimum(counts, 2), np.ones(3, int)
    sample = language_model.Restaurants(counts.sum(axis=0), tables.sum(axis=0), 3, 3, (0.5, 0.5))
    none = np.zeros((1, 2), int)
    assert sample.probability(counts, tables, root).sum(axis=0) + sample.probability(none, none, none[:, 0])[0] == pytest.approx(1)


def test_quality_model_on_held_out_labels(spark, docs, data_root):
    labels = spark.read.parquet(str(data_root / "odd" / "labels.parquet")).where("quality is not null")
    out = reports.held_out("doc_id", 5, 0)
    scores = quality_model.score_quality(docs, quality_model.fit_quality_model(docs, labels.where(~out)))
    rows = scores.where(out).join(labels, "doc_id").collect()
    good, bad = ([row["score"] for row in rows if row["quality"] == label] for label in (1, 0))
    assert np.mean([a > b for a in good for b in bad]) > 0.9


def test_quality_rule_counts(docs, texts):
    for row in quality_rules.judge_by_distribution(docs).collect():
        text = texts[row["doc_id"]] or ""
        words, seen, again = WORD.findall(text), set(), 0
        runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(k, k + 5)}
        for line in text.split("\n"):
            again += bool(WORD.search(line)) and line in seen
            seen.add(line)
        assert tuple(row)[1:6] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(repeated))


def _scan_peak(scan, columns: dict) -> float:
    """Megabytes that numpy and Python hold at most while a scan reads one batch of 16 MB of made-up words."""
    text = " ".join(np.random.default_rng(1).integers(0, 10**6, 2400).astype(str))[:16_000]
    batch = pa.record_batch({"text": pa.array([text] * 1000), **{name: pa.array([value] * 1000) for name, value in columns.items()}})
    tracemalloc.start()
    try:
        for _ in scan(iter([batch])):
            pass
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_counting_a_language_takes_little_memory():
    assert _scan_peak(quality_rules._language_counts, {"lang": "en"}) < 160


def test_cutting_mixed_texts_takes_little_memory():
    pieces = [{"round": 0, "first": 0, "n_words": 2000}]
    assert _scan_peak(mixing._cut, {"pieces": pieces, "others": {"id": 1}}) < 50


def test_texts_of_another_language_are_unlike(spark):
    # Made up: two languages of the same letters, each with common words of its own and many rare ones.
    rng = np.random.default_rng(5)
    common = {lang: [f"{lang}{'abcdefghij'[k // 10]}{'abcdefghij'[k % 10]}" for k in range(60)] for lang in ("xo", "yu")}
    chances = 1 / np.arange(1, 61)

    def text(lang):
        words = rng.choice(common[lang], 200, p=chances / chances.sum())
        return " ".join(word if often else "".join(rng.choice(list("abcdefghij"), 5)) for word, often in zip(words, rng.random(200) < 0.35))

    rows = [(k, text(lang), lang) for k, lang in enumerate(["xo", "yu"] * 60)] + [(1000, text("yu"), "xo"), (1001, text("xo"), "yu")]
    found = quality_rules.judge_by_distribution(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert {row["doc_id"] for row in found.where("unlike").collect()} == {1000, 1001}


def operators(spark):
    tests = spark.createDataFrame([(1, "same text"), (2, None)], "item_id bigint, text string")
    labels = spark.createDataFrame([(2, 0), (3, 1), (None, 1)], "doc_id bigint, quality int")
    return {
        "token counts": lambda docs: token_counts.count_tokens(docs, tokenizers.tokenizer_file("word_bpe_49k.json")),
        "token shards": lambda docs: token_shards.document_digests(token_shards.write_token_shards(docs, shared_folder(spark, "test"), tokenizers.tokenizer_file("byte_bpe_50k.json"), 0)),
        "lines": line_dedup.drop_repeated_lines,
        "mix": lambda docs: mixing.mix_sources(docs)[0],
        "privacy": privacy.find_disclosures,
        "near-duplicates": near_duplicates.group_near_duplicates,
        "contamination": lambda docs: contamination.find_test_passages(docs, tests),
        "language model": lambda docs: language_model.score_texts(docs, F.lit(True)),
        "quality model": lambda docs: quality_model.score_quality(docs, quality_model.fit_quality_model(docs, labels)),
        "quality rules": quality_rules.judge_by_distribution,
    }


@pytest.mark.parametrize("name", ["token counts", "token shards", "lines", "mix", "privacy", "near-duplicates", "contamination", "language model", "quality model", "quality rules"])
def test_odd_and_empty_tables(spark, odd_rows, name):
    operator = operators(spark)[name]
    ids = {row["doc_id"] for row in operator(odd_rows).collect()}
    assert ids == {1, 2, 3, 4, 5, 6, None}
    assert operator(odd_rows.limit(0)).count() == 0
