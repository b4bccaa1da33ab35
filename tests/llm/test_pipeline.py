"""Every stage of the pipeline over documents with odd ids, odd columns, or no rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from storeledger.llm import reports
from storeledger.llm.scratch import written


def test_missing_and_repeated_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(reports, "GOOD_QUALITY", 0.0)
    # Made up: each text has its own words; the last three rows are copies.
    a, b, c, d, e = (" ".join(f"{name}{k}" for k in range(size)) for name, size in zip("abcde", (200, 300, 400, 500, 600)))
    rows = [(None, a), (None, b), (7, c), (7, d), (None, e), (8, e), (8, e)]
    spark.createDataFrame([(*row, "en", "s", len(row[1])) for row in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(7, 1), (8, 0)], "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "some other text")], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    one_of_each = Counter([(None, a), (None, b), (7, c), (7, d), (8, e)])

    docs, found = reports.read_table(spark, str(tmp_path), "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, str(tmp_path)), "test")
        found.append(docs.collect())
    good, unique, clean, mixed, tokens = found
    assert Counter((row["doc_id"], row["text"]) for row in good) == Counter(rows)
    assert Counter((row["doc_id"], row["text"]) for row in unique) == Counter((row["doc_id"], row["text"]) for row in clean) == one_of_each
    # One source gives half as many words again as it has: all of each text, and some of them twice.
    assert Counter((row["doc_id"], frozenset(row["text"].split())) for row in mixed) == Counter((id, frozenset(text.split())) for id, text in one_of_each)
    assert Counter(row["doc_id"] for row in tokens) == {None: 2, 7: 2, 8: 1}


def test_columns_named_like_those_of_the_stages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(reports, "GOOD_QUALITY", 0.0)
    names = ["key", "pieces", "row_number", "number", "row", "id", "score", "others", "size", "items", "a.b"]
    # Made up: three texts with words of their own, and a copy of the last.
    rows = [(k, " ".join(f"{'abcc'[k]}{n}" for n in range(200)), "en", "s", 0) for k in range(4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.select("*", *(F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in names)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "some other text")], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs = reports.read_table(spark, str(tmp_path), "documents")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, str(tmp_path)), "test")
        assert docs.columns == columns
        assert all(row[name] == f"{name}{row['doc_id']}" for row in docs.collect() for name in names)
    assert sorted(row["doc_id"] for row in docs.collect()) == [0, 1, 2]
    assert all(row["n_chars"] == len(row["text"]) >= 200 for row in docs.collect())
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == 3


def test_empty_tables(spark, tmp_path):
    for name, schema in {
        "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint", "labels": "doc_id bigint, quality int", "benchmark": "item_id bigint, text string",
    }.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
