"""The operators applied to a folder of tables, one function of (spark, folder) each.

Tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text).  Tokenizer files come from the folder
in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm import contamination, language_model, line_dedup, mixing, near_duplicates, privacy, quality_model, quality_rules, repeated_passages, token_counts, token_shards
from storeledger.llm.scratch import shared_folder
from storeledger.llm.tokenizers import tokenizer_file
from storeledger.sources.tables import table_path

#: Texts with more tokens than this don't fit a training context.
CONTEXT_TOKENS = 2048
#: A text is contaminated if test passages cover one word in so many.
CONTAMINATED_PARTS = 20
#: The chance of good quality from which a text counts as good.
GOOD_QUALITY = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def held_out(id: str, parts: int, part: int) -> Column:
    """Whether the checksum of an id puts its row into the part that no model learns from."""
    return F.crc32(F.col(id).cast("string")) % parts == part


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the training context."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards, and say from the files where each lies and what it holds."""
    shards = token_shards.write_token_shards(read_table(spark, folder, "documents"), shared_folder(spark, "token-shards"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_shards.document_digests(shards)


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, those dropped as repeated elsewhere, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, and how many of them the weighted mix of sources takes."""
    documents, pieces = mixing.mix_sources(read_table(spark, folder, "documents"))
    taken = pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return documents.join(taken, "doc_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("bigint"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts, a digest and a list of the personal data and disclosing words in each document."""
    found = privacy.find_disclosures(docs)
    kinds = F.array(*(F.lit(kind) for kind in privacy.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", F.get(kinds, span["rank"]), span["start"], span["end"])), ",")
    ranks = F.transform("personal", lambda span: span["rank"])
    counts = [(F.size("personal") - F.size(F.array_remove(ranks, rank))).cast("bigint").alias(f"n_{kind}") for rank, kind in enumerate(privacy.PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(listed("personal"), 256).alias("base_sha256"), listed(F.array_sort(F.concat("personal", "disclosing"))).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """``personal_data_report`` over all documents."""
    return personal_data_report(read_table(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document, and whether the document is the one to keep."""
    groups = near_duplicates.group_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (CONTAMINATED_PARTS * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that benchmark passages cover, and the items they come from."""
    found = contamination.find_test_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of each document by a model that six sevenths of them teach."""
    out = held_out("doc_id", 7, 2)
    return language_model.score_texts(read_table(spark, folder, "documents"), ~out).withColumn("held_out", out)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document by a model that four fifths of the labels teach."""
    docs, out = read_table(spark, folder, "documents"), held_out("doc_id", 5, 0)
    model = quality_model.fit_quality_model(docs, read_table(spark, folder, "labels").where(~out))
    scores = quality_model.score_quality(docs, model)
    return scores.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the quality rules keep it."""
    found = quality_rules.judge_by_distribution(read_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & ~F.col("unlike")).drop("unlike")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, those removed as standing earlier already, and a digest of the rest."""
    kept = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
