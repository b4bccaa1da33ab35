"""From raw documents to training tokens: five stages, each a Spark job over all that the one before kept.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from
the folder.  Between stages the documents lie as Parquet below
``spark.checkpoint.dir``, so a later stage never repeats an earlier one.

Ids may be missing or repeat, and the documents may have any further columns:
each stage carries whole rows along as one column, and tells them apart by a
number or by id and text, never by the id alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm import contamination, mixing, near_duplicates, quality_model, reports, token_shards
from storeledger.llm.scratch import shared_folder, written
from storeledger.llm.tokenizers import tokenizer_file

#: Words whose ids a Python worker keeps after the last stage; few, as the workers go on to serve other runs.
REMEMBERED_WORDS = 50_000


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one column beside its text, to be carried along under the name of an id."""
    return docs.select(F.struct("*").alias("row"), "text")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject; it learns from all labels of these documents."""
    model = quality_model.fit_quality_model(docs, reports.read_table(spark, sf_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"))
    return quality_model.score_quality(rows, model, id="row", text="row.text").where(F.col("score") >= reports.GOOD_QUALITY).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates; one without an id only if none has any."""
    # Written, so that every later read finds the same number at a row.
    rows = written(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered")
    groups = near_duplicates.group_near_duplicates(rows.select("number", "row.text"), id="number")
    rank = F.struct(F.col("row.doc_id").isNull().alias("no_id"), "row.doc_id", F.xxhash64("row.text").alias("text_hash"), "number")
    first = rows.select("number", rank.alias("rank")).join(groups, "number").groupBy("component_id").agg(F.min("rank").alias("rank"))
    return rows.join(first.select("rank.number"), "number", "left_semi").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages don't cover to a twentieth or more."""
    found = contamination.find_test_passages(_whole_rows(docs), reports.read_table(spark, sf_dir, "benchmark"), id="row")
    return found.where(~reports.is_contaminated()).select("row.*")


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as the weighted mix of sources takes them: words left out or repeated as it says.

    No two documents with words share both id and text here, since copies are
    near-duplicates.  A key made of both gives the same mix however the rows lie.
    """
    key = F.concat_ws(" ", F.col("doc_id").cast("string"), F.md5("text")).alias("key")
    keyed = docs.select(key, "text", "source", F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != "text")).alias("row"))
    _, pieces = mixing.mix_sources(keyed, id="key")
    own = {"text": F.col("text"), "n_chars": F.char_length("text").cast("bigint").alias("n_chars")}
    return mixing.mixed_documents(keyed, pieces, id="key").select(*(own.get(name, F.col(f"row.`{name}`")) for name in docs.columns))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token shards of the documents, and where each document lies in them."""
    shards = token_shards.write_token_shards(docs, shared_folder(spark, "token-shards"), tokenizer_file("byte_bpe_50k.json"), end_id=0, remembered=REMEMBERED_WORDS)
    return token_shards.document_digests(shards)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_by_weight),
    ("token output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn; returns what the last one does."""
    docs = reports.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
