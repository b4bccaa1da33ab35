"""A quality classifier: boosted trees over statistics of a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from storeledger.llm.boosting import Trees, fit_trees
from storeledger.llm.scratch import map_batches
from storeledger.llm.statistics import CHARACTER_CLASSES, text_statistics
from storeledger.llm.textscan import PIECE_BYTES, sliced


def features(texts: pa.Array) -> np.ndarray:
    """One row of figures per text; none depends on anything but the text."""
    counts, *_ = text_statistics(texts)
    part = lambda a, b: counts[a] / np.maximum(counts[b], 1)
    characters = np.maximum(sum(counts[x] for x in CHARACTER_CLASSES), 1)
    return np.stack(
        [
            np.log1p(counts["n_words"]), part("word_chars", "n_words"), part("n_distinct_words", "n_words"), part("n_repeat_words", "n_words"),
            part("n_dup_lines", "n_lines"), part("n_words", "n_lines"), part("n_symbols", "n_words"), *(counts[x] / characters for x in CHARACTER_CLASSES),
        ],
        axis=1,
    )


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id: str = "doc_id", text: str = "text", label: str = "quality") -> Trees:
    """Fit on labelled documents: all of them, or ``max_rows`` picked by a hash of their ids.

    Only the figures of these texts reach Spark's driver.  Rows whose id or
    label is NULL are left out.
    """
    picked = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label")).dropna().orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(picked), "id").select("text", "label")  # max_rows rows

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", PIECE_BYTES):
            rows = features(batch.column("text"))
            yield pa.record_batch({"label": batch.column("label"), "figures": pa.array(list(rows), pa.list_(pa.float64()))})

    found = map_batches(texts, scan, "label int, figures array<double>").toArrow()
    rows = np.array(found["figures"].to_pylist(), float) if len(found) else np.zeros((0, 1))
    label_values = found["label"].to_numpy().astype(float)
    order = np.lexsort((*rows.T, label_values))  # the same trees, whatever order the rows came in
    return fit_trees(rows[order], label_values[order])


def score_quality(docs: DataFrame, model: Trees, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, score): the chance that a text is of good quality, for NULL and empty texts too.

    Repeated rows are scored one by one; other columns are ignored.  To keep
    whole rows, give a struct as ``id`` and its field as ``text``, such as
    "row" and "row.text": the tasks then get each text once.
    """
    inner = text.removeprefix(f"{id}.") if text.startswith(f"{id}.") else None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if inner:
            batches = (pa.record_batch([batch.column("id"), pc.struct_field(batch.column("id"), inner)], ["id", "text"]) for batch in batches)
        for batch in sliced(batches, "text", PIECE_BYTES):
            yield pa.record_batch({"id": batch.column("id"), "score": shared.value.probability(features(batch.column("text")))})

    docs = docs.select(F.col(id).alias("id"), *([] if inner else [F.col(text).alias("text")]))
    return map_batches(docs, scan, StructType([docs.schema["id"], StructField("score", DoubleType())])).withColumnRenamed("id", id)
