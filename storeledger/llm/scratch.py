"""Written intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storeledger.session import ship_package, temporary


def map_batches(df: DataFrame, scan: Callable, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package at hand in the tasks."""
    ship_package(df.sparkSession)
    return df.mapInArrow(scan, schema)


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new path below ``spark.checkpoint.dir``.

    Where that is unset, a session on one machine gets a temporary folder, and
    a cluster an error.

    The folder is not removed: results returned to the caller may still read
    it.  Give the checkpoint folder a retention rule.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.partition("[")[0] == "local":
        root = tempfile.mkdtemp()
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    return f"{root.rstrip('/')}/llm/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str, idle_seconds: int = 0) -> DataFrame:
    """The same rows, written as Parquet and read back, so that no lineage remains.

    A Python worker that returns nothing for ``idle_seconds`` is ended and its
    task run again; 0 waits for ever.  Give more than any batch can take.
    """
    spark = df.sparkSession
    path = shared_folder(spark, purpose)
    limits = {"idleTimeoutSeconds": str(idle_seconds), "killOnIdleTimeout": "true"} if idle_seconds else {}
    with temporary(spark, {f"spark.sql.execution.pyspark.udf.{name}": value for name, value in limits.items()}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
