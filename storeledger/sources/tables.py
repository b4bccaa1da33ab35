"""Typed reads of Parquet tables and landing folders.

Every read checks the files' schema against the declared one, so a renamed,
missing or retyped column fails the read instead of silently turning into
NULLs.  Only the columns a plan uses are read: the projection and filters a
query applies later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storeledger.schemas import TABLES
from storeledger.session import ship_package


class SchemaMismatch(ValueError):
    """The files' columns do not match the declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise SchemaMismatch unless names and types agree (nullability is ignored)."""
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(
            f"{where}: columns {_shape(found)} do not match the declared {_shape(declared)}"
        )


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` and require exactly the declared columns."""
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, path)
    return df


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables with its declared schema."""
    return read_parquet(spark, table_path(folder, name), TABLES[name])


def scan(spark: SparkSession, table: str) -> DataFrame:
    """All rows and columns of a catalog table, resolved up front."""
    return spark.table(table)


def _footer_columns(paths):
    """Column names in each Parquet file's footer, read inside the tasks."""
    import pandas as pd
    import pyarrow.parquet as pq
    from pyarrow import fs

    for batch in paths:
        names = []
        for uri in batch["path"]:
            if uri.startswith("file:"):
                local = "/" + uri[len("file:"):].lstrip("/")
                schema = pq.read_schema(local)
            else:
                filesystem, inner = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
                with filesystem.open_input_file(inner) as handle:
                    schema = pq.read_schema(handle)
            names.append(",".join(schema.names))
        yield pd.DataFrame({"path": batch["path"], "columns": names})


def _check_footers(paths: DataFrame, schema: T.StructType, where: str) -> None:
    expected = ",".join(schema.fieldNames())
    ship_package(paths.sparkSession)
    found = paths.mapInPandas(_footer_columns, "path string, columns string")
    bad = found.where(found["columns"] != expected).limit(5).collect()
    if bad:
        detail = "; ".join(f"{r['path']}: {r['columns']}" for r in bad)
        raise SchemaMismatch(f"{where}: files whose columns differ from {expected}: {detail}")


def check_files(spark: SparkSession, files: Sequence[str], schema: T.StructType, where: str) -> None:
    """Raise SchemaMismatch if any of the Parquet ``files`` lacks or adds a column.

    The footers are read by the tasks, a batch of files each, so the check
    scales with the number of files rather than running on the driver.
    """
    if files:
        _check_footers(spark.createDataFrame([(f,) for f in files], "path string"), schema, where)


def check_each_file(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Raise SchemaMismatch if any Parquet file under ``path`` lacks or adds a column.

    Spark lists the files (paths only, no content is read); the footers are
    read by the tasks, a batch of files each.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path")
    )
    _check_footers(files, schema, path)


def read_landing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder of landed Parquet files, enforcing the declared schema.

    The merged footers must match the declared names and types (an extra,
    renamed or retyped column fails the load), and every file must carry
    exactly the declared columns (a file missing one fails too).
    """
    merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    check_schema(merged, schema, path)
    check_each_file(spark, path, schema)
    return spark.read.schema(schema).parquet(path)
