"""Writes to catalog tables: create, insert, append, overwrite, replace days.

Tables are plain Parquet tables in the session catalog.  Three rules hold for
every write here:

* A target must already exist; nothing here creates a table by accident.
* A result is computed and staged in the checkpoint folder before the target
  is touched, so a failing input leaves the old rows in place.
* Days are replaced partition by partition (dynamic partition overwrite),
  never by rewriting the whole table.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.session import temporary


class MissingTable(LookupError):
    """The target table does not exist."""


#: The table property that keeps the declared column order, as a JSON list.
DECLARED_ORDER = "storeledger.columns"
#: What stands between a table's first folder name and the number of a later version.
VERSION = "-version-"

# ---------------------------------------------------------------- helpers


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def require_table(spark: SparkSession, table: str) -> None:
    """Fail unless ``table`` exists in the catalog."""
    if not spark.catalog.tableExists(table):
        raise MissingTable(f"table {table} does not exist")


def table_columns(spark: SparkSession, table: str) -> list[T.StructField]:
    """Fields of a table in its storage order (partition columns last)."""
    return list(spark.table(table).schema.fields)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where that is unset, a session on one machine gets a temporary folder, and
    a cluster an error.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.partition("[")[0] == "local":
        root = tempfile.mkdtemp()
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "staged results and stream progress are kept there"
        )
    return root.rstrip("/")


def _delete_path(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


@contextmanager
def staged(df: DataFrame):
    """Materialise ``df`` as Parquet under the checkpoint folder and yield it read back.

    The staged copy cuts the lineage (a lost executor recomputes from the
    staged files, not from the sources) and lets a job compute its whole
    result before it touches a target.  The folder is made here and removed
    here.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/storeledger-stage-{uuid.uuid4().hex}"
    with _writing(spark):
        df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        _delete_path(spark, path)


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, written as Parquet under the checkpoint folder and read back.

    Unlike those of ``staged``, the files stay, since the result may still be
    read.  Give the checkpoint folder a retention rule.
    """
    path = f"{checkpoint_root(df.sparkSession)}/storeledger-rows-{uuid.uuid4().hex}"
    with _writing(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Timestamps are written as INT64 microseconds, which carry min/max statistics
# (the INT96 default does not), so later time-range filters can skip row groups.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def _writing(spark: SparkSession, overwrite: str | None = None):
    """Session settings for one write, restored afterwards."""
    settings = dict(_WRITE_SETTINGS)
    if overwrite:
        settings["spark.sql.sources.partitionOverwriteMode"] = overwrite
    return temporary(spark, settings)


def align_by_name(df: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    """Put ``df`` in the order of ``fields``; absent columns become typed NULLs.

    A column of ``df`` that the target lacks is an error.
    """
    names = {f.name for f in fields}
    extra = [c for c in df.columns if c not in names]
    if extra:
        raise ValueError(f"columns {extra} are not in the target")
    present = set(df.columns)
    cols: list[Column] = []
    for f in fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(cols)


# ---------------------------------------------------------------- DDL and literal rows


def create_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
    location: str | None = None,
) -> None:
    """Create an empty Parquet table; fails if it already exists."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    ddl = f"CREATE TABLE {_quote(table)} ({cols}) USING parquet"
    if partition_by:
        ddl += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    if location:
        ddl += f" LOCATION '{location}'"
    # Partition columns are stored last; the property keeps the declared order.
    spark.sql(f"{ddl} TBLPROPERTIES ('{DECLARED_ORDER}' = '{json.dumps(schema.fieldNames())}')")


def declared_columns(spark: SparkSession, table: str) -> list[str]:
    """A table's columns as declared; in storage order if it was made elsewhere."""
    found = spark.sql(f"SHOW TBLPROPERTIES {_quote(table)}").where(F.col("key") == DECLARED_ORDER).first()
    return json.loads(found["value"]) if found else [field.name for field in table_columns(spark, table)]


def insert_rows(
    spark: SparkSession,
    table: str,
    rows: Iterable[Sequence],
    columns: Sequence[str] | None = None,
) -> None:
    """Append literal rows, by position or through an explicit column list.

    Columns left out of ``columns`` are NULL in the new rows.
    """
    require_table(spark, table)
    by_name = {f.name: f for f in table_columns(spark, table)}
    names = list(columns) if columns is not None else declared_columns(spark, table)
    df = spark.createDataFrame([tuple(r) for r in rows], T.StructType([by_name[c] for c in names]))
    append(df, table)


# ---------------------------------------------------------------- appends and overwrites


def append(df: DataFrame, table: str) -> None:
    """Append by column name to an existing table; never creates it, never de-duplicates."""
    spark = df.sparkSession
    require_table(spark, table)
    with _writing(spark):
        align_by_name(df, table_columns(spark, table)).write.insertInto(table)


def insert_select(df: DataFrame, table: str, columns: Sequence[str]) -> None:
    """Append a query result by position: the i-th column goes to ``columns[i]``."""
    append(df.toDF(*columns), table)


def _described(spark: SparkSession, table: str) -> dict[str, str]:
    """What the catalog says about a table: Location, Provider and so on."""
    return {row["col_name"]: row["data_type"] for row in spark.sql(f"DESCRIBE FORMATTED {_quote(table)}").collect()}


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """The columns an existing table is partitioned by."""
    return [column.name for column in spark.catalog.listColumns(table) if column.isPartition]


def overwrite(df: DataFrame, table: str) -> None:
    """Replace all rows of an existing table with the rows of ``df``.

    The new rows are written to a folder beside the old ones, and the catalog is
    switched to it in one step.  Until then the table is as it was, whatever
    fails; a table can be overwritten from itself.  The old folder stays, since
    readers may still need it: give such folders a retention rule.

    Tables with partitions are replaced in place, from a staged result.
    """
    spark = df.sparkSession
    require_table(spark, table)
    aligned = align_by_name(df, table_columns(spark, table))
    if partition_columns(spark, table):
        with staged(aligned) as rows, _writing(spark, overwrite="static"):
            rows.write.insertInto(table, overwrite=True)
    else:
        known = _described(spark, table)
        path = f"{known['Location'].partition(VERSION)[0]}{VERSION}{uuid.uuid4().hex}"
        with _writing(spark):
            aligned.write.format(known["Provider"]).save(path)
        _switch(spark, table, path)
    spark.catalog.refreshTable(table)


def _switch(spark: SparkSession, table: str, path: str) -> None:
    spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{path}'")


def replace_own_partitions(df: DataFrame, table: str) -> None:
    """Replace just the partitions that ``df`` has rows in; no other one is read or rewritten."""
    with _writing(df.sparkSession, overwrite="dynamic"):
        align_by_name(df, table_columns(df.sparkSession, table)).write.insertInto(table, overwrite=True)
    df.sparkSession.catalog.refreshTable(table)


def _literal(value) -> str:
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, bool) or not isinstance(value, int):
        raise TypeError(f"unsupported partition value {value!r}")
    return str(value)


def delete_partition(spark: SparkSession, table: str, column: str, value) -> None:
    """Empty one partition (a date or an integer) of a table partitioned by ``column``.

    Other partitions, including the NULL one, stay; an absent partition is a no-op.
    """
    require_table(spark, table)
    data_fields = [f for f in table_columns(spark, table) if f.name != column]
    nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in data_fields)
    with _writing(spark, overwrite="static"):
        spark.sql(
            f"INSERT OVERWRITE {_quote(table)} PARTITION (`{column}` = {_literal(value)}) "
            f"SELECT {nulls} WHERE false"
        )
    spark.catalog.refreshTable(table)


def delete_day(spark: SparkSession, table: str, day: dt.date, column: str = "date") -> None:
    """Remove one day's partition of a table partitioned by ``column``.

    Other days and the NULL-date partition stay; an absent day is a no-op.
    """
    if not isinstance(day, dt.date):
        raise TypeError("day must be a datetime.date")
    delete_partition(spark, table, column, day)


def replace_partitions(df: DataFrame, table: str, values: Iterable, column: str) -> None:
    """Make the given partitions of a table hold exactly the rows of ``df``.

    ``df`` must only hold rows of those partition values.  The rows are staged
    before the target is touched; partitions with rows are swapped in by
    dynamic partition overwrite, and requested partitions without rows are
    emptied.  Other partitions are never read or rewritten.
    """
    spark = df.sparkSession
    require_table(spark, table)
    wanted = set(values)
    aligned = align_by_name(df, table_columns(spark, table))
    with staged(aligned) as rows:
        produced = {r[0] for r in rows.select(column).distinct().collect()}
        stray = produced - wanted
        if stray:
            raise ValueError(f"rows for {column} {sorted(map(str, stray))} outside the requested values")
        if produced:
            with _writing(spark, overwrite="dynamic"):
                rows.write.insertInto(table, overwrite=True)
    for value in sorted(wanted - produced):
        delete_partition(spark, table, column, value)
    spark.catalog.refreshTable(table)


def replace_days(
    df: DataFrame,
    table: str,
    days: Iterable[dt.date],
    column: str = "date",
) -> None:
    """Make the given days of a day-partitioned table hold exactly the rows of ``df``.

    Days with rows are swapped in whole; requested days without rows end
    empty; other days are untouched.
    """
    replace_partitions(df, table, days, column)


def read_declared(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """A table's rows with columns in the declared order of ``schema``.

    Partitioned tables store their partition columns last; this puts them
    back where the schema declares them.
    """
    return spark.table(table).select(*schema.fieldNames())


# ---------------------------------------------------------------- export and audit


def dump_json(df: DataFrame, path: str) -> None:
    """Write one compact JSON object per row as text files in ``path``.

    Keys follow column order and NULL fields are left out.
    """
    df.select(F.to_json(F.struct(*df.columns)).alias("value")).write.text(path)


def audit(df: DataFrame, name: str | None = None) -> tuple[DataFrame, Observation]:
    """Pass rows on unchanged while counting rows and NULLs per column.

    The counts are gathered by the job that consumes the returned DataFrame,
    in the same pass; read them from the Observation after that job ran.
    """
    obs = Observation(name or f"audit_{uuid.uuid4().hex[:8]}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in df.columns]
    return df.observe(obs, *metrics), obs
