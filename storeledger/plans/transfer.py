"""Table jobs: seed a namespace, copy, dump as JSON lines, overwrite.

Tables are named catalog tables; a job that appends or overwrites requires
its target to exist and never creates it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger import schemas, seeds
from storeledger.plans.summary import backfill_daily_summary
from storeledger.sinks.tables import append, audit, create_table, declared_columns, dump_json, insert_rows, overwrite, require_table, staged, table_columns
from storeledger.sources import delimited
from storeledger.sources.tables import load


def seed_model_tables(
    spark: SparkSession,
    namespace: str,
    sources: Mapping[str, DataFrame] | None = None,
    location: str | None = None,
) -> list[str]:
    """Create the eight model tables in ``namespace`` and load them.

    Without ``sources`` the tables get the model's sample rows, and the
    summary is refreshed for each sample day.  With ``sources`` (table name ->
    DataFrame) each named table is loaded from its DataFrame by column name.
    ``location`` places the namespace's data in a chosen folder.  Returns the
    qualified table names.
    """
    ddl = f"CREATE DATABASE IF NOT EXISTS `{namespace}`"
    if location:
        ddl += f" LOCATION '{location}'"
    spark.sql(ddl)
    names = []
    for table, (schema, parts) in schemas.MODEL_TABLES.items():
        name = f"{namespace}.{table}"
        create_table(spark, name, schema, parts)
        names.append(name)
    if sources is None:
        for table, rows in seeds.SEED_ROWS.items():
            insert_rows(spark, f"{namespace}.{table}", rows)
        txn = spark.table(f"{namespace}.sales_txn")
        days = sorted({r[6].date() for r in seeds.SALES_TXN})
        backfill_daily_summary(txn, f"{namespace}.sales_summary", days[0], days[-1])
    else:
        for table, df in sources.items():
            append(df, f"{namespace}.{table}")
    return names


def copy_table(spark: SparkSession, source: str, target: str) -> dict[str, int]:
    """Append every row of ``source`` to the existing ``target``, auditing on the way.

    Returns the row count and per-column NULL counts of the copied rows,
    gathered in the same pass as the write.  A second run appends the rows
    again.
    """
    require_table(spark, target)
    rows, obs = audit(spark.table(source))
    append(rows, target)
    return dict(obs.get)


def copy_rows(rows: DataFrame, target: str) -> dict[str, int]:
    """Append a DataFrame to an existing table with the same audit as ``copy_table``."""
    require_table(rows.sparkSession, target)
    audited, obs = audit(rows)
    append(audited, target)
    return dict(obs.get)


def copy_report(spark: SparkSession, metrics: Mapping[str, int]) -> DataFrame:
    """The counts that ``copy_table`` returns, as one row per column: column_name, row_count, null_count."""
    prefix = "nulls_"
    rows = [(name.removeprefix(prefix), metrics["rows"], nulls) for name, nulls in metrics.items() if name.startswith(prefix)]
    return spark.createDataFrame(rows, "column_name string, row_count bigint, null_count bigint")


def dump_table(df: DataFrame, path: str) -> None:
    """Write every row as one compact JSON object per text line into ``path``."""
    dump_json(df, path)


def export_table(df: DataFrame, path: str) -> None:
    """Write every row as one line of delimited text, without a header, into ``path``."""
    df.select(delimited.to_line(df.schema).alias("value")).write.text(path)


def restore_table(spark: SparkSession, path: str, target: str) -> None:
    """Append the lines that ``export_table`` wrote to the existing ``target``, matched by position.

    The n-th value of a line goes to the n-th column as declared, wherever the
    table keeps it.  All lines are read and checked before the table is touched:
    one with too few or too many values, or with a value that doesn't fit its
    column, fails the load.  A second run appends the rows again.
    """
    require_table(spark, target)
    fields = {field.name: field for field in table_columns(spark, target)}
    columns = [fields[name] for name in declared_columns(spark, target)]
    with staged(delimited.read_lines(spark, path, columns)) as rows:
        append(rows, target)


def overwrite_table(source: DataFrame, target: str) -> None:
    """Replace all rows of the existing ``target`` with ``source``, matched by name."""
    overwrite(source, target)


def json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back text lines written by ``dump_table``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def copy_source_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every row and column of the copy job's source table."""
    return load(spark, folder, "copy_source")


COPY_SOURCE_SCAN_SQL = "SELECT * FROM copy_source"
