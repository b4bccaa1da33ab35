"""Column profiles computed in a single pass over a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, table row count and NULL count.

    All counts come from one aggregation (one scan); the per-column rows are
    then unpivoted from that single result row.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    totals = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.col(f"_n{i}").alias("null_count"),
        )
        for i, c in enumerate(cols)
    ]
    exploded = totals.select(F.col("_rows"), F.explode(F.array(*entries)).alias("e"))
    return exploded.select(
        F.col("e.column_name").alias("column_name"),
        F.col("e.position").cast("int").alias("position"),
        F.col("_rows").alias("row_count"),
        F.col("e.null_count").alias("null_count"),
    )
