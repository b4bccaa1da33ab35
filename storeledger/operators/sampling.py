"""Exact stratified sampling without replacement, safe for hot strata.

Each stratum of ``m`` rows gets exactly ``ceil(fraction * m)`` rows, drawn
uniformly without replacement.  Every row draws a uniform key; a stratum's
sample is its rows with the smallest keys.  To find them without sorting a
whole stratum in one task (a single vendor may hold a third of all rows),
keys are cut into buckets of about ``bucket_rows`` expected rows:

1. count rows per stratum, then per (stratum, bucket) - two partial
   aggregations whose outputs are tiny;
2. a running sum over each stratum's bucket counts finds the bucket holding
   the k-th smallest key;
3. rows in earlier buckets are taken whole and the boundary bucket is cut
   at its ``need``-th smallest key.  Only rows up to the boundary bucket
   (about the sample size) are shuffled, and every window partition is one
   bucket of one stratum, about ``bucket_rows`` rows.

The key is a hash of the seed and of what identifies the row, so neither the
number of tasks nor a re-run task changes the sample.  The per-stratum tables
are joined on a salt as well, so a hot stratum is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tasks over which one stratum is spread when the rows meet the per-stratum tables.
SALTS = 32


def stratified_sample(
    df: DataFrame,
    stratum: str,
    fraction: float,
    seed: int,
    bucket_rows: int = 100_000,
    row_key: Sequence[Column] = (),
) -> DataFrame:
    """A stratified sample with an exact per-stratum count; columns unchanged.

    ``row_key`` tells rows apart, for example by file and position in it; by
    default all columns do, and equal rows are drawn together.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    columns = df.columns
    mixed = F.xxhash64(F.lit(seed), *(row_key or map(F.col, columns)))
    keyed = df.withColumn("_r", F.shiftrightunsigned(mixed, 11) / F.lit(2.0**53)).withColumn("_salt", F.pmod(mixed, F.lit(SALTS)))

    # One row per stratum: how many rows to draw and how many key buckets to use.
    sizes = keyed.groupBy(stratum).agg(F.count(F.lit(1)).alias("_m"))
    sizes = sizes.select(
        F.col(stratum).alias("_s"),
        F.ceil(F.col("_m") * F.lit(fraction)).cast("long").alias("_k"),
        F.greatest(F.lit(1), F.ceil(F.col("_m") / F.lit(bucket_rows))).cast("long").alias("_b"),
    )

    def meet(rows: DataFrame, table: DataFrame) -> DataFrame:
        salted = table.withColumn("_t", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        return rows.join(salted, rows[stratum].eqNullSafe(salted["_s"]) & (rows["_salt"] == salted["_t"])).drop("_s", "_t")

    bucketed = (
        meet(keyed, sizes)
        .withColumn("_bucket", F.least(F.floor(F.col("_r") * F.col("_b")), F.col("_b") - 1))
        .drop("_b")
    )

    # One row per stratum: the bucket holding the k-th smallest key, and how
    # many rows of that bucket complete the sample.
    counts = bucketed.groupBy(stratum, "_bucket", "_k").agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(stratum).orderBy("_bucket"))
    counts = counts.withColumn("_upto", upto).withColumn("_before", F.col("_upto") - F.col("_n"))
    edges = counts.where((F.col("_before") < F.col("_k")) & (F.col("_upto") >= F.col("_k"))).select(
        F.col(stratum).alias("_s"),
        F.col("_bucket").alias("_edge"),
        (F.col("_k") - F.col("_before")).alias("_need"),
    )

    # Rows up to the boundary bucket (about the sample size) are the only rows
    # shuffled; each window partition is one bucket of one stratum.
    kept = meet(bucketed, edges).where(F.col("_bucket") <= F.col("_edge"))
    position = F.row_number().over(Window.partitionBy(stratum, "_bucket").orderBy("_r"))
    kept = kept.withColumn("_pos", position)
    return kept.where((F.col("_bucket") < F.col("_edge")) | (F.col("_pos") <= F.col("_need"))).select(
        *columns
    )
