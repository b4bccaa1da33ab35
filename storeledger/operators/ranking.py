"""Ranking of aggregated totals within groups.

All ranks here run over already aggregated rows (one per group member, such
as one per vendor and day), never over raw transactions, so a window
partition is as large as the member count of one group.  A ``rank <= k``
filter lets Spark cut each partition to its top rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_by_rounded(
    df: DataFrame,
    partition_by: Sequence[str],
    value: str,
    alias: str = "rank",
    dense: bool = False,
    decimals: int = 2,
) -> DataFrame:
    """Rank rows within partitions by ``value`` rounded to ``decimals``, highest first.

    Plain rank is 1 + the number of rows with a strictly greater rounded
    value; dense rank numbers the distinct rounded values.  NULL values get a
    NULL rank and do not move the others.
    """
    key = F.round(F.col(value), decimals)
    w = Window.partitionBy(*partition_by).orderBy(key.desc_nulls_last())
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(alias, F.when(F.col(value).isNotNull(), fn.over(w)).cast("int"))


def top_k(
    df: DataFrame, partition_by: Sequence[str], value: str, k: int, alias: str = "rank"
) -> DataFrame:
    """Rows whose rounded-value rank within the partition is at most ``k``; ties all kept."""
    key = F.round(F.col(value), 2)
    w = Window.partitionBy(*partition_by).orderBy(key.desc())
    ranked = df.where(F.col(value).isNotNull()).withColumn(alias, F.rank().over(w))
    return ranked.where(F.col(alias) <= k).withColumn(alias, F.col(alias).cast("int"))
