"""The daily sales summary and the day filters that feed it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.dates import MICROS_PER_DAY, utc_date

_EPOCH = dt.date(1970, 1, 1)

SUMMARY_KEYS = ("date", "vendor_id", "location_id")
SUMMARY_COLUMNS = (
    "date",
    "vendor_id",
    "location_id",
    "total_sales",
    "max_sales",
    "min_sales",
    "transaction_count",
    "avg_cost",
)


def _instant(day: dt.date) -> Column:
    micros = (day - _EPOCH).days * MICROS_PER_DAY
    return F.timestamp_micros(F.lit(micros))


def day_range(column: str, start: dt.date, end: dt.date) -> Column:
    """True for instants whose UTC date lies in [start, end].

    Written as a range on the raw column so the Parquet scan can skip row
    groups by their min/max statistics.
    """
    ts = F.col(column)
    return (ts >= _instant(start)) & (ts < _instant(end + dt.timedelta(days=1)))


def filter_day(df: DataFrame, column: str, day: dt.date) -> DataFrame:
    """Rows whose instant falls on ``day`` (UTC); NULL instants never match."""
    return df.where(day_range(column, day, day))


def filter_days(df: DataFrame, column: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose instant falls in the inclusive UTC date range."""
    return df.where(day_range(column, start, end))


def sales_summary(txn: DataFrame, time_column: str = "transaction_time") -> DataFrame:
    """One row per (UTC date, vendor_id, location_id) with the five measures.

    NULL dates and ids form their own groups.  Sums, maxima and minima skip
    NULL sales; transaction_count counts every row; avg_cost averages the
    non-NULL costs.  Spark plans this as a partial aggregate, one shuffle on
    the three keys and a final aggregate, so a hot vendor is combined on the
    map side before it is shuffled.
    """
    return txn.groupBy(
        utc_date(time_column).alias("date"), F.col("vendor_id"), F.col("location_id")
    ).agg(
        F.sum("sales").alias("total_sales"),
        F.max("sales").alias("max_sales"),
        F.min("sales").alias("min_sales"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg("cost").alias("avg_cost"),
    )
