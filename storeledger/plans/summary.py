"""The daily sales summary target: refresh, backfill, delete, roll up, reconcile.

The target is a Parquet table partitioned by ``date``.  Refresh and backfill
compute the new rows for the requested days first (reading only those days'
transactions, as a pushed-down time range), stage them, and then swap the
days in partition by partition; other days are never read or rewritten.  A
failure while computing leaves the target as it was, and re-running gives
the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.dates import week_start
from storeledger.operators.summary import SUMMARY_COLUMNS, filter_days, sales_summary
from storeledger.sinks.tables import checkpointed, delete_day, replace_days
from storeledger.sources.tables import load


def _days(start: dt.date, end: dt.date) -> list[dt.date]:
    if end < start:
        raise ValueError("end lies before start")
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def refresh_daily_summary(txn: DataFrame, target: str, day: dt.date, day_column: str | None = None) -> None:
    """Replace one day of the summary table with a fresh summary of that day.

    A day without transactions ends with no rows.  Idempotent.  When ``txn``
    is a table partitioned by UTC day (as written by the ingest job), name
    the partition column in ``day_column`` so only that day's files are read.
    """
    backfill_daily_summary(txn, target, day, day, day_column)


def backfill_daily_summary(
    txn: DataFrame, target: str, start: dt.date, end: dt.date, day_column: str | None = None
) -> None:
    """Refresh every day of the inclusive range in one pass over those days' rows.

    Equal to the one-day refresh applied to each day of the range.
    ``day_column`` names a day partition column of ``txn`` to prune on.
    """
    rows = filter_days(txn, "transaction_time", start, end)
    if day_column:
        rows = rows.where(F.col(day_column).between(F.lit(start), F.lit(end)))
    fresh = sales_summary(rows)
    replace_days(fresh.select(*SUMMARY_COLUMNS), target, _days(start, end))


def delete_summary_day(spark: SparkSession, target: str, day: dt.date) -> None:
    """Remove one date's rows from the summary table; other rows stay."""
    delete_day(spark, target, day)


# ------------------------------------------------------------------ reads of the stored summary


def summary_weekly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The stored daily summary rolled up to Monday-based weeks per vendor and store.

    Only the combinable measures are rolled up; averages are not, because the
    stored averages lack their counts.
    """
    prior = load(spark, folder, "summary_prior").where(F.col("date").isNotNull())
    return prior.groupBy(week_start("date").alias("week_start"), "vendor_id", "location_id").agg(
        F.sum("total_sales").alias("total_sales"),
        F.max("max_sales").alias("max_sales"),
        F.min("min_sales").alias("min_sales"),
        F.sum("transaction_count").alias("transaction_count"),
        F.count(F.lit(1)).alias("days"),
    )


SUMMARY_WEEKLY_ROLLUP_SQL = """
SELECT CAST(date - CAST((dayofweek(date) + 6) % 7 AS INTEGER) AS DATE) AS week_start, vendor_id, location_id,
       SUM(total_sales) AS total_sales, MAX(max_sales) AS max_sales, MIN(min_sales) AS min_sales,
       CAST(SUM(transaction_count) AS BIGINT) AS transaction_count, CAST(COUNT(*) AS BIGINT) AS days
FROM summary_prior WHERE date IS NOT NULL GROUP BY 1, 2, 3
"""


def summary_vendor_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor, totals served from the stored daily summary instead of the raw rows.

    days and stores count distinct non-NULL dates and store ids; sums and the
    maximum skip NULL measures.  NULL vendor_id is its own group.
    """
    prior = load(spark, folder, "summary_prior")
    return prior.groupBy("vendor_id").agg(
        F.countDistinct("date").alias("days"),
        F.countDistinct("location_id").alias("stores"),
        F.sum("total_sales").alias("total_sales"),
        F.max("max_sales").alias("max_sales"),
        F.sum("transaction_count").alias("transaction_count"),
    )


SUMMARY_VENDOR_TOTALS_SQL = """
SELECT vendor_id, CAST(COUNT(DISTINCT date) AS BIGINT) AS days, CAST(COUNT(DISTINCT location_id) AS BIGINT) AS stores,
       SUM(total_sales) AS total_sales, MAX(max_sales) AS max_sales,
       CAST(SUM(transaction_count) AS BIGINT) AS transaction_count
FROM summary_prior GROUP BY 1
"""


def summary_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Summary groups whose stored count or total disagrees with a recomputation.

    Only days present in the stored summary and in the transactions are
    compared.  The stored summary's first and last day bound the scan of the
    transactions; single days are matched after they are aggregated.
    """
    prior = load(spark, folder, "summary_prior")
    txn = load(spark, folder, "store_txn").where(F.col("transaction_time").isNotNull())
    first, last = prior.agg(F.unix_date(F.min("date")), F.unix_date(F.max("date"))).first()
    day = 86_400_000_000  # microseconds
    begin, end = (0, 0) if first is None else (first * day, (last + 1) * day)
    in_scope = txn.where(
        (F.col("transaction_time") >= F.timestamp_micros(F.lit(begin)))
        & (F.col("transaction_time") < F.timestamp_micros(F.lit(end)))
    )
    # Written once, since both its rows and its days are read below.
    fresh = checkpointed(
        sales_summary(in_scope)
        .join(prior.select("date").distinct(), "date", "left_semi")
        .select("date", "vendor_id", "location_id", "total_sales", "transaction_count")
    )
    fresh_days = fresh.select("date").distinct()
    stored = prior.join(fresh_days, "date", "left_semi").select(
        "date", "vendor_id", "location_id", "total_sales", "transaction_count"
    )
    s = stored.alias("s")
    f = fresh.alias("f")
    cond = (
        (F.col("s.date") == F.col("f.date"))
        & F.col("s.vendor_id").eqNullSafe(F.col("f.vendor_id"))
        & F.col("s.location_id").eqNullSafe(F.col("f.location_id"))
    )
    both = s.join(f, cond, "full_outer")
    s_here = F.col("s.date").isNotNull()
    f_here = F.col("f.date").isNotNull()
    same_total = (F.col("s.total_sales").isNull() & F.col("f.total_sales").isNull()) | (
        F.abs(F.col("s.total_sales") - F.col("f.total_sales")) <= F.lit(0.005)
    )
    agree = s_here & f_here & (F.col("s.transaction_count") == F.col("f.transaction_count")) & F.coalesce(
        same_total, F.lit(False)
    )
    status = F.when(~s_here, F.lit("missing")).when(~f_here, F.lit("extra")).otherwise(F.lit("changed"))
    return both.where(~agree).select(
        F.coalesce(F.col("s.date"), F.col("f.date")).alias("date"),
        F.when(s_here, F.col("s.vendor_id")).otherwise(F.col("f.vendor_id")).alias("vendor_id"),
        F.when(s_here, F.col("s.location_id")).otherwise(F.col("f.location_id")).alias("location_id"),
        status.alias("status"),
        F.col("s.total_sales").alias("prior_total_sales"),
        F.col("f.total_sales").alias("new_total_sales"),
        F.col("s.transaction_count").alias("prior_count"),
        F.col("f.transaction_count").alias("new_count"),
    )


SUMMARY_RECONCILE_SQL = """
WITH t AS (SELECT (DATE '1970-01-01' + CAST(floor(epoch_us(transaction_time) / 86400000000) AS INTEGER)) AS date,
                  vendor_id, location_id, sales FROM store_txn WHERE transaction_time IS NOT NULL),
     days AS (SELECT DISTINCT date FROM summary_prior INTERSECT SELECT DISTINCT date FROM t),
     f AS (SELECT date, vendor_id, location_id, SUM(sales) AS total_sales, CAST(COUNT(*) AS BIGINT) AS cnt
           FROM t WHERE date IN (SELECT date FROM days) GROUP BY 1, 2, 3),
     s AS (SELECT date, vendor_id, location_id, total_sales, transaction_count AS cnt
           FROM summary_prior WHERE date IN (SELECT date FROM days))
SELECT COALESCE(s.date, f.date) AS date,
       CASE WHEN s.date IS NOT NULL THEN s.vendor_id ELSE f.vendor_id END AS vendor_id,
       CASE WHEN s.date IS NOT NULL THEN s.location_id ELSE f.location_id END AS location_id,
       CASE WHEN s.date IS NULL THEN 'missing' WHEN f.date IS NULL THEN 'extra' ELSE 'changed' END AS status,
       s.total_sales AS prior_total_sales, f.total_sales AS new_total_sales,
       s.cnt AS prior_count, f.cnt AS new_count
FROM s FULL OUTER JOIN f
  ON s.date = f.date AND s.vendor_id IS NOT DISTINCT FROM f.vendor_id
 AND s.location_id IS NOT DISTINCT FROM f.location_id
WHERE NOT (s.date IS NOT NULL AND f.date IS NOT NULL AND s.cnt = f.cnt
           AND ((s.total_sales IS NULL AND f.total_sales IS NULL)
                OR COALESCE(ABS(s.total_sales - f.total_sales) <= 0.005, false)))
"""
