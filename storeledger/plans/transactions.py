"""Reports over the point-of-sale transaction table ``store_txn``.

Each public function takes a session and a folder of Parquet tables and
returns a DataFrame.  Days and hours are UTC, computed without the session
time zone.  The ``*_SQL`` constants state the same results in DuckDB SQL over
views named after the tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.functions.dates import MICROS_PER_DAY, day_start_micros, month_start, utc_date, utc_hour
from storeledger.operators.profile import null_profile
from storeledger.operators.ranking import rank_by_rounded, top_k
from storeledger.operators.sampling import stratified_sample
from storeledger.operators.summary import filter_day, sales_summary
from storeledger.plans import sqltext as sql
from storeledger.sources.tables import load

_TXN_DAY = sql.utc_date("transaction_time")


def _txn(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "store_txn")


def _vendor_days(txn: DataFrame) -> DataFrame:
    """Sales per (vendor_id, UTC date) over rows with a time and a vendor."""
    return (
        txn.where(F.col("transaction_time").isNotNull() & F.col("vendor_id").isNotNull())
        .groupBy("vendor_id", utc_date("transaction_time").alias("date"))
        .agg(F.sum("sales").alias("total_sales"))
    )


# ------------------------------------------------------------------ daily summary


def sales_summary_all_days(spark: SparkSession, folder: str) -> DataFrame:
    """The daily summary over every transaction: per UTC date, vendor and store."""
    return sales_summary(_txn(spark, folder))


SALES_SUMMARY_ALL_DAYS_SQL = f"""
SELECT {_TXN_DAY} AS date, vendor_id, location_id,
       SUM(sales) AS total_sales, MAX(sales) AS max_sales, MIN(sales) AS min_sales,
       CAST(COUNT(*) AS BIGINT) AS transaction_count, AVG(cost) AS avg_cost
FROM store_txn GROUP BY ALL
"""

FILTER_DAY = dt.date(2024, 3, 5)


def filter_day_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions of one UTC day (2024-03-05), as a pushed-down time range."""
    return filter_day(_txn(spark, folder), "transaction_time", FILTER_DAY)


FILTER_DAY_ROWS_SQL = f"SELECT * FROM store_txn WHERE {_TXN_DAY} = DATE '2024-03-05'"


def txn_utc_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction id with the UTC calendar date of its time."""
    return _txn(spark, folder).select("txn_id", utc_date("transaction_time").alias("date"))


TXN_UTC_DATES_SQL = f"SELECT txn_id, {_TXN_DAY} AS date FROM store_txn"


def late_txn_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: rows, rows landed after the day ended, largest delay, last landing."""
    txn = _txn(spark, folder).where(F.col("transaction_time").isNotNull())
    day = utc_date("transaction_time")
    landed = F.unix_micros("landed_at")
    next_day_start = day_start_micros(day) + F.lit(MICROS_PER_DAY)
    delay = (landed - F.unix_micros("transaction_time")) / F.lit(1_000_000.0)
    return (
        txn.select(day.alias("date"), (landed >= next_day_start).alias("late"), delay.alias("d"), "landed_at")
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if("late").alias("late_count"),
            F.max("d").alias("max_delay_seconds"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


LATE_TXN_REPORT_SQL = f"""
SELECT {_TXN_DAY} AS date, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE epoch_us(landed_at) >= epoch_us(CAST({_TXN_DAY} + 1 AS TIMESTAMP))) AS BIGINT)
         AS late_count,
       MAX((epoch_us(landed_at) - epoch_us(transaction_time)) / 1000000.0) AS max_delay_seconds,
       MAX(landed_at) AS last_landed_at
FROM store_txn WHERE transaction_time IS NOT NULL GROUP BY 1
"""


def txn_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction id; replays (identical copies) are dropped.

    Planned as a partial aggregation per id, so copies inside one input split
    are dropped before the shuffle.
    """
    return _txn(spark, folder).dropDuplicates(["txn_id"])


TXN_DEDUP_SQL = "SELECT DISTINCT * FROM store_txn"


def table_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and NULL count of every store_txn column, in one scan."""
    return null_profile(_txn(spark, folder))


TABLE_NULL_PROFILE_SQL = """
WITH t AS (SELECT * FROM store_txn)
SELECT column_name, CAST(position AS INTEGER) AS position, row_count, null_count FROM (
  SELECT 'txn_id' AS column_name, 1 AS position, COUNT(*) AS row_count, COUNT(*) - COUNT(txn_id) AS null_count FROM t
  UNION ALL SELECT 'division_id', 2, COUNT(*), COUNT(*) - COUNT(division_id) FROM t
  UNION ALL SELECT 'vendor_id', 3, COUNT(*), COUNT(*) - COUNT(vendor_id) FROM t
  UNION ALL SELECT 'class_id', 4, COUNT(*), COUNT(*) - COUNT(class_id) FROM t
  UNION ALL SELECT 'location_id', 5, COUNT(*), COUNT(*) - COUNT(location_id) FROM t
  UNION ALL SELECT 'cost', 6, COUNT(*), COUNT(*) - COUNT(cost) FROM t
  UNION ALL SELECT 'sales', 7, COUNT(*), COUNT(*) - COUNT(sales) FROM t
  UNION ALL SELECT 'transaction_time', 8, COUNT(*), COUNT(*) - COUNT(transaction_time) FROM t
  UNION ALL SELECT 'landed_at', 9, COUNT(*), COUNT(*) - COUNT(landed_at) FROM t)
"""


# ------------------------------------------------------------------ vendor and store reports


def vendor_location_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor and store: first and last sale, active UTC days and rows."""
    txn = _txn(spark, folder).where(
        F.col("vendor_id").isNotNull()
        & F.col("location_id").isNotNull()
        & F.col("transaction_time").isNotNull()
    )
    # Two levels (per day, then per pair) count the active days without
    # duplicating rows for a distinct aggregate.
    per_day = txn.groupBy("vendor_id", "location_id", utc_date("transaction_time").alias("_day")).agg(
        F.min("transaction_time").alias("_first"),
        F.max("transaction_time").alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return per_day.groupBy("vendor_id", "location_id").agg(
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("_rows").alias("rows"),
    )


VENDOR_LOCATION_ACTIVITY_SQL = f"""
SELECT vendor_id, location_id, MIN(transaction_time) AS first_time, MAX(transaction_time) AS last_time,
       CAST(COUNT(DISTINCT {_TXN_DAY}) AS BIGINT) AS active_days, CAST(COUNT(*) AS BIGINT) AS rows
FROM store_txn
WHERE vendor_id IS NOT NULL AND location_id IS NOT NULL AND transaction_time IS NOT NULL
GROUP BY 1, 2
"""


def division_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, cost, gross margin and margin rate per merchandise division."""
    txn = _txn(spark, folder).where(F.col("sales").isNotNull() & F.col("cost").isNotNull())
    agg = txn.groupBy("division_id").agg(F.sum("sales").alias("sales"), F.sum("cost").alias("cost"))
    margin = F.col("sales") - F.col("cost")
    return agg.select(
        "division_id",
        "sales",
        "cost",
        margin.alias("margin"),
        F.when(F.col("sales") != 0, margin / F.col("sales")).alias("margin_rate"),
    )


DIVISION_MARGIN_SQL = """
SELECT division_id, sales, cost, sales - cost AS margin,
       CASE WHEN sales <> 0 THEN (sales - cost) / sales END AS margin_rate
FROM (SELECT division_id, SUM(sales) AS sales, SUM(cost) AS cost FROM store_txn
      WHERE sales IS NOT NULL AND cost IS NOT NULL GROUP BY 1)
"""


def location_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Refund rows, refunded amount and refund rate per store."""
    txn = _txn(spark, folder).where(F.col("sales").isNotNull())
    refund = F.col("sales") < 0
    agg = txn.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.count_if(refund).alias("refund_rows"),
        F.sum(F.when(refund, F.col("sales"))).alias("_neg"),
    )
    return agg.select(
        "location_id",
        "sale_rows",
        "refund_rows",
        F.coalesce(-F.col("_neg"), F.lit(0.0)).alias("refund_amount"),
        (F.col("refund_rows") / F.col("sale_rows")).alias("refund_rate"),
    )


LOCATION_REFUNDS_SQL = """
SELECT location_id, CAST(COUNT(*) AS BIGINT) AS sale_rows,
       CAST(COUNT(*) FILTER (WHERE sales < 0) AS BIGINT) AS refund_rows,
       -COALESCE(SUM(sales) FILTER (WHERE sales < 0), 0.0) AS refund_amount,
       COUNT(*) FILTER (WHERE sales < 0) / COUNT(*) AS refund_rate
FROM store_txn WHERE sales IS NOT NULL GROUP BY 1
"""


def top_vendors_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, the vendors ranked 1..10 by total sales (rounded ties share a rank)."""
    days = _vendor_days(_txn(spark, folder))
    ranked = top_k(days, ["date"], "total_sales", 10)
    return ranked.select("date", "rank", "vendor_id", "total_sales")


TOP_VENDORS_PER_DAY_SQL = f"""
SELECT date, CAST(rnk AS INTEGER) AS rank, vendor_id, total_sales FROM (
  SELECT date, vendor_id, total_sales,
         RANK() OVER (PARTITION BY date ORDER BY ROUND(total_sales, 2) DESC) AS rnk
  FROM (SELECT {_TXN_DAY} AS date, vendor_id, SUM(sales) AS total_sales FROM store_txn
        WHERE transaction_time IS NOT NULL AND vendor_id IS NOT NULL GROUP BY 1, 2)
  WHERE total_sales IS NOT NULL)
WHERE rnk <= 10
"""


def vendor_rank_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank of vendors within each store by total sales over the whole period."""
    txn = _txn(spark, folder).where(F.col("location_id").isNotNull() & F.col("vendor_id").isNotNull())
    totals = txn.groupBy("location_id", "vendor_id").agg(F.sum("sales").alias("total_sales"))
    return rank_by_rounded(totals, ["location_id"], "total_sales", alias="dense_rank", dense=True)


VENDOR_RANK_PER_LOCATION_SQL = """
SELECT location_id, vendor_id, total_sales,
       CAST(CASE WHEN total_sales IS NOT NULL THEN
         DENSE_RANK() OVER (PARTITION BY location_id ORDER BY ROUND(total_sales, 2) DESC NULLS LAST) END
         AS INTEGER) AS dense_rank
FROM (SELECT location_id, vendor_id, SUM(sales) AS total_sales FROM store_txn
      WHERE location_id IS NOT NULL AND vendor_id IS NOT NULL GROUP BY 1, 2)
"""


def vendor_rolling_7day_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor and active day: that day's sales and the trailing seven-day sum."""
    days = _vendor_days(_txn(spark, folder)).withColumnRenamed("total_sales", "daily_sales")
    w = Window.partitionBy("vendor_id").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return days.select(
        "vendor_id", "date", "daily_sales", F.sum("daily_sales").over(w).alias("rolling_7d_sales")
    )


VENDOR_ROLLING_7DAY_SALES_SQL = f"""
WITH d AS (SELECT vendor_id, {_TXN_DAY} AS date, SUM(sales) AS daily_sales FROM store_txn
           WHERE transaction_time IS NOT NULL AND vendor_id IS NOT NULL GROUP BY 1, 2)
SELECT a.vendor_id, a.date, a.daily_sales, SUM(b.daily_sales) AS rolling_7d_sales
FROM d a JOIN d b ON a.vendor_id = b.vendor_id AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.vendor_id, a.date, a.daily_sales
"""


def vendor_day_over_day_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor and active day: total sales against the previous calendar day."""
    days = _vendor_days(_txn(spark, folder))
    w = Window.partitionBy("vendor_id").orderBy("date")
    prev_date = F.lag("date").over(w)
    prev_total = F.lag("total_sales").over(w)
    with_prev = days.select(
        "vendor_id",
        "date",
        "total_sales",
        F.when(prev_date == F.date_sub("date", 1), prev_total).alias("prev_total_sales"),
    )
    return with_prev.withColumn("change", F.col("total_sales") - F.col("prev_total_sales"))


VENDOR_DAY_OVER_DAY_CHANGE_SQL = f"""
WITH d AS (SELECT vendor_id, {_TXN_DAY} AS date, SUM(sales) AS total_sales FROM store_txn
           WHERE transaction_time IS NOT NULL AND vendor_id IS NOT NULL GROUP BY 1, 2)
SELECT a.vendor_id, a.date, a.total_sales, b.total_sales AS prev_total_sales,
       a.total_sales - b.total_sales AS change
FROM d a LEFT JOIN d b ON a.vendor_id = b.vendor_id AND b.date = a.date - 1
"""


def vendor_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC month and vendor: sales, rows, active stores and average sale."""
    txn = _txn(spark, folder).where(F.col("transaction_time").isNotNull())
    month = month_start(utc_date("transaction_time")).alias("month")
    # Per store first, so active stores are counted without a distinct aggregate.
    per_store = txn.groupBy(month, "vendor_id", "location_id").agg(
        F.sum("sales").alias("_sum"),
        F.count(F.lit(1)).alias("_rows"),
        F.count("sales").alias("_valued"),
    )
    agg = per_store.groupBy("month", "vendor_id").agg(
        F.sum("_sum").alias("total_sales"),
        F.sum("_rows").alias("transaction_count"),
        F.count("location_id").alias("active_locations"),
        F.sum("_valued").alias("_valued"),
    )
    avg_sale = F.when(F.col("_valued") > 0, F.col("total_sales") / F.col("_valued"))
    return agg.select(
        "month", "vendor_id", "total_sales", "transaction_count", "active_locations", avg_sale.alias("avg_sale")
    )


VENDOR_MONTHLY_SUMMARY_SQL = f"""
SELECT date_trunc('month', {_TXN_DAY}) :: DATE AS month, vendor_id, SUM(sales) AS total_sales,
       CAST(COUNT(*) AS BIGINT) AS transaction_count,
       CAST(COUNT(DISTINCT location_id) AS BIGINT) AS active_locations, AVG(sales) AS avg_sale
FROM store_txn WHERE transaction_time IS NOT NULL GROUP BY 1, 2
"""


def location_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and UTC hour of day: transactions and total sales."""
    txn = _txn(spark, folder).where(F.col("transaction_time").isNotNull())
    return txn.groupBy("location_id", utc_hour("transaction_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("sales").alias("total_sales")
    )


LOCATION_HOURLY_PROFILE_SQL = """
SELECT location_id,
       CAST(floor((epoch_us(transaction_time) % 86400000000 + 86400000000) % 86400000000 / 3600000000) AS INTEGER)
         AS hour,
       CAST(COUNT(*) AS BIGINT) AS transaction_count, SUM(sales) AS total_sales
FROM store_txn WHERE transaction_time IS NOT NULL GROUP BY 1, 2
"""


def location_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and store: transactions, sales, refunds and active vendors.

    Rows without a time are left out; NULL store ids form their own group.
    refund_count counts rows with negative sales; vendors counts distinct
    non-NULL vendor ids.
    """
    txn = _txn(spark, folder).where(F.col("transaction_time").isNotNull())
    per_vendor = txn.groupBy(utc_date("transaction_time").alias("date"), "location_id", "vendor_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("sales").alias("_sales"),
        F.count_if(F.col("sales") < 0).alias("_refunds"),
    )
    return per_vendor.groupBy("date", "location_id").agg(
        F.sum("_rows").alias("transaction_count"),
        F.sum("_sales").alias("total_sales"),
        F.sum("_refunds").alias("refund_count"),
        F.count("vendor_id").alias("vendors"),
    )


LOCATION_DAILY_SUMMARY_SQL = f"""
SELECT {_TXN_DAY} AS date, location_id, CAST(COUNT(*) AS BIGINT) AS transaction_count, SUM(sales) AS total_sales,
       CAST(COUNT(*) FILTER (WHERE sales < 0) AS BIGINT) AS refund_count,
       CAST(COUNT(DISTINCT vendor_id) AS BIGINT) AS vendors
FROM store_txn WHERE transaction_time IS NOT NULL GROUP BY 1, 2
"""


def vendor_daily_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor's share of the day's total sales (NULL vendor counts in the total)."""
    txn = _txn(spark, folder).where(F.col("transaction_time").isNotNull())
    per_vendor = txn.groupBy(utc_date("transaction_time").alias("date"), "vendor_id").agg(
        F.sum("sales").alias("vendor_total")
    )
    # The day total is re-aggregated from the per-vendor rows (one per vendor
    # and day), not from the raw rows.
    w = Window.partitionBy("date")
    with_day = per_vendor.withColumn("day_total", F.sum("vendor_total").over(w))
    share = F.when(F.col("day_total") != 0, F.col("vendor_total") / F.col("day_total"))
    return with_day.where(F.col("vendor_id").isNotNull()).select(
        "date", "vendor_id", "vendor_total", "day_total", share.alias("share")
    )


VENDOR_DAILY_SHARE_SQL = f"""
WITH v AS (SELECT {_TXN_DAY} AS date, vendor_id, SUM(sales) AS vendor_total FROM store_txn
           WHERE transaction_time IS NOT NULL GROUP BY 1, 2),
     d AS (SELECT {_TXN_DAY} AS date, SUM(sales) AS day_total FROM store_txn
           WHERE transaction_time IS NOT NULL GROUP BY 1)
SELECT v.date, v.vendor_id, v.vendor_total, d.day_total,
       CASE WHEN d.day_total <> 0 THEN v.vendor_total / d.day_total END AS share
FROM v JOIN d ON v.date = d.date WHERE v.vendor_id IS NOT NULL
"""


def sales_outlier_days(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor days whose total lies more than three population deviations from the vendor mean."""
    txn = _txn(spark, folder).where(F.col("sales").isNotNull())
    days = _vendor_days(txn)
    w = Window.partitionBy("vendor_id")
    stats = days.select(
        "vendor_id",
        "date",
        "total_sales",
        F.avg("total_sales").over(w).alias("mean"),
        F.stddev_pop("total_sales").over(w).alias("stddev"),
    )
    z = (F.col("total_sales") - F.col("mean")) / F.col("stddev")
    return stats.where(
        (F.col("stddev") > 0) & (F.abs(F.col("total_sales") - F.col("mean")) > 3 * F.col("stddev"))
    ).withColumn("z", z)


SALES_OUTLIER_DAYS_SQL = f"""
WITH d AS (SELECT vendor_id, {_TXN_DAY} AS date, SUM(sales) AS total_sales FROM store_txn
           WHERE transaction_time IS NOT NULL AND vendor_id IS NOT NULL AND sales IS NOT NULL GROUP BY 1, 2),
     s AS (SELECT vendor_id, AVG(total_sales) AS mean, STDDEV_POP(total_sales) AS stddev FROM d GROUP BY 1)
SELECT d.vendor_id, d.date, d.total_sales, s.mean, s.stddev, (d.total_sales - s.mean) / s.stddev AS z
FROM d JOIN s USING (vendor_id)
WHERE s.stddev > 0 AND ABS(d.total_sales - s.mean) > 3 * s.stddev
"""


# ------------------------------------------------------------------ approximate answers


def approx_sales_quantiles_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of sale amounts per vendor, with the exact count.

    ``percentile_approx`` keeps a mergeable quantile sketch per vendor, built
    on the map side, so a hot vendor never gathers its values in one task.
    Its rank error is at most n / 10000.
    """
    txn = _txn(spark, folder).where(F.col("vendor_id").isNotNull() & F.col("sales").isNotNull())
    agg = txn.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("sales", [0.5, 0.9, 0.99], 10000).alias("q"),
    )
    return agg.select(
        "vendor_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_hitter_vendors(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Vendors holding at least ``share`` of all transaction rows.

    Per-vendor counts come from a partial aggregation (one small row per
    vendor and input split), which is cheaper than a sketch and exact; the
    table size N is a scalar subquery, so nothing is collected to the driver.
    """
    txn = _txn(spark, folder)
    total = txn.select(F.count(F.lit(1))).scalar()
    counts = txn.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(
        F.count(F.lit(1)).cast("double").alias("est_rows")
    )
    return counts.where(F.col("est_rows") >= F.lit(share) * total).select(
        "vendor_id", "est_rows", (F.col("est_rows") / total).alias("share")
    )


HEAVY_HITTER_VENDORS_SQL = """
WITH n AS (SELECT COUNT(*) AS total FROM store_txn),
     c AS (SELECT vendor_id, COUNT(*) AS rows FROM store_txn WHERE vendor_id IS NOT NULL GROUP BY 1)
SELECT vendor_id, CAST(rows AS DOUBLE) AS est_rows, rows / total AS share
FROM c, n WHERE rows >= 0.01 * total
"""


TXN_SAMPLE_SEED = 42


def txn_stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A 1% sample of transactions per vendor, exact in size per vendor, fixed seed."""
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    return stratified_sample(_txn(spark, folder), "vendor_id", 0.01, seed=TXN_SAMPLE_SEED, row_key=place)


# ------------------------------------------------------------------ figures over time


def daily_sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's count and total sales as they were known after every date on which rows of it landed."""
    timed = _txn(spark, folder).where(F.col("transaction_time").isNotNull())
    once = timed.groupBy("txn_id").agg(*(F.max(name).alias(name) for name in ("transaction_time", "landed_at", "sales")))
    landed = once.groupBy(utc_date("transaction_time").alias("date"), utc_date("landed_at").alias("landed_date")).agg(F.count(F.lit(1)).alias("landed_count"), F.sum("sales").alias("sales"))
    so_far = Window.partitionBy("date").orderBy("landed_date").rowsBetween(Window.unboundedPreceding, 0)
    return landed.select("date", "landed_date", "landed_count", F.sum("landed_count").over(so_far).alias("transaction_count"), F.sum("sales").over(so_far).alias("total_sales"))


DAILY_SALES_RESTATEMENTS_SQL = f"""
WITH t AS (SELECT DISTINCT txn_id, {sql.utc_date("transaction_time")} AS date, {sql.utc_date("landed_at")} AS landed_date, sales
           FROM store_txn WHERE transaction_time IS NOT NULL),
     d AS (SELECT date, landed_date, COUNT(*) AS landed_count FROM t GROUP BY 1, 2)
SELECT d.date, d.landed_date, landed_count, COUNT(*) AS transaction_count, SUM(sales) AS total_sales
FROM d JOIN t ON t.date = d.date AND t.landed_date <= d.landed_date GROUP BY 1, 2, 3
"""


def calendar_check(days: DataFrame, limit: float) -> DataFrame:
    """Every calendar day of ``days`` (date, transaction_count, total_sales) against the day a week before.

    Days that are missing between the first and the last get a count of 0.  The
    window has no partition: it runs over one row per day.
    """
    order = Window.orderBy("date")
    until_next = F.sequence("date", F.coalesce(F.date_sub(F.lead("date").over(order), 1), "date"))
    there = F.col("day") == F.col("date")
    calendar = days.select("*", until_next.alias("days")).select("*", F.explode("days").alias("day")).select(
        F.col("day").alias("date"), F.when(there, F.col("transaction_count")).otherwise(0).alias("transaction_count"), F.when(there, F.col("total_sales")).alias("total_sales")
    )
    ratio = lambda a, b: F.when((F.col(a) > 0) & (F.col(b) > 0), F.greatest(a, b) / F.least(a, b))
    compared = calendar.select(
        "*", F.lag("transaction_count", 7).over(order).alias("count_week_before"), F.lag("total_sales", 7).over(order).alias("sales_week_before")
    ).withColumns({"count_ratio": ratio("transaction_count", "count_week_before"), "sales_ratio": ratio("total_sales", "sales_week_before")})
    one_is_empty = (F.col("transaction_count") == 0) != (F.col("count_week_before") == 0)
    flags = [F.col("count_ratio") >= limit, F.col("sales_ratio") >= limit, one_is_empty]
    return compared.withColumn("flagged", F.greatest(*(F.coalesce(flag, F.lit(False)) for flag in flags)))


def daily_interval_check(spark: SparkSession, folder: str, limit: float = 1.5) -> DataFrame:
    """Days whose count or total sales differ by ``limit`` times from a week before, or that are missing."""
    timed = _txn(spark, folder).where(F.col("transaction_time").isNotNull())
    days = timed.groupBy(utc_date("transaction_time").alias("date")).agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("sales").alias("total_sales"))
    return calendar_check(days, limit)


DAILY_INTERVAL_CHECK_SQL = f"""
WITH d AS (SELECT {sql.utc_date("transaction_time")} AS date, COUNT(*) AS n, SUM(sales) AS s
           FROM store_txn WHERE transaction_time IS NOT NULL GROUP BY 1),
     c AS (SELECT CAST(UNNEST(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d),
     f AS (SELECT c.date, COALESCE(n, 0) AS n, s FROM c LEFT JOIN d USING (date)),
     w AS (SELECT f.date, f.n, f.s, b.n AS wn, b.s AS ws,
                  CASE WHEN f.n > 0 AND b.n > 0 THEN GREATEST(f.n, b.n) / LEAST(f.n, b.n) END AS nr,
                  CASE WHEN f.s > 0 AND b.s > 0 THEN GREATEST(f.s, b.s) / LEAST(f.s, b.s) END AS sr
           FROM f LEFT JOIN f b ON b.date = f.date - 7)
SELECT date, n AS transaction_count, s AS total_sales, wn AS count_week_before, ws AS sales_week_before,
       nr AS count_ratio, sr AS sales_ratio,
       COALESCE(nr >= 1.5, false) OR COALESCE(sr >= 1.5, false) OR COALESCE((n = 0) <> (wn = 0), false) AS flagged
FROM w
"""


# ------------------------------------------------------------------ completed and linked rows


def txn_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction, with a missing division or cost taken from the vendor's other transactions.

    The division is the vendor's most frequent one; the cost is the sale amount
    times what the vendor's sales cost on average.  Both come from one small
    aggregate per vendor and division.
    """
    once = _txn(spark, folder).distinct()
    both = F.col("cost").isNotNull() & F.col("sales").isNotNull()
    groups = once.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id", "division_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(both, F.col("cost"))).alias("cost"), F.sum(F.when(both, F.abs("sales"))).alias("sales")
    )
    most = F.min(F.when(F.col("division_id").isNotNull(), F.struct(-F.col("n"), "division_id")))
    rate = F.when(F.sum("sales") > 0, F.sum("cost") / F.sum("sales"))
    vendors = groups.groupBy("vendor_id").agg(most["division_id"].alias("usual_division"), rate.alias("cost_rate"))
    filled = {"division_id": F.col("usual_division"), "cost": F.abs("sales") * F.col("cost_rate")}
    new = {name: F.coalesce(name, value).alias(name) for name, value in filled.items()}
    flags = [(F.col(name).isNull() & value.isNotNull()).alias(f"{name.removesuffix('_id')}_filled") for name, value in filled.items()]
    return once.join(vendors, "vendor_id", "left").select(*(new.get(name, F.col(name)) for name in once.columns), *flags)


TXN_GAP_FILL_SQL = """
WITH t AS (SELECT DISTINCT * FROM store_txn),
     d AS (SELECT vendor_id, division_id, ROW_NUMBER() OVER (PARTITION BY vendor_id ORDER BY COUNT(*) DESC, division_id) AS k
           FROM t WHERE vendor_id IS NOT NULL AND division_id IS NOT NULL GROUP BY 1, 2),
     c AS (SELECT vendor_id, SUM(cost) / NULLIF(SUM(ABS(sales)), 0) AS rate
           FROM t WHERE vendor_id IS NOT NULL AND cost IS NOT NULL AND sales IS NOT NULL GROUP BY 1)
SELECT txn_id, COALESCE(t.division_id, d.division_id) AS division_id, t.vendor_id, class_id, location_id,
       COALESCE(cost, ABS(sales) * rate) AS cost, sales, transaction_time, landed_at,
       t.division_id IS NULL AND d.division_id IS NOT NULL AS division_filled,
       cost IS NULL AND ABS(sales) * rate IS NOT NULL AS cost_filled
FROM t LEFT JOIN d ON t.vendor_id = d.vendor_id AND k = 1 LEFT JOIN c ON t.vendor_id = c.vendor_id
"""
