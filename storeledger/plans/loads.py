"""Load jobs: purchase facts and counts, customer-product upkeep, ingest by day.

Every job writes to tables that already exist (create them with
``sinks.create_table`` and the schemas in ``storeledger.schemas``).  Loads
append; upkeep jobs replace the table from a staged result, so a failure
leaves the old rows.  Ingest jobs read landed files with the declared
schema, fail on a mismatch, and append clean rows into day partitions, so
earlier days are never rewritten.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger import schemas
from storeledger.functions.dates import utc_date
from storeledger.functions.text import canonical_code
from storeledger.operators import cleaning, totals
from storeledger.plans.purchases import purchase_counts, usable_purchases
from storeledger.plans.sales_lines import validate_lines
from storeledger.sinks.tables import append, overwrite, replace_partitions, require_table, staged
from storeledger.sources.tables import read_landing


def load_purchase_facts(purchases: DataFrame, target: str) -> None:
    """Append one fact row per complete purchase to the existing totals table."""
    append(totals.purchase_facts(purchases), target)


def load_purchase_counts(purchases: DataFrame, counts_table: str, rejects_table: str) -> None:
    """Append per-customer counts of parsable purchases, and the unparsable rows with a reason."""
    spark = purchases.sparkSession
    require_table(spark, counts_table)
    require_table(spark, rejects_table)
    rejects = cleaning.parse_rejects(purchases, "units_sold", ["purchase_id", "customer_id", "units_sold"])
    append(rejects, rejects_table)
    append(purchase_counts(purchases), counts_table)


def upsert_customer_products(
    purchases: DataFrame, target: str, bucket_column: str | None = None, buckets: int = 256
) -> None:
    """Merge new purchases into the totals table so each key ends with one accumulated row.

    Without ``bucket_column`` the whole table is merged and replaced.  When
    the target is partitioned by ``bucket_column`` holding
    ``totals.customer_bucket(customer_id, buckets)``, only the buckets the new
    purchases touch are read, merged and swapped in; the rest of the table is
    not read or rewritten.
    """
    spark = purchases.sparkSession
    require_table(spark, target)
    if bucket_column is None:
        overwrite(totals.merge(spark.table(target), purchases), target)
        return
    new = totals.complete_purchases(purchases)
    bucket = totals.customer_bucket(F.col("customer_id"), buckets)
    touched = sorted(r[0] for r in new.select(bucket.alias("_b")).distinct().collect())
    prior = spark.table(target).where(F.col(bucket_column).isin(touched)).drop(bucket_column)
    merged = totals.merge(prior, new).withColumn(bucket_column, bucket)
    replace_partitions(merged, target, touched, bucket_column)


def compact_customer_products(spark: SparkSession, target: str, bucket_column: str | None = None) -> None:
    """Collapse the appended totals table to one row per customer and product, in place.

    For a table partitioned by ``bucket_column`` the bucket is kept and the
    buckets are swapped in by partition replacement.
    """
    require_table(spark, target)
    if bucket_column is None:
        overwrite(totals.compact(spark.table(target)), target)
        return
    current = spark.table(target)
    buckets = sorted(r[0] for r in current.select(bucket_column).distinct().collect())
    replace_partitions(totals.compact(current, bucket_column), target, buckets, bucket_column)


def complete_customer_master(master: str, *sources: DataFrame) -> None:
    """Add every customer of ``sources`` (tables with a customer_id) whom the stored ``master`` lacks.

    Ids are compared without outer white space and in upper case, and stored
    that way in the new rows, whose other columns are NULL.  NULL and blank ids
    add nothing.  Rows are only ever added, so a run that fails leaves the old
    ones, and a second run adds none.
    """
    clean = lambda df: df.select(canonical_code("customer_id").alias("customer_id"))
    known = clean(sources[0].sparkSession.table(master))
    found = reduce(DataFrame.unionAll, map(clean, sources)).where("customer_id != ''").distinct()
    with staged(found.join(known, "customer_id", "left_anti")) as new:
        append(new, master)


def inactive_customers(master: DataFrame, purchases: DataFrame, totals_rows: DataFrame, cutoff: dt.date) -> DataFrame:
    """Customers last seen before ``cutoff``, with their number of rows in each table."""
    rows = []
    for name, df, date in (("master_rows", master, F.lit(None)), ("purchase_rows", purchases, F.col("date")), ("total_rows", totals_rows, F.col("last_purchase_date"))):
        counts = [F.lit(int(name == other)).cast("bigint").alias(other) for other in ("master_rows", "purchase_rows", "total_rows")]
        rows.append(df.select(canonical_code("customer_id").alias("customer_id"), date.cast("date").alias("last_seen"), *counts))
    seen = reduce(DataFrame.unionAll, rows).where("customer_id != ''").groupBy("customer_id")
    return seen.agg(F.max("last_seen").alias("last_seen"), *(F.sum(name).alias(name) for name in ("master_rows", "purchase_rows", "total_rows"))).where(F.col("last_seen") < F.lit(cutoff))


def erase_customers(spark: SparkSession, master: str, purchases: str, totals_table: str, report: str, cutoff: dt.date) -> None:
    """Erase every customer not seen since ``cutoff`` from the three stored tables, and report it.

    ``report`` is an existing table (``schemas.ERASURES``), empty for each new
    erasure.  It is filled before any row goes.  If the run breaks off, repeat it
    with the same report: whoever is listed there is erased, whatever is left of
    their rows.  Each table changes in one step.  Rows without an id stay.  Folders
    with the erased rows stay beside the tables until you remove them.
    """
    for table in (master, purchases, totals_table, report):
        require_table(spark, table)
    if spark.table(report).isEmpty():
        overwrite(inactive_customers(spark.table(master), spark.table(purchases), spark.table(totals_table), cutoff), report)
    erased = spark.table(report).select(F.col("customer_id").alias("_erased"))
    for table in (master, purchases, totals_table):
        rows = spark.table(table)
        overwrite(rows.join(erased, canonical_code("customer_id") == F.col("_erased"), "left_anti"), table)


def ingest_transactions(spark: SparkSession, landing: str, table: str, quarantine: str) -> None:
    """Load landed transaction files into the day-partitioned transaction table.

    Rows without a transaction time go to the quarantine with reason
    'null_time'; every other row is appended unchanged with its UTC date.
    """
    require_table(spark, table)
    require_table(spark, quarantine)
    txn = read_landing(spark, landing, schemas.STORE_TXN)
    good, bad = cleaning.split_by_checks(txn, [("null_time", F.col("transaction_time").isNotNull())])
    append(bad, quarantine)
    append(good.withColumn("date", utc_date("transaction_time")).hint("rebalance", "date"), table)


def ingest_purchases(spark: SparkSession, landing: str, table: str, quarantine: str) -> None:
    """Load landed purchase files: usable rows with typed units by date, the rest quarantined."""
    require_table(spark, table)
    require_table(spark, quarantine)
    usable, bad = usable_purchases(read_landing(spark, landing, schemas.PURCHASES))
    append(bad, quarantine)
    append(usable.hint("rebalance", "date"), table)


def ingest_sales_lines(spark: SparkSession, landing: str, table: str, quarantine: str) -> None:
    """Load landed sales-line files: valid lines by date, invalid lines quarantined."""
    require_table(spark, table)
    require_table(spark, quarantine)
    good, bad = validate_lines(read_landing(spark, landing, schemas.DIVISION_SALES))
    append(bad, quarantine)
    append(good.hint("rebalance", "date"), table)
