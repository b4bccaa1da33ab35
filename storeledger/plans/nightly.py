"""The nightly run: load what has landed, each transaction once, and bring its days up to date.

The run can break off anywhere and be started again.  It decides what to do
from the landed rows and the stored tables alone: rows that are stored already
are skipped, and every day of the landed rows is summarised again, whether its
rows were stored now or by a run that broke off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.dates import utc_date
from storeledger.operators.cleaning import split_by_checks
from storeledger.operators.summary import SUMMARY_COLUMNS, sales_summary
from storeledger.sinks.tables import append, replace_days, require_table, staged


def _not_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """One of the rows for each id that ``stored`` lacks; rows that share an id are copies."""
    return rows.distinct().join(stored.select("txn_id"), "txn_id", "left_anti")


def run_nightly_sales(landed: DataFrame, transactions: str, summary: str, quarantine: str) -> None:
    """Load ``landed`` transactions and refresh every day of the summary that they touch.

    ``transactions`` holds them partitioned by UTC day in ``date``, each id once,
    and ``summary`` is partitioned by ``date``; all tables must exist.  Rows
    without a time go to ``quarantine`` with a reason.  Copies of a transaction
    share its time, so only the touched days are searched for known ids.

    The summary's new days are computed before any of its old ones is replaced.
    A second run changes nothing.
    """
    spark = landed.sparkSession
    for table in (transactions, summary, quarantine):
        require_table(spark, table)
    timed, timeless = split_by_checks(landed, [("null_time", F.col("transaction_time").isNotNull())])
    with staged(timed.withColumn("date", utc_date("transaction_time"))) as rows:
        days = [row["date"] for row in rows.select("date").distinct().collect()]
        touched = F.col("date").isin(days)
        append(_not_stored(rows, spark.table(transactions).where(touched)).hint("rebalance", "date"), transactions)
    append(_not_stored(timeless, spark.table(quarantine)), quarantine)
    spark.catalog.refreshTable(transactions)
    fresh = sales_summary(spark.table(transactions).where(touched))
    replace_days(fresh.select(*SUMMARY_COLUMNS), summary, days)
