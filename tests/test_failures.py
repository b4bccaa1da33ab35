"""Writes that break off, and text that only looks right."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from storeledger import schemas
from storeledger.functions.numbers import parse_reason, strict_long
from storeledger.operators.sampling import stratified_sample
from storeledger.plans.sales_lines import TIME_OF_DAY
from storeledger.sinks import tables
from storeledger.streaming.jobs import HISTORY_PARTS, _replace_touched_days, maintain_daily_summary


@pytest.fixture
def namespace(spark):
    name = f"failures_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


@pytest.mark.parametrize("text", ["12\n", "12\r\n", "12 ", "\n12"])
def test_line_breaks_are_not_part_of_a_number(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(strict_long("t"), parse_reason("t")).first()
    assert tuple(row) == (None, "malformed")


def test_line_breaks_are_not_part_of_a_time(spark):
    times = spark.createDataFrame([("12:30:00\n",), ("12:30:00",)], "t string")
    assert [row[0] for row in times.select(F.col("t").rlike(TIME_OF_DAY)).collect()] == [False, True]


def test_an_overwrite_that_breaks_off_leaves_the_old_rows(spark, namespace, monkeypatch):
    table = f"{namespace}.kept"
    tables.create_table(spark, table, spark.range(1).schema)
    tables.append(spark.range(3), table)
    ids = lambda: sorted(row[0] for row in spark.table(table).collect())

    def broken(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "_switch", broken)  # all new rows are written by now
        with pytest.raises(OSError):
            tables.overwrite(spark.range(10, 20), table)
    assert ids() == [0, 1, 2]
    for _ in range(2):
        tables.overwrite(spark.table(table).selectExpr("id + 1 as id"), table)
        tables.append(spark.range(1), table)
    assert ids() == [0, 1, 2, 3, 4]


def test_a_broken_swap_of_days_is_mended_by_the_next_start(spark, namespace, scratch):
    history, target, base = f"{namespace}.history", f"{namespace}.summary", scratch / uuid.uuid4().hex
    tables.create_table(spark, history, schemas.TXN_HISTORY, HISTORY_PARTS)
    tables.create_table(spark, target, schemas.SALES_SUMMARY, ["date"])
    noon = dt.datetime(2024, 3, 5, 12, tzinfo=dt.timezone.utc)
    # Made-up transactions of one day that land in two batches.
    land = lambda ids: spark.createDataFrame([(k, 1, 1, 1, 1, 1.0, 1.0, noon, noon) for k in ids], schemas.STORE_TXN).coalesce(1).write.mode("append").parquet(str(base / "landing"))
    run = lambda: maintain_daily_summary(spark, str(base / "landing"), target, history, str(base / "progress"))
    land(range(3))
    run()
    land(range(3, 5))
    run()
    # As after a stop in the midst of the second batch: its commit, its part of the history and the day's summary are gone.
    (base / "progress" / "commits" / "1").unlink()
    (base / "progress" / "commits" / ".1.crc").unlink(missing_ok=True)
    batches = [row["batch_id"] for row in spark.table(history).where("txn_id = 3").collect()]
    spark.sql(f"ALTER TABLE {history} DROP PARTITION (date = DATE'2024-03-05', batch_id = {batches[0]})")
    tables.delete_day(spark, target, noon.date())
    assert spark.table(target).count() == 0
    run()
    spark.catalog.refreshTable(target)  # the stream writes in a session of its own
    assert spark.table(history).count() == 5
    assert [row["transaction_count"] for row in spark.table(target).collect()] == [5]


def test_insert_by_position_into_a_partitioned_table(spark, namespace):
    table = f"{namespace}.by_day"
    tables.create_table(spark, table, spark.createDataFrame([], "date date, n bigint").schema, ["date"])
    tables.insert_rows(spark, table, [(dt.date(2024, 3, 5), 7)])
    assert spark.table(table).select("date", "n").first() == (dt.date(2024, 3, 5), 7)


def test_half_written_batch_is_completed(spark, namespace):
    history, target = f"{namespace}.history", f"{namespace}.summary"
    tables.create_table(spark, history, schemas.TXN_HISTORY, HISTORY_PARTS)
    tables.create_table(spark, target, schemas.SALES_SUMMARY, ["date"])
    # Made-up transactions of one vendor and store on one day.
    noon = dt.datetime(2024, 3, 5, 12)
    rows = [{"txn_id": k, "vendor_id": 1, "location_id": 1, "sales": 1.0, "cost": 1.0, "transaction_time": noon, "landed_at": noon} for k in range(4)]
    batch = tables.align_by_name(spark.createDataFrame(rows), schemas.STORE_TXN.fields)
    count = lambda: spark.table(target).agg(F.sum("transaction_count")).first()[0]
    run = _replace_touched_days(history, target, "first")
    run(batch.where("txn_id < 2"), 0)
    assert count() == 2
    run(batch, 0)
    run(batch, 0)
    assert count() == 4
    _replace_touched_days(history, target, "second")(batch.withColumn("txn_id", F.col("txn_id") + 10), 0)
    assert count() == 8


def test_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(20_000).select("id", (F.col("id") % 3).alias("s"))
    first, second = (sorted(map(tuple, stratified_sample(rows.repartition(n), "s", 0.01, seed=5).collect())) for n in (1, 8))
    assert first == second
