"""Streaming jobs over built landing files: late rows, replays and a restart."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from storeledger import schemas
from storeledger.operators.summary import SUMMARY_COLUMNS, sales_summary
from storeledger.sinks import tables as sinks
from storeledger.streaming import jobs

UTC = dt.timezone.utc


def ts(day, hour, minute=0, second=0, micro=0):
    return dt.datetime(2024, 3, day, hour, minute, second, micro, tzinfo=UTC)


# Landed transaction files made up for the test, in landing order.  File 3
# holds a late row for March 1 and a replay of txn 2; file 2 has a NULL time.
FILES = [
    [
        (1, 1, 10, 100, 1, 5.0, 10.0, ts(1, 9), ts(1, 9, 5)),
        (2, 1, 10, 100, 1, 6.0, 20.0, ts(1, 9, 30), ts(1, 9, 35)),
        (3, 1, None, 100, 2, None, None, ts(1, 23, 59, 59, 999999), ts(2, 0, 1)),
    ],
    [
        (4, 2, 11, 200, 1, 2.0, -4.0, ts(2, 0), ts(2, 0, 2)),
        (5, 2, 11, 200, 1, 3.0, 8.0, None, ts(2, 1)),
        (6, 2, 10, 100, 1, 1.0, 1.5, ts(2, 10, 14, 59), ts(2, 10, 20)),
    ],
    [
        (7, 1, 10, 100, 1, 4.0, 7.0, ts(1, 9, 50), ts(3, 8)),
        (2, 1, 10, 100, 1, 6.0, 20.0, ts(1, 9, 30), ts(1, 9, 35)),
        (8, 2, 11, 200, 3, 9.0, 9.0, ts(3, 12), ts(3, 12, 1)),
    ],
]


@pytest.fixture()
def ns(spark, scratch):
    name = f"s_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{scratch / name}'")
    return name


def land(spark, path, files):
    for rows in files:
        spark.createDataFrame(rows, schemas.STORE_TXN).coalesce(1).write.mode("append").parquet(path)


def all_rows(spark):
    return spark.createDataFrame([r for f in FILES for r in f], schemas.STORE_TXN)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_daily_summary_stream_equals_batch_summary(spark, scratch, ns):
    base = scratch / f"stream-{uuid.uuid4().hex}"
    landing, ckpt = str(base / "landing"), str(base / "ckpt")
    target = f"{ns}.summary"
    history = f"{ns}.history"
    sinks.create_table(spark, target, schemas.SALES_SUMMARY, ("date",))
    sinks.create_table(spark, history, schemas.TXN_HISTORY, jobs.HISTORY_PARTS)
    stale = [(dt.date(2024, 3, 1), 99, 9, 1.0, 1.0, 1.0, 1, 1.0), (dt.date(2024, 2, 1), 99, 9, 1.0, 1.0, 1.0, 1, 1.0)]
    sinks.append(spark.createDataFrame(stale, schemas.SALES_SUMMARY), target)

    land(spark, landing, FILES[:2])
    jobs.maintain_daily_summary(spark, landing, target, history, ckpt, files_per_batch=1)
    land(spark, landing, FILES[2:])
    jobs.maintain_daily_summary(spark, landing, target, history, ckpt, files_per_batch=1)
    jobs.maintain_daily_summary(spark, landing, target, history, ckpt, files_per_batch=1)

    expected = as_set(sales_summary(all_rows(spark)).where("date IS NOT NULL").select(*SUMMARY_COLUMNS))
    expected.add(stale[1])
    assert as_set(sinks.read_declared(spark, target, schemas.SALES_SUMMARY)) == expected
    assert spark.table(history).count() == 8


def test_window_stream_updates_late_hours(spark, scratch, ns):
    base = scratch / f"stream-{uuid.uuid4().hex}"
    landing, ckpt = str(base / "landing"), str(base / "ckpt")
    target = f"{ns}.hourly"
    sinks.create_table(spark, target, schemas.WINDOW_SALES)
    land(spark, landing, FILES[:1])
    jobs.maintain_window_sales(spark, landing, target, ckpt, files_per_batch=1)
    land(spark, landing, FILES[1:])
    jobs.maintain_window_sales(spark, landing, target, ckpt, files_per_batch=1)
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.current_windows(spark.table(target)).collect()}
    nine = dt.datetime(2024, 3, 1, 9)
    assert got[(nine, 10)] == (4, 57.0)
    assert got[(dt.datetime(2024, 3, 1, 23), None)] == (1, None)
    assert len(got) == 5


def test_sliding_windows_cover_four_starts(spark, scratch, ns):
    base = scratch / f"stream-{uuid.uuid4().hex}"
    landing, ckpt = str(base / "landing"), str(base / "ckpt")
    target = f"{ns}.sliding"
    sinks.create_table(spark, target, schemas.WINDOW_SALES)
    land(spark, landing, [FILES[1]])
    jobs.maintain_window_sales(spark, landing, target, ckpt, "1 hour", "15 minutes", True)
    starts = sorted(r[0] for r in jobs.current_windows(spark.table(target)).where("vendor_id = 10").collect())
    assert starts == [
        dt.datetime(2024, 3, 2, 9, 15),
        dt.datetime(2024, 3, 2, 9, 30),
        dt.datetime(2024, 3, 2, 9, 45),
        dt.datetime(2024, 3, 2, 10, 0),
    ]


def test_sliding_windows_store_each_row_once(spark, scratch, ns):
    base = scratch / f"stream-{uuid.uuid4().hex}"
    landing, ckpt, target = str(base / "landing"), str(base / "ckpt"), f"{ns}.stretches"
    sinks.create_table(spark, target, schemas.WINDOW_SALES)
    for files in (FILES[:2], FILES[2:]):
        land(spark, landing, files)
        jobs.maintain_window_sales(spark, landing, target, ckpt, "1 hour", "25 minutes")
        sinks.overwrite(jobs.latest_stretches(spark.table(target)), target)
    rows = all_rows(spark).where("transaction_time IS NOT NULL")
    assert spark.table(target).agg(F.sum("transaction_count")).first()[0] == rows.count()
    windows = rows.groupBy(F.window("transaction_time", "1 hour", "25 minutes").start, "vendor_id").agg(F.count("*"), F.sum("sales"))
    assert as_set(jobs.current_windows(spark.table(target))) == as_set(windows)


def test_dedup_stream_drops_replays_across_restart(spark, scratch, ns):
    base = scratch / f"stream-{uuid.uuid4().hex}"
    landing, ckpt, out = str(base / "landing"), str(base / "ckpt"), f"{ns}.once"
    sinks.create_table(spark, out, schemas.STORE_TXN)
    land(spark, landing, FILES[:2])
    jobs.dedup_transactions(spark, landing, out, ckpt)
    land(spark, landing, FILES[2:])
    jobs.dedup_transactions(spark, landing, out, ckpt)
    ids = [r[0] for r in spark.table(out).select("txn_id").collect()]
    assert sorted(ids) == [1, 2, 3, 4, 5, 6, 7, 8]


def test_dedup_stream_looks_each_row_up_once(spark, scratch, ns):
    base = scratch / f"stream-{uuid.uuid4().hex}"
    sinks.create_table(spark, f"{ns}.looked_up", schemas.STORE_TXN)
    land(spark, str(base / "landing"), FILES)
    query = jobs.dedup_transactions(spark, str(base / "landing"), f"{ns}.looked_up", str(base / "ckpt"))
    lookups = sum(state["customMetrics"]["rocksdbGetCount"] for progress in query.recentProgress for state in progress["stateOperators"])
    assert lookups == sum(map(len, FILES))


def test_purchase_count_stream_equals_batch(spark, scratch, ns):
    base = scratch / f"stream-{uuid.uuid4().hex}"
    landing, ckpt = str(base / "landing"), str(base / "ckpt")
    target = f"{ns}.counts"
    sinks.create_table(spark, target, schemas.PURCHASE_COUNTS)
    # Purchase records made up for the test, in two landed files.
    d = dt.date(2024, 1, 1)
    first = [(1, "A", "x", 1.0, "2", d), (2, None, "x", 1.0, "1", d), (3, "B", "x", 1.0, "n/a", d)]
    second = [(4, "A", "y", 1.0, "+4", d), (5, "B", "y", 1.0, "7", d), (4, "A", "y", 1.0, "+4", d)]
    for rows in (first, second):
        spark.createDataFrame(rows, schemas.PURCHASES).coalesce(1).write.mode("append").parquet(landing)
        jobs.maintain_purchase_counts(spark, landing, target, ckpt)
    got = {(r[0], r[1]) for r in jobs.current_counts(spark.table(target)).collect()}
    assert got == {("A", 3), (None, 1), ("B", 1)}


def test_daily_summary_stream_ignores_arrival_order(spark, scratch, ns):
    base = scratch / f"stream-{uuid.uuid4().hex}"
    landing, ckpt = str(base / "landing"), str(base / "ckpt")
    target = f"{ns}.summary_reversed"
    history = f"{ns}.history_reversed"
    sinks.create_table(spark, target, schemas.SALES_SUMMARY, ("date",))
    sinks.create_table(spark, history, schemas.TXN_HISTORY, jobs.HISTORY_PARTS)
    reversed_files = list(reversed(FILES))
    land(spark, landing, reversed_files[:1])
    jobs.maintain_daily_summary(spark, landing, target, history, ckpt)
    land(spark, landing, reversed_files[1:])
    jobs.maintain_daily_summary(spark, landing, target, history, ckpt, files_per_batch=1)
    expected = as_set(sales_summary(all_rows(spark)).where("date IS NOT NULL").select(*SUMMARY_COLUMNS))
    assert as_set(sinks.read_declared(spark, target, schemas.SALES_SUMMARY)) == expected


def test_replayed_summary_batch_is_not_counted_twice(spark, ns):
    target = f"{ns}.summary_replay"
    history = f"{ns}.history_replay"
    sinks.create_table(spark, target, schemas.SALES_SUMMARY, ("date",))
    sinks.create_table(spark, history, schemas.TXN_HISTORY, jobs.HISTORY_PARTS)
    batch = spark.createDataFrame(FILES[0], schemas.STORE_TXN)
    run = jobs._replace_touched_days(history, target, "stream")
    run(batch, 0)
    run(batch, 0)  # the same micro-batch delivered again after a failure
    assert spark.table(history).count() == 3
    expected = as_set(sales_summary(batch).select(*SUMMARY_COLUMNS))
    assert as_set(sinks.read_declared(spark, target, schemas.SALES_SUMMARY)) == expected


def test_summary_batch_writes_each_day_from_one_task(spark, ns):
    target = f"{ns}.summary_files"
    history = f"{ns}.history_files"
    sinks.create_table(spark, target, schemas.SALES_SUMMARY, ("date",))
    sinks.create_table(spark, history, schemas.TXN_HISTORY, jobs.HISTORY_PARTS)
    batch = spark.createDataFrame(FILES[0] * 20, schemas.STORE_TXN).repartition(6)
    jobs._replace_touched_days(history, target, "stream")(batch, 0)
    days = spark.table(history).select("date").distinct().count()
    assert len(spark.table(history).inputFiles()) == days
    assert spark.table(history).count() == 60


def test_summary_stream_stops_on_a_file_missing_a_column(spark, scratch, ns):
    base = scratch / f"stream-{uuid.uuid4().hex}"
    landing, ckpt = str(base / "landing"), str(base / "ckpt")
    target = f"{ns}.summary_checked"
    history = f"{ns}.history_checked"
    sinks.create_table(spark, target, schemas.SALES_SUMMARY, ("date",))
    sinks.create_table(spark, history, schemas.TXN_HISTORY, jobs.HISTORY_PARTS)
    land(spark, landing, FILES[:1])
    jobs.maintain_daily_summary(spark, landing, target, history, ckpt)
    spark.createDataFrame(FILES[1], schemas.STORE_TXN).drop("cost").coalesce(1).write.mode("append").parquet(landing)
    with pytest.raises(Exception, match="cost"):
        jobs.maintain_daily_summary(spark, landing, target, history, ckpt)
    assert spark.table(history).count() == 3
