"""Table state after writes: seed, refresh, backfill, delete, append, overwrite, dump."""

from __future__ import annotations

import datetime as dt
import glob
import json
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger import schemas, seeds
from storeledger.operators import totals
from storeledger.plans import loads, summary, transfer
from storeledger.sinks import tables as sinks
from storeledger.sources.tables import SchemaMismatch

D = dt.date
UTC = dt.timezone.utc

# The hand-worked summary of the seeded transactions (four days, two groups).
F1 = {
    (D(2023, 7, 1), 100, 300): (220.0, 120.0, 100.0, 2, 55.0),
    (D(2023, 7, 1), 101, 301): (350.0, 200.0, 150.0, 2, 75.0),
    (D(2023, 7, 2), 100, 300): (420.0, 220.0, 200.0, 2, 95.0),
    (D(2023, 7, 2), 101, 301): (550.0, 300.0, 250.0, 2, 115.0),
    (D(2023, 7, 3), 100, 300): (620.0, 320.0, 300.0, 2, 135.0),
    (D(2023, 7, 3), 101, 301): (750.0, 400.0, 350.0, 2, 155.0),
    (D(2023, 7, 4), 100, 300): (820.0, 420.0, 400.0, 2, 175.0),
    (D(2023, 7, 4), 101, 301): (950.0, 500.0, 450.0, 2, 195.0),
}


def summary_of(spark, table):
    rows = sinks.read_declared(spark, table, schemas.SALES_SUMMARY).collect()
    return {(r[0], r[1], r[2]): tuple(r[3:]) for r in rows}


@pytest.fixture()
def ns(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:10]}"
    transfer.seed_model_tables(spark, name, location=str(scratch / name))
    return name


def txn_rows(spark, extra=()):
    return spark.createDataFrame(list(seeds.SALES_TXN) + list(extra), schemas.SALES_TXN)


def test_seed_loads_sample_rows_and_summary(spark, ns):
    assert spark.table(f"{ns}.sales_lines").count() == 5
    assert spark.table(f"{ns}.customers").count() == 5
    assert spark.table(f"{ns}.inventory").count() == 5
    assert spark.table(f"{ns}.source_table").count() == 5
    assert spark.table(f"{ns}.target_table").count() == 0
    assert summary_of(spark, f"{ns}.sales_summary") == F1


def test_copy_appends_and_audits(spark, ns):
    metrics = transfer.copy_table(spark, f"{ns}.source_table", f"{ns}.target_table")
    assert metrics == {"rows": 5, "nulls_column1": 0, "nulls_column2": 0}
    assert spark.table(f"{ns}.target_table").count() == 5
    transfer.copy_table(spark, f"{ns}.source_table", f"{ns}.target_table")
    assert spark.table(f"{ns}.target_table").count() == 10


def test_refresh_is_idempotent_and_touches_one_day(spark, ns):
    target = f"{ns}.sales_summary"
    summary.refresh_daily_summary(txn_rows(spark), target, D(2023, 7, 1))
    assert summary_of(spark, target) == F1
    late = (1, 100, 200, 300, 10.0, 30.0, dt.datetime(2023, 7, 1, 23, 59, 59, 999999, tzinfo=UTC))
    summary.refresh_daily_summary(txn_rows(spark, [late]), target, D(2023, 7, 1))
    got = summary_of(spark, target)
    assert got[(D(2023, 7, 1), 100, 300)] == (250.0, 120.0, 30.0, 3, 40.0)
    assert {k: v for k, v in got.items() if k[0] != D(2023, 7, 1)} == {
        k: v for k, v in F1.items() if k[0] != D(2023, 7, 1)
    }


def test_refresh_of_a_day_without_input_empties_it(spark, ns):
    target = f"{ns}.sales_summary"
    without_second = txn_rows(spark).where(F.to_date("transaction_time") != F.lit(D(2023, 7, 2)))
    summary.refresh_daily_summary(without_second, target, D(2023, 7, 2))
    got = summary_of(spark, target)
    assert len(got) == 6 and all(k[0] != D(2023, 7, 2) for k in got)


def test_backfill_equals_refresh_per_day(spark, ns, scratch):
    target = f"{ns}.sales_summary"
    edge = [
        (3, None, 1, 1, None, None, dt.datetime(2023, 7, 3, 0, 0, 0, tzinfo=UTC)),
        (3, None, 1, 1, 4.0, None, dt.datetime(2023, 7, 2, 23, 59, 59, 999999, tzinfo=UTC)),
        (3, 7, 1, 1, 1.0, 1.0, None),
    ]
    txn = txn_rows(spark, edge).where(F.to_date("transaction_time") != F.lit(D(2023, 7, 4)))
    summary.backfill_daily_summary(txn, target, D(2023, 7, 2), D(2023, 7, 5))
    backfilled = summary_of(spark, target)

    other = f"{ns}.summary_per_day"
    sinks.create_table(spark, other, schemas.SALES_SUMMARY, ("date",))
    sinks.append(sinks.read_declared(spark, target, schemas.SALES_SUMMARY).where("false"), other)
    for day in [D(2023, 7, 5), D(2023, 7, 3), D(2023, 7, 1), D(2023, 7, 4), D(2023, 7, 2)]:
        summary.refresh_daily_summary(txn, other, day)
    assert summary_of(spark, other) == backfilled
    assert backfilled[(D(2023, 7, 3), None, 1)] == (None, None, None, 1, None)
    assert backfilled[(D(2023, 7, 2), None, 1)] == (None, None, None, 1, 4.0)
    assert not any(k[0] == D(2023, 7, 4) for k in backfilled)
    assert all(k[1] != 7 for k in backfilled)


def test_failed_refresh_keeps_old_summary(spark, ns):
    target = f"{ns}.sales_summary"
    broken = txn_rows(spark).withColumn("sales", F.raise_error(F.lit("source read failed")).cast("double"))
    with pytest.raises(Exception):
        summary.refresh_daily_summary(broken, target, D(2023, 7, 1))
    assert summary_of(spark, target) == F1


def test_delete_day_is_idempotent(spark, ns):
    target = f"{ns}.sales_summary"
    summary.delete_summary_day(spark, target, D(2023, 7, 3))
    summary.delete_summary_day(spark, target, D(2023, 7, 3))
    summary.delete_summary_day(spark, target, D(2031, 1, 1))
    assert summary_of(spark, target) == {k: v for k, v in F1.items() if k[0] != D(2023, 7, 3)}


def test_append_rules(spark, ns):
    target = f"{ns}.target_table"
    with pytest.raises(sinks.MissingTable):
        sinks.append(spark.table(f"{ns}.source_table"), f"{ns}.no_such_table")
    assert not spark.catalog.tableExists(f"{ns}.no_such_table")
    with pytest.raises(ValueError):
        sinks.append(spark.table(f"{ns}.source_table").withColumn("column3", F.lit("x")), target)
    sinks.append(spark.table(f"{ns}.source_table").select("column2"), target)
    rows = spark.table(target).collect()
    assert len(rows) == 5 and all(r["column1"] is None for r in rows)


def test_insert_rows_by_position_and_by_columns(spark, ns):
    target = f"{ns}.customers"
    sinks.insert_rows(spark, target, [("C9", 20, "F", 1)])
    sinks.insert_rows(spark, target, [(7, "C8")], columns=["location_id", "customer_id"])
    got = {r["customer_id"]: tuple(r) for r in spark.table(target).collect()}
    assert got["C9"] == ("C9", 20, "F", 1)
    assert got["C8"] == ("C8", None, None, 7)


def test_overwrite_replaces_and_survives_failure(spark, ns):
    target = f"{ns}.target_table"
    transfer.copy_table(spark, f"{ns}.source_table", target)
    new = spark.createDataFrame([("n1", "n2")], schemas.COPY_TABLE)
    broken = new.withColumn("column1", F.raise_error(F.lit("source read failed")).cast("string"))
    with pytest.raises(Exception):
        transfer.overwrite_table(broken, target)
    assert spark.table(target).count() == 5
    transfer.overwrite_table(new, target)
    transfer.overwrite_table(new, target)
    assert [tuple(r) for r in spark.table(target).collect()] == [("n1", "n2")]
    with pytest.raises(sinks.MissingTable):
        transfer.overwrite_table(new, f"{ns}.absent")


def test_compact_in_place(spark, ns):
    target = f"{ns}.buying_patterns"
    rows = [("A", "x", 1, 1.0, D(2024, 1, 1)), ("A", "x", 1, 1.0, D(2024, 1, 1)), ("A", "x", None, 2.5, None)]
    sinks.append(spark.createDataFrame(rows, schemas.BUYING_PATTERNS), target)
    loads.compact_customer_products(spark, target)
    assert [tuple(r) for r in spark.table(target).collect()] == [("A", "x", 2, 4.5, D(2024, 1, 1))]


def test_dump_round_trips_text_exactly(spark, scratch):
    # Awkward text made up for the test: quotes, backslashes, controls, CJK, emoji.
    rows = [
        ('say "hi"\\', "tab\tline\nfeed\r"),
        ("é中\U0001f600 é", None),
        (None, None),
        ("\x01\x1f", "  padded  "),
    ]
    df = spark.createDataFrame(rows, schemas.COPY_TABLE)
    path = str(scratch / f"dump-{uuid.uuid4().hex}")
    transfer.dump_table(df, path)
    lines = sorted(r["line"] for r in transfer.json_lines(spark, path).collect())
    assert "{}" in lines
    parsed = sorted((json.loads(line) for line in lines), key=lambda d: json.dumps(d, sort_keys=True))
    expected = sorted(
        ({k: v for k, v in zip(("column1", "column2"), r) if v is not None} for r in rows),
        key=lambda d: json.dumps(d, sort_keys=True),
    )
    assert parsed == expected
    assert all(" " not in line.replace("  padded  ", "") for line in lines if "padded" in line)


def test_ingest_fails_on_schema_mismatch_and_writes_nothing(spark, ns, scratch):
    table = f"{ns}.txn_by_day"
    quarantine = f"{ns}.txn_quarantine"
    sinks.create_table(spark, table, schemas.TXN_BY_DAY, ("date",))
    sinks.create_table(spark, quarantine, schemas.TXN_QUARANTINE)
    landing = str(scratch / f"landing-{uuid.uuid4().hex}")
    good = [(1, 1, 1, 1, 1, 1.0, 2.0, dt.datetime(2024, 3, 1, tzinfo=UTC), dt.datetime(2024, 3, 1, tzinfo=UTC))]
    renamed = spark.createDataFrame(good, schemas.STORE_TXN).withColumnRenamed("sales", "amount")
    renamed.write.parquet(landing)
    with pytest.raises(SchemaMismatch):
        loads.ingest_transactions(spark, landing, table, quarantine)
    assert spark.table(table).count() == 0 and spark.table(quarantine).count() == 0


def test_ingest_splits_rows_by_time(spark, ns, scratch):
    table = f"{ns}.txn_by_day"
    quarantine = f"{ns}.txn_quarantine"
    sinks.create_table(spark, table, schemas.TXN_BY_DAY, ("date",))
    sinks.create_table(spark, quarantine, schemas.TXN_QUARANTINE)
    landing = str(scratch / f"landing-{uuid.uuid4().hex}")
    at = dt.datetime(2024, 3, 1, 23, 59, 59, 999999, tzinfo=UTC)
    rows = [
        (1, 1, 1, 1, 1, 1.0, 2.0, at, at),
        (1, 1, 1, 1, 1, 1.0, 2.0, at, at),
        (2, 1, 1, 1, 1, 1.0, 2.0, None, at),
    ]
    spark.createDataFrame(rows, schemas.STORE_TXN).write.parquet(landing)
    loads.ingest_transactions(spark, landing, table, quarantine)
    kept = sinks.read_declared(spark, table, schemas.TXN_BY_DAY).collect()
    assert [(r["txn_id"], r["date"]) for r in kept] == [(1, D(2024, 3, 1))] * 2
    assert [(r["txn_id"], r["reason"]) for r in spark.table(quarantine).collect()] == [(2, "null_time")]


def test_written_timestamps_carry_statistics(spark, ns, scratch):
    table = f"{ns}.txn_stats"
    location = str(scratch / f"stats-{uuid.uuid4().hex}")
    sinks.create_table(spark, table, schemas.TXN_BY_DAY, ("date",), location=location)
    before = spark.conf.get("spark.sql.parquet.outputTimestampType")
    at = dt.datetime(2024, 3, 1, 5, tzinfo=UTC)
    sinks.append(spark.createDataFrame([(1, 1, 1, 1, 1, 1.0, 2.0, at, at, D(2024, 3, 1))], schemas.TXN_BY_DAY), table)
    path = glob.glob(f"{location}/**/*.parquet", recursive=True)[0]
    column = pq.ParquetFile(path).metadata.row_group(0).column(7)
    assert column.physical_type == "INT64" and column.statistics.has_min_max
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == before


def test_bucketed_upsert_rewrites_only_touched_buckets(spark, ns, scratch):
    buckets = 8
    schema = T.StructType(schemas.BUYING_PATTERNS.fields + [T.StructField("bucket", T.IntegerType())])
    location = str(scratch / f"bucketed-{uuid.uuid4().hex}")
    target = f"{ns}.patterns_bucketed"
    sinks.create_table(spark, target, schema, ("bucket",), location=location)
    prior_rows = [(f"C{i}", "p", 1, 1.0, D(2024, 1, 1)) for i in range(40)] + [(None, "p", 2, 2.0, None)]
    prior = spark.createDataFrame(prior_rows, schemas.BUYING_PATTERNS)
    sinks.append(prior.withColumn("bucket", totals.customer_bucket(F.col("customer_id"), buckets)), target)
    # New purchases made up for the test, touching two customers only.
    new = spark.createDataFrame(
        [(1, "C3", "p", 5.0, "2", D(2024, 2, 1)), (2, "C7", "q", 1.5, "x", D(2024, 2, 2))], schemas.PURCHASES
    )
    files_before = {p: p for p in glob.glob(f"{location}/*/*.parquet")}
    loads.upsert_customer_products(new, target, bucket_column="bucket", buckets=buckets)
    got = {(r[0], r[1]): tuple(r[2:5]) for r in spark.table(target).collect()}
    want = {(r[0], r[1]): tuple(r[2:]) for r in totals.merge(prior, new).collect()}
    assert got == want
    touched = {r[0] for r in new.select(totals.customer_bucket(F.col("customer_id"), buckets)).collect()}
    kept = [p for p in files_before if not any(f"bucket={b}/" in p for b in touched)]
    assert kept and all(p in glob.glob(f"{location}/*/*.parquet") for p in kept)


def test_ingest_fails_when_one_file_lacks_a_column(spark, ns, scratch):
    table = f"{ns}.txn_by_day_partial"
    quarantine = f"{ns}.txn_quarantine_partial"
    sinks.create_table(spark, table, schemas.TXN_BY_DAY, ("date",))
    sinks.create_table(spark, quarantine, schemas.TXN_QUARANTINE)
    landing = str(scratch / f"landing-{uuid.uuid4().hex}")
    at = dt.datetime(2024, 3, 1, tzinfo=UTC)
    full = spark.createDataFrame([(1, 1, 1, 1, 1, 1.0, 2.0, at, at)], schemas.STORE_TXN)
    full.write.mode("append").parquet(landing)
    full.drop("landed_at").write.mode("append").parquet(landing)
    with pytest.raises(SchemaMismatch, match="landed_at"):
        loads.ingest_transactions(spark, landing, table, quarantine)
    assert spark.table(table).count() == 0


def test_failed_upsert_keeps_old_totals(spark, ns):
    target = f"{ns}.buying_patterns"
    rows = [("A", "x", 1, 1.0, D(2024, 1, 1))]
    sinks.append(spark.createDataFrame(rows, schemas.BUYING_PATTERNS), target)
    purchases = spark.createDataFrame([(1, "A", "x", 2.0, "3", D(2024, 2, 1))], schemas.PURCHASES)
    broken = purchases.withColumn("revenue", F.raise_error(F.lit("source read failed")).cast("double"))
    with pytest.raises(Exception):
        loads.upsert_customer_products(broken, target)
    assert [tuple(r) for r in spark.table(target).collect()] == rows
    loads.upsert_customer_products(purchases, target)
    assert [tuple(r) for r in spark.table(target).collect()] == [("A", "x", 4, 3.0, D(2024, 2, 1))]


def test_copy_to_a_missing_table_fails_and_creates_nothing(spark, ns):
    with pytest.raises(sinks.MissingTable):
        transfer.copy_table(spark, f"{ns}.source_table", f"{ns}.no_target")
    assert not spark.catalog.tableExists(f"{ns}.no_target")


def test_compact_keeps_buckets(spark, ns, scratch):
    buckets = 4
    schema = T.StructType(schemas.BUYING_PATTERNS.fields + [T.StructField("bucket", T.IntegerType())])
    target = f"{ns}.patterns_compact_bucketed"
    sinks.create_table(spark, target, schema, ("bucket",), location=str(scratch / f"cb-{uuid.uuid4().hex}"))
    rows = [("A", "x", 1, 1.0, D(2024, 1, 1)), ("A", "x", 2, 2.0, None), ("B", "y", None, 3.0, None)]
    df = spark.createDataFrame(rows, schemas.BUYING_PATTERNS)
    sinks.append(df.withColumn("bucket", totals.customer_bucket(F.col("customer_id"), buckets)), target)
    loads.compact_customer_products(spark, target, bucket_column="bucket")
    got = {(r[0], r[1]): (tuple(r[2:5]), r[5]) for r in sinks.read_declared(spark, target, schema).collect()}
    expected_bucket = {
        r[0]: r[1] for r in df.select("customer_id", totals.customer_bucket(F.col("customer_id"), buckets)).collect()
    }
    assert got == {
        ("A", "x"): ((3, 3.0, D(2024, 1, 1)), expected_bucket["A"]),
        ("B", "y"): ((None, 3.0, None), expected_bucket["B"]),
    }
