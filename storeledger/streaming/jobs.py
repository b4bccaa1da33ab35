"""Structured Streaming jobs over landing folders of Parquet files.

Every job reads landed files with the declared schema, keeps its progress
(and any aggregation state) in a checkpoint folder, and can be stopped and
restarted at any point without loss or double counting:

* ``maintain_daily_summary``: each micro-batch goes to a part of its own in a
  history table, so a batch that is delivered again replaces itself and touches
  nothing else.  The days it holds are then summarised again from that history.
* ``maintain_window_sales``: hourly or sliding-window sales per vendor.  The
  stream's state store holds each row once, in a stretch of time that windows
  share; each batch appends its updated stretches to a table.
* ``dedup_transactions``: replays dropped against every id seen before,
  written with the exactly-once file sink.
* ``maintain_purchase_counts``: per-customer counts of parsable purchases in
  the state store; each batch appends its updated customers to a table.

Nothing in an update table is ever rewritten by its stream.  Rows are only added
to a stretch or customer, so the update with the highest count is the latest one,
however often or in whatever order updates were written: see
``current_windows`` and ``current_counts``.

``available_now=True`` processes everything landed so far and stops, which
is how a scheduled run uses these jobs; otherwise the query keeps running
and its handle is returned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeledger import schemas
from storeledger.functions.dates import utc_date
from storeledger.functions.numbers import strict_long
from storeledger.operators.summary import SUMMARY_COLUMNS, sales_summary
from storeledger.session import STATE_STORE, temporary
from storeledger.sinks.tables import append, overwrite, partition_columns, replace_own_partitions, replace_partitions, require_table
from storeledger.sources.tables import check_files


#: What the history of the daily summary is partitioned by.
HISTORY_PARTS = ["date", "batch_id"]


def _landing_stream(spark: SparkSession, landing: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


# Settings a stream starts with.  Aggregation and dedup state can outgrow
# memory, so it lives in RocksDB, which looks every key up once more if it has
# to keep count of them; the file sink writes INT64 timestamps, which carry
# min/max statistics.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def _start(spark: SparkSession, writer, available_now: bool, table: str | None = None) -> StreamingQuery:
    """Start the query with ``STREAM_SETTINGS``; the caller's session is left as it was.

    A streaming query takes its own copy of the session settings when it
    starts, so they are set only around ``start``.
    """
    with temporary(spark, STREAM_SETTINGS):
        writer = writer.trigger(availableNow=True) if available_now else writer
        query = writer.toTable(table) if table else writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ------------------------------------------------------------------ daily summary


def _replace_touched_days(history: str, target: str, stream: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Batches count from 0 for each new checkpoint, so its path is in the tag.
        tag = F.xxhash64(F.lit(stream), F.lit(batch_id))
        # A landed file that lacks or adds a column stops the stream rather
        # than feeding NULLs into the summary.  The batch's file list is one
        # row per file.
        if "_file" in batch.columns:
            files = [r[0] for r in batch.select("_file").distinct().collect()]
            check_files(spark, files, schemas.STORE_TXN, f"micro-batch {batch_id}")
        rows = batch.where(F.col("transaction_time").isNotNull()).select(
            *schemas.STORE_TXN.fieldNames(),
            utc_date("transaction_time").alias("date"),
            tag.alias("batch_id"),
        )
        rows = rows.persist()
        try:
            days = sorted(r[0] for r in rows.select("date").distinct().collect())
            if not days:
                return
            # Whatever an earlier attempt at this batch has left is replaced, so
            # a half-written batch is neither lost nor counted twice.
            # Rows of a day come together first: otherwise every task writes a
            # file for every day, and each later batch opens them all again.
            replace_own_partitions(rows.hint("rebalance", "date"), history)
            touched = spark.table(history).where(F.col("date").isin(days))
            fresh = sales_summary(touched).select(*SUMMARY_COLUMNS)
            replace_partitions(fresh.hint("rebalance", "date"), target, days, "date")
        finally:
            rows.unpersist()

    return run


def maintain_daily_summary(
    spark: SparkSession,
    landing: str,
    target: str,
    history: str,
    checkpoint: str,
    files_per_batch: int | None = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the daily summary current as transaction files land.

    ``history`` is an existing table with the store_txn columns plus ``date``
    and ``batch_id``, partitioned by these two.  Each day a batch touches is
    summarised again from all its rows ever landed, late and replayed rows
    included, and replaces that day in ``target``.  Days no batch touches
    keep their rows.
    """
    require_table(spark, target)
    require_table(spark, history)
    if partition_columns(spark, history) != HISTORY_PARTS:
        raise ValueError(f"{history} must be partitioned by {', '.join(HISTORY_PARTS)}")
    stream = _landing_stream(spark, landing, schemas.STORE_TXN, files_per_batch)
    stream = stream.withColumn("_file", F.col("_metadata.file_path"))
    writer = (
        stream.writeStream.foreachBatch(_replace_touched_days(history, target, checkpoint))
        .option("checkpointLocation", checkpoint)
    )
    return _start(spark, writer, available_now)


# ------------------------------------------------------------------ windowed sales


def _append_updates(target: str, columns: dict[str, Column]):
    return lambda batch, batch_id: append(batch.select(*(column.alias(name) for name, column in columns.items())), target)


def latest_stretches(updates: DataFrame) -> DataFrame:
    """The latest count and total of every stretch and vendor in a table of updates."""
    latest = updates.groupBy("stretch_start", "vendor_id", "window_micros", "slide_micros").agg(
        F.max_by("total_sales", "transaction_count").alias("total_sales"), F.max("transaction_count").alias("transaction_count")
    )
    return latest.select(*schemas.WINDOW_SALES.fieldNames())


def current_windows(updates: DataFrame) -> DataFrame:
    """(window_start, vendor_id, transaction_count, total_sales) of every window in a table of updates."""
    measures, latest = ["transaction_count", "total_sales"], latest_stretches(updates)
    alone = latest.where("slide_micros = window_micros").select(F.col("stretch_start").alias("window_start"), "vendor_id", *measures)
    start, slide = F.unix_micros("stretch_start"), F.col("slide_micros")
    starts = F.sequence(start - F.pmod(start, slide), start - F.col("window_micros") + 1, -slide)
    shared = latest.where("slide_micros < window_micros").select(F.explode(starts).alias("start"), "vendor_id", *measures)
    summed = shared.groupBy("start", "vendor_id").agg(*(F.sum(name).alias(name) for name in measures))
    return alone.union(summed.select(F.timestamp_micros("start"), "vendor_id", *measures))


def _micros(spark: SparkSession, interval: str) -> int:
    return spark.sql("SELECT unix_micros(timestamp_micros(0) + CAST(:interval AS INTERVAL))", {"interval": interval}).first()[0]


def maintain_window_sales(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    window: str = "1 hour",
    slide: str | None = None,
    drop_null_vendor: bool = False,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-vendor sales per time window current from landing transaction files.

    Windows are [start, start + ``window``) by transaction time, starting
    every ``slide`` (tumbling when None).  No watermark is set, so no row is
    ever dropped for being late.  Windows that overlap are made of the same
    stretches of time, so each row is counted in one stretch only, and updated
    stretches are appended to ``target`` (``schemas.WINDOW_SALES``).  Read the
    windows with ``current_windows``, and overwrite ``target`` with its
    ``latest_stretches`` now and then, while the stream stands.
    """
    require_table(spark, target)
    stream = _landing_stream(spark, landing, schemas.STORE_TXN, files_per_batch)
    rows = stream.where(F.col("transaction_time").isNotNull())
    if drop_null_vendor:
        rows = rows.where(F.col("vendor_id").isNotNull())
    length = _micros(spark, window)
    step = _micros(spark, slide) if slide else length
    stretch = F.window("transaction_time", f"{math.gcd(length, step)} microseconds")
    agg = rows.groupBy(stretch.alias("stretch"), "vendor_id").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("sales").alias("total_sales")
    )
    columns = {name: F.col(name) for name in ("vendor_id", "transaction_count", "total_sales")}
    columns |= {"stretch_start": F.col("stretch.start"), "window_micros": F.lit(length), "slide_micros": F.lit(step)}
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_append_updates(target, columns))
        .option("checkpointLocation", checkpoint)
    )
    return _start(spark, writer, available_now)


# ------------------------------------------------------------------ dedup


def dedup_transactions(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Pass each transaction id on once, dropping replays that land later.

    Seen ids live in the state store in ``checkpoint``; passed rows go to the
    existing table ``target`` through the file sink, whose commit log makes
    the output exactly-once across restarts.  Nothing else may write to it.
    """
    require_table(spark, target)
    stream = _landing_stream(spark, landing, schemas.STORE_TXN, files_per_batch)
    writer = (
        stream.dropDuplicates(["txn_id"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return _start(spark, writer, available_now, target)


# ------------------------------------------------------------------ purchase counts


def current_counts(updates: DataFrame) -> DataFrame:
    """The latest number of purchases of every customer in a table of updates."""
    return updates.groupBy("customer_id").agg(F.max("total_purchases").alias("total_purchases"))


def maintain_purchase_counts(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-customer counts of parsable purchases current as purchase files land.

    Each batch appends the customers it updated to ``target`` (columns
    customer_id and total_purchases).  Read it with ``current_counts``, and
    overwrite it with that result now and then, while the stream stands.
    """
    require_table(spark, target)
    stream = _landing_stream(spark, landing, schemas.PURCHASES, files_per_batch)
    counts = (
        stream.where(strict_long("units_sold").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("total_purchases"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_append_updates(target, {name: F.col(name) for name in ("customer_id", "total_purchases")}))
        .option("checkpointLocation", checkpoint)
    )
    return _start(spark, writer, available_now)


# ------------------------------------------------------------------ store sessions


def joined_sessions(pieces: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessions made of ``pieces`` (columns of ``schemas.STORE_SESSIONS``) that lie at most the gap apart.

    Pieces that open in one stretch as long as the gap belong together, so they
    are aggregated first; a store has only a few such stretches a day to walk.
    """
    gap = gap_seconds * 1_000_000
    totals = [F.min("opened_at").alias("opened_at"), F.max("closed_at").alias("closed_at"), F.sum("transaction_count").alias("transaction_count"), F.sum("total_sales").alias("total_sales")]
    stretches = pieces.groupBy("location_id", F.floor(F.unix_micros("opened_at") / gap).alias("stretch")).agg(*totals)
    by_time = Window.partitionBy("location_id").orderBy("opened_at")
    closed = F.max("closed_at").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.unix_micros("opened_at") - F.unix_micros(closed) > gap, F.lit(True)).cast("int")
    numbered = stretches.withColumn("opens", opens).withColumn("session", F.sum("opens").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("location_id", "session").agg(*totals).drop("session")


def maintain_store_sessions(
    spark: SparkSession,
    landing: str,
    target: str,
    pieces: str,
    checkpoint: str,
    gap_seconds: int = 7200,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each store's trading sessions current as transaction files land.

    A session is a longest run of a store's transactions without a pause of more
    than ``gap_seconds``.  Each batch leaves its own sessions in a part of
    ``pieces`` (``schemas.SESSION_PIECES``, partitioned by batch_id), and
    ``target`` is overwritten with what all pieces make together.  A late row so
    extends or joins sessions, and a batch that is delivered again replaces
    itself.  Replays of a transaction are dropped against all ids seen before.
    """
    require_table(spark, target)
    if partition_columns(spark, pieces) != ["batch_id"]:
        raise ValueError(f"{pieces} must be partitioned by batch_id")

    def run(batch: DataFrame, batch_id: int) -> None:
        time, one = F.col("transaction_time"), F.lit(1).cast("bigint")
        single = batch.select("location_id", time.alias("opened_at"), time.alias("closed_at"), one.alias("transaction_count"), F.col("sales").alias("total_sales"))
        replace_own_partitions(joined_sessions(single, gap_seconds).withColumn("batch_id", F.xxhash64(F.lit(checkpoint), F.lit(batch_id))), pieces)
        overwrite(joined_sessions(batch.sparkSession.table(pieces), gap_seconds), target)

    rows = _landing_stream(spark, landing, schemas.STORE_TXN, files_per_batch).dropna(subset=["location_id", "transaction_time"])
    writer = rows.dropDuplicates(["txn_id"]).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _start(spark, writer, available_now)
