"""Session settings the jobs are tuned for, for building a cluster session.

The jobs run with whatever session they are given; these are the settings
they are designed around on a large cluster.  Apply them to a builder
before the session starts:

    builder = SparkSession.builder.appName("retail")
    spark = with_settings(builder, shuffle_partitions=4000).getOrCreate()
"""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SETTINGS = {
    # Re-plan at run time: merge small shuffle partitions, split skewed
    # join partitions, broadcast a join side only when its measured size
    # is below the threshold.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Read splits and shuffle partitions sized to fit executor memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    # INT64 timestamps keep min/max statistics for row-group skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Stream state on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
    # Dates shown in UTC; the computations do not depend on it.
    "spark.sql.session.timeZone": "UTC",
}


def with_settings(builder: SparkSession.Builder, shuffle_partitions: int) -> SparkSession.Builder:
    """The builder with ``SETTINGS`` and an initial shuffle partition count.

    Pick ``shuffle_partitions`` for the largest shuffle (input bytes / ~256 MB);
    adaptive execution merges the partitions smaller shuffles do not need.
    """
    for key, value in SETTINGS.items():
        builder = builder.config(key, value)
    return builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))


@contextmanager
def temporary(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings for the duration of a block, then restore them."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let this application's Python workers import this package, once per application.

    Jobs that run the package's own functions in tasks call it, so that the
    package need not be installed on the executors.
    """
    application = spark.sparkContext.applicationId
    if application not in _shipped:
        package = Path(__file__).resolve().parent
        archive = shutil.make_archive(str(Path(tempfile.mkdtemp()) / package.name), "zip", package.parent, package.name)
        spark.sparkContext.addPyFile(archive)
        _shipped.add(application)
