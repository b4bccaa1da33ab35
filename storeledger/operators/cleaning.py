"""Row-level cleaning: completeness checks, strict parsing, quarantine splits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.numbers import parse_reason, strict_long


def complete(columns: Sequence[str]) -> Column:
    """True when every listed column is non-NULL (empty text, 0 and NaN pass)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose listed columns are all non-NULL."""
    return df.where(complete(columns))


def project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the mapped columns, renamed ``source -> target``, in mapping order."""
    return df.select([F.col(src).alias(dst) for src, dst in mapping.items()])


def parse_or_drop(
    df: DataFrame, column: str, keep: Sequence[str] = ("customer_id",), alias: str = "units"
) -> DataFrame:
    """Rows whose ``column`` parses as a 64-bit integer, with the parsed value."""
    parsed = strict_long(column)
    return df.where(parsed.isNotNull()).select(*keep, parsed.alias(alias))


def parse_rejects(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` does not parse, with reason null/malformed/overflow.

    Together with ``parse_or_drop`` these rows are exactly the input.
    """
    reason = parse_reason(column)
    return df.where(reason.isNotNull()).select(*keep, reason.alias("reason"))


def project_constants(
    df: DataFrame,
    values: Mapping[str, object],
    date_column: str | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """One row of fixed values per input row; ``date_column`` gets ``as_of`` or today."""
    cols = [F.lit(v).alias(k) for k, v in values.items()]
    if date_column:
        day = F.lit(as_of) if as_of is not None else F.current_date()
        cols.append(day.alias(date_column))
    return df.select(cols)


def split_by_checks(
    df: DataFrame, checks: Sequence[tuple[str, Column]]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (passing, quarantined-with-reason).

    ``checks`` are (reason, condition-that-must-hold) pairs in priority order;
    a failing row carries the reason of the first check it fails.  A check
    whose condition is NULL counts as failed.  Both outputs come from one
    reason column, so together they are exactly the input.
    """
    reason = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    tagged = df.withColumn("_reason", reason)
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad
