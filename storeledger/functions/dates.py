"""Calendar expressions that ignore the session and machine time zone.

Instants are reduced to microseconds since the epoch, so a UTC date or hour
is exact arithmetic: 23:59:59.999999 stays on its day and 00:00:00 starts the
next one, whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(value: Column, unit: int) -> Column:
    # Subtracting the remainder first makes the division exact.
    return ((value - F.pmod(value, F.lit(unit))) / F.lit(unit)).cast("long")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC; NULL stays NULL."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    micros = F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY))
    return _floor_div(micros, MICROS_PER_HOUR).cast("int")


def day_start_micros(day: str | Column) -> Column:
    """Microseconds since the epoch of 00:00:00 UTC on a date."""
    return F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY)


def week_start(day: str | Column) -> Column:
    """The Monday on or before a date."""
    d = _col(day)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def month_start(day: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(day), "month")


def weekday_number(day: str | Column) -> Column:
    """Weekday of a date, Sunday = 1 .. Saturday = 7."""
    return F.dayofweek(_col(day))
