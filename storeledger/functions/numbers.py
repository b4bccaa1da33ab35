"""Strict parsing of integer text, as a JVM-side column expression.

Text parses when it is an optional single ``+`` or ``-`` followed by one or
more decimal digits of any script, with nothing else around it (not even
spaces), and its value fits a signed 64-bit integer.  Non-ASCII decimal digits
are mapped to their ASCII value with ``translate`` first; the mapping is built
from the Unicode database (every character of category ``Nd``), not typed in.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_INTEGER = r"\A[+-]?[0-9]+\z"

REASON_NULL = "null"
REASON_MALFORMED = "malformed"
REASON_OVERFLOW = "overflow"


@lru_cache(maxsize=1)
def decimal_digit_map() -> tuple[str, str]:
    """Every non-ASCII decimal digit and the ASCII digit of the same value."""
    src, dst = [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_digits(text: str | Column) -> Column:
    """The text with every decimal digit rewritten as its ASCII digit."""
    src, dst = decimal_digit_map()
    return F.translate(_col(text), src, dst)


def has_integer_form(text: str | Column) -> Column:
    """True when the text is a sign and digits, whatever its magnitude."""
    return ascii_digits(text).rlike(ASCII_INTEGER)


def strict_long(text: str | Column) -> Column:
    """The parsed 64-bit value, or NULL when the text does not parse."""
    normalized = ascii_digits(text)
    return F.when(normalized.rlike(ASCII_INTEGER), normalized.try_cast("long"))


def parse_reason(text: str | Column) -> Column:
    """Why text does not parse: 'null', 'overflow' or 'malformed'; NULL if it parses."""
    t = _col(text)
    normalized = ascii_digits(t)
    well_formed = normalized.rlike(ASCII_INTEGER)
    return (
        F.when(t.isNull(), F.lit(REASON_NULL))
        .when(~well_formed, F.lit(REASON_MALFORMED))
        .when(normalized.try_cast("long").isNull(), F.lit(REASON_OVERFLOW))
    )


def exact_long_sum(value: str | Column) -> Column:
    """Sum of 64-bit values, exact; NULL when the total does not fit 64 bits.

    Adding in decimal(38, 0) never overflows for fewer than 10^19 inputs, so
    an intermediate that leaves the 64-bit range cannot spoil a total that
    fits.  NULL inputs are skipped; NULL when there are none.
    """
    return F.sum(_col(value).cast("decimal(38,0)")).try_cast("long")
