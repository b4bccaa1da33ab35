"""DuckDB spellings of the package's column rules, for the result SQL.

The SQL statements beside each query state its result; these
helpers spell the shared rules (UTC dates, strict integer parsing, edge-space
trimming) the same way everywhere.
"""

from __future__ import annotations

from storeledger.functions.numbers import decimal_digit_map

# Java's \s class: space, tab, newline, vertical tab, form feed, carriage return.
_EDGE_SPACE = r"'^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$'"


def utc_date(col: str) -> str:
    """UTC calendar date of a TIMESTAMPTZ column."""
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({col}) / 86400000000) AS INTEGER))"


def _ascii(col: str) -> str:
    src, dst = decimal_digit_map()
    return f"translate({col}, '{src}', '{dst}')"


def strict_long(col: str = "units_sold") -> str:
    """The parsed 64-bit value of integer text, NULL when it does not parse."""
    t = _ascii(col)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def parse_reason(col: str = "units_sold") -> str:
    """'null', 'malformed' or 'overflow' for text that does not parse."""
    t = _ascii(col)
    return (
        f"(CASE WHEN {col} IS NULL THEN 'null' "
        f"WHEN NOT regexp_full_match({t}, '[+-]?[0-9]+') THEN 'malformed' "
        f"WHEN TRY_CAST({t} AS BIGINT) IS NULL THEN 'overflow' END)"
    )


def strip_space(col: str) -> str:
    """Text without leading and trailing white space."""
    return f"regexp_replace({col}, {_EDGE_SPACE}, '', 'g')"
