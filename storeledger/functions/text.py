"""Text normalisation of codes and ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, as Java's regex class \s defines it.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text: str | Column) -> Column:
    """Text without leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def canonical_code(text: str | Column) -> Column:
    """Stripped and upper-cased code; '' for blank text, NULL for NULL."""
    return F.upper(strip_space(text))


def promotion_code(promotion_id: str | Column) -> Column:
    """Promotion code of a sales line, NULL when the line has none."""
    code = canonical_code(promotion_id)
    return F.when(code != F.lit(""), code)


def gender_code(gender: str | Column) -> Column:
    """'F' or 'M' for the accepted spellings of each, NULL for anything else."""
    g = F.lower(strip_space(gender))
    return F.when(g.isin("f", "female"), F.lit("F")).when(g.isin("m", "male"), F.lit("M"))
