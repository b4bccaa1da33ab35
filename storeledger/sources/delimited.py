"""Delimited text without column names: numbers and dates by position, read strictly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELIMITER = ","

#: How each type is written.  Text columns are left out: they could hold the delimiter.
_INTEGER = r"\A[+-]?[0-9]+\z"
FORMS: dict[type[T.DataType], str] = {
    T.LongType: _INTEGER,
    T.IntegerType: _INTEGER,
    T.DoubleType: r"\A([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z",
    T.DateType: r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def _form(field: T.StructField) -> str:
    if type(field.dataType) not in FORMS:
        raise TypeError(f"column {field.name} of type {field.dataType.simpleString()} can't be kept as delimited text")
    return FORMS[type(field.dataType)]


def to_line(schema: T.StructType) -> Column:
    """One line with the values of a row in order; NULL is an empty field."""
    for field in schema:
        _form(field)
    return F.concat_ws(DELIMITER, *(F.coalesce(F.col(field.name).cast("string"), F.lit("")) for field in schema))


def read_lines(spark: SparkSession, path: str, fields: Sequence[T.StructField]) -> DataFrame:
    """The lines of the text files in ``path``, with the n-th value as the n-th of ``fields``.

    A line with another number of values, or with a value that its column's
    type can't hold, is an error once it is read.  An empty field is NULL.
    """
    values = F.split("value", f"[{DELIMITER}]", -1)
    broken = lambda why: F.raise_error(F.concat(F.lit(f"{why}: "), F.col("value")))

    def typed(at: int, field: T.StructField) -> Column:
        text = F.get("values", F.lit(at))
        parsed = F.when(text.rlike(_form(field)), text.try_cast(field.dataType))
        return F.when(F.size("values") != len(fields), broken(f"a line needs {len(fields)} values")).when(text == "", F.lit(None)).otherwise(
            F.coalesce(parsed, broken(f"no {field.dataType.simpleString()} for {field.name}"))
        ).cast(field.dataType).alias(field.name)

    return spark.read.text(path).withColumn("values", values).select(*(typed(at, field) for at, field in enumerate(fields)))
