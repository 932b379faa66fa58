"""Strict conversion of CSV text fields to their declared types.

Spark's own CSV conversion is generous: it takes ``12.5f`` as a number, ``2024``
as a timestamp and ``10:00:00`` as a time of the current day. Here a field is
converted only if all of its text has the expected form, and is NULL otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, StringType, StructType, TimestampType

INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
OFFSET = r"(Z|[+-][0-9]{2}:?[0-9]{2})"


def typed_field(text: Column, kind: DataType) -> Column:
    """The field as ``kind``, NULL unless its text has that type's form; times without an offset are UTC."""
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, IntegerType):
        return F.when(text.rlike(INTEGER), text.try_cast(kind))
    if isinstance(kind, DoubleType):
        return F.when(text.rlike(DECIMAL), text.try_cast(kind))
    if isinstance(kind, TimestampType):
        return (
            F.when(text.rlike(rf"\A{DATE}{TIME}\z"), F.concat(text, F.lit("Z")).try_cast(kind))
            .when(text.rlike(rf"\A{DATE}\z"), F.concat(text, F.lit(" 00:00:00Z")).try_cast(kind))
            .when(text.rlike(rf"\A{DATE}{TIME}{OFFSET}\z"), text.try_cast(kind))
        )
    raise TypeError(f"no text form is declared for {kind.simpleString()}")


def text_schema(schema: StructType) -> StructType:
    """The same fields, all as text."""
    out = StructType()
    for field in schema:
        out = out.add(field.name, StringType())
    return out


def has_wrong_field(fields: Column, schema: StructType) -> Column:
    """Whether a struct of text fields holds a non-empty one that is not of its declared type."""
    wrong = F.lit(False)
    for field in schema:
        if not isinstance(field.dataType, StringType):
            text = fields[field.name]
            wrong = wrong | (F.coalesce(text != "", F.lit(False)) & typed_field(text, field.dataType).isNull())
    return wrong
