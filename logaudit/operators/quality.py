"""Checks on raw landing text: wrong headers and malformed lines.

They work on landing lines, one row per line with its object and line
number, and parse each line with ``from_csv`` under the options and the field
conversion of the log scan, so "malformed" means exactly what the
tolerant scan keeps with NULLs: a field count other than the schema's, or a
non-empty field that does not parse as its type.  Everything is a narrow
projection plus one aggregation by object, with partial aggregation before
the shuffle, so a huge object does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from logaudit.functions.fields import has_wrong_field, text_schema
from logaudit.schemas import ECOMMERCE_HEADER, ECOMMERCE_LOG_SCHEMA, REQUEST_HEADER, REQUEST_LOG_SCHEMA
from logaudit.sources.csv_logs import CSV_READ_OPTIONS

SCHEMAS = {"requests": REQUEST_LOG_SCHEMA, "shop": ECOMMERCE_LOG_SCHEMA}
HEADERS = {"requests": REQUEST_HEADER, "shop": ECOMMERCE_HEADER}

_BAD = "_malformed_record"


def line_text(line: str | Column = "line") -> Column:
    """The line without a final carriage return, which belongs to no field."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r\z", "")


def is_data_line(line_no: str = "line_no", line: str = "line") -> Column:
    """Every line but the first of its object and blank lines."""
    return (F.col(line_no) > 1) & (line_text(line) != "")


def _is_bad(text: Column, schema: StructType) -> Column:
    """Whether the line has another number of fields than the schema, or one of a wrong type."""
    with_bad = text_schema(schema).add(_BAD, StringType())
    parsed = F.from_csv(text, with_bad.simpleString(), dict(CSV_READ_OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord=_BAD))
    # As the only element of an array, the parsed line is named once and tested field by field without parsing it again.
    return F.exists(F.array(parsed), lambda fields: fields[_BAD].isNotNull() | has_wrong_field(fields, schema))


def is_malformed(log_type: str | Column = "log_type", line: str = "line") -> Column:
    """True when a line's fields do not fit its log type's schema.

    With a column for ``log_type`` each row is parsed by its own schema; only
    the matching branch is evaluated.
    """
    text = line_text(line)
    if isinstance(log_type, str) and log_type in SCHEMAS:
        return _is_bad(text, SCHEMAS[log_type])
    lt = F.col(log_type) if isinstance(log_type, str) else log_type
    expr = None
    for name, schema in SCHEMAS.items():
        bad = _is_bad(text, schema)
        expr = F.when(lt == name, bad) if expr is None else expr.when(lt == name, bad)
    return F.coalesce(expr, F.lit(False))


def malformed_counts(lines: DataFrame) -> DataFrame:
    """Per object: data lines, and those that the tolerant scan keeps with NULLs."""
    data = is_data_line()
    return lines.groupBy("source_file", "log_type").agg(
        F.count_if(data).alias("data_lines"),
        F.count_if(data & is_malformed()).alias("malformed_lines"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Every malformed data line with its object, line number and stored text."""
    return lines.filter(is_data_line() & is_malformed()).select("source_file", "line_no", "log_type", "line")


def header_mismatches(lines: DataFrame) -> DataFrame:
    """Objects whose first line is not exactly their log type's declared header.

    Columns bind by position, so a wrong header is read silently; this
    report is how it gets noticed.  The filter on ``line_no`` reaches the
    Parquet scan.
    """
    header = line_text("line")
    expected = None
    for name, text in HEADERS.items():
        cond = F.col("log_type") == name
        expected = F.when(cond, F.lit(text)) if expected is None else expected.when(cond, F.lit(text))
    return (
        lines.filter(F.col("line_no") == 1)
        .select("source_file", "log_type", header.alias("header"), expected.alias("_expected"))
        .filter(~F.col("header").eqNullSafe(F.col("_expected")))
        .drop("_expected")
    )
