"""Remove sensitive fields from CSV text and leave every other character as it is."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logaudit.functions.landing import ARCHIVE_PREFIX

FIELD = r'(?:[^,"]++|"[^"]*+(?:"|\z))*+'
"""One field: text up to the next comma outside double quotes."""
ADDRESS_FIELD = {"requests": 2, "shop": 4}
EMPTIED_FIELDS = {"requests": [], "shop": [11, 15]}
"""Language and payment method."""


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def with_field(line: Column, number: int, change: Callable[[Column], Column]) -> Column:
    """The line with its ``number``-th field changed; a line with fewer fields stays."""
    pattern = rf"(?s)\A((?:{FIELD},){{{number - 1}}})({FIELD})(.*)\z"
    before, field, after = (F.regexp_extract(line, pattern, group) for group in (1, 2, 3))
    return F.when(line.rlike(pattern), F.concat(before, _named(field, change), after)).otherwise(line)


def without_field(line: Column, number: int) -> Column:
    """The line with its ``number``-th field empty; a line with fewer fields stays."""
    return F.regexp_replace(line, rf"\A((?:{FIELD},){{{number - 1}}}){FIELD}", "$1")


def _pseudonym(field: Column) -> Column:
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(field.rlike(r'(?s)\A".*"\z'), inner).otherwise(field)
    return _named(value, lambda text: F.when(text == "", text).otherwise(F.sha2(text, 256)))


def scrub_line(line: Column, log_type: str) -> Column:
    """A data line with the address as its SHA-256 and other sensitive fields empty."""
    text = F.regexp_replace(line, r"\r\z", "")
    for number in EMPTIED_FIELDS[log_type]:
        text = without_field(text, number)
    end = F.when(line.endswith("\r"), "\r").otherwise("")
    scrubbed = _named(text, lambda body: with_field(body, ADDRESS_FIELD[log_type], _pseudonym))
    return F.when(line.isin("", "\r"), line).otherwise(F.concat(scrubbed, end))


def scrub_text(text: Column, log_type: str) -> Column:
    """A whole CSV object, its header line unchanged."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.when(i == 0, line).otherwise(scrub_line(line, log_type)))
    return F.array_join(lines, "\n")


def scrub_lines(lines: DataFrame) -> DataFrame:
    """Lines of archived objects (``source_file``, ``line_no``, ``log_type``, ``line``) without sensitive fields."""
    scrubbed = F.when(F.col("line_no") == 1, F.col("line"))
    for log_type in ADDRESS_FIELD:
        scrubbed = scrubbed.when(F.col("log_type") == log_type, scrub_line(F.col("line"), log_type))
    archived = lines.filter(F.col("source_file").rlike(rf"(?s)\As3a://[^/]+{ARCHIVE_PREFIX}"))
    return archived.select("source_file", "line_no", "log_type", scrubbed.otherwise(F.col("line")).alias("line"))
