"""CSV log scans against the declared schemas.

Lines end at line feeds only; a carriage return before one belongs to no field, any
other is text.  Line 1 of an object is its header, even if it is blank; other blank
lines are no rows.  Columns bind by position; the header's names are ignored.

Fields are read as text and converted by ``functions.fields``, so a field that
is not of its declared form becomes NULL and its row is kept.  A doubled quote
inside quotes is one quote, and a timestamp without an offset is UTC whatever
the session zone.  Text is not trimmed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from logaudit.functions.fields import text_schema, typed_field
from logaudit.functions.landing import RAW_PREFIX, escape_glob
from logaudit.schemas import ECOMMERCE_LOG_SCHEMA, REQUEST_LOG_SCHEMA

CSV_READ_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def landing_glob(root: str) -> str:
    """The glob a job reads: CSV objects directly under ``<root>/raw/logs/``."""
    return root.rstrip("/") + RAW_PREFIX + "*.csv"


def _begins(objects: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Whether each row has a number other than 0 and than the row before."""
    last = 0
    for batch in objects:
        yield (batch != 0) & (batch != batch.shift(fill_value=last))
        last = batch.iloc[-1] if len(batch) else last


def data_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Every line but the first of each object, without its line end, as ``line``; blank lines are left out.

    Large objects are split over tasks. A task reads its lines in order, so line 1 is
    where the first block of an object begins. Only a number a line goes through Python
    to find it; the text does not.
    """
    paths = [paths] if isinstance(paths, str) else list(dict.fromkeys(paths))
    lines = spark.read.text(paths, lineSep="\n")
    first_block = F.when(F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path")).otherwise(0)
    # Declared as not deterministic, so that no filter runs before it and hides line 1.
    is_header = F.pandas_udf(_begins, BooleanType()).asNondeterministic()
    numbered = lines.select("value", first_block.alias("object")).select("value", is_header("object").alias("is_header"))
    return numbered.filter("NOT is_header").select(F.regexp_replace("value", r"\r\z", "").alias("line")).filter("line <> ''")


def read_logs(spark: SparkSession, paths: str | Iterable[str], schema: StructType) -> DataFrame:
    """Read CSV objects with one header line into ``schema``, never inferred."""
    parsed = F.from_csv("line", text_schema(schema).simpleString(), dict(CSV_READ_OPTIONS, mode="PERMISSIVE"))
    fields = data_lines(spark, paths).select(parsed.alias("fields"))
    return fields.select([typed_field(F.col("fields")[field.name], field.dataType).alias(field.name) for field in schema])


def read_request_logs(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """HTTP request log: seven typed columns."""
    return read_logs(spark, paths, REQUEST_LOG_SCHEMA)


def read_ecommerce_logs(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """E-commerce access log: fifteen typed columns."""
    return read_logs(spark, paths, ECOMMERCE_LOG_SCHEMA)


def read_objects(spark: SparkSession, paths: Iterable[str], schema: StructType) -> DataFrame:
    """Read exactly the listed objects; glob characters in their names are escaped."""
    paths = [escape_glob(p) for p in paths]
    if not paths:
        return spark.createDataFrame([], schema)
    return read_logs(spark, paths, schema)


def read_landing(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All pending objects of a landing root as one table.

    A root with no matching object reads as an empty table instead of
    failing with ``PATH_NOT_FOUND`` before the empty-batch guard can act.
    """
    try:
        return read_logs(spark, landing_glob(root), schema)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
