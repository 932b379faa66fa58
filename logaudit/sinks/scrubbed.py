"""Rewrite archived CSV objects in place without their sensitive fields."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logaudit.functions.landing import ARCHIVE_PREFIX
from logaudit.operators.scrub import scrub_text
from logaudit.sinks.files import locate
from logaudit.sinks.fs import glob

RECORDS = "path string, digest string"


def replace_object(path: str, data: bytes) -> None:
    """Put ``data`` in place of an object; readers see all of the old or all of the new text."""
    files, name = locate(path)
    if isinstance(files, LocalFileSystem):
        # A hidden name beside it, which no scan reads, then one atomic step.
        folder, _, own = name.rpartition("/")
        draft = f"{folder}/.{own}.{uuid.uuid4().hex}"
        with files.open_output_stream(draft) as out:
            out.write(data)
        files.move(draft, name)
    else:
        # Object stores show an upload only once it is complete.
        with files.open_output_stream(name) as out:
            out.write(data)


def _replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, text in zip(*(column.to_pylist() for column in batch.columns)):
            replace_object(path, text)
        yield batch.select([0])


def scrub_archive(spark: SparkSession, root: str, log_type: str, records: str) -> int:
    """Rewrite the archived objects under ``root`` that still hold sensitive fields; returns how many.

    Before anything is replaced, the digests that the new texts will have are added to
    the table at ``records``. An object with a recorded digest is left alone, so a run
    can be stopped anywhere and repeated, and no pseudonym is ever hashed again.
    Each object is read and written as a whole by one task. Tasks write through
    ``pyarrow.fs``, which needs its own access to the store.
    """
    pattern = f"{root.rstrip('/')}{ARCHIVE_PREFIX}*.csv"
    if not glob(spark, pattern):
        return 0

    def pending() -> DataFrame:
        objects = spark.read.format("binaryFile").load(pattern).select("path", F.sha2("content", 256).alias("digest"), F.col("content").cast("string").alias("text"))
        if glob(spark, f"{records.rstrip('/')}/*.parquet"):
            known = spark.read.schema(RECORDS).parquet(records).select("digest").distinct()
            objects = objects.join(known, "digest", "left_anti")
        return objects.select("path", scrub_text(F.col("text"), log_type).cast("binary").alias("text"))

    pending().select("path", F.sha2("text", 256).alias("digest")).write.mode("append").parquet(records)
    return pending().mapInArrow(_replace, "path string").count()
