"""Small driver-side file-system calls through Spark's Hadoop configuration."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and store that Spark takes for it."""
    p, fs = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished: its ``_SUCCESS`` marker exists."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders directly under ``path`` that start with ``prefix``."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().getName()
        for s in fs.listStatus(p)
        if s.isDirectory() and s.getPath().getName().startswith(prefix)
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob, in one listing call."""
    p, fs = _fs(spark, pattern)
    found = fs.globStatus(p)
    return [] if found is None else sorted(str(s.getPath().toString()) for s in found)


def finished_partitions(spark: SparkSession, root: str, after: int = -1) -> list[tuple[int, str]]:
    """``(run_id, attempt)`` of every ``run_id=N/attempt=A`` folder under ``root``
    whose write finished, found with one glob for their ``_SUCCESS`` markers.

    With ``after``, folders of runs up to that one are not opened."""
    runs = "*"
    if after >= 0:
        names = (name.removeprefix("run_id=") for name in subfolders(spark, root, "run_id="))
        later = [name for name in names if name.isdigit() and int(name) > after]
        if not later:
            return []
        runs = "{" + ",".join(later) + "}"
    out = []
    for marker in glob(spark, f"{root.rstrip('/')}/run_id={runs}/attempt=*/_SUCCESS"):
        parts = marker.rstrip("/").split("/")
        run, attempt = parts[-3], parts[-2]
        if run.startswith("run_id=") and attempt.startswith("attempt="):
            out.append((int(run[len("run_id="):]), attempt[len("attempt="):]))
    return sorted(out)


def finished_snapshots(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """``(upto, attempt)`` of every finished ``upto=N/attempt=A`` snapshot under ``root``."""
    out = []
    for marker in glob(spark, root.rstrip("/") + "/upto=*/attempt=*/_SUCCESS"):
        parts = marker.rstrip("/").split("/")
        upto, attempt = parts[-3], parts[-2]
        if upto.startswith("upto=") and attempt.startswith("attempt="):
            out.append((int(upto[len("upto="):]), attempt[len("attempt="):]))
    return sorted(out)


def new_attempt_id() -> str:
    """A fresh, time-ordered attempt name."""
    return f"a{int(time.time() * 1000):013d}{uuid.uuid4().hex[:8]}"
