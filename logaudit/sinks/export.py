"""Pseudonymised log exports, partitioned by event day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logaudit.functions.time import utc_date


def with_event_date(df: DataFrame, ts: str) -> DataFrame:
    """Add ``event_date``, the UTC calendar date of ``ts`` (NULL for NULL)."""
    return df.withColumn("event_date", utc_date(ts))


def write_by_day(df: DataFrame, path: str) -> None:
    """Write rows as Parquet partitioned by ``event_date`` to a new path.

    Rows are dealt out by day, so a small day becomes one file; adaptive
    execution spreads a large one over several tasks.
    """
    df.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(path)
