"""Intermediate results written to the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logaudit.session import new_workspace


def keep(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as a table of its own and read it back.

    Later steps start from the files, so a lost executor costs only the tasks
    it was running, and Spark knows the table's true size when it plans joins.
    """
    path = new_workspace(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
