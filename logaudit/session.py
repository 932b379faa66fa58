"""Where jobs keep their own state: under the session's checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without one gets a fresh folder of its own (one machine
    is its own shared storage); a cluster session must name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="logaudit-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's tables, under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "logaudit", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to a fresh workspace and read back, so that later steps do not compute it again."""
    path = new_workspace(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
