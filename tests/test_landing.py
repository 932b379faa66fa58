"""Object listings: rows of listed objects by either join and empty landing folders."""

import os

from pyspark.sql import functions as F

from logaudit.operators import landing
from tests.conftest import tables


def test_rows_of_objects_same_rows_without_broadcast(spark):
    d = tables("sf0.01")
    logs = spark.read.parquet(os.path.join(d, "request_log.parquet"))
    objects = landing.landing_objects(spark.read.parquet(os.path.join(d, "landing_files.parquet")))
    broadcast = landing.rows_of_objects(logs, objects)
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()
    expected = sorted(map(repr, broadcast.collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = landing.rows_of_objects(logs, objects)
        text = shuffled._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in text
        assert sorted(map(repr, shuffled.collect())) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_hot_object_rows_all_kept(spark):
    # Made-up rows: one object holds a third of them; the shuffled join keeps every row.
    rows = [("hot", i) for i in range(3000)] + [(f"o{i % 600}", i) for i in range(6000)]
    logs = spark.createDataFrame(rows, "source_file string, n int")
    objects = spark.createDataFrame([("hot",)] + [(f"o{i}",) for i in range(0, 600, 2)], "path string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = landing.rows_of_objects(logs, objects)
        assert got.count() == 3000 + 3000
        assert got.filter(F.col("source_file") == "hot").count() == 3000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
