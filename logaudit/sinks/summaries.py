"""Daily visitor summaries: sketches that later runs extend without reading old logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logaudit.functions.time import utc_date

LG_K = 12
"""Log2 of a sketch's buckets: a relative standard error of about 1.6 %."""
SCHEMA = "event_date date, uri string, visitors binary"


class VisitorSummaries:
    """One sketch of visitors per URI and day under ``path``, without addresses.

    Every run adds sketches of the rows it read, late ones for their own day. A sketch
    is a set, so neither the order of runs nor a run done twice changes what is read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(self, requests: DataFrame) -> None:
        """Summarise new request rows; those without a time belong to no day."""
        rows = requests.filter("timestamp IS NOT NULL").select(utc_date("timestamp").alias("event_date"), "uri", F.xxhash64("client_ip").alias("code"), F.col("client_ip").isNotNull().alias("named"))
        sketch = F.hll_sketch_agg(F.when(F.col("named"), F.col("code")), LG_K)
        rows.groupBy("event_date", "uri").agg(sketch.alias("visitors")).write.mode("append").parquet(self.path)

    def daily(self) -> DataFrame:
        """One sketch per URI and day, merged over all runs."""
        stored = self.spark.read.schema(SCHEMA).parquet(self.path)
        return stored.groupBy("event_date", "uri").agg(F.hll_union_agg("visitors").alias("visitors"))

    def rolling(self) -> DataFrame:
        """For each URI and day, estimated visitors of seven days and of all days up to it."""
        days = self.daily().withColumn("day", F.unix_date("event_date"))
        by_uri = Window.partitionBy("uri").orderBy("day")
        visitors = lambda frame: F.hll_sketch_estimate(F.hll_union_agg("visitors").over(frame))
        return days.select(
            "event_date",
            "uri",
            visitors(by_uri.rangeBetween(-6, 0)).alias("visitors_7_days"),
            visitors(by_uri.rangeBetween(Window.unboundedPreceding, 0)).alias("visitors_to_date"),
        )
