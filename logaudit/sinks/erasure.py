"""Erase visitors from both logs and account for it per object."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logaudit.functions.privacy import sha256_hex
from logaudit.sinks.fs import complete, glob, new_attempt_id

ADDRESS = {"requests": "client_ip", "shop": "ip"}


def _of_objects(rows: DataFrame, objects: DataFrame, how: str) -> DataFrame:
    """Rows whose object is (``left_semi``) or is not (``left_anti``) listed; no object is one of its own."""
    return rows.join(objects.select(F.col("source_file").alias("_object")), F.col("source_file").eqNullSafe(F.col("_object")), how)


class Erasure:
    """One erasure request, kept in a folder of its own.

    Only objects that hold rows of a listed visitor are written again, without those
    rows; ``remaining`` puts them in place of the old ones. They count all at once,
    when the last write has finished, so a reader sees the old or the new rows of an
    object and never a part. Addresses are kept as SHA-256 only and compare exactly.

    The folders of the given logs are not changed. Whoever owns them deletes the old
    files of the objects in ``objects`` after the erasure has finished.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def request(self, addresses: DataFrame) -> None:
        """Record whom to erase: the first column of ``addresses``, repeats and NULL left out."""
        address = addresses.columns[0]
        listed = addresses.filter(F.col(address).isNotNull()).select(sha256_hex(address).alias("visitor_hash")).distinct()
        listed.write.parquet(f"{self.path}/visitors/{new_attempt_id()}")

    def _visitors(self) -> DataFrame:
        lists = [marker.rpartition("/")[0] for marker in glob(self.spark, f"{self.path}/visitors/*/_SUCCESS")]
        if not lists:
            raise ValueError(f"no erasure was requested in {self.path}")
        return self.spark.read.schema("visitor_hash string").parquet(*lists).distinct()

    def _finished(self) -> str | None:
        """The attempt that counts: the first one whose account was written."""
        markers = glob(self.spark, f"{self.path}/attempt=*/objects/_SUCCESS")
        return markers[0].removesuffix("/objects/_SUCCESS") if markers else None

    def run(self, logs: dict[str, DataFrame]) -> DataFrame:
        """Erase the requested visitors from ``logs`` (by log type) and return ``objects``.

        A run that was stopped is finished by running it again; after one has
        finished, further runs change nothing.
        """
        if not self._finished():
            attempt = f"{self.path}/attempt={new_attempt_id()}"
            visitors = self._visitors()
            counts = []
            for log_type, rows in logs.items():
                hashed = rows.withColumn("visitor_hash", sha256_hex(ADDRESS[log_type]))
                listed = visitors.withColumn("_erased", F.lit(True))
                found = hashed.select("source_file", "visitor_hash").join(listed, "visitor_hash", "left").groupBy("source_file").agg(
                    F.count("_erased").alias("rows_erased"), F.count_if(F.col("_erased").isNull()).alias("rows_left")
                )
                found.filter("rows_erased > 0").select(F.lit(log_type).alias("log_type"), "*").write.parquet(f"{attempt}/found/{log_type}")
                touched = self.spark.read.parquet(f"{attempt}/found/{log_type}")
                counts.append(touched)
                _of_objects(hashed, touched, "left_semi").join(visitors, "visitor_hash", "left_anti").select(rows.columns).write.parquet(f"{attempt}/rows/{log_type}")
            reduce(DataFrame.unionByName, counts).write.parquet(f"{attempt}/objects")
        return self.objects()

    def objects(self) -> DataFrame:
        """``log_type``, ``source_file``, ``rows_erased`` and ``rows_left`` of every object that lost rows."""
        attempt = self._finished()
        if not attempt:
            raise ValueError(f"the erasure in {self.path} has not finished")
        return self.spark.read.schema("log_type string, source_file string, rows_erased long, rows_left long").parquet(f"{attempt}/objects")

    def remaining(self, log_type: str, rows: DataFrame) -> DataFrame:
        """The log ``rows`` as they are after the erasure, or unchanged until it has finished."""
        attempt = self._finished()
        if not attempt or not complete(self.spark, f"{attempt}/rows/{log_type}"):
            return rows
        kept = self.spark.read.schema(rows.schema).parquet(f"{attempt}/rows/{log_type}")
        return _of_objects(rows, self.objects().filter(F.col("log_type") == log_type), "left_anti").unionByName(kept)
