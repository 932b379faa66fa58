"""The Cassandra-protocol sink splits off NULL keys and names the connector's format."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from logaudit.schemas import MEMBERSHIP_METRICS_SCHEMA
from logaudit.sinks.cassandra import CASSANDRA_FORMAT, write_cassandra


def test_write_needs_the_connector(spark):
    # Metrics rows made up for the test.
    at = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("Gold", 3), (None, 1)], "membership string, total_accesses long").withColumn("processed_at", F.lit(at))
    with pytest.raises(Exception) as err:
        write_cassandra(df, "ecommerce_logs", "audit_metrics", MEMBERSHIP_METRICS_SCHEMA, "membership")
    assert "cassandra" in str(err.value).lower()
    assert CASSANDRA_FORMAT == "org.apache.spark.sql.cassandra"


def test_write_hands_over_keyed_rows_once(spark, scratch):
    class Writer(DataSourceWriter):
        def __init__(self, options, overwrite):
            self.options, self.overwrite = options, overwrite

        def write(self, rows):
            import uuid

            with open(os.path.join(self.options["folder"], uuid.uuid4().hex), "w") as out:
                json.dump([[row.membership, row.total_accesses, row.processed_at.timestamp(), self.options["keyspace"], self.options["table"], self.overwrite] for row in rows], out)
            return WriterCommitMessage()

    class Stub(DataSource):
        """Stands in for the connector: writes what it receives to files."""

        @classmethod
        def name(cls):
            return CASSANDRA_FORMAT

        def writer(self, schema, overwrite):
            return Writer(dict(self.options), overwrite)

    session = spark.newSession()
    session.dataSource.register(Stub)
    # Metrics rows made up for the test; their stamp differs whenever they are computed again.
    df = session.createDataFrame([("Gold", 3), ("Basic", 2), (None, 1)], "membership string, total_accesses long").withColumn("processed_at", F.current_timestamp())
    rejected = write_cassandra(df, "shop", "metrics", MEMBERSHIP_METRICS_SCHEMA, "membership", folder=scratch).collect()
    received = []
    for name in os.listdir(scratch):
        with open(os.path.join(scratch, name)) as part:
            received += json.load(part)
    assert sorted((row[0], row[1], *row[3:]) for row in received) == [("Basic", 2, "shop", "metrics", False), ("Gold", 3, "shop", "metrics", False)]
    assert [(row.membership, row.total_accesses) for row in rejected] == [(None, 1)]
    assert {row[2] for row in received} == {rejected[0].processed_at.timestamp()}
