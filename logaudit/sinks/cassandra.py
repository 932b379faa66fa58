"""Keyed metrics into a Cassandra-protocol database.

A CQL insert overwrites the row with the same primary key, so appending a
run's rows is an upsert by key.  The connector is a separate package
(``spark-cassandra-connector`` for the cluster's Scala version) that the
deployment puts on the classpath; without it the write fails with Spark's
"data source not found" error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from logaudit.operators.keyed import conform

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def write_cassandra(df: DataFrame, keyspace: str, table: str, schema: StructType, key: str, **options: str) -> DataFrame:
    """Upsert the accepted rows into ``keyspace.table``; returns the rejected rows.

    NULL keys would make the database refuse the write part-way, so they are
    split off first and returned for the caller to keep.  ``df`` is computed
    once, into the session's checkpoint folder, so that both parts carry the
    same processing time.
    """
    accepted, rejected = conform(df.checkpoint(), schema, key)
    (
        accepted.write.format(CASSANDRA_FORMAT)
        .options(keyspace=keyspace, table=table, **options)
        .mode("append")
        .save()
    )
    return rejected
