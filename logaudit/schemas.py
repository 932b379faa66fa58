"""Declared schemas of the two access logs and of the keyed metrics tables.

Log columns bind to these schemas by position, so the order of every field
matters.  Two source names are awkward in SQL (``duration_(secs)``) or
misspelt (``accessed_Ffom``); they are renamed here, which is safe because
binding is positional and neither field reaches an output table.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REQUEST_LOG_SCHEMA = StructType(
    [
        StructField("timestamp", TimestampType()),
        StructField("client_ip", StringType()),
        StructField("method", StringType()),
        StructField("uri", StringType()),
        StructField("status_code", IntegerType()),
        StructField("response_size_bytes", IntegerType()),
        StructField("user_agent", StringType()),
    ]
)

ECOMMERCE_LOG_SCHEMA = StructType(
    [
        StructField("accessed_date", TimestampType()),
        StructField("duration_secs", IntegerType()),
        StructField("network_protocol", StringType()),
        StructField("ip", StringType()),
        StructField("bytes", IntegerType()),
        StructField("accessed_from", StringType()),
        StructField("age", IntegerType()),
        StructField("gender", StringType()),
        StructField("country", StringType()),
        StructField("membership", StringType()),
        StructField("language", StringType()),
        StructField("sales", DoubleType()),
        StructField("returned", StringType()),
        StructField("returned_amount", DoubleType()),
        StructField("pay_method", StringType()),
    ]
)

# Header lines exactly as the log producers write them: the source column
# names, typos and parentheses kept.
REQUEST_HEADER = "timestamp,client_ip,method,uri,status_code,response_size_bytes,user_agent"
ECOMMERCE_HEADER = (
    "accessed_date,duration_(secs),network_protocol,ip,bytes,accessed_Ffom,age,gender,"
    "country,membership,language,sales,returned,returned_amount,pay_method"
)

# Keyed output tables.  The key is declared nullable on purpose: a NULL key
# is routed to the rejects output by ``conform`` instead of failing the cast.
URI_METRICS_SCHEMA = StructType(
    [
        StructField("uri", StringType()),
        StructField("total_accesses", LongType()),
        StructField("unique_visitors", LongType()),
        StructField("avg_response_size", DoubleType()),
        StructField("success_count", LongType()),
        StructField("error_count", LongType()),
        StructField("processed_at", TimestampType()),
    ]
)

MEMBERSHIP_METRICS_SCHEMA = StructType(
    [
        StructField("membership", StringType()),
        StructField("total_accesses", LongType()),
        StructField("processed_at", TimestampType()),
    ]
)

# One row per landing object as a storage listing reports it.
LISTING_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("log_type", StringType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampType()),
    ]
)

# The ingest ledger: one row per object version that a committed run read.
LEDGER_SCHEMA = StructType(
    LISTING_SCHEMA.fields
    + [
        StructField("run_id", LongType()),
        StructField("committed_at", TimestampType()),
    ]
)
