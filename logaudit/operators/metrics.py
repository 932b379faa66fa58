"""Audit measures and the per-key aggregates built from them.

Every measure is a built-in aggregate, so Spark plans partial aggregation
before the shuffle.  The request audit has one exact distinct count, which
Spark runs as two shuffles, first by ``(uri, hash)`` and then by ``uri``: a hot
URI is spread over its visitors in the first, and is down to one row per map
task in the second, so skew on the key does not reach a single task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logaudit.functions.status import is_error, is_success


def total_accesses() -> Column:
    """Every row, repeated and malformed rows included."""
    return F.count(F.lit(1)).alias("total_accesses")


def unique_visitors(address_hash: str = "client_ip_hash") -> Column:
    """Exact number of distinct non-NULL pseudonyms; 0 when all are NULL.

    The hex pseudonym is counted as its 32-byte digest, the same value in
    half the width, which halves the key of the ``(uri, visitor)`` shuffle.
    """
    return F.count_distinct(F.unhex(F.col(address_hash))).alias("unique_visitors")


def approx_unique_visitors(address: str = "client_ip", lg_k: int = 12, name: str = "unique_visitors") -> Column:
    """Distinct non-NULL addresses, estimated with a DataSketches HLL sketch.

    With ``lg_k`` 12 the sketch has 4,096 buckets (relative standard error
    about 1.6 %).  Below a few hundred distinct values it keeps the hashes
    themselves, so small counts are practically exact and small groups carry
    small buffers through the shuffle.  The sketch is fed a 64-bit hash, as
    nothing of it is stored and a pseudonym would cost more than the sketch.
    The estimate is capped by the exact count of non-NULL addresses, and an
    all-NULL group stays 0.
    """
    ip = F.col(address)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.when(ip.isNotNull(), F.xxhash64(ip)), lg_k))
    return F.least(F.coalesce(estimate, F.lit(0)), F.count(ip)).alias(name)


def avg_response_size(size: str = "response_size_bytes") -> Column:
    """Mean of non-NULL sizes over all statuses, unrounded; NULL if none.

    Spark's ``avg`` sums integers as a 64-bit long, so sizes up to 2^31-1 do
    not overflow.
    """
    return F.avg(F.col(size)).alias("avg_response_size")


def success_count(status: str = "status_code") -> Column:
    """Rows with status exactly 200; 0, never NULL."""
    return F.count_if(is_success(status)).alias("success_count")


def error_count(status: str = "status_code") -> Column:
    """Rows with status 400 or above; 0, never NULL."""
    return F.count_if(is_error(status)).alias("error_count")


def stamp(df: DataFrame, at: _dt.datetime | None = None, column: str = "processed_at") -> DataFrame:
    """Stamp every row with one processing time.

    A given instant is used as is.  Otherwise ``current_timestamp()`` is
    folded to one literal for the whole query, so all rows, partitions and
    tasks of a run share it.
    """
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(column, value)


def uri_metrics(df: DataFrame, key: str | list[str] = "uri", address_hash: str = "client_ip_hash") -> DataFrame:
    """Per-URI accesses, exact distinct visitors, mean size, successes and errors."""
    return df.groupBy(key).agg(
        total_accesses(),
        unique_visitors(address_hash),
        avg_response_size(),
        success_count(),
        error_count(),
    )


def approx_uri_metrics(df: DataFrame, key: str = "uri", address: str = "client_ip", lg_k: int = 12) -> DataFrame:
    """As :func:`uri_metrics`, with distinct visitors estimated.

    Without an exact distinct count the aggregate needs one shuffle by
    ``uri`` instead of two, and the first does not carry one row per
    ``(uri, visitor)`` pair.
    """
    return df.groupBy(key).agg(
        total_accesses(),
        approx_unique_visitors(address, lg_k),
        avg_response_size(),
        success_count(),
        error_count(),
    )


def membership_metrics(df: DataFrame, key: str = "membership") -> DataFrame:
    """Per-membership access count."""
    return df.groupBy(key).agg(total_accesses())
