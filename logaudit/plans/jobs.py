"""The two audit jobs as values of one description, and their transforms.

Both jobs have the same shape: pseudonymise the address, drop sensitive
columns, aggregate by one key and stamp the run time.  Each transform is a
plain ``DataFrame -> DataFrame`` function, so it composes with
``df.transform``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logaudit.operators.metrics import approx_uri_metrics, membership_metrics, stamp, uri_metrics
from logaudit.operators.privacy import minimize, pseudonymize
from logaudit.schemas import (
    ECOMMERCE_LOG_SCHEMA,
    MEMBERSHIP_METRICS_SCHEMA,
    REQUEST_LOG_SCHEMA,
    URI_METRICS_SCHEMA,
)
from logaudit.sources.csv_logs import read_objects


def pseudonymize_requests(logs: DataFrame) -> DataFrame:
    """Request rows plus ``client_ip_hash``."""
    return pseudonymize(logs, "client_ip", "client_ip_hash")


def minimize_requests(logs: DataFrame) -> DataFrame:
    """Request rows with the raw address replaced by its pseudonym."""
    return minimize(pseudonymize_requests(logs), ["client_ip"])


def pseudonymize_ecommerce(logs: DataFrame) -> DataFrame:
    """E-commerce rows plus ``ip_hash``."""
    return pseudonymize(logs, "ip", "ip_hash")


def minimize_ecommerce(logs: DataFrame) -> DataFrame:
    """E-commerce rows without address, language or payment method; the hash kept."""
    return minimize(pseudonymize_ecommerce(logs), ["ip", "language", "pay_method"])


def request_audit(logs: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Per-URI accesses, distinct visitors, mean size, successes and errors.

    The address is hashed and dropped before aggregating, so no raw address
    reaches the shuffle or the output.
    """
    return stamp(uri_metrics(minimize_requests(logs)), at)


def approx_request_audit(logs: DataFrame, at: _dt.datetime | None = None, lg_k: int = 12) -> DataFrame:
    """The request audit with distinct visitors estimated by an HLL sketch."""
    return stamp(approx_uri_metrics(logs, lg_k=lg_k), at)


def ecommerce_audit(logs: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Per-membership access counts.

    Catalyst prunes the unused hash and every column but ``membership``, so
    the scan reads one column.
    """
    return stamp(membership_metrics(minimize_ecommerce(logs)), at)


@dataclass(frozen=True)
class AuditJob:
    """What differs between the two jobs."""

    log_type: str
    schema: StructType
    key: str
    output_schema: StructType
    audit: Callable[[DataFrame, _dt.datetime | None], DataFrame]

    def read_objects(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        """Read the given CSV objects with this job's declared schema."""
        return read_objects(spark, paths, self.schema)


REQUESTS = AuditJob("requests", REQUEST_LOG_SCHEMA, "uri", URI_METRICS_SCHEMA, request_audit)
ECOMMERCE = AuditJob("shop", ECOMMERCE_LOG_SCHEMA, "membership", MEMBERSHIP_METRICS_SCHEMA, ecommerce_audit)
JOBS = {job.log_type: job for job in (REQUESTS, ECOMMERCE)}
