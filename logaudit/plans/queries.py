"""Named queries over a folder of log tables.

Each function takes a session and the folder holding the tables as
``<name>.parquet`` (``request_log``, ``shop_access_log``, ``landing_files``,
``ingest_ledger``, ``landing_lines``, ``uri_audit_store``,
``membership_audit_store``) and returns a DataFrame.  Jobs that write keep
their tables in a fresh workspace under the session's checkpoint folder, so
the given tables are never modified.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logaudit.functions.landing import ARCHIVE_PREFIX, RAW_PREFIX, is_landing_object
from logaudit.functions.status import is_error, is_success
from logaudit.operators import metrics as M
from logaudit.operators import visitors as V
from logaudit.operators.landing import (
    LANDING_ROOTS,
    landing_objects,
    pending_objects,
    redelivered_objects,
    rows_of_objects,
)
from logaudit.operators.quality import header_mismatches, malformed_counts, malformed_lines
from logaudit.operators.scrub import scrub_lines
from logaudit.plans import jobs as J
from logaudit.schemas import LISTING_SCHEMA, URI_METRICS_SCHEMA
from logaudit.session import new_workspace
from logaudit.sinks.export import with_event_date, write_by_day
from logaudit.sinks.fs import new_attempt_id
from logaudit.sinks.summaries import VisitorSummaries
from logaudit.sources.tables import read_table

# The stamp of a run when none is given: one fixed instant, so reruns of a
# query give identical rows.
RUN_STAMP = _dt.datetime(2026, 4, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)

LOGS = {"requests": "request_log", "shop": "shop_access_log"}
STORES = {"requests": "uri_audit_store", "shop": "membership_audit_store"}


def _requests(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "request_log")


def _shop(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "shop_access_log")


# Single measures ---------------------------------------------------------


def accesses_by_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accesses per exact membership value, NULL its own row."""
    return M.membership_metrics(_shop(spark, tables_dir))


def accesses_by_uri(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per exact URI, repeated and malformed rows included."""
    return _requests(spark, tables_dir).groupBy("uri").agg(M.total_accesses())


def unique_visitors_by_uri(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct pseudonymised visitors per URI."""
    logs = J.minimize_requests(_requests(spark, tables_dir))
    return logs.groupBy("uri").agg(M.unique_visitors())


def approx_unique_visitors_by_uri(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors per URI estimated by a sketch, for volumes where exact counting costs too much."""
    return _requests(spark, tables_dir).groupBy("uri").agg(M.approx_unique_visitors(name="approx_unique_visitors"))


def avg_response_size_by_uri(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of non-NULL response sizes per URI over all statuses."""
    return _requests(spark, tables_dir).groupBy("uri").agg(M.avg_response_size())


def success_count_by_uri(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with status exactly 200 per URI; 0, never NULL."""
    return _requests(spark, tables_dir).groupBy("uri").agg(M.success_count())


def error_count_by_uri(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with status 400 or above per URI; 0, never NULL."""
    return _requests(spark, tables_dir).groupBy("uri").agg(M.error_count())


def status_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success and error flags of every request row."""
    return _requests(spark, tables_dir).select(
        "uri", "status_code", is_success().alias("is_success"), is_error().alias("is_error")
    )


def stamp_processed_at(spark: SparkSession, tables_dir: str, at: _dt.datetime | None = RUN_STAMP) -> DataFrame:
    """Each distinct URI stamped with the run's one processing time."""
    return M.stamp(_requests(spark, tables_dir).select("uri").distinct(), at)


# Privacy -----------------------------------------------------------------


def pseudonymize_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request rows plus the SHA-256 pseudonym of the client address."""
    return J.pseudonymize_requests(_requests(spark, tables_dir))


def pseudonymize_ecommerce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-commerce rows plus the SHA-256 pseudonym of the address."""
    return J.pseudonymize_ecommerce(_shop(spark, tables_dir))


def minimize_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request rows with the raw address replaced by its pseudonym."""
    return J.minimize_requests(_requests(spark, tables_dir))


def minimize_ecommerce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-commerce rows without address, language or payment method."""
    return J.minimize_ecommerce(_shop(spark, tables_dir))


REQUEST_EXPORT_COLUMNS = [
    "timestamp", "client_ip_hash", "method", "uri", "status_code",
    "response_size_bytes", "user_agent", "source_file", "event_date",
]
ECOMMERCE_EXPORT_COLUMNS = [
    "accessed_date", "duration_secs", "network_protocol", "bytes", "accessed_from", "age",
    "gender", "country", "membership", "sales", "returned", "returned_amount", "ip_hash",
    "source_file", "event_date",
]


def pseudonymized_request_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the minimised request log by event day; returns the written table."""
    out = out or os.path.join(new_workspace(spark, "request-export"), "request_log")
    rows = with_event_date(J.minimize_requests(_requests(spark, tables_dir)), "timestamp")
    rows = rows.select(*REQUEST_EXPORT_COLUMNS)
    write_by_day(rows, out)
    return spark.read.schema(rows.schema).parquet(out).select(*REQUEST_EXPORT_COLUMNS)


def pseudonymized_ecommerce_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the minimised e-commerce log by event day; returns the written table."""
    out = out or os.path.join(new_workspace(spark, "ecommerce-export"), "shop_access_log")
    rows = with_event_date(J.minimize_ecommerce(_shop(spark, tables_dir)), "accessed_date")
    rows = rows.select(*ECOMMERCE_EXPORT_COLUMNS)
    write_by_day(rows, out)
    return spark.read.schema(rows.schema).parquet(out).select(*ECOMMERCE_EXPORT_COLUMNS)


# Audits ------------------------------------------------------------------


def request_audit(spark: SparkSession, tables_dir: str, at: _dt.datetime | None = RUN_STAMP) -> DataFrame:
    """The per-URI request audit of every request row."""
    return J.request_audit(_requests(spark, tables_dir), at)


def approx_request_audit(spark: SparkSession, tables_dir: str, at: _dt.datetime | None = RUN_STAMP) -> DataFrame:
    """The per-URI request audit with distinct visitors estimated."""
    return J.approx_request_audit(_requests(spark, tables_dir), at)


def ecommerce_audit(spark: SparkSession, tables_dir: str, at: _dt.datetime | None = RUN_STAMP) -> DataFrame:
    """The per-membership audit of every e-commerce row."""
    return J.ecommerce_audit(_shop(spark, tables_dir), at)


def request_audit_by_day(spark: SparkSession, tables_dir: str, at: _dt.datetime | None = RUN_STAMP) -> DataFrame:
    """The per-URI request audit of each UTC event day, late rows in their own day."""
    rows = with_event_date(J.minimize_requests(_requests(spark, tables_dir)), "timestamp")
    return M.stamp(M.uri_metrics(rows, ["event_date", "uri"]), at)


def _ever_read(logs: DataFrame, log_type: str) -> DataFrame:
    root = LANDING_ROOTS[log_type]
    src = F.col("source_file")
    return logs.filter(is_landing_object(src, root, RAW_PREFIX) | is_landing_object(src, root, ARCHIVE_PREFIX))


def request_audit_all_time(spark: SparkSession, tables_dir: str, at: _dt.datetime | None = RUN_STAMP) -> DataFrame:
    """Audit every object the job ever read, pending and archived alike."""
    return J.request_audit(_ever_read(_requests(spark, tables_dir), "requests"), at)


def ecommerce_audit_all_time(spark: SparkSession, tables_dir: str, at: _dt.datetime | None = RUN_STAMP) -> DataFrame:
    """Access counts per membership over every object the job ever read."""
    return J.ecommerce_audit(_ever_read(_shop(spark, tables_dir), "shop"), at)


# Visitors ----------------------------------------------------------------


def visitor_activity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors, shop accesses and times of each visitor over both logs."""
    return V.visitor_activity(_requests(spark, tables_dir), _shop(spark, tables_dir))


def visits_across_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits rebuilt from both logs, with their errors and purchases."""
    return V.visits(_requests(spark, tables_dir), _shop(spark, tables_dir))


def uri_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When a URI answered everyone with errors, and how many visitors that hit."""
    return V.outages(_requests(spark, tables_dir))


def anonymous_audience_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop accesses and visitors by audience, with small groups merged."""
    return V.audience_report(_shop(spark, tables_dir))


def rolling_visitors_by_uri(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated visitors of each URI in seven days and to date, from stored daily summaries."""
    summaries = VisitorSummaries(spark, os.path.join(new_workspace(spark, "visitor-summaries"), "daily"))
    summaries.add(_requests(spark, tables_dir))
    return summaries.rolling()


# Landing objects and the ledger -----------------------------------------


def _listing(spark: SparkSession, d: str) -> DataFrame:
    return landing_objects(read_table(spark, d, "landing_files"))


def scan_landing_glob(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed objects that each log type's landing glob reads."""
    return _listing(spark, tables_dir).select("path", "log_type")


def ingest_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing object versions no ledger row records: what the next run reads."""
    pending = pending_objects(_listing(spark, tables_dir), read_table(spark, tables_dir, "ingest_ledger"))
    return pending.select("path", "log_type", "size_bytes", "modified_at")


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects processed before but now listed in another version, with the last run that read them."""
    return redelivered_objects(_listing(spark, tables_dir), read_table(spark, tables_dir, "ingest_ledger"))


def _batches(spark: SparkSession, d: str) -> DataFrame:
    """Rows of each log type's pending objects, tagged with the log type."""
    pending = ingest_once(spark, d)
    parts = []
    for log_type, table in LOGS.items():
        key = J.JOBS[log_type].key
        rows = rows_of_objects(read_table(spark, d, table), pending.filter(F.col("log_type") == log_type))
        parts.append(rows.select(F.lit(log_type).alias("log_type"), F.col(key).isNotNull().alias("_keyed")))
    return parts[0].unionByName(parts[1])


def _per_log_type(spark: SparkSession, df: DataFrame) -> DataFrame:
    types = spark.createDataFrame([(t,) for t in LOGS], "log_type string")
    return types.join(df, "log_type", "left")


def audit_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each log type's pending batch, with and without a usable key."""
    totals = _batches(spark, tables_dir).groupBy("log_type").agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_if("_keyed").alias("keyed_rows"),
        F.count_if(~F.col("_keyed")).alias("null_key_rows"),
    )
    out = _per_log_type(spark, totals)
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("batch_rows", "keyed_rows", "null_key_rows")]
    return out.select("log_type", *counts)


def empty_batch_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each log type's pending batch has rows, so an empty run writes nothing."""
    objects = ingest_once(spark, tables_dir).groupBy("log_type").agg(F.count(F.lit(1)).alias("pending_objects"))
    rows = _batches(spark, tables_dir).groupBy("log_type").agg(F.count(F.lit(1)).alias("batch_rows"))
    out = _per_log_type(spark, objects).join(rows, "log_type", "left")
    n = F.coalesce(F.col("batch_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "log_type",
        F.coalesce(F.col("pending_objects"), F.lit(0)).cast("bigint").alias("pending_objects"),
        n.alias("batch_rows"),
        (n > 0).alias("has_rows"),
    )


# Whole runs ----------------------------------------------------------------


# Raw landing text --------------------------------------------------------


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "landing_lines")


def header_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing objects whose first line is not the declared header."""
    return header_mismatches(_lines(spark, tables_dir))


def scan_malformed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing object, data lines and those the tolerant scan keeps with NULLs."""
    return malformed_counts(_lines(spark, tables_dir))


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write malformed data lines to a quarantine table; returns that table."""
    out = out or os.path.join(new_workspace(spark, "quarantine"), "malformed_lines")
    malformed_lines(_lines(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def scrub_archived_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived log lines without raw addresses, languages and payment methods, else unchanged."""
    return scrub_lines(_lines(spark, tables_dir))
