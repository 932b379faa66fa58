"""DuckDB SQL stating what each query returns, over the tables as views.

The SQL lives in ``sql/<what it computes>.sql``; tests run it with DuckDB
over the same Parquet tables and compare the rows with the Spark query.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Query name -> file stating its result.
QUERY_SQL = {
    "accesses_by_membership": "accesses_by_membership",
    "accesses_by_uri": "accesses_by_uri",
    "unique_visitors_by_uri": "unique_visitors_by_uri",
    "avg_response_size_by_uri": "avg_response_size_by_uri",
    "success_count_by_uri": "success_count_by_uri",
    "error_count_by_uri": "error_count_by_uri",
    "status_flags": "status_flags",
    "stamp_processed_at": "stamped_uris",
    "pseudonymize_requests": "pseudonymized_requests",
    "pseudonymize_ecommerce": "pseudonymized_ecommerce",
    "minimize_requests": "minimized_requests",
    "minimize_ecommerce": "minimized_ecommerce",
    "pseudonymized_request_export": "request_export",
    "pseudonymized_ecommerce_export": "ecommerce_export",
    "request_audit": "uri_audit",
    "request_audit_by_day": "uri_audit_by_day",
    "visitor_activity_audit": "visitor_activity",
    "visits_across_logs": "visits",
    "uri_outages": "uri_outages",
    "anonymous_audience_report": "audience_report",
    "ecommerce_audit": "membership_audit",
    "request_audit_all_time": "uri_audit_all_time",
    "ecommerce_audit_all_time": "membership_audit_all_time",
    "scan_landing_glob": "landing_objects",
    "ingest_once": "pending_objects",
    "redelivered_files": "redelivered_objects",
    "empty_batch_guard": "batch_guard",
    "audit_control_totals": "batch_control_totals",
    "header_mismatch_report": "header_mismatches",
    "scan_malformed_rows": "malformed_line_counts",
    "quarantine_malformed_lines": "malformed_lines",
}


def sql_file(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def query_sql(query: str) -> str:
    """The SQL stating the result of a named query."""
    return sql_file(QUERY_SQL[query])
