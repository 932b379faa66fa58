"""logaudit: PySpark audit jobs for web-shop request and access logs.

Read CSV logs against declared schemas, replace addresses with SHA-256
pseudonyms, drop sensitive columns, compute per-URI and per-membership audit
metrics, and keep the latest metrics per key while processing every landing
object once.
"""

from logaudit.plans.jobs import ECOMMERCE, REQUESTS, ecommerce_audit, request_audit

__all__ = ["ECOMMERCE", "REQUESTS", "ecommerce_audit", "request_audit"]
