"""HTTP status tests used by the request audit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_success(status: str | Column = "status_code") -> Column:
    """True exactly when the status is 200; false (never NULL) otherwise."""
    return F.coalesce(_col(status) == 200, F.lit(False))


def is_error(status: str | Column = "status_code") -> Column:
    """True exactly when the status is 400 or above; false (never NULL) otherwise."""
    return F.coalesce(_col(status) >= 400, F.lit(False))
