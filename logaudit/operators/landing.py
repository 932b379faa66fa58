"""Which landing objects a run reads, and which rows belong to them.

All of this works on listing and ledger tables, one row per object, so it
is cheap next to the logs themselves.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logaudit.functions.landing import RAW_PREFIX, is_landing_object

# Default bucket of each log type.
LANDING_ROOTS = {
    "requests": "s3a://lg-requests-landing",
    "shop": "s3a://lg-shop-landing",
}

_VERSION = ["path", "size_bytes", "modified_at"]


def _root_column(roots: Mapping[str, str]):
    expr = None
    for log_type, root in roots.items():
        cond = F.col("log_type") == log_type
        expr = F.when(cond, F.lit(root)) if expr is None else expr.when(cond, F.lit(root))
    return expr


def landing_objects(listing: DataFrame, roots: Mapping[str, str] | None = None, folder: str = RAW_PREFIX) -> DataFrame:
    """Listed objects that ``<root>/raw/logs/*.csv`` takes, per log type's root."""
    roots = LANDING_ROOTS if roots is None else roots
    return listing.filter(is_landing_object("path", _root_column(roots), folder))


def pending_objects(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Object versions not yet recorded: no ledger row with equal path, size and time.

    An object delivered again with new content differs in size or time and is
    pending again; repeated ledger rows change nothing.
    """
    return listing.join(ledger.select(*_VERSION), _VERSION, "left_anti")


def same_versions(objects: DataFrame, listing: DataFrame) -> DataFrame:
    """Objects that ``listing`` still has with equal path, size and time."""
    return objects.join(listing.select(*_VERSION), _VERSION, "left_semi")


def redelivered_objects(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed objects whose path was processed, but never in this version.

    Adds ``last_run_id``, the latest run that read an earlier version.
    """
    cur = listing.select("path", F.col("size_bytes").alias("_size"), F.col("modified_at").alias("_mtime"))
    seen = (
        ledger.join(cur, "path")
        .groupBy("path")
        .agg(
            F.max("run_id").alias("last_run_id"),
            F.max(((F.col("size_bytes") == F.col("_size")) & (F.col("modified_at") == F.col("_mtime"))).cast("int")).alias("_same"),
        )
        .filter(F.col("_same") == 0)
        .drop("_same")
    )
    return listing.join(seen, "path").select("path", "log_type", "size_bytes", "modified_at", "last_run_id")


def rows_of_objects(logs: DataFrame, objects: DataFrame, source_column: str = "source_file") -> DataFrame:
    """Log rows whose source object is among ``objects``, repeated rows kept.

    Spark broadcasts the object list if it is below its size limit. Longer
    lists are joined by shuffling both sides, where adaptive execution splits
    the partition of an object holding a large share of the rows.
    """
    keys = objects.select(F.col("path").alias(source_column))
    return logs.join(keys, source_column, "left_semi")
