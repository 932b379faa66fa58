"""Rules for landing object paths.

A job reads ``<root>/raw/logs/*.csv``.  Hadoop's glob is case-sensitive and
does not descend into folders, and Spark's file index hides names starting
with ``_`` or ``.``.  ``is_landing_object`` states that rule for a listing
table, so the set of objects a run takes can be computed without touching
storage.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_PREFIX = "/raw/logs/"
ARCHIVE_PREFIX = "/archive/logs/"

# An object name the glob takes: no folder, not hidden, ending in ".csv".
_NAME = r"[^/_.][^/]*\.csv"


def is_landing_object(path: str | Column, root: str | Column | None = None, folder: str = RAW_PREFIX) -> Column:
    """True when ``path`` is ``root + folder + N`` for a name N the glob takes.

    ``root`` may be a literal, a column (one root per row) or None, in which
    case any path ending in ``folder + N`` matches.
    """
    p = F.col(path) if isinstance(path, str) else path
    tail = F.regexp(p, F.lit(re.escape(folder) + _NAME + r"\z"))
    if root is None:
        return F.coalesce(tail, F.lit(False))
    r = F.lit(root) if isinstance(root, str) else root
    prefix = F.concat(r, F.lit(folder))
    name = F.substring(p, F.length(prefix) + 1, 1 << 30)
    ok = p.startswith(prefix) & F.regexp(name, F.lit(r"\A" + _NAME + r"\z"))
    return F.coalesce(ok, F.lit(False))


def archived_path(path: str | Column) -> Column:
    """The path with its first ``/raw/logs/`` replaced by ``/archive/logs/``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(p, r"\A(.*?)/raw/logs/", "$1/archive/logs/")


_GLOB_CHARS = re.compile(r"([\\\[\]{}*?])")


def escape_glob(path: str) -> str:
    """Escape Hadoop glob characters so a listed path is read literally."""
    return _GLOB_CHARS.sub(r"\\\1", path)
