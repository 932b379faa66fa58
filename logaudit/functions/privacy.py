"""Pseudonyms for addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256_hex(column: str | Column) -> Column:
    """Unsalted SHA-256 of the exact UTF-8 text, as 64 lower-case hex digits.

    NULL stays NULL.  Nothing is trimmed or normalised, so two spellings of
    one IPv6 address are two pseudonyms.  This is pseudonymisation, not
    anonymisation: the IPv4 space is small enough to enumerate.
    """
    return F.sha2(F.col(column) if isinstance(column, str) else column, 256)
