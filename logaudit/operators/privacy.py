"""Pseudonymise and minimise log rows before anything is aggregated or kept."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from logaudit.functions.privacy import sha256_hex


def pseudonymize(df: DataFrame, column: str, output: str) -> DataFrame:
    """Add ``output``, the SHA-256 pseudonym of ``column``; all rows and columns kept."""
    if column not in df.columns:
        raise ValueError(f"cannot pseudonymise missing column {column!r}; columns are {df.columns}")
    return df.withColumn(output, sha256_hex(column))


def minimize(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop sensitive columns.

    Spark's ``drop`` ignores unknown names, so a misspelt column would leave
    the sensitive data in place without a word; here it is an error.
    """
    columns = list(columns)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns {missing}; columns are {df.columns}")
    return df.drop(*columns)
