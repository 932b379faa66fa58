"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "request_log", "shop_access_log", "landing_files", "ingest_ledger",
    "landing_lines", "uri_audit_store", "membership_audit_store",
]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.12g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(f"{float(v):.12g}"))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("v", v)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def normalised(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(df, sql: str, tables_dir: str) -> int:
    """Assert equal columns and equal rows as multisets; returns the row count."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(sql, tables_dir)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    a, b = normalised(srows), normalised(drows)
    if a != b:
        sa, sb = set(map(repr, a)), set(map(repr, b))
        only_s = [x for x in a if repr(x) not in sb][:5]
        only_d = [x for x in b if repr(x) not in sa][:5]
        raise AssertionError(f"{len(a)} spark rows vs {len(b)} duckdb rows; only spark: {only_s}; only duckdb: {only_d}")
    return len(a)
