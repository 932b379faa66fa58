"""Erasing visitors from both logs."""

import os
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from logaudit.sinks.erasure import Erasure
from logaudit.sources.tables import read_table
from tests.conftest import tables

# Made-up log rows: repeated rows, no address, no object, and an address that differs by a space only.
REQUESTS = [("a", "/x", "o1"), ("a", "/x", "o1"), ("b", "/y", "o1"), (None, "/z", "o1"), ("a ", "/x", "o2"), ("a", None, None), ("b", "/y", None), ("c", "/x", "o3")]
ACCESSES = [("a", 1.0, "s1"), ("b", None, "s2")]


@pytest.fixture()
def logs(spark):
    return {
        "requests": spark.createDataFrame(REQUESTS, "client_ip string, uri string, source_file string"),
        "shop": spark.createDataFrame(ACCESSES, "ip string, sales double, source_file string"),
    }


def test_rows_of_listed_visitors_go(spark, scratch, logs):
    erasure = Erasure(spark, os.path.join(scratch, "erasure"))
    erasure.request(spark.createDataFrame([("a",), ("c",), ("a",), (None,), ("never seen",)], "address string"))
    account = {("requests", "o1", 2, 2), ("requests", None, 1, 1), ("requests", "o3", 1, 0), ("shop", "s1", 1, 0)}
    assert Counter(map(tuple, erasure.run(logs).collect())) == Counter(account)
    assert Counter(map(tuple, erasure.run(logs).collect())) == Counter(account)
    left = {log_type: erasure.remaining(log_type, rows) for log_type, rows in logs.items()}
    assert Counter(map(tuple, left["requests"].collect())) == Counter(row for row in REQUESTS if row[0] not in ("a", "c"))
    assert [tuple(row) for row in left["shop"].collect()] == ACCESSES[1:]

    again = Erasure(spark, os.path.join(scratch, "again"))
    again.request(spark.createDataFrame([("a",), ("c",)], "address string"))
    assert again.run(left).count() == 0
    assert again.remaining("requests", left["requests"]).count() == 4


def test_a_stopped_erasure_changes_nothing_until_it_is_run_again(spark, scratch, logs, monkeypatch):
    erasure = Erasure(spark, os.path.join(scratch, "erasure"))
    with pytest.raises(ValueError):
        erasure.run(logs)
    erasure.request(spark.createDataFrame([("a",)], "address string"))
    write = DataFrameWriter.parquet
    for part in ("found/shop", "rows/requests", "objects"):
        with monkeypatch.context() as stopped:
            stopped.setattr(DataFrameWriter, "parquet", lambda self, path, part=part: 1 / 0 if path.endswith(part) else write(self, path))
            with pytest.raises(ZeroDivisionError):
                erasure.run(logs)
        assert erasure.remaining("requests", logs["requests"]).count() == len(REQUESTS)
    assert erasure.run(logs).count() == 3
    assert erasure.remaining("requests", logs["requests"]).count() == len(REQUESTS) - 3


def test_empty_logs_and_lists(spark, scratch, logs):
    erasure = Erasure(spark, os.path.join(scratch, "nobody"))
    erasure.request(spark.createDataFrame([], "address string"))
    assert erasure.run(logs).count() == 0
    assert erasure.remaining("requests", logs["requests"]).count() == len(REQUESTS)
    empty = Erasure(spark, os.path.join(scratch, "empty"))
    empty.request(spark.createDataFrame([("a",)], "address string"))
    assert empty.run({log_type: rows.limit(0) for log_type, rows in logs.items()}).count() == 0


def test_no_address_is_kept_in_clear_text(spark, scratch):
    logs = {"requests": read_table(spark, tables("odd"), "request_log"), "shop": read_table(spark, tables("odd"), "shop_access_log")}
    listed = {row.client_ip for row in logs["requests"].filter("client_ip IS NOT NULL").select("client_ip").distinct().limit(20).collect()}
    erasure = Erasure(spark, os.path.join(scratch, "erasure"))
    erasure.request(spark.createDataFrame([(address,) for address in listed], "address string"))
    erased = erasure.run(logs).groupBy().sum("rows_erased").first()[0]
    before = sum(rows.count() for rows in logs.values())
    left = [erasure.remaining(log_type, rows) for log_type, rows in logs.items()]
    assert sum(rows.count() for rows in left) == before - erased
    assert not listed & {row[0] for rows, column in zip(left, ("client_ip", "ip")) for row in rows.select(column).distinct().collect()}
    assert spark.read.parquet(os.path.join(scratch, "erasure", "visitors", "*")).columns == ["visitor_hash"]
