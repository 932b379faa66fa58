"""Exports and event dates at the edges: no rows, no timestamps, the last microsecond."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logaudit.functions.time import utc_date
from logaudit.plans import queries as q

from .conftest import tables


@pytest.mark.parametrize("log, export, column", [("request_log", q.pseudonymized_request_export, "timestamp"), ("shop_access_log", q.pseudonymized_ecommerce_export, "accessed_date")])
def test_exports_of_logs_without_rows_or_timestamps(spark, scratch, log, export, column):
    rows = spark.read.parquet(os.path.join(tables("sf0.001"), f"{log}.parquet"))
    for name, part in (("empty", rows.limit(0)), ("undated", rows.limit(5).withColumn(column, F.lit(None).cast("timestamp")))):
        part.write.parquet(os.path.join(scratch, name, f"{log}.parquet"))
        written = export(spark, os.path.join(scratch, name))
        assert dict(written.dtypes)["event_date"] == "date"
        assert written.count() == (0 if name == "empty" else 5)


def test_event_date_is_the_calendar_date_to_the_last_microsecond(spark):
    days = {"9999-12-31T23:59:59.999999Z": dt.date(9999, 12, 31), "1969-12-31T23:59:59.999999Z": dt.date(1969, 12, 31), "1970-01-01T00:00:00Z": dt.date(1970, 1, 1)}
    for text, day in days.items():
        assert spark.range(1).select(utc_date(F.lit(text).cast("timestamp"))).first()[0] == day
