"""Pseudonymised exports: day-partitioned folders, no sensitive column written."""

import glob
import os

import pyarrow.parquet as pq
import pytest

from logaudit.plans import queries as q
from tests.conftest import tables


@pytest.mark.parametrize(
    "query,dropped",
    [
        (q.pseudonymized_request_export, {"client_ip"}),
        (q.pseudonymized_ecommerce_export, {"ip", "language", "pay_method"}),
    ],
)
def test_export_is_partitioned_and_minimised(spark, scratch, query, dropped):
    out = os.path.join(scratch, "export")
    df = query(spark, tables("sf0.01"), out)
    days = [d for d in os.listdir(out) if d.startswith("event_date=")]
    assert days and df.select("event_date").distinct().count() == len(days)
    files = glob.glob(os.path.join(out, "event_date=*", "*.parquet"))
    assert len(files) == len(days)
    for f in files:
        names = set(pq.read_schema(f).names)
        assert not names & dropped and "event_date" not in names
    with pytest.raises(Exception):
        query(spark, tables("sf0.01"), out)
