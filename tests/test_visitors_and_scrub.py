"""Visitor summaries over several runs, visits across hours, and CSV text without sensitive fields."""

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from logaudit.operators import visitors
from logaudit.plans import queries as q
from logaudit.sinks import scrubbed
from logaudit.sinks.summaries import VisitorSummaries
from logaudit.sources.tables import read_table
from tests.conftest import tables


def plain_scrub(line, log_type):
    """Cut one line by hand and hash or empty its sensitive fields."""
    body = line[:-1] if line.endswith("\r") else line
    if not body:
        return line
    fields, quoted = [""], False
    for letter in body:
        quoted ^= letter == '"'
        if letter == "," and not quoted:
            fields.append("")
        else:
            fields[-1] += letter
    address = 1 if log_type == "requests" else 3
    if len(fields) > address:
        value = fields[address]
        if len(value) > 1 and value[0] == value[-1] == '"':
            value = value[1:-1].replace('""', '"')
        fields[address] = value and hashlib.sha256(value.encode()).hexdigest()
    for number in (10, 14) if log_type == "shop" else ():
        if len(fields) > number:
            fields[number] = ""
    return ",".join(fields) + line[len(body) :]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_scrubbed_lines(spark, sf):
    lines = [row for row in read_table(spark, tables(sf), "landing_lines").collect() if row.source_file.split("/", 3)[3].startswith("archive/logs/")]
    expected = [(r.source_file, r.line_no, r.log_type, r.line if r.line_no == 1 else plain_scrub(r.line, r.log_type)) for r in lines]
    assert sorted(map(tuple, q.scrub_archived_logs(spark, tables(sf)).collect())) == sorted(expected)
    assert expected


def test_archived_objects_are_scrubbed_once(spark, scratch, monkeypatch):
    # Made-up log lines; the last object ends without a line feed.
    texts = {"a.csv": 'head,client_ip\n1,"10.0.0.1",GET\r\n\n2,,x\n', "b.csv": "head\n1,10.0.0.2"}
    folder = os.path.join(scratch, "archive", "logs")
    os.makedirs(folder)
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as out:
            out.write(text)
    read = lambda: {name: open(os.path.join(folder, name), newline="").read() for name in sorted(os.listdir(folder)) if name.endswith("csv")}
    expected = {name: "\n".join([text.split("\n")[0], *(plain_scrub(line, "requests") for line in text.split("\n")[1:])]) for name, text in texts.items()}
    records = os.path.join(scratch, "records")

    # A run that stops between the records and the new texts is simply repeated.
    with monkeypatch.context() as stopped:
        stopped.setattr(scrubbed, "_replace", lambda batches: iter([1 / 0]))
        with pytest.raises(Exception):
            scrubbed.scrub_archive(spark, scratch, "requests", records)
    assert read() == texts
    assert scrubbed.scrub_archive(spark, scratch, "requests", records) == 2
    assert read() == expected
    assert scrubbed.scrub_archive(spark, scratch, "requests", records) == 0
    assert read() == expected
    assert scrubbed.scrub_archive(spark, os.path.join(scratch, "none"), "requests", records) == 0


def test_visits_may_cross_hours_and_pauses_of_thirty_minutes(spark):
    at = lambda minutes: dt.datetime(2026, 3, 1, 10, 50) + dt.timedelta(minutes=minutes)
    requests = [(at(0), "a", None, 200), (at(30), "a", "/x", 500), (at(61), "a", "/y", None), (None, "a", "/z", 200), (at(5), None, "/z", 200)]
    accesses = [(at(90), "a", float("nan")), (at(91), "a", 2.0), (at(400), "b", None)]
    found = visitors.visits(
        spark.createDataFrame(requests, "timestamp timestamp, client_ip string, uri string, status_code int"),
        spark.createDataFrame(accesses, "accessed_date timestamp, ip string, sales double"),
    )
    expected = [(at(0), at(30), 2, 1, 0, 0, "/x"), (at(61), at(91), 1, 0, 2, 1, "/y"), (at(400), at(400), 0, 0, 1, 0, None)]
    assert sorted(tuple(row)[1:] for row in found.collect()) == expected


def test_rolling_visitors_do_not_depend_on_runs(spark, scratch):
    logs = read_table(spark, tables("sf0.01"), "request_log")
    summaries = VisitorSummaries(spark, os.path.join(scratch, "daily"))
    for run in (2, 0, 1, 1):
        summaries.add(logs.filter(F.pmod(F.xxhash64("user_agent", "timestamp"), F.lit(3)) == run))
    assert "client_ip" not in spark.read.parquet(summaries.path).columns
    found = {(row.event_date, row.uri): (row.visitors_7_days, row.visitors_to_date) for row in summaries.rolling().collect()}
    seen = {}
    for row in logs.filter("timestamp IS NOT NULL").select(F.to_date("timestamp").alias("day"), "uri", "client_ip").distinct().collect():
        seen.setdefault(row.uri, {}).setdefault(row.day, set()).add(row.client_ip)
    assert found.keys() == {(day, uri) for uri, days in seen.items() for day in days}
    for (day, uri), estimates in found.items():
        for estimate, reach in zip(estimates, (7, 10_000)):
            exact = len(set().union(*(who for other, who in seen[uri].items() if 0 <= (day - other).days < reach)) - {None})
            assert abs(estimate - exact) <= max(2, exact / 10)
