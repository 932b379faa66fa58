"""The CSV scan and the line checks against a plain-Python reading of the rules."""

import collections
import datetime as dt
import hashlib
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logaudit.operators.quality import header_mismatches, malformed_counts, malformed_lines
from logaudit.schemas import ECOMMERCE_HEADER, REQUEST_HEADER
from logaudit.sources.csv_logs import read_ecommerce_logs, read_request_logs
from tests import strict_csv
from tests.conftest import tables


def write_object(path, text):
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)


def landing_lines(sf):
    t = pq.read_table(os.path.join(tables(sf), "landing_lines.parquet")).to_pylist()
    objects = collections.defaultdict(list)
    for r in t:
        objects[(r["source_file"], r["log_type"])].append((r["line_no"], r["line"]))
    return {k: sorted(v) for k, v in objects.items()}


def _norm_row(row):
    return tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("log_type", ["requests", "shop"])
def test_scan_matches_brute_force(spark, scratch, sf, log_type):
    objects = landing_lines(sf)
    expected = collections.Counter()
    folder = os.path.join(scratch, "objects")
    os.makedirs(folder)
    for (source, lt), lines in objects.items():
        if lt != log_type:
            continue
        name = hashlib.sha256(source.encode()).hexdigest() + ".csv"
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for _, line in lines))
        for n, line in lines:
            if strict_csv.is_data_line(n, line):
                expected[strict_csv.parse(line, log_type)[0]] += 1
    read = read_request_logs if log_type == "requests" else read_ecommerce_logs
    got = collections.Counter(_norm_row(tuple(r)) for r in read(spark, os.path.join(folder, "*.csv")).collect())
    assert got == expected


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_malformed_lines_match_brute_force(spark, sf):
    objects = landing_lines(sf)
    counts, bad = {}, set()
    for (source, lt), lines in objects.items():
        data = [(n, line) for n, line in lines if strict_csv.is_data_line(n, line)]
        wrong = [(n, line) for n, line in data if strict_csv.parse(line, lt)[1]]
        counts[source] = (lt, len(data), len(wrong))
        bad.update((source, n, lt, line) for n, line in wrong)
    df = spark.read.parquet(os.path.join(tables(sf), "landing_lines.parquet"))
    got = {r.source_file: (r.log_type, r.data_lines, r.malformed_lines) for r in malformed_counts(df).collect()}
    assert got == counts
    assert {tuple(r) for r in malformed_lines(df).collect()} == bad


def test_header_mismatch_hand_made(spark):
    # Made-up landing lines for the test.
    rows = [
        ("s3a://b/raw/logs/a.csv", 1, "requests", REQUEST_HEADER + "\r"),
        ("s3a://b/raw/logs/b.csv", 1, "requests", "ts,ip,verb,path,status,bytes,agent"),
        ("s3a://b/raw/logs/c.csv", 1, "shop", ECOMMERCE_HEADER),
        ("s3a://b/raw/logs/d.csv", 1, "shop", ECOMMERCE_HEADER.upper()),
        ("s3a://b/raw/logs/d.csv", 2, "shop", "x"),
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no int, log_type string, line string")
    got = {r.source_file for r in header_mismatches(df).collect()}
    assert got == {"s3a://b/raw/logs/b.csv", "s3a://b/raw/logs/d.csv"}


LOOSE_TIMES = ["2024", "2024-01", "2024-1-5", "2024-01-01 10:00", "10:00:00", "2024-02-30", "2024-01-01 25:00:00", " 2024-01-01", "２０２４-01-01"]
TIMES = ["2024-01-05", "2024-01-05 10:20:30", "2024-01-05T10:20:30.5", "2024-01-05 10:20:30.123456+02:00", "2024-01-05T10:20:30Z"]
LOOSE_NUMBERS = ["12.5f", "12.5d", "NaN", "Inf", "Infinity", "0x1p3", " 3.5", "3.5 ", "1,5", "３４", "--", "+"]
NUMBERS = ["12.5", "-3", "+.5", "4.", "1e3", "2.5E-2"]


def test_only_declared_forms_are_read(spark, scratch):
    """Made-up lines with fields that Spark's own conversion would take or that look almost right."""
    shop = [f'{time},1,,,,,,,,,,"{number}",,,' for time, number in zip(TIMES + LOOSE_TIMES, (LOOSE_NUMBERS + NUMBERS)[: len(TIMES + LOOSE_TIMES)])]
    shop += [f'2024-01-01,"{number}",,,,,,,,,,"{number}",,"{number}",' for number in LOOSE_NUMBERS + NUMBERS + ["2147483647", "2147483648", "007"]]
    path = os.path.join(scratch, "a.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join([ECOMMERCE_HEADER, *shop]) + "\n")
    parsed = [strict_csv.parse(line, "shop") for line in shop]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", name)
            got = read_ecommerce_logs(spark, path).withColumn("accessed_date", F.unix_micros("accessed_date")).collect()
            micros = lambda t: t and (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
            assert collections.Counter(map(tuple, got)) == collections.Counter((micros(row[0]), *row[1:]) for row, _ in parsed)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    lines = spark.createDataFrame([("a", n, "shop", line) for n, line in enumerate([ECOMMERCE_HEADER, *shop], 1)], "source_file string, line_no int, log_type string, line string")
    assert {row.line_no for row in malformed_lines(lines).collect()} == {n for n, (_, bad) in enumerate(parsed, 2) if bad}


def test_only_line_one_is_skipped_and_only_line_feeds_end_lines(spark, scratch):
    # Made-up objects: a blank first line, one of spaces, carriage returns inside fields, no last line feed, headers only, nothing.
    row = "2026-03-01 00:00:00,10.0.0.{},GET,/{},200,5,agent"
    texts = {
        "blank.csv": "\n" + row.format(1, "a") + "\n\n" + row.format(2, "b") + "\r\n",
        "return.csv": "\r\n" + row.format(3, "c\rd") + "\n\r\n" + row.format(4, "e"),
        "spaces.csv": '   \n2026-03-01,10.0.0.5,GET,"/f\r,""g""",200,5,agent\n  \n',
        "repeated.csv": REQUEST_HEADER + "\n" + REQUEST_HEADER + "\n" + row.format(6, "h") + "\n",
        "header.csv": REQUEST_HEADER,
        "none.csv": "",
    }
    for name, text in texts.items():
        write_object(os.path.join(scratch, name), text)
    logs = read_request_logs(spark, os.path.join(scratch, "*.csv"))
    expected = {("10.0.0.1", "/a"), ("10.0.0.2", "/b"), ("10.0.0.3", "/c\rd"), ("10.0.0.4", "/e"), ("10.0.0.5", '/f\r,"g"'), ("10.0.0.6", "/h"), ("client_ip", "uri"), (None, None)}
    assert collections.Counter(map(tuple, logs.select("client_ip", "uri").collect())) == collections.Counter(expected)
    # A filter on a column does not run before the header is found.
    assert logs.filter("uri = '/a'").count() == 1


def test_objects_split_over_tasks_have_one_header(spark, scratch):
    # Made-up lines; the first of each object stands for its header.
    for name in "ab":
        write_object(os.path.join(scratch, f"{name}.csv"), "".join(f"2026-03-01,{name}{i},GET,/,200,1,x\n" for i in range(3000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
        logs = read_request_logs(spark, os.path.join(scratch, "*.csv"))
        assert logs.rdd.getNumPartitions() > 10
        assert {row.client_ip for row in logs.collect()} == {f"{name}{i}" for name in "ab" for i in range(1, 3000)}
        assert logs.count() == 2 * 2999
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
