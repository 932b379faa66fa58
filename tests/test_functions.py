import datetime as dt

import pytest

from logaudit.functions import archived_path, escape_glob, is_error, is_landing_object, is_success, sha256_hex, utc_date


def test_sha256_vectors(spark):
    # Documentation-range addresses, made up for the test.
    df = spark.createDataFrame([("192.0.2.1",), ("",), (None,), (" 192.0.2.1",)], "ip string")
    got = [r.h for r in df.select(sha256_hex("ip").alias("h")).collect()]
    assert got[0] == "37fcff24bf62035b2b08020afc08b4fecd4fcffce57ab23518e3561ff0fe76b9"
    assert got[1] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert got[2] is None
    assert got[3] != got[0]


def test_status_flags_are_never_null(spark):
    df = spark.createDataFrame([(s,) for s in (200, 201, 204, 304, 399, 400, 404, 500, None)], "status_code int")
    rows = df.select("status_code", is_success().alias("ok"), is_error().alias("err")).collect()
    flags = {r.status_code: (r.ok, r.err) for r in rows}
    assert flags[200] == (True, False)
    assert all(flags[s] == (False, False) for s in (201, 204, 304, 399, None))
    assert all(flags[s] == (False, True) for s in (400, 404, 500))


@pytest.mark.parametrize(
    "path,taken",
    [
        ("s3a://b/raw/logs/a.csv", True),
        ("s3a://b/raw/logs/a-b.1.csv", True),
        ("s3a://b/raw/logs/B.CSV", False),
        ("s3a://b/raw/logs/_u.csv", False),
        ("s3a://b/raw/logs/.d.csv", False),
        ("s3a://b/raw/logs/z.csv.gz", False),
        ("s3a://b/raw/logs/r.txt", False),
        ("s3a://b/raw/logs/sub/n.csv", False),
        ("s3a://b/archive/logs/a.csv", False),
        ("s3a://other/raw/logs/a.csv", False),
        ("s3a://b/raw/logs/.csv", False),
    ],
)
def test_landing_name_rule(spark, path, taken):
    # Object names made up for the test.
    df = spark.createDataFrame([(path,)], "path string")
    assert df.select(is_landing_object("path", "s3a://b").alias("t")).first().t is taken


def test_archived_path_replaces_first_folder_only(spark):
    df = spark.createDataFrame([("s3a://b/raw/logs/x/raw/logs/a.csv",)], "path string")
    assert df.select(archived_path("path").alias("a")).first().a == "s3a://b/archive/logs/x/raw/logs/a.csv"


def test_escape_glob():
    assert escape_glob("/a/[x]{y}*?.csv") == "/a/\\[x\\]\\{y\\}\\*\\?.csv"


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        ts = dt.datetime(2026, 3, 1, 1, 30, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,), (None,)], "ts timestamp")
        got = [r.d for r in df.select(utc_date("ts").alias("d")).collect()]
        assert got == [dt.date(2026, 3, 1), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
