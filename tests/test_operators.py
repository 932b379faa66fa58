"""Hand-written fixtures pinning the audit semantics."""

import datetime as dt
import os

import pytest
from logaudit.operators.privacy import minimize, pseudonymize
from logaudit.plans.jobs import ecommerce_audit, request_audit
from logaudit.sources.csv_logs import read_ecommerce_logs, read_request_logs

AT = dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)

# Addresses from the documentation ranges; rows made up for the test.
REQUESTS_1 = """timestamp,client_ip,method,uri,status_code,response_size_bytes,user_agent
2024-01-01 10:00:00,192.0.2.1,GET,/home,200,100,curl/8
2024-01-01 10:00:01,192.0.2.1,GET,/home,200,200,curl/8
2024-01-01 10:00:02,192.0.2.2,GET,/home,304,0,"Mozilla/5.0 (KHTML, like Gecko)"
2024-01-01 10:00:03,,GET,/home,500,,curl/8
2024-01-01 10:00:04,192.0.2.3,POST,/cart,201,50,curl/8
2024-01-01 10:00:05,192.0.2.3,POST,/cart,399,70,curl/8
2024-01-01 10:00:06,2001:db8::1,POST,/cart,400,90,curl/8
01/Jan/2024:10:00:07 +0000,192.0.2.4,GET,/Home,200,3000000000,curl/8
2024-01-01 10:00:08,,GET,/home?x=1,abc,-,curl/8
2024-01-01 10:00:09,192.0.2.5,GET
"""

EXPECTED_1 = {
    "/home": (4, 2, 100.0, 2, 1),
    "/cart": (3, 2, 70.0, 0, 1),
    "/Home": (1, 1, None, 1, 0),
    "/home?x=1": (1, 0, None, 0, 0),
    None: (1, 1, None, 0, 0),
}

REQUESTS_2 = """timestamp,client_ip,method,uri,status_code,response_size_bytes,user_agent
2024-01-02 09:00:00,192.0.2.1,GET,/home,404,600,curl/8
2024-01-02 09:00:01,192.0.2.3,POST,/cart,200,,curl/8
2024-01-02 09:00:02,192.0.2.9,GET,/new,200,10,curl/8
"""

ECOMMERCE_1 = """accessed_date,duration_(secs),network_protocol,ip,bytes,accessed_Ffom,age,gender,country,membership,language,sales,returned,returned_amount,pay_method
2024-01-01 10:00:00.123,120,TCP,192.0.2.1,2048,Chrome,34,Female,BR,Premium,Portuguese,99.9,No,0,Credit Card
2024-01-01 10:00:00.123,120,TCP,192.0.2.1,2048,Chrome,34,Female,BR,Premium,Portuguese,99.9,No,0,Credit Card
2024-01-01 10:05:00,45,HTTP,198.51.100.7,512,Firefox,--,Male,PT,Normal,Portuguese,10.5,Yes,10.5,Cash
2024-01-01 10:06:00,30,HTTP,,256,Safari,51,Male,US,premium,English,0,No,0,Cash
2024-01-01 10:07:00,15,UDP,203.0.113.9,128,Chrome,22,Female,MX,,Spanish,5,No,0,Debit Card
"""


def write(scratch, name, text):
    path = os.path.join(scratch, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def audit_map(df):
    return {r.uri: (r.total_accesses, r.unique_visitors, r.avg_response_size, r.success_count, r.error_count) for r in df.collect()}


def test_request_audit_fixture(spark, scratch):
    logs = read_request_logs(spark, write(scratch, "r1.csv", REQUESTS_1))
    assert logs.count() == 10
    out = request_audit(logs, AT)
    assert audit_map(out) == EXPECTED_1
    assert {r.processed_at for r in out.select("processed_at").collect()} == {AT.replace(tzinfo=None)}
    assert "client_ip" not in out.columns


def test_request_audit_clock_stamp_is_one_value(spark, scratch):
    logs = read_request_logs(spark, write(scratch, "r1.csv", REQUESTS_1))
    out = request_audit(logs.repartition(4), None)
    assert out.select("processed_at").distinct().count() == 1


def test_ecommerce_audit_fixture(spark, scratch):
    logs = read_ecommerce_logs(spark, write(scratch, "e1.csv", ECOMMERCE_1))
    out = {r.membership: r.total_accesses for r in ecommerce_audit(logs, AT).collect()}
    assert out == {"Premium": 2, "Normal": 1, "premium": 1, None: 1}


def test_ecommerce_scan_keeps_bad_fields_as_null(spark, scratch):
    logs = read_ecommerce_logs(spark, write(scratch, "e1.csv", ECOMMERCE_1))
    rows = logs.collect()
    assert rows[2].age is None and rows[2].membership == "Normal"
    assert rows[0].accessed_date == dt.datetime(2024, 1, 1, 10, 0, 0, 123000)
    assert logs.columns[1] == "duration_secs" and logs.columns[5] == "accessed_from"


def test_minimize_refuses_missing_columns(spark):
    # A made-up row.
    df = spark.createDataFrame([("1.2.3.4", "en")], "ip string, language string")
    with pytest.raises(ValueError):
        minimize(df, ["ip", "pay_methd"])
    with pytest.raises(ValueError):
        pseudonymize(df, "client_ip", "h")
    assert minimize(df, ["ip"]).columns == ["language"]
