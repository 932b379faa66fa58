"""The command line runs a whole job on a landing folder."""

import os

from logaudit.__main__ import main
from logaudit.plans.jobs import JOBS

# Made-up access lines for the test.
ROWS = [
    "2024-01-01 10:00:00,120,TCP,192.0.2.1,2048,Chrome,34,Female,BR,Premium,Portuguese,99.9,No,0,Credit Card",
    "2024-01-01 10:05:00,45,HTTP,198.51.100.7,512,Firefox,--,Male,PT,Normal,Portuguese,10.5,Yes,10.5,Cash",
    "2024-01-01 10:06:00,30,HTTP,,256,Safari,51,Male,US,Premium,English,0,No,0,Cash",
]


def test_one_off_audit_writes_a_new_table(spark, scratch):
    from logaudit.schemas import REQUEST_HEADER

    root = os.path.join(scratch, "bucket")
    os.makedirs(os.path.join(root, "raw", "logs"))
    # Made-up request lines for the test.
    lines = [
        "2024-01-01 10:00:00,192.0.2.1,GET,/a,200,10,curl/8",
        "2024-01-01 10:00:01,192.0.2.2,GET,/a,404,30,curl/8",
        "2024-01-01 10:00:02,,GET,/b,304,0,curl/8",
    ]
    with open(os.path.join(root, "raw", "logs", "x.csv"), "w") as fh:
        fh.write("\n".join([REQUEST_HEADER] + lines) + "\n")
    out = os.path.join(scratch, "audit")
    assert main(["audit", "requests", "--root", root, "--out", out]) == 0
    got = {r.uri: (r.total_accesses, r.unique_visitors, r.avg_response_size, r.success_count, r.error_count)
           for r in spark.read.parquet(out).collect()}
    assert got == {"/a": (2, 2, 20.0, 1, 1), "/b": (1, 0, 0.0, 0, 0)}
