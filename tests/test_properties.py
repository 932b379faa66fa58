"""Laws of the request audit on generated rows, against a brute-force count."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logaudit.plans.jobs import request_audit
from logaudit.schemas import REQUEST_LOG_SCHEMA

# Made-up values for the test: case, slash and query-string variants of keys,
# two spellings of one IPv6 address and a leading space.
URIS = st.sampled_from(["/", "/a", "/A", "/a/", "/a?x=1", "/ü", None])
IPS = st.sampled_from(["192.0.2.1", "192.0.2.2", " 192.0.2.1", "2001:db8::1", "2001:DB8:0:0::1", None])
STATUS = st.sampled_from([200, 201, 204, 304, 399, 400, 404, 429, 500, 504, None])
SIZE = st.one_of(st.none(), st.integers(min_value=0, max_value=2**31 - 1))
ROW = st.tuples(st.none(), IPS, st.just("GET"), URIS, STATUS, SIZE, st.just("agent"))


def brute_force(rows):
    out = {}
    for _, ip, _, uri, status, size, _ in rows:
        e = out.setdefault(uri, [0, set(), [], 0, 0])
        e[0] += 1
        if ip is not None:
            e[1].add(ip)
        if size is not None:
            e[2].append(size)
        e[3] += status == 200
        e[4] += status is not None and status >= 400
    return {k: (v[0], len(v[1]), sum(v[2]) / len(v[2]) if v[2] else None, v[3], v[4]) for k, v in out.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=60))
def test_audit_laws(spark, rows):
    df = spark.createDataFrame(rows, REQUEST_LOG_SCHEMA)
    one = request_audit(df.repartition(1))
    many = request_audit(df.repartition(5))
    got = {r.uri: (r.total_accesses, r.unique_visitors, r.avg_response_size, r.success_count, r.error_count) for r in one.collect()}
    assert got == brute_force(rows)
    assert sorted(map(repr, one.drop("processed_at").collect())) == sorted(map(repr, many.drop("processed_at").collect()))
    assert sum(v[0] for v in got.values()) == len(rows)
    for total, visitors, _, ok, err in got.values():
        assert ok + err <= total and visitors <= total
    ips = {r[1] for r in rows if r[1] is not None}
    assert not any(v in ips for r in one.collect() for v in r if isinstance(v, str))
