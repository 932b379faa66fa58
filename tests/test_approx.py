"""The distinct-visitor estimate stays within its stated error."""

import pytest

from logaudit.plans import queries as q
from tests.conftest import tables


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_estimate_within_bounds(spark, sf):
    d = tables(sf)
    exact = q.unique_visitors_by_uri(spark, d)
    approx = q.approx_unique_visitors_by_uri(spark, d)
    rows = exact.join(approx, exact.uri.eqNullSafe(approx.uri)).select("unique_visitors", "approx_unique_visitors").collect()
    assert len(rows) == exact.count() == approx.count()
    big = [(r[0], r[1]) for r in rows if r[0] >= 1000]
    if big:
        within = sum(abs(a - e) <= 0.10 * e for e, a in big)
        assert within >= 0.95 * len(big)
    for e, a in rows:
        if e == 0:
            assert a == 0
        if e < 100:
            assert abs(a - e) <= max(0.10 * e, 2)
    errors = [(a - e) / e for e, a in rows if e >= 100]
    if len(errors) >= 10:
        rse = (sum(x * x for x in errors) / len(errors)) ** 0.5
        assert rse <= 0.05


def test_approx_audit_keeps_exact_measures(spark):
    d = tables("sf0.01")
    exact = q.request_audit(spark, d).drop("unique_visitors")
    approx = q.approx_request_audit(spark, d).drop("unique_visitors")
    assert sorted(map(repr, exact.collect())) == sorted(map(repr, approx.collect()))
