"""Plan shape: shuffles, pruning, no Python in the hot path."""

from logaudit.plans import queries as q
from tests.conftest import tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()



def count_shuffles(df):
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    return text.count("Exchange hashpartitioning")


def test_request_audit_two_shuffles_no_python(spark):
    df = q.request_audit(spark, tables("sf0.001"))
    assert count_shuffles(df) == 2
    text = plan(df)
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_ecommerce_audit_one_shuffle_reads_one_column(spark):
    df = q.ecommerce_audit(spark, tables("sf0.001"))
    assert count_shuffles(df) == 1
    text = plan(df)
    assert "ReadSchema: struct<membership:string>" in text


def test_approx_audit_one_shuffle(spark):
    df = q.approx_request_audit(spark, tables("sf0.001"))
    assert count_shuffles(df) == 1


def test_header_report_pushes_line_filter(spark):
    text = plan(q.header_mismatch_report(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNotNull(line_no), EqualTo(line_no,1)]" in text


def test_malformed_line_checks_parse_a_line_once_for_each_log_type(spark):
    optimized = q.scan_malformed_rows(spark, tables("sf0.001"))._jdf.queryExecution().optimizedPlan()
    assert optimized.toString().count("from_csv") == 2
